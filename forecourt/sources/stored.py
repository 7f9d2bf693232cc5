"""Incrementally written Parquet tables that stay consistent across job failures and retries."""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.functions.sql import any_of, with_sql_columns, aliased_columns
from forecourt.scale.joins import skew_safe_join, semi_join
from forecourt.scale.sieve import MAX_ROWS_WITHOUT_PREFILTER, prefilter_by_keys
from forecourt.sources import files

FOLDERS_PER_MERGE = 8
NUM_BUCKETS = 1 << 16
MAX_PUSHED_RANGES = 256
MAX_UPSERT_BYTES_WITHOUT_PREFILTER = 4 << 20
_FOLDER_ID_LENGTH = 16


class Commit(NamedTuple):
    """Metadata for a committed write, as encoded in the name of its marker file."""

    number: int
    mode: str
    folder: str
    label: str
    level: int = 0
    """Compaction level: the number of times this commit's rows have been compacted."""


class StoredTable:
    """A table stored as one Parquet folder per commit.

    A write is committed once its marker exists in `_finished/`, so an interrupted job leaves the
    table unchanged. A write may have a label, such as a batch name. Only the first commit per label
    takes effect, which makes retries idempotent even if they overlap. Files are never overwritten
    or deleted, so active readers are unaffected. Appends may run concurrently; other write modes
    require a single writer.

    Every eight folders at the same level are compacted into one, so read and write amplification
    both grow logarithmically with the number of commits. Files are sorted by a hash bucket of the
    `index` columns (the key by default), which lets `lookup` skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        index: Sequence[str] = (),
    ):
        if key and not set(index) <= set(key):
            raise ValueError("the index of a keyed table must be part of its key")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = tuple(key)
        self.index = tuple(index or key)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `df`."""
        self._write(df.selectExpr(*self.schema.names), "replace", label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` to the table."""
        self._write(df.selectExpr(*self.schema.names), "append", label)

    def upsert(
        self, df: DataFrame, label: str = "", clear: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows with matching keys and writing only the changes.

        Existing rows for the keys in `clear` are also deleted, even if `df` has no rows for them.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert on")
        changes = df.selectExpr(*self.schema.names)
        if clear is not None:
            tombstones = clear.selectExpr(*self.key, "true AS _cleared")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, "upsert", label)

    def compact(self) -> None:
        """Compact the table into a single Parquet folder."""
        self.replace(self._clustered(self.read()))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit labelled `before`, if any."""
        return self._content(self._in_force(before), "true")

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows of `read` whose index values occur in `keys_df`.

        The keys' buckets are pushed down to the scan so that Parquet skips unrelated row groups and
        pages; fewer keys mean less I/O. If there are too many keys to skip any pages, the table is
        prefiltered instead to keep most non-matching rows out of the join. Note that `keys_df` is
        evaluated more than once.
        """
        if not (commits := self._in_force(before)):
            return create_empty_df(self.spark, self.schema)
        buckets = sorted(
            keys_df.selectExpr(self._bucket).distinct().toArrow()[0].to_pylist()
        )
        if len(buckets) > MAX_ROWS_WITHOUT_PREFILTER:
            candidates = prefilter_by_keys(
                self._content(commits, "true"), keys_df, self.index
            ).candidates
        else:
            predicates = (
                f"_bucket >= {low} AND _bucket <= {high}"
                for low, high in _coalesce_bucket_ranges(buckets)
            )
            candidates = self._content(
                commits, any_of(["_bucket IS NULL", *predicates])
            )
        return semi_join(candidates, keys_df, self.index)

    def written(self, label: str) -> DataFrame:
        """Return the rows written by the commit labelled `label`."""
        commits = [commit for commit in self.writes() if commit.label == label]
        if not commits:
            raise KeyError(f"{self.path} has no write labelled {label}")
        return self._content(commits, "true")

    def writes(self) -> list[Commit]:
        """Return all commits, oldest first, keeping only the first for each label."""
        markers = (
            name.split(".", 3) for name in files.list_markers(self.spark, self._markers)
        )
        commits_by_label = {}
        for number, mode, folder, label in sorted(markers):
            commit = Commit(int(number), mode, folder, unquote(label))
            commits_by_label.setdefault(label or folder, commit)
        return list(commits_by_label.values())

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first, excluding compaction commits."""
        return [
            commit.label
            for commit in self.writes()
            if commit.label and commit.mode != "merge"
        ]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def current_folders(self) -> list[str]:
        """Return the latest snapshot's folders: exactly one after `replace` or `compact`."""
        return self._folders(self._in_force())

    def superseded_folders(self) -> list[str]:
        """Return the folders that a retention job may delete once no readers are using them."""
        commits = self.writes()
        return sorted(
            set(self._folders(commits)) - set(self._folders(_in_force(commits)))
        )

    @property
    def _markers(self) -> str:
        return f"{self.path}/_finished"

    @property
    def _bucket(self) -> str:
        dtypes = {
            name: self.schema[name].dataType.simpleString() for name in self.index
        }
        cast_exprs = ", ".join(
            f"CAST({name} AS {dtype})" for name, dtype in dtypes.items()
        )
        return f"int(pmod(xxhash64({cast_exprs}), {NUM_BUCKETS}))"

    def _folders(self, commits: list[Commit]) -> list[str]:
        return [f"{self.path}/{commit.folder}" for commit in commits]

    def _in_force(self, before: str | None = None) -> list[Commit]:
        commits = self.writes()
        labels = [commit.label for commit in commits]
        return _in_force(
            commits[: labels.index(before)] if before in labels else commits
        )

    def _content(self, commits: list[Commit], condition: str) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.schema)
        current_df = self._not_overridden(commits, condition)
        return current_df.filter("_cleared IS NULL").drop(
            "_write", "_cleared", "_bucket"
        )

    def _not_overridden(self, commits: list[Commit], condition: str) -> DataFrame:
        """Return the rows and tombstones in `commits` that no later upsert in them supersedes."""
        storage_schema = schemas.schema(
            self.schema,
            _write=schemas.LONG,
            _cleared=schemas.BOOLEAN,
            _bucket=schemas.INT,
        )

        def scan_commits(subset: list[Commit]) -> DataFrame:
            return (
                self.spark.read.schema(storage_schema)
                .parquet(*self._folders(subset))
                .filter(condition)
            )

        if not self.key and any(commit.mode == "upsert" for commit in commits):
            raise ValueError(
                f"{self.path} holds upserts and can only be read with its key"
            )
        if not (
            upserts := [commit for commit in commits[1:] if commit.mode == "upsert"]
        ):
            return scan_commits(commits)
        latest_versions = (
            scan_commits(upserts)
            .groupBy(*self.key)
            .agg(*aliased_columns(_newest="max(_write)"))
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            joined_df = skew_safe_join(df, latest_versions, self.key, "left")
            return joined_df.filter("coalesce(_write, 0) >= coalesce(_newest, 0)").drop(
                "_newest"
            )

        upsert_bytes = sum(
            files.size(self.spark, folder) for folder in self._folders(upserts)
        )
        if upsert_bytes <= MAX_UPSERT_BYTES_WITHOUT_PREFILTER:
            return drop_superseded(scan_commits(commits))
        # Too many keys to broadcast: prefilter to avoid shuffling the whole table on every read.
        candidates, unmatched_df = prefilter_by_keys(
            scan_commits(commits), scan_commits(upserts), self.key
        )
        return drop_superseded(candidates).unionByName(unmatched_df)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` so that each output file covers a range of buckets."""
        return (
            df.repartitionByRange(*aliased_columns(_bucket=self._bucket))
            if self.index
            else df
        )

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        commits = self.writes()
        if label and any(commit.label == label for commit in commits):
            return
        while to_compact := _select_commits_to_compact(_in_force(commits)):
            compacted_df = self._clustered(self._not_overridden(to_compact, "true"))
            self._commit(
                compacted_df,
                commits[-1].number + 1,
                "merge",
                "-".join(map(_get_folder_id, to_compact)),
            )
            commits = self.writes()
        number = commits[-1].number + 1 if commits else 1
        if self.key and mode != "replace":
            df = with_sql_columns(df, _write=f"{number}L")
        self._commit(df, number, mode, label)

    def _commit(self, df: DataFrame, number: int, mode: str, label: str) -> None:
        folder = uuid4().hex
        if self.index:
            df = with_sql_columns(df, _bucket=self._bucket).sortWithinPartitions(
                "_bucket"
            )
        df.write.parquet(f"{self.path}/{folder}", compression="zstd")
        marker = f"{number:08d}.{mode}.{folder}.{quote(label, safe='')}"
        files.create_marker(self.spark, f"{self._markers}/{marker}")


def _get_folder_id(write: Commit) -> str:
    return write.folder[:_FOLDER_ID_LENGTH]


def _in_force(commits: list[Commit]) -> list[Commit]:
    """Return the active commits that make up the snapshot.

    A compaction commit replaces the folders listed in its label only if all are still active.
    """
    active_commits = []
    for commit in commits:
        if commit.mode != "merge":
            active_commits = (
                [commit] if commit.mode == "replace" else [*active_commits, commit]
            )
            continue
        folder_ids = commit.label.split("-")
        sources = [
            active for active in active_commits if _get_folder_id(active) in folder_ids
        ]
        if len(sources) == len(folder_ids):
            first = sources[0]
            active_commits[active_commits.index(first)] = commit._replace(
                mode=first.mode, level=first.level + 1
            )
            active_commits = [
                active for active in active_commits if active not in sources
            ]
    return active_commits


def _select_commits_to_compact(active_commits: list[Commit]) -> list[Commit]:
    """Return the first `FOLDERS_PER_MERGE` consecutive commits of equal mode and level, if any."""
    for start in range(len(active_commits) - FOLDERS_PER_MERGE + 1):
        candidates = active_commits[start : start + FOLDERS_PER_MERGE]
        if len({(commit.mode, commit.level) for commit in candidates}) == 1:
            return candidates
    return []


def _coalesce_bucket_ranges(buckets: list[int]) -> list[tuple[int, int]]:
    """Group ascending `buckets` into up to `MAX_PUSHED_RANGES` ranges, split at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    boundaries = (
        [0, *sorted(indices_by_gap[: MAX_PUSHED_RANGES - 1]), len(buckets)]
        if buckets
        else []
    )
    return [
        (buckets[start], buckets[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions involving it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
