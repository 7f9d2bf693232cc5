"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "só", "tü", "vi", "zen", "dor", "ash"]
# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "key",
        "_key",
        "__key",
        "data",
        "piece",
        "content",
        "node",
        "count",
        "label",
        "ticket",
    ),
    *(
        "_place",
        "_source",
        "_spans",
        "_given",
        "_sequence",
        "_address",
        "size",
        "block",
        "slot",
    ),
    *(
        "Score",
        "shard",
        "rule",
        "host",
        "licenses",
        "token_ids",
        "kept_bytes",
        "odd.name`",
    ),
)


def prose(seed, num_words: int) -> str:
    """Generate deterministic random text. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


# (doc_id, text, source) rows covering nulls, empty and very long texts, and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t", "a"),
    (4, prose("repeated", 120), "b"),
    (4, prose("repeated", 120), "b"),
    (5, prose("one of two", 90), "a"),
    (5, prose("two of two", 90), None),
    (None, prose("no id", 100), "b"),
    (None, None, None),
    (-7, "nul \x00, emoji 🙂, 漢字 and İẞ", "a"),
    (2**62, prose("long", 150_000), "b"),
    (8, "z" * 30_000, "a"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    ids, texts, sources = list(zip(*((*row, "web")[:3] for row in rows))) or (
        (),
        (),
        (),
    )
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value "mine" for each name in `CLASHING_NAMES`."""
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_input_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, added_columns: Iterable[str]
) -> None:
    """Assert that `result_df` has exactly the columns of `input_df` plus `added_columns`.

    Also check, on the first row, that clashing columns outside `added_columns` are not overwritten.
    """
    added_columns = set(added_columns)
    assert sorted(map(str.lower, result_df.columns)) == sorted(
        {*map(str.lower, input_df.columns), *added_columns}
    )
    row = result_df.first().asDict()
    assert {
        row[name] for name in CLASHING_NAMES if name.lower() not in added_columns
    } == {"mine"}


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect `columns` and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))


def run_sql(query: str, **tables: DataFrame) -> pa.Table:
    """Run `query` in DuckDB against `tables`."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(query))
