"""Upserts of CSV exports into a table holding the current version of every advertisement."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.functions.sql import with_sql_columns, literal, aliased_columns, struct
from forecourt.operators.cleaning import latest_load_per_listing
from forecourt.scale.splits import small_splits
from forecourt.sources.csv_load import COLUMNS, CsvLandingZone
from forecourt.sources.stored import StoredTable

# The advertisement schema plus audit columns: the last delivery to change the row, and its action.
CURRENT_ADVERTISEMENT = schemas.schema(
    schemas.ADVERTISEMENT, delivery=schemas.TEXT, merge_action=schemas.TEXT
)


class AdvertisementTable:
    """A stored table with one row per advertisement id, into which deliveries are upserted."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = StoredTable(
            spark, f"{folder}/advertisements", CURRENT_ADVERTISEMENT, ["id"]
        )

    def initialize(self, raw: DataFrame) -> None:
        """Seed the table with the latest load of each id in `raw`, unless it already exists."""
        if not self._table.writes():
            latest = latest_load_per_listing(raw)
            initial_rows = with_sql_columns(
                latest, delivery="string(NULL)", merge_action="string(NULL)"
            )
            with small_splits(self._spark):
                self._table.replace(initial_rows)

    def merge(self, delivery_id: str, export: DataFrame | str) -> None:
        """Upsert a CSV export, inserting new ids and updating existing rows that have changed.

        `export` is a DataFrame of records or a path to CSV files. The last record per id is kept.
        Only changed rows are written, atomically, so an interrupted merge leaves the table intact.
        """
        if self._table.has(delivery_id):
            return
        landing = self._landing(delivery_id)
        if isinstance(export, str):
            landing.load_files(export)
        else:
            landing.load(export)
        incoming = landing.listings.read().filter("id IS NOT NULL")
        row_struct = struct(COLUMNS[1:])
        latest = incoming.groupBy("id").agg(
            *aliased_columns(new=f"max_by({row_struct}, record_id)")
        )
        existing = self._table.lookup(incoming)
        changes = (
            latest.join(existing.selectExpr("id", f"{row_struct} AS old"), "id", "left")
            .filter("old IS DISTINCT FROM new")
            .selectExpr(
                "id",
                "new.*",
                f"{literal(delivery_id)} AS delivery",
                "if(old IS NULL, 'inserted', 'updated') AS merge_action",
            )
        )
        self._table.upsert(changes, delivery_id)

    def current(self) -> DataFrame:
        """Return the current version of every advertisement."""
        return self._table.read().selectExpr(*COLUMNS)

    def read(self, delivery_id: str) -> DataFrame:
        """Return all advertisements, each marked inserted, updated or unchanged by `delivery_id`."""
        action = f"if(delivery = {literal(delivery_id)}, merge_action, 'unchanged')"
        return self._table.read().selectExpr(*COLUMNS, f"{action} AS merge_action")

    def rejected_records(self, delivery_id: str) -> DataFrame:
        """Return the delivery's records that were rejected as malformed."""
        return self._landing(delivery_id).rejected.read().drop("record_id")

    def rows_without_id(self, delivery_id: str) -> DataFrame:
        """Return the delivery's rows that were skipped for a missing or unparseable id."""
        return self._landing(delivery_id).listings.read().filter("id IS NULL")

    def _landing(self, delivery_id: str) -> CsvLandingZone:
        return CsvLandingZone(
            self._spark, f"{self._folder}/deliveries/{quote(delivery_id, safe='')}"
        )
