"""Persistent storage for review decisions."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.functions.quality import default_review_status
from forecourt.functions.sql import with_sql_columns
from forecourt.sources.stored import StoredTable, create_empty_df


class ReviewStore:
    """An append-only table of review decisions.

    Decisions are entered manually and cannot be recreated by a rebuild, so the store does not
    support updates or deletes. To revise a decision, append a new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, schemas.REVIEWS)

    def create(self) -> "ReviewStore":
        """Create the table if it doesn't exist."""
        if not self._table.writes():
            self._table.append(create_empty_df(self._table.spark, schemas.REVIEWS))
        return self

    def append(self, decisions: DataFrame, batch_label: str) -> bool:
        """Append `decisions` and return True, or return False if `batch_label` is already stored.

        Missing columns are stored as null, and a missing status defaults to 'pending'.
        """
        if unknown_columns := sorted(
            set(decisions.columns) - set(schemas.REVIEWS.names)
        ):
            raise ValueError(f"decisions have no columns {', '.join(unknown_columns)}")
        if self._table.has(batch_label):
            return False
        conformed_df = decisions.to(schemas.REVIEWS)
        status_expr = default_review_status("approval_status")
        self._table.append(
            with_sql_columns(conformed_df, approval_status=status_expr), batch_label
        )
        return True

    def read(self) -> DataFrame:
        """Return all stored decisions."""
        return self._table.read()
