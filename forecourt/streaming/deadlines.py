"""Track whether listings flagged for price or mileage are reviewed within the deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt import schemas
from forecourt.functions import quality
from forecourt.functions.sql import with_sql_columns
from forecourt.functions.times import hours_interval
from forecourt.operators.cleaning import exclude_titles
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.ordered import Running, with_window_measures
from forecourt.streaming.job import StreamJob, create_foreach_batch_writer

EVENTS = schemas.schema(
    listing_id=schemas.LONG, happened=schemas.TIMESTAMP, is_decision=schemas.BOOLEAN
)
OUTCOMES = schemas.schema(
    listing_id=schemas.LONG,
    loaded_at=schemas.TIMESTAMP,
    decided_at=schemas.TIMESTAMP,
    overdue=schemas.BOOLEAN,
)


class ReviewDeadlines(StreamJob):
    """Matches each load of a flagged listing to its first decision within the deadline.

    A listing is considered overdue until such a decision arrives. Both streams are appended to one
    event log, and each micro-batch recomputes its listings' outcomes from their full event history,
    so the result doesn't depend on arrival order.
    """

    STREAMED_TABLES = ("raw_listings", "listing_reviews")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline_hours: int = 168,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self._deadline_hours = deadline_hours
        self._events = self.table("events", EVENTS, index=["listing_id"])
        self._outcomes = self.table("outcomes", OUTCOMES, ["listing_id"])

    def writers(
        self, listings: DataFrame, reviews: DataFrame
    ) -> dict[str, DataStreamWriter]:
        price_status = quality.classify_price("price", self.rules)
        mileage_status = quality.classify_mileage(
            "odometer", self.rules.suspicious_mileage
        )
        load_events = (
            exclude_titles(listings, self.rules)
            .filter(
                f"{quality.is_not_accepted(price_status)} OR {quality.is_not_accepted(mileage_status)}"
            )
            .selectExpr(
                "id AS listing_id", "loaded_at AS happened", "false AS is_decision"
            )
        )
        decision_events = reviews.filter(quality.IS_DECIDED).selectExpr(
            "listing_id", "reviewed_at AS happened", "true AS is_decision"
        )
        return {
            "outcomes": create_foreach_batch_writer(
                load_events.unionByName(decision_events).dropna(), self._store
            )
        }

    def result(self) -> DataFrame:
        return self._outcomes.read()

    def _store(self, batch_df: DataFrame, label: str) -> None:
        self._events.append(batch_df.distinct(), label)
        new_events = self._events.written(label)
        history = self._events.lookup(new_events, before=label)
        self._outcomes.upsert(
            compute_deadline_outcomes(
                new_events.unionByName(history), self._deadline_hours
            ),
            label,
        )


def compute_deadline_outcomes(events: DataFrame, deadline_hours: int) -> DataFrame:
    """Compute each load event's outcome, using a descending window to find its next decision."""
    windowed_df = with_window_measures(
        events.distinct(),
        ["listing_id"],
        ["happened", "is_decision"],
        descending=True,
        next_decision=Running("min", "if(is_decision, happened, NULL)"),
    )
    within_deadline = f"next_decision <= happened + {hours_interval(deadline_hours)}"
    outcomes = windowed_df.filter("NOT is_decision").selectExpr(
        "listing_id",
        "happened AS loaded_at",
        f"if({within_deadline}, next_decision, NULL) AS decided_at",
    )
    return with_sql_columns(outcomes, overdue="decided_at IS NULL")
