"""Full build of the audit queue, quarantine, history and inventory from the three source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.functions.digests import row_digest
from forecourt.functions.sql import (
    with_sql_columns,
    case_when,
    literal,
    aliased_columns,
    struct,
)
from forecourt.operators import cleaning, inventory, review
from forecourt.plans.datasets import Datasets, project_grading_stage
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.scale.sieve import prefilter_by_keys
from forecourt.sources import files
from forecourt.sources.published import publish_table, publish_view
from forecourt.sources.review_store import ReviewStore
from forecourt.sources.scratch import materialize
from forecourt.sources.stored import create_empty_df
from forecourt.sources.tables import STORED_PREFIX, scan, to_sql_identifier, table_path


@dataclass(frozen=True)
class Sources:
    """Locations of the three source tables, each in a form that `scan` accepts."""

    listings: str
    manufacturers: str
    reviews: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "Sources":
        """Return the source table locations under `data_dir`."""
        names = ("raw_listings", "manufacturers", "listing_reviews")
        return cls(*(table_path(data_dir, name) for name in names))

    def read(self, spark: SparkSession, rules: Rules = DEFAULT_RULES) -> Datasets:
        """Return lazy datasets over these sources. Fails if a source lacks a declared column."""
        return Datasets(
            scan(spark, self.listings, schemas.RAW_LISTINGS),
            scan(spark, self.manufacturers, schemas.MANUFACTURERS),
            scan(spark, self.reviews, schemas.REVIEWS),
            rules,
        )


def build_all_datasets(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Build the nine datasets, publish each as a view under its name, and return them by name.

    The sources are not modified. With `database`, all nine also get persistent catalog entries.
    """
    datasets = sources.read(spark, rules)
    if database:
        location = literal(files.qualify_path(spark, f"{output_dir}/database"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    published = publish_datasets(datasets, output_dir, database)
    if database:
        _register_staging(datasets, sources.listings, output_dir, database)
    return {name: publish_view(df, name) for name, df in published.items()}


def publish_datasets(
    datasets: Datasets, output_dir: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Publish the build's tables as Parquet under `output_dir`/NAME and return all nine datasets.

    The raw listings are read, repaired and graded once, into a table that feeds downstream steps.
    The inventory is replaced last, so until then shoppers see the previous version.
    """

    def publish(name: str, df: DataFrame) -> DataFrame:
        return publish_table(
            df, f"{output_dir}/{name}", database and f"{database}.{name}"
        )

    graded = publish("graded", datasets.graded)
    grading_stages = {
        "repair_make_model": project_grading_stage(graded, "model_quality_status"),
        "grade_price": project_grading_stage(graded, "price_quality_reason"),
        "grade_mileage": project_grading_stage(graded, "mileage_quality_status"),
    }
    queue = publish(
        "audit_queue",
        review.audit_queue(graded, datasets.listing_reviews, datasets.rules),
    )
    quarantine = publish("quarantine_rejected", review.quarantine_rejected(queue))
    resolved = review.resolve_reviews(queue, datasets.rules)
    if database:
        resolved = publish("resolve_reviews", resolved)
        for name, df in grading_stages.items():
            query = f"SELECT {', '.join(df.columns)} FROM {database}.graded"
            df.sparkSession.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    history = publish("listing_fact", inventory.listing_fact(graded, resolved))
    vehicles = publish(
        "consumer_inventory", inventory.consumer_inventory(history, datasets.rules)
    )
    return {
        "stage_listings": datasets.stage_listings,
        **grading_stages,
        "audit_queue": queue,
        "quarantine_rejected": quarantine,
        "resolve_reviews": resolved,
        "listing_fact": history,
        "consumer_inventory": vehicles,
    }


def _register_staging(
    datasets: Datasets, source: str, output_dir: str, database: str
) -> None:
    """Register staging as a view, materializing it first if a row-wise query cannot express it."""
    spark = datasets.raw_listings.sparkSession
    view_name = f"{database}.stage_listings"
    if source.startswith(STORED_PREFIX) or datasets.rules.latest_load_only:
        publish_table(
            datasets.stage_listings, f"{output_dir}/staged", f"{database}.staged"
        )
        query = f"SELECT * FROM {database}.staged"
    else:
        query = cleaning.build_staging_sql(
            to_sql_identifier(spark, source), datasets.rules
        )
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def rebuild_inventory(
    raw: DataFrame,
    manufacturers: DataFrame,
    reviews: ReviewStore,
    inventory_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Republish the inventory with the current reviews and return the diff from the prior version."""
    spark = raw.sparkSession
    previous = create_empty_df(spark, schemas.ACCEPTED_LISTING)
    if files.exists(spark, inventory_path):
        previous = materialize(scan(spark, inventory_path, schemas.ACCEPTED_LISTING))
    vehicles = Datasets(raw, manufacturers, reviews.read(), rules).consumer_inventory
    return diff_inventory(previous, publish_table(vehicles, inventory_path))


def diff_inventory(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the vehicles 'added', 'changed' in any column or 'removed' between `old` and `new`."""
    changed = _join_and_classify_changes(old, new).filter("change_type != 'unchanged'")
    return changed.selectExpr(
        "vin",
        "change_type",
        "old.listing_id AS old_listing_id",
        "old.listing_price AS old_price",
        "new.listing_id AS new_listing_id",
        "new.listing_price AS new_price",
        "new.record_resolution",
    )


def inventory_with_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return all rows of `new` and those 'removed' from `old`, each with its `change_type`.

    Row digests are compared first to avoid shuffling most unchanged rows. Both inventories are
    read more than once, so they should be materialized.
    """
    candidate_vins = _find_candidate_changed_vins(old, new)
    candidates, non_candidates = prefilter_by_keys(new, candidate_vins, ["vin"])
    joined = _join_and_classify_changes(
        prefilter_by_keys(old, candidate_vins, ["vin"]).candidates, candidates
    )
    classified = joined.selectExpr("coalesce(new, old) AS shown", "change_type")
    unchanged = non_candidates.selectExpr(
        *schemas.ACCEPTED_LISTING.names, "'unchanged' AS change_type"
    )
    return classified.select("shown.*", "change_type").unionByName(unchanged)


def _find_candidate_changed_vins(old: DataFrame, new: DataFrame) -> DataFrame:
    digest = row_digest(schemas.ACCEPTED_LISTING.names)
    digests = old.selectExpr("vin", f"{digest} AS old", "NULL AS new").union(
        new.selectExpr("vin", "NULL", digest)
    )
    is_unchanged = "vin IS NOT NULL AND count(*) = 2 AND max(old) <=> max(new)"
    return (
        digests.groupBy("vin")
        .agg(*aliased_columns(same=is_unchanged))
        .filter("NOT same")
        .select("vin")
    )


def _join_and_classify_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    row_struct = struct(schemas.ACCEPTED_LISTING.names)
    joined = old.selectExpr("vin", f"{row_struct} AS old").join(
        new.selectExpr("vin", f"{row_struct} AS new"), "vin", "full"
    )
    change_types = {
        "added": "old IS NULL",
        "removed": "new IS NULL",
        "unchanged": "old <=> new",
    }
    return with_sql_columns(joined, change_type=case_when(change_types, "changed"))
