"""The manually maintained manufacturer lookup table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.functions.csv_fields import DIALECT
from forecourt.sources.published import publish_table


def read_manufacturers_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the manufacturers CSV without deduplicating or trimming. Fails on a header mismatch."""
    reader = spark.read.schema(schemas.MANUFACTURERS).options(**DIALECT)
    return reader.csv(csv_path, header=True, enforceSchema=False, mode="FAILFAST")


def load_manufacturers(
    spark: SparkSession, csv_path: str, table_path: str
) -> DataFrame:
    """Overwrite the published lookup table with the contents of the CSV file and return it."""
    return publish_table(read_manufacturers_csv(spark, csv_path), table_path)
