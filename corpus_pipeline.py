"""Pipeline that turns raw documents into a cleaned, mixed and tokenized training stream.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last return a subset of their input rows with the same schema. Null text is treated as
empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from forecourt.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources to their quotas and interleave them. Null counts as its own source."""
    quotas = mixing.compute_temperature_quotas(docs)
    return mixing.build_mixed_stream(docs, quotas, slots=sum(quotas.values()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with `token_ids` and flag in `round_trips` whether decoding restores it."""
    vocabulary = bpe.Vocabulary.read(queries.VOCABULARY_FILE)
    return bpe.round_trip(docs, vocabulary).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each in the shared directory."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return queries.read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
