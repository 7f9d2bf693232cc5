"""Queries that run each operator with production settings, given a session and a data directory.

The directory contains `documents`, `labels`, `pages` and `embeddings` as NAME.parquet. Where a
result can be expressed in SQL, a DuckDB reference query follows it, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from forecourt.llm import (
    bpe,
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    repeats,
    sharding,
    top_k,
    toxicity,
    url_filter,
)
from forecourt.llm.rows import text_or_empty
from forecourt.sources.tables import table_path

NUM_SHARDS = 24
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training stream that downweights large sources."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    quotas = mixing.compute_temperature_quotas(documents)
    return mixing.assign_mix_positions(
        documents, quotas, slots=sum(quotas.values())
    ).drop("text")


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing repeated passages of at least 400 bytes."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH normalized AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       row_number() OVER (equal_texts ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalized
WINDOW equal_texts AS (PARTITION BY text)
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    documents = read_table(spark, data_dir, "documents")
    checksummed = documents.select(
        "doc_id", "text", crc32(text_or_empty()).alias("text_crc32")
    )
    return sharding.assign_shards(checksummed, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the rules matching its URL or aliases."""
    pages = read_table(spark, data_dir, "pages")
    rules = url_filter.build_rule_table(spark, URL_RULES)
    classified = url_filter.classify_urls(
        pages, rules, url_filter.extract_alias_links(pages)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_rule"
    )


# Reference query for `url_verdicts`, valid only for pages without aliases.
DIRECT_URL_VERDICTS_SQL = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, vocabulary, packed=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantized inner product."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares and the ids of the matching sentences."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "sentence_ids")
