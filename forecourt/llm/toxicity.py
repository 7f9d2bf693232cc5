"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each text is represented as a set of terms: its words and their stems. Every term has a weight and a
short vector of latent factors, and each pair of terms in a text adds the inner product of their
factors to the log-odds. An insult can therefore score low alone but high when a group is mentioned.

Spark hashes a bounded sample of labelled texts and selects the most discriminative terms. The model
is fitted on a bit-packed matrix of sampled texts by selected terms. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, xxhash64

from forecourt.functions.sql import aliased_columns
from forecourt.llm.arrays import (
    to_list_array,
    byte_lengths,
    run_start_mask,
    slice_by_size,
    mix64,
    split_batches,
)
from forecourt.llm.rows import valid_utf8_text
from forecourt.llm.words import Words, shingle_hashes
from forecourt.sources.scratch import materialize, scratch_scope

TERM_BITS = 40
STEM_LENGTHS = (5, 7)
DEDUP_SHINGLE_WORDS = 5
DEDUP_BANDS = 4
BYTES_PER_BLOCK = 1 << 19
# Overhead added to each text's size, to also bound the row count of a block of very short texts.
BYTES_PER_ROW = 1 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first three limit how much data is collected to the driver."""

    max_rows: int = 50_000
    """Maximum number of labelled rows to train on. Larger inputs are sampled by id hash."""
    telling_terms: int = 1024
    """Maximum number of terms selected for their association with the label."""
    frequent_terms: int = 256
    """Number of extra terms selected by frequency, which may matter through interactions alone."""
    min_evidence: float = 10.83
    """Minimum G statistic for a discriminative term. The default is significant at 0.1%."""
    factors: int = 8
    steps: int = 1500
    batch_rows: int = 256
    learning_rate: float = 0.1
    prior_strength: float = 0.5
    """L1 regularization strength, in units of one row's log-likelihood."""
    dropouts: tuple[float, ...] = (0, 0.5)
    """Candidate term dropout rates, applied to half of each batch. Dropout helps learn each insult
    independently but weakens interactions, so the rate is chosen on a 20% validation split."""
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: sorted term hashes, each with a weight and a row of latent factors."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary document-term matrix."""
        interactions = ((features @ self.factors) ** 2).sum(1) - features @ (
            self.factors**2
        ).sum(1)
        return (
            1 + np.tanh((self.bias + features @ self.weights + interactions / 2) / 2)
        ) / 2

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each of `texts`, which must be non-null."""
        scores = np.empty(len(texts))
        for rows in slice_by_size(byte_lengths(texts) + BYTES_PER_ROW, BYTES_PER_BLOCK):
            scores[rows] = self.probabilities(
                _term_presence_matrix(texts[rows], self.terms).astype(float)
            )
        # Round because the last digits of a matrix product depend on which rows share a block.
        return pa.array(scores.round(12))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        columns = {name: [values.ravel()] for name, values in vars(self).items()}
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorizationMachine":
        """Load a saved model."""
        row = spark.read.parquet(path).first()
        terms = np.array(row.terms, np.int64)
        factors = np.reshape(
            row.factors, (len(terms), len(row.factors) // max(len(terms), 1))
        )
        return cls(terms, np.array(row.weights), factors, np.array(row.bias))


def score_toxicity(
    documents: DataFrame, model: FactorizationMachine, threshold: float = 0.3
) -> DataFrame:
    """Add a document-level `score` in [0, 1] and `predicted` (1 if score >= `threshold`, else 0).

    The score depends only on the text, so identical texts get identical scores. Null or empty text
    is scored as having no terms. All rows are returned.
    """
    score_udf = arrow_udf(lambda texts: model.score(texts), "double")
    scored = documents.withColumn("score", score_udf(valid_utf8_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: FactorizationMachine, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    score_udf = arrow_udf(lambda texts: model.score(texts), "double")
    return documents.filter(score_udf(valid_utf8_text()) < threshold)


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model on the `documents` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Other labels and null ids are ignored. Rows are deduplicated by id, taking the maximum label and
    text, and near-duplicate texts count once. With no toxic examples, the model always scores 0.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="int(max(toxic))"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id", lit(config.seed)))
        .limit(config.max_rows)
    )
    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    with scratch_scope():
        sample = materialize(
            labelled.groupBy("doc_id", "label").agg(*aliased_columns(text="max(text)"))
        )
        sample = sample.join(
            broadcast(materialize(_deduplicate_sample_ids(sample))), "doc_id"
        )
        num_rows, num_positives = sample.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if not num_positives:
            empty = np.zeros(0)
            return FactorizationMachine(
                empty.astype(np.int64), empty, np.zeros((0, 0)), np.array([-np.inf])
            )
        terms = _select_terms(sample, num_rows, num_positives, config)
        packed_features, targets = _collect_packed_features(sample, terms)
    best_dropout = min(
        config.dropouts,
        key=lambda dropout: _validation_loss(
            terms, packed_features, targets, dropout, config
        ),
    )
    return _fit(terms, packed_features, targets, best_dropout, config)


def _deduplicate_sample_ids(sample: DataFrame) -> DataFrame:
    """Deduplicate per label with MinHash LSH, returning ids that are lowest in all their buckets.

    Otherwise, benign words from one heavily duplicated toxic text would outrank the real insults.
    """
    seeds = mix64(np.arange(2 * DEDUP_BANDS, dtype=np.uint64))[:, None] | 1

    def compute_band_hashes(shingles: np.ndarray) -> np.ndarray:
        signature = (seeds * shingles).min(1, initial=np.iinfo(np.uint64).max)
        return signature.reshape(DEDUP_BANDS, 2).sum(1).view(np.int64)

    def add_band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BYTES_PER_BLOCK):
            hashes, counts = shingle_hashes(batch["text"], DEDUP_SHINGLE_WORDS)
            bands = pa.array(
                map(compute_band_hashes, np.split(hashes, counts.cumsum()[:-1]))
            )
            yield batch.drop_columns("text").append_column("bands", bands)

    return (
        sample.mapInArrow(add_band_hashes, "doc_id long, label int, bands array<long>")
        .selectExpr("doc_id", "label", "posexplode(bands) AS (number, band)")
        .groupBy("label", "number", "band")
        .agg(*aliased_columns(doc_id="min(doc_id)"))
        .groupBy("doc_id")
        .count()
        .filter(f"count = {DEDUP_BANDS}")
        .select("doc_id")
    )


def _extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term hash) pairs as two parallel arrays."""
    words = Words(texts)
    hashes = np.stack([words.hashes(), *map(words.stem_hashes, STEM_LENGTHS)])
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    pairs = np.sort(
        (hashes >> 64 - TERM_BITS).view(np.int64) | doc_indices << TERM_BITS, axis=None
    )
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> TERM_BITS, pairs & (1 << TERM_BITS) - 1


def _term_presence_matrix(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Build a boolean document-term matrix over the terms in `vocabulary`."""
    doc_indices, terms = _extract_term_hashes(texts)
    # Nearly all terms are out of vocabulary, so prefilter on the low 16 bits before searching.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[terms.astype(np.uint16)])
    columns = np.minimum(
        np.searchsorted(vocabulary, terms[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[columns] == terms[candidates]
    features = np.zeros((len(texts), len(vocabulary)), bool)
    features[doc_indices[candidates[is_match]], columns[is_match]] = True
    return features


def _select_terms(
    sample: DataFrame, num_rows: int, num_positives: int, config: TrainingConfig
) -> np.ndarray:
    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BYTES_PER_BLOCK):
            doc_indices, terms = _extract_term_hashes(batch["text"])
            term_lists = to_list_array(
                terms, np.searchsorted(doc_indices, np.arange(len(batch) + 1))
            )
            yield pa.record_batch({"label": batch["label"], "terms": term_lists})

    def log_likelihood(successes: str, total: str) -> str:
        outcomes = successes, f"({total} - {successes})"
        return " + ".join(f"if({n} > 0, {n} * ln({n} / {total}), 0)" for n in outcomes)

    conditional_log_likelihoods = (
        log_likelihood("toxic", "texts"),
        log_likelihood(f"({num_positives} - toxic)", f"({num_rows} - texts)"),
    )
    g_statistic = f"2 * ({' + '.join(conditional_log_likelihoods)} - ({log_likelihood(str(num_positives), str(num_rows))}))"
    term_stats = materialize(
        sample.mapInArrow(extract_terms, "label int, terms array<long>")
        .selectExpr("label", "explode(terms) AS term")
        .groupBy("term")
        .agg(*aliased_columns(texts="count(*)", toxic="sum(label)"))
        .filter("texts > 1")
        .selectExpr("term", "texts", f"{g_statistic} AS evidence")
    )
    discriminative = term_stats.filter(col("evidence") >= config.min_evidence)
    discriminative = discriminative.orderBy(desc("evidence"), "term").limit(
        config.telling_terms
    )
    frequent = term_stats.orderBy(desc("texts"), "term").limit(config.frequent_terms)
    return np.unique(discriminative.union(frequent).toArrow()["term"].to_numpy())


def _collect_packed_features(
    sample: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's bit-packed term presence matrix and its labels, ordered by id."""

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BYTES_PER_BLOCK):
            packed_rows = [
                bytes(row)
                for row in np.packbits(
                    _term_presence_matrix(batch["text"], terms), axis=1
                )
            ]
            yield batch.drop_columns("text").append_column(
                "bits", pa.array(packed_rows, pa.binary())
            )

    table = sample.mapInArrow(
        pack_features, "doc_id long, label int, bits binary"
    ).toArrow()
    table = table.sort_by("doc_id")
    packed_features = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    return (
        packed_features.reshape(len(table), -(-len(terms) // 8)),
        table["label"].to_numpy(),
    )


def _validation_loss(
    terms: np.ndarray,
    packed_features: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    config: TrainingConfig,
) -> float:
    """Fit on a random 80% of the rows and return the log-loss on the held-out 20%."""
    is_holdout = np.random.default_rng(config.seed).permutation(len(labels)) % 5 == 4
    model = _fit(
        terms, packed_features[~is_holdout], labels[~is_holdout], dropout, config
    )
    probabilities = model.probabilities(
        np.unpackbits(packed_features[is_holdout], axis=1, count=len(terms))
    )
    return -np.log(
        np.where(labels[is_holdout], probabilities, 1 - probabilities) + 1e-6
    ).sum()


def _fit(
    terms: np.ndarray,
    packed_features: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize L1-regularized log-loss using Adam, with the learning rate decaying to zero."""
    rng = np.random.default_rng(config.seed)
    model = FactorizationMachine(
        terms,
        weights=np.zeros(len(terms), np.float32),
        factors=rng.normal(0, 0.05, (len(terms), config.factors)).astype(np.float32),
        bias=np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)], dtype=np.float32),
    )
    # Factors interact with every other term, so use a lower learning rate and a stronger penalty.
    param_groups = (model.bias, 1, 0), (model.weights, 1, 1), (model.factors, 0.1, 4)
    moments = [
        (np.zeros_like(values), np.zeros_like(values)) for values, _, _ in param_groups
    ]
    l1_penalty = config.prior_strength / len(labels)
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(labels), size=config.batch_rows)
        features = np.unpackbits(
            packed_features[batch_indices], axis=1, count=len(terms)
        ).astype(np.float32)
        features[::2] *= rng.random(len(terms)) >= dropout
        errors = (
            model.probabilities(features) - labels[batch_indices].astype(np.float32)
        ) / len(batch_indices)
        weight_grad = errors @ features
        raw_factor_grad = features.T @ (errors[:, None] * (features @ model.factors))
        gradients = (
            errors.sum(),
            weight_grad,
            raw_factor_grad - weight_grad[:, None] * model.factors,
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for (
            (values, lr_scale, l1_scale),
            gradient,
            (first_moment, second_moment),
        ) in zip(param_groups, gradients, moments):
            gradient = gradient + l1_scale * l1_penalty * np.sign(values)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            values -= (
                lr_scale
                * learning_rate
                * first_moment
                / (np.sqrt(second_moment) + 1e-3)
            )
    return model
