import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from forecourt.llm import queries
from forecourt.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
    replace_random_words,
    prose,
)

# These insults and identity terms are made up for the tests.
INSULTS = ["grobnik", "slurf", "wazzle"]
IDENTITY_TERMS = ["fennish", "quorlians", "yttrites"]


def make_text_with_terms(seed, *term_lists):
    rng = random.Random(seed)
    return " ".join(
        [prose(seed, rng.randint(5, 60)), *map(rng.choice, term_lists), prose(-seed, 5)]
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scored_df = score_toxicity(make_documents(spark, enumerate(texts)), model)
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


@pytest.fixture(scope="module")
def insult_model(spark):
    rows = [(n, make_text_with_terms(n, *[INSULTS] * (n % 4 == 0))) for n in range(300)]
    labels = make_labels(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    return train(make_documents(spark, rows), labels)


@pytest.mark.parametrize(
    "toxic", [(0, 0, 0, 1), (0, 1, 1, 0)], ids=["both", "either but not both"]
)
def test_learns_term_interactions_even_when_not_linearly_separable(spark, toxic):
    cases = [(), (INSULTS,), (IDENTITY_TERMS,), (INSULTS, IDENTITY_TERMS)]
    texts = [make_text_with_terms(n, *cases[n % 4]) for n in range(2400)]
    labels = make_labels(spark, [(n, toxic[n % 4]) for n in range(2000)])
    model = train(make_documents(spark, enumerate(texts)), labels)
    assert (
        (score_texts(spark, model, texts[2000:]) >= 0.3) == np.tile(toxic, 100)
    ).mean() > 0.98


def test_learns_rare_insults_despite_many_toxic_near_duplicates(spark):
    base_text = f"{prose('popular', 900)} {INSULTS[0]}"
    texts = [make_text_with_terms(n, *[INSULTS] * (n < 40)) for n in range(600)]
    texts += [replace_random_words(base_text, n, 10) for n in range(300)]
    labels = make_labels(
        spark, [(n, int(not 40 <= n < 600)) for n in range(len(texts))]
    )
    model = train(
        make_documents(spark, enumerate(texts)),
        labels,
        TrainingConfig(telling_terms=50),
    )
    clean_score, toxic_score = score_texts(
        spark, model, [prose("long", 20_000), make_text_with_terms(-1, INSULTS[1:])]
    )
    assert clean_score < 0.3 < toxic_score


def test_scores_long_text_without_truncation(spark, insult_model):
    long_text = prose("long", 100_000)
    clean_score, toxic_score = score_texts(
        spark, insult_model, [long_text, f"{long_text} Grobnik!"]
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_save_and_load_preserves_scores(spark, insult_model, tmp_path):
    insult_model.save(spark, str(tmp_path / "model"))
    loaded = FactorizationMachine.load(spark, str(tmp_path / "model"))
    texts = [make_text_with_terms(1), make_text_with_terms(2, INSULTS)]
    assert score_texts(spark, loaded, texts) == pytest.approx(
        score_texts(spark, insult_model, texts)
    )


def test_handles_edge_case_rows(spark, odd_documents, insult_model):
    scored_df = score_toxicity(odd_documents, insult_model)
    assert scored_df.filter("score BETWEEN 0 AND 0.1 AND predicted = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        len(collect_multiset(scored_df.filter("coalesce(text, '') = ''"), "score")) == 1
    )
    assert_input_columns_preserved(scored_df, odd_documents, ["score", "predicted"])
    assert_input_columns_preserved(
        drop_toxic(odd_documents, insult_model), odd_documents, []
    )

    labels = [(1, 1), (2, None), (None, 1), (4, 0), (4, 1), (5, 0), (8, 7), (9, 1)]
    model = train(odd_documents, make_labels(spark, labels), TrainingConfig(steps=20))
    scored_df = score_toxicity(odd_documents, model)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)


def test_handles_empty_training_and_scoring_input(spark, no_documents, insult_model):
    untrained = train(no_documents, make_labels(spark, [(1, 1)]))
    assert list(score_texts(spark, untrained, ["", "slurf"])) == [0, 0]
    assert score_toxicity(no_documents, insult_model).count() == 0


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    labels, documents = (
        queries.read_table(spark, sample_dir, t) for t in ("labels", "documents")
    )
    flipped = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    documents.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before_df, after_df = (
        queries.toxicity_scores(spark, data_dir) for data_dir in (sample_dir, tmp_path)
    )
    assert collect_multiset(before_df, "*") == collect_multiset(after_df, "*")


def test_accuracy_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = collect_multiset(
        scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    # About 1 in 15 toxic labels in this table is label noise: the text has no toxic content.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )
