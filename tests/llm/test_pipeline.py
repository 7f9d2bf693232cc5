import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_multiset,
    make_documents,
    replace_random_words,
    prose,
)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus that exercises each pipeline stage. The insult is made up."""
    rows = [
        (n, prose(n, 300), "huge" if n < 150 else f"small {n % 5}") for n in range(200)
    ]
    rows += [(n, f"{prose(n, 300)} grobnik", "small 0") for n in range(1000, 1040)]
    rows += [(2000, rows[160][1].replace("k", "K"), "small 0")]
    rows += [(3000, replace_random_words(rows[170][1], 0, 2), "small 0")]
    labels = [(n, int(n >= 1000)) for n in [*range(0, 200, 2), *range(1000, 1030)]]
    data_dir = tmp_path_factory.mktemp("planted")
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def run_stages_separately(spark, docs, data_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_stages_remove_expected_documents_and_match_end_to_end_run(
    spark, planted_dir, tmp_path
):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    results = run_stages_separately(spark, docs, planted_dir, tmp_path)
    ids = [
        {n for (n,) in collect_multiset(df, "doc_id")}
        for df in (docs, *results.values())
    ]
    toxic, exact_dups, near_dups, downsampled, dropped_by_bpe = (
        before - after for before, after in zip(ids, ids[1:])
    )
    assert (toxic, exact_dups, near_dups, dropped_by_bpe) == (
        set(range(1000, 1040)),
        {160},
        {3000},
        set(),
    )
    assert downsampled < set(range(150)) and 70 < len(downsampled) < 90
    assert collect_multiset(results["bpe"], "round_trips") == {(True,): len(ids[-1])}
    pipeline_df = corpus_pipeline.run(spark, planted_dir)
    assert collect_multiset(pipeline_df, "doc_id", "n_tokens") == collect_multiset(
        results["bpe"], "doc_id", "n_tokens"
    )


def test_preserves_columns_of_edge_case_rows(
    spark, odd_documents, planted_dir, tmp_path
):
    *filtered_dfs, tokenized_df = run_stages_separately(
        spark, odd_documents, planted_dir, tmp_path
    ).values()
    assert all(df.schema == odd_documents.schema for df in filtered_dfs)
    assert [df.count() for df in filtered_dfs[:3]] == [12, 9, 9]
    assert collect_multiset(filtered_dfs[-1], "*") <= collect_multiset(
        odd_documents, "*"
    )
    assert collect_multiset(tokenized_df, "round_trips") == {
        (True,): filtered_dfs[-1].count()
    }


def test_handles_empty_input(spark, no_documents, planted_dir, tmp_path):
    results = run_stages_separately(spark, no_documents, planted_dir, tmp_path)
    assert [df.count() for df in results.values()] == [0] * 5
