"""Test ML models for holdout accuracy, label leakage and edge-case handling."""

import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from forecourt import Datasets, schemas
from forecourt.functions.sql import with_sql_columns
from forecourt.functions.times import is_before
from forecourt.learning.fair_price import predict_fair_price
from forecourt.learning.missing_make import predict_missing_make
from forecourt.learning.review_outcome import predict_review_outcome
from forecourt.learning.segments import cluster_vehicles
from forecourt.operators.model_names import canonical_model_names
from forecourt.queries import catalog, plain_sql, pricing, suggestions
from tests.builders import (
    ad,
    bag,
    make_datasets,
    make_review,
    make_df,
    collect_sorted,
    create_isolated_session,
)
from tests.compare import run_sql

CUTOFF = "2024-10-01"
PAST = datetime(2024, 9, 30)
LATER = datetime(2024, 10, 1)


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(plain_sql.render_sql(name), data_dir).to_pandas()


def vehicles(spark, rows):
    rows_with_vin = [{"vin": str(i), **row} for i, row in enumerate(rows)]
    return make_df(spark, schemas.ACCEPTED_LISTING, rows_with_vin)


@pytest.mark.parametrize(
    "name", [n for n in catalog() if n.startswith(("learn_", "canonical_"))]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert catalog()[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize("name", ["canonical_model_names", "approx_frequent_vins"])
def test_results_are_the_same_with_ansi_mode_off(spark, awkward_dir, name):
    non_ansi_session = create_isolated_session(
        spark, {"spark.sql.ansi.enabled": "false"}
    )
    assert bag(catalog()[name](non_ansi_session, awkward_dir)) == bag(
        catalog()[name](spark, awkward_dir)
    )


def test_fair_price_outperforms_median_baseline(spark, sample_dir):
    inventory_pdf = run_reference_query("consumer_inventory", sample_dir)
    train_mask = inventory_pdf.posting_date < CUTOFF
    predictions_pdf = pricing.learn_fair_price(spark, sample_dir).toPandas()
    assert sorted(predictions_pdf.vin) == sorted(inventory_pdf.vin[~train_mask])
    model_error = (
        np.log(predictions_pdf.fair_price / predictions_pdf.listing_price)
        .abs()
        .median()
    )
    median_price = inventory_pdf.listing_price[train_mask].median()
    baseline_error = np.log(median_price / predictions_pdf.listing_price).abs().median()
    assert model_error <= 0.4 * baseline_error


def test_fair_price_has_no_label_leakage(spark, awkward_dir):
    inventory_df = Datasets.read(spark, awkward_dir).consumer_inventory
    is_train = is_before("posting_date", CUTOFF)
    perturbed_df = with_sql_columns(
        inventory_df, listing_price=f"if({is_train}, listing_price, 7)"
    ).repartition(5)
    predictions = collect_sorted(
        predict_fair_price(inventory_df, CUTOFF), "vin", "fair_price"
    )
    assert (
        collect_sorted(predict_fair_price(perturbed_df, CUTOFF), "vin", "fair_price")
        == predictions
    )
    assert predictions and all(0 < price < np.inf for _, price in predictions)


def test_fair_price_with_zero_or_one_training_row(spark):
    unseen_vehicle = {
        "listing_price": 1,
        "make": "Unseen",
        "year": -5,
        "mileage": 10**15,
    }
    inventory_df = vehicles(
        spark, [unseen_vehicle, {"listing_price": 9000, "posting_date": PAST}]
    )
    assert collect_sorted(predict_fair_price(inventory_df, CUTOFF)) == [
        ("0", 1, pytest.approx(9000, abs=0.02))
    ]
    assert collect_sorted(
        predict_fair_price(vehicles(spark, [unseen_vehicle]), CUTOFF)
    ) == [("0", 1, None)]


def test_make_predictions_meet_holdout_accuracy_threshold(spark, sample_dir):
    staged_pdf = run_reference_query("stage_listings", sample_dir)
    staged_pdf = staged_pdf[staged_pdf.model.fillna("").str.strip(" ") != ""]
    staged_pdf = staged_pdf.assign(
        label=staged_pdf.make.fillna("").str.strip(" ").str.upper()
    )
    scoring_pdf = staged_pdf[
        (staged_pdf.label == "") | ~(staged_pdf.posting_date < CUTOFF)
    ]
    predictions_pdf = (
        suggestions.learn_missing_make(spark, sample_dir).toPandas().set_index("model")
    )
    holdout_pdf = scoring_pdf[scoring_pdf.label != ""]
    rows_per_model = predictions_pdf.labelled_rows + predictions_pdf.unlabelled_rows
    assert dict(rows_per_model) == dict(scoring_pdf.model.value_counts())
    assert predictions_pdf.labelled_rows.sum() == len(holdout_pdf)
    assert predictions_pdf.confidence.between(0, 1).all()
    assert (
        holdout_pdf.model.map(predictions_pdf.suggested_make) == holdout_pdf.label
    ).mean() >= 0.95


def test_predicts_makes_for_typos_and_unseen_text_from_training_labels_only(spark):
    train_rows = [("ford", "mustang sport")] * 3 + [("kia", "sorento sport")] * 2
    holdout_rows = [
        ("audi", "sorentto sport"),
        (None, "kia zzz"),
        (" ", "???"),
        ("audi", " "),
    ]
    ads = [
        ad(1, manufacturer=make, model=model, posting_date=PAST)
        for make, model in train_rows
    ]
    ads += [
        ad(2, manufacturer=make, model=model, posting_date=LATER)
        for make, model in holdout_rows
    ]
    staged_df = make_datasets(spark, ads).stage_listings
    assert collect_sorted(
        predict_missing_make(staged_df, CUTOFF).drop("confidence")
    ) == [
        ("???", 0, 1, "FORD"),
        ("Kia Zzz", 0, 1, "KIA"),
        ("Sorentto Sport", 1, 0, "KIA"),
    ]
    untrained_predictions_df = predict_missing_make(staged_df, "2000-01-01")
    assert bag(untrained_predictions_df, "suggested_make", "confidence") == {
        (None, None): 5
    }


def test_review_outcome_meets_holdout_auc_threshold(spark, sample_dir):
    predictions_pdf = suggestions.learn_review_outcome(spark, sample_dir).toPandas()
    latest_reviews_pdf = run_reference_query(
        "latest_review_per_listing", sample_dir
    ).set_index("listing_id")
    labels = latest_reviews_pdf.approval_status.map(
        {"rejected": 1, "approved": 0, "updated": 0}
    )
    train_ids = set(
        latest_reviews_pdf.index[
            labels.notna() & (latest_reviews_pdf.reviewed_at < CUTOFF)
        ]
    )
    queued_ids = set(run_reference_query("audit_queue", sample_dir).listing_id.dropna())
    assert sorted(predictions_pdf.listing_id) == sorted(queued_ids - train_ids)
    assert predictions_pdf.label.equals(predictions_pdf.listing_id.map(labels))

    holdout_pdf = predictions_pdf.dropna()
    ranks = holdout_pdf.reject_probability.rank()
    is_rejected = holdout_pdf.label == 1
    auc = (ranks[is_rejected].mean() - (is_rejected.sum() + 1) / 2) / (
        ~is_rejected
    ).sum()
    assert auc >= 0.7


def test_review_outcome_has_no_label_leakage(spark, awkward_dir):
    datasets = Datasets.read(spark, awkward_dir)
    status_expr = (
        f"if(reviewed_at >= TIMESTAMP_NTZ '{CUTOFF}', 'rejected', approval_status)"
    )
    predictions = [
        collect_sorted(
            predict_review_outcome(datasets.graded, reviews_df, CUTOFF).drop("label")
        )
        for reviews_df in (
            datasets.listing_reviews,
            with_sql_columns(datasets.listing_reviews, approval_status=status_expr),
        )
    ]
    assert predictions[0] == predictions[1]
    assert predictions[0] and all(
        0 <= probability <= 1 for _, probability in predictions[0]
    )


def test_review_outcome_with_zero_or_one_training_row(spark):
    ads = [ad(1, price=0), ad(2, vin=None), ad(3)]
    datasets = make_datasets(spark, ads, [make_review(1, "rejected", PAST)])
    input_dfs = datasets.graded, datasets.listing_reviews
    assert collect_sorted(predict_review_outcome(*input_dfs, CUTOFF)) == [
        (2, None, pytest.approx(1, abs=0.01))
    ]
    assert collect_sorted(predict_review_outcome(*input_dfs, "2000-01-01")) == [
        (1, 1, None),
        (2, None, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_clustering_has_low_inertia_and_assigns_most_vehicles_to_nearest_centroid(
    spark, request, tables
):
    segments_pdf = pricing.learn_vehicle_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = np.column_stack(
        [np.log(segments_pdf.listing_price), segments_pdf.year, segments_pdf.mileage]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(segments_pdf.segment)) == list(range(8))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[range(len(features)), segments_pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )


def test_clustering_groups_identical_vehicles_and_excludes_implausible_rows(spark):
    rows = [
        {"listing_price": price, "year": 2015, "mileage": 0}
        for price in (900, 900, 5000, 499)
    ]
    segments_df = cluster_vehicles(vehicles(spark, rows))
    assert collect_sorted(segments_df, "listing_price", "segment") == [
        (900, 0),
        (900, 0),
        (5000, 1),
    ]
    assert collect_sorted(cluster_vehicles(vehicles(spark, rows[:1])), "segment") == [
        (0,)
    ]


# Synthetic cases with deliberate typos: (make, model) -> (count, canonical model, match type).
SPELLINGS = {
    ("ford", "f-150"): (30, "F-150", "name"),
    ("ford", "f150 sport"): (3, "F-150", "name"),
    ("ford", "2014 ford f-150"): (1, "F-150", "name"),
    ("ford", "f150sport"): (1, "F-150", "run_together"),
    ("ford", "f-250"): (1, "F-250", "name"),
    ("ford", "f-1500"): (1, "F-1500", "name"),
    ("ford", "mustang"): (20, "Mustang", "name"),
    ("ford", "mustang sport low miles!!"): (2, "Mustang", "name"),
    ("ford", "mustnag"): (1, "Mustang", "typo"),
    ("ford", "musstang sport"): (1, "Mustang", "typo"),
    ("ford", "$99 a month mustang"): (1, "Mustang", "mention"),
    ("ford", "n/a"): (2, None, None),
    ("ford", "?"): (1, None, None),
    ("jeep", "grand cherokee"): (12, "Grand Cherokee", "name"),
    ("jeep", "grand wagoneer sport"): (2, "Grand Wagoneer", "name"),
    ("jeep", "garnd cherokee"): (1, "Grand Cherokee", "typo"),
    ("jeep", "** grand cherokee **"): (1, "Grand Cherokee", "mention"),
    ("jeep", "mustnag sport"): (1, "Mustnag", "name"),
    ("kia", "sedona"): (20, "Sedona", "name"),
    ("kia", "sedova"): (2, "Sedova", "name"),
    **{
        (make, "every model"): (1, None, None)
        for make in ("b", "c", "d", "e", "f", "g")
    },
}


def test_maps_model_variants_to_canonical_names(strained):
    ads = [
        ad(1, manufacturer=make, model=model)
        for (make, model), (count, *_) in SPELLINGS.items()
        for _ in range(count)
    ]
    ads += [ad(1, model=None), ad(1, manufacturer=" ")]
    mappings = collect_sorted(
        canonical_model_names(make_datasets(strained, ads).repair_make_model)
    )
    assert len(mappings) == len(SPELLINGS)
    actual = {
        (make.lower(), text.lower()): (n, name, match_type)
        for make, text, name, match_type, n in mappings
    }
    assert actual == SPELLINGS


def test_canonical_models_have_low_cardinality_and_high_coverage(spark, large_dir):
    mappings_pdf = suggestions.canonical_model_names(spark, large_dir).toPandas()
    matched_pdf = mappings_pdf.dropna()
    assert not mappings_pdf.duplicated(["make", "model"]).any()
    assert matched_pdf.listings.sum() >= 0.97 * mappings_pdf.listings.sum()
    assert (
        matched_pdf.groupby(["make", "canonical_model"]).ngroups
        <= len(mappings_pdf) / 15
    )


def get_canonical_models(
    spark, counts: dict[tuple[str, str], int]
) -> dict[tuple[str, str], str]:
    rows = [(make, model, "accepted", count) for (make, model), count in counts.items()]
    counts_df = spark.createDataFrame(
        rows, "make string, model string, model_quality_status string, n int"
    )
    mappings = canonical_model_names(
        with_sql_columns(counts_df, n="explode(sequence(1, n))")
    ).collect()
    return {(row.make.lower(), row.model): row.canonical_model for row in mappings}


def test_wrong_makes_and_typos_do_not_drop_or_merge_frequent_models(spark):
    long_name = "super" * 9
    expected = {
        ("ford", "mustang"): "Mustang",
        ("jeep", "grand cherokee"): "Grand Cherokee",
        ("jeep", "grand wagoneer"): "Grand Wagoneer",
        ("mazda", "rx7"): "Rx7",
        ("kia", long_name): long_name.title(),
    }
    counts = dict.fromkeys(expected, 2000) | {
        (make, f"{text} sport"): 200 for make, text in expected
    }
    # About 1% of each model's listings have the wrong make, and a similar share have a typo.
    counts |= {(f"stray {n}", text): 1 for _, text in expected for n in range(20)}
    counts |= {
        (make, text[:n] + text[n + 1 :]): 5 for make, text in expected for n in range(4)
    }
    counts |= {
        ("mazda", "rx7"): 2000,
        ("jep", "gand cherokee"): 1,
        ("mazda", "rx7sport"): 100,
    }
    actual = get_canonical_models(spark, counts)
    expected |= {
        ("mazda", "rx7sport"): "Rx7",
        ("kia", long_name[1:]): long_name.title(),
    }
    assert {spelling: actual[spelling] for spelling in expected} == expected


def test_fair_price_uses_every_categorical_level(spark):
    fuels = enumerate(f"fuel {n}" for n in range(8) for _ in range(60 - n))
    ads = [
        ad(n, fuel=fuel, price=20_000 if fuel == "fuel 7" else 10_000)
        for n, fuel in fuels
    ]
    ads += [ad(-n, fuel=f"fuel {n}", posting_date=LATER) for n in (6, 7)]
    predictions_df = predict_fair_price(
        make_datasets(spark, ads).consumer_inventory, CUTOFF
    )
    assert dict(collect_sorted(predictions_df, "vin", "fair_price")) == pytest.approx(
        {"V-6": 10_000, "V-7": 20_000}, rel=0.02
    )


def test_clustering_warns_when_max_spread_is_exceeded(spark):
    inventory_df = make_datasets(
        spark, [ad(n, odometer=n) for n in range(40)]
    ).consumer_inventory
    with pytest.warns(UserWarning, match="spread"):
        segments_df = cluster_vehicles(
            inventory_df, segments=2, max_spread=0.1, attempts=2
        )
    assert set(bag(segments_df, "segment")) == {(0,), (1,)}
