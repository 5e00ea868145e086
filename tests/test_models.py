"""Tests for model accuracy against simple baselines on held-out order lines, and for target leakage."""

import logging
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.samples import create_silver_df, make_silver_row
from tests.support import assert_same_table, create_df, shuffled_join_keys
from tierflow.functions.parsing import parse_date
from tierflow.plans.models import cancellation, forecast, pricing, queries
from tierflow.sources.datasets import dataset_path, order_report, silver_lines
from tierflow.sources.tables import publish

CUTOFF = queries.TRAIN_BEFORE


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def split_lines(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    lines = (
        pd.read_parquet(dataset_path(data_dir, "silver_lines"))
        .set_index("index")
        .sort_index()
    )
    lines["cancelled"] = lines.status.str.strip(" ").str.lower() == "cancelled"
    lines["kind"] = list(map(repr, zip(lines.fulfilment, lines.promotion_ids.isna())))
    is_train = pd.to_datetime(lines.date) < pd.Timestamp(CUTOFF)
    return lines[is_train], lines[~is_train]


def split_export(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    export = pd.read_parquet(dataset_path(data_dir, "order_report")).drop_duplicates()
    export = export[export.qty > 0].set_index("index").sort_index()
    date_parts = export.date.str.extract(r"^(?P<day>\d\d-\d\d)-(?P<year>\d\d)$")
    order_date = pd.to_datetime(
        "20" + date_parts.year + "-" + date_parts.day,
        format="%Y-%m-%d",
        errors="coerce",
    )
    is_train = (export.amount > 0) & (order_date < pd.Timestamp(CUTOFF))
    return export[is_train], export[~is_train]


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("index").sort_index()


def test_cancellation_risk_scores_all_holdout_lines_no_worse_than_baseline(
    spark, data_dir, caplog
):
    caplog.set_level(logging.INFO, "tierflow")
    train, holdout = split_lines(data_dir)
    scored = to_indexed_pandas(queries.cancellation_risk(spark, data_dir))

    assert list(scored.is_cancelled.items()) == list(holdout.cancelled.items())
    assert scored.cancel_probability.between(0, 1).all()
    assert "baseline" in caplog.text
    if len(holdout) >= 2000:
        baseline = holdout.kind.map(train.groupby("kind").cancelled.mean()).fillna(
            train.cancelled.mean()
        )
        scores = scored.cancel_probability
        labels = holdout.cancelled
        assert area_under_roc(scores, labels) >= area_under_roc(baseline, labels) - 0.01
        assert ((scores - labels) ** 2).mean() <= 1.02 * (
            (baseline - labels) ** 2
        ).mean()


def test_model_recovers_synthetic_cancellation_rates_and_gives_unseen_values_moderate_risk(
    spark, tmp_path
):
    rates = {"Tunic": 0.1, "Gown": 0.6}
    train = [
        make_silver_row(
            n, category=category, status="cancelled " if n < 1000 * rate else None
        )
        for category, rate in rates.items()
        for n in range(1000)
    ]
    holdout = [
        make_silver_row(0, category="TUNIC "),
        make_silver_row(1, category="Gown"),
        make_silver_row(2, category="New"),
        {"index": 3},
    ]

    model = cancellation.train_model(
        create_silver_df(spark, train), str(tmp_path / "model")
    )
    scores = to_indexed_pandas(
        cancellation.score_lines(model, create_silver_df(spark, holdout))
    ).cancel_probability

    assert list(scores[:2]) == pytest.approx(list(rates.values()), abs=0.02)
    assert scores[2:].between(0.2, 0.5).all()


def test_holdout_labels_do_not_leak_into_risk_scores(spark, awkward_dir, tmp_path):
    def predict_risk(df, model_name: str) -> pd.Series:
        return to_indexed_pandas(
            cancellation.assess_cancellation_risk(
                df, CUTOFF, str(tmp_path / model_name)
            )
        ).cancel_probability

    lines_df = silver_lines(spark, awkward_dir)
    status = when(col("date") < CUTOFF, col("status")).otherwise("Cancelled")
    altered_df = lines_df.withColumns(
        {"status": status, "courier_status": lit("Cancelled"), "qty": lit(0)}
    )
    assert predict_risk(altered_df, "altered").to_numpy() == pytest.approx(
        predict_risk(lines_df, "given").to_numpy()
    )
    assert (tmp_path / "given" / "metadata").is_dir()


def test_evaluation_gives_tied_scores_half_credit(spark):
    scored_df = create_df(
        spark,
        [(True, 0.5), (False, 0.5), (False, 0.25), (True, 1.0)],
        "is_cancelled",
        "risk",
    )
    assert cancellation.evaluate_scores(scored_df, ["risk"]) == {
        "risk": cancellation.EvaluationMetrics(3.5 / 4, 0.5625 / 4)
    }


def test_auc_is_exact_for_nearly_equal_scores(spark):
    rng = np.random.default_rng(0)
    scores = pd.Series(0.3 + rng.integers(0, 300, 2000) * 1e-9)
    labels = pd.Series(rng.random(2000) < 0.3)
    scored_df = create_df(spark, list(zip(labels, scores)), "is_cancelled", "risk")
    actual_auc = cancellation.evaluate_scores(scored_df, ["risk"])[
        "risk"
    ].area_under_roc
    assert actual_auc == pytest.approx(area_under_roc(scores, labels), abs=1e-12)


@pytest.mark.parametrize("lasts", [True, False])
def test_b2b_feature_is_selected_only_if_stable_over_training_period(spark, lasts):
    early_date = date(2024, 1, 1)
    late_date = date(2024, 1, 20)
    cancel_counts = {(early_date, True): 150, (late_date, True): 150 if lasts else 30}
    train = [
        make_silver_row(
            n,
            date=day,
            b2b=b2b,
            status="Cancelled" if n < cancel_counts.get((day, b2b), 30) else "Shipped",
        )
        for day in (early_date, late_date)
        for b2b in (True, False)
        for n in range(300)
    ]
    assert (
        "b2b" in cancellation.select_features(create_silver_df(spark, train), late_date)
    ) == lasts


def test_baseline_amount_uses_exact_median_without_shuffle_join(
    spark, generated_dir, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    train, holdout = split_export(generated_dir)
    export_df = order_report(spark, generated_dir).distinct()
    prices_df = publish(
        pricing.fit_price_model(
            export_df.where(col("index").isin(train.index.tolist()))
        ),
        str(tmp_path),
    )
    estimated = to_indexed_pandas(pricing.with_estimates(export_df, prices_df))

    unit_prices = train.amount / train.qty
    expected = holdout.qty * holdout.category.map(
        unit_prices.groupby(train.category).median()
    ).fillna(unit_prices.median())
    assert estimated.baseline_amount[holdout.index].to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-12
    )
    assert not shuffled_join_keys(pricing._with_prices(export_df, prices_df))


def test_amount_estimates_outperform_category_median_baseline(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "tierflow")
    train, holdout = split_export(data_dir)
    estimated = to_indexed_pandas(queries.amount_estimate(spark, data_dir))

    pd.testing.assert_series_equal(estimated.amount, holdout.amount)
    assert estimated.estimated_amount.between(0, np.inf, inclusive="neither").all()
    assert "baseline" in caplog.text
    priced = holdout[holdout.amount > 0]
    if len(priced) >= 1000:
        unit_prices = train.amount / train.qty
        baseline = priced.qty * priced.category.map(
            unit_prices.groupby(train.category).median()
        ).fillna(unit_prices.median())
        mae = (estimated.estimated_amount[priced.index] - priced.amount).abs().mean()
        assert mae <= 0.8 * (baseline - priced.amount).abs().mean()


def test_price_estimate_uses_most_specific_matching_level(spark, tmp_path):
    sales = [("COAT-M", "L1", "Coat", 900.0)] * 5 + [("COAT-M", "L1", "Coat", 9.0)]
    sales += [("COAT-XL", None, "Coat", 950.0)] * 9 + [
        ("CAPE-M", "L2", "Coat", 400.0)
    ] * 20
    sales += [("SOCK-S", None, "Socks", 50.0)] * 50
    train = [
        make_silver_row(0, sku=sku, asin=asin, category=category, amount=amount)
        for sku, asin, category, amount in sales
    ]
    holdout = [
        make_silver_row(0, sku="coat-m ", qty=2),
        make_silver_row(1, sku="COAT-XS"),
        make_silver_row(2, sku="RELISTED-M", asin="L1"),
        make_silver_row(3, sku=None, category="Coat"),
        make_silver_row(4, sku="", category=None),
    ]

    prices_df = publish(
        pricing.fit_price_model(create_silver_df(spark, train)), str(tmp_path)
    )
    estimated = to_indexed_pandas(
        pricing.with_estimates(create_silver_df(spark, holdout), prices_df)
    )

    assert list(estimated.estimated_amount) == [1800.0, 950.0, 900.0, 400.0, 50.0]
    assert list(estimated.baseline_amount) == [100.0, 50.0, 50.0, 400.0, 50.0]


def test_holdout_amounts_do_not_leak_into_estimates(spark, awkward_dir, tmp_path):
    export_df = order_report(spark, awkward_dir)
    altered_df = export_df.withColumn(
        "amount", when(parse_date(col("date")) < CUTOFF, col("amount")).otherwise(1.0)
    )
    assert_same_table(
        pricing.estimate_amounts(altered_df, CUTOFF, str(tmp_path / "altered")).drop(
            "amount"
        ),
        pricing.estimate_amounts(export_df, CUTOFF, str(tmp_path / "given")).drop(
            "amount"
        ),
    )


def test_forecast_matches_numpy_least_squares_fit(spark):
    start_date = date(2024, 1, 3)
    revenues = np.random.default_rng(2).uniform(-50, 900, 24).round(2)
    revenues[[4, 5, 17]] = 0
    rows = [
        make_silver_row(n, date=start_date + timedelta(n), amount=revenues[n])
        for n in range(24)
        if revenues[n]
    ]
    design_matrix = np.array([[day, *np.eye(7)[day % 7]] for day in range(24 + 14)])
    coefficients = np.linalg.lstsq(design_matrix[:24], revenues)[0]

    forecast_rows = (
        forecast.forecast_revenue(create_silver_df(spark, rows))
        .orderBy("date")
        .collect()
    )

    assert [row.date for row in forecast_rows] == [
        start_date + timedelta(day) for day in range(24, 38)
    ]
    assert [row.forecast_revenue for row in forecast_rows] == pytest.approx(
        design_matrix[24:] @ coefficients
    )
    assert forecast.forecast_revenue(create_silver_df(spark, rows[:11])).isEmpty()
