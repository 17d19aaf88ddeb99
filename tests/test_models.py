"""Evaluate models on held-out data and check for data leakage."""

import json
import math
import random
import unicodedata
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from shelfwatch.models import forecasts, queries
from shelfwatch.sources.tables import read_table
from tests.helpers import assert_same_rows, at, make_df, load_tables, collect_tuples
from tests.plain.values import get_field, sort_by_time, parse_json


def auc(rows, label_col):
    ranks = pd.Series([row.score for row in rows]).rank()
    is_positive = np.array([row[label_col] for row in rows])
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def report(report_dir, model_name):
    return json.loads((report_dir / f"{model_name}.json").read_text())


def split_histories(data_dir, column):
    """Split each product's snapshots into a training set and a holdout of the last four weeks.

    Only snapshots with a positive ``column`` are included.
    """
    snapshots = sort_by_time(load_tables(data_dir)["product_api"])
    histories = defaultdict(lambda: ([], []))
    for row in snapshots:
        if row[column] and row[column] > 0:
            is_holdout = row["created_at"] > snapshots[-1]["created_at"] - timedelta(
                weeks=4
            )
            histories[row["product_id"]][is_holdout].append(row)
    return histories


def test_sales_backtest_computes_actual_units(spark, data_dir):
    expected = []
    for product_id, (train, holdout) in split_histories(data_dir, "bought").items():
        if (
            len(train) >= 2
            and holdout
            and (span := holdout[-1]["created_at"] - train[-1]["created_at"])
            >= timedelta(hours=24)
        ):
            units_sold = max(0, holdout[-1]["bought"] - train[-1]["bought"])
            expected.append(
                dict(
                    product_id=product_id,
                    actual_units=units_sold * (timedelta(weeks=4) / span),
                )
            )
    result_df = queries.sales_forecast(spark, data_dir)
    assert_same_rows(result_df.drop("predicted_units"), expected)
    assert all(
        0 <= units < math.inf
        for (units,) in collect_tuples(result_df, "predicted_units")
    )


def test_sales_forecast_beats_median_baseline(spark, large_dir, tmp_path):
    backtest_df = forecasts.backtest_sales(
        read_table(spark, large_dir, "product_api"), str(tmp_path)
    )
    actual, predicted = np.log1p(
        collect_tuples(backtest_df, "actual_units", "predicted_units")
    ).T
    mean_log_error = np.abs(actual - predicted).mean()
    assert mean_log_error < 0.3 * np.abs(actual - np.median(actual)).mean()
    assert report(tmp_path, "sales")["mean_log_error"] == pytest.approx(mean_log_error)


def test_price_change_backtest_computes_labels(spark, data_dir):
    expected = [
        dict(
            product_id=product_id,
            last_price=train[-1]["price"],
            changed=any(row["price"] != train[-1]["price"] for row in holdout),
        )
        for product_id, (train, holdout) in split_histories(data_dir, "price").items()
        if train and holdout
    ]
    result_df = queries.price_change_model(spark, data_dir)
    assert_same_rows(result_df.drop("score"), expected)
    assert all(0 <= score <= 1 for (score,) in collect_tuples(result_df, "score"))


def test_price_change_model_exceeds_auc_threshold(spark, large_dir, tmp_path):
    backtest_df = forecasts.backtest_price_changes(
        read_table(spark, large_dir, "product_api"), str(tmp_path)
    )
    auc_score = auc(backtest_df.collect(), "changed")
    assert auc_score > 0.78 and report(tmp_path, "price-changes")[
        "auc"
    ] == pytest.approx(auc_score, abs=0.005)


@pytest.mark.parametrize(
    "predict, column",
    [
        (forecasts.forecast_sales, "predicted_units"),
        (forecasts.score_price_changes, "score"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, sample_dir, predict, column
):
    snapshots_df = read_table(spark, sample_dir, "product_api")
    perturbed_df = forecasts.with_hour(
        snapshots_df, forecasts.HORIZON_HOURS
    ).withColumns(
        {name: expr(f"if(hour > 0, int(id), {name})") for name in ("price", "bought")}
    )
    expected_df, actual_df = (
        predict(df, forecasts.HORIZON_HOURS).select("product_id", column)
        for df in (snapshots_df, perturbed_df)
    )
    assert dict(collect_tuples(expected_df)) == pytest.approx(
        dict(collect_tuples(actual_df)), abs=1e-6
    )


def test_outlooks_cover_every_product_with_enough_history(spark, data_dir):
    ids_with_sales = sorted(
        (product_id,)
        for product_id, (train, holdout) in split_histories(data_dir, "bought").items()
        if len(train + holdout) >= 2
    )
    ids_with_prices = sorted(
        (product_id,) for product_id in split_histories(data_dir, "price")
    )
    assert (
        collect_tuples(
            queries.sales_outlook(spark, data_dir).where("predicted_units >= 0"),
            "product_id",
        )
        == ids_with_sales
    )
    assert (
        collect_tuples(
            queries.price_change_outlook(spark, data_dir).where(
                "score between 0 and 1"
            ),
            "product_id",
        )
        == ids_with_prices
    )


def test_outlooks_recover_synthetic_sales_rates_and_price_changes(spark):
    rows = [
        dict(
            id=100 * product + week,
            product_id=str(product),
            price=Decimal(100 + week * (product % 2)),
            bought=1 + 7 * week * product,
            created_at=at(24 * 7 * week),
        )
        for product in range(20)
        for week in range(13)
    ]
    snapshots_df = make_df(spark, "product_api", rows)
    units = dict(
        collect_tuples(
            forecasts.forecast_sales(snapshots_df), "product_id", "predicted_units"
        )
    )
    assert units == pytest.approx({str(product): 28 * product for product in range(20)})
    scores = dict(
        collect_tuples(
            forecasts.score_price_changes(snapshots_df), "product_id", "score"
        )
    )
    assert scores == pytest.approx(
        {str(product): product % 2 for product in range(20)}, abs=0.1
    )


def test_segment_features_and_within_cluster_variance(spark, data_dir):
    expected = []
    for product_id, (train, holdout) in split_histories(data_dir, "price").items():
        rows = train + holdout
        expected.append(
            dict(
                product_id=product_id,
                log_price=math.log(rows[-1]["price"]),
                log_sold=math.log1p(max(0, *[row["bought"] or 0 for row in rows])),
                discount_share=sum(
                    get_field(
                        parse_json(row["data"]), "discount_market_percent", int, 0
                    )
                    < 0
                    for row in rows
                )
                / len(rows),
            )
        )
    segments_df = queries.product_segments(spark, data_dir)
    assert_same_rows(segments_df.drop("segment"), expected)
    if len(expected) >= 100:
        features = segments_df.toPandas().set_index(["product_id", "segment"])
        scaled = (features - features.mean()) / features.std()
        residuals = scaled - scaled.groupby("segment").transform("mean")
        assert (residuals**2).to_numpy().sum() < 0.45 * (scaled**2).to_numpy().sum()
