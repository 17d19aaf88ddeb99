"""Four-week sales and price change forecasts, backtested on the last four weeks of history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from shelfwatch.functions.calendar import seconds_between
from shelfwatch.models.evaluation import evaluate_auc, report_metrics
from shelfwatch.runtime import materialize

HORIZON_HOURS = 672
_MIN_SPAN_HOURS = 24


def with_hour(snapshots: DataFrame, holdout_hours: int) -> DataFrame:
    """Add ``hour``, the offset from a cutoff ``holdout_hours`` before the latest snapshot."""
    latest_ts = snapshots.agg(F.max("created_at")).scalar()
    return snapshots.withColumn(
        "hour",
        (seconds_between(latest_ts, col("created_at")) + holdout_hours * 3600) / 3600,
    )


def forecast_sales(snapshots: DataFrame, holdout_hours: int = 0) -> DataFrame:
    """Forecast each product's ``predicted_units`` for the four weeks after the cutoff.

    Counters are sampled at irregular intervals and sales are steady, so the forecast uses the mean
    rate since the counter's lowest reading, which also handles a counter reset. Given at least a
    day of later history, ``actual_units`` is the counter's increase scaled to four weeks.
    """
    is_before_cutoff = col("hour") <= 0
    reading = struct("created_at", "id", "bought")

    def hours_between(start_col: str, end_col: str) -> Column:
        return (
            seconds_between(
                col(f"{start_col}.created_at"), col(f"{end_col}.created_at")
            )
            / 3600
        )

    def extrapolate_units(start_col: str, end_col: str) -> Column:
        units_sold = greatest(
            col(f"{end_col}.bought") - col(f"{start_col}.bought"), lit(0)
        ).cast("double")
        return (
            units_sold
            * HORIZON_HOURS
            / greatest(hours_between(start_col, end_col), lit(_MIN_SPAN_HOURS))
        )

    return (
        with_hour(snapshots, holdout_hours)
        .filter("bought > 0")
        .groupBy("product_id")
        .agg(
            count_if(is_before_cutoff).alias("readings"),
            F.min(when(is_before_cutoff, struct("bought", "created_at"))).alias(
                "lowest"
            ),
            F.max(when(is_before_cutoff, reading)).alias("at_cutoff"),
            F.max(reading).alias("at_end"),
        )
        .filter("readings >= 2")
        .select(
            "product_id",
            when(
                hours_between("at_cutoff", "at_end") >= _MIN_SPAN_HOURS,
                extrapolate_units("at_cutoff", "at_end"),
            ).alias("actual_units"),
            extrapolate_units("lowest", "at_cutoff").alias("predicted_units"),
        )
    )


def backtest_sales(snapshots: DataFrame, report_dir: str) -> DataFrame:
    """Backtest ``forecast_sales`` against actual sales in the last four weeks."""
    predictions = materialize(
        forecast_sales(snapshots, HORIZON_HOURS).filter("actual_units is not null")
    )
    metrics = predictions.agg(
        count("*").alias("rows"),
        expr("avg(abs(log1p(actual_units) - log1p(predicted_units)))").alias(
            "mean_log_error"
        ),
        expr(
            "try_divide(sum(abs(actual_units - predicted_units)), sum(actual_units))"
        ).alias("relative_error"),
    )
    report_metrics(
        snapshots.sparkSession, report_dir, "sales", metrics.first().asDict()
    )
    return predictions


def score_price_changes(snapshots: DataFrame, holdout_hours: int = 0) -> DataFrame:
    """Predict ``score``, the probability that a price changes within four weeks of the cutoff.

    A logistic regression is trained with labels from the four weeks before the cutoff and features
    from earlier history. ``changed`` is the observed outcome, or null without later snapshots.
    """
    price_history = with_hour(snapshots, holdout_hours).filter("price > 0")
    train_history = price_history.filter("hour <= 0").withColumn(
        "hour", col("hour") + HORIZON_HOURS
    )
    features = array_to_vector(col("behaviour")).alias("features")
    train_df = materialize(
        _build_price_features(train_history).filter("changed is not null")
    )
    products = _build_price_features(price_history)
    if train_df.select("changed").distinct().count() < 2:
        scored = products.withColumn("score", col("behaviour")[0])
    else:
        estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        model = estimator.fit(
            train_df.select(features, col("changed").cast("double").alias("label"))
        )
        scored = model.transform(products.select("*", features))
        scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
    return scored.select("product_id", "last_price", "changed", "score")


def backtest_price_changes(snapshots: DataFrame, report_dir: str) -> DataFrame:
    """Backtest ``score_price_changes`` on the products observed in the last four weeks."""
    predictions = materialize(
        score_price_changes(snapshots, HORIZON_HOURS).filter("changed is not null")
    )
    report_metrics(
        snapshots.sparkSession,
        report_dir,
        "price-changes",
        evaluate_auc(predictions, "changed"),
    )
    return predictions


def _build_price_features(price_history: DataFrame) -> DataFrame:
    """Build per-product volatility features up to hour 0 and a ``changed`` label from later rows."""
    per_price = price_history.groupBy("product_id", "price").agg(
        expr("count_if(hour <= 0)").alias("sightings"),
        expr("max(if(hour <= 0, struct(created_at, id), null))").alias("last_seen"),
        expr("max(hour > 0)").alias("is_seen_later"),
    )
    return (
        per_price.groupBy("product_id")
        .agg(
            max_by("price", "last_seen").alias("last_price"),
            max_by("sightings", "last_seen").alias("at_last_price"),
            max_by("price", struct("sightings", "price")).alias("usual_price"),
            F.sum("sightings").alias("sightings"),
            count("last_seen").alias("prices"),
            expr("min(if(is_seen_later, price, null))").alias("later_low"),
            expr("max(if(is_seen_later, price, null))").alias("later_high"),
        )
        .filter("sightings > 0")
        .selectExpr(
            "product_id",
            "last_price",
            "later_low != last_price or later_high != last_price as changed",
            "array(1 - at_last_price / sightings, ln(prices), ln(sightings), "
            "double(last_price < usual_price)) as behaviour",
        )
    )
