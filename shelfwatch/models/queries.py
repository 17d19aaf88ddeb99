"""Model queries over a data directory. Metrics are logged and written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import forecasts
from shelfwatch.models.elasticity import estimate_elasticities
from shelfwatch.models.segments import segment_products
from shelfwatch.runtime import create_scratch_folder
from shelfwatch.sources.tables import read_for_parsing, read_table


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of daily sales for each category."""
    return estimate_elasticities(read_for_parsing(spark, data_dir, "product_api"))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's predicted and actual sales for the last four weeks."""
    return forecasts.backtest_sales(
        read_table(spark, data_dir, "product_api"),
        create_scratch_folder(spark, "quality"),
    )


def price_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price change probability and actual outcome for the last four weeks."""
    return forecasts.backtest_price_changes(
        read_table(spark, data_dir, "product_api"),
        create_scratch_folder(spark, "quality"),
    )


def sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's sales for the four weeks after the latest snapshot."""
    return forecasts.forecast_sales(read_table(spark, data_dir, "product_api")).drop(
        "actual_units"
    )


def price_change_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict price change probabilities for the next four weeks, used to prioritize fetches."""
    return forecasts.score_price_changes(
        read_table(spark, data_dir, "product_api")
    ).drop("changed")


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by price level, popularity and discount frequency."""
    return segment_products(read_for_parsing(spark, data_dir, "product_api"))
