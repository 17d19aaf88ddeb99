"""Weekly price indexes per shop. Window partitions are bounded to one row per calendar week."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    exp,
    lag,
    lit,
    log,
    max_by,
    struct,
    unix_date,
    when,
)

from shelfwatch.functions.calendar import shop_week
from shelfwatch.sources.schemas import TIME_ORDER

_PRODUCT_KEY = ["source_name", "product_id"]


def weekly_log_prices(snapshots: DataFrame) -> DataFrame:
    """Return the log closing price for each shop, product and observed week."""
    return (
        snapshots.where("price > 0")
        .groupBy(*_PRODUCT_KEY, shop_week("created_at").alias("week_start"))
        .agg(log(max_by("price", struct(*TIME_ORDER))).alias("log_price"))
    )


def chained_index(snapshots: DataFrame) -> DataFrame:
    """Chain the geometric mean price ratios of products observed in consecutive weeks."""
    product_window = Window.partitionBy(*_PRODUCT_KEY).orderBy("week_start")
    is_consecutive = lag("week_start").over(product_window) == date_sub("week_start", 7)
    log_ratio = when(
        is_consecutive, col("log_price") - lag("log_price").over(product_window)
    )
    cumulative_window = Window.partitionBy("source_name").orderBy("week_start")
    return (
        weekly_log_prices(snapshots)
        .withColumn("step", log_ratio)
        .groupBy("source_name", "week_start")
        .agg(
            count("step").alias("matched_products"),
            coalesce(avg("step"), lit(0.0)).alias("step"),
        )
        .withColumn("weekly_ratio", exp("step"))
        .withColumn("price_index", 100 * exp(F.sum("step").over(cumulative_window)))
        .drop("step")
    )


def panel_index(snapshots: DataFrame) -> DataFrame:
    """Fit log price = product effect + week effect by least squares (the time-product dummy index).

    Demeaning by product eliminates the product effects and leaves normal equations with one row and
    column per week. Spark sums these over all products, so the final system is small and its size
    depends only on the number of weeks.
    """
    product_histories = (
        weekly_log_prices(snapshots)
        .groupBy(*_PRODUCT_KEY)
        .agg(
            collect_list(
                struct(unix_date("week_start").alias("week"), "log_price")
            ).alias("seen")
        )
        .select(
            "source_name",
            col("seen.week").alias("weeks"),
            col("seen.log_price").alias("log_prices"),
        )
    )

    def build_normal_equations(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source_name, products in batch.groupby("source_name"):
                n_obs = products["weeks"].map(len).to_numpy()
                product_idx = np.repeat(np.arange(len(n_obs)), n_obs)
                weeks, week_idx = np.unique(
                    np.concatenate(products["weeks"].to_list()), return_inverse=True
                )
                log_prices = np.concatenate(products["log_prices"].to_list())
                demeaned = (
                    log_prices
                    - (np.bincount(product_idx, log_prices) / n_obs)[product_idx]
                )
                incidence = np.zeros((len(n_obs), len(weeks)))
                incidence[product_idx, week_idx] = 1
                overlap = (incidence / n_obs[:, None]).T @ incidence
                row, column = np.nonzero(overlap)
                yield pd.DataFrame(
                    {
                        "source_name": source_name,
                        "week": weeks[row],
                        "other_week": weeks[column],
                        "overlap": overlap[row, column],
                        "products": np.bincount(week_idx)[row] * (row == column),
                        "deviation": np.bincount(week_idx, demeaned)[row]
                        * (row == column),
                    }
                )

    def solve_index(entries: pd.DataFrame) -> pd.DataFrame:
        overlap = (
            entries.pivot(index="week", columns="other_week", values="overlap")
            .fillna(0)
            .to_numpy()
        )
        weeks = entries[entries["week"] == entries["other_week"]].sort_values("week")
        is_connected = np.arange(len(weeks)) == 0
        while (is_reachable := overlap @ is_connected > 0).sum() > is_connected.sum():
            is_connected = is_reachable
        free_idx = np.flatnonzero(is_connected)[1:]
        normal_matrix = (np.diag(weeks["products"]) - overlap)[
            np.ix_(free_idx, free_idx)
        ]
        effects = np.where(is_connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            normal_matrix, weeks["deviation"].to_numpy()[free_idx]
        )
        return weeks[["source_name", "week", "products"]].assign(
            price_index=100 * np.exp(effects)
        )

    return (
        product_histories.mapInPandas(
            build_normal_equations,
            "source_name string, week int, other_week int, "
            "overlap double, products bigint, deviation double",
        )
        .groupBy("source_name", "week", "other_week")
        .agg(
            *[F.sum(name).alias(name) for name in ("overlap", "products", "deviation")]
        )
        .groupBy("source_name")
        .applyInPandas(
            solve_index,
            "source_name string, week int, products bigint, price_index double",
        )
        .select(
            "source_name",
            date_from_unix_date("week").alias("week_start"),
            "products",
            "price_index",
        )
    )
