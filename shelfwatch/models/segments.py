"""Product segmentation by price level, popularity and discount frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    struct,
)

from shelfwatch.history.snapshots import with_fields
from shelfwatch.runtime import materialize
from shelfwatch.sources.schemas import TIME_ORDER

_FEATURE_COLUMNS = ["log_price", "log_sold", "discount_share"]


def segment_products(
    snapshots: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each product's three features and k-means ``segment``, fit on standardized features."""
    is_discounted = (col("doc.discount_market_percent") < 0).eqNullSafe(True)
    products = materialize(
        with_fields(snapshots.filter("price > 0"), "discount_market_percent bigint")
        .groupBy("product_id")
        .agg(
            log(max_by("price", struct(*TIME_ORDER))).alias("log_price"),
            log1p(greatest(F.max("bought"), lit(0))).alias("log_sold"),
            avg(is_discounted.cast("int")).alias("discount_share"),
        )
    )
    if products.isEmpty():
        return products.withColumn("segment", lit(0))
    features_df = products.withColumn(
        "traits", array_to_vector(array(*_FEATURE_COLUMNS))
    )
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        scaled
    )
    return model.transform(scaled).select(*products.columns, "segment")
