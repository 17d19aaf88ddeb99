"""Split oversized buckets whose sets share a long passage but fall below the similarity threshold.

Most sampled tokens come from the shared passage, so sampling rarely separates these sets. However,
if two sets are similar, the smaller one shares at least ``2t / (1 + t)`` of its n-grams with the
other. A set is *remote* if its overlap with the bucket centres is below that ratio. Two remote sets
can only be similar if they also share an n-gram outside the centres, specifically one of their
rarest (prefix filtering; Xiao et al., 2008). Remote sets are therefore compared only within the
connected components formed by those n-grams, with no loss of recall.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
)

from shelfwatch.operators.components import component_roots
from shelfwatch.operators.joins import lookup_join
from shelfwatch.runtime import materialize

# Prevents floating-point rounding from making a bound too tight.
_EPSILON = 1e-9


def min_overlap_ratio(threshold: float) -> float:
    """Return the minimum fraction of n-grams that the smaller of two similar sets must share."""
    return 2 * threshold / (1 + threshold) - _EPSILON


class OutlierBuckets(NamedTuple):
    """Remote ``set_id`` values and their bucket memberships, with ``size`` and ``path``."""

    remote: DataFrame
    buckets: DataFrame


def bucket_outliers(
    outliers: DataFrame, centres: DataFrame, threshold: float
) -> OutlierBuckets:
    """Assign each remote set to at most one bucket, containing all remote sets it could match.

    ``outliers`` are remote from at least the centre of their own ``core``. Each row has the set's
    ``size`` and, in ``own``, its n-grams outside that centre.
    """
    in_probe_prefix = col("rarer") <= 1 - threshold + _EPSILON
    probe_prefixes = materialize(
        _rank_ngrams_by_rarity(outliers, centres).filter(in_probe_prefix)
    )
    index_prefixes = probe_prefixes.filter(
        col("rarer") <= 1 - min_overlap_ratio(threshold)
    )
    near_centre_ids = index_prefixes.filter("is_central").select("set_id")
    sizes = outliers.select("set_id", "size")
    remote_sets = materialize(sizes.join(near_centre_ids, "set_id", "left_anti"))

    # A similar pair's rarest shared n-gram is preceded only by n-grams that just one of them has.
    min_set_ids = (
        index_prefixes.filter("not is_central")
        .groupBy("ngram")
        .agg(F.min("set_id").alias("other"))
    )
    edges = lookup_join(probe_prefixes, min_set_ids, ["ngram"]).selectExpr(
        "set_id as node", "other"
    )
    members = remote_sets.join(component_roots(edges).toDF("set_id", "path"), "set_id")
    return OutlierBuckets(remote_sets.select("set_id"), members)


def _rank_ngrams_by_rarity(outliers: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each shared ``ngram`` in ``own`` with the fraction of its set that is ``rarer``."""
    outlier_ngrams = outliers.select(
        "set_id", "size", size("own").alias("own_size"), explode("own").alias("ngram")
    )
    centre_ngrams = centres.join(outliers.select("core").distinct(), "core").select(
        explode("centre")
    )
    shared_ngrams = (
        outlier_ngrams.select("ngram", lit(False).alias("is_central"))
        .union(centre_ngrams.select("*", lit(True)))
        .groupBy("ngram")
        .agg(bool_or("is_central").alias("is_central"), count("*").alias("count"))
        .filter("count > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("is_central"), desc("count"), "ngram"
    )
    rarer_fraction = (col("own_size") - row_number().over(frequency_window)) / col(
        "size"
    )
    return lookup_join(outlier_ngrams, shared_ngrams, ["ngram"]).select(
        "set_id", "ngram", "is_central", rarer_fraction.alias("rarer")
    )
