"""Link most of a large near-duplicate cluster without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of
a centre (its core) meet the similarity threshold with each other. One comparison per set therefore
covers every pair in the core. The choice of centre affects only performance, not the links.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfwatch.llm.arrays import sizes_to_bounds, map_groups, map_slices
from shelfwatch.llm.corpus import with_texts
from shelfwatch.llm.kin import min_overlap_ratio
from shelfwatch.llm.shingles import ngram_sets
from shelfwatch.operators.joins import lookup_join
from shelfwatch.runtime import materialize

# Approximate number of sets sampled per bucket centre; reduced if they exceed the n-gram limit.
_MAX_CENTRE_SAMPLES = 64
_MAX_SAMPLE_ELEMENTS = 2_000_000


class Cores(NamedTuple):
    """Each bucket's ``core`` and ``centre``, keyed by ``path``, and the set-to-core assignments.

    ``outliers`` holds the sets far from their core's centre, with their non-centre n-grams in ``own``.
    """

    of_bucket: DataFrame
    of_set: DataFrame
    outliers: DataFrame

    def links(self) -> DataFrame:
        """Return each core member's ``hub`` (minimum set id) and the other members' row count."""
        core_stats = self.of_set.groupBy("core").agg(
            F.min("set_id").alias("hub"), F.sum("copies").alias("rows")
        )
        return lookup_join(self.of_set, core_stats, ["core"]).selectExpr(
            "set_id", "hub", "rows - copies as partners"
        )


def find_cores(
    large_buckets: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    threshold: float,
    words: int,
) -> Cores:
    """Compute a centre for each large bucket and compare each set with its largest bucket's centre.

    A centre consists of the n-grams present in a majority of the sampled sets. A near-duplicate
    cluster spans several buckets, but these tend to produce the same centre and so share a core.
    """
    sample_size = least(
        lit(_MAX_CENTRE_SAMPLES),
        _MAX_SAMPLE_ELEMENTS * col("members") / col("elements"),
    )
    is_sampled = pmod(xxhash64("path", "set_id"), "members") < sample_size
    members = (
        large_buckets.groupBy("set_id")
        .agg(
            F.max(struct("members", "path"))["path"].alias("path"),
            collect_list(when(is_sampled, col("path"))).alias("votes_in"),
        )
        .join(sets.select("set_id", "copies", "first.doc_key"), "set_id")
    )
    members = materialize(with_texts(materialize(members), docs))
    samples = members.select(explode("votes_in").alias("path"), "text")
    centres = map_groups(
        samples,
        "path",
        partial(_compute_centre, words),
        "path long, centre array<long>",
    )
    centres = materialize(centres.withColumn("core", xxhash64("centre")))
    scored = map_slices(
        members.join(centres, "path").select(
            "set_id", "copies", "core", "text", "centre"
        ),
        partial(_compare_with_centres, words, min_overlap_ratio(threshold)),
        "set_id long, copies long, core long, size long, similarity double, own array<long>",
    )
    scored = materialize(scored)
    is_in_core = col("similarity") >= (1 + threshold) / 2
    return Cores(
        centres,
        scored.filter(is_in_core).select("set_id", "copies", "core"),
        scored.filter("size(own) > 0").select("set_id", "core", "size", "own"),
    )


def _compute_centre(words: int, samples: list[dict]) -> list[dict]:
    sets = ngram_sets(
        pa.array([sample["text"] for sample in samples], pa.large_string()), words
    )
    ngrams, counts = np.unique_counts(np.concatenate(sets))
    return [
        {
            "path": samples[0]["path"],
            "centre": ngrams[2 * counts > len(samples)].view(np.int64),
        }
    ]


def _compare_with_centres(
    words: int, min_overlap: float, batch: pa.RecordBatch
) -> dict:
    sizes, similarities, outlier_ngrams = [], [], []
    for ngrams, centre in zip(ngram_sets(batch["text"], words), batch["centre"]):
        difference = np.setdiff1d(
            ngrams.view(np.int64), centre.values.to_numpy(), assume_unique=True
        )
        intersection_size = len(ngrams) - len(difference)
        sizes.append(len(ngrams))
        similarities.append(intersection_size / (len(difference) + len(centre)))
        outlier_ngrams.append(
            difference
            if intersection_size < min_overlap * len(ngrams)
            else difference[:0]
        )
    return {name: batch[name] for name in ("set_id", "copies", "core")} | {
        "size": sizes,
        "similarity": similarities,
        "own": pa.ListArray.from_arrays(
            sizes_to_bounds(list(map(len, outlier_ngrams))),
            np.concatenate(outlier_ngrams),
        ),
    }
