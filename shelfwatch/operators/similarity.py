"""Set similarity join that finds all similar pairs of token sets without a cross join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from shelfwatch.operators.joins import lookup_join
from shelfwatch.runtime import materialize

# Above this required overlap, use single-token signatures, as there would be too many token pairs.
_MAX_OVERLAP_FOR_PAIRS = 30


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return all left/right ID pairs with a Jaccard ``similarity`` of at least ``threshold``.

    Each input has two columns: an ID, named differently on each side, and an array of unique tokens.

    Uses prefix filtering (Wang, Li and Feng, 2012), which has no false negatives: with tokens sorted
    from rare to common, similar sets must share two prefix tokens. Only those sets are compared, so
    common tokens generate no candidates. Identical token sets are deduplicated before comparison.
    """
    left_id = left.columns[0]
    right_id = right.columns[0]
    records = left.toDF("id", "words").withColumn("is_left", lit(True))
    records = records.union(right.withColumn("is_left", lit(False)))
    records = materialize(
        records.withColumn("set_id", unhex(md5(to_json(sort_array("words")))))
    )
    token_sets = materialize(_sort_words_by_rarity(records))
    signatures = _prefix_signatures(token_sets, Fraction(str(threshold)))

    def select_left(df: DataFrame, *columns: str) -> DataFrame:
        return df.filter("is_left").selectExpr("set_id as left_set", *columns)

    def select_right(df: DataFrame, *columns: str) -> DataFrame:
        return df.filter("not is_left").selectExpr("set_id as right_set", *columns)

    overlap = size(array_intersect("left_words", "right_words"))
    return (
        select_left(signatures, "signature")
        .join(select_right(signatures, "signature"), "signature")
        .drop("signature")
        .distinct()
        .join(select_left(token_sets, "words as left_words"), "left_set")
        .join(select_right(token_sets, "words as right_words"), "right_set")
        .withColumn(
            "similarity", overlap / (size("left_words") + size("right_words") - overlap)
        )
        .filter(col("similarity") >= threshold)
        .join(select_left(records, f"id as {left_id}"), "left_set")
        .join(select_right(records, f"id as {right_id}"), "right_set")
        .select(left_id, right_id, "similarity")
    )


def _sort_words_by_rarity(records: DataFrame) -> DataFrame:
    """Return each side's distinct sets, with tokens sorted by how many set pairs share them.

    The first ``one_sided`` tokens of a set do not occur on the other side of the join.
    """
    tokens = records.dropDuplicates(["is_left", "set_id"]).selectExpr(
        "is_left", "set_id", "explode(words) as word"
    )
    pair_counts = tokens.groupBy("word").agg(
        expr("double(count_if(is_left)) * count_if(not is_left)").alias("pairs")
    )
    return (
        lookup_join(tokens, pair_counts, ["word"])
        .groupBy("is_left", "set_id")
        .agg(
            sort_array(collect_list(struct("pairs", "word")))["word"].alias("words"),
            count_if(col("pairs") == 0).cast("int").alias("one_sided"),
        )
    )


def _prefix_signatures(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate hash signatures such that any two similar sets share at least one.

    The required overlap, and therefore the prefix length, depends on the sizes of both sets, so each
    set gets separate signatures for every possible size of a matching set. This keeps names built
    from the same template from becoming candidates unless they really are similar.
    """
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    sizes_sql = "if(is_left, array(own_size, other_size), array(other_size, own_size))"
    token_hashes_sql = f"transform(prefix, word -> xxhash64({sizes_sql}, word))"
    pair_hashes_sql = (
        "flatten(transform(prefix, (word, place) -> "
        f"transform(slice(prefix, 1, place), earlier -> xxhash64({sizes_sql}, earlier, word))))"
    )
    return (
        token_sets.withColumn(
            "sizes", token_sets.agg(collect_set(size("words"))).scalar()
        )
        .selectExpr("*", "size(words) as own_size", "explode(sizes) as other_size")
        .withColumn(
            "overlap",
            expr(
                f"int(({numerator}L * (own_size + other_size) + {denominator - 1}) div {denominator})"
            ),
        )
        .filter("overlap <= least(own_size - one_sided, other_size)")
        .withColumn(
            "width", expr(f"if(overlap between 2 and {_MAX_OVERLAP_FOR_PAIRS}, 2, 1)")
        )
        .withColumn(
            "prefix",
            expr("slice(words, one_sided + 1, own_size - overlap + width - one_sided)"),
        )
        .selectExpr(
            "is_left",
            "set_id",
            f"explode(if(width = 2, {pair_hashes_sql}, {token_hashes_sql})) as signature",
        )
    )
