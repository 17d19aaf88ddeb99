"""Brand name normalization and alias matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    md5,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shelfwatch.functions.evaluation import let
from shelfwatch.functions.text import normalize_unicode
from shelfwatch.operators.components import connected_groups
from shelfwatch.operators.joins import lookup_join, with_match_flag
from shelfwatch.runtime import materialize
from shelfwatch.shops import SHOP_NAMES

# In shorter names, a one-character difference is more likely a different brand than a typo.
_MIN_FUZZY_MATCH_LENGTH = 8


def folded(name_col: str) -> Column:
    """Normalize a name by lowercasing it, stripping accents and keeping only a-z and 0-9."""
    return regexp_replace(lower(normalize_unicode(name_col, "NFD")), "[^a-z0-9]++", "")


def check_wanted_brands(wanted_brands: DataFrame, shop_brands: DataFrame) -> DataFrame:
    """Mark each wanted brand as ``listed``, ``respelled`` or ``missing`` in each shop's directory.

    Collection pages are requested by name, so a brand spelled differently returns no results.
    """
    brand_shop_pairs = wanted_brands.select(
        "brand",
        folded("brand").alias("folded"),
        explode(lit(SHOP_NAMES)).alias("source_name"),
    )
    shop_brands = materialize(shop_brands.withColumn("folded", folded("brand")))
    spellings = (
        shop_brands.filter("folded != ''")
        .groupBy("source_name", "folded")
        .agg(F.min("brand").alias("spelling"))
    )
    return (
        with_match_flag(
            brand_shop_pairs, shop_brands.select("source_name", "brand"), "is_listed"
        )
        .join(spellings, ["source_name", "folded"], "left")
        .selectExpr(
            "brand",
            "source_name",
            "case when is_listed then 'listed' when spelling is not null then 'respelled' "
            "else 'missing' end as status",
            "if(is_listed, brand, spelling) as shop_spelling",
        )
    )


def group_aliases(brands: DataFrame) -> DataFrame:
    """Group names that differ only in case, accents and punctuation, or by a single typo."""
    names = materialize(
        brands.select("brand").distinct().withColumn("folded", folded("brand"))
    )
    names = names.withColumn("form", md5(expr("if(folded = '', '#' || brand, folded)")))
    grouped = names.join(_group_typo_variants(names), "form", "left").selectExpr(
        "brand", "folded", "coalesce(group_id, form) as group_id"
    )
    groups = grouped.groupBy("group_id").agg(
        F.min("brand").alias("canonical_brand"), count("*").alias("group_size")
    )
    return lookup_join(grouped, groups, ["group_id"]).drop("group_id")


def _group_typo_variants(names: DataFrame) -> DataFrame:
    """Group normalized names connected by an edit distance of one, skipping short names.

    Each name expands to all patterns with one wildcard substituted or inserted. Two names are one
    edit apart if and only if they share a pattern, which avoids pairwise comparison.
    """
    name_bytes = col("folded").cast("binary")

    def build_pattern_hashes(replace_length: int) -> Column:
        return transform(
            sequence(lit(1), length(name_bytes) + 1 - replace_length),
            lambda pos: let(
                overlay(name_bytes, lit(b"?"), pos, replace_length), _hash_pattern
            ),
        )

    name_patterns = (
        names.filter(length(name_bytes) >= _MIN_FUZZY_MATCH_LENGTH)
        .select("form", "folded")
        .distinct()
        .select(
            "form",
            explode(concat(build_pattern_hashes(0), build_pattern_hashes(1))).alias(
                "pattern"
            ),
        )
    )
    return materialize(
        connected_groups(name_patterns, "form", "pattern").drop("group_size")
    )


def _hash_pattern(pattern: Column) -> Column:
    """Hash a pattern to 128 bits so that join keys stay small for long names."""
    return struct(
        xxhash64(pattern).alias("one"), xxhash64(lit(1), pattern).alias("other")
    )
