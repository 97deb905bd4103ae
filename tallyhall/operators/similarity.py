"""Set similarity join that avoids comparing all pairs or collecting a whole set into one row."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyhall.operators.joins import fan_out_join, skew_join
from tallyhall.operators.ordered import add_row_numbers
from tallyhall.scratch import spool

# Approximate number of set items per hash bucket when pairing rare items into signatures.
_ITEMS_PER_BUCKET = 16


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with Jaccard similarity >= `threshold`, given rows of `set_id` and `item`.

    Returns `set_a` < `set_b`, their exact intersection size in `shared`, and `similarity`.

    1. Deduplicate identical sets, so duplicates add no work until the output is expanded.
    2. Generate candidates by prefix filtering: similar sets must share two of their rarest items (Wang,
       Li and Feng, 2012). Joining on item pairs stops one frequent item from matching all its sets.
    3. Verify each candidate pair by counting its shared items with a join.
    """
    members = spool(members.select("set_id", "item").distinct())
    canonical_mapping = spool(_group_identical_sets(members, min_size))
    canonical_sets = canonical_mapping.filter(col("set_id") == col("model")).select(
        "set_id", "size"
    )
    ranked_items = spool(
        _rank_by_rarity(skew_join(members, canonical_sets, ["set_id"]))
    )

    similar_pairs = _verify_candidates(
        _generate_candidate_pairs(ranked_items, threshold), ranked_items, threshold
    )
    identical_pairs = canonical_mapping.filter(col("set_id") != col("model")).select(
        col("model").alias("small"),
        col("model").alias("large"),
        col("size").alias("shared"),
    )
    return _expand_duplicate_sets(
        similar_pairs.unionByName(
            identical_pairs.distinct().withColumn("similarity", lit(1.0))
        ),
        canonical_mapping,
    )


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's `size` and canonical id (`model`), the lowest id with the same 128-bit fingerprint."""
    hash_columns = [
        bit_xor(xxhash64(lit(salt), "item")).alias(salt) for salt in ("high", "low")
    ]
    sets = (
        members.groupBy("set_id")
        .agg(count("*").alias("size"), *hash_columns)
        .filter(col("size") >= min_size)
    )
    fingerprint_keys = ["size", "high", "low"]
    canonical_ids = sets.groupBy(*fingerprint_keys).agg(F.min("set_id").alias("model"))
    return skew_join(sets, canonical_ids, fingerprint_keys).select(
        "set_id", "size", "model"
    )


def _rank_by_rarity(members: DataFrame) -> DataFrame:
    """Add each item's `rank` within its set, ordered by ascending item frequency (`holders`)."""
    item_frequencies = members.groupBy("item").agg(count("*").alias("holders"))
    return add_row_numbers(
        skew_join(members, item_frequencies, ["item"]),
        ["set_id"],
        ["holders", "item"],
        "rank",
    )


def _meets_threshold(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    """Check numerator / denominator >= min_ratio, using integer arithmetic so the boundary is exact."""
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _generate_candidate_pairs(
    ranked_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct (`small`, `large`) set pairs that could meet the threshold."""
    min_overlap_ratio = threshold / (1 + threshold)
    signatures = spool(_generate_signatures(ranked_items, threshold))

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select("point", "set_id", "size", "reach").toDF(
            "point", side, f"{side}_size", f"{side}_reach"
        )

    size = col("size")
    own_level_signatures = signatures.filter(
        col("level") == _bucket_level(size, threshold)
    )
    small_signatures = own_level_signatures.filter(
        _meets_threshold(col("reach"), size, 2 * min_overlap_ratio)
    )
    small_size = col("small_size")
    large_size = col("large_size")
    return (
        fan_out_join(
            prepare_join_side(small_signatures, "small"),
            prepare_join_side(signatures, "large"),
            ["point"],
        )
        .filter(
            (small_size < large_size)
            | ((small_size == large_size) & (col("small") < col("large")))
        )
        .filter(
            _meets_threshold(
                least("small_reach", "large_reach"),
                small_size + large_size,
                min_overlap_ratio,
            )
        )
        .select("small", "large", (small_size + large_size).alias("sizes"))
        .distinct()
    )


def _bucket_level(size: Column, threshold: Fraction) -> Column:
    """Return log2 of a pair's bucket count, given the smaller set's size. The count stays below the required overlap."""
    return floor(
        log2(greatest(size * float(threshold) / _ITEMS_PER_BUCKET, lit(1)))
    ).cast("int")


def _generate_signatures(ranked_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash pairs of each set's rare items into signatures (`point`), each with an overlap upper bound (`reach`).

    To limit the number of pairs for large sets, items are hashed into buckets and paired only within a
    bucket. With n buckets, two of the n + 1 rarest shared items must collide (pigeonhole principle).
    Each set emits signatures at the `level` of every smaller or equal-sized set it could match.
    """
    size, level = col("size"), col("level")
    num_buckets = F.pow(lit(2), level).cast("long")
    levels = sequence(
        _bucket_level(floor(size * float(threshold)), threshold),
        _bucket_level(size, threshold),
    )
    prefix_buckets = (
        ranked_items.filter(col("holders") > 1)
        .withColumn("level", explode(levels))
        .withColumn("reach", least(size - col("rank") + 1 + num_buckets, size))
        .filter(_meets_threshold(col("reach"), size, threshold))
        .groupBy("set_id", "size", "level", pmod(xxhash64("item"), num_buckets))
        .agg(sort_array(collect_list(struct("rank", "item", "reach"))).alias("items"))
    )
    # If a set is small enough to match on a single shared item, also pair each item with itself.
    paired_items = F.slice(
        "items",
        lit(1),
        col("place") + _meets_threshold(lit(1), size, threshold).cast("int"),
    )
    return (
        prefix_buckets.select("*", posexplode("items").alias("place", "second"))
        .withColumn("first", explode(paired_items))
        .withColumn("point", xxhash64(level, "first.item", "second.item"))
        .select("set_id", "size", "level", "point", "second.reach")
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    small_items = skew_join(
        candidates, members.select(col("set_id").alias("small"), "item"), ["small"]
    )
    shared_items = skew_join(
        small_items,
        members.select(col("set_id").alias("large"), "item"),
        ["large", "item"],
        "semi",
    )
    intersection_size = col("shared")
    union_size = col("sizes") - col("shared")
    return (
        shared_items.groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold(intersection_size, union_size, threshold))
        .select(
            "small",
            "large",
            "shared",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _expand_duplicate_sets(
    canonical_pairs: DataFrame, canonical_mapping: DataFrame
) -> DataFrame:
    """Expand pairs of canonical sets into pairs of all the original sets they represent."""
    pairs = canonical_pairs
    for join_key, id_column in (("small", "one"), ("large", "other")):
        pairs = fan_out_join(
            pairs,
            canonical_mapping.select(
                col("model").alias(join_key), col("set_id").alias(id_column)
            ),
            [join_key],
        )
    return pairs.filter(
        (col("small") != col("large")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("set_a"),
        greatest("one", "other").alias("set_b"),
        "shared",
        "similarity",
    )
