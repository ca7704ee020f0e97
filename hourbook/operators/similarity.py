"""Exact similarity joins that avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.fingerprints import fingerprint, set_fingerprint
from hourbook.operators.joins import repartition_if_small, skew_aware_join
from hourbook.operators.ordering import number_in_groups
from hourbook.sources.scratch import materialize


def build_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting ``id``s whose ``text``s are within edit distance 1.

    A text matches the pattern ``head?tail`` if zero or one character fills the gap. Two texts are
    within one edit if and only if they share a pattern, so linking each text to the lowest id of
    each of its patterns gives the same connected components as linking all matching pairs.
    """
    # Gap 2i is empty and follows i characters; gap 2i + 1 replaces the next character.
    gaps = texts.selectExpr(
        "id", "text", "explode(sequence(0, 2 * length(text))) AS gap"
    )
    head = F.expr("left(text, gap DIV 2)")
    tail = F.expr("substring(text, (gap + 3) DIV 2)")
    patterns = gaps.select(
        F.col("id").alias("a"), fingerprint(head, tail).alias("pattern")
    )
    shared_patterns = (
        patterns.groupBy("pattern")
        .agg(F.min("a").alias("b"), F.max("a").alias("highest"))
        .filter("b < highest")
    )
    return skew_aware_join(
        patterns, materialize(shared_patterns), "pattern", spread_by="a"
    ).select("a", "b")


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    Takes (``owner``, ``item``) rows; returns ``a`` < ``b``, ``shared`` and ``similarity``.
    Identical sets are deduplicated before comparison, however many owners they have.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    members = materialize(
        members.select("owner", fingerprint("item").alias("item")).distinct()
    )
    owners = materialize(
        members.groupBy("owner")
        .agg(set_fingerprint("item").alias("set_id"), F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    elements = materialize(
        skew_aware_join(members, owners, "owner", spread_by="item")
        .drop("owner")
        .distinct()
    )
    candidates = _generate_candidate_pairs(elements, Fraction(str(threshold)))
    matches = (
        skew_aware_join(candidates, elements, "set_id", spread_by="other_id")
        .join(
            elements.selectExpr("set_id AS other_id", "item"),
            ["other_id", "item"],
            "left_semi",
        )
        .groupBy("set_id", "other_id", "size", "other_size")
        .agg(F.count("*").alias("shared"))
        .withColumn("similarity", F.expr("shared / (size + other_size - shared)"))
        .filter(F.col("similarity") >= threshold)
        .select("set_id", "other_id", "shared", "similarity")
    )
    duplicate_sets = owners.groupBy("set_id", "size").count().filter("count > 1")
    pairs = materialize(
        matches.union(duplicate_sets.selectExpr("set_id", "set_id", "size", "1D"))
    )
    left_owners = skew_aware_join(
        repartition_if_small(owners, "owner"), pairs, "set_id", spread_by="owner"
    )
    right_owners = owners.selectExpr("set_id AS other_id", "owner AS other")
    return (
        skew_aware_join(left_owners, right_owners, "other_id", spread_by="owner")
        .filter("set_id <> other_id OR owner < other")
        .selectExpr(
            "least(owner, other) AS a",
            "greatest(owner, other) AS b",
            "shared",
            "similarity",
        )
    )


def _generate_candidate_pairs(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Find set pairs that could reach the threshold, using prefix filtering (Xiao et al., 2008).

    With each set sorted by ascending item frequency, two similar sets must share an item in their
    prefixes. Very common items sort last, so they generate no candidates.
    """
    item_frequencies = materialize(
        elements.groupBy("item").agg(F.count("*").alias("holders"))
    )
    ranked = number_in_groups(
        skew_aware_join(elements, item_frequencies, "item", spread_by="set_id"),
        ["set_id"],
        ["holders", "item"],
    ).selectExpr("item", "set_id", "size", "size - row_no + 1 AS rest")
    # `rest` is an upper bound on a set's overlap from this item on. With the threshold as p / q,
    # the overlap of two sets must be at least p / (p + q) of their combined size.
    p, q = threshold.numerator, threshold.denominator
    prefixes = materialize(ranked.filter(f"rest * {q} >= size * {p}"))
    probe_prefixes = repartition_if_small(prefixes, "set_id").toDF(
        "item", "other_id", "other_size", "other_rest"
    )
    index_prefixes = prefixes.filter(f"rest * {p + q} >= size * {2 * p}")
    return materialize(
        skew_aware_join(probe_prefixes, index_prefixes, "item", spread_by="other_id")
        .filter("size < other_size OR size = other_size AND set_id < other_id")
        .filter(f"least(rest, other_rest) * {p + q} >= (size + other_size) * {p}")
        .select("set_id", "other_id", "other_size")
        .distinct()
    )
