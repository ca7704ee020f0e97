"""Pairwise association rule mining (market basket analysis)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.operators.joins import skew_aware_join
from hourbook.sources.scratch import materialize

WIDE_BASKET_THRESHOLD = 32


def mine_association_rules(
    baskets_df: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine exact association rules from distinct (``basket``, ``item``) rows.

    Returns ``item``, ``other``, ``together``, ``confidence`` and ``lift``. Candidate pairs are
    generated from narrow baskets; wide baskets are only used to count existing candidates. If an
    item's wide baskets alone could meet the thresholds, they also generate candidates for that
    item, so no rule is missed.
    """
    sized_baskets_df = materialize(
        baskets_df.withColumn("width", F.count("*").over(Window.partitionBy("basket")))
    )
    item_support_df = materialize(
        sized_baskets_df.groupBy("item")
        .agg(
            F.count("*").alias("support"),
            F.expr(f"count_if(width > {WIDE_BASKET_THRESHOLD}) AS in_wide"),
        )
        .filter(F.col("support") >= min_count)
    )

    def meets_thresholds(count: Column) -> Column:
        return (count >= min_count) & (count / F.col("support") >= min_confidence)

    frequent_df = skew_aware_join(
        sized_baskets_df, item_support_df, "item", spread_by="basket"
    ).withColumn(
        "postponed",
        F.when(meets_thresholds(F.col("in_wide")), 0).otherwise(F.col("in_wide")),
    )
    is_postponed = F.expr(f"width > {WIDE_BASKET_THRESHOLD} AND postponed > 0")
    consequents_df = frequent_df.selectExpr(
        "basket", "item AS other", "support AS other_support"
    )
    candidates_df = materialize(
        frequent_df.filter(~is_postponed)
        .join(consequents_df, "basket")
        .filter("item <> other")
        .groupBy("item", "other", "support", "other_support", "postponed")
        .agg(F.count("*").alias("seen"))
        .filter(meets_thresholds(F.expr("seen + postponed")))
    )
    pairs_df = candidates_df.select("item", "other")
    wide_counts_df = (
        skew_aware_join(
            frequent_df.filter(is_postponed), pairs_df, "item", spread_by="basket"
        )
        .join(consequents_df, ["basket", "other"], "left_semi")
        .groupBy("item", "other")
        .agg(F.count("*").alias("confirmed"))
    )
    basket_count = sized_baskets_df.agg(F.count_distinct("basket")).scalar()
    confidence = F.expr("together / support")
    return (
        candidates_df.join(wide_counts_df, ["item", "other"], "left")
        .withColumn("together", F.expr("seen + coalesce(confirmed, 0)"))
        .filter(meets_thresholds(F.col("together")))
        .select(
            "item",
            "other",
            "together",
            confidence.alias("confidence"),
            (confidence / (F.col("other_support") / basket_count)).alias("lift"),
        )
    )
