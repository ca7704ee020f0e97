"""Label suggestions for events, based on the words of labelled events in the same ``scope``.

A label's odds are its prior within the scope (e.g. a mailbox), boosted by the event's most
predictive word for it. Word-label associations are learnt per scope, because the same name can mean
different projects to different people. Word reliability is learnt across all scopes. The model is
held in DataFrames, so neither the number of labels nor the vocabulary size is limited.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.evidence import score_labels
from hourbook.operators.joins import skew_aware_join, materialize_unless_small
from hourbook.sources.scratch import materialize


def suggest_labels(examples: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``suggested`` and ``confidence`` per ``event_id`` for queries in scopes with examples.

    Both DataFrames have ``event_id``, ``scope`` and ``words``; examples also have a ``label``. Only
    labels that occur in the query's own scope are suggested.
    """
    label_counts = materialize(
        examples.groupBy("scope", "label").agg(F.count("*").alias("uses"))
    )
    scope_stats = label_counts.groupBy("scope").agg(
        F.sum("uses").alias("scope_uses"),
        F.max("uses").alias("usual_uses"),
        F.expr("min_by(label, struct(-uses, label)) AS usual"),
    )
    priors = skew_aware_join(
        label_counts, scope_stats, "scope", spread_by="label"
    ).selectExpr("scope", "label", "uses", "uses / scope_uses AS prior")
    predictive_words = _find_predictive_words(
        examples, materialize_unless_small(priors)
    )
    return (
        skew_aware_join(
            queries.select("event_id", "scope"),
            scope_stats,
            "scope",
            spread_by="event_id",
        )
        .join(score_labels(queries, predictive_words), "event_id", "left")
        .selectExpr(
            "event_id",
            "IF(odds > usual_uses, hinted, usual) AS suggested",
            "least(greatest(odds, usual_uses) / (scope_uses + coalesce(extra_odds, 0)), 1)"
            " AS confidence",
        )
    )


def _find_predictive_words(examples: DataFrame, priors: DataFrame) -> DataFrame:
    """Find the words that make a label more likely in each scope, with their odds ``ratio``."""
    cooccurrences = (
        examples.select("scope", "label", F.explode("words").alias("word"))
        .groupBy("scope", "word", "label")
        .agg(F.count("*").cast("double").alias("together"))
    )
    word_label_pairs = materialize(
        skew_aware_join(cooccurrences, priors, ["scope", "label"], spread_by="word")
    )
    # Count observed and expected label agreement over all pairs of a word's uses in a scope.
    # `trust` is the word's chance-corrected agreement, aggregated across all scopes.
    word_stats = materialize(
        word_label_pairs.groupBy("scope", "word").agg(
            F.expr("sum(together) AS word_uses"),
            F.expr("sum(together * (together - 1)) AS agreeing"),
            F.expr("sum(together * prior) * (sum(together) - 1) AS by_chance"),
        )
    )
    reliability = F.expr(
        "sum(agreeing - by_chance) / (sum(word_uses * (word_uses - 1) - by_chance) + 1)"
    )
    reliable_words = materialize_unless_small(
        word_stats.groupBy("word").agg(reliability.alias("trust")).filter("trust > 0")
    )
    # Smooth towards the prior: less reliable words need more occurrences to shift the estimate.
    smoothed_probability = F.expr(
        "(trust * together + (1 - trust) * prior) / (trust * word_uses + 1 - trust)"
    )
    return materialize(
        skew_aware_join(
            word_label_pairs, reliable_words, "word", spread_by=["scope", "label"]
        )
        .join(word_stats, ["scope", "word"])
        .withColumn("share", smoothed_probability)
        .withColumn(
            "ratio", F.expr("try_divide(share * (1 - prior), (1 - share) * prior)")
        )
        .filter("ratio > 1")
        .select("scope", "word", "label", "uses", "ratio")
    )
