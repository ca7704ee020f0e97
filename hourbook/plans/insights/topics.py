"""Topic extraction for events without a project."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.text import strip_accents, words
from hourbook.functions.times import minutes_between
from hourbook.operators.categories import NAME_SEPARATOR, filter_events_without_project
from hourbook.operators.joins import repartition_if_small, skew_aware_join
from hourbook.operators.lookups import active
from hourbook.operators.ordering import top_per_group
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store
from hourbook.sources.tables import Calendar

NO_TOPIC = "(other)"

# Subject prefixes that email clients add to replies and forwards.
_REPLY_PREFIXES = ("re", "fw", "fwd")

# Keyword thresholds: share of the topic's events containing it, and lift over its overall share.
_MIN_KEYWORD_SHARE = 0.05
_MIN_KEYWORD_LIFT = 1.5


def untagged_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    max_keywords: int = 5
) -> DataFrame:
    """Return topics and their hours for active events without a project, to propose new categories.

    A topic is a full subject, or else a subject word, that occurs in at least ``min_share`` of
    these events. Each event is assigned one topic by its subject, falling back to its description.
    Unmatched events go to ``(other)``, so the hours sum to the total. Each topic includes its most
    common subject and up to ``max_keywords`` distinctive keywords.
    """
    events = _tokenize_untagged_events(Store.open(spark, data_dir).calendar())
    total_events = events.count()
    min_events = max(2.0, min_share * total_events)
    assignments = _by_word(_assign_subject_topics(events, min_events), min_events)
    topics = materialize(
        assignments.groupBy("topic").agg(
            F.count("*").alias("events"),
            F.count_distinct("user_email").alias("mailboxes"),
            (F.sum("minutes") / 60).alias("hours"),
        )
    )
    return (
        topics.join(
            _extract_keywords(assignments, topics, total_events, max_keywords),
            "topic",
            "left",
        )
        .join(_get_most_common_subjects(assignments), "topic", "left")
        .select(
            "topic",
            "keywords",
            "typical_subject",
            "events",
            "mailboxes",
            "hours",
            F.try_divide("hours", topics.agg(F.sum("hours")).scalar()).alias(
                "share_of_hours"
            ),
        )
        .orderBy(F.desc("hours"), "topic")
    )


def _tokenize_untagged_events(calendar: Calendar) -> DataFrame:
    """Tokenize active events without a project and remove stop words.

    ``head`` holds the subject tokens and ``body`` the description tokens.
    """
    stop_words = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("english"), *_REPLY_PREFIXES]
    )
    stop_word_array = F.split(F.lit(stop_words), " ")
    return materialize(
        filter_events_without_project(
            repartition_if_small(active(calendar.events), "event_id"), calendar
        ).select(
            "event_id",
            "user_email",
            F.trim("subject").alias("subject"),
            F.greatest(minutes_between(), F.lit(0)).alias("minutes"),
            F.array_except(words(strip_accents("subject")), stop_word_array).alias(
                "head"
            ),
            F.array_except(words(strip_accents("description")), stop_word_array).alias(
                "body"
            ),
        )
    )


def _assign_subject_topics(events: DataFrame, min_events: float) -> DataFrame:
    """Set ``topic`` to the tokenized subject if at least ``min_events`` share it, else null."""
    with_phrase = events.withColumn("phrase", F.array_join("head", " "))
    frequent_phrases = (
        with_phrase.groupBy("phrase").count().filter(F.col("count") >= min_events)
    )
    topics = materialize(
        frequent_phrases.filter("phrase <> ''").selectExpr("phrase", "phrase AS topic")
    )
    return skew_aware_join(
        with_phrase, topics, "phrase", "left", spread_by="event_id"
    ).drop("phrase")


def _by_word(events: DataFrame, min_events: float) -> DataFrame:
    """Fill each null ``topic`` with the event's highest-scoring frequent word, or ``(other)``.

    A subject's topic word tends to come last, after a verb such as "continue" or "check", and to be
    repeated in the description. Words are scored by how often they follow these two patterns.
    """
    occurrences = (
        events.filter("topic IS NULL")
        .withColumn("word", F.explode(F.array_union("head", "body")))
        .selectExpr(
            "event_id",
            "word",
            "array_contains(head, word) AS in_head",
            "array_contains(body, word) AS in_body",
            "try_element_at(head, -1) = word AS closes",
        )
    )
    word_scores = (
        occurrences.filter("in_head")
        .groupBy("word")
        .agg(
            F.count("*").alias("subjects"),
            F.expr("avg(int(closes) + int(in_body)) AS telling"),
        )
        .filter(F.col("subjects") >= min_events)
    )
    top_words = materialize(
        skew_aware_join(
            occurrences, materialize(word_scores), "word", spread_by="event_id"
        )
        .groupBy("event_id")
        .agg(F.expr("max_by(word, struct(in_head, telling, subjects, word)) AS word"))
    )
    # Reapply the threshold: a word that is usually outranked may have too few events to be a topic.
    topic_words = materialize(
        top_words.groupBy("word").count().filter(F.col("count") >= min_events)
    )
    top_words = skew_aware_join(
        top_words, topic_words, "word", "left_semi", spread_by="event_id"
    )
    topic = F.coalesce("topic", "word", F.lit(NO_TOPIC))
    return materialize(
        events.join(top_words, "event_id", "left").withColumn("topic", topic)
    )


def _extract_keywords(
    assignments: DataFrame, topics: DataFrame, total_events: int, max_keywords: int
) -> DataFrame:
    """Return each topic's top words that meet the share and lift thresholds, highest score first."""
    word_counts = materialize(
        assignments.select(
            "topic", F.explode(F.array_union("head", "body")).alias("word")
        )
        .groupBy("topic", "word")
        .agg(F.count("*").alias("here"))
    )
    overall_shares = word_counts.groupBy("word").agg(
        (F.sum("here") / total_events).alias("overall_share")
    )
    candidates = (
        skew_aware_join(word_counts, topics, "topic", spread_by="word")
        .withColumn("share", F.expr("here / events"))
        .filter(F.col("share") >= _MIN_KEYWORD_SHARE)
        .join(overall_shares, "word")
        .filter(F.col("share") >= _MIN_KEYWORD_LIFT * F.col("overall_share"))
    )
    score_order = [F.expr("share * ln(share / overall_share)").desc(), "word"]
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        top_per_group(candidates, ["topic"], score_order, max_keywords)
        .groupBy("topic")
        .agg(F.array_join(ranked_words, NAME_SEPARATOR).alias("keywords"))
    )


def _get_most_common_subjects(assignments: DataFrame) -> DataFrame:
    counts = assignments.filter("subject <> ''").groupBy("topic", "subject").count()
    return counts.groupBy("topic").agg(
        F.min_by("subject", F.struct(-F.col("count"), "subject")).alias(
            "typical_subject"
        )
    )
