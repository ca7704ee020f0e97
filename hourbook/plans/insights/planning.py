"""Activity hour forecasts and cancellation predictions."""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_if, sum_columns
from hourbook.functions.text import words
from hourbook.functions.times import MINUTES_PER_DAY, timestamp_literal, minutes_between
from hourbook.operators.categories import activity_links, get_category_links
from hourbook.operators.joins import repartition_if_small, skew_aware_join
from hourbook.operators.timesheets import timed_events
from hourbook.plans.defaults import TRAINING_CUTOFF, REPORT_ZONE
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store
from hourbook.sources.tables import Calendar

_FEATURE_KINDS = (
    "subject description category mailbox organizer weekday hour length notice".split()
)
# A feature value's observed rate gets half weight at about this many expected deletions.
_SMOOTHING = 25
_NUM_FOLDS = 5
_L2_PENALTY = 0.001


def forecast_activity_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = date(2024, 12, 16),
    horizon_days: int = 28,
    history_weeks: int = 12,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Forecast daily hours per activity from ``today`` on, alongside the actual booked hours.

    Each forecast is the median for the same weekday over the weeks before ``today``, which captures
    weekly seasonality and is robust to short spikes. Events lasting a day or longer are excluded.
    """
    calendar = Store.open(spark, data_dir).calendar()
    first_day = today - timedelta(weeks=history_weeks)
    last_day = today + timedelta(days=horizon_days - 1)
    booked_minutes = materialize(
        timed_events(calendar.events, zone)
        .filter(F.col("start_date") < timestamp_literal(last_day + timedelta(days=2)))
        .filter(F.col("minutes").between(1, MINUTES_PER_DAY - 1))
        .join(activity_links(calendar), "event_id")
        .groupBy("activity_name", "event_date")
        .agg(*sum_columns("minutes"))
    )
    is_past = F.col("event_date") < today
    daily_hours = (
        booked_minutes.filter(is_past)
        .select("activity_name")
        .distinct()
        .withColumn(
            "event_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .join(booked_minutes, ["activity_name", "event_date"], "left")
        .withColumn("actual_hours", F.coalesce("minutes", F.lit(0)) / 60)
    )
    weekday_window = Window.partitionBy("activity_name", F.weekday("event_date"))
    forecast = F.median(F.when(is_past, F.col("actual_hours"))).over(weekday_window)
    return (
        daily_hours.withColumn("forecast_hours", forecast)
        .filter(~is_past)
        .drop("minutes")
    )


def predict_cancellations(
    spark: SparkSession, data_dir: str, *, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the deletion probability and actual flag of each event from ``training_cutoff`` on.

    Trains on earlier events, using their words, categories, mailbox, organizer, timing, duration
    and booking lead time. Feature values are target-encoded through a table of smoothed deletion
    rates, which scales to any cardinality, and a logistic regression weights the feature kinds.
    """
    calendar = Store.open(spark, data_dir).calendar()
    is_training = F.col("start_date") < timestamp_literal(training_cutoff)
    fold = F.when(
        is_training, F.pmod(F.xxhash64("event_id"), F.lit(_NUM_FOLDS))
    ).otherwise(_NUM_FOLDS)
    events = calendar.events.withColumn("fold", fold.cast("int"))
    training_count, deleted_count = (
        events.filter(is_training).agg(F.count("*"), F.count_if("is_deleted")).first()
    )
    if deleted_count in (0, training_count):
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((deleted_count + 1) / (training_count + 2)).alias(
            "probability"
        )
        return events.filter(~is_training).select("event_id", "is_deleted", probability)
    encoded = materialize(
        _target_encode_features(
            materialize(_extract_features(events, calendar)),
            deleted_count / training_count,
        )
    )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(
        encoded.filter(F.col("fold") < _NUM_FOLDS)
    )
    return model.transform(encoded.filter(F.col("fold") == _NUM_FOLDS)).select(
        "event_id", "is_deleted", vector_to_array("probability")[1].alias("probability")
    )


def _extract_features(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per event, feature ``kind`` and feature value (``trait``)."""
    category_links = get_category_links(calendar)
    tags = category_links.groupBy("event_id").agg(
        F.collect_set("category_key").alias("tags")
    )
    scalar_features = (
        F.col("user_email"),
        F.col("user_name"),
        F.weekday("start_date"),
        F.hour("start_date"),
        F.floor(F.log2(minutes_between())),
        F.floor(F.log2(minutes_between("created_at", "start_date"))),
    )
    scalar_arrays = (
        F.array(F.format_string("%s", feature)) for feature in scalar_features
    )
    values_by_kind = F.posexplode(
        F.array(words("subject"), words("description"), "tags", *scalar_arrays)
    )
    return (
        repartition_if_small(events, "event_id")
        .join(tags, "event_id", "left")
        .select(
            "event_id", "is_deleted", "fold", values_by_kind.alias("kind", "traits")
        )
        .select(
            "event_id", "is_deleted", "fold", "kind", F.explode("traits").alias("trait")
        )
    )


def _target_encode_features(feature_values: DataFrame, base_rate: float) -> DataFrame:
    """Build each event's ``features`` vector: the shift in deletion log odds per feature kind.

    Each event is encoded from the training events of other folds to prevent target leakage.
    """
    residual = F.col("is_deleted").cast("double") - base_rate
    variance = F.lit(base_rate * (1 - base_rate))
    out_of_fold_masks = (F.col("fold") != fold for fold in range(_NUM_FOLDS + 1))
    effects = (
        sum_if(mask, residual) / (sum_if(mask, variance) + _SMOOTHING)
        for mask in out_of_fold_masks
    )
    training_values = feature_values.filter(F.col("fold") < _NUM_FOLDS)
    encodings = materialize(
        training_values.groupBy("kind", "trait").agg(F.array(*effects).alias("effects"))
    )
    effect = F.expr("coalesce(effects[fold], 0)")
    effects_by_kind = (
        sum_if(F.col("kind") == kind, effect) for kind in range(len(_FEATURE_KINDS))
    )
    return (
        skew_aware_join(
            feature_values, encodings, ["kind", "trait"], "left", spread_by="event_id"
        )
        .groupBy("event_id", "is_deleted", "fold")
        .agg(array_to_vector(F.array(*effects_by_kind)).alias("features"))
        .withColumn("label", F.col("is_deleted").cast("double"))
    )
