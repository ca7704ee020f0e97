"""Check approximate aggregates against exact values and evaluate models on held-out events."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import ceil, floor
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourbook.plans.insights.patterns import cluster_work_patterns
from hourbook.plans.insights.planning import (
    forecast_activity_hours,
    predict_cancellations,
)
from hourbook.plans.insights.sketches import (
    PROJECT_REACH,
    approx_duration_quantiles,
    approx_frequent_subjects,
    approx_project_reach,
)
from hourbook.plans.insights.tagging import suggest_activity, suggest_project
from hourbook.plans.insights.topics import NO_TOPIC, untagged_topics
from hourbook.sources.store import Store
from tests.support import (
    BO,
    CY,
    collect_sorted_column,
    run_sql_definition,
    make_event,
    session_settings,
    stored,
    values,
)

NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture(scope="module", params=["awkward_dir", "large_dir"])
def organisation(request):
    """Return a dataset directory and its active events as dictionaries."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_sql_definition(data_dir, "timed_events")


@pytest.fixture(scope="module")
def many_events(large_dir):
    return run_sql_definition(large_dir, "timed_events")


def test_approx_project_reach_is_within_tolerance(spark, organisation):
    data_dir, events = organisation
    mailboxes = defaultdict(list)
    for row in events:
        for project in row["projects"]:
            for period in (row["month"], "all"):
                mailboxes[project, period].append(row["user_email"])
    result = values(approx_project_reach(spark, data_dir))
    assert [row[:2] for row in result] == sorted(mailboxes)
    for project, period, count, estimate in result:
        assert count == len(mailboxes[project, period])
        assert estimate == pytest.approx(
            len(set(mailboxes[project, period])), rel=0.05, abs=1
        )


def test_stored_hll_sketches_merge_across_periods(spark, folder, store_dir):
    mailboxes_by_month = {
        "2024-01": [BO],
        "2024-02": [BO, CY],
        "2024-07": ["later@corp.example"],
    }
    events = [
        make_event(
            month + mailbox,
            f"{month}-10",
            user_email=mailbox,
            categories=["[PROJECT] A"],
        )
        for month, mailboxes in mailboxes_by_month.items()
        for mailbox in mailboxes
    ]
    approx_project_reach(spark, folder(**stored(events)), store_dir=store_dir)
    quarter_df = (
        Store.open(spark, store_dir).read(PROJECT_REACH).filter("period <= '2024-03'")
    )
    assert (
        quarter_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] == 2
    )


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, organisation):
    data_dir, events = organisation
    durations = defaultdict(list)
    for row in events:
        for activity in row["activities"] or [None]:
            durations[activity].append(row["minutes"])
    result = values(approx_duration_quantiles(spark, data_dir))
    assert {row[0] for row in result} == set(durations)
    for activity, count, *estimates in result:
        sorted_durations = sorted(durations[activity])
        assert count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = floor((quantile - 0.005) * count)
            high = ceil((quantile + 0.005) * count)
            assert (
                sorted_durations[max(low, 1) - 1]
                <= estimate
                <= sorted_durations[min(high, count) - 1]
            )


def test_frequent_subjects_have_full_recall_and_bounded_error(
    spark, organisation, as_if_large
):
    data_dir, events = organisation
    keys = [
        (row["subject"] or "").strip(" ").lower()
        for row in events
        if not row["projects"]
    ]
    exact = Counter(filter(None, keys))
    estimates = dict(values(approx_frequent_subjects(spark, data_dir)))
    assert {
        key for key, count in exact.items() if count >= 0.005 * exact.total()
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact[key] >= 0.004 * exact.total()
        assert abs(estimate - exact[key]) <= 0.001 * exact.total()


def get_training_labels(events, label_col):
    training_rows = (
        row
        for row in events
        if row["start_date"] < NEW_YEAR and len(row[label_col]) == 1
    )
    return [(row["user_email"], row[label_col][0]) for row in training_rows]


def test_activity_suggestions_beat_majority_class_baseline(
    spark, large_dir, many_events
):
    label_counts = Counter(
        label for _, label in get_training_labels(many_events, "activities")
    )
    rows = suggest_activity(spark, large_dir).collect()
    held_out = [row for row in rows if row.actual_activity]
    accuracy = mean(row.suggested_activity == row.actual_activity for row in held_out)
    baseline = mean(
        label_counts.most_common(1)[0][0] == row.actual_activity for row in held_out
    )
    assert accuracy >= baseline + 0.3
    assert all(
        row.suggested_activity in label_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    assert len(rows) - len(held_out) == sum(
        not row["activities"] for row in many_events
    )


def test_project_suggestions_beat_per_mailbox_majority_class_baseline(
    spark, large_dir, many_events
):
    label_counts = defaultdict(Counter)
    for mailbox, label in sorted(get_training_labels(many_events, "projects")):
        label_counts[mailbox][label] += 1
    rows = suggest_project(spark, large_dir).collect()
    held_out = [row for row in rows if row.actual_project]
    accuracy = mean(row.suggested_project == row.actual_project for row in held_out)
    majority_labels = {
        mailbox: counts.most_common(1)[0][0] for mailbox, counts in label_counts.items()
    }
    assert (
        accuracy
        >= mean(
            majority_labels[row.user_email] == row.actual_project for row in held_out
        )
        + 0.1
    )
    assert all(row.suggested_project in label_counts[row.user_email] for row in rows)
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_suggestions_use_mailbox_history_and_full_text_without_label_leakage(
    spark, folder
):
    common_project = "[PROJECT] Usual"
    rare_project = "[PROJECT] Rare"
    other_project = "[PROJECT] Foreign"
    training_date = "2024-05-01"
    other_mailbox_fields = {"user_email": BO, "categories": [other_project]}
    events = [
        *(
            make_event(
                f"u{n}", training_date, subject="Routine", categories=[common_project]
            )
            for n in range(6)
        ),
        *(
            make_event(
                f"r{n}", training_date, subject="Harbour", categories=[rare_project]
            )
            for n in range(3)
        ),
        *(
            make_event(f"f{n}", training_date, subject="Moon", **other_mailbox_fields)
            for n in range(3)
        ),
        make_event("blank", subject=None, description=None),
        make_event("deep", subject="", description="word " * 10_000 + "<b>harbour</b>"),
        make_event("later", subject="Moon", categories=[other_project]),
        make_event("no history", user_email=CY),
        make_event("two projects", categories=[common_project, rare_project]),
    ]
    data_dir = folder(**stored(events))
    suggestions_df = suggest_project(spark, data_dir)
    assert values(
        suggestions_df, "event_id", "actual_project", "suggested_project"
    ) == [
        ("blank", None, common_project),
        ("deep", None, rare_project),
        ("later", other_project, common_project),
    ]
    cold_start_df = suggest_activity(spark, data_dir)
    assert values(cold_start_df, "suggested_activity", "confidence") == [
        (None, None)
    ] * len(events)


def test_same_word_maps_to_different_project_per_mailbox(spark, folder):
    events = []
    for n in range(40):
        history = [("Routine", "[PROJECT] Usual")] * 4 + [
            ("Launch", f"[PROJECT] m{n}")
        ] * 2
        events += [
            make_event(
                f"{n} {index}",
                "2024-05-01",
                None,
                [name],
                subject=subject,
                user_email=f"m{n}",
            )
            for index, (subject, name) in enumerate(history)
        ]
        events.append(make_event(f"{n} asked", subject="Launch", user_email=f"m{n}"))
    rows = suggest_project(spark, folder(**stored(events))).collect()
    assert len(rows) == 40
    assert all(row.suggested_project == f"[PROJECT] {row.user_email}" for row in rows)


def test_forecast_beats_recent_daily_mean_baseline(spark, large_dir, many_events):
    today = date(2024, 12, 16)
    recent_hours = Counter()
    for row in many_events:
        if (
            1 <= row["minutes"] < 1440
            and today - timedelta(days=56) <= row["event_date"] < today
        ):
            for activity in row["activities"]:
                recent_hours[activity] += row["minutes"] / 60
    rows = forecast_activity_hours(spark, large_dir, today=today).collect()
    error = sum(abs(row.actual_hours - row.forecast_hours) for row in rows)
    baseline = sum(
        abs(row.actual_hours - recent_hours[row.activity_name] / 56) for row in rows
    )
    assert error < 0.9 * baseline


def test_cancellation_probabilities_meet_auc_and_calibration_thresholds(
    spark, large_dir
):
    labels, probabilities = np.array(
        values(predict_cancellations(spark, large_dir).drop("event_id"))
    ).T
    positive_scores = probabilities[labels == 1, None]
    negative_scores = probabilities[None, labels == 0]
    assert (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean() >= 0.6
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.03)
    assert 0 <= probabilities.min() <= probabilities.max() <= 1


@pytest.mark.parametrize("past_flags", [[], [False] * 3, [True, False, False]])
def test_cancellation_probabilities_have_no_label_leakage(spark, folder, past_flags):
    past_events = [
        make_event(f"p{n}", "2024-05-01", is_deleted=flag)
        for n, flag in enumerate(past_flags)
    ]
    null_fields = {"subject": None, "user_name": None}
    future_events = [
        make_event(str(flag), is_deleted=flag, **null_fields) for flag in (True, False)
    ]
    probabilities = collect_sorted_column(
        predict_cancellations(spark, folder(**stored(past_events + future_events))),
        "probability",
    )
    assert len(probabilities) == 2 and 0 < probabilities[0] == probabilities[1] < 1


def test_work_pattern_clusters_are_compact(spark, organisation):
    data_dir, events = organisation
    pair_counts = Counter(
        (row["user_email"], name) for row in events for name in row["activities"]
    )
    mailboxes, activities = (sorted(set(keys)) for keys in zip(*pair_counts))
    counts = np.array(
        [[pair_counts[mailbox, name] for name in activities] for mailbox in mailboxes]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    result = values(cluster_work_patterns(spark, data_dir))
    emails, totals, clusters, distances = map(np.array, zip(*result))

    assert list(emails) == mailboxes and list(totals) == list(counts.sum(axis=1))
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(clusters)), clusters]
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_work_patterns_do_not_depend_on_partitioning(spark, sample_dir):
    expected = values(
        cluster_work_patterns(spark, sample_dir), "user_email", "cluster_no"
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, partition_settings):
        assert (
            values(cluster_work_patterns(spark, sample_dir), "user_email", "cluster_no")
            == expected
        )


def test_topics_group_recurring_themes_and_preserve_total_hours(spark, folder):
    subjects = [
        "Hiring interview",
        "Plan hiring",
        "hiring debrief",
        "Lunch",
        " LUNCH ",
        "Dentist",
    ]
    events = [
        make_event(subject, subject=subject, description="In the office")
        for subject in subjects
    ]
    events += [
        make_event("by description", subject=None, description="<p>About hiring</p>"),
        make_event("has a project", subject="Lunch", categories=["[PROJECT] A"]),
        make_event("deleted", subject="Lunch", is_deleted=True),
    ]
    topics = untagged_topics(spark, folder(**stored(events))).collect()
    assert [(row.topic, row.hours) for row in topics] == [
        ("hiring", 4.0),
        ("lunch", 2.0),
        (NO_TOPIC, 1.0),
    ]
    assert topics[0].keywords.startswith("hiring")


def test_topics_cover_each_untagged_event_once(spark, organisation):
    data_dir, events = organisation
    minutes = [max(row["minutes"], 0) for row in events if not row["projects"]]
    topics = untagged_topics(spark, data_dir).collect()
    assert sum(row.events for row in topics) == len(minutes)
    assert sum(row.hours for row in topics) == pytest.approx(sum(minutes) / 60)


def test_topics_ignore_leading_verbs(spark, folder):
    verbs = ["Continue", "Wrap up", "Check"]
    themes = ["audit", "budget", "contract", "portal"]
    subjects = [f"{verb} {theme}" for verb in verbs for theme in themes]
    subjects += ["Caf\u00e9 break", "Cafe\u0301 break"]
    topics_df = untagged_topics(
        spark, folder(**stored([make_event(s, subject=s) for s in subjects]))
    )
    assert dict(values(topics_df, "topic", "events")) == {
        **dict.fromkeys(themes, 3),
        "cafe break": 2,
    }


def test_suggestions_use_words_shared_by_many_labels(spark, folder):
    history = [("Routine", "Usual")] * 14 + [("Launch", "Most")] * 12
    history += [
        ("Launch" if n % 2 else "Routine", f"Other {n}") for n in range(60)
    ] * 10
    events = [
        make_event(
            str(n), "2024-05-01", subject=subject, categories=[f"[ACTIVITY] {name}"]
        )
        for n, (subject, name) in enumerate(history)
    ]
    data_dir = folder(**stored([*events, make_event("asked", subject="Launch")]))
    assert collect_sorted_column(
        suggest_activity(spark, data_dir), "suggested_activity"
    ) == ["[ACTIVITY] Most"]
