"""Test skew-aware operators, which spread hot keys across tasks, against plain Python references."""

from collections import Counter
from itertools import groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from hourbook.jobs import discover_jobs
from hourbook.operators.joins import fits_broadcast, skew_aware_join
from hourbook.operators.ordering import (
    exact_median,
    number_in_groups,
    number_rows,
    with_running_sums,
    collapse_consecutive_runs,
)
from hourbook.sources.scratch import materialize
from tests.support import assert_matches_definition, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    """Return (key, order, value) tuples skewed toward one hot key."""
    rng = Random(1)
    keys = rng.choices(["hot", "a", "m", "z"], [20, 1, 1, 1], k=600)
    return [(key, order, rng.randrange(3)) for order, key in enumerate(keys)] + [
        ("one", 600, 7)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return materialize(
        spark.createDataFrame(rows, "key string, turn bigint, value bigint")
    )


def group_rows_by_key(rows):
    return {
        key: list(group) for key, group in groupby(sorted(rows), lambda row: row[0])
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, frame, how):
    facts_df = frame.replace("z", None, "key")
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('a', 3), ('x', 4), (NULL, 5) AS t(key, tag)"
    )
    assert not fits_broadcast(lookup_df)
    joined_df = skew_aware_join(facts_df, lookup_df, "key", how, spread_by="turn")
    assert values(joined_df) == values(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_evenly(spark):
    facts_df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    joined_df = skew_aware_join(
        facts_df, spark.range(40_000).toDF("key"), "key", spread_by="id"
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) == 8 and max(partition_sizes.values()) < 1.2 * 40_000 / 8
    )


def test_rows_are_numbered_across_partitions(frame, rows):
    numbered_df = number_rows(frame, ["key", "turn"])
    assert values(numbered_df) == [
        (*row, row_no) for row_no, row in enumerate(sorted(rows), start=1)
    ]


def test_rows_are_numbered_within_groups_that_span_partitions(frame, rows):
    numbered_df = number_in_groups(frame, ["key"], ["turn"])
    assert values(numbered_df, "key", "turn", "row_no", "group_size") == [
        (key, row[1], row_no, len(group))
        for key, group in group_rows_by_key(rows).items()
        for row_no, row in enumerate(group, start=1)
    ]


def test_medians_are_exact(frame, rows):
    expected = [
        (key, median(row[1] for row in group))
        for key, group in group_rows_by_key(rows).items()
    ]
    assert values(exact_median(frame, ["key"], "turn")) == expected


def test_running_sums_accumulate_across_blocks(frame, rows):
    blocked_df = frame.withColumn("block", F.expr("turn DIV 50"))
    running_sums_df = with_running_sums(
        blocked_df, ["key"], "block", ["turn"], ["value"]
    )
    assert values(running_sums_df, "turn", "value_so_far") == [
        (position, sum(row[2] for row in rows[: position + 1] if row[0] == key))
        for key, position, _ in rows
    ]


def test_consecutive_runs_are_collapsed_across_partitions(frame, rows):
    expected = []
    for group in group_rows_by_key(rows).values():
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        next_run_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], i + 1, len(run), next_run_starts[i]) for i, run in enumerate(runs)
        ]
    assert (
        values(collapse_consecutive_runs(frame, ["key"], "turn", ["value"])) == expected
    )


@pytest.mark.parametrize(
    "name",
    ["day_overview", "sync_calendars", "double_bookings", "free_slots", "page_events"],
)
def test_jobs_match_reference_with_broadcast_disabled(spark, awkward_dir, name):
    assert_matches_definition(
        discover_jobs()[name](spark, awkward_dir), awkward_dir, name
    )
