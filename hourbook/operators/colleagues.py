"""Compute exact co-attendance metrics without materializing attendee pairs for large meetings.

Small meetings are self-joined, which yields a bounded number of pairs per attendance row (seat).
For large meetings, mailboxes that attend exactly the same ones are grouped into a *circle*, and
circles are numbered and bucketed into blocks. Each pair of blocks that shares a meeting is compared
within one task, which emits only a total or the top matches per circle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.functions.fingerprints import set_fingerprint
from hourbook.operators.joins import repartition_if_small, skew_aware_join
from hourbook.operators.ordering import number_rows, top_per_group
from hourbook.sources.scratch import materialize

SMALL_MEETING = 32
BLOCK_CIRCLES = 1024

_BLOCK_COLUMNS = ("block", "other_block")
_SHARED_METRICS = ("meetings", "minutes")


@dataclass(frozen=True)
class _Circles:
    """Groups of mailboxes that attend exactly the same large meetings.

    Attributes:
        members: The ``circle`` of each mailbox that attends a large meeting.
        seats: Each circle's large-meeting attendance rows, with the circle's ``size`` and
            ``first`` (minimum) email address.
    """

    members: DataFrame
    seats: DataFrame

    @classmethod
    def of(cls, attendance_df: DataFrame) -> "_Circles | None":
        """Build circles from attendance rows, or return None if there are no large meetings."""
        large_meetings_df = attendance_df.filter(F.col("attendees") > SMALL_MEETING)
        if large_meetings_df.isEmpty():
            return None
        fingerprints_df = materialize(
            large_meetings_df.groupBy("user_email").agg(
                set_fingerprint("roster").alias("rosters"),
                F.min(F.struct("attendees", "roster")).alias("home"),
            )
        )
        circles_df = fingerprints_df.groupBy("home", "rosters").agg(
            F.count("*").alias("size"), F.min("user_email").alias("first")
        )
        # Number circles by their smallest large meeting to cluster co-attendees into few blocks.
        numbered_df = number_rows(circles_df, ["home", "rosters"]).withColumnRenamed(
            "row_no", "circle"
        )
        members_df = skew_aware_join(
            fingerprints_df, numbered_df.drop("home"), "rosters", spread_by="user_email"
        )
        representatives_df = numbered_df.selectExpr(
            "first AS user_email", "circle", "size", "first"
        )
        return cls(
            materialize(members_df.select("user_email", "circle")),
            materialize(
                skew_aware_join(
                    large_meetings_df,
                    representatives_df,
                    "user_email",
                    spread_by="roster",
                )
            ),
        )

    def comparisons(self) -> DataFrame:
        """Sum shared meetings and minutes per (``circle``, ``other``), partitioned by block pair."""
        blocks_df = materialize(
            self.seats.withColumn("block", F.expr(f"circle DIV {BLOCK_CIRCLES}"))
            .groupBy("roster", "block", *_SHARED_METRICS)
            .agg(F.collect_list(F.struct("circle", "size", "first")).alias("present"))
        )
        other_blocks_df = blocks_df.selectExpr(
            "roster", "block AS other_block", "present AS others"
        )
        num_partitions = int(
            blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            skew_aware_join(blocks_df, other_blocks_df, "roster", spread_by="block")
            .repartition(num_partitions, *_BLOCK_COLUMNS)
            .selectExpr(
                *_BLOCK_COLUMNS,
                *_SHARED_METRICS,
                "others",
                "explode(present.circle) AS circle",
            )
            .selectExpr(
                *_BLOCK_COLUMNS,
                *_SHARED_METRICS,
                "circle",
                "inline(others) AS (other, size, first)",
            )
            .groupBy(*_BLOCK_COLUMNS, "circle", "other", "size", "first")
            .agg(*sum_columns(*_SHARED_METRICS))
        )

    def shared_by(self, pairs_df: DataFrame) -> DataFrame:
        """Return shared large-meeting totals per mailbox pair, dropping pairs that share none."""
        user_circles_df = skew_aware_join(
            pairs_df.drop(*_SHARED_METRICS),
            self.members,
            "user_email",
            spread_by="colleague_email",
        )
        colleague_circles_df = self.members.toDF("colleague_email", "other")
        enriched_pairs_df = materialize(
            skew_aware_join(
                user_circles_df,
                colleague_circles_df,
                "colleague_email",
                spread_by="user_email",
            )
        )
        circle_pairs_df = enriched_pairs_df.select("circle", "other").distinct()
        attendance_df = skew_aware_join(
            circle_pairs_df, self.seats, "circle", spread_by="other"
        )
        other_attendance_df = self.seats.selectExpr("circle AS other", "roster")
        shared_meetings_df = skew_aware_join(
            attendance_df,
            other_attendance_df,
            ["other", "roster"],
            "left_semi",
            spread_by="circle",
        )
        totals_df = materialize(
            shared_meetings_df.groupBy("circle", "other").agg(
                *sum_columns(*_SHARED_METRICS)
            )
        )
        matched_df = skew_aware_join(
            enriched_pairs_df,
            totals_df,
            ["circle", "other"],
            spread_by=pairs_df.columns[:2],
        )
        return matched_df.select(*pairs_df.columns)


def rank_top_colleagues(attendance_df: DataFrame, count: int) -> DataFrame:
    """Return each mailbox's top ``count`` colleagues by shared ``minutes``, ranked in ``place``.

    A top colleague either shares a small meeting with the mailbox or ranks among the top by large
    meetings alone, so only those candidates are considered.
    """
    colleague_order = (F.desc("minutes"), "colleague_email")
    candidates_df = _aggregate_small_meeting_pairs(attendance_df)
    if circles := _Circles.of(attendance_df):
        # Keep count + 1 rows because a mailbox can appear among its own circle's matches.
        circle_order = (F.desc("minutes"), "first")
        top_circles_df = top_per_group(
            circles.comparisons(), ["circle"], circle_order, count + 1
        )
        representatives_df = top_per_group(
            circles.members, ["circle"], ["user_email"], count + 1
        )
        representatives_df = representatives_df.selectExpr(
            "circle AS other", "user_email AS colleague_email"
        )
        circle_matches_df = skew_aware_join(
            materialize(top_circles_df), representatives_df, "other", spread_by="circle"
        )
        top_matches_df = materialize(
            top_per_group(circle_matches_df, ["circle"], colleague_order, count + 1)
        )
        user_matches_df = skew_aware_join(
            circles.members, top_matches_df, "circle", spread_by="user_email"
        )
        large_meeting_pairs_df = circles.shared_by(candidates_df).union(
            user_matches_df.select(*candidates_df.columns)
        )
        combined_df = candidates_df.union(
            large_meeting_pairs_df.filter("user_email <> colleague_email").distinct()
        )
        candidates_df = combined_df.groupBy("user_email", "colleague_email").agg(
            *sum_columns(*_SHARED_METRICS)
        )
    return top_per_group(candidates_df, ["user_email"], colleague_order, count)


def count_colleagues(attendance_df: DataFrame) -> DataFrame:
    """Count the distinct ``colleagues`` who share at least one meeting with each mailbox."""
    pairs_df = _aggregate_small_meeting_pairs(attendance_df)
    counts_df = pairs_df.selectExpr("user_email", "1L AS colleagues")
    if circles := _Circles.of(attendance_df):
        circle_totals_df = materialize(
            circles.comparisons().groupBy("circle").agg(*sum_columns("size"))
        )
        large_meeting_counts_df = skew_aware_join(
            circles.members, circle_totals_df, "circle", spread_by="user_email"
        )
        overlap_correction_df = circles.shared_by(pairs_df).selectExpr(
            "user_email", "-1"
        )
        counts_df = counts_df.union(
            large_meeting_counts_df.selectExpr("user_email", "size - 1")
        ).union(overlap_correction_df)
    return counts_df.groupBy("user_email").agg(*sum_columns("colleagues"))


def _aggregate_small_meeting_pairs(attendance_df: DataFrame) -> DataFrame:
    small_meetings_df = attendance_df.filter(F.col("attendees") <= SMALL_MEETING)
    colleagues_df = small_meetings_df.selectExpr(
        "roster", "user_email AS colleague_email"
    )
    return materialize(
        skew_aware_join(
            repartition_if_small(small_meetings_df, ["roster", "user_email"]),
            colleagues_df,
            "roster",
            spread_by="user_email",
        )
        .filter("user_email <> colleague_email")
        .groupBy("user_email", "colleague_email")
        .agg(*sum_columns(*_SHARED_METRICS))
    )
