"""PageRank and community detection on the graph of shared meetings.

Both propagate values from mailboxes to rosters and back, so an iteration costs one row per
mailbox-roster membership even when the whole organisation attends one meeting.
"""

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.fingerprints import fingerprint
from hourbook.operators.joins import SaltedFrame, skew_aware_join
from hourbook.operators.ordering import top_per_group
from hourbook.sources.scratch import materialize

SMALL_ROSTER = 1024
"""Maximum number of attendees whose labels are compared within a single task."""

_ITERATIONS_PER_CHECK = 3
_SYNCHRONOUS_ITERATIONS = 8
_VOTER_COLUMNS = ("user_email", "voice", "label")


class ConvergenceError(RuntimeError):
    """Raised when label propagation does not converge within the iteration limit."""


def page_rank(memberships: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute each mailbox's ``total_weight`` and weighted PageRank ``score``; scores average 1.

    The edge weight between two mailboxes is their number of shared meetings. Iterates until every
    score is guaranteed to be within the relative ``tolerance`` of its exact value.
    """
    if not (0 <= damping < 1 and 1e-6 <= tolerance < 1):
        raise ValueError(
            "Damping must be from 0 to below 1, the tolerance from 1e-6 to below 1"
        )
    mailboxes = memberships.groupBy("user_email").agg(
        F.expr("sum(meetings * (attendees - 1)) AS total_weight"),
        F.expr("-sum(meetings) AS meetings"),
    )
    # Add a single-member roster per mailbox. Its negative weight cancels the mailbox's contribution
    # to itself in real rosters, and it carries the mailbox's state through each iteration.
    self_loops = mailboxes.withColumn("roster", fingerprint("user_email"))
    memberships = materialize(
        self_loops.unionByName(memberships, allowMissingColumns=True)
    )
    senders = SaltedFrame(
        memberships.select("user_email", "roster"), "user_email", spread_by="roster"
    )
    receivers = SaltedFrame(memberships, "roster", spread_by="user_email")

    scores = mailboxes.selectExpr(
        "user_email", "total_weight", "1D AS score", "1D AS previous"
    )
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = _run_page_rank_iteration(scores, senders, receivers, damping)
        scores = materialize(scores)
        if _has_converged(scores, damping, tolerance):
            return scores.selectExpr("user_email", "total_weight", "estimate AS score")


def _run_page_rank_iteration(
    scores: DataFrame, senders: SaltedFrame, receivers: SaltedFrame, damping: float
) -> DataFrame:
    """Run one iteration: ``estimate`` is the standard update and ``previous`` the input score.

    The new ``score`` over-relaxes the estimate by the optimal factor for a symmetric graph
    (second-order Richardson iteration), which cuts the number of iterations by two thirds.
    """
    relaxation_factor = 2 / (1 + sqrt(1 - damping**2))
    roster_totals = (
        senders.join(scores)
        .groupBy("roster")
        .agg(
            F.expr("sum(score / total_weight) AS pool"),
            F.expr("max(score) AS score"),
            F.expr("max(previous) AS previous"),
        )
    )
    return (
        receivers.join(roster_totals)
        .groupBy("user_email")
        .agg(
            F.expr(f"{1 - damping}D + {damping}D * sum(meetings * pool) AS estimate"),
            F.expr("max(total_weight) AS total_weight"),
            F.expr("max_by(score, total_weight) AS current"),
            F.expr("max_by(previous, total_weight) AS earlier"),
        )
        .selectExpr(
            "user_email",
            "total_weight",
            "estimate",
            f"earlier + {relaxation_factor}D * (estimate - earlier) AS score",
            "current AS previous",
        )
    )


def _has_converged(scores: DataFrame, damping: float, tolerance: float) -> bool:
    """Return whether the last iteration's residuals bound the error within the tolerance.

    If no residual exceeds ``(1 - damping) * (a + b * weight)``, then no score's error exceeds
    ``a * score + b * weight``. Each of the two terms gets half of the tolerance.
    """
    half_tolerance = tolerance / (2 + tolerance)
    score_per_weight = scores.agg(F.expr("min(estimate / total_weight)")).scalar()
    max_residual = (
        (1 - damping) * half_tolerance * (1 + score_per_weight * F.col("total_weight"))
    )
    return scores.filter(F.expr("abs(estimate - previous)") > max_residual).isEmpty()


def propagate_labels(memberships: DataFrame, most_passes: int) -> DataFrame:
    """Assign each mailbox a team ``label`` by a weighted vote of its co-attendees.

    Larger meetings have less weight, and the other attendees share that weight. A mailbox's vote
    is down-weighted by its meeting count, so that one which attends everybody's meetings does not
    merge them into a single team. Each roster, of any size, supplies its top two candidate labels.

    Labels have converged when no mailbox has a candidate with more support than its current label.
    Raises :class:`ConvergenceError` if they have not converged after ``most_passes`` iterations.
    """
    memberships = memberships.withColumn(
        "tie", F.expr("meetings / pow(attendees - 1, 1.5)")
    )
    is_small = F.col("attendees") <= SMALL_ROSTER
    small_rosters, large_rosters = (
        SaltedFrame(
            memberships.filter(size_filter).select("user_email", "roster", "tie"),
            "user_email",
            "roster",
        )
        for size_filter in (is_small, ~is_small)
    )
    has_large_rosters = not memberships.filter(~is_small).isEmpty()
    vote_weights = memberships.groupBy("user_email").agg(
        F.expr("1 / sqrt(sum(meetings)) AS voice")
    )
    members = materialize(vote_weights.withColumn("label", F.col("user_email")))
    for iteration in range(most_passes):
        voters = _hint_shuffle_join(members.select(*_VOTER_COLUMNS))
        support = _compute_small_roster_support(small_rosters.join(voters))
        if has_large_rosters:
            support = support.union(
                _compute_large_roster_support(large_rosters.join(voters))
            )
        preferred_labels = materialize(_select_preferred_labels(support))
        if preferred_labels.filter("favourite <> label").isEmpty():
            return preferred_labels.select("user_email", "label")
        # Labels may only decrease in one iteration and only increase in the next, to prevent swaps.
        # Later iterations update a varying half of the mailboxes, which also breaks longer cycles.
        update_condition = f"favourite {'>' if iteration % 2 else '<'} label"
        if iteration >= _SYNCHRONOUS_ITERATIONS:
            update_condition = f"xxhash64(user_email, {iteration}) < 0"
        members = preferred_labels.withColumn(
            "label", F.expr(f"IF({update_condition}, favourite, label)")
        )
    raise ConvergenceError(f"Teams had not settled after {most_passes} passes")


def _select_preferred_labels(support: DataFrame) -> DataFrame:
    """Return each mailbox's current ``label`` and its best-supported label as ``favourite``."""
    # Round the sums so that floating-point summation order cannot decide a tie.
    return (
        support.groupBy(*_VOTER_COLUMNS, "choice")
        .agg(F.expr("float(sum(support)) AS support"))
        .groupBy(*_VOTER_COLUMNS)
        .agg(
            F.expr(
                "min_by(choice, struct(-support, choice <> label, choice)) AS favourite"
            )
        )
    )


def _compute_small_roster_support(votes: DataFrame) -> DataFrame:
    """Compute ``support`` for each member's own label and its roster's top two, in one shuffle."""
    rank_window = Window.partitionBy("roster").orderBy(
        F.expr("float(volume)").desc(), "label"
    )
    roster_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first, second = (
        F.first(F.expr(f"IF(place = {rank}, struct(label, volume), NULL)"), True).over(
            roster_window
        )
        for rank in (1, 2)
    )
    other_candidates = "filter(offers, offer -> offer.label <> label)"
    own_candidate = "array(struct(label, volume - voice AS volume))"
    return (
        votes.repartition("roster")
        .withColumn(
            "volume", F.sum("voice").over(Window.partitionBy("roster", "label"))
        )
        .withColumn("place", F.dense_rank().over(rank_window))
        .withColumn("offers", F.array(first, second))
        .selectExpr(
            *_VOTER_COLUMNS,
            "tie",
            f"inline(concat({other_candidates}, {own_candidate})) AS (choice, heard)",
        )
        .selectExpr(*_VOTER_COLUMNS, "choice", "tie * heard AS support")
    )


def _compute_large_roster_support(votes: DataFrame) -> DataFrame:
    """Like :func:`_compute_small_roster_support`, but salted joins split a roster across tasks."""
    votes = materialize(votes)
    label_totals = votes.groupBy("roster", "label").agg(F.sum("voice").alias("volume"))
    top_labels = top_per_group(
        label_totals, ["roster"], [F.expr("float(volume)").desc(), "label"], 2
    )
    candidates = materialize(
        top_labels.selectExpr("roster", "label AS choice", "volume")
    )
    own_totals = SaltedFrame(votes, ["roster", "label"], spread_by="user_email").join(
        _hint_shuffle_join(label_totals)
    )
    other_totals = skew_aware_join(
        votes, candidates, "roster", spread_by="user_email"
    ).filter("choice <> label")
    return other_totals.selectExpr(
        *_VOTER_COLUMNS, "choice", "tie * volume AS support"
    ).union(own_totals.selectExpr(*_VOTER_COLUMNS, "label", "tie * (volume - voice)"))


def _hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join; a broadcast would go through the driver on every iteration."""
    return table.hint("shuffle_hash")
