"""Test graph and similarity algorithms that avoid pair enumeration against all-pairs references."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from hourbook.operators import colleagues, propagation
from hourbook.operators.components import connected_components
from hourbook.operators.meetings import build_roster_memberships
from hourbook.operators.propagation import ConvergenceError
from hourbook.plans.categories.usage import category_rules
from hourbook.plans.network.meetings import top_collaborators
from hourbook.plans.network.structure import (
    mailbox_influence,
    meeting_communities,
    similar_mailboxes,
)
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENTS
from tests.support import (
    assert_matches_definition,
    run_sql_definition,
    make_event,
    executed_plans,
    get_rows_written_by_stage,
    stored,
    values,
    write_tables,
)


def meetings(attendee_lists):
    """Build stored tables with one meeting per attendee list, varying the meeting durations."""
    events = [
        make_event(
            f"{meeting_index} {attendee_index}",
            end=f"2025-01-15 {10 + meeting_index % 3}:00",
            subject=f"Meeting {meeting_index}",
            user_email=f"m{attendee:03d}",
        )
        for meeting_index, attendees in enumerate(attendee_lists)
        for attendee_index, attendee in enumerate(attendees)
    ]
    return stored(events)


def make_meetings_of_varied_sizes():
    rng = Random(3)
    sizes = [80, 70, 45, 33, 32, 17, 16, 9, 5, *[4, 3, 2] * 12]
    return meetings(
        [rng.sample(range(80), size) for size in sizes] + [[90, 91, 91], [92]]
    )


def partition(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return sorted(map(sorted, groups.values()))


def assert_influence_matches_reference(spark, data_dir):
    pairs = run_sql_definition(data_dir, "colleague_pairs")
    mailboxes = sorted({pair["user_email"] for pair in pairs})
    weights = np.zeros((len(mailboxes), len(mailboxes)))
    for pair in pairs:
        indices = (
            mailboxes.index(pair[column])
            for column in ("user_email", "colleague_email")
        )
        weights[tuple(indices)] = pair["meetings"]
    coefficients = np.eye(len(mailboxes)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(coefficients, np.full(len(mailboxes), 0.15))

    actual = values(mailbox_influence(spark, data_dir))
    expected_degrees = list(
        zip(mailboxes, (weights > 0).sum(axis=0), weights.sum(axis=0))
    )
    assert [row[:3] for row in actual] == expected_degrees
    assert [row[3] for row in actual] == pytest.approx(expected_scores, rel=0.01)


@pytest.mark.parametrize("small, block", [(4, 7), (32, 1024)])
def test_top_collaborators_are_exact_with_large_meetings(
    spark, folder, monkeypatch, small, block
):
    monkeypatch.setattr(colleagues, "SMALL_MEETING", small)
    monkeypatch.setattr(colleagues, "BLOCK_CIRCLES", block)
    data_dir = folder(**make_meetings_of_varied_sizes())
    assert_matches_definition(
        top_collaborators(spark, data_dir), data_dir, "top_collaborators"
    )


def test_influence_with_large_meetings(spark, folder, monkeypatch):
    monkeypatch.setattr(colleagues, "BLOCK_CIRCLES", 3)
    assert_influence_matches_reference(spark, folder(**make_meetings_of_varied_sizes()))


def test_rows_written_scale_linearly_with_attendees_of_overlapping_meetings(
    spark, tmp_path
):
    def measure_rows_written(attendee_count):
        rng = Random(attendee_count)
        rosters = [
            rng.sample(range(2 * attendee_count), attendee_count) for _ in range(16)
        ]
        data_dir = write_tables(tmp_path / str(attendee_count), **meetings(rosters))
        memberships_df = build_roster_memberships(
            Store.open(spark, data_dir).read(EVENTS)
        )
        rows_before = get_rows_written_by_stage(spark)
        colleagues.rank_top_colleagues(memberships_df, 5).collect()
        colleagues.count_colleagues(memberships_df).collect()
        return get_rows_written_by_stage(spark) - rows_before

    assert measure_rows_written(400).total() < 2.2 * measure_rows_written(200).total()


def test_influence_on_star_and_chain_graph(spark, folder):
    star = [[0, leaf] for leaf in range(1, 60)]
    chain = [[n, n + 1] for n in range(59, 90)]
    assert_influence_matches_reference(spark, folder(**meetings(star + chain)))


def test_influence_on_edge_case_data(spark, awkward_dir):
    assert_influence_matches_reference(spark, awkward_dir)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n + 1, n) for n in range(500)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-5, -5)], "a int, b int"
    )
    assert partition(values(connected_components(edges_df), "node", "component")) == [
        [-2, -1],
        list(range(501)),
        list(range(1000, 1200)),
    ]


def test_detects_teams_despite_hub_all_hands_and_cross_team_meetings(spark, folder):
    rng = Random(5)
    teams = [
        list(range(first, first + size))
        for first, size in ((1, 4), (5, 7), (12, 5), (17, 2))
    ]
    team_meetings = [
        rng.sample(team, rng.randint(2, len(team))) for team in teams for _ in range(15)
    ]
    one_to_ones = [list(pair) for pair in combinations(range(19, 24), 2)] * 2
    hub_meetings = [[0, *rng.sample(team, 2)] for team in teams for _ in range(6)]
    noise_meetings = [[1, 5], [6, 12], [13, 17], [18, 19], list(range(24)), [99]]

    communities_df = meeting_communities(
        spark,
        folder(**meetings(team_meetings + one_to_ones + hub_meetings + noise_meetings)),
    )

    members = values(
        communities_df.filter("user_email <> 'm000'"), "user_email", "team_id"
    )
    expected = (*teams, range(19, 24), [99])
    assert partition(members) == [[f"m{n:03d}" for n in team] for team in expected]


def test_label_propagation_converges_when_mailbox_is_tied_between_teams(spark, folder):
    team_meetings = [[1, 2, 3], [4, 5, 6]] * 5
    bridge_meetings = [[3, 7], [4, 7]]
    all_hands = [list(range(1, 200))]
    communities_df = meeting_communities(
        spark,
        folder(**meetings(team_meetings + bridge_meetings + all_hands)),
        most_passes=10,
    )
    assert communities_df.filter("user_email = 'm007'").first().team_size == 4


def test_each_disjoint_group_forms_one_team_regardless_of_size(spark, folder):
    groups = [range(32), range(100, 133), range(200, 400), [999]]
    communities_df = meeting_communities(spark, folder(**meetings(groups * 10)))
    assert values(communities_df.drop("user_email", "meeting_hours").distinct()) == [
        ("m000", 32, 10),
        ("m100", 33, 10),
        ("m200", 200, 10),
        ("m999", 1, 0),
    ]


def test_label_propagation_does_not_broadcast_labels(spark, folder):
    memberships_df = build_roster_memberships(
        Store.open(spark, folder(**meetings([[1, 2, 3], [4, 5]]))).read(EVENTS)
    )
    with executed_plans(spark) as plans:
        labels_df = propagation.propagate_labels(memberships_df, most_passes=10)
    assert partition(values(labels_df)) == [["m001", "m002", "m003"], ["m004", "m005"]]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_labels_are_independent_of_roster_size_threshold(spark, folder, monkeypatch):
    rng = Random(7)
    rosters = [
        rng.sample(range(n % 3 * 6, n % 3 * 6 + 7), 2 + n % 4) for n in range(30)
    ]
    memberships_df = build_roster_memberships(
        Store.open(spark, folder(**meetings(rosters))).read(EVENTS)
    )
    expected = values(propagation.propagate_labels(memberships_df, most_passes=30))
    monkeypatch.setattr(propagation, "SMALL_ROSTER", 3)
    assert (
        values(propagation.propagate_labels(memberships_df, most_passes=30)) == expected
    )


def test_meeting_communities_raises_when_not_converged(spark, folder):
    with pytest.raises(ConvergenceError):
        meeting_communities(spark, folder(**meetings([[1, 2, 3]])), most_passes=1)


def test_sample_communities_have_high_modularity(spark, sample_dir):
    team_by_mailbox = dict(
        values(meeting_communities(spark, sample_dir), "user_email", "team_id")
    )
    intra_team_weight = 0
    volume_by_team = defaultdict(int)
    for pair in run_sql_definition(sample_dir, "colleague_pairs"):
        user_team = team_by_mailbox[pair["user_email"]]
        colleague_team = team_by_mailbox[pair["colleague_email"]]
        volume_by_team[user_team] += pair["meetings"]
        intra_team_weight += pair["meetings"] * (user_team == colleague_team)
    total = sum(volume_by_team.values())
    modularity = intra_team_weight / total - sum(
        (volume / total) ** 2 for volume in volume_by_team.values()
    )
    assert modularity > 0.7


def test_similar_mailboxes_are_exact_with_high_project_overlap(spark, folder):
    rng = Random(11)
    projects = [f"[PROJECT] {number}" for number in range(10)]
    events = [
        make_event(
            str(n),
            user_email=f"m{n}",
            categories=rng.sample(projects, rng.randint(2, 10)),
        )
        for n in range(120)
    ]
    data_dir = folder(**stored(events))
    assert_matches_definition(
        similar_mailboxes(spark, data_dir), data_dir, "similar_mailboxes"
    )


def test_category_rules_are_exact_with_many_categories_per_event(spark, folder):
    rng = Random(13)
    names = [f"c{number}" for number in range(60)]
    category_lists = [rng.sample(names[:8], 3) for _ in range(30)]
    category_lists += [rng.sample(names, 45) for _ in range(7)]
    data_dir = folder(
        **stored(
            [
                make_event(str(n), categories=categories)
                for n, categories in enumerate(category_lists)
            ]
        )
    )
    assert_matches_definition(
        category_rules(spark, data_dir), data_dir, "category_rules"
    )
