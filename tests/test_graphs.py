"""Test the graph jobs against single-machine reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from boardpulse.exceptions import ConvergenceError
from boardpulse.graphs.components import connected_components
from boardpulse.graphs.influence import compute_user_influence
from boardpulse.model import INTEGER, build_schema
from boardpulse.queries import insights
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import Workspace
from tests.builders import make_df, message, topic, write_forum
from tests.compare import collect_rows, collect_sql_rows

REPLIES_SQL = """SELECT m.user_id AS writer, t.user_id AS author
FROM forum_messages m JOIN forum_topics t ON t.id = topic_id WHERE m.user_id <> t.user_id"""


def write_forum_with_replies(data_dir, replies):
    topics = [topic(author, author) for author in {author for _, author in replies}]
    messages = [
        message(str(n), author, replier) for n, (replier, author) in enumerate(replies)
    ]
    return write_forum(data_dir, forum_topics=topics, forum_messages=messages)


def assert_is_page_rank(spark, data_dir):
    users, edges = np.unique(
        np.array(collect_sql_rows(REPLIES_SQL, data_dir), dtype=object),
        return_inverse=True,
    )
    repliers, authors = edges.T
    out_degrees, in_degrees = (
        np.bincount(endpoints, minlength=len(users)) for endpoints in edges.T
    )
    scores = np.full(len(users), 1 / len(users))
    for _ in range(300):
        contributions = np.bincount(
            authors, scores[repliers] / out_degrees[repliers], len(users)
        )
        scores = 0.15 / len(users) + 0.85 * (
            contributions + scores[out_degrees == 0].sum() / len(users)
        )
    expected_scores = [pytest.approx(score, rel=0.01) for score in scores]
    actual = collect_rows(insights.user_influence(spark, data_dir))
    assert actual == list(zip(users, out_degrees, in_degrees, expected_scores))
    assert sum(row[-1] for row in actual) == pytest.approx(1)


def modularity(replies, community_by_user):
    volumes = Counter(
        community_by_user[user_id] for reply in replies for user_id in reply
    )
    internal_edge_count = sum(
        community_by_user[replier] == community_by_user[author]
        for replier, author in replies
    )
    expected_fraction = sum(
        (volume / (2 * len(replies))) ** 2 for volume in volumes.values()
    )
    return internal_edge_count / len(replies) - expected_fraction


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
        (999, 500),
    ]
    edges_df = make_df(
        spark, build_schema(a=INTEGER, b=INTEGER), [{"a": a, "b": b} for a, b in edges]
    )
    with Workspace(spark) as workspace:
        actual = dict(collect_rows(connected_components(edges_df, workspace)))
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_influence_matches_page_rank(spark, any_forum):
    assert_is_page_rank(spark, any_forum)


def test_influence_converges_on_two_node_cycle_and_chain(spark, tmp_path):
    star_edges = [(f"fan {i}", "a") for i in range(200)]
    chain_edges = list(pairwise(f"link {i}" for i in range(30)))
    assert_is_page_rank(
        spark,
        write_forum_with_replies(
            tmp_path, [("a", "b"), ("b", "a"), *star_edges, *chain_edges]
        ),
    )


def test_influence_raises_when_scores_do_not_converge(spark, awkward):
    data = ForumData(spark, awkward)
    with pytest.raises(ConvergenceError):
        compute_user_influence(data.messages, data.topics, tolerance=1e-12, max_steps=1)


@pytest.mark.parametrize("forum", ["sample", "large_sample"])
def test_communities_meet_modularity_threshold(spark, request, forum):
    data_dir = request.getfixturevalue(forum)
    communities_df = insights.discussion_communities(spark, data_dir)
    community_by_user = dict(collect_rows(communities_df, "user_id", "community_id"))
    replies = collect_sql_rows(REPLIES_SQL, data_dir)
    assert modularity(replies, community_by_user) >= 0.3
    degrees = Counter(user_id for reply in replies for user_id in reply)
    assert dict(collect_rows(communities_df, "user_id", "replies")) == degrees
    assert all(
        community_by_user[community_id] == community_id <= user_id
        for user_id, community_id in community_by_user.items()
    )


def test_two_bridged_cliques_and_isolated_pair_form_three_communities(spark, tmp_path):
    groups = [["", " ", "a", "b", "c"], ["v", "w", "x", "y", "z"], ["～", "\U0001f600"]]
    replies = [pair for group in groups for pair in combinations(group, 2)] * 3
    data_dir = write_forum_with_replies(
        tmp_path, [*replies, ("c", "v"), ("alone", "alone"), (None, "a")]
    )
    actual = collect_rows(
        insights.discussion_communities(spark, data_dir), "user_id", "community_id"
    )
    assert actual == sorted(
        (user_id, group[0]) for group in groups for user_id in group
    )
