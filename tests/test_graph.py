"""Tests that compare the graph analyses with dense, single-machine reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from farelake.graph import queries
from farelake.graph.communities import zone_communities
from farelake.graph.flow_rank import flow_rank
from farelake.graph.paths import fastest_paths, observed_legs
from farelake.operators.joins import BROADCAST_LIMIT_SETTING
from farelake.sources import scratch
from tests.support import run_duckdb, make_df, settings, make_trip, values

pytestmark = pytest.mark.slow

ROUTES_SQL = "SELECT PULocationID, DOLocationID, count(*) FROM trips WHERE PULocationID + DOLocationID NOT NULL GROUP BY ALL"


def make_route_trips(spark, routes: list[tuple]):
    rows = [
        make_trip(PULocationID=src, DOLocationID=dst)
        for src, dst, count in routes
        for _ in range(count)
    ]
    return make_df(spark, rows)


def build_adjacency_matrix(edges: list[tuple]) -> tuple[list[int], np.ndarray]:
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    matrix = np.zeros((len(zones), len(zones)))
    for src, dst, weight in edges:
        matrix[zones.index(src), zones.index(dst)] += weight
    return zones, matrix


def assert_stationary(result_df, routes: list[tuple]) -> None:
    zones, counts = build_adjacency_matrix(routes)
    out_degrees = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, counts / np.maximum(out_degrees, 1), 1 / len(zones)
    )
    expected = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T,
        np.full(len(zones), 0.15 / len(zones)),
    )

    actual = values(result_df)
    assert [row[:3] for row in actual] == list(
        zip(zones, counts.sum(axis=1), counts.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-8)


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    assert_stationary(
        queries.zone_flow_rank(spark, data_dir),
        run_duckdb(data_dir, ROUTES_SQL).fetchall(),
    )


@pytest.mark.parametrize(
    "routes",
    [
        [(1, dst, dst) for dst in range(2, 9)],
        [(zone, zone + 1, 1) for zone in range(9)],
        [(5, 5, 2)],
    ],
    ids=["mostly dead ends", "one-way street", "one zone"],
)
def test_flow_rank_handles_dangling_nodes_and_self_loops(spark, routes):
    assert_stationary(flow_rank(make_route_trips(spark, routes)), routes)


def floyd_warshall(edges: list[tuple]) -> list[tuple]:
    zones, seconds = build_adjacency_matrix(edges)
    cost = np.where(seconds > 0, seconds * 1000 + 1, np.inf)
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return [
        (
            zones[src],
            zones[dst],
            *divmod(int(cost[src, dst]), 1000),
            int(seconds[src, dst]) or None,
        )
        for src, dst in np.argwhere(np.isfinite(cost))
        if src != dst
    ]


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    edges = run_duckdb(
        data_dir,
        "SELECT PULocationID, DOLocationID, list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] FROM trips "
        "WHERE PULocationID <> DOLocationID AND trip_seconds > 0 GROUP BY ALL HAVING count(*) >= 3",
    ).fetchall()

    assert values(queries.zone_fastest_paths(spark, data_dir)) == floyd_warshall(edges)


def test_fastest_paths_handle_long_chains_and_ties_with_broadcast_disabled(spark):
    edges = [(zone, zone + 1, 10) for zone in range(11)] + [
        (0, 11, 111),
        (0, 2, 20),
        (3, 1, 5),
        (50, 51, 1),
    ]

    with settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        actual = values(
            fastest_paths(
                spark.createDataFrame(
                    edges, "from_zone long, to_zone long, direct_seconds long"
                )
            )
        )

    assert actual == floyd_warshall(edges)


def assert_good_partition(result_df, routes: list[tuple]) -> None:
    zones, counts = build_adjacency_matrix(
        [route for route in routes if route[0] != route[1]]
    )
    weights = counts + counts.T
    modularity_matrix = (
        weights / weights.sum()
        - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum() ** 2
    )
    zone_ids, degrees, community_ids, sizes = map(np.array, zip(*values(result_df)))
    membership = (community_ids[:, None] == np.unique(community_ids)).astype(float)

    assert (zone_ids.tolist(), degrees.tolist()) == (
        zones,
        weights.sum(axis=0).tolist(),
    )
    assert all(
        community_id == zone_ids[community_ids == community_id].min()
        for community_id in community_ids
    )
    assert sizes.tolist() == (membership @ membership.sum(axis=0)).tolist()

    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    max_move_gain = (
        2
        * (
            np.maximum(affinity.max(axis=1), 0) - (affinity * membership).sum(axis=1)
        ).max()
    )
    community_modularity = membership.T @ modularity_matrix @ membership
    assert max_move_gain <= 1e-6
    assert 2 * np.triu(community_modularity, 1).max() <= 1e-6
    assert (
        np.trace(community_modularity)
        >= 0.9 * greedy_modularity(modularity_matrix) - 1e-12
    )


def greedy_modularity(modularity_matrix: np.ndarray) -> float:
    """Return the modularity reached by repeatedly merging the highest-gain pair, starting from single zones."""
    modularity_matrix = modularity_matrix.copy()
    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        modularity_matrix[target] += modularity_matrix[source]
        modularity_matrix[:, target] += modularity_matrix[:, source]
        modularity_matrix[source] = modularity_matrix[:, source] = 0
    return np.trace(modularity_matrix)


def test_communities_reach_local_modularity_optimum(spark, data_dir):
    assert_good_partition(
        queries.zone_communities(spark, data_dir),
        run_duckdb(data_dir, ROUTES_SQL).fetchall(),
    )


def test_detects_planted_communities_without_python_udfs(spark, monkeypatch):
    rng = random.Random(4)
    routes = [
        (src, dst, rng.randint(4, 9) if src // 6 == dst // 6 else 1)
        for src, dst in combinations(range(24), 2)
        if src // 6 == dst // 6 or rng.random() < 0.1
    ]

    plans = []
    original_replace_folder = scratch.replace_folder

    def capture_plan(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_replace_folder(df, path)

    monkeypatch.setattr(scratch, "replace_folder", capture_plan)

    result_df = zone_communities(make_route_trips(spark, routes))

    assert len(plans) > 4 and not re.search("Python|Pandas|Arrow", "".join(plans))
    assert_good_partition(result_df, routes)
    assert values(result_df, "location_id", "community_id") == [
        (zone, zone // 6 * 6) for zone in range(24)
    ]


def test_trips_without_routes_produce_empty_results(spark):
    trips_df = make_df(spark, [make_trip(PULocationID=None)])

    for result_df in (
        flow_rank(trips_df),
        fastest_paths(observed_legs(trips_df)),
        zone_communities(trips_df),
    ):
        assert result_df.isEmpty()
