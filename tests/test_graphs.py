"""Compare the graph operators with reference results computed in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from rowtide.operators.conformed import live
from rowtide.operators.graphs import connected_components, find_roots
from rowtide.plans.inputs import read_table
from rowtide.plans.models import provider_flow_rank
from tests.builders import create_df, collect_sorted


def test_find_roots_handles_long_chains_hubs_and_cycles(spark, tiny_slices):
    chain = {node: node - 1 for node in range(1, 70)}
    hub = {node: 35 for node in range(100, 160)}
    cycles = {200: 200, 201: 202, 202: 203, 203: 204, 204: 201, 205: 201, 206: 205}
    roots = collect_sorted(
        find_roots(
            create_df(spark, "node int, parent int", (chain | hub | cycles).items())
        )
    )
    assert roots == [(n, 0, n) for n in chain] + [(n, 0, 36) for n in hub] + [
        (n, None, None) for n in cycles
    ]


def test_connected_components_match_min_label_propagation(spark):
    rng = random.Random(11)
    path = rng.sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((rng.randrange(100, 220), rng.randrange(100, 220)) for _ in range(70)),
        (300, 300),
    ]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = sorted((node, label) for node, label in labels.items() if node != label)
    assert (
        collect_sorted(connected_components(create_df(spark, "a int, b int", edges)))
        == expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_provider_pagerank_matches_power_iteration(spark, request, tiny_slices, tables):
    data_dir = request.getfixturevalue(tables)
    claims_df = live(read_table(spark, data_dir, "conformed_claims"))
    visits = collect_sorted(
        claims_df.select(
            "member_id", "service_date", "claim_id", "provider_npi"
        ).dropna()
    )
    edge_weights = defaultdict(Counter)
    for (member, day, _, source), (next_member, next_day, _, target) in pairwise(
        visits
    ):
        if member == next_member and source != target and (next_day - day).days <= 30:
            edge_weights[source][target] += 1
    nodes = {visit[-1] for visit in visits}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        next_scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for source in nodes:
            targets = edge_weights[source] or Counter(nodes)
            for target, weight in targets.items():
                next_scores[target] += 0.85 * scores[source] * weight / targets.total()
        scores = next_scores

    ranks = provider_flow_rank(spark, data_dir).collect()
    assert {row.provider_npi: row.score for row in ranks} == pytest.approx(
        scores, rel=1e-10
    )
    for node, flow_in, flow_out, _ in ranks:
        assert (flow_in, flow_out) == (
            sum(targets[node] for targets in edge_weights.values()),
            edge_weights[node].total(),
        )
