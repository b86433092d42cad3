"""Graph algorithms as iterative joins. High-degree nodes are salted and each iteration is written to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.operators.rows import union_all
from rowtide.operators.skew import SaltedJoin, join_lookups
from rowtide.sources.scratch import cached, checkpointed, written


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` by following `parent` links. Both are null if it reaches a cycle.

    `parent_links` has one row per `node` that has a parent. Pointer jumping doubles the distance covered in each
    iteration, so a chain of length n takes log2(n) iterations. If an iteration resolves no nodes, all remaining
    nodes lead into cycles.
    """
    ancestors = written(
        parent_links.selectExpr(
            "node", "parent AS ancestor", "1L AS steps", "false AS finished"
        )
    )
    pending_count = ancestors.count()
    previous_count = None
    while pending_count and pending_count != previous_count:
        pending = ancestors.filter("NOT finished")
        next_hops = ancestors.selectExpr(
            "node AS ancestor", "struct(ancestor, steps, finished) AS onward"
        )
        joined = SaltedJoin(pending, "ancestor", pending_count).join(
            pending, next_hops, spread_by="node"
        )
        ancestors = written(
            ancestors.filter("finished").unionByName(
                joined.selectExpr(
                    "node",
                    "coalesce(onward.ancestor, ancestor) AS ancestor",
                    "steps + coalesce(onward.steps, 0) AS steps",
                    "coalesce(onward.finished, true) AS finished",
                )
            )
        )
        pending_count, previous_count = (
            ancestors.filter("NOT finished").count(),
            pending_count,
        )
    return ancestors.selectExpr(
        "node",
        "IF(finished, ancestor, NULL) AS root",
        "IF(finished, steps, NULL) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node. That node is omitted from the output.

    `edges` has the columns `a` and `b`. Each node links to its smallest neighbour, the resulting trees are contracted
    to their roots, and the smaller graph of edges between roots is solved recursively.
    """
    edges = written(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.isEmpty():
        return edges.selectExpr("b AS node", "a AS component")
    roots = find_roots(edges.groupBy(expr("b AS node")).agg(expr("min(a) AS parent")))
    root_lookups = {
        endpoint: roots.selectExpr(f"node AS {endpoint}", f"root AS root_{endpoint}")
        for endpoint in ("a", "b")
    }
    contracted_edges = join_lookups(edges, root_lookups, spread_by="a, b").selectExpr(
        "coalesce(root_a, a) AS a", "root_b AS b"
    )
    root_components = connected_components(contracted_edges)
    node_components = join_lookups(
        roots,
        {"root": root_components.withColumnRenamed("node", "root")},
        spread_by="node",
    )
    return written(
        node_components.selectExpr(
            "node", "coalesce(component, root) AS component"
        ).union(root_components)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Run weighted PageRank for exactly `num_iterations`, returning `node`, `weight_in`, `weight_out` and `score`.

    `edges` has one row per `source` and `target`, with a `weight`. Mass not propagated along edges in an iteration is
    redistributed uniformly (teleported), so scores always sum to 1. A final score is therefore a sum of teleport
    shares, each propagated for a different number of steps. A single walk starting with mass 1 on every node yields
    all these terms up to a scale factor, so no iteration needs a global aggregation.
    """
    edges = written(edges)
    degree_contributions = [
        nodes.selectExpr("node", "0L AS weight_in", "0L AS weight_out"),
        edges.selectExpr("source AS node", "0L AS weight_in", "weight AS weight_out"),
        edges.selectExpr("target AS node", "weight AS weight_in", "0L AS weight_out"),
    ]
    weight_aggs = [
        expr("sum(weight_in) AS weight_in"),
        expr("sum(weight_out) AS weight_out"),
    ]
    degrees = written(union_all(degree_contributions).groupBy("node").agg(*weight_aggs))

    salted_join = SaltedJoin(edges, "source")
    out_degrees = salted_join.repeat(degrees.selectExpr("node AS source", "weight_out"))
    transitions = salted_join.spread(edges, "target").join(
        out_degrees, salted_join.columns
    )
    transitions = transitions.selectExpr(
        *salted_join.columns, "target", f"{damping}D * weight / weight_out AS share"
    )
    masses_by_step = [degrees.selectExpr("node", "1D AS mass")]
    # Repartition and cache the edges once, so each iteration shuffles only the node masses.
    with cached(transitions.repartition(*salted_join.columns)) as cached_transitions:
        for _ in range(num_iterations):
            contributions = cached_transitions.join(
                salted_join.repeat(
                    masses_by_step[-1].withColumnRenamed("node", "source")
                ),
                salted_join.columns,
            )
            next_masses = contributions.groupBy(expr("target AS node")).agg(
                expr("sum(share * mass) AS mass")
            )
            masses_by_step.append(checkpointed(next_masses))

    all_masses = union_all(
        masses.selectExpr("*", f"{step} AS step")
        for step, masses in enumerate(masses_by_step)
    )
    mass_totals = dict(all_masses.groupBy("step").sum("mass").take(num_iterations + 1))
    scale_factors = ", ".join(
        f"{share!r}D" for share in _compute_teleport_shares(mass_totals, num_iterations)
    )
    scores = all_masses.selectExpr(
        "node", f"mass * array({scale_factors})[step] AS score"
    )
    degrees_and_scores = degrees.unionByName(scores, allowMissingColumns=True)
    return degrees_and_scores.groupBy("node").agg(
        *weight_aggs, expr("sum(score) AS score")
    )


def _compute_teleport_shares(
    mass_totals: dict[int, float], num_iterations: int
) -> list[float]:
    """Compute each iteration's per-node teleport share, latest first, from the walk's total mass after each step."""
    shares: list[float] = []
    for _ in range(num_iterations + 1):
        propagated_mass = sum(
            share * mass_totals.get(step, 0.0)
            for step, share in enumerate(shares, start=1)
        )
        shares.insert(0, (1 - propagated_mass) / mass_totals.get(0, 1.0))
    return shares
