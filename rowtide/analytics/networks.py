"""Graph analytics on claims data: claim replacement lineage, member entity resolution and provider PageRank."""

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.model import CLAIMS, Field
from rowtide.operators.conformed import live
from rowtide.operators.graphs import connected_components, find_roots, page_rank
from rowtide.operators.sequence import with_window_measures, previous
from rowtide.operators.skew import join_lookups
from rowtide.operators.staging import get_latest_typed_rows
from rowtide.sources.scratch import checkpointed

_IDENTITY_COLUMNS = ("first_name", "last_name", "state")


def _add_group_sizes(nodes_df: DataFrame, root_col: str) -> DataFrame:
    """Append a row for each root to the non-root `nodes_df`, and add each group's `size`, including its root."""
    sizes_df = (
        nodes_df.filter(f"{root_col} IS NOT NULL")
        .groupBy(root_col)
        .agg(expr("count(*) + 1 AS size"))
    )
    roots_df = sizes_df.selectExpr("*", f"{root_col} AS node")
    return join_lookups(nodes_df, {root_col: sizes_df}, spread_by="node").unionByName(
        roots_df, allowMissingColumns=True
    )


def resolve_replacement_lineage(staging_df: DataFrame) -> DataFrame:
    """Resolve each staged claim to the root of its `replaces_claim_id` chain. Cyclic chains are flagged instead."""
    latest_df = get_latest_typed_rows(staging_df, CLAIMS, [Field("replaces_claim_id")])
    claims_df = checkpointed(
        latest_df.selectExpr("claim_id AS node", "replaces_claim_id AS parent")
    )
    edges_df = join_lookups(
        claims_df.filter("parent IS NOT NULL"),
        {"parent": claims_df.selectExpr("node AS parent")},
        "node",
        "inner",
    )
    lineage_df = _add_group_sizes(find_roots(edges_df), "root").selectExpr(
        "*", "root IS NULL AS in_loop"
    )
    return claims_df.join(lineage_df, "node", "left").selectExpr(
        "node AS claim_id",
        "IF(in_loop, NULL, coalesce(root, node)) AS root_claim_id",
        "IF(in_loop, NULL, int(coalesce(depth, 0))) AS depth",
        "IF(in_loop, NULL, coalesce(size, 1)) AS family_size",
        "in_loop IS TRUE AS in_loop",
    )


def resolve_member_identities(members_df: DataFrame) -> DataFrame:
    """Assign each member a `person_id` by entity resolution.

    Members match if they share a date of birth and two of first name, last name and state. Each such combination is a
    blocking key, and members are linked only to the minimum member ID in their block. This gives the same connected
    components as linking all pairs, with at most three edges per member.
    """
    lowercase_args = f"'{ascii_uppercase}', '{ascii_lowercase}'"
    normalized_cols = [
        f"nullif(translate(trim({name}), {lowercase_args}), '') AS {name}"
        for name in _IDENTITY_COLUMNS
    ]
    blocking_keys = [
        f"struct({pair_index} AS pair, dob, {first_col} AS one, {second_col} AS other)"
        for pair_index, (first_col, second_col) in enumerate(
            combinations(_IDENTITY_COLUMNS, 2)
        )
    ]
    blocks_df = (
        members_df.filter("dob IS NOT NULL")
        .selectExpr("member_id", "dob", *normalized_cols)
        .selectExpr(
            "member_id AS b", f"explode(array({', '.join(blocking_keys)})) AS block"
        )
        .filter("block.one IS NOT NULL AND block.other IS NOT NULL")
    )
    min_ids_df = (
        blocks_df.groupBy("block")
        .agg(expr("min(b) AS a"), expr("count(*) AS members"))
        .filter("members > 1")
    )
    components_df = _add_group_sizes(
        connected_components(
            join_lookups(blocks_df, {"block": min_ids_df}, "b", "inner")
        ),
        "component",
    )
    return (
        members_df.selectExpr("member_id AS node")
        .join(components_df, "node", "left")
        .selectExpr(
            "node AS member_id",
            "coalesce(component, node) AS person_id",
            "coalesce(size, 1) AS person_size",
        )
    )


def compute_provider_pagerank(
    conformed_df: DataFrame,
    within_days: int = 30,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute provider PageRank, weighting edges by members' consecutive visits at most `within_days` apart."""
    visits_df = (
        live(conformed_df)
        .select("member_id", "service_date", "claim_id", "provider_npi")
        .dropna()
    )
    prior_visit = previous("struct(provider_npi, service_date)")
    edges_df = (
        with_window_measures(
            visits_df, ["member_id"], ["service_date", "claim_id"], prior=prior_visit
        )
        .filter(
            f"prior.provider_npi <> provider_npi AND datediff(service_date, prior.service_date) <= {within_days}"
        )
        .groupBy(expr("prior.provider_npi AS source"), expr("provider_npi AS target"))
        .agg(expr("count(*) AS weight"))
    )
    ranks_df = page_rank(
        visits_df.selectExpr("provider_npi AS node"), edges_df, iterations, damping
    )
    return ranks_df.selectExpr(
        "node AS provider_npi",
        "weight_in AS flow_in",
        "weight_out AS flow_out",
        "score",
    )
