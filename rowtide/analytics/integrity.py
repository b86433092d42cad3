"""Payment integrity: referential integrity checks, duplicate claim detection and audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.sql import labels, literal, struct
from rowtide.operators.conformed import live
from rowtide.operators.rows import top_per_group
from rowtide.operators.skew import join_lookups

_INTEGRITY_CHECKS = {
    "unknown_member": "member IS NULL",
    "unknown_provider": "provider_npi IS NOT NULL AND provider_known IS NULL",
    "before_coverage": "service_date < member.effective_date",
    "plan_mismatch": "plan_id <> member.plan_id",
    "discharge_before_service": "discharge_date < service_date",
}


def find_integrity_violations(
    conformed: DataFrame, members: DataFrame, providers: DataFrame
) -> DataFrame:
    """Check live claims against foreign key and date constraints, returning one row per claim and violation."""
    lookups = {
        "member_id": members.selectExpr(
            "member_id", "struct(effective_date, plan_id) AS member"
        ),
        "provider_npi": providers.selectExpr("provider_npi", "true AS provider_known"),
    }
    violations_expr = f"split(nullif({labels(_INTEGRITY_CHECKS)}, ''), ',')"
    return join_lookups(live(conformed), lookups, spread_by="claim_id").selectExpr(
        "claim_id",
        f"explode({violations_expr}) AS finding",
        "member_id",
        "provider_npi",
        "paid_amount",
    )


def find_duplicate_services(claims: DataFrame) -> DataFrame:
    """Find duplicate claims for the same service, comparing each only with the earliest claim for that service."""
    service_keys = ["member_id", "provider_npi", "service_date", "procedure_code"]
    submissions = claims.dropna(subset=service_keys).selectExpr(
        f"{struct(service_keys)} AS service",
        "claim_id",
        "created_at",
        "billed_amount",
        "paid_amount",
    )
    originals = submissions.groupBy("service").agg(
        expr(
            "min(struct(created_at IS NULL, created_at, claim_id, billed_amount, paid_amount)) AS original"
        ),
        expr("count(*) AS group_size"),
    )
    return (
        join_lookups(
            submissions,
            {"service": originals.filter("group_size > 1")},
            spread_by="claim_id",
            how="inner",
        )
        .filter("claim_id <> original.claim_id")
        .selectExpr(
            "claim_id",
            "original.claim_id AS original_claim_id",
            "group_size",
            "datediff(date(created_at), date(original.created_at)) AS days_apart",
            "billed_amount <=> original.billed_amount AS same_billed",
            "paid_amount",
            "(paid_amount > 0 AND original.paid_amount > 0) IS TRUE AS paid_twice",
        )
    )


def sample_claims_for_audit(
    conformed: DataFrame, samples_per_stratum: int, seed: str
) -> DataFrame:
    """Return a deterministic sample of decided claims, stratified by type and status, with sampling weights.

    Claims are selected in order of a hash of `seed` and the claim id, so the sample can be reproduced independently.
    """
    decided_claims = (
        live(conformed)
        .filter("claim_status IN ('APPROVED', 'DENIED')")
        .selectExpr(
            "claim_id", "struct(claim_type, claim_status) AS stratum", "paid_amount"
        )
    )
    stratum_sizes = decided_claims.groupBy("stratum").agg(
        expr("count(*) AS stratum_claims")
    )
    sample_order = f"sha2(concat({literal(seed)}, ':', claim_id), 256), claim_id"
    return (
        top_per_group(
            decided_claims, ["stratum"], sample_order, samples_per_stratum, "draw_no"
        )
        .join(stratum_sizes, "stratum")
        .selectExpr(
            "claim_id",
            "stratum.*",
            "paid_amount",
            "draw_no",
            "stratum_claims",
            f"stratum_claims / least(stratum_claims, {samples_per_stratum}) AS weight",
        )
    )
