"""An incrementally maintained join of claims, members and providers, updated when any of the three changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.model import (
    CLAIMS,
    FEED,
    MEMBERS,
    PROVIDERS,
    Feed,
    TableSpec,
    to_ddl,
    names,
)
from rowtide.operators.records import SOURCE_ORDER, get_latest_changes
from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_lookups
from rowtide.sources.scratch import cached
from rowtide.streaming.job import StreamJob
from rowtide.streaming.state import UpsertTable, open_latest_table

_FIELDS = {
    CLAIMS: CLAIMS.pick("member_id", "provider_npi", "claim_status", "paid_amount"),
    MEMBERS: MEMBERS.pick("state", "plan_id"),
    PROVIDERS: PROVIDERS.pick("specialty", "network_flag"),
}
_CLAIM_COLUMNS = names(_FIELDS[CLAIMS])

ENRICHED_SCHEMA = (
    f"claim_id string, {to_ddl(_FIELDS[CLAIMS])}, member_found boolean, member_state string, member_plan_id string, "
    "provider_found boolean, specialty string, network_flag string"
)


class EnrichedClaims(StreamJob):
    """Joins each claim to its member and provider regardless of arrival order, excluding deleted rows on all sides.

    Each batch recomputes the join for changed claims and for claims whose member or provider changed. It never reads
    the joined table, and only looks up referencing claims when the batch contains member or provider changes.
    """

    def __init__(self, spark: SparkSession, output: str, feed: Feed = FEED):
        super().__init__(spark, output)
        self.feed = feed
        self.joined = UpsertTable(
            spark, f"{output}/enriched_claims", ENRICHED_SCHEMA, ["claim_id"]
        )
        change_ddl = "id string, cdc_op string, source_ts timestamp_ntz, offset_no bigint, partition_no int"
        self._current = {
            spec: open_latest_table(
                spark,
                f"{output}/current_{spec.name}",
                f"{change_ddl}, {to_ddl(fields)}",
                ["id"],
                SOURCE_ORDER,
            )
            for spec, fields in _FIELDS.items()
        }

    def apply(self, batch_df: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            *(partial(self._track, spec, batch_df, version) for spec in _FIELDS),
        )
        changed_ids = {
            spec: self._current[spec].read_appended(version).select("id")
            for spec in _FIELDS
        }
        changed_dimensions = [
            spec for spec in (MEMBERS, PROVIDERS) if not changed_ids[spec].isEmpty()
        ]
        affected_ids_df = union_all(
            [
                changed_ids[CLAIMS],
                *(
                    self._referring(spec, changed_ids[spec], version - 1)
                    for spec in changed_dimensions
                ),
            ]
        )
        with cached(
            self._live(CLAIMS, affected_ids_df, version).selectExpr(
                "id AS claim_id", *_CLAIM_COLUMNS
            )
        ) as claims_df:
            self.joined.upsert(
                self._join(claims_df, version),
                replacing=changed_ids[CLAIMS].toDF("claim_id"),
                version=version,
            )

    def _track(self, spec: TableSpec, batch_df: DataFrame, version: int) -> None:
        self._current[spec].append(
            get_latest_changes(batch_df, spec, _FIELDS[spec], self.feed), version
        )

    def _live(self, spec: TableSpec, ids_df: DataFrame, version: int) -> DataFrame:
        return (
            self._current[spec].read_keys(ids_df, version).filter("cdc_op <> 'DELETE'")
        )

    def _referring(self, spec: TableSpec, ids_df: DataFrame, version: int) -> DataFrame:
        """Return the IDs of claims that reference, or previously referenced, a member or provider in `ids_df`."""
        stored_df = self._current[CLAIMS].read_unfolded(version).select("id", spec.key)
        return join_lookups(
            stored_df, {spec.key: ids_df.toDF(spec.key)}, "id", "inner"
        ).select("id")

    def _join(self, claims_df: DataFrame, version: int) -> DataFrame:
        members_df, providers_df = (
            self._live(
                spec, claims_df.selectExpr(f"{spec.key} AS id").distinct(), version
            )
            for spec in (MEMBERS, PROVIDERS)
        )
        lookups = {
            "member_id": members_df.selectExpr(
                "id AS member_id", "struct(state, plan_id) AS member"
            ),
            "provider_npi": providers_df.selectExpr(
                "id AS provider_npi", "struct(specialty, network_flag) AS provider"
            ),
        }
        return join_lookups(claims_df, lookups, "claim_id").selectExpr(
            *claims_df.columns,
            "member IS NOT NULL AS member_found",
            "member.state AS member_state",
            "member.plan_id AS member_plan_id",
            "provider IS NOT NULL AS provider_found",
            "provider.*",
        )
