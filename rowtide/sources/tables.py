"""Input tables and their declared schemas. Schemas are never inferred."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import CLAIMS, FEED, TableSpec, to_ddl

LOG_SCHEMA = "msg_key binary, msg_value binary, topic string, partition_no int, offset_no bigint, broker_ts timestamp_ntz"
ENVELOPE_SCHEMA = (
    "log_pos bigint, op string, before_row string, after_row string, "
    "source_info struct<schema_name: string, table_name: string, ts_ms: bigint>, ts_ms bigint, tx_id bigint"
)
STAGING_SCHEMA = "id string, data string, cdc_op string, captured_at timestamp_ntz, updated_at timestamp_ntz"


def conformed_schema(spec: TableSpec) -> str:
    """Return the DDL schema of the conformed table for `spec`: typed columns, audit columns and a soft-delete flag."""
    audit_columns = "cdc_op string, source_ts timestamp_ntz, ingested_at timestamp_ntz, _deleted boolean"
    return f"{to_ddl([spec.key_field, *spec.business])}, {audit_columns}"


SCHEMAS = {
    **{spec.name: to_ddl(spec.fields) for spec in FEED.tables},
    **{f"staging_{spec.name}": STAGING_SCHEMA for spec in FEED.tables},
    "conformed_claims": conformed_schema(CLAIMS),
    "topic_records": LOG_SCHEMA,
    "change_envelopes": ENVELOPE_SCHEMA,
    "source_inserts": "insert_no bigint, table_name string, row_json string",
    "claim_updates": "request_no bigint, claim_id string, claim_status string, paid_amount decimal(18,2)",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def empty_query(schema: str) -> str:
    """Return SQL for an empty relation, which the optimizer prunes from joins and unions."""
    return f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.sql(empty_query(schema))
