"""Jobs that load and update the source tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.sql import literal
from rowtide.model import AMOUNT, CLAIMS, PROVIDERS, TableSpec
from rowtide.operators import source_writes
from rowtide.operators.rows import union_all
from rowtide.plans.common import RUN_TIME, open_output_table, save
from rowtide.plans.inputs import read_sources, read_table
from rowtide.sources.scratch import checkpointed, new_scratch_path


def source_tables_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load `source_inserts` into the three source tables, applying defaults and enforcing constraints.

    Rejected inserts are quarantined with their violations. Existing keys are skipped, so the load is idempotent.
    Returns an overview of every resulting row.
    """
    output = output or new_scratch_path(spark)
    inserts = read_table(spark, data_dir, "source_inserts")

    def load_table(spec: TableSpec, export: DataFrame) -> tuple[DataFrame, DataFrame]:
        validated = checkpointed(source_writes.check_inserts(inserts, spec, run_time))
        table = open_output_table(spark, output, spec.name)
        existing = table.read() if table.exists() else export
        table.replace(
            source_writes.insert_if_absent(
                existing, source_writes.get_valid_inserts(validated, spec), spec
            )
        )
        return _build_overview(table.read(), spec), source_writes.get_rejected_inserts(
            validated
        )

    results = run_concurrently(
        spark,
        *(
            partial(load_table, *source)
            for source in read_sources(spark, data_dir).items()
        ),
    )
    overviews, rejects = zip(*results)
    save(
        union_all([source_writes.find_unknown_table_inserts(inserts), *rejects]),
        output,
        "rejected_inserts",
    )
    return union_all(overviews)


def _build_overview(df: DataFrame, spec: TableSpec) -> DataFrame:
    status_expr = {CLAIMS: "claim_status", PROVIDERS: "network_flag"}.get(
        spec, "string(NULL)"
    )
    return df.selectExpr(
        f"{literal(spec.name)} AS table_name",
        f"{spec.key} AS id",
        "insert_no",
        f"{status_expr} AS status",
        (
            "billed_amount"
            if spec == CLAIMS
            else f"CAST(NULL AS {AMOUNT}) AS billed_amount"
        ),
        "created_at",
        "updated_at",
    )


def source_constraint_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report all constraint violations in `source_inserts`, including duplicate keys, without loading any rows."""
    inserts = read_table(spark, data_dir, "source_inserts")
    violation_exprs = ["insert_no", "table_name", "inline(violations)"]

    def find_violations(spec: TableSpec, export: DataFrame) -> DataFrame:
        validated = source_writes.check_inserts(inserts, spec, RUN_TIME)
        validated = checkpointed(
            validated.select("insert_no", "table_name", spec.key, "violations")
        )
        duplicates = source_writes.find_duplicate_keys(
            export, validated.filter("size(violations) = 0"), spec
        )
        return validated.selectExpr(*violation_exprs).unionByName(duplicates)

    violations = run_concurrently(
        spark,
        *(
            partial(find_violations, *source)
            for source in read_sources(spark, data_dir).items()
        ),
    )
    unknown_table_violations = source_writes.find_unknown_table_inserts(
        inserts
    ).selectExpr(*violation_exprs)
    return save(
        union_all([unknown_table_violations, *violations]), output, "violations"
    )


def source_claims_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply the status and payment updates in `claim_updates`, setting `updated_at` on every matched claim."""
    table = open_output_table(spark, output, CLAIMS.name)
    claims = (
        table.read() if table.exists() else read_table(spark, data_dir, CLAIMS.name)
    )
    updates = read_table(spark, data_dir, "claim_updates")
    table.replace(
        source_writes.apply_updates(
            claims, updates, CLAIMS, ["claim_status", "paid_amount"], run_time
        )
    )
    return table.read()
