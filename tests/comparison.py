"""Helpers for running the reference SQL in DuckDB and comparing tables regardless of row order."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rowtide.plans.sql import load_statements
from rowtide.sources.tables import SCHEMAS, table_path

STATEMENTS = load_statements()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that the columns and rows match, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    counts = f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{counts}; first difference:\n{row}\n{expected_row}"
    assert actual.num_rows == expected.num_rows, counts


def assert_matches_sql(job_name: str, result: DataFrame, data_dir: str) -> None:
    """Assert that a job's result matches its reference SQL. A `<job>_facts` query omits free-format columns."""
    if job_name in STATEMENTS:
        assert_same_rows(result, run_sql(STATEMENTS[job_name], data_dir))
    else:
        expected = run_sql(STATEMENTS[f"{job_name}_facts"], data_dir)
        assert_same_rows(result.select(expected.column_names), expected)


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` for the `name` parameter of each selected test that uses the calling fixture.

    One small job leaves most cores idle, so several run concurrently. Each test then reads its own future's result.
    """
    fixture_name = request.fixturename
    fixture_param = getattr(request, "param", None)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if fixture_name in item.fixturenames
    ]
    names = [
        params["name"]
        for params in test_params
        if params.get(fixture_name) == fixture_param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}
