"""Helpers for writing small input tables and comparing results with DuckDB."""

import importlib
import importlib.util
import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tarmac.registry import JOBS
from tarmac.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _get_job_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `*_sql` module, if any."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOB_SQL = {name: sql for name in JOBS if (sql := _get_job_sql(name))}


def add_file(data_dir: Path | str, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet file to a table. Columns missing from a row are null."""
    columns = [column.split() for column in TABLES[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.glob("*.parquet")))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{part_index:03d}.parquet",
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], parts: int = 1
) -> str:
    for name, rows in tables.items():
        for part in range(parts):
            add_file(data_dir, name, rows[part::parts])
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, ignoring the least significant digits of floats when sorting."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*[column.to_pylist() for column in table.columns], strict=True))
    return sorted(rows, key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_aggregate_output_rows(df: DataFrame) -> int:
    """Return the most rows that any one aggregation output, and so had to hold, when `df` was collected."""

    def get_max_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_rows(node.plan())
        node_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().endswith("Aggregate")
            else 0
        )
        return max(
            [
                node_rows,
                *(
                    get_max_rows(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    return get_max_rows(df._jdf.queryExecution().executedPlan())


def max_shuffle_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of the largest shuffle that ran when `df` was collected."""

    def get_max_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                node_bytes,
                *(
                    get_max_bytes(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    return get_max_bytes(df._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.6g}")
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]
    return [isinstance(value, float) for value in row], exact_values, rounded_floats


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
