"""Helpers for building small raw tables and comparing results with their reference SQL queries."""

import hashlib
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantlake.sources.tables import ALL_TABLES, RawTable
from plantlake.sql_forms import build_sql_query

at = datetime.fromisoformat


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def key_of(canonical_id: str) -> str:
    """Return the pseudonymized key for an ID: its uppercase SHA-256 hex digest."""
    return hashlib.sha256(canonical_id.encode()).hexdigest().upper()


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows (dicts, or tuples in column order). Missing values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def add_input_file(input_dir: Path, table: RawTable, rows: Iterable | pa.Table) -> str:
    """Append a Parquet part file to a raw table and return the input directory."""
    table_dir = Path(table.path(str(input_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    data = rows if isinstance(rows, pa.Table) else make_arrow_table(table.schema, rows)
    pq.write_table(
        data, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(input_dir)


def write_inputs(input_dir: Path, rows_by_table: Mapping[RawTable, Iterable]) -> str:
    """Write all raw tables and return the input directory. Tables without given rows are written empty."""
    for table in ALL_TABLES:
        add_input_file(input_dir, table, rows_by_table.get(table, []))
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in an input directory."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(input_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def expected_rows(input_dir: str, name: str) -> list[dict]:
    """Return the rows produced by the named reference SQL query."""
    return run_sql(input_dir, build_sql_query(name)).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only the given columns."""
    tuples = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_generator_and_join_rows(df: DataFrame) -> int:
    """Return the total number of rows output by the generator and join operators of an executed plan."""

    def count_output_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_output_rows(
                plan.plan()
                if node_type.endswith("QueryStageExec")
                else plan.executedPlan()
            )
        node_row_count = (
            plan.metrics().apply("numOutputRows").value()
            if node_type.endswith(("GenerateExec", "JoinExec"))
            else 0
        )
        return node_row_count + sum(
            count_output_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return count_output_rows(df._jdf.queryExecution().executedPlan())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows in any row order. Floats use a tolerance, as summation order varies."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"columns are {actual.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"types are {actual.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def assert_matches_sql(actual: DataFrame, name: str, input_dir: str) -> None:
    """Assert that a DataFrame matches the named reference SQL query run on the same input directory."""
    assert_same_table(actual.toArrow(), run_sql(input_dir, build_sql_query(name)))


def assert_text_not_stored(output_dir: str, text: str) -> None:
    """Assert that no Parquet file in the output directory, published or not, contains the text."""
    files = list(Path(output_dir).rglob("*.parquet"))
    assert files and not any(
        text in str(pq.ParquetFile(file).read().to_pydict()) for file in files
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
