"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opstally.operators.reconcile.views import ViewSpec
from opstally.sources.catalog import ViewCatalog
from opstally.sources.tables import SCHEMAS, table_path


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def inject_crash(
    target: object, attribute: str, after: bool = False
) -> AbstractContextManager:
    """Patch a function to raise ``SimulatedCrash``, running the original first if ``after`` is set."""
    original = getattr(target, attribute)

    def raise_crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return mock.patch.object(target, attribute, raise_crash)


def _make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame using a DDL schema or an input table name. Omitted columns are null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_make_arrow_table(schema, rows), spark_schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_landing_file(
    landing_dir: Path, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Write rows of an input table to a new Parquet file in the landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(_make_arrow_table(table_name, rows), landing_dir / f".{file_name}")
    (landing_dir / f".{file_name}").rename(landing_dir / file_name)


def store_view(catalog: ViewCatalog, view: ViewSpec, rows: Iterable[dict] = ()) -> None:
    catalog.create_table(
        view.name, make_df(catalog.spark, "view_rows", rows).drop("view_name")
    )
    catalog.declare(view)


def list_data_files(table_dir: Path | str) -> set[Path]:
    """Return the relative paths of a table's Parquet files. Spark never reuses a file name."""
    return {path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet")}


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark stages it triggered, including their metrics."""

    def get_stages_by_id() -> dict:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
        stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage for stage in stages}

    existing_stages = get_stages_by_id()
    action()
    return [
        stage
        for stage_id, stage in get_stages_by_id().items()
        if stage_id not in existing_stages
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing doubles within a relative tolerance."""
    actual_rows = _sort_rows(actual_df.collect())
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {actual_df.columns}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    expected = run_sql(sql, data_dir)
    actual_schema = to_arrow_schema(actual_df.schema)
    assert list(zip(actual_schema.names, actual_schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(actual_df, _to_tuples(expected), tolerance)
