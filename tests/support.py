"""Helpers for building test exports and comparing results with reference SQL or expected rows."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.entities import ENTITIES, MONEY

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
}


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def haversine_km(here: Sequence[float], there: Sequence[float]) -> float:
    """Return the great-circle distance in km between two (latitude, longitude) pairs."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*here, *there))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def export(name: str, columns: str = "", rows: Iterable[Sequence] = ()) -> pa.Table:
    """Build an export table with values in the given columns and nulls in all others.

    Timestamps and monetary values may be passed as strings.
    """
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]

    def build_column(column_name: str, data_type: str) -> pa.Array:
        parse = {"timestamp": utc, MONEY: Decimal}.get(data_type, str)
        values = (record.get(column_name) for record in records)
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        return pa.array(parsed, _ARROW_TYPES[data_type])

    return pa.table(
        {key: build_column(key, value) for key, value in ENTITIES[name].columns.items()}
    )


def make_drive_listing(
    files: Mapping[str, str | None], *extra_entries: Sequence
) -> pa.Table:
    """Build a drive listing from inbox files and extra (folder, name, kind, content) entries."""
    entries = [
        *(("inbox", name, "file", content) for name, content in files.items()),
        *extra_entries,
    ]
    names = ("folder", "name", "kind", "content")
    schema = pa.schema([(name, pa.string()) for name in names])
    return pa.Table.from_pylist([dict(zip(names, entry)) for entry in entries], schema)


def write_exports(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``<name>.parquet`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def append_export_file(folder: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet part file to an export."""
    export_dir = folder / f"{name}.parquet"
    export_dir.mkdir(exist_ok=True)
    pq.write_table(
        table, export_dir / f"part-{len(list(export_dir.iterdir()))}.parquet"
    )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows output by its file scans."""

    def sum_scan_rows(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the highest task count among its executed stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage and stage.numCompletedTasks)


def run_duckdb_query(sql: str, folder: str) -> pa.Table:
    """Run a SQL query in DuckDB against the exports in a folder."""
    with duckdb.connect() as connection:
        for name in (*ENTITIES, "landing_files"):
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = _as_arrow(result)
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return _as_arrow(result).to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Sort rows, comparing floats last so that rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return (
            [value is None for value in row],
            non_floats,
            [v for v in row if isinstance(v, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame, expected) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_values_equal, got, want))
        ), (got, want)
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, collect_rows(expected_table))


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-9)
    return got == want


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.schema.names)
