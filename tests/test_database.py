"""Tests for the JDBC warehouse using Spark's embedded Derby database. No server is required."""

from dataclasses import replace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from ordermill.errors import OrdermillError, SettingsError
from ordermill.jobs.centers import append_centers
from ordermill.jobs.common import Job
from ordermill.jobs.marts import publish_most_sold_products, publish_order_summary
from ordermill.jobs.raw_load import load_raw_tables
from ordermill.settings import Database, Source
from ordermill.sinks.database import DatabaseWarehouse
from tests.support import assert_rows_equal, make_df, collect_rows

SHORT_NAME_TYPES = {"name": "VARCHAR(3)"}


@pytest.fixture
def database() -> Database:
    # Dummy credentials for testing.
    return Database(
        url=f"jdbc:derby:memory:{uuid4().hex};create=true",
        driver="org.apache.derby.jdbc.EmbeddedDriver",
        schema="SHOP",
        user="tester",
        password="not-a-secret",
        connections=2,
    )


def names(spark, *values: str):
    return make_df(spark, "name string", zip(values))


def column_types(spark, database: Database) -> list[tuple]:
    query = """SELECT tablename, columnname, CAST(columndatatype AS VARCHAR(40)) AS kind
        FROM sys.systables JOIN sys.syscolumns ON tableid = referenceid WHERE tabletype = 'T'"""
    return collect_rows(spark.read.jdbc(database.url, f"({query}) AS listed"))


def test_centers_are_appended_with_explicit_column_types(spark, database, tmp_path):
    lines = ["longitude,latitude,name,id", "-87.25,41.5,O'Hare IL,1", "0,,Port,2"]
    invalid_lines = [
        f"0,0,{'x' * 101},3",
        "0,0,,4",
        "0,0,No id,",
        "0,0,Large id,2147483648",
    ]
    (tmp_path / "centers.csv").write_text("\n".join(lines + invalid_lines))
    sources = {"distribution_centers": Source("csv", str(tmp_path / "centers.csv"))}
    job = Job.trial(spark, "unused", warehouse=database, sources=sources)

    assert [append_centers(job), append_centers(job)] == [2, 2]

    expected = [(1, "O'Hare IL", 41.5, -87.25), (2, "Port", None, 0.0)]
    assert_rows_equal(job.warehouse.read("DISTRIBUTION_CENTERS"), expected * 2)
    assert job.quarantine.row_count("distribution_centers_rows") == len(invalid_lines)
    assert {
        column: sql_type for _, column, sql_type in column_types(spark, database)
    } == {
        "id": "INTEGER",
        "name": "VARCHAR(100)",
        "latitude": "DOUBLE",
        "longitude": "DOUBLE",
    }


def test_replace_overwrites_data_and_schema(spark, database):
    warehouse = DatabaseWarehouse(spark, database)
    assert warehouse.row_count("T") is None
    warehouse.replace("T", names(spark, "a", "b"))
    warehouse.replace("T", make_df(spark, "id int", [(1,), (None,), (9,)]))
    assert_rows_equal(warehouse.read("T"), [(1,), (None,), (9,)])
    assert column_types(spark, database) == [("T", "id", "INTEGER")]


def test_replace_can_preserve_table_definition_and_is_atomic(spark, database):
    warehouse = DatabaseWarehouse(spark, replace(database, keep_definitions=True))
    warehouse.append("T", names(spark, "old"), SHORT_NAME_TYPES)
    warehouse.replace("T", names(spark, "new", "too"))
    with pytest.raises(Py4JJavaError, match="truncation"):
        warehouse.replace("T", names(spark, "fit", "too long"))
    assert_rows_equal(warehouse.read("T"), [("new",), ("too",)])
    assert column_types(spark, database) == [("T", "name", "VARCHAR(3)")]


def test_failed_append_adds_no_rows_and_drops_staging_table(spark, database):
    warehouse = DatabaseWarehouse(spark, database)
    warehouse.append("T", names(spark, "old"), SHORT_NAME_TYPES)
    with pytest.raises(Py4JJavaError, match="truncation"):
        warehouse.append("T", names(spark, *"abcdefgh", "too long"), SHORT_NAME_TYPES)
    assert_rows_equal(warehouse.read("T"), [("old",)])
    assert column_types(spark, database) == [("T", "name", "VARCHAR(3)")]


def test_duplicates_from_task_retries_are_never_published(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    duplicate_flags = [True, False, True, True, True]

    def write_with_duplicates(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if duplicate_flags.pop(0):
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    warehouse = DatabaseWarehouse(spark, database)
    warehouse.replace("T", names(spark, "once"))
    with pytest.raises(OrdermillError, match="exactly 1 rows"):
        warehouse.replace("T", names(spark, "always doubled"))
    assert_rows_equal(warehouse.read("T"), [("once",)])


@pytest.mark.parametrize(
    "mistake",
    [
        {"driver": "no.such.Class"},
        {"url": "jdbc:other:x"},
        {"url": "jdbc:derby:memory:absent"},
    ],
)
def test_unreachable_warehouse_fails_fast(spark, database, mistake):
    with pytest.raises(SettingsError):
        Job.trial(spark, "unused", warehouse=replace(database, **mistake))
