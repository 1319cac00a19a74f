"""Tests for the JDBC warehouse's write options and SQL, using a stubbed writer and connection."""

from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter

from ordermill.jobs.common import Job
from ordermill.settings import Database
from ordermill.sinks import database as sink
from ordermill.sinks.database import DatabaseWarehouse

# Dummy host and credentials for testing.
DATABASE = Database(
    url="jdbc:db2://db.example.com:50000/shop",
    driver="made.up.Driver",
    schema="SHOP",
    user="tester",
    password="not-a-secret",
    options={"sslConnection": True, "currentSchema": "SHOP"},
    connections=3,
)


@pytest.fixture
def sent(monkeypatch) -> SimpleNamespace:
    """Capture ``writes`` and ``statements`` sent to a mock database with only the target table."""
    captured = SimpleNamespace(writes=[], statements=[])
    original_options = DataFrameWriter.options

    def capture_options(writer, **options):
        writer.noted = options
        return original_options(writer, **options)

    def capture_write(writer, url, table, mode, properties):
        captured.writes.append(
            {"url": url, "table": table, **writer.noted, **properties}
        )

    connection = MagicMock()
    connection.createStatement().execute = captured.statements.append
    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    monkeypatch.setattr(DataFrameWriter, "jdbc", capture_write)
    monkeypatch.setattr(DatabaseWarehouse, "_connect", lambda _: connection)
    monkeypatch.setattr(
        DatabaseWarehouse, "_exists", lambda _, table: "STAGING" not in table
    )
    monkeypatch.setattr(DatabaseWarehouse, "row_count", lambda *_: 1)
    monkeypatch.setattr(sink, "uuid4", lambda: SimpleNamespace(hex="1"))
    return captured


@pytest.mark.parametrize(
    ("table", "batch_size"),
    [("MOST_SOLD_PRODUCTS", 50), ("ORDER_SUMMARY", 200), ("WIDE", 7)],
)
def test_write_passes_batch_size_connection_limit_and_options(
    spark, sent, table, batch_size
):
    job = Job.trial(spark, "unused", warehouse=DATABASE, batch_sizes={"WIDE": 7})
    job.publish(table, spark.range(1))
    assert sent.writes == [
        {
            "url": DATABASE.url,
            "table": "SHOP.STAGING_1",
            "batchsize": batch_size,
            "numPartitions": 3,
            "driver": "made.up.Driver",
            "user": "tester",
            "password": "not-a-secret",
            "sslConnection": "true",
            "currentSchema": "SHOP",
        }
    ]


@pytest.mark.parametrize(
    ("vendor", "rename"),
    [
        ("db2", "RENAME TABLE SHOP.STAGING_1 TO T"),
        ("derby", "RENAME TABLE SHOP.STAGING_1 TO T"),
        ("mariadb", "RENAME TABLE SHOP.STAGING_1 TO SHOP.T"),
        ("mysql", "RENAME TABLE SHOP.STAGING_1 TO SHOP.T"),
        ("postgresql", "ALTER TABLE SHOP.STAGING_1 RENAME TO T"),
        ("sqlserver", "EXEC sp_rename 'SHOP.STAGING_1', 'T'"),
    ],
)
def test_rename_uses_vendor_sql_dialect(spark, sent, vendor, rename):
    database = replace(DATABASE, url=f"jdbc:{vendor}://db.example.com/shop")
    DatabaseWarehouse(spark, database).replace("T", spark.range(1))
    assert sent.statements == ["DROP TABLE SHOP.T", rename]
