"""Tests for the warehouse backed by the Spark session catalog."""

from uuid import uuid4

import pytest
from pyspark.errors import ArithmeticException
from ordermill.errors import SettingsError
from ordermill.jobs.common import Job
from ordermill.jobs.marts import publish_order_summary
from ordermill.jobs.raw_load import load_raw_tables
from ordermill.settings import Catalog
from ordermill.sinks.catalog import CatalogWarehouse
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def catalog(spark) -> Catalog:
    schema = f"shop_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema}")
    return Catalog("spark_catalog", schema)


def test_append_preserves_rows_and_replace_overwrites_data_and_schema(spark, catalog):
    warehouse = CatalogWarehouse(spark, catalog)
    assert warehouse.row_count("T") is None
    for name in ("a", "b"):
        warehouse.append("T", make_df(spark, "name string", [(name,)]), {})
    assert warehouse.row_count("T") == 2
    warehouse.replace("T", make_df(spark, "id int", [(1,), (None,)]))
    assert_rows_equal(warehouse.read("T"), [(1,), (None,)])


def test_failed_replace_leaves_table_unchanged(spark, catalog):
    warehouse = CatalogWarehouse(spark, catalog)
    warehouse.replace("T", spark.range(2))
    with pytest.raises(ArithmeticException):
        warehouse.replace("T", spark.range(9).selectExpr("1 div (id - 8) AS id"))
    assert_rows_equal(warehouse.read("T"), [(0,), (1,)])
    assert [table.name for table in spark.catalog.listTables(catalog.schema)] == ["t"]


@pytest.mark.parametrize(
    "absent", [Catalog("spark_catalog", "absent"), Catalog("absent", "shop")]
)
def test_missing_catalog_or_schema_fails_fast(spark, absent):
    with pytest.raises(SettingsError, match="absent"):
        Job.trial(spark, "unused", warehouse=absent)
