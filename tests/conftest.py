"""Shared fixtures for the Spark session and test export directories."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from ordermill.entities import ENTITIES
from ordermill.operators import batch_keys
from ordermill.session import session_builder
from ordermill.sinks import batches
from ordermill.storage import scratch_scope
from tests.awkward import make_edge_case_exports
from tests.support import make_drive_listing, export, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={base_dir}",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": False,
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with session_builder("tests").master("local[*]").config(
        map=settings
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        with scratch_scope(session):
            yield session


@pytest.fixture(scope="session")
def shop() -> str:
    """Return the path to sample shop exports with about 15,000 order items."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    """Write small exports with frequent nulls, duplicates, ties and boundary values."""
    return write_exports(tmp_path_factory.mktemp("awkward"), **make_edge_case_exports())


@pytest.fixture(scope="session")
def lopsided_shop(tmp_path_factory) -> str:
    """Write skewed edge-case exports with 1,000 extra inventory rows for a single item id."""
    tables = make_edge_case_exports(seed=3)
    inventory = tables["inventory_items"]
    hot_key, *_ = tables["order_items"]["inventory_item_id"].drop_null()
    extra = inventory.take([i % len(inventory) for i in range(1000)])
    extra = extra.set_column(
        inventory.column_names.index("id"), "id", pa.repeat(hot_key, 1000)
    )
    tables["inventory_items"] = pa.concat_tables([inventory, extra])
    return write_exports(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Write empty exports and a drive listing of header-only CSV files."""
    files = {
        f"cleaned_{name}.csv": ",".join(entity.columns)
        for name, entity in ENTITIES.items()
    }
    tables = {name: export(name) for name in ENTITIES} | {
        "landing_files": make_drive_listing(files)
    }
    return write_exports(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_long(monkeypatch):
    """Set the short-history threshold to zero so that every batch filters the history."""
    monkeypatch.setattr(batch_keys, "_SHORT_HISTORY", 0)


@pytest.fixture
def crash_once(monkeypatch):
    """Fail the next batch write matching a path suffix, leaving data but no ``_SUCCESS`` marker."""
    original_write = batches.write_marked

    def inject_failure(suffix: str) -> None:
        def failing_write(df, path):
            if not path.endswith(suffix):
                return original_write(df, path)
            monkeypatch.setattr(batches, "write_marked", original_write)
            no_success_marker = {
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": False
            }
            df.write.options(**no_success_marker).parquet(path)
            raise ConnectionError("made-up crash")

        monkeypatch.setattr(batches, "write_marked", failing_write)

    return inject_failure
