"""Tests for loading and validating settings."""

from pathlib import Path

import pytest

from ordermill.errors import SettingsError
from ordermill.settings import (
    PASSWORD_ENV_VAR,
    USER_ENV_VAR,
    Catalog,
    Source,
    load_settings,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
EXAMPLE_NAMES = ("lake.toml", "database.toml")

# Dummy credentials and host, used only in tests.
CREDENTIALS_ENV = {USER_ENV_VAR: "tester", PASSWORD_ENV_VAR: "not-a-secret"}
DATABASE_CONFIG = """
[warehouse]
vendor = "postgresql"
host = "db.example.com"
port = 5432
database = "shop"
driver = "org.postgresql.Driver"
schema = "SHOP"
"""
LAKE_CONFIG = """
[warehouse]
folder = "lake"
schema = "SHOP"
"""


@pytest.fixture
def load(tmp_path):
    def load_text(text: str, environment=CREDENTIALS_ENV):
        path = tmp_path / "settings.toml"
        path.write_text(f'state_folder = "state"\n{text}')
        return load_settings(str(path), environment)

    return load_text


def test_jdbc_url_is_built_from_connection_settings(load):
    assert (
        load(DATABASE_CONFIG).warehouse.url
        == "jdbc:postgresql://db.example.com:5432/shop"
    )


def test_catalog_warehouse_is_supported(load):
    settings = load('warehouse = { catalog = "main", schema = "shop", format = "orc" }')
    assert settings.warehouse == Catalog("main", "shop", "orc")


def test_input_paths_exclude_tables_and_fetched_copies():
    lake, database = (
        load_settings(str(EXAMPLES_DIR / name), CREDENTIALS_ENV)
        for name in EXAMPLE_NAMES
    )
    assert "hdfs:///shop/exports/order_items.parquet" in lake.input_paths
    assert not any("products" in path for path in lake.input_paths)
    assert database.input_paths == {"/mnt/drive/inbox"}


def test_repr_omits_password(load):
    assert CREDENTIALS_ENV[PASSWORD_ENV_VAR] not in repr(load(DATABASE_CONFIG))


@pytest.mark.parametrize("variable", CREDENTIALS_ENV)
def test_credential_env_vars_are_required(load, variable):
    with pytest.raises(SettingsError, match=variable):
        load(
            DATABASE_CONFIG,
            {key: value for key, value in CREDENTIALS_ENV.items() if key != variable},
        )


def test_unconfigured_exports_fall_back_to_default_source(load):
    sources = """
    [sources]
    default = { format = "table", location = "raw" }
    products = { format = "csv", location = "files" }
    """
    settings = load(LAKE_CONFIG + sources)
    assert settings.source("order_items") == Source("table", "raw.order_items")
    assert settings.source("products") == Source("csv", "files")


def test_batch_sizes_have_defaults_per_table(load):
    settings = load("batch_sizes = { PRODUCTS = 7 }" + LAKE_CONFIG)
    tables = ("MOST_SOLD_PRODUCTS", "ORDER_SUMMARY", "PRODUCTS")
    assert [settings.batch_size(table) for table in tables] == [50, 200, 7]


def test_no_row_limits_by_default(load):
    settings = load(LAKE_CONFIG)
    assert not settings.mart_caps
    assert [route.cap for route in settings.routes] == [None] * 4


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "warehouse"),
        ("not toml", "settings.toml"),
        ("colour = 1" + LAKE_CONFIG, "colour"),
        ('warehouse = "lake"', "warehouse"),
        (DATABASE_CONFIG.replace("port = 5432", ""), "port"),
        (DATABASE_CONFIG + 'password = "in the file"', "password"),
        (DATABASE_CONFIG + "connections = 0", "connections"),
        (LAKE_CONFIG.replace("SHOP", "../up"), "schema"),
        ("mart_caps = { order_items = -1 }" + LAKE_CONFIG, "order_items"),
        ("mart_caps = { order_item = 1 }" + LAKE_CONFIG, "order_item"),
        ("batch_sizes = { PRODUCTS = 0 }" + LAKE_CONFIG, "PRODUCTS"),
        ("sample_share = 5" + LAKE_CONFIG, "sample_share"),
        ('sources.products = { format = "xml", location = "x" }' + LAKE_CONFIG, "xml"),
        (
            'routes = [{ source = "products", table = "A; DROP TABLE B" }]'
            + LAKE_CONFIG,
            "table",
        ),
        (
            'routes = [{ source = "a", table = "T" }, { source = "b", table = "t" }]'
            + LAKE_CONFIG,
            "same",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_errors(load, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load(text)


@pytest.mark.parametrize("name", EXAMPLE_NAMES)
def test_example_configs_are_valid_and_have_no_row_limits(name):
    settings = load_settings(str(EXAMPLES_DIR / name), CREDENTIALS_ENV)
    assert settings.source("order_items")
    assert not settings.mart_caps
    assert all(route.cap is None for route in settings.routes)
