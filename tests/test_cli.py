"""Tests for CLI settings validation, job execution and exit codes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill import cli
from ordermill.definitions import load_sql
from ordermill.jobs.reports import REPORTS
from tests.support import assert_tables_equal, run_duckdb_query

COMMANDS = [
    *([name] for name in cli.BATCH_JOBS),
    *(["update", name] for name in cli.INCREMENTAL_JOBS),
    *(["stream", name] for name in cli.STREAMING_JOBS),
    *(["report", report.__name__.replace("_", "-")] for report in REPORTS),
]


@pytest.fixture
def run(spark, tmp_path, awkward_shop):
    def run_job(*arguments: str, exports: str = awkward_shop) -> int:
        settings_path = tmp_path / "settings.toml"
        settings_path.write_text(f"""
            state_folder = "{tmp_path}/state"
            warehouse = {{ folder = "{tmp_path}", schema = "SHOP" }}
            sources.default = {{ format = "parquet", location = "{exports}" }}
            [drive]
            format = "parquet"
            location = "{exports}/landing_files.parquet"
            source_folder = "{tmp_path}/source"
        """)
        return cli.main(["--settings", str(settings_path), *arguments])

    return run_job


@pytest.mark.parametrize(
    ("arguments", "table", "definition"),
    [
        ("most-sold-products", "MOST_SOLD_PRODUCTS", ("plans", "most_sold_products")),
        ("report csv-header-check", "CSV_HEADER_CHECK", ("plans", "csv_header_check")),
        (
            "update order-items rest --publish LATEST",
            "LATEST",
            ("jobs", "order_items_upsert"),
        ),
        (
            "stream status-counts --publish LIVE",
            "LIVE",
            ("streaming", "stream_status_counts"),
        ),
    ],
)
def test_job_writes_expected_table(
    run, tmp_path, awkward_shop, arguments, table, definition
):
    assert run(*arguments.split()) == 0
    expected = run_duckdb_query(load_sql(*definition), awkward_shop)
    assert_tables_equal(
        pq.read_table(tmp_path / "SHOP" / table, columns=expected.column_names),
        expected,
    )


def test_option_is_passed_to_report(run, tmp_path, awkward_shop):
    assert run("report", "stock-aging", "--as-of", "2024-10-01") == 0
    sql = load_sql("plans", "stock_aging").replace("2025-01-01", "2024-10-01")
    assert_tables_equal(
        pq.read_table(tmp_path / "SHOP/STOCK_AGING"),
        run_duckdb_query(sql, awkward_shop),
    )


def test_missing_input_returns_incomplete_exit_code(run, tmp_path):
    assert run("load-raw", exports=str(tmp_path / "absent")) == cli.EXIT_INCOMPLETE


def test_invalid_settings_fail_before_spark_starts(tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "job_session", None)
    assert (
        cli.main(["--settings", str(tmp_path / "absent"), "refresh"])
        == cli.EXIT_BAD_SETTINGS
    )


def test_every_command_has_help_and_is_in_the_readme(capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    parser = cli.build_parser()
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert " ".join(command) in capsys.readouterr().out
        assert f"{command[-1]}`" in readme
