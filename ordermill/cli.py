"""Command-line interface: ``ordermill --settings shop.toml <job>`` runs a single job."""

import logging
import os
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from functools import partial
from inspect import getdoc, signature

from ordermill.errors import OrdermillError, SettingsError
from ordermill.jobs import (
    centers,
    incremental,
    landing,
    marts,
    raw_load,
    sampling,
    validation,
)
from ordermill.jobs.archive import archive_orders
from ordermill.jobs.common import Job
from ordermill.jobs.history import publish_order_item_history
from ordermill.jobs.refresh import refresh_warehouse
from ordermill.jobs.reports import REPORTS, publish_report
from ordermill.jobs.star_schema import load_star_schema
from ordermill.session import job_session
from ordermill.settings import check_identifier, load_settings
from ordermill.storage import scratch_scope
from ordermill.streaming import ingest, matching, totals
from ordermill.streaming.marts import stream_most_sold_products, stream_order_summary

log = logging.getLogger(__name__)

EXIT_INCOMPLETE = 1
EXIT_BAD_SETTINGS = 2

BATCH_JOBS = {
    "refresh": refresh_warehouse,
    "fetch": landing.fetch_files,
    "list-drive": landing.account_for_drive,
    "load-raw": raw_load.load_raw_tables,
    "copy-landed": raw_load.copy_landed_exports,
    "init-centers": centers.append_centers,
    "most-sold-products": marts.publish_most_sold_products,
    "order-summary": marts.publish_order_summary,
    "order-item-detail": marts.publish_order_item_detail,
    "order-item-history": publish_order_item_history,
    "load-star-schema": load_star_schema,
    "archive-orders": archive_orders,
    "export-order-summary": marts.export_order_summary,
    "sample-orders": sampling.extract_sample,
    "validate-order-items": validation.validate_order_items,
    "quarantine-landed": landing.quarantine_landed,
}
INCREMENTAL_JOBS = {
    "order-items": incremental.upsert_order_items,
    "most-sold-products": incremental.update_most_sold,
    "order-summary": incremental.update_order_summary,
    "daily-sales": incremental.backfill_daily_sales,
}
STREAMING_JOBS = {
    "landing-ingest": ingest.stream_landing_ingest,
    "most-sold-products": stream_most_sold_products,
    "order-summary": stream_order_summary,
    "hourly-sales": totals.stream_hourly_sales,
    "status-counts": totals.stream_status_counts,
    "item-inventory-match": matching.stream_item_inventory_match,
}

# A job parameter is exposed as a CLI option if its default has one of these types.
_OPTION_PARSERS = {int: int, Fraction: Fraction, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Settings are validated before Spark starts."""
    options = vars(build_parser().parse_args(argv))
    path, name, run = (options.pop(key) for key in ("settings", "job", "run"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        settings = load_settings(path, os.environ)
        with job_session(name, settings.input_paths) as spark, scratch_scope(spark):
            run(Job(spark, settings), **options)
    except OrdermillError as error:
        log.error("%s failed: %s", name, error)
        return (
            EXIT_BAD_SETTINGS if isinstance(error, SettingsError) else EXIT_INCOMPLETE
        )
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected job function in ``run``."""
    parser = ArgumentParser(
        prog="ordermill", description="Jobs on a shop's order exports."
    )
    parser.add_argument(
        "--settings", required=True, metavar="FILE", help="a TOML settings file"
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in BATCH_JOBS.items():
        _add_command(jobs, name, function, function)

    updates = _add_group(jobs, "update", "Catch a maintained table up, load by load.")
    for name, function in INCREMENTAL_JOBS.items():
        _add_stateful_command(updates, name, function).add_argument(
            "load_ends",
            nargs="+",
            type=_load_end,
            metavar="END",
            help="the day before which each load so far ends; a last 'rest' takes all that remains",
        )

    streams = _add_group(
        jobs, "stream", "Keep a table current while the exports arrive."
    )
    for name, function in STREAMING_JOBS.items():
        _add_stateful_command(streams, name, function)

    reports = _add_group(
        jobs, "report", "Publish an audit, a report or a model's output."
    )
    for report in REPORTS:
        publish = partial(publish_report, report=report)
        _add_command(reports, _to_kebab_case(report.__name__), report, publish)
    return parser


def _add_group(subparsers, name: str, summary: str):
    group = subparsers.add_parser(name, help=summary, description=summary)
    return group.add_subparsers(required=True, metavar="NAME")


def _add_command(
    subparsers, name: str, function: Callable, run: Callable
) -> ArgumentParser:
    """Add a subcommand with help and options from the docstring and defaults of ``function``."""
    help_text = getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name, help=help_text.partition("\n")[0], description=help_text
    )
    command.set_defaults(run=run)
    for parameter in signature(function).parameters.values():
        if parse := _OPTION_PARSERS.get(type(parameter.default)):
            command.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                type=parse,
                default=parameter.default,
                help="default: %(default)s",
            )
    return command


def _add_stateful_command(
    subparsers, name: str, update_table: Callable
) -> ArgumentParser:
    """Add a subcommand for a job that maintains a table in the state folder and returns it."""

    def run(job: Job, publish: str | None, **options: object) -> None:
        if publish:
            check_identifier(publish, "--publish")
        table = update_table(job, **options)
        if publish:
            job.publish(publish, table.read())

    command = _add_command(subparsers, name, update_table, run)
    command.add_argument(
        "--publish", metavar="TABLE", help="then copy it to this warehouse table"
    )
    return command


def _load_end(text: str) -> date | None:
    return None if text == "rest" else date.fromisoformat(text)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
