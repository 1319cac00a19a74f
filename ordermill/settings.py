"""Job settings, validated on construction so that a misconfigured job fails fast."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, Self

from ordermill.entities import ENTITIES, LANDED, Entity, get_entity
from ordermill.errors import SettingsError

USER_ENV_VAR = "ORDERMILL_WAREHOUSE_USER"
PASSWORD_ENV_VAR = "ORDERMILL_WAREHOUSE_PASSWORD"

DRIVE_FOLDER = "inbox"
FILE_PREFIX = "cleaned_"

# Rows per JDBC batch: the default and per-table overrides.
BATCH_SIZE = 200
TABLE_BATCH_SIZES = {"MOST_SOLD_PRODUCTS": 50}


def check_identifier(name: str, label: str) -> str:
    """Validate that ``name`` is safe as both a SQL identifier and a path segment, and return it."""
    is_valid = isinstance(name, str) and re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name)
    _require(
        is_valid,
        f"{label} must be a letter followed by letters, digits or '_', not {name!r}",
    )
    return name


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _check_count(value: object, minimum: int, label: str) -> None:
    _require(
        type(value) is int and value >= minimum,
        f"{label} must be an integer from {minimum}",
    )


@dataclass(frozen=True)
class Source:
    """The location of an export: a CSV file or folder (with headers), a Parquet path or a table.

    ``pattern`` filters a folder's CSV files and defaults to ``cleaned_<name>*.csv``. A file with a
    mismatched header fails the job, or is reported and skipped if ``skip_unusable`` is set.
    """

    format: str
    location: str
    pattern: str | None = None
    skip_unusable: bool = False

    def __post_init__(self) -> None:
        _require(
            self.format in ("csv", "parquet", "table"),
            f"unknown format {self.format!r}",
        )
        _require(self.location, "a source needs a location")


@dataclass(frozen=True)
class Drive:
    """Shared drive settings: its location, which files to fetch and the destination folder.

    The drive is a listing of entries with their content (``parquet`` or ``table``), or a
    ``mounted`` file system. An empty ``prefix`` matches all files.
    """

    format: str
    location: str
    source_folder: str
    folder: str = DRIVE_FOLDER
    prefix: str = FILE_PREFIX

    def __post_init__(self) -> None:
        is_supported = self.format in ("parquet", "table", "mounted")
        _require(is_supported, f"unknown drive format {self.format!r}")
        for name in ("location", "source_folder", "folder"):
            _require(getattr(self, name), f"drive.{name} is not set")

    @classmethod
    def listed_in(cls, folder: str, source_folder: str = "unused") -> Self:
        """The drive whose listing is ``landing_files.parquet`` in a folder of exports."""
        return cls("parquet", f"{folder}/landing_files.parquet", source_folder)

    @property
    def mounted_folder(self) -> str:
        """The path of the folder to fetch from a mounted drive."""
        return f"{self.location}/{self.folder}"


@dataclass(frozen=True)
class Database:
    """A JDBC warehouse. ``options`` are passed to the JDBC driver unchanged.

    ``connections`` limits the parallel writers per table. With ``keep_definitions``, overwriting a
    table replaces only its rows, preserving its column types, indexes and grants.
    """

    url: str
    driver: str
    schema: str
    user: str
    password: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    keep_definitions: bool = False

    def __post_init__(self) -> None:
        _require(
            str(self.url).startswith("jdbc:"), "warehouse.url must start with 'jdbc:'"
        )
        _require(self.driver, "warehouse.driver is not set")
        _require(self.user, f"{USER_ENV_VAR} is not set")
        _require(self.password, f"{PASSWORD_ENV_VAR} is not set")
        check_identifier(self.schema, "warehouse.schema")
        _check_count(self.connections, 1, "warehouse.connections")


@dataclass(frozen=True)
class Lake:
    """A warehouse of Parquet tables in ``<folder>/<schema>/<table>``."""

    folder: str
    schema: str

    def __post_init__(self) -> None:
        _require(self.folder, "warehouse.folder is not set")
        check_identifier(self.schema, "warehouse.schema")

    @property
    def schema_folder(self) -> str:
        """The folder that holds the tables."""
        return f"{self.folder.rstrip('/')}/{self.schema}"


@dataclass(frozen=True)
class Catalog:
    """A warehouse in an existing schema of a Spark catalog, with tables in the given ``format``."""

    catalog: str
    schema: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        check_identifier(self.catalog, "warehouse.catalog")
        check_identifier(self.schema, "warehouse.schema")
        _require(self.format, "warehouse.format is empty")


@dataclass(frozen=True)
class Route:
    """A source's target raw table. ``cap`` is a row limit: None copies all rows, 0 copies none."""

    source: str
    table: str
    cap: int | None = None

    def __post_init__(self) -> None:
        check_identifier(self.source, "a route's source")
        check_identifier(self.table, "a route's table")
        if self.cap is not None:
            _check_count(self.cap, 0, f"the cap of {self.table}")


@dataclass(frozen=True)
class StreamTrigger:
    """Micro-batch trigger settings. Without an ``interval``, the stream stops once caught up."""

    files_per_batch: int | None = None
    interval: str | None = None

    def __post_init__(self) -> None:
        if self.files_per_batch is not None:
            _check_count(self.files_per_batch, 1, "pace.files_per_batch")


RAW_ROUTES = tuple(Route(entity.name, entity.name.upper()) for entity in LANDED)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all jobs.

    ``state_folder`` holds state that persists between runs: quarantined data, the refresh ledger,
    incrementally maintained tables and stream offsets.
    """

    warehouse: Database | Lake | Catalog
    state_folder: str
    sources: Mapping[str, Source] = field(default_factory=dict)
    drive: Drive | None = None
    outgoing_folder: str | None = None
    archive_folder: str | None = None
    archive_before: date | None = None
    routes: Sequence[Route] = RAW_ROUTES
    mart_caps: Mapping[str, int | None] = field(default_factory=dict)
    batch_sizes: Mapping[str, int] = field(default_factory=dict)
    sample_share: float = 0.05
    sample_seed: int = 0
    pace: StreamTrigger = StreamTrigger()

    def __post_init__(self) -> None:
        _require(self.state_folder, "state_folder is not set")
        _require(0 <= self.sample_share <= 1, "sample_share must lie between 0 and 1")
        is_valid_date = self.archive_before is None or type(self.archive_before) is date
        _require(is_valid_date, "archive_before must be a date, such as 2024-01-01")
        tables = {route.table.upper() for route in self.routes}
        _require(len(tables) == len(self.routes), "two routes lead to the same table")
        for name, row_limit in self.mart_caps.items():
            _require(name in ENTITIES, f"mart_caps names the unknown input {name!r}")
            if row_limit is not None:
                _check_count(row_limit, 0, f"mart_caps.{name}")
        for table, size in self.batch_sizes.items():
            _check_count(size, 1, f"batch_sizes.{table}")

    @property
    def landed_entities(self) -> list[Entity]:
        """The entities whose CSV files are looked up on the drive: defaults plus route sources."""
        names = [
            *(entity.name for entity in LANDED),
            *(route.source for route in self.routes),
        ]
        return [get_entity(name) for name in dict.fromkeys(names)]

    @property
    def input_paths(self) -> set[str]:
        """The source and drive paths. Catalog tables have no path and are excluded."""
        paths = {
            source.location
            for source in self.sources.values()
            if source.format != "table"
        }
        if self.drive and self.drive.format != "table":
            # Previously fetched files duplicate those on the drive, so don't count them twice.
            paths.discard(self.drive.source_folder)
            is_mounted = self.drive.format == "mounted"
            paths.add(self.drive.mounted_folder if is_mounted else self.drive.location)
        return paths

    def source(self, name: str) -> Source:
        """Return the source of a required export, raising ``SettingsError`` if it is not set."""
        _require(name in self.sources, f"no source is set for {name}")
        return self.sources[name]

    def required(self, name: str) -> Any:
        """Return an optional setting that this job requires, raising ``SettingsError`` if unset."""
        _require(getattr(self, name), f"{name} is not set")
        return getattr(self, name)

    def batch_size(self, table: str) -> int:
        """Return the number of rows per JDBC batch for writes to ``table``."""
        return {**TABLE_BATCH_SIZES, **self.batch_sizes}.get(table, BATCH_SIZE)


def build_sources(
    source: Source, names: Sequence[str] = tuple(ENTITIES)
) -> dict[str, Source]:
    """Build a source for each named export in a shared folder or catalog schema."""
    suffix = {"csv": "", "parquet": "/{}.parquet", "table": ".{}"}[source.format]
    return {
        name: replace(source, location=source.location + suffix.format(name))
        for name in names
    }


def load_settings(path: str, environment: Mapping[str, str]) -> Settings:
    """Read a TOML settings file. Database credentials come only from the environment."""
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
        return _parse_settings(config, environment)
    except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
        raise SettingsError(f"{path}: {error}") from error


def _parse_settings(config: dict[str, Any], environment: Mapping[str, str]) -> Settings:
    _require("warehouse" in config, "the [warehouse] section is missing")
    for name in ("warehouse", "sources", "drive", "pace", "mart_caps", "batch_sizes"):
        _require(isinstance(config.get(name, {}), dict), f"{name} must be a section")
    config["warehouse"] = _parse_warehouse(config["warehouse"], environment)
    for name, section_cls in (("drive", Drive), ("pace", StreamTrigger)):
        if name in config:
            config[name] = section_cls(**config[name])
    if "routes" in config:
        config["routes"] = tuple(Route(**route) for route in config["routes"])
    sources = {
        name: Source(**source) for name, source in config.get("sources", {}).items()
    }
    if "default" in sources:
        names = [*ENTITIES, *(route.source for route in config.get("routes", ()))]
        sources = build_sources(sources.pop("default"), names) | sources
    return Settings(**config | {"sources": sources})


def _parse_warehouse(
    config: dict[str, Any], environment: Mapping[str, str]
) -> Database | Lake | Catalog:
    if "folder" in config:
        return Lake(**config)
    if "catalog" in config:
        return Catalog(**config)
    if "url" not in config:
        url_parts = {
            name: config.pop(name, None)
            for name in ("vendor", "host", "port", "database")
        }
        missing = ", ".join(name for name, value in url_parts.items() if not value)
        _require(
            not missing,
            f"the warehouse needs a folder, a catalog, a url, or these: {missing}",
        )
        config["url"] = "jdbc:{vendor}://{host}:{port}/{database}".format(**url_parts)
    user, password = (
        environment.get(name, "") for name in (USER_ENV_VAR, PASSWORD_ENV_VAR)
    )
    return Database(**config, user=user, password=password)
