"""Exact nearest-neighbor search from points to sites.

A small set of sites is inlined in the query plan, so the points are never shuffled. Larger sets
use an equi-join on grid cells, widening the cells until each point's match is provably the nearest.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions import geo
from ordermill.storage import materialize

# Maximum number of sites to collect to the driver and inline in the query plan.
MAX_BRUTE_FORCE_SITES = 128

# Maximum sites per cell in the initial grid, unless that needs cells below the minimum width ratio.
MAX_SITES_PER_CELL = 32
_MIN_CELL_WIDTH_RATIO = 1e-9


@dataclass(frozen=True)
class DistanceMetric:
    """A distance between locations that increases with the Euclidean distance over ``axes``.

    Locations more than ``width`` apart on any axis are farther apart than ``reach(width)``, and all
    distances are less than ``reach(extent)``. To allow for rounding errors in the axes, squared
    distances within the relative tolerance ``tie_margin`` are treated as equal.
    """

    distance: Callable[[Column, Column], Column]
    axes: Callable[[Column], list[Column]]
    reach: Callable[[float], float]
    extent: float
    tie_margin: float = 0.0


GREAT_CIRCLE = DistanceMetric(
    geo.great_circle_km,
    geo.space_coordinates_km,
    lambda width: width,
    extent=4 * geo.EARTH_RADIUS_KM,
    tie_margin=1e-11,
)
FLAT_DEGREES = DistanceMetric(
    geo.squared_degrees,
    lambda place: [place["latitude"], place["longitude"]],
    lambda width: width**2,
    extent=512.0,
)


def materialize_sites(
    sites: DataFrame, max_inline_sites: int = MAX_BRUTE_FORCE_SITES
) -> DataFrame:
    """Materialize the sites as a local relation if there are few, otherwise as a stored table."""
    head = sites.limit(max_inline_sites + 1).toArrow()
    if head.num_rows > max_inline_sites:
        return materialize(sites, "sites")
    return sites.sparkSession.createDataFrame(head, sites.schema)


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    metric: DistanceMetric,
    max_inline_sites: int = MAX_BRUTE_FORCE_SITES,
) -> DataFrame:
    """Add the nearest ``site_id`` and its ``distance`` to each point, breaking ties by lowest id.

    Both inputs must have a unique ``id`` and a ``place``. The result is empty if ``sites`` is.
    """
    head = sites.select("id", "place.*", *metric.axes(col("place"))).take(
        max_inline_sites + 1
    )
    if not head:
        null_cols = {
            "distance": lit(None).cast("double"),
            "site_id": lit(None).cast("bigint"),
        }
        return points.limit(0).withColumns(null_cols)
    if len(head) > max_inline_sites:
        matched = _search_grid(points, sites, metric)
    else:
        matched = _search_brute_force(points, sorted(head), metric)
    return matched.select(*points.columns, "nearest.*")


def _candidate_struct(metric: DistanceMetric, site: Column) -> Column:
    distance = metric.distance(col("place"), site["place"])
    return struct(distance.alias("distance"), site["id"].alias("site_id"))


def _tie_threshold(metric: DistanceMetric, min_sq_dist: Column) -> Column:
    """Return the largest squared distance that ties with the minimum. Shared by both searches."""
    return min_sq_dist * (1 + metric.tie_margin)


def _search_brute_force(
    points: DataFrame, sites: list[Row], metric: DistanceMetric
) -> DataFrame:
    """Compare each point with every site in one compiled expression. Sites must be sorted by id."""
    axes = {f"_axis_{i}": axis for i, axis in enumerate(metric.axes(col("place")))}
    when_clauses, sq_dists = [], []
    for i, (site_id, latitude, longitude, *coords) in enumerate(sites):
        place = f"named_struct('latitude', {latitude!r}D, 'longitude', {longitude!r}D)"
        site = f"named_struct('id', {site_id}L, 'place', {place})"
        when_clauses.append(f"WHEN _squares[{i}] <= _tie THEN {site}")
        sq_dists.append(
            " + ".join(
                f"pow({axis} - {coord!r}D, 2)" for axis, coord in zip(axes, coords)
            )
        )
    return (
        points.withColumns({name: zeroifnull(axis) for name, axis in axes.items()})
        .withColumn("_squares", expr(f"array({', '.join(sq_dists)})"))
        .withColumn("_tie", _tie_threshold(metric, array_min("_squares")))
        .withColumn("_site", expr(f"CASE {' '.join(when_clauses)} END"))
        .withColumn("nearest", _candidate_struct(metric, col("_site")))
    )


def _search_grid(
    points: DataFrame, sites: DataFrame, metric: DistanceMetric
) -> DataFrame:
    unique_sites = sites.groupBy("place").agg(F.min("id").alias("id"))
    sites = materialize(
        unique_sites.select(struct("id", "place").alias("site")), "sites"
    )
    width = _initial_cell_width(sites, metric)
    resolved = []
    while True:
        candidates = materialize(
            _search_adjacent_cells(points, sites, metric, width), "nearest"
        )
        # Leave a margin because a site just beyond the adjacent cells could still tie.
        is_resolved = (col("nearest.distance") < metric.reach(0.99 * width)).eqNullSafe(
            True
        )
        resolved.append(candidates.filter(is_resolved))
        points = candidates.filter(~is_resolved).drop("nearest")
        if width >= metric.extent or points.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        width *= 4


def _initial_cell_width(sites: DataFrame, metric: DistanceMetric) -> float:
    """Choose a width that leaves few sites in even the densest cell, to limit join fan-out."""
    width = metric.extent / (16 * sites.count() ** 0.5)
    while width > metric.extent * _MIN_CELL_WIDTH_RATIO:
        cells = sites.groupBy(
            *_grid_cell_columns("site.place", metric, width).values()
        ).count()
        (max_count,) = cells.agg(F.max("count")).first()
        if max_count <= MAX_SITES_PER_CELL:
            break
        width /= max(2, (max_count / MAX_SITES_PER_CELL) ** 0.5)
    return width


def _grid_cell_columns(
    place_col: str, metric: DistanceMetric, width: float
) -> dict[str, Column]:
    axes = metric.axes(col(place_col))
    return {f"_cell_{i}": floor(axis / width) for i, axis in enumerate(axes)}


def _search_adjacent_cells(
    points: DataFrame, sites: DataFrame, metric: DistanceMetric, width: float
) -> DataFrame:
    """Add the ``nearest`` site within each point's own and adjacent cells, or null if none."""
    for name, cell in _grid_cell_columns("site.place", metric, width).items():
        sites = sites.withColumn(name, explode(sequence(cell - 1, cell + 1)))
    point_cells = _grid_cell_columns("place", metric, width)
    coords = (metric.axes(col(place_col)) for place_col in ("place", "site.place"))
    sq_dist = reduce(add, (F.pow(a - b, 2) for a, b in zip(*coords)))

    def min_over_neighbors(df: DataFrame, value: Column, name: str) -> DataFrame:
        neighbors = df.withColumns(point_cells).join(sites, list(point_cells), "left")
        return neighbors.groupBy(*points.columns).agg(F.min(value).alias(name))

    tied_site = when(sq_dist <= _tie_threshold(metric, col("_square")), col("site"))
    matched = min_over_neighbors(
        min_over_neighbors(points, sq_dist, "_square"), tied_site, "_site"
    )
    candidate = when(isnotnull("_site"), _candidate_struct(metric, col("_site")))
    return matched.withColumn("nearest", candidate).drop("_site")
