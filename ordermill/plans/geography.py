"""Geospatial analytics: shipping distances, center relocation and stock transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ordermill.functions.calendar import utc_midnight
from ordermill.functions.geo import great_circle_km
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.operators.nearest import (
    FLAT_DEGREES,
    GREAT_CIRCLE,
    with_nearest_site,
    materialize_sites,
)
from ordermill.operators.transport import solve_min_cost_flows
from ordermill.plans.sold_units import select_inventory, sold_units
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

RELOCATION_STEPS = 10
DEMAND_SINCE = date(2024, 10, 1)


def places(df: DataFrame) -> DataFrame:
    """Return one ``place`` per ``id`` with valid coordinates, keeping the southernmost."""
    is_valid = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    location = F.min(struct("latitude", "longitude")).alias("place")
    return df.filter(isnotnull("id") & is_valid).groupBy("id").agg(location)


def nearest_center(shop_users: DataFrame, distribution_centers: DataFrame) -> DataFrame:
    """Find the nearest distribution center for each customer with valid coordinates."""
    nearest = with_nearest_site(
        places(shop_users), places(distribution_centers), GREAT_CIRCLE
    )
    return nearest.select("id", "site_id", "distance").toDF(
        "user_id", "center_id", "distance_km"
    )


def shipping_distance(
    order_items: DataFrame,
    inventory_items: DataFrame,
    shop_users: DataFrame,
    distribution_centers: DataFrame,
) -> DataFrame:
    """Compare each center's mean shipping distance with shipping from the nearest center."""
    centers = materialize_sites(places(distribution_centers))
    users = with_nearest_site(places(shop_users), centers, GREAT_CIRCLE)
    users = users.select("id", "place", "distance").toDF(
        "user_id", "home", "nearest_km"
    )
    # Pre-aggregate to one row per user and center so a guest account cannot skew the joins.
    routes = (
        sold_units(order_items, inventory_items, "center_id")
        .groupBy("user_id", "center_id")
        .agg(F.sum("units").alias("units"))
        .join(users, "user_id")
        .join(centers.toDF("center_id", "site"), "center_id")
        .withColumn("km", great_circle_km(col("home"), col("site")))
    )
    # For equidistant centers, rounding error can make `nearest_km` slightly exceed `km`.
    units = col("units")
    km = col("km")
    nearest_km = least("nearest_km", "km")
    return routes.groupBy("center_id").agg(
        F.sum(units).alias("item_count"),
        (F.sum(km * units) / F.sum(units)).alias("mean_km"),
        (F.sum(nearest_km * units) / F.sum(units)).alias("mean_nearest_km"),
        F.sum(when(nearest_km < km, units).otherwise(0)).alias("detour_items"),
    )


def center_relocation(
    shop_users: DataFrame,
    distribution_centers: DataFrame,
    steps: int = RELOCATION_STEPS,
) -> DataFrame:
    """Propose locations by iteratively moving each center to the centroid of its nearest customers.

    Runs Lloyd's algorithm on planar latitude/longitude, initialized with the current locations. A
    center with no assigned customers does not move. ``user_count`` comes from the last iteration.
    """
    users = materialize(places(shop_users), "homes")
    centers = materialize_sites(
        places(distribution_centers).withColumn("user_count", lit(0))
    )
    centroid = [
        coalesce(avg(f"place.{axis}"), F.max(f"old_place.{axis}")).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    agg_exprs = [struct(*centroid).alias("place"), count("place").alias("user_count")]
    for _ in range(steps):
        assignments = with_nearest_site(users, centers, FLAT_DEGREES).selectExpr(
            "site_id AS id", "place"
        )
        previous_centers = centers.selectExpr("id", "place AS old_place")
        combined = assignments.unionByName(previous_centers, allowMissingColumns=True)
        centers = materialize_sites(combined.groupBy("id").agg(*agg_exprs))
    return centers.select(col("id").alias("center_id"), "place.*", "user_count")


def stock_transfer_plan(
    inventory_items: DataFrame,
    distribution_centers: DataFrame,
    demand_since: date = DEMAND_SINCE,
) -> DataFrame:
    """Plan minimum-distance stock transfers from centers with a surplus to those with a deficit.

    A center's balance is its unsold units minus its sales since ``demand_since``. Each product is
    a separate transportation problem, with at most one node per center, and is solved optimally.
    """
    centers = prepare_for_skew_join(
        places(distribution_centers).toDF("center_id", "place"), "center_id"
    )
    balance = count_if(isnull("sold_at")) - count("sold_at")
    affects_balance = isnull("sold_at") | (col("sold_at") >= utc_midnight(demand_since))
    node = struct("center_id", "place", F.abs("balance").alias("units"))
    problems = (
        select_inventory(inventory_items, "product_id", "center_id", "sold_at")
        .filter(isnotnull("product_id") & affects_balance)
        .groupBy("product_id", "center_id")
        .agg(balance.alias("balance"))
        .join(centers, "center_id")
        .groupBy("product_id")
        .agg(
            sort_array(collect_list(when(col("balance") > 0, node))).alias("senders"),
            sort_array(collect_list(when(col("balance") < 0, node))).alias("receivers"),
        )
        .filter((size("senders") > 0) & (size("receivers") > 0))
    )
    distance_matrix = transform(
        "senders.place",
        lambda src: transform("receivers.place", lambda dst: great_circle_km(src, dst)),
    )
    quantities = {"supply": col("senders.units"), "demand": col("receivers.units")}
    problems = problems.withColumns(quantities).withColumn(
        "costs", flatten(distance_matrix)
    )
    sender = get("senders", "sender")
    receiver = get("receivers", "receiver")
    return solve_min_cost_flows(materialize(problems, "problems"), "product_id").select(
        "product_id",
        sender["center_id"].alias("from_center_id"),
        receiver["center_id"].alias("to_center_id"),
        "units",
        great_circle_km(sender["place"], receiver["place"]).alias("distance_km"),
    )


def run_nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`nearest_center` on the exports in ``folder``."""
    return nearest_center(
        *read_exports(spark, folder, "shop_users", "distribution_centers")
    )


def run_shipping_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`shipping_distance` on the exports in ``folder``."""
    table_names = (
        "order_items",
        "inventory_items",
        "shop_users",
        "distribution_centers",
    )
    return shipping_distance(*read_exports(spark, folder, *table_names))


def run_center_relocation(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`center_relocation` on the exports in ``folder``."""
    return center_relocation(
        *read_exports(spark, folder, "shop_users", "distribution_centers")
    )


def run_stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stock_transfer_plan` on the exports in ``folder``."""
    table_names = ("inventory_items", "distribution_centers")
    return stock_transfer_plan(*read_exports(spark, folder, *table_names))
