"""Declared schemas for the shop's exports.

``order_items`` has one row per unit sold and references ``inventory_items``, which references
``products`` and ``distribution_centers``. The exports enforce no constraints: any value may be
null, ids and rows may be duplicated, and foreign keys may have no match.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Entity:
    """Schema definition for one type of export.

    ``required`` columns must be present in every input and, in order, form the sort key used when
    applying a row limit. ``optional`` columns also have a declared type but may be missing.
    """

    name: str
    required: Mapping[str, str] = field(default_factory=dict)
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of all declared column names to their data types."""
        return {**self.required, **self.optional}

    @property
    def required_ddl(self) -> str:
        """The required columns as a DDL schema string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.required.items()
        )


ORDER_ITEMS = Entity(
    "order_items",
    required={
        "order_id": "bigint",
        "inventory_item_id": "bigint",
        "sale_price": MONEY,
        "created_at": "timestamp",
    },
    optional={
        "id": "bigint",
        "user_id": "bigint",
        "status": "string",
        "shipped_at": "timestamp",
        "delivered_at": "timestamp",
        "returned_at": "timestamp",
        "exported_at": "timestamp",
    },
)
INVENTORY_ITEMS = Entity(
    "inventory_items",
    required={
        "id": "bigint",
        "product_id": "bigint",
        "product_distribution_center_id": "bigint",
    },
    optional={
        "cost": MONEY,
        "created_at": "timestamp",
        "sold_at": "timestamp",
        "exported_at": "timestamp",
    },
)
PRODUCTS = Entity(
    "products",
    required={"id": "bigint", "name": "string"},
    optional={
        "brand": "string",
        "category": "string",
        "department": "string",
        "retail_price": MONEY,
    },
)
DISTRIBUTION_CENTERS = Entity(
    "distribution_centers",
    required={
        "id": "bigint",
        "name": "string",
        "latitude": "double",
        "longitude": "double",
    },
)
SHOP_USERS = Entity(
    "shop_users",
    required={"id": "bigint", "latitude": "double", "longitude": "double"},
    optional={"created_at": "timestamp"},
)

# Entities that land on the shared drive as CSV files, in load order.
LANDED = (DISTRIBUTION_CENTERS, PRODUCTS, INVENTORY_ITEMS, ORDER_ITEMS)
ENTITIES = {entity.name: entity for entity in (*LANDED, SHOP_USERS)}


def get_entity(name: str) -> Entity:
    """Look up an entity by name, falling back to one with no declared columns."""
    return ENTITIES.get(name) or Entity(name)
