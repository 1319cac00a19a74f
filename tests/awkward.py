"""Small exports drawn from pools of troublesome values. All of it is made up for the tests.

Few ids are shared by many rows, one of them by a third, and a tenth of all values is null. So ties,
repeated keys and combinations of nulls, which are rare in real exports, are common here.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from random import Random

import pyarrow as pa

from ordermill.entities import ENTITIES, LANDED, MONEY, Entity
from tests.support import make_drive_listing, export, utc

BOUNDARY_DAYS = (
    "2024-02-29",
    "2024-07-01",
    "2024-10-01",
    "2024-11-01",
    "2024-12-01",
    "2025-01-01",
)
PRICES = ("0.00", "-5.25", "0.10", "0.20", "19.99", "19.99", "250.00", "123456789.01")
STATUSES = (
    "Complete",
    "Returned",
    " RETURNED ",
    "Cancelled",
    "cancelled ",
    "\tReturned",
    "",
    "Ü",
)
NAMES = (
    "Port",
    "port",
    " Port ",
    "",
    'O"Hare, IL',
    "a\\b",
    "é",
    "e\u0301",
    "ｚ",
    "😀",
    "x" * 101,
)
LATITUDES = (0.0, 10.0, 10.0, 41.5, -33.25, 89.0, 90.5, float("nan"), float("inf"))
LONGITUDES = (0.5, 20.0, -87.25, 179.75, -179.5, 101.0, 181.0)

# Deliberately malformed CSV values, mixed with valid ones in unusual formats.
EDGE_CASE_CELLS = {
    "bigint": (
        "",
        " ",
        " 7 ",
        "+3",
        "007",
        "12.0",
        "12.5",
        "12.",
        "1e3",
        str(2**63),
        "9" * 39,
    ),
    MONEY: (
        "",
        " 1.005 ",
        "-1.005",
        "$19.99",
        ".5",
        "1,5",
        "1e3",
        "NaN",
        "9" * 16 + ".995",
    ),
    "double": ("", " 41.5", "-0", "1e3", "NaN", "Infinity", "41°"),
    "timestamp": (
        *(
            "",
            " 2024-01-02 ",
            "2024-02-30",
            "2024-1-2",
            "2024-01-02 24:00:00",
            "2024-01-02 03:04",
        ),
        *(
            "2024-01-02T03:04:05.678Z",
            "2024-01-02 03:04:05 UTC",
            "2024-01-02 03:04:05-05:30",
        ),
    ),
    "string": ("", " ", '"', ",", "TRUE", "false"),
}


def make_edge_case_exports(seed: int = 1) -> dict[str, pa.Table]:
    """Generate the five export tables and the drive listing."""
    rng = Random(seed)

    def sampler(values: Sequence) -> Callable[[], object]:
        return lambda: None if rng.random() < 0.1 else rng.choice(values)

    def id_sampler(num_ids: int) -> Callable[[], object]:
        return sampler([*range(num_ids), *[3] * (num_ids // 2), -(2**63), 2**63 - 1])

    def make_table(
        name: str, num_rows: int, **overrides: Callable[[], object]
    ) -> pa.Table:
        by_type = {
            "timestamp": sampler(times),
            MONEY: sampler(PRICES),
            "string": sampler(NAMES),
        }
        columns = ENTITIES[name].columns
        samplers = [
            overrides.get(column) or by_type[dtype] for column, dtype in columns.items()
        ]
        rows = [[sample() for sample in samplers] for _ in range(num_rows)]
        return export(name, " ".join(columns), rows + rng.sample(rows, num_rows // 10))

    micro = timedelta(microseconds=1)
    times = [
        utc(day) + offset * micro for day in BOUNDARY_DAYS for offset in (-1, 0, 1)
    ]
    times += [utc("2024-09-20") + rng.randrange(10**12) * micro for _ in range(12)]
    times += [utc("1969-12-31 23:59:59.5"), utc("2023-01-01"), utc("2024-01-02")]
    coordinates = {"latitude": sampler(LATITUDES), "longitude": sampler(LONGITUDES)}
    return {
        "order_items": make_table(
            "order_items",
            600,
            id=id_sampler(300),
            order_id=id_sampler(70),
            user_id=id_sampler(40),
            inventory_item_id=id_sampler(170),
            status=sampler(STATUSES),
        ),
        "inventory_items": make_table(
            "inventory_items",
            300,
            id=sampler([*range(150), 3, 3, 2**63 - 1]),
            product_id=id_sampler(28),
            product_distribution_center_id=id_sampler(10),
        ),
        "products": make_table(
            "products", 45, id=sampler(range(24)), department=sampler(NAMES[:2])
        ),
        "distribution_centers": make_table(
            "distribution_centers", 20, id=sampler([*range(8), 2**31]), **coordinates
        ),
        "shop_users": make_table("shop_users", 120, id=id_sampler(36), **coordinates),
        "landing_files": _make_edge_case_drive(rng),
    }


def _make_edge_case_drive(rng: Random) -> pa.Table:
    suffixes = ("", "_2", " (1)", "_50%+[é]")
    files = {
        f"cleaned_{entity.name}{suffix}.csv": _make_csv_text(rng, entity)
        for entity in LANDED
        for suffix in suffixes
    }
    valid_csv = files["cleaned_products.csv"]
    files |= {
        "cleaned_products_resent.csv": valid_csv,
        "cleaned_products.CSV": valid_csv,
        "Cleaned_products.csv": valid_csv,
        "cleanedXproducts.csv": valid_csv,
        "cleaned_notes.txt": "no table\r\n",
        "cleaned_order_items_lost.csv": None,
        "cleaned_order_items_empty.csv": "",
        "cleaned_order_items_bare.csv": "order_id,inventory_item_id,sale_price,created_at\r\n\r\n",
        "cleaned_products_blank_start.csv": "\nid,name\n1,a\n",
        "cleaned_products_semicolons.csv": "id;name\n1;a\n",
        "cleaned_products_twice.csv": "id, ID,name\n1,2,a\n",
        "cleaned_products_joined.csv": "id,name,,brand,brand\n1,a,x,b,c\nid,name,,brand,brand\n",
    }
    return make_drive_listing(
        files,
        ("inbox/archive", "cleaned_products.csv", "file", valid_csv),
        ("inbox", "cleaned_products_link.csv", "web_link", None),
    )


def _make_csv_text(rng: Random, entity: Entity) -> str:
    """Generate a loadable CSV with a random column set and order, and some malformed records."""
    optional = rng.sample(list(entity.optional.items()), len(entity.optional) // 2)
    columns = [
        *entity.required.items(),
        *optional,
        ("note.1", rng.choice(list(EDGE_CASE_CELLS))),
    ]
    rng.shuffle(columns)
    valid_cells = {
        "bigint": [str(number) for number in range(40)],
        MONEY: PRICES,
        "double": ("41.5", "-87"),
        "timestamp": ("2024-02-29", "2024-03-01 10:20:30.000001"),
        "string": NAMES,
    }

    def make_cell(dtype: str) -> str:
        text = rng.choice(
            EDGE_CASE_CELLS[dtype] if rng.random() < 0.15 else valid_cells[dtype]
        )
        is_quoted = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    lines = [
        ",".join(rng.choice((name, name.upper(), f" {name} ")) for name, _ in columns)
    ]
    for _ in range(rng.randrange(3, 40)):
        length = rng.choice([len(columns)] * 10 + [0, 2, len(columns) + 1])
        lines.append(
            ",".join([*(make_cell(dtype) for _, dtype in columns), "surplus"][:length])
        )
    line_sep = rng.choice(("\n", "\r\n"))
    return line_sep.join(lines) + rng.choice((line_sep, ""))
