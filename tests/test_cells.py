"""Splitting lines, reading cells and inferring types. Broken cells are made up for the tests."""

import csv
import io
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import bit_and, col

from ordermill.entities import MONEY
from ordermill.functions import cells
from tests.support import assert_rows_equal, make_df, collect_rows, utc

INVALID = object()

VALUES = {
    "bigint": {
        **{
            "12": 12,
            " +012 ": 12,
            "-12.00": -12,
            str(2**63 - 1): 2**63 - 1,
            "  ": None,
        },
        **dict.fromkeys(
            ["12.5", "12.", "1e3", "0x1", "1 2", "\t1", "١", str(2**63)], INVALID
        ),
    },
    MONEY: {
        **{
            "19.99": Decimal("19.99"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
        },
        **{"7": Decimal(7), "0.00" + "4" * 60: Decimal(0), "9" * 16: Decimal("9" * 16)},
        **dict.fromkeys(
            ["$19.99", "1,5", ".5", "1e3", "NaN", "9" * 16 + ".995"], INVALID
        ),
    },
    "double": {
        "41.5": 41.5,
        " -87 ": -87.0,
        **dict.fromkeys(["NaN", "1e3", "1d"], INVALID),
    },
    "timestamp": {
        "2024-02-29": utc("2024-02-29"),
        " 2024-01-02 03:04:05 ": utc("2024-01-02 03:04:05"),
        "2024-01-02T03:04:05.000006Z": utc("2024-01-02 03:04:05.000006"),
        "2024-01-02 03:04:05.5 UTC": utc("2024-01-02 03:04:05.5"),
        "2024-01-02 03:04:05+05:30": utc("2024-01-01 21:34:05"),
        "2024-01-02T23:04:05.25-01:15": utc("2024-01-03 00:19:05.25"),
        **dict.fromkeys(
            ["2023-02-29", "2024", "2024-1-2", "02/01/2024", "now"], INVALID
        ),
        **dict.fromkeys(
            ["2024-01-02 24:00:00", "2024-01-02 03:04", "2024-01-02Z"], INVALID
        ),
        **dict.fromkeys(
            ["2024-01-02 03:04:05.1234567", "2024-01-02 03:04:05 CET"], INVALID
        ),
        **dict.fromkeys(
            ["2024-01-02 03:60:00", "2024-01-02 23:59:60", "0000-01-01"], INVALID
        ),
    },
    "string": {" a ": " a ", " ": " "},
}
INFERRED_TYPES = [
    (["1", "-2147483648", None], "int"),
    (["1", "2147483648"], "bigint"),
    (["1", "9" * 20], "decimal"),
    (["1", "9" * 39], "double"),
    (["1", "2.5", "1e3", "NaN"], "double"),
    ([" 1", "2 "], "double"),
    (["2022-05-25"], "date"),
    (["2022-05-25", "2022-05-25 11:27:00 UTC"], "timestamp"),
    (["true", "False"], "boolean"),
    (["2022-02-30"], "string"),
    ([" 2022-05-25"], "string"),
    (["1", "2022-05-25"], "string"),
    (["1", "true"], "string"),
    (["1,000"], "string"),
    ([None], "string"),
]


def test_split_cells_round_trips_csv_writer_output(spark):
    rng, cases = Random(0), []
    for i in range(300):
        fields = ["".join(rng.choices('a é,"\\', k=rng.randrange(4))) for _ in range(4)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        cases.append((i, buffer.getvalue(), fields))
    lines_df = make_df(spark, "no int, line string", cases)
    actual = lines_df.select("no", cells.split_cells(col("line")))
    assert_rows_equal(actual, [(i, fields) for i, _, fields in cases])


def test_split_cells_preserves_million_character_cell(spark):
    lines_df = make_df(spark, "line string", [('1,"' + 'ab,""' * 250_000 + '",2',)])
    assert collect_rows(lines_df.select(cells.split_cells(col("line")))) == [
        (["1", 'ab,"' * 250_000, "2"],)
    ]


@pytest.mark.parametrize("data_type", VALUES)
def test_cast_distinguishes_valid_blank_and_invalid_cells(spark, data_type):
    cases, cell = VALUES[data_type], col("cell")
    value = cells.cast_to_declared_type(cell, data_type)
    actual = make_df(spark, "cell string", zip(cases)).select(
        cell, value, cells.is_invalid(cell, value)
    )
    expected = [
        (text, None, True) if parsed is INVALID else (text, parsed, False)
        for text, parsed in cases.items()
    ]
    assert_rows_equal(actual, expected)


def test_infers_narrowest_type_compatible_with_all_cells(spark):
    rows = [
        (i, cell) for i, (column, _) in enumerate(INFERRED_TYPES) for cell in column
    ]
    type_mask = bit_and(cells.compatible_type_mask(col("cell")))
    grouped = make_df(spark, "no int, cell string", rows).groupBy("no")
    actual = grouped.agg(cells.narrowest_type(type_mask))
    assert_rows_equal(actual, enumerate(type_name for _, type_name in INFERRED_TYPES))
