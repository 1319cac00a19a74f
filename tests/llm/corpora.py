"""Small corpora. All their texts are made up for the tests."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill.definitions import load_sql
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c",
    "12 + 3 = 15!",
    "x",
    "É é İ \x00\x1f 😀 ΟΔΟΣ.\r\n",
]


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate ``num_words`` random words. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def corpus_folder() -> str:
    """Return the path to the 1,000-document test corpus and its pages, labels and benchmark."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def corpus_rows(table: str = "documents") -> list[dict]:
    """Read a table of the test corpus as a list of dicts."""
    return pq.read_table(f"{corpus_folder()}/{table}.parquet").to_pylist()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(conn.sql(load_sql("llm", name)))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def levenshtein(left: Sequence, right: Sequence) -> int:
    """Compute the edit distance by evaluating the full dynamic programming table."""
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
