"""Globally sorted CSV exports: reading the files in name order yields rows in ascending order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number
from pyspark.sql.types import StructType

from ordermill.session import INITIAL_PARTITIONS, SHUFFLE_PARTITIONS
from ordermill.storage import replacing

ROWS_PER_FILE = 5_000_000

# Spark pads part file numbers to five digits; beyond that, name order would not match row order.
_MAX_PARTITIONS = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sorted_csv(rows: DataFrame, key: str, folder: str) -> None:
    """Overwrite ``folder`` with CSV files with headers, sorted by ``key`` ascending, nulls first."""
    conf = rows.sparkSession.conf
    if (
        int(conf.get(INITIAL_PARTITIONS, None) or conf.get(SHUFFLE_PARTITIONS))
        > _MAX_PARTITIONS
    ):
        sorted_df = rows.repartitionByRange(_MAX_PARTITIONS, key).sortWithinPartitions(
            key
        )
    else:
        sorted_df = rows.orderBy(key)
    with replacing(rows.sparkSession, folder) as staging:
        sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            staging
        )


def read_numbered_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read an export and add ``row_no``, a 1-based row number across all of its files."""
    # In multiLine mode a single task reads each file sequentially, so row IDs follow line order.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    records = reader.csv(folder, schema).withColumn("_file", col("_metadata.file_name"))
    row_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets_df = (
        records.groupBy("_file")
        .count()
        .select("_file", row_offset.alias("_rows_before"))
    )
    line_number = row_number().over(Window.partitionBy("_file").orderBy("_row"))
    return (
        records.withColumn("_row", monotonically_increasing_id())
        .withColumn("_line", line_number)
        .join(offsets_df, "_file")
        .select((col("_rows_before") + col("_line")).alias("row_no"), *schema.names)
    )
