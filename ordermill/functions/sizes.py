"""How much room rows take."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

WORD_BYTES = 8


def row_bytes(table: DataFrame) -> Column:
    """The uncompressed size of a flat row: a word for itself and each value, plus its texts."""
    texts = [name for name, data_type in table.dtypes if data_type == "string"]
    lengths = (octet_length(f"`{name.replace('`', '``')}`") for name in texts)
    fixed = lit(WORD_BYTES * (len(table.columns) + 1)).cast("bigint")
    return sum(map(zeroifnull, lengths), fixed)


def value_bytes(value: Column, data_type: DataType) -> Column:
    """The same measure for a value of any type, with all that is nested in it."""
    word = lit(WORD_BYTES).cast("bigint")
    match data_type:
        case StructType(fields=fields):
            return sum(
                (value_bytes(value[field.name], field.dataType) for field in fields),
                word,
            )
        case ArrayType(elementType=element):
            items = aggregate(
                value, word, lambda total, item: total + value_bytes(item, element)
            )
            return word + zeroifnull(items)
        case StringType() | BinaryType():
            return word + zeroifnull(octet_length(value))
        case _:
            return word


def estimated_bytes(table: DataFrame) -> int:
    """The optimizer's estimate of a table's size, which takes no job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
