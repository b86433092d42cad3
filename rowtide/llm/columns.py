"""Column helpers, including passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8, which Spark allows but Python cannot decode, replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def pack_row_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of `df` into a struct named `row` and select `extra_cols` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns packed by `pack_row_struct` and append `extra_cols`, replacing any of the same name."""
    original_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    )
    return df.select(
        *(col("row").getField(name).alias(name) for name in original_cols), *extra_cols
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions, which limits how many tasks a hot key can be spread over."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(df: DataFrame, *hash_cols: str) -> Column:
    """Return a salt that spreads a key's rows across shuffle partitions. `hash_cols` must vary within the key."""
    return pmod(xxhash64(*hash_cols), lit(get_shuffle_partitions(df)))
