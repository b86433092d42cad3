"""Stratified training shards that each preserve the corpus's source distribution, using only built-in functions.

The rows of each source are shuffled by a seeded hash, and row r of n gets the fractional rank (r + u) / n. Sorting all
rows by it interleaves the sources in proportion to their sizes, so any contiguous range has the source distribution of
the whole corpus. Shards are equal-sized ranges.

The offset u is sampled from [0, 1) per source. With a shared offset, small sources would all have the same few
fractional ranks, and a long tail of them would end up in one task and one shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from rowtide.llm.columns import unpack_row_struct, pack_row_struct
from rowtide.llm.ranking import add_group_rank, seeded_fraction
from rowtide.sources.scratch import written


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard`, and `slot`, the row's zero-based consecutive position within that shard.

    Shard row counts differ by at most one, so some shards are empty if there are fewer rows than shards. The result
    depends on the rows and the seed, not on partitioning. Nulls in `stratum_col` form their own stratum. Identical
    texts, duplicate rows and rows with a null `doc_id` all get distinct slots. Every column is shuffled twice, so pass
    only those needed.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    packed = pack_row_struct(
        docs, stratum=struct(stratum_col), draw=seeded_fraction(seed, "doc_id")
    )
    ranked = add_group_rank(
        packed.withColumn("content", expr("xxhash64(string(row))")),
        ["stratum"],
        "draw",
        ["content"],
    )
    fractional_rank = (col("rank") + seeded_fraction(seed, "stratum")) / col(
        "group_rows"
    )
    with_fraction = written(
        ranked.select("row", "stratum", fractional_rank.alias("fraction"))
    )
    sharded = (
        add_group_rank(with_fraction, [], "fraction", ["stratum"])
        .withColumn("shard", expr(f"int(rank * {num_shards} DIV group_rows)"))
        .withColumn(
            "slot",
            expr(f"rank - (shard * group_rows + {num_shards - 1}) DIV {num_shards}"),
        )
    )
    return unpack_row_struct(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory. File names in each `shard=<n>` sort in slot order.

    A shard is written by multiple tasks, so its size is not limited by what a single task can sort.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
