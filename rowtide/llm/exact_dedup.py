"""Two-pass exact deduplication using only built-in Spark functions.

The first pass builds a Bloom filter of potentially duplicated text hashes. The second probes it: most rows are
definitely unique and skip the shuffle, and only the remaining candidates are shuffled and compared by full SHA-256.

Texts are duplicates if they match after removing ASCII whitespace, so null, empty and whitespace-only texts all match.
Each group keeps the row with the longest original text, breaking ties by lowest `doc_id` (nulls last).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    replace,
    row_number,
    sha2,
    struct,
)

from rowtide.llm.bloom import MAX_WORDS, build_duplicate_key_filter
from rowtide.llm.columns import salt, unpack_row_struct, text_or_empty, pack_row_struct
from rowtide.sources.scratch import written

WHITESPACE = " \t\n\v\f\r"


def _text_hash() -> Column:
    text = text_or_empty()
    for character in WHITESPACE:
        text = replace(text, lit(character), lit(""))
    return sha2(text, 256)


def _dedup_sort_key() -> Column:
    """Return a sort key that is lowest for the row to keep."""
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )


def mark_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained document), `group_size`, `kept` and `text_sha256` for each input row.

    Identical rows each count towards `group_size` and get the same result. A saturated Bloom filter increases shuffle
    volume but does not affect correctness.
    """
    hashes = written(
        docs.select(
            "doc_id",
            _text_hash().alias("text_sha256"),
            _dedup_sort_key().alias("preference"),
        )
    )
    candidates, unique = build_duplicate_key_filter(
        hashes, "text_sha256", max_filter_words
    ).split(hashes, "text_sha256")

    # Pre-aggregate by salted key to limit skew. The window sees one row per salt, and its result is joined back.
    salted_key = ["text_sha256", "salt"]
    window = Window.partitionBy("text_sha256")
    candidates = candidates.withColumn("salt", salt(docs, "doc_id"))
    partial_aggs = candidates.groupBy(salted_key).agg(
        F.min("preference").alias("best"), count("*").alias("copies")
    )
    groups = partial_aggs.select(
        *salted_key,
        F.min("best").over(window)["doc_id"].alias("keep_id"),
        F.sum("copies").over(window).alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    marked = singletons.unionByName(candidates.join(groups, salted_key).drop("salt"))
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns, even if the input has identical rows."""
    packed = pack_row_struct(
        docs, text_sha256=_text_hash(), preference=_dedup_sort_key()
    )
    candidates, unique = build_duplicate_key_filter(
        packed, "text_sha256", max_filter_words
    ).split(packed, "text_sha256")
    # Spark also applies the window group limit before the shuffle, so each task writes at most one row per text.
    row_num = row_number().over(Window.partitionBy("text_sha256").orderBy("preference"))
    return unpack_row_struct(unique).union(
        unpack_row_struct(candidates.withColumn("place", row_num).filter("place = 1"))
    )
