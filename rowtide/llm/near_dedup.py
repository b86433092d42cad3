"""Near-duplicate detection with bottom-k MinHash sketches from a single hash function.

1. Compute a sketch for every text, and collapse texts with identical shingle sets into one node.
2. Count sketch values across the corpus and apply prefix filtering: index each node under just enough of its rarest
   values that near-duplicates must share a posting list. Boilerplate sorts last, and most nodes are never indexed.
3. Compare each node with one pivot, the most representative member of its posting lists. This resolves a cluster of
   close copies of any size with one comparison per node.
4. Split posting lists that still contain unconnected nodes into bounded-size tiles that cover every remaining pair.
   Pairs are generated only within a task, which emits only the links that connect previously unconnected nodes.

Steps 3 and 4 both prune pairs with the union-sketch estimate and verify the rest by exact Jaccard similarity.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from rowtide.llm.batches import rebatch_by_group
from rowtide.llm.bloom import build_bloom_filter
from rowtide.llm.columns import unpack_row_struct, valid_utf8_text, pack_row_struct
from rowtide.llm.sketches import (
    TILE_KEY,
    SimilaritySettings,
    verify_candidate_pairs,
    candidate_pair_mask,
    extract_shingles,
    sketch_texts,
    find_tile_candidates,
)
from rowtide.llm.workers import prepare_workers
from rowtide.operators.graphs import connected_components
from rowtide.operators.skew import join_lookups
from rowtide.sources.scratch import working_tables, written

# Target number of nodes per posting list block. A long text counts as one node per 8 KiB.
BLOCK_NODES = 512
_BYTES_PER_NODE = 8192

_Materializer = Callable[[DataFrame], DataFrame]


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the small output of a wide transformation so that each task does not write a tiny file."""
    return df.hint("rebalance")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add a `text_key` hash to distinguish rows that share a `doc_id`."""
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.withColumn("text_key", xxhash64("doc_id", "text"))


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = sketch_texts(batch["text"], similarity)
            columns = [batch["doc_id"], batch["text_key"], *sketches.flatten()]
            yield pa.record_batch(columns, ["doc_id", "text_key", *sketches.type.names])

    schema = "doc_id long, text_key long, n_shingles long, set_key binary, sketch array<long>"
    return _select_keyed_texts(docs).mapInArrow(sketch_batches, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the row with the smallest `doc_id` for each shingle set and assign it a unique `node` id."""
    min_doc = min_by(
        struct("doc_id", "text_key", "n_shingles", "sketch"), "doc_id"
    ).alias("least")
    unique_sets = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(min_doc)
    )
    return unique_sets.select(
        monotonically_increasing_id().alias("node"), "set_key", "least.*"
    )


def _build_postings(
    nodes: DataFrame, similarity: SimilaritySettings, table: _Materializer
) -> DataFrame:
    """Return candidate nodes with their index values (`posted`) and a sketch frequency score (`typical`).

    Uses prefix filtering: if at most u values of either sketch are missing from the other, the two share one of their
    first u + 1 values under any global ordering. Ordered by frequency, a node's unique values come first and need no
    posting list. Most nodes are filtered out here, so the sketches are excluded from the join.
    """
    values = nodes.select("node", explode("sketch").alias("value"))
    value_counts = table(
        _compact_partitions(
            values.groupBy("value")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
    )
    rarest_first = expr("sort_array(collect_list(struct(holders, value))) AS common")
    shared_values = (
        join_lookups(values, {"value": value_counts}, "node", "inner")
        .groupBy("node")
        .agg(rarest_first)
    )

    numerator, denominator = similarity.ratio()
    max_missing_sql = f"least({similarity.most_unshared()}, n_shingles * {denominator - numerator} DIV {numerator})"
    return (
        nodes.selectExpr(
            "node", "doc_id", "text_key", "n_shingles", "size(sketch) AS n_values"
        )
        .join(shared_values, "node")
        .withColumn(
            "lists", expr(f"int({max_missing_sql} + 1 - (n_values - size(common)))")
        )
        .filter("lists > 0")
        .withColumn("posted", expr("sort_array(slice(common.value, 1, lists))"))
        .withColumn(
            "typical",
            expr(
                "aggregate(common.holders, 0D, (total, n) -> total + ln(n)) / n_values"
            ),
        )
        .drop("n_values", "common", "lists")
    )


def _join_texts(posted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each indexed node's `text`, `sketch` and `load`, its weight in bytes for sizing tiles.

    A Bloom filter avoids shuffling the texts and sketches of nodes that are not indexed.
    """
    join_keys = ["doc_id", "text_key"]
    bloom_filter = build_bloom_filter(posted, "text_key")
    texts, _ = bloom_filter.split(_select_keyed_texts(docs), "text_key")
    sketches, _ = bloom_filter.split(nodes.select(*join_keys, "sketch"), "text_key")
    load = greatest(octet_length("text"), lit(_BYTES_PER_NODE))
    return (
        texts.dropDuplicates(join_keys)
        .join(posted, join_keys)
        .join(sketches, join_keys)
        .withColumn("load", load)
    )


def _confirm_pivots(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = similarity.ratio()
    for batch in batches:
        stacked, num_pairs = pa.RecordBatch.from_struct_array(
            pa.concat_arrays([batch["own"], batch["other"]])
        ), len(batch)
        is_match = candidate_pair_mask(
            stacked, np.arange(num_pairs), np.arange(num_pairs) + num_pairs, similarity
        )
        for row in np.flatnonzero(is_match).tolist():
            node_shingles, pivot_shingles = (
                extract_shingles(stacked["text"][i].as_py(), similarity.shingle_words)
                for i in (row, row + num_pairs)
            )
            overlap = len(node_shingles & pivot_shingles)
            is_match[row] = denominator * overlap >= numerator * (
                len(node_shingles) + len(pivot_shingles) - overlap
            )
        yield batch.select(["node", "label", "a", "b"]).filter(is_match)


def _find_pivot_links(
    posted: DataFrame, similarity: SimilaritySettings, table: _Materializer
) -> DataFrame:
    """Return nodes that match the most frequent pivot of their lists, with that pivot as `label` and both doc ids."""
    postings = posted.select("node", "typical", explode("posted").alias("value"))
    pivots = table(
        postings.groupBy("value").agg(expr("max(struct(typical, node)).node AS label"))
    )
    node_pivots = (
        join_lookups(postings, {"value": pivots}, "node", "inner")
        .groupBy("node")
        .agg(mode("label", True).alias("label"))
    )
    payloads = posted.selectExpr(
        "node", "doc_id AS a", "struct(n_shingles, sketch, text) AS own"
    )
    candidates = table(node_pivots.filter("node <> label")).join(payloads, "node")
    pairs = join_lookups(
        candidates, {"label": payloads.toDF("label", "b", "other")}, "node", "inner"
    )
    return pairs.mapInArrow(
        partial(_confirm_pivots, similarity), "node long, label long, a long, b long"
    )


def _assign_tiles(
    posted: DataFrame, pivot_links: DataFrame, block_nodes: int, table: _Materializer
) -> DataFrame:
    """Return one row per node and tile, with the columns that `find_tile_candidates` uses to filter pairs.

    In each posting list, the largest group of nodes that need no mutual comparison (they share a label or one earlier
    list) is marked `settled`; the rest are open. Open nodes fill the first blocks and settled nodes the remaining
    ones. A tile pairs an open block with itself or with any later block.
    """
    postings = (
        posted.join(pivot_links.select("node", "label"), "node", "left")
        .selectExpr("*", "posexplode(posted) AS (place, value)")
        .selectExpr(
            "value",
            "node",
            "load",
            "coalesce(label, node) AS label",
            "IF(place > 0, posted[0], -1) AS lowest",
            "IF(place > 0, posted[place - 1], -1) AS previous",
        )
        # Make labels negative so that they cannot collide with sketch values, which are non-negative.
        .withColumn(
            "groups", expr("IF(lowest < 0, array(~label), array(~label, lowest))")
        )
    )
    memberships = postings.withColumn("group", explode("groups"))
    group_loads = memberships.groupBy("value", "group").agg(F.sum("load").alias("load"))
    block_bytes = block_nodes * _BYTES_PER_NODE
    block_counts = group_loads.groupBy("value").agg(
        expr("max_by(group, load) AS settled_group"),
        expr(f"ceil(max(load) / {block_bytes}) AS settled_blocks"),
        expr(
            f"ceil((sum(load) FILTER (WHERE group < 0) - max(load)) / {block_bytes}) AS open_blocks"
        ),
    )
    block_sql = "IF(settled, open_blocks + pmod(xxhash64(node), settled_blocks), pmod(xxhash64(node), open_blocks))"
    return (
        join_lookups(
            postings,
            {"value": table(block_counts.filter("open_blocks > 0"))},
            "node",
            "inner",
        )
        .withColumn("settled", expr("array_contains(groups, settled_group)"))
        .withColumn("block", expr(block_sql))
        .withColumn(
            "facing",
            expr(
                "explode(sequence(0, open_blocks + IF(settled, 0, settled_blocks) - 1))"
            ),
        )
        .withColumns(
            {"left": least("block", "facing"), "right": greatest("block", "facing")}
        )
        .select(*TILE_KEY, "block", "node", "label", "lowest", "previous")
    )


def _map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    # Tiles vary from two rows to two full blocks. Range partitioning balances rows per task; hashing balances tiles.
    sorted_df = df.repartitionByRange(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block"
    )
    return sorted_df.mapInArrow(
        lambda batches: map(func, rebatch_by_group(batches, TILE_KEY)), schema
    )


def _tile_links(
    tiles: DataFrame,
    posted: DataFrame,
    similarity: SimilaritySettings,
    table: _Materializer,
) -> DataFrame:
    """Return links between doc ids `a` and `b`. A tile receives only the texts of nodes in its candidate pairs."""
    columns = tiles.columns

    def select_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(columns).take(
            np.union1d(*find_tile_candidates(batch, similarity))
        )

    def find_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = verify_candidate_pairs(
            batch["text"].to_pylist(),
            *find_tile_candidates(batch, similarity),
            similarity,
        )
        endpoints = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.record_batch(
            [batch["doc_id"].take(indices) for indices in endpoints], ["a", "b"]
        )

    with_sketches = tiles.join(posted.select("node", "n_shingles", "sketch"), "node")
    candidates = table(
        _map_tiles(with_sketches, select_candidates, tiles.schema.toNullable().toDDL())
    )
    with_texts = candidates.join(
        posted.select("node", "n_shingles", "sketch", "doc_id", "text"), "node"
    )
    return _map_tiles(with_texts, find_links, "a long, b long")


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest connected doc id) and `kept` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle size
    forms a single shingle. Null texts and texts without words are never linked. Neither are rows with a null `doc_id`,
    which are kept and have no component. Rows that share a `doc_id` are treated as one document with all their links.
    """
    prepare_workers(docs.sparkSession)
    with working_tables(docs.sparkSession) as table:
        sketches = table(_compute_sketches(docs, similarity))
        nodes = table(_deduplicate_shingle_sets(sketches))
        posted = table(
            _join_texts(table(_build_postings(nodes, similarity, table)), nodes, docs)
        )

        pivot_links = table(
            _compact_partitions(_find_pivot_links(posted, similarity, table))
        )
        tiles = _assign_tiles(posted, pivot_links, block_nodes, table)
        tile_links = table(
            _compact_partitions(_tile_links(tiles, posted, similarity, table))
        )
        exact_matches = join_lookups(
            sketches.selectExpr("set_key", "doc_id AS a"),
            {"set_key": nodes},
            "a",
            "inner",
        )
        links = exact_matches.selectExpr("a", "doc_id AS b").union(
            pivot_links.select("a", "b")
        )
        components = connected_components(links.union(tile_links))

        with_components = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        output_exprs = (
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return written(
            with_components.selectExpr("doc_id", "n_shingles", *output_exprs)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, with all columns. Only possible duplicates are shuffled."""
    duplicate_ids = (
        mark_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    candidates, non_duplicates = build_bloom_filter(duplicate_ids, "doc_id").split(
        pack_row_struct(docs, doc_id=col("doc_id").cast("long")), "doc_id"
    )
    return unpack_row_struct(non_duplicates).union(
        unpack_row_struct(candidates.join(duplicate_ids, "doc_id", "left_anti"))
    )
