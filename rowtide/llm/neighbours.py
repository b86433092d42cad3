"""Approximate nearest neighbour search by cosine similarity, using windows along shifted Hilbert curves.

Every vector gets a key on each of several curves, and range partitioning converts the keys to positions. A query's
candidates are the rows within a window around its position on any curve. Curves are split into pages, queries are
replicated to the pages that their windows overlap, and the top candidates of all pages are merged by exact cosine
similarity. Curves are searched a few at a time and each pass is materialized, which limits the copies of the vectors
on disk to the curves in one pass. Losing an executor only requires recomputing part of one pass.

The required window size depends on the data: small for clustered vectors, large for unstructured ones. It is therefore
calibrated by running a brute-force search for a bounded sample of queries and choosing the smallest window that
reaches the target recall.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, explode, expr, lit, pmod

from rowtide.llm.batches import list_array, list_view, iter_sorted_groups
from rowtide.llm.hilbert import Curves
from rowtide.llm.workers import prepare_workers, transient_shuffles
from rowtide.operators.rows import top_per_group, union_all
from rowtide.sources.scratch import working_tables, written

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = "query long, query_id long, row long, vec_id long, score double"
_QUERY_BATCH_SIZE = 128
_ROW_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 4096

# Matrix multiplication may round equal cosines differently, so all candidates this close to the cutoff are rescored.
_ROUNDING_TOLERANCE = 1e-12


class SearchSettings(NamedTuple):
    """Settings for the search. More `curves` mean more shuffled data but fewer comparisons.

    `window` is the number of rows searched on either side of a query, and is calibrated if unset. `sample_rows` limits
    the vectors used to fit the curves, and `sample_queries` limits the brute-force calibration queries. Pages are sized
    to match the window so that each query touches few of them: at least `page_rows` rows, and otherwise at most
    `page_bytes` of vectors. `page_rows`, `page_bytes` and `curves_per_pass` do not affect the result.
    """

    curves: int = 32
    curves_per_pass: int = 4
    window: int | None = None
    target_recall: float = 0.95
    sample_rows: int = 2048
    sample_queries: int = 256
    page_rows: int = 1024
    page_bytes: int = 32 << 20
    seed: int = 0


class _Vectors(NamedTuple):
    """A batch of vectors as a matrix. Rows are scaled by powers of two to avoid overflow without changing cosines."""

    row: np.ndarray
    vec_id: np.ndarray
    matrix: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimensions: int) -> "_Vectors":
        values, offsets = list_view(batch["embedding"])
        matrix = np.zeros((len(batch), dimensions))
        matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return cls(
            batch["row"].to_numpy(),
            batch["vec_id"].to_numpy(),
            matrix,
            np.sqrt((matrix * matrix).sum(axis=1)),
        )

    def units(self) -> np.ndarray:
        return self.matrix / self.norm[:, None]


def _compute_cosine_similarities(
    queries: _Vectors, candidates: _Vectors, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity, with a summation order that does not depend on batching."""
    dot_products = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        pairs = slice(start, start + _PAIR_BATCH_SIZE)
        dot_products[pairs] = (
            queries.matrix[query_idx[pairs]] * candidates.matrix[row_idx[pairs]]
        ).sum(axis=1)
    return dot_products / (queries.norm[query_idx] * candidates.norm[row_idx])


def _find_top_k_matches(
    queries: _Vectors,
    candidates: _Vectors,
    count: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Return each query's `count` nearest candidates in its range `[start, end)`, excluding the query itself."""
    unit_queries = queries.units()
    thresholds = np.full(len(queries.row), -1.0)
    query_idx = np.empty(0, np.int64)
    row_idx = np.empty(0, np.int64)
    scores = np.empty(0)
    for block_start in range(starts.min(), ends.max(), _ROW_BATCH_SIZE):
        block = np.arange(block_start, min(block_start + _ROW_BATCH_SIZE, ends.max()))
        approx_scores = (
            unit_queries @ (candidates.matrix[block] / candidates.norm[block, None]).T
        )
        approx_scores[
            (block < starts[:, None])
            | (block >= ends[:, None])
            | (candidates.row[block] == queries.row[:, None])
        ] = -np.inf
        # A query's threshold is a score that `count` rows have already reached, so later blocks rarely need sorting.
        if (
            needs_pruning := (approx_scores >= thresholds[:, None]).sum(axis=1) > count
        ).any():
            thresholds[needs_pruning] = np.partition(
                approx_scores[needs_pruning], -count, axis=1
            )[:, -count]
        new_query_idx, block_idx = np.nonzero(
            approx_scores >= thresholds[:, None] - _ROUNDING_TOLERANCE
        )

        query_idx = np.append(query_idx, new_query_idx)
        row_idx = np.append(row_idx, block[block_idx])
        scores = np.append(
            scores,
            _compute_cosine_similarities(
                queries, candidates, new_query_idx, block[block_idx]
            ),
        )
        order = np.lexsort(
            (candidates.row[row_idx], candidates.vec_id[row_idx], -scores, query_idx)
        )
        rank = (
            np.arange(len(order))
            - np.searchsorted(query_idx[order], query_idx[order])
            + 1
        )
        top_k = order[rank <= count]
        kth = order[rank == count]
        thresholds[query_idx[kth]] = scores[kth]
        query_idx = query_idx[top_k]
        row_idx = row_idx[top_k]
        scores = scores[top_k]
    columns = [
        queries.row[query_idx],
        queries.vec_id[query_idx],
        candidates.row[row_idx],
        candidates.vec_id[row_idx],
        scores,
    ]
    return pa.record_batch(columns, ["query", "query_id", "row", "vec_id", "score"])


def _merged(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        matches.distinct(), ["query"], "score DESC, vec_id, row", count, "rank"
    )


def _filter_valid_vectors(vectors: DataFrame, query_condition: str) -> DataFrame:
    valid_embedding_sql = "forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)"
    return vectors.filter(f"vec_id IS NOT NULL AND {valid_embedding_sql}").selectExpr(
        "monotonically_increasing_id() AS row",
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"({query_condition}) IS TRUE AS is_query",
        "xxhash64(vec_id) AS draw",
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, dimensions: int) -> _Vectors:
    """Deterministically sample up to `sample_size` rows. Prefiltering stops every task from sending that many."""
    num_rows, min_hash = vectors.agg(F.count("*"), F.min("draw")).first()
    modulus = max(num_rows // (2 * sample_size + 64), 1)
    sample = (
        vectors.filter(pmod("draw", modulus) == min_hash % modulus)
        .orderBy("draw")
        .limit(sample_size)
    )
    return _Vectors.of(pa.concat_batches(sample.toArrow().to_batches()), dimensions)


def _compute_curve_positions(
    vectors: DataFrame,
    curves: Curves,
    dimensions: int,
    table: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `position` of each `row` on each `curve`. Positions are numbered consecutively across curves."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(
                _Vectors.of(batch, dimensions).units(), batch["draw"].to_numpy()
            )
            key_lists = list_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )
            yield pa.record_batch([batch["row"], key_lists], ["row", "keys"])

    curve_keys = vectors.mapInArrow(
        compute_keys, "row long, keys array<long>"
    ).selectExpr("row", "posexplode(keys) AS (curve, key)")
    sorted_keys = curve_keys.repartitionByRange(
        "curve", "key", "row"
    ).sortWithinPartitions("curve", "key", "row")
    index_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS place",
    )
    indexed = table(sorted_keys.selectExpr("row", "curve", *index_exprs))
    partition_stats = (
        indexed.groupBy("part")
        .agg(F.count("*"), F.min("place"))
        .orderBy("part")
        .collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = [
        {"part": part, "shift": start - min_id}
        for (part, _, min_id), start in zip(partition_stats, starts)
    ]
    with_offsets = indexed.join(
        broadcast(vectors.sparkSession.createDataFrame(pa.Table.from_pylist(offsets))),
        "part",
    )
    return with_offsets.selectExpr("row", "curve", "place + shift AS position")


def _calibrate_window(
    vectors: DataFrame,
    positions: DataFrame,
    queries: _Vectors,
    count: int,
    target_recall: float,
) -> int:
    """Return the smallest window that reaches `target_recall` on the sampled `queries`."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        starts = np.zeros(len(queries.row), np.int64)
        for batch in batches:
            yield _find_top_k_matches(
                queries,
                _Vectors.of(batch, queries.matrix.shape[1]),
                count,
                starts,
                starts + len(batch),
            )

    ground_truth = top_per_group(
        vectors.mapInArrow(search_brute_force, _MATCH_SCHEMA),
        ["query"],
        "score DESC, vec_id, row",
        count,
        "rank",
    )
    endpoints = ground_truth.selectExpr(
        "query", "rank", "explode(array(query, row)) AS row"
    )
    pairs = positions.join(broadcast(endpoints), "row").groupBy(
        "query", "rank", "curve"
    )
    pairs = (
        pairs.agg(expr("max(position) - min(position) AS distance"))
        .groupBy("query", "rank")
        .min("distance")
    )
    distances = sorted(distance for _, _, distance in pairs.collect())
    return distances[math.ceil(target_recall * len(distances)) - 1] if distances else 0


def _search_pages(
    count: int, window: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches in each page, processing queries in small batches to bound memory.

    Each page must contain its candidate rows followed by its queries, both sorted by position.
    """
    for page in iter_sorted_groups(batches, ["page"]):
        groups = iter_sorted_groups(page, ["visiting"])
        candidate_batch = pa.concat_batches(list(next(groups)))
        candidates = _Vectors.of(candidate_batch, dimensions)
        positions = candidate_batch["position"].to_numpy()
        for query_batch in next(groups, ()):
            for offset in range(0, len(query_batch), _QUERY_BATCH_SIZE):
                queries = query_batch.slice(offset, _QUERY_BATCH_SIZE)
                query_positions = queries["position"].to_numpy()
                starts, ends = np.searchsorted(
                    positions, [query_positions - window, query_positions + window + 1]
                )
                yield _find_top_k_matches(
                    _Vectors.of(queries, dimensions), candidates, count, starts, ends
                )


def _join_positions(
    vectors: DataFrame, positions: DataFrame, num_rows: int
) -> DataFrame:
    """Add `places`, a row's position within each curve. Aggregating before the join shuffles each vector only once."""
    positions_expr = expr(
        f"transform(sort_array(collect_list(position)), position -> position % {num_rows}) AS places"
    )
    return vectors.drop("draw").join(
        positions.groupBy("row").agg(positions_expr), "row"
    )


def _assign_pages(
    vectors: DataFrame,
    curve_ids: Sequence[int],
    num_rows: int,
    window: int,
    page_rows: int,
) -> DataFrame:
    """Assign each vector to one page per curve, and copy each query as `visiting` to the pages its window overlaps."""

    def page_sql(position_sql: str) -> str:
        return f"curve * {num_rows // page_rows + 1}L + least(greatest({position_sql}, 0), {num_rows - 1}) DIV {page_rows}"

    entries = vectors.withColumn("curve", explode(lit(list(curve_ids)))).selectExpr(
        "*", "places[curve] AS position"
    )
    query_pages_sql = f"IF(is_query, sequence({page_sql(f'position - {window}')}, {page_sql(f'position + {window}')}), array())"
    with_pages = entries.selectExpr(
        "*",
        f"posexplode(array({page_sql('position')}) || {query_pages_sql}) AS (copy, page)",
    )
    return with_pages.selectExpr(
        "page", "int(copy > 0) AS visiting", "position", "row", "vec_id", "embedding"
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    query_condition: str,
    count: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each row that matches the SQL `query_condition`.

    `vectors` must have `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the
    double-precision cosine similarity of the original vectors. Ties are broken by the smaller id. Rows with a null id
    are ignored, as are vectors that are null, zero or have a null or non-finite component. Shorter vectors are
    zero-padded. A row never matches itself, but duplicate rows are kept separate and so match each other.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    with transient_shuffles(spark), working_tables(spark) as table:
        valid_df = table(_filter_valid_vectors(vectors, query_condition))
        num_rows, num_queries, dimensions = valid_df.agg(
            F.count("*"), count_if("is_query"), F.max(F.size("embedding"))
        ).first()
        if not num_queries:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            )
        curves = Curves.fit(
            _sample_vectors(valid_df, settings.sample_rows, dimensions).units(),
            settings.curves,
            settings.seed,
        )
        positions = _compute_curve_positions(valid_df, curves, dimensions, table)

        window = settings.window
        if window is None:
            query_sample = _sample_vectors(
                valid_df.filter("is_query"), settings.sample_queries, dimensions
            )
            window = _calibrate_window(
                valid_df, positions, query_sample, count, settings.target_recall
            )
            logger.info(
                "A window of %d in %d rows reaches a recall of %s",
                window,
                num_rows,
                settings.target_recall,
            )
        window = max(window, count)
        page_rows = max(
            settings.page_rows, min(2 * window, settings.page_bytes // (8 * dimensions))
        )

        with_positions = table(_join_positions(valid_df, positions, num_rows))
        pass_results = []
        for curve_ids in batched(range(settings.curves), settings.curves_per_pass):
            pages = _assign_pages(
                with_positions, curve_ids, num_rows, window, page_rows
            )
            pages = pages.repartition("page").sortWithinPartitions(
                "page", "visiting", "position"
            )
            matches = pages.mapInArrow(
                partial(_search_pages, count, window, dimensions), _MATCH_SCHEMA
            )
            pass_results.append(table(_merged(matches, count).drop("rank")))
        return written(
            _merged(union_all(pass_results), count).select(
                "query_id", "rank", "vec_id", "score"
            )
        )
