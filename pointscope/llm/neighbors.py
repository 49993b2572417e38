"""Approximate nearest neighbor search by Euclidean distance over ``vec_id, embedding`` tables.

The buckets of each hash table (see ``multiprobe``) are partitioned into *cells* of bounded size,
and skewed cells are split by salting. A query is shuffled only to the cells containing buckets that
it probes. Each cell skips candidates already found in an earlier table, so no distance is computed
twice. The remaining candidates are ranked by exact distance, and the top results of all tables are
merged. Candidate pairs are never shuffled.

Vectors are ignored if their id is null, or if they are null, all zeros, or contain a null or
non-finite component. Distance is undefined across dimensions, so each dimension is indexed and
searched separately. Rows that share an id count as one neighbor or query, using their minimum
distance. A query is never its own neighbor, and ties are broken by the lower id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.kernels.batches import split_groups
from pointscope.kernels.geometry import iter_blocks
from pointscope.llm.documents import draw
from pointscope.llm.multiprobe import MultiProbeLSH, recall_with_margin, tune_lsh
from pointscope.llm.reranking import CANDIDATES_SCHEMA, IndexCell, lists_to_matrix
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salt_hot_keys, top_n_per_group

# Target cell size, in total vector components.
CELL_VALUES = 1 << 21

# Number of queries per batch when computing probes.
STEP_QUERIES = 128

# Each dimension is tuned and stored separately, so tables with more distinct dimensions than this
# are rejected.
MAX_LENGTHS = 32


class VectorTableShape(NamedTuple):
    """Dimension and row count of a table whose vectors all have the same dimension."""

    dimension: int
    n_vectors: int

    def n_cells(self, spark: SparkSession) -> int:
        """Return a cell count that bounds cell size and uses every core. Results are unaffected."""
        min_cells = math.ceil(self.n_vectors * self.dimension / CELL_VALUES)
        return max(min_cells, spark.sparkContext.defaultParallelism)


class VectorIndex(NamedTuple):
    """Vectors of a single dimension, stored with their ``buckets`` in each tuned LSH table."""

    vectors: DataFrame
    shape: VectorTableShape
    hashing: MultiProbeLSH


def _filter_usable_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    )
    return vectors.where(F.size("embedding") == dimension) if dimension else vectors


def _collect_shapes(vectors: DataFrame) -> list[VectorTableShape]:
    dimension_counts = (
        _filter_usable_vectors(vectors)
        .groupBy(F.size("embedding"))
        .count()
        .head(MAX_LENGTHS + 1)
    )
    if len(dimension_counts) > MAX_LENGTHS:
        raise ValueError(f"the vectors have more than {MAX_LENGTHS} different lengths")
    return sorted(VectorTableShape(*row) for row in dimension_counts)


def _measure(
    entries: DataFrame,
    cell_queries: DataFrame,
    keys: Sequence[str],
    lsh: MultiProbeLSH,
    k: int,
) -> DataFrame:
    """Search every cell and return the candidates as ``CANDIDATES_SCHEMA`` rows.

    A task holds one cell's vectors in memory at a time and streams that cell's queries.
    """
    dimension = len(lsh.directions)

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key, cell = None, None
        for group in split_groups(batches, [*keys, "turn"]):
            cell_key = [group[key][0] for key in keys]
            if group["turn"][0].as_py() < 0:
                loaded_key = cell_key
                cell = IndexCell(group, dimension)
            elif cell_key == loaded_key:
                query_ids = group["vec_id"].to_numpy()
                queries = lists_to_matrix(group["embedding"], dimension)
                for block in iter_blocks(len(query_ids), STEP_QUERIES):
                    probes = lsh.buckets(queries[block], len(lsh.probes))
                    yield from cell.nearest(
                        query_ids[block], queries[block], probes[:, : cell.n_tables], k
                    )

    combined = union_all(
        [
            with_sql_columns(entries, turn="-1"),
            with_sql_columns(cell_queries, turn="spark_partition_id()"),
        ]
    )
    combined = combined.repartition(*keys).sortWithinPartitions(*keys, "turn")
    return combined.mapInArrow(search_cells, CANDIDATES_SCHEMA)


def _merge_top_k(spark: SparkSession, found: Sequence[DataFrame], k: int) -> DataFrame:
    found = union_all(found) if found else spark.createDataFrame([], CANDIDATES_SCHEMA)
    deduplicated = aggregate(found, ["query_id", "vec_id"], score="min(score)")
    ranked = top_n_per_group(deduplicated, ["query_id"], "score, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _brute_force_scan(
    vectors: DataFrame, shape: VectorTableShape, queries: DataFrame, k: int
) -> DataFrame:
    """Compare the queries with every vector in blocks, returning ``CANDIDATES_SCHEMA`` rows."""
    n_cells = shape.n_cells(vectors.sparkSession)
    origin = np.zeros((1, shape.dimension))
    single_bucket_lsh = MultiProbeLSH(
        origin.reshape(-1, 1, 1), np.zeros((1, 1)), np.zeros(1, np.uint64)
    )
    entries = with_sql_columns(
        _filter_usable_vectors(vectors, shape.dimension),
        cell=f"pmod(xxhash64(vec_id, spark_partition_id()), {n_cells})",
        buckets=f"array({single_bucket_lsh.buckets(origin).item()}L)",
    )
    cell_queries = with_sql_columns(
        _filter_usable_vectors(queries, shape.dimension),
        cell=f"explode(sequence(0L, {n_cells - 1}))",
    )
    return _measure(entries, cell_queries, ["cell"], single_bucket_lsh, k)


def find_exact_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` by blocked brute force, as ground truth for recall."""
    validate_count("k", k, 1)
    candidates = [
        _brute_force_scan(vectors, shape, queries, k)
        for shape in _collect_shapes(vectors)
    ]
    return _merge_top_k(vectors.sparkSession, candidates, k)


def _sample_ground_truth_pairs(
    vectors: DataFrame, shape: VectorTableShape, n_queries: int, k: int, seed: int
) -> list:
    """Return two row-aligned matrices pairing each sampled vector with its ``k`` true neighbors."""
    sample = draw(vectors, n_queries, F.lit(seed), "vec_id", "embedding")
    ground_truth = _merge_top_k(
        vectors.sparkSession, [_brute_force_scan(vectors, shape, sample, k)], k
    )
    ground_truth = ground_truth.toPandas().sort_values(["query_id", "rank"])
    id_list = ", ".join(
        map(str, np.union1d(ground_truth.query_id, ground_truth.vec_id))
    )
    id_filter = f"vec_id IN ({id_list or 'NULL'})"
    lookup = aggregate(
        vectors.where(id_filter), ["vec_id"], embedding="min(embedding)"
    ).toArrow()
    ids, embeddings = lookup.sort_by("vec_id").columns
    matrix = lists_to_matrix(embeddings, shape.dimension)
    return [
        matrix[np.searchsorted(ids, ground_truth[id_col])]
        for id_col in ("query_id", "vec_id")
    ]


def _with_buckets(vectors: DataFrame, lsh: MultiProbeLSH) -> DataFrame:
    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        bucket_ids = lsh.buckets(lists_to_matrix(embeddings, len(lsh.directions)))
        return pa.ListArray.from_arrays(
            np.arange(len(bucket_ids) + 1) * bucket_ids.shape[1], bucket_ids.ravel()
        )

    return vectors.withColumn("buckets", compute_buckets("embedding"))


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.9,
    n_queries: int = 5,
    max_tables: int = 8,
    tuning_queries: int = 256,
    seed: int = 0,
) -> dict[int, VectorIndex]:
    """Index the usable vectors by dimension, tuned to achieve ``recall`` on the ``k`` nearest.

    The recall target applies to searches with at least ``n_queries`` queries. More queries need a
    smaller statistical margin and better amortize the shuffle cost of extra tables. The slot width
    and the numbers of tables, projections and probes are tuned on a sample of at most
    ``tuning_queries`` indexed vectors, whose true neighbors are found with one full scan.
    """
    count_args = {
        "n_queries": n_queries,
        "max_tables": max_tables,
        "tuning_queries": tuning_queries,
    }
    for name, value in {"k": k, **count_args}.items():
        validate_count(name, value, 1)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall!r}")
    target_recall = recall_with_margin(recall, k / (1 / n_queries + 1 / tuning_queries))
    index = {}
    for shape in _collect_shapes(vectors):
        usable_vectors = _filter_usable_vectors(vectors, shape.dimension)
        pairs = _sample_ground_truth_pairs(
            usable_vectors, shape, tuning_queries, k, seed
        )
        lsh = tune_lsh(
            *pairs, shape.n_vectors, n_queries, max_tables, target_recall, seed
        )
        hashed_vectors = materialize(_with_buckets(usable_vectors, lsh))
        index[shape.dimension] = VectorIndex(hashed_vectors, shape, lsh)
    return index


def _replicate_queries_to_cells(
    queries: DataFrame, lsh: MultiProbeLSH, n_cells: int
) -> DataFrame:
    """Emit each query once for every ``cell`` in which it probes a bucket."""
    dimension, n_tables, _ = lsh.directions.shape

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[block]
            for batch in batches
            for block in iter_blocks(len(batch), STEP_QUERIES)
        ):
            buckets = lsh.buckets(
                lists_to_matrix(chunk["embedding"], dimension), len(lsh.probes)
            )
            # Encode (query, table, cell within the table) as a single integer to deduplicate on.
            base_key = (
                np.arange(len(chunk) * n_tables).reshape(-1, n_tables, 1) * n_cells
            )
            query_idx, cell_ids = np.divmod(
                np.unique(base_key + buckets % n_cells), n_tables * n_cells
            )
            yield chunk.take(query_idx).append_column("cell", pa.array(cell_ids))

    return queries.mapInArrow(assign_cells, f"{queries.schema.toDDL()}, cell BIGINT")


def _probe_index(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return ``CANDIDATES_SCHEMA`` rows for the queries that match the index's dimension."""
    dimension = index.shape.dimension
    n_cells = index.shape.n_cells(queries.sparkSession)
    queries = _filter_usable_vectors(queries, dimension)
    entries = index.vectors.selectExpr(
        "*", "posexplode(buckets) (place, bucket)"
    ).selectExpr(
        "vec_id",
        "embedding",
        "slice(buckets, 1, place + 1) AS buckets",
        f"place * {n_cells}L + pmod(bucket, {n_cells}) AS cell",
    )
    entries, cell_queries, keys = salt_hot_keys(
        entries,
        _replicate_queries_to_cells(queries, index.hashing, n_cells),
        ["cell"],
        group_rows=math.ceil(CELL_VALUES / dimension),
        load=aggregate(entries, ["cell"], _rows="count(*)"),
    )
    candidates = materialize(_measure(entries, cell_queries, keys, index.hashing, k))
    complete_queries = aggregate(
        candidates, ["query_id"], n="count(DISTINCT vec_id)"
    ).where(f"n >= {k}")
    incomplete_queries = materialize(
        queries.join(complete_queries.toDF("vec_id", "n"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return candidates
    return candidates.union(
        _brute_force_scan(index.vectors, index.shape, incomplete_queries, k)
    )


def search(
    index: Mapping[int, VectorIndex], queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbors.

    ``score`` is the distance. A query whose probes find fewer than ``k`` candidates falls back to a
    brute-force scan of its dimension, so it gets fewer than ``k`` results only if no more exist.
    """
    validate_count("k", k, 1)
    return _merge_top_k(
        queries.sparkSession,
        [_probe_index(subindex, queries, k) for subindex in index.values()],
        k,
    )


def count_distances(
    index: Mapping[int, VectorIndex], queries: DataFrame, k: int = 10
) -> int:
    """Count the distances that ``search`` computes, to measure the savings over a full scan."""
    totals = (
        _probe_index(subindex, queries, k).agg(F.sum("n_distances"))
        for subindex in index.values()
    )
    return sum(total.first()[0] or 0 for total in totals)
