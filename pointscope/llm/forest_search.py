"""Distributed LSH forest search, from full-label matches down to shorter prefixes.

Texts are compared in *tiles*. A tile pairs a bounded *block* of texts with itself or another block.

1. *Full labels.* Texts that share a label are bucketed by a common leader, and each bucket is
   searched in small blocks. This is linear work and resolves nearly all pairs in a typical corpus.
2. *Shorter prefixes.* Each subtree is truncated to the depth its texts need to reach the target
   recall, and pruned if all its pairs are resolved. Oversized subtrees use rare shingles instead of
   prefixes. Blocks are then paired only where texts of compatible sizes share one of these nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pointscope.kernels.batches import to_list_array, rebatch, split_groups
from pointscope.kernels.graphs import connected_components
from pointscope.llm.lsh_forest import ForestConfig, find_links
from pointscope.llm.memory import map_batches
from pointscope.llm.prefix_filter import FLOAT_SAFETY_FACTOR, with_rare_shingles
from pointscope.plans.frames import (
    aggregate,
    prefix_other_columns,
    with_sql_columns,
    union_all,
)
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import broadcast_if_small
from pointscope.plans.skew import salted_join

# Approximate maximum number of texts and words per block, which bounds a tile's memory usage.
BLOCK_TEXTS, BLOCK_WORDS = 1024, 1 << 19

# First-pass block size. The second pass also uses it for families of up to SMALL_BLOCKS blocks.
SMALL_BLOCK_TEXTS, SMALL_BLOCKS = 128, 16

# Subtrees with more texts than this are oversized and use rare shingles instead of prefixes.
CROWD = 64

# Output schema of a tile, one row per text: the smallest key in its connected component within the
# tile, the total copy count of its neighbors, the prefix length at which it reached the target
# recall, and optionally its links to larger keys.
FINDINGS = (
    "key BIGINT, block BIGINT, root BIGINT, n_near BIGINT, depth INT, "
    "links ARRAY<STRUCT<other: BIGINT, similarity: DOUBLE>>"
)


def _search_tile(
    tile: pa.Table, forest: ForestConfig, list_links: bool
) -> pa.RecordBatch:
    tile = tile.sort_by("key").combine_chunks().to_batches()[0]
    names = "key", "block", "low", "high", "group", "n_copies"
    key, block, low, high, group, n_copies = (tile[name].to_numpy() for name in names)
    labels = pc.list_flatten(tile["labels"]).to_numpy().reshape(len(tile), -1)
    a, b, similarity, depth = find_links(
        tile["text"], labels, group, block == low, block == high, forest
    )
    root, (vertices, component_ids) = key.copy(), connected_components(a, b)
    root[vertices] = key[component_ids]
    n_near = np.bincount(np.append(a, b), n_copies[np.append(b, a)], len(tile)).astype(
        np.int64
    )

    a, b = np.minimum(a, b), np.maximum(a, b)
    link_order = np.argsort(a) if list_links else slice(0)
    links = pa.record_batch(
        {"other": key[b[link_order]], "similarity": similarity[link_order]}
    )
    links = to_list_array(a[link_order], links.to_struct_array(), len(tile))
    columns = {
        "key": key,
        "block": block,
        "root": root,
        "n_near": n_near,
        "depth": depth,
    }
    return pa.record_batch(columns | {"links": links})


def _assign_blocks(rows: DataFrame, n_blocks: str) -> DataFrame:
    """Hash-partition each ``family`` into ``n_blocks`` blocks, or more if its texts are long."""
    count_sql = f"ceil(greatest({n_blocks}, sum(n_words) / {BLOCK_WORDS}))"
    joined = salted_join(
        rows, aggregate(rows, ["family"], n_blocks=count_sql), ["family"]
    )
    return with_sql_columns(
        joined, block="xxhash64(family, pmod(xxhash64(key, family), n_blocks))"
    )


def _find_candidate_texts(entries: DataFrame) -> DataFrame:
    """Return texts that may have an unresolved link, with their candidate ``nodes`` and ``family``.

    Each entry assigns a text of a given ``size`` to a ``node``. Its ``reach`` is the maximum size
    of a text it can match there.
    """
    node_stats = aggregate(
        entries,
        ["node"],
        is_open="min(group) < max(group)",
        smallest="min(size)",
        farthest="max(reach)",
        leader="min(xxhash64(key))",
        major="max_by(group, struct(group_size, group))",
    )
    candidates = salted_join(entries, node_stats.filter("is_open"), ["node"])
    return aggregate(
        candidates.filter("size <= farthest AND smallest <= reach"),
        ["key", "group", "size", "n_words"],
        # Give large groups dedicated blocks, which do not need to be compared with each other.
        family=f"min(if(group_size > {SMALL_BLOCK_TEXTS}, group, leader))",
        nodes="collect_list(struct(node, reach, group != major AS is_minor))",
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Return one ``low, high, block, key`` row per text and tile in which it may have a match."""
    n_blocks = f"count(*) / {BLOCK_TEXTS}, least(count(*) / {SMALL_BLOCK_TEXTS}, {SMALL_BLOCKS})"
    assigned = _assign_blocks(members, n_blocks).selectExpr(
        "* EXCEPT (nodes)", "inline(nodes)"
    )
    blocks = aggregate(
        assigned,
        ["node", "block"],
        keys="sort_array(collect_list(key))",
        size="min(size)",
        reach="max(reach)",
        sole_group="if(min(group) = max(group), min(group), NULL)",
        is_minor="any(is_minor)",
    )
    blocks = materialize(blocks)
    # Every unresolved pair has a text outside the node's largest group, so only join against those.
    pairs = salted_join(
        blocks, prefix_other_columns(blocks.filter("is_minor"), ["node"]), ["node"]
    ).filter(
        "(NOT is_minor OR block <= other_block) AND (sole_group = other_sole_group) IS NOT TRUE "
        "AND size <= other_reach AND other_size <= reach"
    )
    tile_sides = pairs.selectExpr(
        "least(block, other_block) AS low",
        "greatest(block, other_block) AS high",
        "stack(2, block, keys, other_block, other_keys) AS (block, keys)",
    )
    distinct_keys_sql = "array_distinct(flatten(collect_set(keys)))"
    tile_keys = aggregate(tile_sides, ["low", "high", "block"], keys=distinct_keys_sql)
    return tile_keys.selectExpr("low", "high", "block", "explode(keys) AS key")


class ForestSearch:
    """Two-pass search over the ``texts`` that share a subtree with at least one other text.

    ``texts`` is a materialized table of ``key, n_words, size, labels, n_copies``, where ``size`` is
    the number of distinct shingles. ``bodies`` maps each ``key`` to its ``text`` and is read once.
    """

    def __init__(
        self,
        texts: DataFrame,
        bodies: DataFrame,
        forest: ForestConfig,
        list_links: bool = False,
    ):
        self.forest, self.list_links = forest, list_links
        entries = self._in_subtrees(texts.selectExpr("key", "explode(labels) AS label"))
        shared = aggregate(entries, ["subtree"], n="count(*)").filter("n > 1").drop("n")
        entries = materialize(
            salted_join(entries, shared, ["subtree"], "semi").drop("subtree")
        )
        leader_exprs = {
            f"leader_{seed}": f"min(xxhash64(key, {seed}))" for seed in (0, 1)
        }
        leaves = aggregate(entries, ["label"], n="count(*)", **leader_exprs).filter(
            "n > 1"
        )
        members = aggregate(
            salted_join(entries, leaves, ["label"], "left"),
            ["key"],
            shared="collect_list(label)",
            **{name: f"min({name})" for name in leader_exprs},
        )
        self.members = materialize(members.join(texts, "key"))
        member_keys = broadcast_if_small(self.members.select("key"))
        self.bodies = materialize(
            bodies.select("key", "text").join(member_keys, "key", "semi")
        )

    def _prefix(self, depth: int | str) -> str:
        return f"shiftright(label, {self.forest.digit_bits()} * ({self.forest.depth} - {depth}))"

    def _in_subtrees(self, entries: DataFrame) -> DataFrame:
        return with_sql_columns(
            entries, subtree=self._prefix(self.forest.shortest_prefix())
        )

    def _search(self, assignments: DataFrame, bodies: DataFrame) -> DataFrame:
        forest, list_links = self.forest, self.list_links

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = split_groups(batches, ["low", "high"])
            for table in rebatch(
                (_search_tile(tile, forest, list_links) for tile in tiles), 2_000
            ):
                yield from table.to_batches()

        texts = bodies.join(
            self.members.select("key", "labels", "n_copies").hint("merge"), "key"
        )
        # Force a sort-merge join: Spark's estimates ignore the row fan-out, so it might broadcast.
        tiles = texts.join(assignments.hint("merge"), "key")
        grouped = tiles.repartition("low", "high").sortWithinPartitions("low", "high")
        return materialize(map_batches(grouped, search_partition, FINDINGS))

    def whole_labels(self, connect: bool = False) -> DataFrame:
        """Run the first pass, with each text in at most one block, and return ``FINDINGS`` rows.

        With ``connect``, families that span several blocks are also searched under a second,
        independent partitioning. Near-duplicates then end up in one connected component, even
        though only a few pairs are compared.
        """
        families_sql = "posexplode(array(leader_0, leader_1)) AS (turn, family)"
        rows = self.members.selectExpr("key", "n_words", families_sql)
        rows = rows.filter(f"family IS NOT NULL AND (turn = 0 OR {connect})")
        assigned = _assign_blocks(rows, f"count(*) / {SMALL_BLOCK_TEXTS}")
        assignments = assigned.filter("turn = 0 OR n_blocks > 1").selectExpr(
            "key", "key AS group", "block", "block AS low", "block AS high"
        )
        return self._search(assignments, self.bodies)

    def shorter_prefixes(self, resolved: DataFrame) -> DataFrame:
        """Run the second pass, with each pair in at most one tile, and return ``FINDINGS`` rows.

        ``resolved`` has at most one ``key, group, group_size, depth`` row per text. Pairs within a
        group are skipped, and ``depth`` is the shortest prefix length that the text requires.
        """
        states = with_sql_columns(
            self.members.join(resolved, "key", "left"),
            group="coalesce(group, key)",
            group_size="coalesce(group_size, 1)",
            depth=f"coalesce(depth, {self.forest.shortest_prefix()})",
        )
        text_cols = ["key", "group", "group_size", "size", "n_words"]
        states = materialize(states.select(*text_cols, "depth", "shared"))
        entries = self._in_subtrees(
            with_sql_columns(states, label="explode(shared)").drop("shared")
        )
        subtrees = aggregate(
            entries,
            ["subtree"],
            is_open="min(group) < max(group)",
            is_crowded=f"count(*) > {CROWD}",
            needed="min(depth)",
        )
        entries = materialize(
            salted_join(entries, subtrees.filter("is_open"), ["subtree"])
        )
        if entries.isEmpty():
            return entries.sparkSession.createDataFrame([], FINDINGS).limit(0)

        reach_sql = (
            f"bigint({FLOAT_SAFETY_FACTOR}D * size / {self.forest.threshold}D) AS reach"
        )
        node_sql = f"xxhash64({self._prefix('needed')}) AS node"
        parts = [
            entries.filter("NOT is_crowded").selectExpr(*text_cols, node_sql, reach_sql)
        ]
        oversized = materialize(
            entries.filter("is_crowded").select(text_cols).distinct()
        )
        if not oversized.isEmpty():
            texts = self.bodies.join(broadcast_if_small(oversized), "key")
            rare_shingles = materialize(
                with_rare_shingles(texts, self.forest).drop("text")
            )
            nodes_sql = "inline(arrays_zip(rare, reaches)) AS (node, reach)"
            parts.append(rare_shingles.selectExpr(*text_cols, nodes_sql))
        members = materialize(_find_candidate_texts(union_all(parts)))
        bodies = self.bodies.join(
            broadcast_if_small(members.select("key", "group")), "key"
        )
        return self._search(_replicate_to_tiles(members), bodies)
