"""Resample sources to target weights in whole document copies, using only DataFrame functions.

A source's target implies a fractional number of copies for each of its documents. The fractions
are rounded with the size-weighted pivotal method (Deville and Tillé, 1998): mass is randomly
transferred between two documents, preserving their sum and each one's expectation, until one is
rounded to a whole copy or to zero. The other is carried into the next pairing. Small groups are
processed independently and their residuals are combined by tree reduction, so a source of any size
is rounded in parallel and leaves a single residual.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count, validate_radius
from pointscope.llm.documents import wrap_with_keys
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.ranking import add_global_row_number
from pointscope.plans.sizing import broadcast_if_small

# Average number of documents per leaf of the reduction tree, and maximum children per node.
FAN_IN = 256

# If rounding the final residual makes a source miss its target by more than this fraction, fix that
# document's outcome and round the others again to the remaining target, up to MAX_RETRIES times.
TOLERANCE, MAX_RETRIES = 0.02, 3

# Broadcast threshold for the sources table, estimated as 64 bytes plus the name length per source.
MAX_BROADCAST_BYTES = 32 << 20


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over sources in code point order, null last."""
    sources = docs.select("source").distinct()
    numbered = add_global_row_number(sources, [F.asc_nulls_last("source")], "place")
    weights = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source", weights[(F.col("place") - 1) % len(pattern)].alias("weight")
    )


def _join_on_source(
    rows: DataFrame, sources: DataFrame, how: str = "inner"
) -> DataFrame:
    sources = sources.withColumnRenamed("source", "_source")
    return rows.join(sources, F.expr("source <=> _source"), how).drop("_source")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, allocated by water-filling.

    The words per unit of weight increase until the sources, each up to its cap, cover the budget.
    """
    cap = (max_copies * F.col("source_size")).cast("double")
    level, prev_n_uncapped = 0.0, None
    while True:
        is_capped = level * F.col("weight") >= cap
        totals = sources.agg(
            (share * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0))),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(~is_capped),
        )
        remaining_words, uncapped_weight, n_uncapped = totals.first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        level = max(level, remaining_words / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _residual_sql(doc: str, mass: str, rounded_up: str) -> str:
    """Build the SQL struct for a still-fractional document and the keys rounded up so far."""
    return f"struct({doc}.key AS key, {doc}.size AS size, {mass} AS mass, {rounded_up} AS won)"


def _pivotal_step_sql(rand_sql: str) -> str:
    """Build SQL for the residual of pairing ``held`` with ``other``, given a uniform random draw."""
    total = "(held.mass + other.mass)"

    def transfer_sql(dst: str, src: str) -> str:
        overflow = _residual_sql(
            src, f"{total} - {dst}.size", f"array_append(held.won, {dst}.key)"
        )
        return f"if({total} >= {dst}.size, {overflow}, {_residual_sql(dst, total, 'held.won')})"

    gain, loss = (
        f"(least({doc}.size, {total}) - {doc}.mass)" for doc in ("held", "other")
    )
    held_gains = f"{rand_sql} * ({gain} + {loss}) < {loss}"
    return f"if({held_gains}, {transfer_sql('held', 'other')}, {transfer_sql('other', 'held')})"


def _reduce_tree_level(docs: DataFrame, seed: int, level: int) -> DataFrame:
    """Reduce each tree node to one row with its residual document and the keys rounded up."""
    # Sort by descending size, so large documents are rounded first and the residual is a small one.
    members_sql = "sort_array(collect_list(struct(size, key, mass)), false)"
    group_cols = ["source", "target", "node"]
    nodes = aggregate(docs, group_cols, members=members_sql)
    initial_sql = _residual_sql(
        "members[0]", "members[0].mass", "cast(array() AS ARRAY<BIGINT>)"
    )
    rand_sql = (
        f"(shiftrightunsigned(xxhash64({seed}, {level}, other.key), 11) / pow(2, 53))"
    )
    tail_sql = "slice(members, 2, size(members))"
    fold_sql = f"aggregate({tail_sql}, {initial_sql}, (held, other) -> {_pivotal_step_sql(rand_sql)})"
    return materialize(nodes.selectExpr(*group_cols, f"inline(array({fold_sql}))"))


def _select_rounded_up_keys(
    docs: DataFrame, n_leaves: int, seed: int, retries: int
) -> DataFrame:
    """Return the keys that get an extra copy, sampling ``wanted`` of a source's ``open`` words."""
    fractional = with_sql_columns(
        docs, mass="size * least(greatest(wanted / open, 0), 1)"
    )
    levels = [_reduce_tree_level(fractional, seed, 0)]
    while FAN_IN ** (len(levels) - 1) < n_leaves:
        residuals = with_sql_columns(levels[-1], node=f"node DIV {FAN_IN}")
        levels.append(_reduce_tree_level(residuals, seed, len(levels)))
    rounded_up = union_all(
        level.selectExpr("source", "explode(won) AS key") for level in levels
    )
    final_residuals = with_sql_columns(levels[-1], gets="if(2 * mass >= size, size, 0)")

    off_target = final_residuals.filter(f"abs(gets - mass) > {TOLERANCE} * target")
    if retries and not off_target.isEmpty():
        off_target = off_target.selectExpr(
            "source", "struct(key, size, gets) AS settled"
        )
        others = _join_on_source(docs, off_target).filter("key != settled.key")
        others = with_sql_columns(
            others, wanted="wanted - settled.gets", open="open - settled.size"
        )
        retried = _select_rounded_up_keys(
            materialize(others.drop("settled")), n_leaves, seed, retries - 1
        )
        rounded_up = union_all(
            [_join_on_source(rounded_up, off_target, "anti"), retried]
        )
    return (
        final_residuals.filter("gets > 0").select("key").union(rounded_up.select("key"))
    )


def _build_mix_plan(
    keyed: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    validate_radius("share", share, 0)
    validate_count("max_copies", max_copies, 1)
    size = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    with scratch_scope(keyed.sparkSession) as keep:
        sizes = materialize(
            keyed.select("key", "doc_id", "row.source", size.alias("size"))
        )
        sources = aggregate(
            sizes, ["source"], source_size="sum(size)", n_docs="count(*)"
        )
        weights = weights.filter("weight > 0 AND weight < double('inf')")
        weights = aggregate(weights, ["source"], weight="double(max(weight))")
        sources = materialize(
            _join_on_source(sources, weights, "left").fillna(0, ["weight"])
        )
        max_docs, n_bytes = aggregate(
            sources,
            [],
            docs="max(n_docs)",
            n="sum(64 + coalesce(octet_length(source), 0))",
        ).first()
        targets = _with_targets(sources, share, max_copies)
        # Without a broadcast, both sides come directly from storage, so Spark splits skewed sources.
        can_broadcast = (n_bytes or 0) <= MAX_BROADCAST_BYTES
        doc_rates = _join_on_source(
            sizes, F.broadcast(targets) if can_broadcast else targets
        )
        doc_rates = with_sql_columns(
            doc_rates, rate="if(size > 0, target / source_size, 0)"
        )
        fractional = with_sql_columns(
            doc_rates.filter("rate > floor(rate)"),
            open="source_size",
            wanted="source_size * (rate - floor(rate))",
            node=f"pmod(xxhash64(key, {seed}), ceil(n_docs / {FAN_IN}))",
        )
        rounded_up = _select_rounded_up_keys(
            fractional, math.ceil((max_docs or 0) / FAN_IN), seed, MAX_RETRIES
        )
        plan = doc_rates.join(with_sql_columns(rounded_up, extra="1"), "key", "left")
        plan = with_sql_columns(plan, copies="int(floor(rate)) + coalesce(extra, 0)")
        columns = "doc_id", "size", "source_size", "target", "size * copies AS taken"
        return keep(plan.selectExpr("key", *columns, "copies", "source"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source`` for every document.

    A document's size is its word count, split on ASCII whitespace. A budget of ``share`` times the
    corpus size is allocated to the sources in proportion to ``weights`` (``source, weight``). Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed.

    A document's copy count is ``target / source_size`` with unbiased random rounding. One residual
    document per source is rounded to the nearest integer instead, so a source misses its target by
    at most half a document. If the relative error exceeds ``TOLERANCE``, the source's other
    documents are rounded again to compensate as far as possible.

    Null is treated as a regular source. A source without a positive, finite weight gets no copies,
    and one with multiple weights uses the largest. Null and empty texts have size 0 and get no
    copies. Duplicate rows are treated as separate documents.
    """
    return _build_mix_plan(wrap_with_keys(docs), weights, share, max_copies, seed).drop(
        "key"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count. Copies keep the original id."""
    keyed = wrap_with_keys(docs)
    plan = _build_mix_plan(keyed, weights, share, max_copies, seed).filter("copies > 0")
    rows = keyed.join(broadcast_if_small(plan.select("key", "copies")), "key")
    return rows.select(F.inline(F.array_repeat("row", F.col("copies"))))
