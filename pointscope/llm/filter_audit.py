"""Audit filter overlap: the rows each filter removes in every ordering, and its Shapley value.

The rows a filter removes depend on which filters ran before it, but not on their order. An ordering
is therefore a path through the subset lattice, each step is an edge, and documents are counted once
per edge rather than once per ordering. A forward pass counts the paths into each subset, and a
backward pass counts the paths out of it. Their product is the number of orderings that use an edge.
Weighting removals by it gives Shapley values (Shapley, 1953) without enumerating the orderings.

The documents are scanned once and aggregated to one count per group (``part``) and combination of
failed filters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointscope.llm.arrays import to_byte_buffer
from pointscope.llm.documents import annotate, unwrap_rows
from pointscope.llm.words import NON_SPACE, tokenize_texts
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join

# Capped because lattice edges are inlined in the query plan and ordering steps are broadcast.
MAX_FILTERS = 12
MAX_LISTED_ORDERS = 50_000

# Characters that are typical of markup and spam.
SYMBOLS = b"#$%&*|"

_SIGNALS_SCHEMA = (
    "n_words BIGINT, n_distinct_words BIGINT, n_code_points BIGINT, n_capitals BIGINT, "
    "n_symbols BIGINT"
)
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


class FilterLattice:
    """Lattice of filter subsets, encoded as bitmasks, whose edges are the steps of valid orderings.

    Each pair ``(a, b)`` in ``precedes`` requires filter ``a`` to run before filter ``b``.
    """

    def __init__(self, names: Sequence[str], precedes: Sequence[tuple[str, str]] = ()):
        if not 1 <= len(names) <= MAX_FILTERS:
            raise ValueError(
                f"an audit takes 1 to {MAX_FILTERS} filters, got {len(names)}"
            )
        self.names = list(names)
        self.full = (1 << len(names)) - 1
        self._needs = [0] * len(names)
        for earlier, later in precedes:
            self._needs[self.names.index(later)] |= 1 << self.names.index(earlier)

        steps = [
            (state, f) for state in range(self.full) for f in self._next_filters(state)
        ]
        self.reaching, self.leaving = [1] + [0] * self.full, [0] * self.full + [1]
        for state, f in steps:
            self.reaching[state | 1 << f] += self.reaching[state]
        for state, f in reversed(steps):
            self.leaving[state] += self.leaving[state | 1 << f]
        self.n_orders = self.leaving[0]
        if not self.n_orders:
            raise ValueError(f"no order satisfies {precedes!r}")
        # Each edge is (bitmask of earlier filters, filter index, number of orderings that use it).
        self.edges = [
            (state, f, self.reaching[state] * self.leaving[state | 1 << f])
            for state, f in steps
            if self.reaching[state]
        ]

    def _next_filters(self, state: int) -> list[int]:
        return [
            f
            for f, required in enumerate(self._needs)
            if not (state >> f & 1 or required & ~state)
        ]

    def paths(self, state: int = 0) -> Iterator[tuple[tuple[int, int], ...]]:
        """Yield every valid path from ``state`` to the full set, as ``(state, filter)`` steps."""
        if state == self.full:
            yield ()
        for f in self._next_filters(state):
            yield from (((state, f), *rest) for rest in self.paths(state | 1 << f))


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words, (data, offsets) = tokenize_texts(
        texts, NON_SPACE, keep_case=True
    ), to_byte_buffer(texts)
    word_codes = words.spelled().dictionary_encode().indices.to_numpy()
    text_word_pairs, _ = np.unique(
        words.text_index() << 32 | word_codes, return_counts=True
    )

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets))

    return [
        words.per_text(),
        np.bincount(text_word_pairs >> 32, minlength=len(texts)),
        np.diff(offsets) - count_per_text(data & 0xC0 == 0x80),
        count_per_text((data >= ord("A")) & (data <= ord("Z"))),
        count_per_text(np.any([data == symbol for symbol in SYMBOLS], axis=0)),
    ]


def compute_text_signals(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, and document-level signals for heuristic filters.

    The signals are ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace, case-sensitive),
    ``n_code_points``, ``n_capitals`` (A-Z), ``n_symbols`` (``SYMBOLS``), and ``is_copy``: whether a
    document with a lower id has the same text. They replace ``keep`` columns of the same name.

    Null text is treated as empty, including for duplicate detection. Null ids sort last, and rows
    with the same id are not duplicates of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    df = docs.select("doc_id", F.struct("doc_id", *keep).alias("row"), text)
    df = annotate(
        with_sql_columns(df, digest="unhex(sha2(text, 256))"), _SIGNALS_SCHEMA, _measure
    )
    df = materialize(df.drop("text"))
    # Include the id in the join key so that duplicates of a text are spread across partitions.
    first_occurrences = aggregate(
        df, ["digest"], holder="array(min(doc_id))", is_copy="false"
    )
    flagged = salted_join(
        with_sql_columns(df, holder="array(doc_id)"),
        first_occurrences,
        ["digest", "holder"],
        "left",
    )
    flagged = with_sql_columns(flagged, is_copy="is_copy IS NULL")
    return unwrap_rows(
        flagged, *flagged.drop("doc_id", "row", "digest", "holder").columns
    )


def _aggregate_edge_counts(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    lattice: FilterLattice,
    part: Column | None,
    losses: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group and lattice edge, with its counts and its filter's ``shapley``."""

    def to_indicator(condition: Column) -> Column:
        return F.coalesce(condition.cast("int"), F.lit(0))

    flagged = df.select(
        (F.lit("") if part is None else part).alias("part"),
        sum(
            to_indicator(fail_conditions[name]) * (1 << f)
            for f, name in enumerate(lattice.names)
        ).alias("fails"),
        *(
            to_indicator(condition).alias(f"n_{i}")
            for i, condition in enumerate(losses.values())
        ),
    )
    loss_sums = {f"n_{i}": f"sum(n_{i})" for i in range(len(losses))}
    failure_counts = aggregate(flagged, ["part", "fails"], n="count(*)", **loss_sums)

    array_literals = (
        f"array({', '.join(map(str, column))})" for column in zip(*lattice.edges)
    )
    edges_sql = (
        f"inline(arrays_zip({', '.join(array_literals)})) AS (state, f, n_orders)"
    )
    fails_current = "(fails & (1 << f) != 0)"
    fails_earlier = "(fails & state != 0)"
    is_removed = f"{fails_current} AND NOT {fails_earlier}"
    edge_counts = aggregate(
        failure_counts.selectExpr("*", edges_sql),
        ["part", "state", "f", "n_orders"],
        kept=f"sum(if({fails_current} OR {fails_earlier}, 0, n))",
        removed=f"sum(if({is_removed}, n, 0))",
        redundant=f"sum(if({fails_current} AND {fails_earlier}, n, 0))",
        unique_fails="sum(if(fails = 1 << f, n, 0))",
        **{name: f"sum(if({is_removed}, n_{i}, 0))" for i, name in enumerate(losses)},
    )
    return with_sql_columns(
        edge_counts, shapley="sum(n_orders * removed) OVER (PARTITION BY part, f)"
    )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | None = None,
    precedes: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Summarize each filter's removals per group, without enumerating the orderings.

    The result has ``part, filter, n_fails, unique_fails, shapley, mean_removed``. ``shapley`` is the
    number of rows the filter removes, summed over all valid orderings, and ``mean_removed`` is the
    mean per ordering. Within a group, the means sum to the total number of rows removed. See
    ``audit_orders`` for the arguments and other details.
    """
    lattice = FilterLattice(list(fail_conditions), precedes)
    per_filter = aggregate(
        _aggregate_edge_counts(df, fail_conditions, lattice, part, {}),
        ["part", "f"],
        n_fails="max(removed + redundant)",
        unique_fails="max(unique_fails)",
        shapley="max(shapley)",
        mean_removed=f"max(shapley) / {lattice.n_orders}",
    )
    filter_name = F.lit(lattice.names)[F.col("f")].alias("filter")
    return per_filter.select("part", filter_name, *per_filter.columns[2:])


def audit_orders(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    precedes: Sequence[tuple[str, str]] = (),
    separator: str = ",",
) -> DataFrame:
    """Return row counts for every step of every valid filter ordering, grouped by ``part``.

    ``fail_conditions`` maps each filter name to the condition under which it removes a row. The
    result has ``part``, ``filter_order`` (the names joined by ``separator``), ``step`` (1-based),
    and the following row counts, including zeros:

    * ``kept``: remaining after the step; ``removed``: removed by the step;
    * ``redundant``: failing its filter but already removed; ``unique_fails``: failing only it;
    * one column per key of ``losses``: removed by the step and matching that key's condition;
    * ``shapley``: removed by its filter, summed over all orderings.

    Null conditions are treated as false. A null ``part`` forms its own group, duplicate rows are
    counted separately, and an empty input produces no groups.
    """
    lattice = FilterLattice(list(fail_conditions), precedes)
    losses = losses or {}
    if lattice.n_orders > MAX_LISTED_ORDERS:
        raise ValueError(
            f"{lattice.n_orders} orders are too many to list; use audit_filters"
        )
    steps = [
        (separator.join(lattice.names[f] for _, f in path), step, *edge)
        for path in lattice.paths()
        for step, edge in enumerate(path, 1)
    ]
    steps = df.sparkSession.createDataFrame(
        pa.table(list(map(list, zip(*steps))), ["filter_order", "step", "state", "f"]),
        "filter_order STRING, step INT, state INT, f INT",
    )
    edge_counts = _aggregate_edge_counts(df, fail_conditions, lattice, part, losses)
    return edge_counts.join(F.broadcast(steps), ["state", "f"]).select(
        "part", "filter_order", "step", *_COUNT_COLUMNS, *losses, "shapley"
    )
