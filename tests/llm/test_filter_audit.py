"""Test the filter lattice's counts against a brute-force run of every filter order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pointscope.llm.filter_audit import (
    FilterLattice,
    audit_filters,
    audit_orders,
    compute_text_signals,
)
from pointscope.llm.queries import FILTER_ORDER_AUDIT_SQL, filter_order_audit
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, edge_case_rows, run_sql


def _apply_filter_orders(rows, orders):
    """Compute per-step counts for each order from ``(failed_filters, is_valuable)`` rows."""
    steps, shapley = [], Counter()
    for order in orders:
        remaining, already_removed = rows, []
        for step, name in enumerate(order, 1):
            removed = [row for row in remaining if name in row[0]]
            remaining = [row for row in remaining if name not in row[0]]
            n_redundant = sum(name in fails for fails, _ in already_removed)
            n_unique = sum(fails == name for fails, _ in rows)
            n_lost = sum(bool(is_valuable) for _, is_valuable in removed)
            steps.append(
                (
                    order,
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    n_lost,
                )
            )
            already_removed, shapley[name] = already_removed + removed, shapley[
                name
            ] + len(removed)
    return [
        (order, step, *counts, shapley[order[step - 1]])
        for order, step, *counts in steps
    ]


@pytest.mark.parametrize("precedes", [[], [("z", "w"), ("x", "y")]])
def test_order_audit_matches_brute_force(spark, precedes):
    rng = random.Random(0)
    failure_patterns = [
        "".join(name for name in "wxyz" if rng.random() < 0.3) for _ in range(300)
    ]
    rows = [
        (rng.choice(["a", None]), fails, rng.choice([True, False, None]))
        for fails in failure_patterns
    ]
    rows.append(("clean", "", True))
    df = spark.createDataFrame(rows, "state STRING, fails STRING, n BOOLEAN")
    fails = {name: F.when(F.col("fails").contains(name), True) for name in "wxyz"}
    orders = ["".join(order) for order in permutations("wxyz")]
    orders = [o for o in orders if all(o.index(a) < o.index(b) for a, b in precedes)]

    actual = audit_orders(
        df, fails, F.col("state"), {"lost": F.col("n")}, precedes, separator=""
    )
    expected = [
        (part, *step)
        for part in ("a", None, "clean")
        for step in _apply_filter_orders(
            [row[1:] for row in rows if row[0] == part], orders
        )
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(expected)

    filter_stats = audit_filters(df, fails, F.col("state"), precedes).collect()
    shapley = {
        (part, order[step - 1]): counts[-1] for part, order, step, *counts in expected
    }
    assert {(row.part, row["filter"]): row.shapley for row in filter_stats} == shapley
    assert sum(row.n_fails for row in filter_stats) == sum(map(len, failure_patterns))


def test_attributes_removals_equally_without_enumerating_orders(spark):
    df = spark.range(1, 500)
    fails = {f"by {n}": F.col("id") % n == 0 for n in range(2, 14)}
    expected = Counter()
    for number in range(1, 500):
        divisors = [n for n in range(2, 14) if number % n == 0]
        expected.update({f"by {n}": 1 / len(divisors) for n in divisors})
    actual = dict(audit_filters(df, fails).select("filter", "mean_removed").collect())
    assert actual == pytest.approx(expected)
    with pytest.raises(ValueError, match="too many to list"):
        audit_orders(df, fails)
    with pytest.raises(ValueError, match="no order"):
        FilterLattice("ab", [("a", "b"), ("b", "a")])


def test_text_signals_handle_edge_case_rows(spark, salting):
    rows = edge_case_rows() + [(i, "Hot hot hot\xa0ÉZ #|\x0bé") for i in range(60)]
    expected = []
    for doc_id, text in rows:
        text, words = text or "", (text or "").encode().split()
        same_text_ids = [
            i for i, other in rows if (other or "") == text and i is not None
        ]
        is_duplicate = any(doc_id is None or other < doc_id for other in same_text_ids)
        counts = (
            len(text),
            sum("A" <= c <= "Z" for c in text),
            sum(c in "#$%&*|" for c in text),
        )
        expected.append(
            (
                doc_id,
                "extra",
                "extra",
                len(words),
                len(set(words)),
                *counts,
                is_duplicate,
            )
        )
    actual = compute_text_signals(
        make_documents(spark, rows), keep=["digest", "row", "n_words"]
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def _assert_query_matches_sql(spark, data_dir):
    expected = run_sql(data_dir, FILTER_ORDER_AUDIT_SQL, "documents", "labels")
    assert_same_rows(filter_order_audit(spark, str(data_dir)).toArrow(), expected)
    return expected


def test_query_matches_reference_sql(spark, data_dir):
    assert _assert_query_matches_sql(spark, data_dir).num_rows


@pytest.mark.parametrize("n_parts", [0, 2])
def test_query_handles_edge_case_rows_and_empty_input(spark, tmp_path, n_parts):
    rows = [row for row in edge_case_rows() if row[0] is not None] + [
        (1, "A #", ""),
        (2, "A #", "s"),
    ]
    labels = [(1, 1, None), (1, 1, 0), (2, None, 1), (77, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    make_documents(spark, rows if n_parts else []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert _assert_query_matches_sql(spark, tmp_path).num_rows == 600 * n_parts
