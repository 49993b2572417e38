"""Tests for the query plan properties that scalability depends on."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from pointscope.plans import lineage, ranking, skew
from pointscope.queries import centers, grid, outliers
from tests.samples import collect_sorted


def _final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"[-:] Exchange ", plan))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (grid.cell_counts, 1),
        (grid.classify_cells, 3),
        (outliers.radius_join, 2),
        (outliers.neighbor_counts, 3),
        (outliers.exact_outliers, 4),
    ],
)
def test_core_queries_use_equi_joins_and_stay_in_the_jvm(
    spark, data_dir, query, shuffles
):
    plan = _final_plan(query(spark, data_dir))
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|SinglePartition|note", plan)
    assert "GreaterThanOrEqual(x" in plan
    assert _count_shuffles(plan) == shuffles


def test_dense_cells_apply_group_limit_before_shuffle(spark, data_dir, salting):
    plan = _final_plan(outliers.exact_outliers(spark, data_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit.*Partial", plan)


def test_nearest_center_avoids_shuffle_with_few_centers(spark, data_dir):
    plan = _final_plan(centers.nearest_center(spark, data_dir).filter("dist > 1"))
    assert _count_shuffles(plan) == 0 and plan.count("ArrowEvalPython") == 1


def test_salting_distributes_hot_key_with_identical_rows(spark, salting):
    skewed_df = spark.range(0, 3_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 5).selectExpr("id AS key", "id * 2 AS value")
    salted_df, _, join_keys = skew.salt_hot_keys(skewed_df, lookup_df, ["key"])
    assert (
        max(count for *_, count in salted_df.groupBy(join_keys).count().collect())
        <= 250
    )
    for how in ("inner", "left", "semi", "anti"):
        joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], how)
        assert collect_sorted(joined_df) == collect_sorted(
            skewed_df.join(lookup_df, "key", how)
        )


def test_top_n_supports_per_group_limits(spark):
    df = spark.range(100).selectExpr("id", "int(id % 3) AS n")
    top_df = skew.top_n_per_group(df, ["n"], "id DESC", "n", "place")
    assert collect_sorted(top_df) == [(95, 2, 2), (97, 1, 1), (98, 2, 1)]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with lineage.scratch_scope(spark):
        (file,) = lineage.materialize(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists()
        assert path.is_relative_to(
            lineage.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not path.parent.parent.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("limit", [3, 150, 10**9])
def test_ranking_avoids_single_task_per_group_for_large_limits(
    spark, salting, monkeypatch, limit
):
    monkeypatch.setattr(ranking, "MAX_RANKED_ROWS", 100)
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, id % 2, NULL) AS g", "id % 7 AS n", "id"
    )
    top_df = ranking.first_n_per_group(df, ["g"], ["-n", "id"], limit, "rank")
    ranked_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY g ORDER BY n DESC, id) AS rank"
    )
    assert collect_sorted(top_df) == collect_sorted(
        ranked_df.filter(f"rank <= {limit}")
    )
    assert ("row_number" in _final_plan(top_df)) == (limit == 3)
