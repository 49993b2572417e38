"""Tests for storage and cleanup of intermediate results, and for global row numbering."""

from pathlib import Path

import pytest

from pointscope.operators.coverage import choose_representatives
from pointscope.operators.peeling import peel_outliers
from pointscope.plans.lineage import materialize, new_scratch_path, scratch_scope
from pointscope.plans.ranking import add_global_row_number
from pointscope.sources.files import task_file_system
from tests.samples import FIFTEEN_POINTS, PointSet


@pytest.fixture
def session(spark, tmp_path):
    """Return a Spark session with an isolated checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_scratch_path_is_qualified_and_scope_deletes_intermediates(session, tmp_path):
    assert new_scratch_path(session).startswith(f"file:{tmp_path}/")
    assert task_file_system(new_scratch_path(session))[1].startswith(f"{tmp_path}/")
    with pytest.raises(ValueError, match="no file system"):
        task_file_system(str(tmp_path))

    with scratch_scope(session) as retain:
        retained_df = retain(materialize(session.range(5)).where("id > 2"))
    assert retained_df.count() == 2 and len(list(Path(tmp_path).rglob("_SUCCESS"))) == 1


@pytest.mark.parametrize(
    ("loop", "settings"), [(peel_outliers, (1, 3)), (choose_representatives, (1,))]
)
def test_iterative_operator_retains_only_final_result(
    session, tmp_path, loop, settings
):
    result_df = loop(PointSet.of(FIFTEEN_POINTS).frame(session), *settings)
    assert result_df.count() > 0 and len(list(Path(tmp_path).rglob("_SUCCESS"))) == 1


def test_global_row_numbers_are_ordered_across_range_partitions(other_layout):
    df = other_layout.range(3_000).selectExpr(
        "IF(id % 2 = 0, 7, id * 37 % 101) AS value"
    )
    numbered_pdf = (
        add_global_row_number(df, ["value"], "place").toPandas().sort_values("place")
    )
    assert numbered_pdf.place.tolist() == list(range(1, 3_001))
    assert numbered_pdf.value.is_monotonic_increasing
