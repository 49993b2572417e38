"""Test the size limits on Arrow batches passed to Python workers."""

import pyarrow as pa

from pointscope.llm.documents import coalesce_batches
from pointscope.llm.memory import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    map_batches,
)


def test_splits_wide_rows_into_bounded_batches_without_loss(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    df = (
        spark.newSession()
        .range(0, 900, 1, 1)
        .selectExpr("rpad(id, 10000, 'a') AS text")
    )
    map_batches(df, get_batch_sizes, "n BIGINT")
    assert df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
    limit_arrow_batch_size(df.sparkSession)
    counts = [row.n for row in map_batches(df, get_batch_sizes, "n BIGINT").collect()]
    assert sum(counts) == 900 and max(counts) <= MAX_BATCH_BYTES // 10_000 + 1


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configured_limit = session.conf.get(BATCH_BYTES_CONFIG_KEY)
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == configured_limit


def test_coalesce_merges_small_batches_and_isolates_oversized_text():
    texts = [["a" * 30], [None, ""], ["b" * 30], ["c" * 500, "d" * 30], ["e" * 30]]
    batches = [pa.record_batch({"text": batch_texts}) for batch_texts in texts]
    actual = [batch["text"].tolist() for batch in coalesce_batches(batches, 100)]
    assert actual == [["a" * 30, None, "", "b" * 30], ["c" * 500], ["d" * 30, "e" * 30]]
    assert not list(coalesce_batches([], 100))
