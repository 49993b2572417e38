"""Tests for suffix-based substring deduplication, using a sliding-window scan as the reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointscope.llm import repeats
from pointscope.llm.queries import repeated_passages
from pointscope.llm.repeats import remove_repeats
from pointscope.llm.suffixes import (
    find_repeated_windows,
    sample_suffixes,
    unpack_suffixes,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_rows,
    generate_text,
)


def _repeated_windows(texts, width):
    seen = set()
    for index, text in enumerate(texts):
        for start in range(len(text) - width + 1):
            if text[start : start + width] in seen:
                yield index, start
            seen.add(text[start : start + width])


def _brute_force(rows, width):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    texts = [(text or "").encode() for _, text in rows]
    removal_masks = [np.zeros(len(text), bool) for text in texts]
    for index, start in _repeated_windows(texts, width):
        removal_masks[index][start : start + width] = True
    for (doc_id, _), text, mask in zip(rows, texts, removal_masks):
        bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        yield doc_id, tuple(bounds.tolist()), np.frombuffer(text, np.uint8)[
            ~mask
        ].tobytes()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"abababab", b"\0" * 7])).map(b"".join)
    ),
    st.integers(8, 20),
)
def test_sampled_suffixes_detect_all_repeated_windows(texts, width):
    keys = np.arange(len(texts))
    contents = pa.array(texts, pa.binary())
    actual = set()
    chunks = pa.record_batch({"key": keys, "start": 0 * keys, "bytes": contents})
    for sampled in sample_suffixes(chunks, width, 8):
        suffixes = unpack_suffixes(*zip(sampled.pack()))
        indices, offsets = np.nonzero(find_repeated_windows(suffixes, width, 8))
        actual |= set(
            zip(
                suffixes.info["key"][indices], suffixes.info["start"][indices] + offsets
            )
        )
    assert actual == set(_repeated_windows(texts, width))


@pytest.mark.parametrize("small_buckets", [False, True])
def test_matches_brute_force(spark, monkeypatch, small_buckets):
    rng = random.Random(0)
    passage = generate_text(-1, 40)
    short = "x" * 50 + "y" * 49
    tails = [
        passage[rng.randrange(60) :] + generate_text(i + 500, 9) for i in range(60)
    ]
    rows = [(1000 - i, f"{generate_text(i, 9)} {tail}") for i, tail in enumerate(tails)]
    rows += [
        (2000, f"1{short}2"),
        (2001, f"3{short}4"),
        (2002, f"5{short}4"),
        (2003, "né " * 90),
    ]
    rows += [
        (2004, generate_text(77, 30)[:60]),
        (2005, generate_text(77, 30)[60:120]),
        (2006, generate_text(77, 30)),
    ]
    if small_buckets:
        monkeypatch.setattr(repeats, "PIECE_BYTES", 150)
        result = remove_repeats(
            make_documents(spark, rows), bucket_size=150, sweep_size=16
        )
    else:
        rows += edge_case_rows()
        result = remove_repeats(make_documents(spark, rows))
    actual = [
        (row.doc_id, sum(row.removed, ()), bytes(row.kept)) for row in result.collect()
    ]
    assert Counter(actual) == Counter(_brute_force(rows, 100))
    passthrough = (
        result.drop("doc_id", "text", "source", "removed", "kept").first().asDict()
    )
    assert passthrough == dict.fromkeys(
        {*CONFLICTING_COLUMNS} - {"removed", "kept"}, "extra"
    )


def test_corpus_scan_count_is_independent_of_sweep_size(spark):
    rows = [(i, generate_text(i % 15, 70)) for i in range(20)]

    def count_rows_read(sweep_size):
        counter = spark.sparkContext.accumulator(0)

        def track_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        docs = make_documents(spark, rows).select("doc_id", "text")
        result = remove_repeats(
            docs.mapInArrow(track_rows, docs.schema), sweep_size=sweep_size
        )
        actual = sorted((row.doc_id, bytes(row.kept)) for row in result.collect())
        assert actual == [(doc_id, text) for doc_id, _, text in _brute_force(rows, 100)]
        return counter.value

    assert (
        count_rows_read(sweep_size=1)
        == count_rows_read(sweep_size=1000)
        == 4 * len(rows)
    )


def test_query_matches_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, bounds, deduped in _brute_force(zip(docs["doc_id"], docs["text"]), 100):
        n_removed = sum(bounds[1::2]) - sum(bounds[::2])
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (doc_id, len(deduped) + n_removed, n_removed, len(bounds) // 2, digest)
        )
    assert sorted(repeated_passages(spark, data_dir).collect()) == expected


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
