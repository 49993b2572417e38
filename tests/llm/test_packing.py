"""Tests for tokenization and sequence packing, using reference implementations and round trips."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointscope.llm import tokenizer as tokenizer_module
from pointscope.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    read_shards,
    write_shards,
)
from tests.llm.corpora import make_documents, edge_case_rows, generate_text

FRAGMENTS = [" ", "  ", "the", "'s", *" \na'é1!\xa0 　\x85"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
)
@pytest.mark.parametrize("long_run", [2, tokenizer_module.LONG_RUN])
def test_batch_encoding_matches_per_text_encoding(tokenizer, long_run, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizer_module, "LONG_RUN", long_run)
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encoding.encode_ordinary(text or "") for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)), st.integers(16, 20))
def test_assigns_each_segment_to_best_fit_sequence(lengths, capacity):
    assignments, remaining = best_fit_decreasing(np.array(lengths, int), capacity), []
    for segment in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        candidates = [space for space in remaining if space >= lengths[segment]]
        remaining += [] if candidates else [capacity]
        assert remaining[assignments[segment]] == min(candidates, default=capacity)
        remaining[assignments[segment]] -= lengths[segment]


def count_packed_segments(sequences, tokenizer, seq_len) -> Counter:
    """Validate each sequence's layout and count its ``(doc_id, offset, ids)`` segments."""
    counts = Counter()
    for row in sequences:
        ids, positions = (
            np.frombuffer(row[name], "<u2") for name in ("input_ids", "position_ids")
        )
        assert len(ids) == len(positions) == seq_len and row.cu_seqlens[0] == 0
        assert (ids[row.cu_seqlens[-1] :] == tokenizer.end_of_document).all()
        origins = zip(row.doc_ids, row.doc_offsets, strict=True)
        for origin, (start, end) in zip(origins, pairwise(row.cu_seqlens), strict=True):
            assert positions[start:end].tolist() == list(range(end - start))
            counts[*origin, tuple(ids[start:end].tolist())] += 1
    return counts


def count_expected_segments(rows, tokenizer, seq_len) -> Counter:
    """Count the expected ``(doc_id, offset, ids)`` segments by encoding each document directly."""
    counts = Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encoding.encode_ordinary(text or ""),
            tokenizer.end_of_document,
        ]
        for offset in range(0, len(ids), seq_len):
            counts[doc_id, offset, tuple(ids[offset : offset + seq_len])] += 1
    return counts


def test_round_trip_through_sequences_and_files(spark, tokenizer, tmp_path):
    rows = (
        [(i, generate_text(i, 1 + i * 7 % 90)) for i in range(600)]
        + edge_case_rows()
        + [(7, "again")] * 200
    )
    options = {"length": 128, "shard_bytes": 60_000}
    packed = pack_documents(make_documents(spark, rows), tokenizer, **options).collect()
    assert count_packed_segments(packed, tokenizer, 128) == count_expected_segments(
        rows, tokenizer, 128
    )
    n_tokens = sum(row.cu_seqlens[-1] for row in packed)
    assert n_tokens > 0.98 * 128 * len(packed)
    assert len({row.shard for row in packed if 7 in row.doc_ids}) > 4

    output_dir = tmp_path / "new [shards] 100%"
    manifest = write_shards(
        make_documents(spark, rows, 2), output_dir, tokenizer, **options
    ).toPandas()
    assert sorted(read_shards(spark, output_dir).collect()) == sorted(packed)
    assert manifest.n_tokens.sum() == n_tokens
    input_ids = np.load(output_dir / "00000000.input_ids.npy", mmap_mode="r")
    assert input_ids.shape == (manifest.set_index("shard").n_sequences[0], 128)
    with pytest.raises(FileExistsError):
        write_shards(make_documents(spark, rows), output_dir, tokenizer)


def test_runs_of_two_million_characters_round_trip(spark, tokenizer):
    runs = [" ", "\n", " \t\r\n\xa0\u3000", "z", "!", "7"]
    texts = [
        f"a{run * (2_000_000 // len(run))}{end}" for run in runs for end in ("", "b")
    ]
    packed = pack_documents(
        make_documents(spark, list(enumerate(texts))), tokenizer
    ).collect()
    tokens_by_doc = [[] for _ in texts]
    for doc_id, _, segment in sorted(
        count_packed_segments(packed, tokenizer, 2048).elements()
    ):
        tokens_by_doc[doc_id] += segment
    assert all(
        tokenizer.encoding.decode(ids[:-1]) == text
        for ids, text in zip(tokens_by_doc, texts)
    )


def test_handles_empty_input(spark, tokenizer, tmp_path):
    assert pack_documents(make_documents(spark, []), tokenizer).isEmpty()
    assert write_shards(
        make_documents(spark, []), tmp_path / "none", tokenizer
    ).isEmpty()
    assert read_shards(spark, tmp_path / "none").isEmpty()
