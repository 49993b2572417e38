"""Tests for the block-wise separator scan, using a sequential file scan as the reference."""

from pathlib import Path

import numpy as np
import pytest

from pointscope.llm.token_counts import count_tokens

END_TOKEN_ID = 0x0101


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 16), (">u4", 1000)])
def test_matches_sequential_scan(spark, tmp_path, dtype, block_tokens):
    rng = np.random.default_rng(0)
    files = {
        "empty": [],
        "only ends": [END_TOKEN_ID] * 17,
        "no_end": [1] * 40,
        # The separator's byte pattern also appears across the boundary of two adjacent token IDs.
        "at_block_edges": [0x0100, 0x0001] * 7
        + [1, END_TOKEN_ID, END_TOKEN_ID]
        + [2] * 62
        + [END_TOKEN_ID],
        "random": rng.choice([END_TOKEN_ID, 3, 4], 150, p=[0.1, 0.45, 0.45]).tolist()
        + [5],
    }
    expected = []
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
        ends = [i for i, token in enumerate(ids) if token == END_TOKEN_ID]
        ends += [len(ids)] if ids and ids[-1] != END_TOKEN_ID else []
        for index, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (name, index, prev_end + 1, end - prev_end - 1, end < len(ids))
            )
    rows = count_tokens(spark, tmp_path, END_TOKEN_ID, dtype, block_tokens).collect()
    assert sorted((Path(row.file).name, *row[1:]) for row in rows) == sorted(expected)


def test_empty_directory_truncated_file_and_out_of_range_separator(spark, tmp_path):
    assert count_tokens(spark, tmp_path, END_TOKEN_ID).isEmpty()
    (tmp_path / "torn").write_bytes(b"abc")
    with pytest.raises(ValueError, match="whole number"):
        count_tokens(spark, tmp_path, END_TOKEN_ID)
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, tmp_path, 1 << 16)
