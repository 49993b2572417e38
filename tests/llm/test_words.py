"""Tests for byte-level tokenization, hashing and sorting within a task."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pointscope.llm.arrays import to_byte_buffer, bounded_slices
from pointscope.llm.string_sort import common_prefix_lengths, multikey_quicksort
from pointscope.llm.words import ALPHANUMERIC, NON_SPACE, tokenize_texts

text_lists = st.lists(st.none() | st.text("aaaB1 \n.\x00é€", max_size=40), max_size=8)


@settings(deadline=None)
@given(text_lists)
def test_tokens_match_regex_and_hash_without_collisions(texts):
    for rule, pattern in ((ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+"), (NON_SPACE, rb"\S+")):
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        words = tokenize_texts(pa.array(["skipped", *texts], pa.string())[1:], rule)
        assert words.per_text().tolist() == [len(matches) for matches in expected]
        tokens = words.spelled().to_pylist()
        hashes = words.hashes().tolist()
        assert tokens == sum(expected, [])
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None)
@given(
    st.lists(st.text("\x00a", max_size=30).map(str.encode) | st.binary(), max_size=60)
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    data, offsets = to_byte_buffer(pa.array(strings, pa.binary()))
    start, stop = offsets[:-1], offsets[1:]
    order = multikey_quicksort(data, start, stop)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings) and len(set(order)) == len(strings)
    prefix_lengths = common_prefix_lengths(data, start[order], stop[order])
    for prev, curr, n in zip(ordered, ordered[1:], prefix_lengths[1:]):
        assert prev[:n] == curr[:n] and (n == len(prev) or prev[n] != curr[n])


def test_bounded_slices_exceed_limit_only_for_single_items():
    slices = bounded_slices(np.array([2, 2, 9, 0, 0, 5, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]
