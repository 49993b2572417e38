"""Tests for term hashing and feature selection, using unhashed term counts as the reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointscope.llm import examples, terms
from pointscope.llm.examples import telling_terms
from pointscope.llm.terms import to_term_set, count_terms, hash_term
from tests.llm.corpora import generate_text

TARGETS_SCHEMA = "text STRING, target DOUBLE"


def _reference_term_counts(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    prefixes = [
        f"{word[:n]}*" for word in set(words) for n in range(3, min(len(word), 9))
    ]
    ngrams = {
        "-".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
    }
    return Counter([*prefixes, *ngrams])


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abÉé漢 ,!", max_size=60), max_size=5))
def test_hashed_term_counts_match_reference(texts):
    reference = enumerate(map(_reference_term_counts, texts))
    expected = {
        (i, hash_term(term)): n for i, counts in reference for term, n in counts.items()
    }
    term_subset = sorted({term for _, term in expected})[::3]
    expected_subset = {key: n for key, n in expected.items() if key[1] in term_subset}
    for term_filter, expected_counts in [
        (None, expected),
        (to_term_set(term_subset), expected_subset),
    ]:
        text, term, count = count_terms(pa.array(texts, pa.string()), term_filter)
        assert dict(zip(zip(text.tolist(), term.tolist()), count)) == expected_counts


@pytest.mark.parametrize(
    "term", ["", "ab*", "abcdefghi*", "a-b*", "one-two-three-four"]
)
def test_rejects_invalid_terms(term):
    with pytest.raises(ValueError, match="neither"):
        hash_term(term)


def test_overloaded_term_set_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        0, 2**64, (2, 3_000_000), np.uint64
    )
    overloaded = to_term_set(members)
    sparse = to_term_set(members[:20_000])
    assert (
        len(overloaded.slots) <= 1 << terms.SLOT_BITS
        and (overloaded.locate(members) >= 0).all()
    )
    assert (overloaded.locate(non_members) >= 0).mean() < 0.005
    assert (sparse.locate(non_members) < 0).all()


def test_selected_terms_match_reference(spark):
    rows = [(f"{generate_text(i, 30)} ba ce di", 1.0) for i in range(40)] + [
        (None, 1.0),
        ("", 0.0),
    ]
    rows += [(f"{generate_text(i, 30)} ba ce", 0.0) for i in range(40, 200)]
    doc_freq, positive_freq = Counter(), Counter()
    for text, target in rows:
        doc_freq.update(list(_reference_term_counts(text)))
        positive_freq.update(list(_reference_term_counts(text)) * int(target))
    min_precision = (1 + np.mean([target for _, target in rows])) / 2
    expected = {
        term
        for term, n in positive_freq.items()
        if n >= (6 if "-" in term else 2) and n / doc_freq[term] > min_precision
    }
    assert {"ce-di", "ba-ce-di"} < expected and "ba-ce" not in expected
    with telling_terms(spark.createDataFrame(rows, TARGETS_SCHEMA)) as features:
        assert set(zip(*features.terms)) == set(
            zip(*to_term_set([hash_term(term) for term in expected]))
        )
        assert features.terms.locate(np.array([hash_term("di")], np.uint64)) == 0


@pytest.mark.parametrize("slot_bits", [terms.SLOT_BITS, 11])
def test_counts_all_selected_terms_in_large_matrix(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(terms, "SLOT_BITS", slot_bits)
    long_text = " ".join(f"q{i}" for i in range(5_000))
    rows = [(long_text, 1.0)] * 300 + [(generate_text(i, 5), 0.0) for i in range(300)]
    expected = count_terms(pa.array([long_text])).term
    with telling_terms(spark.createDataFrame(rows, TARGETS_SCHEMA)) as features:
        assert (features.terms.locate(expected) >= 0).all()
        assert len(features.terms.slots) <= 1 << slot_bits
        n_entries = features.total(
            lambda text, _column, _count, targets: targets[text].sum()
        )
    assert n_entries == 300 * len(expected) > examples.LOCAL_COUNTS
