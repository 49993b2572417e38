"""Extract terms from text as 64-bit hashes: words, stems, and phrases of two or three words.

Terms are the entries of lexicons and the features of the toxicity classifier. A stem such as
``idiot*`` matches every longer word with that prefix. A term's count in a text is the number of
distinct words or phrases it matches, so repetitions do not affect it.

No global vocabulary is collected. A term set is a blocked Bloom filter (Putze et al., 2007) with a
fixed number of slots, so it holds any number of terms in bounded memory with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointscope.llm.arrays import GOLDEN_GAMMA, to_byte_buffer, mix64
from pointscope.llm.words import ALPHANUMERIC, TokenizedTexts, tokenize_texts

# Term kinds, from general to specific. A stem's kind is its length in characters.
STEMS, WORD, PHRASES = range(3, 9), 9, (10, 11)

# Hash layout: the low bits select the six signature bits, the next bits hold the kind, and the high
# bits hold the slot. A set therefore has at most 2 ** SLOT_BITS slots of 16 bytes each.
_SIGNATURE_SHIFTS = range(0, 36, 6)
_KIND_SHIFT = 36
SLOT_BITS = 20

# SQL expressions that extract the same fields from a ``term`` column.
KIND_SQL = f"(shiftright(term, {_KIND_SHIFT}) & 15)"
SIGNATURE_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(term, {shift}) & 63))" for shift in _SIGNATURE_SHIFTS
)


def slot_sql() -> str:
    """Return the SQL expression for the slot of a ``term`` column."""
    return f"shiftrightunsigned(term, {64 - SLOT_BITS})"


def _term_slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> 64 - SLOT_BITS).view(np.int64)


def _term_signatures(terms: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (terms >> shift & 63) for shift in _SIGNATURE_SHIFTS]
    )


class TermSet(NamedTuple):
    """A sparse blocked Bloom filter: the occupied slots and the OR of the signatures in each."""

    slots: np.ndarray
    masks: np.ndarray

    def locate(self, terms: np.ndarray) -> np.ndarray:
        """Return the index of each term's slot in ``slots``, or -1 if the term is not in the set."""
        lookup = np.zeros(1 << SLOT_BITS, np.int32)
        lookup[self.slots] = np.arange(len(self.slots)) + 1
        indices = lookup[_term_slots(terms)] - 1
        slot_hits = np.nonzero(indices >= 0)
        is_mismatch = (
            _term_signatures(terms[slot_hits]) & ~self.masks[indices[slot_hits]] != 0
        )
        indices[slot_hits] = np.where(is_mismatch, -1, indices[slot_hits])
        return indices

    def take(self, indices: np.ndarray) -> TermSet:
        """Return the subset consisting of the slots at ``indices``."""
        return TermSet(self.slots[indices], self.masks[indices])


def union_term_sets(*sets: TermSet) -> TermSet:
    """Return the union of the given term sets."""
    slots, masks = map(np.concatenate, zip(*sets))
    slots, inverse = np.unique(slots, return_inverse=True)
    merged_masks = np.zeros(len(slots), np.uint64)
    np.bitwise_or.at(merged_masks, inverse, masks)
    return TermSet(slots, merged_masks)


def to_term_set(terms: Sequence[int]) -> TermSet:
    """Build a ``TermSet`` from term hashes."""
    terms = np.asarray(terms, np.uint64)
    return union_term_sets(TermSet(_term_slots(terms), _term_signatures(terms)))


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate format, sorted by text index."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _tag_with_kind(hashes: np.ndarray, kind: int) -> np.ndarray:
    return mix64(hashes + kind) & ~np.uint64(15 << _KIND_SHIFT) | kind << _KIND_SHIFT


def _hash_word_forms(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's stems and then the word itself, one row per kind; missing stems are 0."""
    data, offsets = to_byte_buffer(vocabulary)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    starts = offsets[:-1]
    first_char = np.searchsorted(char_offsets, offsets)
    forms = np.zeros((len(STEMS) + 1, len(vocabulary)), np.uint64)
    for row, stem_length in enumerate(STEMS):
        long_words = np.flatnonzero(np.diff(first_char) > stem_length)
        stems = TokenizedTexts(
            data,
            starts[long_words],
            char_offsets[first_char[long_words] + stem_length],
            offsets,
        )
        forms[row, long_words] = _tag_with_kind(stems.hashes(), stem_length)
    forms[-1] = _tag_with_kind(
        TokenizedTexts(data, starts, offsets[1:], offsets).hashes(), WORD
    )
    return forms


def _hash_phrases(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of all bigrams, then all trigrams, indexed by their first word."""
    phrases = hashes
    for offset, kind in enumerate(PHRASES, 1):
        phrases = _tag_with_kind(phrases[:-1] * GOLDEN_GAMMA + hashes[offset:], kind)
        yield phrases


def _split(texts: pa.Array) -> TokenizedTexts:
    return tokenize_texts(pc.utf8_lower(texts), ALPHANUMERIC, keep_case=True)


def hash_term(term: str) -> int:
    """Hash a word, a stem such as ``idiot*``, or a phrase such as ``go-to-hell``."""
    hashes = _split(pa.array([term])).hashes()
    if term.endswith("*") and len(hashes) == 1 and len(term) - 1 in STEMS:
        return _tag_with_kind(hashes, len(term) - 1).item()
    if term.endswith("*") or not 1 <= len(hashes) <= 1 + len(PHRASES):
        raise ValueError(
            f"{term!r} is neither one to three words nor a stem of 3 to 8 characters"
        )
    return [_tag_with_kind(hashes, WORD), *_hash_phrases(hashes)][
        len(hashes) - 1
    ].item()


def count_terms(texts: pa.Array, wanted: TermSet | None = None) -> TermCounts:
    """Count the ``wanted`` terms in each text, or all terms by default. Matching ignores case."""

    def is_wanted(terms: np.ndarray) -> np.ndarray:
        return (terms != 0) & (wanted is None or wanted.locate(terms) >= 0)

    words = _split(texts)
    hashes = words.hashes()
    text_idx = words.text_index()
    encoded = pa.array(hashes).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representative_idx = np.empty(len(encoded.dictionary), np.int64)
    representative_idx[word_ids] = np.arange(len(word_ids))
    forms = _hash_word_forms(words.spelled(representative_idx))
    forms[~is_wanted(forms)] = 0
    is_match = forms.any(axis=0)[word_ids]
    text_word_keys, _ = np.unique(
        text_idx[is_match] << 32 | word_ids[is_match], return_counts=True
    )
    forms = forms[:, text_word_keys & 0xFFFFFFFF]
    matches = [(text_word_keys[np.nonzero(forms)[1]] >> 32, forms[forms != 0])]

    for offset, phrases in enumerate(_hash_phrases(hashes), 1):
        starts = np.flatnonzero(is_wanted(phrases))
        starts = starts[text_idx[starts] == text_idx[starts + offset]]
        matches.append((text_idx[starts], phrases[starts]))

    text_idx, terms = map(np.concatenate, zip(*matches))
    encoded = pa.array(terms).dictionary_encode()
    text_term_keys, counts = np.unique(
        text_idx << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    terms = encoded.dictionary.to_numpy()[text_term_keys & 0xFFFFFFFF]
    return TermCounts(
        text_term_keys >> 32,
        terms,
        np.where(terms >> _KIND_SHIFT & 15 > WORD, 1, counts),
    )
