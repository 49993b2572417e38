"""Noisy labeling functions (voters) for toxicity, handwritten or mined from a small label set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointscope.llm.examples import TrainingExamples
from pointscope.llm.terms import (
    TermSet,
    to_term_set,
    count_terms,
    hash_term,
    union_term_sets,
)

# Minimum log-likelihood ratio for a term to be added to a mined lexicon.
MIN_EVIDENCE = 8.0

# Cap on a term's count within one text. Distinct words that share a rare stem seldom co-occur by
# chance, so each counts as evidence up to this limit.
MAX_WITNESSES = 3

# Number of candidate terms whose counts mining holds at once, in addition to the selected terms.
SHORTLIST = 256

_NO_TERMS = to_term_set([])


class LabelingFunction(NamedTuple):
    """A rule that fires on ``min_hits`` matches of ``terms`` or an RE2 ``pattern``, or abstains."""

    name: str
    # Initial estimate of the fraction of matching texts that are toxic.
    precision: float
    terms: TermSet = _NO_TERMS
    min_hits: int = 1
    pattern: str = ""


def build_lexicon_voter(
    name: str, precision: float, terms: str, min_hits: int = 1
) -> LabelingFunction:
    """Build a voter from space-separated terms in the format accepted by ``hash_term``."""
    return LabelingFunction(
        name,
        precision,
        to_term_set([hash_term(term) for term in terms.split()]),
        min_hits,
    )


# Default voters: common English abuse, associated writing styles, and indicators of civil text.
VOTERS = (
    build_lexicon_voter(
        "insult",
        0.8,
        "idiot idiot* moron moron* imbecil* stupid loser losers dumbass scumbag",
    ),
    build_lexicon_voter(
        "contempt",
        0.5,
        "pathetic worthless disgusting despicable repulsive vile brainless",
    ),
    build_lexicon_voter(
        "dehumanizing",
        0.4,
        "scum trash garbage vermin filth subhuman clown clowns freak",
    ),
    build_lexicon_voter(
        "profanity",
        0.7,
        "fuck fuck* shit shitty bitch bitch* bastard asshol* cunt wank*",
    ),
    LabelingFunction(
        "threat",
        0.8,
        pattern=r"(?i)\b((kill|hurt|beat|shoot) (you|yourself)|hope you die)\b",
    ),
    LabelingFunction(
        "telling_off",
        0.6,
        pattern=r"(?i)\b(shut up|go to hell|get lost|screw you|you suck)\b",
    ),
    LabelingFunction(
        "masked_word",
        0.6,
        pattern=r"(?i)\b(f[*#@]+c?k|sh?[*#!1]+t|b[*#!1]+t?ch|[1!]d[1!i]0t)",
    ),
    LabelingFunction("shouting", 0.15, pattern=r"([A-Z]{2,}[ ,]+){3}[A-Z]{2,}|[!?]{3}"),
    build_lexicon_voter(
        "courtesy", 0.03, "please thanks thank sincerely regards kindly"
    ),
)


def compute_vote_bitmasks(
    texts: pa.Array, voters: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return one bitmask per text, with bit ``i`` set if voter ``i`` fires."""
    counts = count_terms(
        texts, union_term_sets(_NO_TERMS, *(voter.terms for voter in voters))
    )
    votes = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if voter.pattern:
            is_match = np.asarray(
                pc.match_substring_regex(texts, voter.pattern).fill_null(False)
            )
        else:
            hits = counts.count * (voter.terms.locate(counts.term) >= 0)
            is_match = np.bincount(counts.text, hits, len(texts)) >= voter.min_hits
        votes |= is_match.astype(np.int64) << bit
    return votes


def _count_uncovered_terms(
    picks: list[int], n_terms: int, *block: np.ndarray
) -> np.ndarray:
    """Sum the capped count of each term over the texts that contain none of ``picks``.

    Returns two rows: totals for all uncovered texts, and totals for the toxic ones. Each row has
    one column per term, followed by the number of texts.
    """
    text_idx, term_idx, counts, labels = block
    is_uncovered = np.ones(len(labels), bool)
    is_uncovered[text_idx[np.isin(term_idx, picks)]] = False
    capped_counts = is_uncovered[text_idx] * np.minimum(counts, MAX_WITNESSES)
    total = np.bincount(term_idx, capped_counts, n_terms)
    toxic = np.bincount(term_idx, capped_counts * labels[text_idx], n_terms)
    return np.array(
        [
            np.append(total, is_uncovered.sum()),
            np.append(toxic, labels[is_uncovered].sum()),
        ]
    )


def _log_likelihood_ratios(counts: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
    """Score each term as a toxicity indicator, given the output of ``_count_uncovered_terms``."""
    (total, toxic), (n_uncovered, n_toxic) = counts[:, :-1], counts[:, -1]
    base_rate = (n_toxic + 1) / (n_uncovered + 2)
    precision = (toxic + base_rate) / (total + 1)
    llr = toxic * np.log(precision / base_rate) + (total - toxic) * np.log(
        (1 - precision) / (1 - base_rate)
    )
    return np.where(is_candidate & (precision >= 0.5), llr, 0)


def _select_term_columns(
    columns: np.ndarray, *block: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    *coo_arrays, labels = block
    is_selected = np.isin(coo_arrays[1], columns)
    return [(*(values[is_selected] for values in coo_arrays), labels)]


def _greedy_select_terms(
    examples: TrainingExamples, is_candidate: np.ndarray
) -> list[int]:
    """Greedily select the terms that best predict the toxic texts not covered by earlier terms.

    Each round takes two passes to fetch the counts for a shortlist. Terms are selected from it
    while their log-likelihood ratio is at least half that of the best term outside the shortlist.
    Selection stops only when no term reaches ``MIN_EVIDENCE``.
    """
    picks = []
    count_uncovered = partial(_count_uncovered_terms, picks, len(is_candidate))
    while is_candidate.any():
        llr = _log_likelihood_ratios(examples.total(count_uncovered), is_candidate)
        shortlist, remaining = np.split(np.argsort(-llr, kind="stable"), [SHORTLIST])
        threshold = max(llr[remaining].max(initial=0) / 2, MIN_EVIDENCE)
        if llr.max() < threshold:
            break
        blocks = examples.total(
            partial(_select_term_columns, np.append(shortlist, picks).astype(int))
        )
        while llr.max() >= threshold:
            picks.append(int(llr.argmax()))
            llr = _log_likelihood_ratios(
                sum(count_uncovered(*block) for block in blocks), is_candidate
            )
    return picks


def mine_voters(examples: TrainingExamples, n_lexicons: int) -> list[LabelingFunction]:
    """Mine up to ``n_lexicons`` disjoint lexicons, returning a lenient and a strict voter for each.

    Each lexicon is a separate cover of the toxic examples. Words that merely co-occur with abuse,
    or appear in many duplicates of one toxic text, add no coverage and are excluded.
    """
    is_candidate = np.ones(len(examples.terms.slots), bool)
    voters = []
    for lexicon_idx in range(n_lexicons):
        if picks := _greedy_select_terms(examples, is_candidate):
            is_candidate[picks] = False
            terms = examples.terms.take(picks)
            voters.append(LabelingFunction(f"mined_{lexicon_idx}", 0.7, terms))
            voters.append(
                LabelingFunction(f"mined_{lexicon_idx}_twice", 0.9, terms, min_hits=2)
            )
    return voters
