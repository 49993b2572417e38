"""PII detection using regex matching, validators and context-based scoring.

Each pattern first prefilters a batch of texts with Arrow's linear-time regex engine, so only the
few matching texts are processed in Python. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pointscope.llm.documents import annotate, valid_utf8_text

# Size of the context window, in characters before and after a span.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20

# Score boost for positive context words and penalty for negative ones, each applied at most once.
SUPPORT, DOUBT = 0.35, 0.3


class Recognizer(NamedTuple):
    """Detection rules for one type of PII."""

    kind: str
    # Must behave the same in Python and RE2. A group named "span" narrows the reported span.
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    words_for: str = ""
    words_against: str = ""
    # Whether to report every valid match regardless of its score.
    always: bool = False
    # The leading character class, if the pattern starts with an unbounded repetition of one.
    opening_run: str = ""


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(number: str) -> bool:
    """Return whether a card number has 12 to 19 digits and a valid Luhn check digit."""
    digits = _extract_digits(number)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has a valid length and check digits under ISO 13616."""
    iban = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def passes_routing_checksum(number: str) -> bool:
    """Return whether a nine-digit US bank routing number passes the 3-7-1 checksum."""
    total = sum(
        digit * weight for digit, weight in zip(_extract_digits(number), (3, 7, 1) * 3)
    )
    return total > 0 and total % 10 == 0


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy(secret: str) -> bool:
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    return (
        bool(_extract_digits(secret))
        and -sum(p * math.log2(p) for p in probabilities) >= 3
    )


RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.65,
        words_for="email mail contact write reply",
        always=True,
        opening_run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        _is_ip,
        0.5,
        words_for="ip address host server client login",
        words_against="version release build section",
        always=True,
        opening_run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}",
        passes_luhn,
        0.6,
        words_for="card credit debit visa mastercard amex payment expires",
        words_against="isbn order tracking serial",
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.55,
        words_for="phone tel telephone mobile call fax",
        always=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        passes_mod97,
        0.65,
        words_for="iban account bank transfer",
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        passes_routing_checksum,
        0.2,
        words_for="routing aba transit",
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.5,
        words_for="ssn social security taxpayer",
        words_against="part order invoice serial",
    ),
    Recognizer(
        "local_phone",
        r"(?:\([2-9][0-9]{2}\) ?|\b[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}\b",
        bool,
        0.3,
        words_for="phone tel telephone mobile call fax",
    ),
    Recognizer(
        "secret",
        r"""[=:] ?["']?(?P<span>[A-Za-z0-9_/+-]{20,})""",
        _is_high_entropy,
        0.25,
        words_for="token secret password key apikey credential",
        words_against="public checksum commit",
    ),
)


def _iter_matches(recognizer: Recognizer, text: str) -> Iterator[re.Match]:
    """Yield the leftmost non-overlapping matches in linear time.

    A pattern that fails at the start of a run of ``opening_run`` characters also fails anywhere
    inside it, so matching is only attempted at the start of a run or where the last match ended.
    """
    regex = re.compile(recognizer.pattern, re.ASCII)
    lookbehind = f"(?<!{recognizer.opening_run})" if recognizer.opening_run else ""
    search_regex = re.compile(lookbehind + recognizer.pattern, re.ASCII)
    pos = 0
    while match := regex.match(text, pos) or search_regex.search(text, pos):
        yield match
        pos = match.end()


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    boost = SUPPORT * (not words.isdisjoint(recognizer.words_for.split()))
    penalty = DOUBT * (not words.isdisjoint(recognizer.words_against.split()))
    return round(min(max(recognizer.score + boost - penalty, 0.0), 1.0), 6)


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[dict]:
    spans, is_covered = [], np.zeros(len(text), bool)
    for recognizer in recognizers:
        for match in _iter_matches(recognizer, text):
            start, end = match.span(match.re.groupindex.get("span", 0))
            if not recognizer.is_valid(text[start:end]):
                continue
            score = _score_match(recognizer, text, start, end)
            if recognizer.always or (
                score >= min_score and not is_covered[start:end].all()
            ):
                spans.append(
                    {
                        "kind": recognizer.kind,
                        "start": start,
                        "end": end,
                        "score": score,
                    }
                )
                is_covered[start:end] = True
    return sorted(spans, key=lambda span: span["start"])


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, an array of ``kind, start, end, score`` sorted by start, then recognizer.

    Offsets are zero-based code points, and ``end`` is exclusive. Each recognizer finds the leftmost
    non-overlapping matches and drops those that fail validation, without searching inside them
    again. Emails, IP addresses, cards and international phone numbers are always reported. Other
    kinds must reach ``min_score``, which for some requires context words, and must not be fully
    covered by previously reported spans.

    Each row's result depends only on its text. Null or empty texts get an empty array.
    """

    def detect_spans(texts: pa.Array) -> list:
        masks = [
            pc.match_substring_regex(texts, recognizer.pattern)
            for recognizer in recognizers
        ]
        has_match = np.array([mask.fill_null(False) for mask in masks]).reshape(
            -1, len(texts)
        )
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(has_match.any(axis=0)):
            candidates = [
                recognizer
                for recognizer, matched in zip(recognizers, has_match[:, row])
                if matched
            ]
            spans[row] = _find_spans(texts[row].as_py(), candidates, min_score)
        return [spans]

    schema = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"
    return annotate(docs, schema, detect_spans, valid_utf8_text())
