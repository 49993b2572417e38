"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from pointscope.llm.pii import find_personal_data
from pointscope.llm.queries import personal_data
from tests.llm.corpora import make_documents, edge_case_rows


def _is_valid_card_number(text):
    digits = [int(digit) for digit in re.sub(r"\D", "", text)][::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall(r"\d", text)) <= 15,
    ),
}


def test_query_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = "1 25 007 300 4111 1111 1. 2.2. . . @ @b.c a _ + +1 - ( é 🙂".split() + [
        " ",
        "00 00",
    ]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(1500)] + [
        None,
        "",
        "a@b.c_d@e.f",
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and all(
        sum(row[f"n_{k}"] for row in rows) for k in REFERENCE_RULES
    )
    for row in rows:
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        ]
        expected = [span for *_, span in sorted(spans)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s.startswith(k) for s in expected) for k in REFERENCE_RULES
        ]
        assert set(expected) <= set(row.spans.split(","))


def test_checksum_validation_and_context_scoring(spark):
    expected = {
        "é 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.6)],
        "Visa: 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 0.95)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.2)],
        "1.2.3.256.1.1.1": [],
        "to GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.65)
        ],
        "IBAN GB83WEST12345698765432": [],
        "routing no. 123456780": [("routing", "123456780", 0.55)],
        "just 123456780": [],
        "ssn 123-45-6789": [("ssn", "123-45-6789", 0.85)],
        "part 123-45-6789": [],
        "(212) 555-0100 is my mobile": [("local_phone", "(212) 555-0100", 0.65)],
        'API_TOKEN = "0a1b2c3d4e5f6a7b8c9d0e1f"': [
            ("secret", "0a1b2c3d4e5f6a7b8c9d0e1f", 0.6)
        ],
        'token = "xxxxxxxxxxxxxxxxxxxxxxx1"': [],
    }
    rows = find_personal_data(
        make_documents(spark, list(enumerate(expected)))
    ).collect()
    actual = {
        r.text: [(s.kind, r.text[s.start : s.end], s.score) for s in r.spans]
        for r in rows
    }
    assert actual == expected


def test_handles_edge_cases_and_long_runs_in_linear_time(spark):
    long_rows = [
        (0, "a" * 10**6 + " a@b.c"),
        (1, "7" * 10**6 + " x " + "0" * 9000 + "1.2.3.4"),
    ]
    rows = (
        find_personal_data(make_documents(spark, long_rows + edge_case_rows()))
        .drop("text")
        .collect()
    )
    assert len(rows) == len(long_rows + edge_case_rows())
    assert {row.doc_id: span.kind for row in rows for span in row.spans} == {
        0: "email",
        1: "ip",
    }
    assert find_personal_data(make_documents(spark, [])).isEmpty()
    # Intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT concat(string(x'ff20'), 'a@b.c') AS text")
    assert find_personal_data(malformed_df).first().spans[0][:3] == ("email", 2, 7)
