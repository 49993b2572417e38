"""Test batched BPE merges against sequential ones, and encoding against the tokenizers library."""

import hashlib
import json
import random
import unicodedata
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pointscope.llm.arrays import lengths_to_offsets
from pointscope.llm.bpe import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from pointscope.llm.merges import MergeTable
from pointscope.llm.queries import bpe_round_trip
from tests.llm.corpora import make_documents, edge_case_rows

FRAGMENTS = [
    *"'s 'll 'RE ''t don't ΟΔΟΣ İ ß ǅ é é ̸ 1½² 漢字 한 하 🙂 </w> aaa !!".split(),
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        "\xa0",
    ],
    *["\x00", "᠎", "​", " ", "﻿", "\U00010d50", "̣࢘"],
]


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def both(request, vocabulary_dir):
    path = f"{vocabulary_dir}/{request.param}"
    return Vocabulary(path), Tokenizer.from_file(path)


def _reference_round_trip(reference, texts):
    ids = [
        e.ids
        for e in reference.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]
    return ids, reference.decode_batch(ids, skip_special_tokens=False)


def _assert_matches_reference(vocabulary, reference, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), vocabulary.decode(ids).tolist()) == _reference_round_trip(
        reference, texts
    )


def _apply_merges_sequentially(word, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        (_, merged), pos = min(candidates)
        word = [*word[:pos], merged, *word[pos + 2 :]]
    return word


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 10**6))
def test_batched_merges_match_sequential_merges(seed):
    rng, lengths, merges = random.Random(seed), [1, 1, 1], {}
    for _ in range(rng.randrange(25)):
        pair = rng.randrange(len(lengths)), rng.randrange(len(lengths))
        if pair not in merges and (length := lengths[pair[0]] + lengths[pair[1]]) <= 5:
            merges[pair] = len(lengths)
            lengths.append(length)
    merges = [(*pair, merged) for pair, merged in merges.items()]
    runs = [
        rng.choices(range(3), k=rng.randint(1, 2)) * rng.choice([1, 2, 19])
        for _ in range(9)
    ]
    words = [
        sum(rng.choices(runs, k=rng.randrange(9)), []) for _ in range(rng.randrange(6))
    ]

    table = MergeTable(np.array(merges, np.int64), max(lengths))
    ids, offsets = table.apply(
        np.array(sum(words, [])), lengths_to_offsets([len(w) for w in words])
    )
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [_apply_merges_sequentially(word, merges) for word in words]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_edge_case_texts_match_reference(both, texts):
    _assert_matches_reference(*both, texts)


def test_first_two_unicode_planes_match_reference(both):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [f"a{c}̣!{c} {unicodedata.normalize('NFD', c)}" for c in characters]
    _assert_matches_reference(*both, texts)


def test_million_character_words_match_reference(both):
    letters = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyzé", k=1_000_000)
    )
    _assert_matches_reference(
        *both, [letters, "a" + "z" * 1_000_001, "x" + " \n" * 500_000 + "y"]
    )


def test_handles_edge_case_rows_invalid_token_ids_and_empty_input(spark, both):
    vocabulary, reference = both
    docs = make_documents(spark, edge_case_rows())
    rows = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(edge_case_rows()) and sorted(rows[0].asDict()) == sorted(
        docs.columns
    )
    actual = [row.token_ids for row in rows], [row.decoded for row in rows]
    assert actual == _reference_round_trip(reference, [row.text for row in rows])
    assert encode_documents(
        make_documents(spark, []), vocabulary, decoded=True
    ).isEmpty()

    token_ids = pa.array(
        [[9], None, [], [64, None, -1, 10**6, 127, 65]], pa.list_(pa.int32())
    )[1:]
    assert vocabulary.decode(token_ids).tolist() == [
        "",
        "",
        reference.decode([64, 127, 65]),
    ]


def test_rejects_unsupported_tokenizer_config(vocabulary_dir, tmp_path):
    config = json.loads(Path(vocabulary_dir, DEFAULT_VOCABULARY).read_text())
    overrides = {
        "dropout": {"model": config["model"] | {"dropout": 0.1}},
        "must come after": {
            "model": config["model"] | {"merges": config["model"]["merges"][::-1]}
        },
        "normalizer": {"normalizer": {"type": "NFKD"}},
    }
    for expected_error, override in overrides.items():
        (tmp_path / "changed.json").write_text(json.dumps(config | override))
        with pytest.raises(ValueError, match=expected_error):
            Vocabulary(tmp_path / "changed.json")


def test_query_digests_match_reference(spark, data_dir, vocabulary_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    reference = Tokenizer.from_file(f"{vocabulary_dir}/{DEFAULT_VOCABULARY}")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, ids, text in zip(
            docs["doc_id"], *_reference_round_trip(reference, docs["text"])
        )
    ]
    assert sorted(bpe_round_trip(spark, data_dir).collect()) == sorted(expected)
