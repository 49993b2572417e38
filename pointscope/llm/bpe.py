"""Encode and decode documents with a byte-level BPE vocabulary in the ``tokenizer.json`` format.

Each task splits a slice of texts into words, applies BPE merges to the distinct words in one batch
(see ``merges``), and gathers their token ids back into text order. The vocabulary is broadcast, so
no shuffle is needed.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.llm.arrays import to_binary_array, to_byte_buffer
from pointscope.llm.documents import annotate, broadcast_object, valid_utf8_text
from pointscope.llm.merges import MergeTable
from pointscope.llm.tokenizer import SPLIT_PATTERN, read_vocabulary

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# A byte-level vocabulary maps these bytes to their own code points, and the rest to 256 and up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# Prefix that distinguishes added tokens from regular words. This byte never occurs in valid UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"


def _bytes_to_unicode() -> list[str]:
    extra_code_points = count(256)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def _reject_unsupported_settings(settings: Mapping, *names: str) -> None:
    if enabled := [name for name in names if settings.get(name)]:
        raise ValueError(f"vocabularies with {', '.join(enabled)} are not supported")


def _flatten_steps(step: Mapping | None, children_key: str) -> list[Mapping]:
    if step and step["type"] == "Sequence":
        return [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
    return [step] if step else []


def _compile_pattern(step: Mapping) -> regex.Pattern:
    return regex.compile(
        step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    )


def _lower_each_character(text: str) -> str:
    """Lowercase the text without the word-final sigma rule that ``str.lower`` applies."""
    return text.replace("Σ", "σ").lower()


@lru_cache(maxsize=1 << 16)
def _is_unicode_version_dependent(character: str) -> bool:
    """Return whether Unicode versions may disagree on a character (unassigned or post-3.2 mark)."""
    is_unassigned_in_3_2 = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return is_unassigned_in_3_2 and unicodedata.category(character) in (
        "Cn",
        "Mn",
        "Mc",
    )


def _build_normalizer(step: Mapping) -> Callable[[str], str]:
    if step["type"] == "NFC":
        return partial(unicodedata.normalize, "NFC")
    if step["type"] == "Lowercase":
        return _lower_each_character
    if step["type"] == "Replace":
        return partial(_compile_pattern(step).sub, step["content"].replace("\\", r"\\"))
    raise ValueError(f"the normalizer {step['type']} is not supported")


def _build_word_pattern(pre_tokenizer: Mapping | None) -> regex.Pattern:
    match _flatten_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(SPLIT_PATTERN)
        case [
            {"type": "Split", "behavior": "Removed", "invert": True} as split_step,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return _compile_pattern(split_step)
    raise ValueError(f"the pre-tokenizer {pre_tokenizer} is not supported")


class Vocabulary:
    """The rules and tokens of a ``tokenizer.json`` file. Unsupported settings raise ``ValueError``.

    ``path`` defaults to a file in the directory given by the ``TOKENIZER_DIR`` environment
    variable. The file's truncation, padding and template settings are ignored.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(read_vocabulary(path, DEFAULT_VOCABULARY))
        model = config["model"]
        decoder = (config.get("decoder") or {}).get("type")
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel"):
            raise ValueError(
                f"a {model['type']} model with the decoder {decoder} is not supported"
            )
        _reject_unsupported_settings(
            model, "dropout", "continuing_subword_prefix", "ignore_merges"
        )
        for token in config["added_tokens"]:
            _reject_unsupported_settings(
                token, "single_word", "lstrip", "rstrip", "normalized"
            )
        self.normalizers = [
            _build_normalizer(step)
            for step in _flatten_steps(config["normalizer"], "normalizers")
        ]
        self.word_pattern = _build_word_pattern(config["pre_tokenizer"])
        rules_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.native_rules = tokenizers.Tokenizer.from_str(json.dumps(rules_config))

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self.added_pattern = regex.compile(f"({longest_first or '(?!)'})")
        self.added_words = pa.array(
            [_ADDED_TOKEN_MARKER + token.encode() for token in added_tokens],
            pa.large_binary(),
        )
        self.added_ids = np.array(list(added_tokens.values()), np.int32)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_symbols = _bytes_to_unicode()
        if not all(
            symbol in vocab and symbol + suffix in vocab for symbol in byte_symbols
        ):
            raise ValueError("the vocabulary must have a token for every byte")
        self.inner_ids = np.array([vocab[symbol] for symbol in byte_symbols], np.int32)
        self.final_ids = np.array(
            [vocab[symbol + suffix] for symbol in byte_symbols], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        self.merges = MergeTable(merges, reach=max(map(len, vocab)))

        # Without a decoder, ids decode to the token strings exactly as they appear in the file.
        self.byte_of = symbol_to_byte = {
            symbol: byte for byte, symbol in enumerate(byte_symbols)
        }
        id_to_bytes = {
            i: bytes(map(symbol_to_byte.get, t)) if decoder else t.encode()
            for t, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in added_tokens.items()}
        self.tokens = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.large_binary()
        )
        self.joiner = b"" if decoder else b" "

    def _cut(self, text: str) -> list[str] | list[bytes]:
        if text.isascii() or not any(map(_is_unicode_version_dependent, set(text))):
            for normalize in self.normalizers:
                text = normalize(text)
            return self.word_pattern.findall(text)
        # Fall back to ``tokenizers``: word boundaries in this text depend on its Unicode tables.
        if self.normalizers:
            text = self.native_rules.normalizer.normalize_str(text)
        words = self.native_rules.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(self.byte_of.get, word)) for word, _ in words]

    def _words(self, text: str) -> list[str | bytes]:
        words = []
        for index, segment in enumerate(self.added_pattern.split(text)):
            words += (
                [_ADDED_TOKEN_MARKER + segment.encode()]
                if index % 2
                else self._cut(segment)
            )
        return words

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text encodes to an empty list."""
        words, word_offsets = [], [0]
        for text in texts.fill_null("").tolist():
            words += self._words(text)
            word_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        data, offsets = to_byte_buffer(dict_encoded.dictionary)
        symbols = self.inner_ids[data]
        last_byte_idx = offsets[offsets > 0] - 1
        symbols[last_byte_idx] = self.final_ids[data[last_byte_idx]]
        ids, offsets = self.merges.apply(symbols, offsets)

        # Append the added tokens after the distinct words, as single-id entries.
        added_idx = (
            pc.index_in(dict_encoded.dictionary, self.added_words)
            .fill_null(-1)
            .to_numpy()
        )
        entry_idx = np.where(
            added_idx < 0, np.arange(len(added_idx)), len(added_idx) + added_idx
        )
        offsets = np.append(offsets, len(ids) + 1 + np.arange(len(self.added_ids)))
        entries = to_binary_array(
            np.append(ids, self.added_ids).view(np.uint8), ids.itemsize * offsets
        )
        id_buffer, byte_offsets = to_byte_buffer(
            entries.take(entry_idx[dict_encoded.indices.to_numpy()])
        )
        return pa.ListArray.from_arrays(
            byte_offsets[word_offsets] // ids.itemsize, id_buffer.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, pa.scalar(self.joiner, pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.tolist()], pa.string()
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, optionally, a ``decoded`` column with the round-tripped text.

    An added token that appears literally in the text, such as end-of-text, encodes to its id; no
    other special tokens are inserted. Each row is encoded independently and without truncation.
    Null and empty texts produce no ids, and invalid UTF-8 bytes are treated as U+FFFD.
    """
    broadcast_vocab = broadcast_object(docs.sparkSession, vocabulary)

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        return [ids, broadcast_vocab.value.decode(ids)] if decoded else [ids]

    schema_ddl = "token_ids ARRAY<INT>" + (", decoded STRING" if decoded else "")
    return annotate(docs, schema_ddl, encode_texts, valid_utf8_text())


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including added tokens.

    A byte-level decoder restores the encoded text, with U+FFFD for incomplete UTF-8 sequences. A
    vocabulary without a decoder returns its tokens separated by spaces. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """
    broadcast_vocab = broadcast_object(df.sparkSession, vocabulary)

    @F.arrow_udf("STRING")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocab.value.decode, batches)

    return df.withColumn("decoded", decode("token_ids"))
