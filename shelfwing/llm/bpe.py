"""Encode text to token ids and decode it with a byte-pair encoding (BPE) vocabulary that has an end-of-word suffix.

Results match the ``tokenizers`` library. Each task splits a chunk of texts on whitespace, encodes each
distinct word once with ``MergeTable.merge``, and gathers the ids for each text. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from shelfwing.llm.batches import (
    BATCH_BYTES,
    split_by_size,
    flat_bytes,
    list_array,
    list_offsets,
    map_text_batches,
    iter_text_chunks,
)
from shelfwing.llm.bpe_merges import MergeTable
from shelfwing.llm.documents import doc_id, valid_utf8_text
from shelfwing.llm.vocabularies import read_vocabulary

# Encoding needs about 30 times a chunk's size in memory.
ENCODE_BYTES = BATCH_BYTES // 2
DECODE_IDS = 1_000_000

# Normalization and pre-tokenization settings that a supported vocabulary file must have.
PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin characters, which are already NFC-normalized and stable across Unicode versions.
LATIN_WORD_PATTERN = r"^[\x21-\x7E\xA1-\x{17F}]*$"


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point from U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or (config["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != PRE_TOKENIZERS
        or config["decoder"] is not None
        or any(
            token[flag] or re.search(r"\s", token["content"])
            for token in added_tokens
            for flag in flags
        )
    ):
        raise ValueError(
            "only lower-casing byte-pair vocabularies with word ends and no decoder are supported"
        )


def _concat_groups(lists: pa.ListArray, index_groups: pa.ListArray) -> pa.ListArray:
    """Concatenate the ``lists`` selected by each group of indices into one list per group."""
    selected = lists.take(index_groups.flatten())
    return list_array(
        selected.flatten(), list_offsets(selected)[list_offsets(index_groups)]
    )


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct values in ``lists``, and the lists encoded as indices into those values."""
    encoded = lists.flatten().dictionary_encode()
    return encoded.dictionary, list_array(encoded.indices, list_offsets(lists))


class BytePairCodec:
    """BPE encoder and decoder for the vocabulary at ``path`` (see ``read_vocabulary``).

    Operates on Arrow arrays without nulls.
    """

    def __init__(self, path: str):
        config_json = read_vocabulary(path)
        config = json.loads(config_json)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = MergeTable.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids = np.array(
            [vocab[char] for char in _build_byte_alphabet()], np.int32
        )
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _build_byte_alphabet()], np.int32
        )

        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = sorted(added_vocab, key=len, reverse=True)
        self._added_ids = np.array(
            [added_vocab[content] for content in self._added], np.int32
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_vocab).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_indices = _dictionary_encode(pc.ascii_split_whitespace(texts))
        pre_tokens, pre_token_indices = _dictionary_encode(self._pieces(words))
        return _concat_groups(
            _concat_groups(self._piece_ids(pre_tokens), pre_token_indices), word_indices
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = list_offsets(ids)
        n_skipped = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        return pc.binary_join(list_array(tokens.drop_null(), offsets - n_skipped), " ")

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        """Normalize each word and split it into pre-tokens, the units within which merges apply."""
        added_pattern = "|".join(map(re.escape, self._added)) or r"\s"
        is_latin = pc.and_not(
            pc.match_substring_regex(words, LATIN_WORD_PATTERN),
            pc.match_substring_regex(words, added_pattern),
        )
        latin_text = "\n".join(
            [*words.filter(is_latin).to_numpy(zero_copy_only=False), ""]
        )
        matches = pa.array(
            regex.findall(rf"\n|{PRE_TOKEN_PATTERN}", latin_text.lower()), pa.string()
        )
        is_word_end = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        word_ends = np.flatnonzero(is_word_end)
        latin_tokens = list_array(
            matches.filter(~is_word_end),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        is_other = ~is_latin.to_numpy(zero_copy_only=False)
        other_tokens = [
            list(self._other_pieces(word, added_pattern))
            for word in words.filter(is_other).to_pylist()
        ]
        indices = (
            np.where(
                is_other, len(latin_tokens) + np.cumsum(is_other), np.cumsum(~is_other)
            )
            - 1
        )
        return pa.concat_arrays(
            [latin_tokens, pa.array(other_tokens, latin_tokens.type)]
        ).take(indices)

    def _other_pieces(self, word: str, added_pattern: str) -> Iterator[str]:
        """Pre-tokenize a word with ``tokenizers``, whose Unicode version differs from Python's."""
        for i, part in enumerate(re.split(f"({added_pattern})", word)):
            if i % 2:
                yield part
            else:
                normalized = self._normalizer.normalize_str(part)
                yield from (
                    normalized[start:stop]
                    for _, (start, stop) in self._splitter.pre_tokenize_str(normalized)
                )

    def _piece_ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. An added token is treated as a single, fully merged symbol."""
        added_indices = (
            pc.index_in(pre_tokens, pa.array(self._added, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        data, offsets = flat_bytes(pc.if_else(added_indices >= 0, " ", pre_tokens))
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        symbols[last_positions[added_indices >= 0]] = self._added_ids[
            added_indices[added_indices >= 0]
        ]
        return list_array(*self._merges.merge(symbols, np.diff(offsets)))


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicate rows and rows with a null id.

    No special tokens, truncation or padding are applied, so null, empty and blank texts produce no ids. Added
    tokens that appear in a text are mapped to their ids. ``with_decoded`` also includes the output of
    ``decode_documents``. Texts of any length are encoded in full, other columns are ignored, and an empty
    input produces an empty result.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, limit=ENCODE_BYTES):
            ids = codec.encode(chunk["text"])
            decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids} | decoded)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_text_batches(
        documents.select(doc_id(), valid_utf8_text()), encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` tokens for every row. Null or empty ``ids`` decode to an empty string."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_size(
                np.diff(list_offsets(batch["ids"])), DECODE_IDS
            ):
                chunk = batch.slice(start, stop - start)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "decoded": codec.decode(chunk["ids"])}
                )

    ids_df = encoded_df.select(doc_id(), coalesce("ids", array()).alias("ids"))
    return map_text_batches(ids_df, decode_batches, "doc_id bigint, decoded string")
