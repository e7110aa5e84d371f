"""Tokenize conversations and build a loss mask for training on assistant turns.

Each conversation is rendered in full and encoded once, with offsets. The mask is computed by intersecting
the sorted turn spans with the token spans using binary search. Every text is delimited by control tokens
on both sides, so no token crosses a turn boundary.
"""

import hashlib
import re
from collections.abc import Collection, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from shelfwing.llm.batches import split_by_size, map_text_batches
from shelfwing.llm.documents import valid_utf8_text
from shelfwing.llm.vocabularies import read_vocabulary
from shelfwing.operators.ranking import with_ordinal
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import checkpoint, write_scratch

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

TURNS_PER_PART = 2048
RENDER_BYTES = 512 * 1024
DIGESTS_PER_BATCH = 10_000

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Escape control tokens by inserting an extra backslash between every ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load_chat_tokenizer(path: str) -> Tokenizer:
    """Load the lossless, byte-level vocabulary at ``path`` (see ``read_vocabulary``) and add the control tokens."""
    tokenizer = Tokenizer.from_str(read_vocabulary(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A post-processor may trim whitespace from offsets, which would leave it outside every span.
    tokenizer.post_processor = None
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    return tokenizer


def _render_turns(
    turns: list[dict], loss_roles: Collection[str], loss_on_end: bool
) -> tuple[str, np.ndarray]:
    """Return the rendered text of ``turns`` and the ``(start, stop)`` character spans included in the loss."""
    rendered, loss_spans, length = [], [], 0
    for turn in turns:
        header = START + escape(turn["role"]) + SEPARATOR
        body = escape(turn["text"])
        rendered.append(header + body + END)
        start = length + len(header)
        length = length + len(rendered[-1])
        if turn["role"] in loss_roles:
            loss_spans.append((start, length if loss_on_end else start + len(body)))
    return "".join(rendered), np.array(loss_spans, np.int64).reshape(-1, 2)


def _overlap_mask(token_spans: np.ndarray, turn_spans: np.ndarray) -> np.ndarray:
    """Return whether each token overlaps any of ``turn_spans``, which must be sorted and disjoint."""
    n_started = np.searchsorted(turn_spans[:, 0], token_spans[:, 1], side="left")
    n_ended = np.searchsorted(turn_spans[:, 1], token_spans[:, 0], side="right")
    return n_started > n_ended


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a part of its conversation, returning ``conv_id``, a sortable ``turn`` and ``part``."""
    keyed_df = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        struct(
            isnull("turn").alias("is_last"),
            "turn",
            valid_utf8_text("role"),
            valid_utf8_text(),
        ).alias("turn"),
    )
    oversized_keys = checkpoint(
        keyed_df.groupBy("key")
        .count()
        .where(col("count") > turns_per_part)
        .select("key")
    )
    if oversized_keys.isEmpty():
        return keyed_df.selectExpr("key.conv_id", "turn", "0L AS part")
    single_part_df = join_lookup_table(
        keyed_df, oversized_keys, ["key"], "left_anti"
    ).selectExpr("key.conv_id", "turn", "0L AS part")
    # Salt the sort key so that even identical turns are spread across range partitions.
    salted_df = write_scratch(
        join_lookup_table(keyed_df, oversized_keys, ["key"]).withColumn(
            "salt", monotonically_increasing_id()
        )
    )
    numbered_df, _ = with_ordinal(salted_df, ["key", "turn"], "place", "salt")
    multi_part_df = join_lookup_table(
        numbered_df,
        numbered_df.groupBy("key").agg(F.min("place").alias("start")),
        ["key"],
    )
    return single_part_df.union(
        multi_part_df.selectExpr(
            "key.conv_id", "turn", f"(place - start) DIV {turns_per_part}"
        )
    )


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render and tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, the rendered ``text``, its ``input_ids`` and a ``loss_mask`` that covers the
    texts of ``loss_roles``, plus their end tokens if ``loss_on_end`` is set. Each conversation produces one row
    with ``part`` 0, unless it has more than ``turns_per_part`` turns. Longer conversations are split into parts
    that are encoded in parallel; concatenating the parts in order gives exactly the encoding of the whole.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role
    and text. A null role or text is treated as empty. Rows with a null id form a single conversation. Texts of
    any length are encoded in full, and an empty input produces an empty result.
    """

    def encode_row(row: dict) -> dict:
        text, loss_spans = _render_turns(row["turns"], loss_roles, loss_on_end)
        encoding = tokenizer.encode(text, add_special_tokens=False)
        mask = _overlap_mask(np.array(encoding.offsets), loss_spans)
        return row | {"text": text, "input_ids": encoding.ids, "loss_mask": mask}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_size(batch["n_bytes"].to_numpy(), RENDER_BYTES):
                rows = batch.slice(start, stop - start).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [encode_row(row) for row in rows], FORMATTED_SCHEMA
                )

    assigned_df = _assign_parts(turns, turns_per_part)
    grouped_df = assigned_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns"),
        F.sum(octet_length("turn.text")).alias("n_bytes"),
    )
    return map_text_batches(
        grouped_df, encode_batches, from_arrow_schema(FORMATTED_SCHEMA)
    )


def decode_conversations(formatted_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Reconstruct ``turns``, ``loss_text`` and ``formatted_chars`` for each part using only its ids and loss mask."""

    def decode_row(ids: np.ndarray, mask: np.ndarray) -> dict:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        # Segments alternate between excluded from and included in the loss.
        segments = [
            tokenizer.decode(run.tolist(), skip_special_tokens=False)
            for run in np.split(ids, boundaries)
        ]
        text = "".join(segments)
        return {
            "turns": [
                (unescape(role), unescape(body))
                for role, body in _TURN_PATTERN.findall(text)
            ],
            "loss_text": "".join(map(unescape, segments[1::2])),
            "formatted_chars": len(text),
        }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_size(
                batch["input_ids"].value_lengths().to_numpy(), RENDER_BYTES
            ):
                chunk = batch.slice(start, stop - start)
                keys = chunk.select(["conv_id", "part"]).to_pylist()
                rows = [
                    key
                    | decode_row(
                        ids.values.to_numpy(),
                        mask.values.to_numpy(zero_copy_only=False),
                    )
                    for key, ids, mask in zip(
                        keys, chunk["input_ids"], chunk["loss_mask"]
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, DECODED_SCHEMA)

    encoded_df = formatted_df.select("conv_id", "part", "input_ids", "loss_mask")
    return map_text_batches(
        encoded_df, decode_batches, from_arrow_schema(DECODED_SCHEMA)
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        totals["n_turns"] += len(part["turns"])
        totals["loss_chars"] += len(part["loss_text"])
        totals["formatted_chars"] += part["formatted_chars"]
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of ``decode_conversations`` output, to audit formatted data.

    Hashing is sequential, so the parts of each conversation are streamed in order, one at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, DIGEST_SCHEMA)

    sorted_df = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_text_batches(sorted_df, digest_batches, from_arrow_schema(DIGEST_SCHEMA))
