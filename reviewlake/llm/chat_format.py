"""Conversations as training text with a loss mask on the assistant's words.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each turn.
Its marks are single tokens, so no token reaches over the edge of a text.
Inside roles and texts, ``<|`` gets a backslash between its characters (one
more if there are some already); nothing in a text can then be read as a mark,
and taking one backslash away gives the text back.

A conversation is rendered, encoded once with character offsets, and a token
bears loss if its span lies in one of the assistant's texts, which a binary
search over the sorted text spans tells.  Rows are streamed in order.  A
conversation that outgrows ``BLOCK_CHARACTERS`` continues in further blocks cut
between turns, which gives the same tokens and bounds the memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)
BLOCK_CHARACTERS = 1 << 20
BLOCKS_AT_ONCE = 64


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@lru_cache(maxsize=1)
def tokenizer(path: str) -> Tokenizer:
    own = Tokenizer.from_file(path)
    own.add_special_tokens([START, MIDDLE, END])
    return own


def loss_mask(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens lie in a text span; spans are sorted and apart."""
    if not len(starts) or not len(offsets):
        return np.zeros(len(offsets), bool)
    span = np.minimum(np.searchsorted(ends, offsets[:, 0], side="right"), len(ends) - 1)
    return (starts[span] <= offsets[:, 0]) & (offsets[:, 1] <= ends[span])


def encoded(turns: list[tuple[str, str]], own: Tokenizer) -> tuple[str, list[int], np.ndarray]:
    """The rendered turns, their ids and the loss mask."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, text = START + escaped(role) + MIDDLE, escaped(text)
        if role == "assistant" and text:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(text))
        parts.append(head + text + END)
        at += len(parts[-1])
    rendered = "".join(parts)
    found = own.encode(rendered, add_special_tokens=False)
    offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
    return rendered, found.ids, loss_mask(offsets, np.array(starts), np.array(ends))


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Blocks of rendered conversations: conv_id, block (from 0), formatted,
    token_ids and loss_mask.

    Takes conv_id, turn, role and text.  Turns are ordered by turn; where one is
    repeated, by role and text.  A null role or text counts as empty, and rows
    without conv_id are one conversation.  A conversation's blocks follow each
    other in one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows = tokenizer(tokenizer_path), []
        current, block, size, held = None, 0, 0, []

        def taken() -> pa.RecordBatch:
            ids, blocks, texts, tokens, masks = zip(*rows, strict=True)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(blocks, pa.int64()), pa.array(texts),
                 pa.array(tokens, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                ["conv_id", "block", "formatted", "token_ids", "loss_mask"],
            )

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]
            for conv_id, role, text in zip(*columns, strict=True):
                if held and (conv_id != current or size >= BLOCK_CHARACTERS):
                    rows.append((current, block, *encoded(held, own)))
                    block, size, held = (block + 1 if conv_id == current else 0), 0, []
                    if len(rows) == BLOCKS_AT_ONCE:
                        yield taken()
                current = conv_id
                held.append((role, text))
                size += len(text)
        if held:
            rows.append((current, block, *encoded(held, own)))
        if rows:
            yield taken()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, f"conv_id {kind}, block long, formatted string, token_ids array<int>, loss_mask array<boolean>")
    )


def read_back(blocks: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of what ``format_conversations`` wrote, one row for each
    conversation: the turns parsed from the text, and the text whose tokens
    bear loss decoded from the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows, state = tokenizer(tokenizer_path), [], None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] == 0:
                    if state:
                        rows.append(_closed(state))
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in TURN.findall(row["formatted"]):
                    state[1] += 1
                    state[2].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                for text in _loss_texts(row["token_ids"], np.array(row["loss_mask"], bool), own):
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(row["formatted"])
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _schema(batch, names))
                rows = []
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(names, _closed(state), strict=True))], _schema(batch, names))

    kind = blocks.schema["conv_id"].dataType.simpleString()
    return blocks.mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _closed(state: list) -> list:
    return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in state]


def _schema(batch: pa.RecordBatch, names: list[str]) -> pa.Schema:
    types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.schema(list(zip(names, types, strict=True)))


def _loss_texts(ids: list[int], mask: np.ndarray, own: Tokenizer) -> Iterator[str]:
    """The text of each unbroken run of tokens that bear loss."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    for start, end in edges.reshape(-1, 2):
        yield unescaped(own.decode(ids[start:end], skip_special_tokens=False))
