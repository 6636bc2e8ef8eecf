"""Packing token sequences by vector bin packing.

A sequence is limited in three ways at once: tokens, segments, and tokens that
bear loss.  The next example to place is the one whose demands have the
largest dot product with what the open sequence still has free, each measured
as a share of its limit.

Each task packs the documents it reads, block by block, so nothing is
shuffled and a task that is run again gives complete sequences of its own.
Text may be cut anywhere: whole sequences are cut off long documents first,
and when no remaining example fits, one is cut to fill the gap.  Only the last
sequence of a block can stay short.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from reviewlake.llm.byte_bpe import ID, SPLIT_PATTERN, SpacedChunks
from reviewlake.llm.tables import text_or_empty

BLOCK_EXAMPLES = 1024
TASK_SEQUENCES = 1 << 36


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Placed:
    example: int
    start: int
    length: int


def pack(tokens: np.ndarray, loss_tokens: np.ndarray, limits: Limits, cut: bool = False) -> list[list[Placed]]:
    """Sequences of examples, each within all limits.

    ``cut`` allows an example to be split where a sequence would otherwise
    stay short; it asks for all tokens to bear loss, as in plain text.  An
    example that breaks a limit by itself is refused unless it may be cut.
    """
    if cut and not np.array_equal(tokens, loss_tokens):
        raise ValueError("only examples whose tokens all bear loss can be cut")
    room = min(limits.tokens, limits.loss_tokens)
    if not cut and ((tokens > limits.tokens) | (loss_tokens > limits.loss_tokens)).any():
        raise ValueError("an example is larger than a sequence")
    caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    need = np.column_stack([tokens, np.ones_like(tokens), loss_tokens]).astype(float)
    starts, left, sequences = np.zeros(len(tokens), int), np.ones(len(tokens), bool), []
    while left.any():
        free, sequence = caps.copy(), []
        while left.any() and free[1] >= 1:
            fits = left & (need <= free).all(axis=1)
            if fits.any():
                gain = np.where(fits, (need / caps) @ (free / caps), -1.0)
                i = int(gain.argmax())
                length, left[i] = int(need[i, 0]), False
            elif cut and min(free[0], free[2]) >= 1:
                i = int(np.where(left, need[:, 0], -1).argmax())
                length = int(min(free[0], free[2], room))
                need[i, 0] -= length
                need[i, 2] -= length
            else:
                break
            sequence.append(Placed(i, int(starts[i]), length))
            starts[i] += length
            free -= (length, 1, length if cut else loss_tokens[i])
        sequences.append(sequence)
    return sequences


class FileEncoder:
    """Ids as the ``tokenizers`` library gives them for a byte-level BPE file,
    special tokens in the text included."""

    def __init__(self, path: str) -> None:
        model = json.loads(Path(path).read_text())
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in model["model"]["vocab"].items() if token not in special
        }
        self.special = list(special)
        self.library = tiktoken.Encoding(
            "file", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens=special
        )
        self.chunks = SpacedChunks(lambda text: np.array(self.library.encode_ordinary(text), ID).tobytes())

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.library.encode(text, allowed_special="all"), ID)
        return np.frombuffer(self.chunks.ids(text), ID)


@lru_cache(maxsize=1)
def file_encoder(path: str) -> FileEncoder:
    return FileEncoder(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, limits: Limits | None = None) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: doc_id; start and length of the piece in the document's ids;
    token_ids (little-endian unsigned 32-bit integers); doc_tokens, the
    document's length with its closing ``end_id``; sequence_id and offset, the
    piece's place.  A null text counts as empty and is packed as ``end_id``
    alone; repeated rows are packed each.
    """
    limits = limits or Limits()
    room = min(limits.tokens, limits.loss_tokens)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, next_id = file_encoder(tokenizer_path), TaskContext.get().partitionId() * TASK_SEQUENCES
        rest: list[tuple] = []
        rows: list[tuple] = []

        def close() -> None:
            """Pack the examples that wait."""
            nonlocal next_id
            sizes = np.array([len(tail) for _, tail, _, _ in rest])
            for sequence in pack(sizes, sizes, limits, cut=True):
                offset = 0
                for p in sequence:
                    doc_id, tail, start, total = rest[p.example]
                    add(doc_id, tail[p.start : p.start + p.length], start + p.start, total, offset)
                    offset += p.length
                next_id += 1
            rest.clear()

        def add(doc_id, piece: np.ndarray, start: int, total: int, offset: int) -> None:
            rows.append((doc_id, start, len(piece), piece.tobytes(), total, next_id, offset))

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.append(own.encode(text.as_py()), np.array([end_id], ID))
                whole = len(ids) // room * room
                for start in range(0, whole, room):
                    add(doc_id.as_py(), ids[start : start + room], start, len(ids), 0)
                    next_id += 1
                if whole < len(ids):
                    rest.append((doc_id.as_py(), ids[whole:].copy(), whole, len(ids)))
                if len(rest) == BLOCK_EXAMPLES:
                    close()
                    yield taken()
        if rest:
            close()
        if rows:
            yield taken()

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        packed,
        f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )


def pack_examples(examples: DataFrame, limits: Limits | None = None) -> DataFrame:
    """``examples`` with sequence_id and offset, each example's place.

    Takes ``token_ids`` and ``loss_mask`` (arrays of one length; null counts as
    empty), as chat formatting gives them, and keeps all columns.  Examples are
    never cut: one that breaks a limit by itself stays, with a null place.
    """
    limits = limits or Limits()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * TASK_SEQUENCES
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_EXAMPLES):
                block = batch.slice(first, BLOCK_EXAMPLES)
                tokens = np.array([len(t.values) if t.is_valid else 0 for t in block.column("token_ids")])
                loss = np.array([m.values.true_count if m.is_valid else 0 for m in block.column("loss_mask")])
                fits = np.flatnonzero((tokens <= limits.tokens) & (loss <= limits.loss_tokens))
                ids, offsets = [None] * len(tokens), [None] * len(tokens)
                for sequence in pack(tokens[fits], loss[fits], limits):
                    offset = 0
                    for p in sequence:
                        ids[fits[p.example]], offsets[fits[p.example]] = next_id, offset
                        offset += p.length
                    next_id += 1
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                    [*block.schema.names, "sequence_id", "offset"],
                )

    schema = StructType([*examples.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())
    return examples.mapInArrow(packed, schema)
