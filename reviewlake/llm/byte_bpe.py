"""Byte-level BPE encoding by dynamic programming over prefixes.

For each prefix of a piece of text there is exactly one token that can end its
encoding.  ``Prefixes`` stores that token per prefix: the encoding is read off
backwards, bytes can be appended without touching what is stored, and an edit
recomputes only the prefixes behind it.  A token may follow another if the two
byte strings joined are encoded as just these two tokens, a fact that is
looked up once per pair.

Texts are cut by the split pattern, and each match is encoded on its own.
Frequent pieces are remembered, so the programme runs once per distinct piece.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import text_or_empty

SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED = 600_000
# What one encoder keeps; each Python worker has its own, two for each core.
CHUNKS, PIECES = 800_000, 400_000
BATCH_TEXTS = 500
ID = np.dtype("u4")


@lru_cache(maxsize=1)
def tokens_by_rank(path: str) -> dict[int, bytes]:
    """The tokens of a ``.tiktoken`` file, all that decoding needs."""
    rows = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in rows}


def decode(tokens: dict[int, bytes], ids: np.ndarray) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that few results are in memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(start, BATCH_TEXTS)


class Vocabulary:
    """Tokens and ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str) -> None:
        self.tokens = tokens_by_rank(path)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.longest = max(map(len, self.ranks))
        # Finds all tokens that end at each byte; its letters stand for bytes.
        self.endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.made_of: dict[int, tuple[int, int] | None] = {}

    def merged(self, data: bytes, before: int = 1 << 32) -> list[int]:
        """The encoding of a short string by merging its lowest-ranked pairs,
        as far as their rank is below ``before``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 32), i) for i in range(len(parts) - 1))
            if rank >= before:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte."""
        if token not in self.made_of:
            data = self.tokens[token]
            self.made_of[token] = tuple(self.merged(data, token)) if len(data) > 1 else None
        return self.made_of[token]

    def may_follow(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 2 * REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever joins the two tokens.

        Merges happen in the order of rank, equal ones from the left.  Going
        back in time, the parts that touch at the border are undone one by one;
        each two that touched must not have merged before one of them was
        merged away from the border.
        """
        left_until = right_until = 1 << 32
        while True:
            rank = self.ranks.get(self.tokens[left] + self.tokens[right], 1 << 32)
            if rank < left_until and rank <= right_until and rank < 1 << 32:
                return False
            left_parts, right_parts = self.halves(left), self.halves(right)
            if left_parts and (not right_parts or left > right):
                left_until, left = left, left_parts[1]
            elif right_parts:
                right_until, right = right, right_parts[0]
            else:
                return True


class Prefixes:
    """A byte string with the last token of each of its prefixes and its length."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last, self.lengths = vocabulary, b"", [-1], [0]
        self.append(data)

    def append(self, more: bytes) -> None:
        last, lengths = self.last, self.lengths
        known, may_follow = self.vocabulary.pairs.get, self.vocabulary.may_follow
        done, self.data = len(self.data), self.data + more
        seen = max(0, done + 1 - self.vocabulary.longest)
        for at, (token, length) in self.vocabulary.endings.iter(self.data[seen:].decode("latin-1")):
            end = seen + at + 1
            if end <= done:
                continue
            if length < end:
                pair = last[end - length], token
                follows = known(pair)
                if not (follows or (follows is None and may_follow(*pair))):
                    continue
            last.append(token)
            lengths.append(length)
            done = end
        if len(last) != len(self.data) + 1:
            raise ValueError("some prefix has no last token; the vocabulary lacks a byte")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of bytes ``start`` to ``end``; what lies before
        ``start`` is not encoded again."""
        tail = self.data[end:]
        self.data, self.last, self.lengths = self.data[:start], self.last[: start + 1], self.lengths[: start + 1]
        self.append(new + tail)

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= self.lengths[end]
        return found[::-1]


class _LooseSpace(Exception):
    """White space that a split at single spaces would tear apart."""


class Recent(dict):
    """Results of a function.  When ``limit`` are held, those used since half of
    them were new stay."""

    def __init__(self, compute: Callable[[str], bytes], limit: int = REMEMBERED) -> None:
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class SpacedChunks(Recent):
    """Ids (as bytes) of what lies between single spaces, with the space
    before it.  The split pattern never joins such chunks, so they can be
    remembered whole."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = REMEMBERED) -> None:
        super().__init__(self.spaced, limit)
        self.encode_chunk = encode

    def spaced(self, chunk: str) -> bytes:
        if chunk.strip() != chunk or not chunk:
            raise _LooseSpace
        return self.encode_chunk(" " + chunk)

    def ids(self, text: str) -> bytes:
        first, *others = text.split(" ")
        try:
            if others and (not first or first[-1].isspace()):
                raise _LooseSpace
            return self.encode_chunk(first) + b"".join([self[chunk] for chunk in others])
        except _LooseSpace:
            return self.encode_chunk(text)


class Encoder:
    def __init__(self, path: str) -> None:
        self.vocabulary = Vocabulary(path)
        self.pieces = Recent(self.piece, PIECES)
        self.chunks = SpacedChunks(self.by_pieces, CHUNKS)

    def piece(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.vocabulary.ranks.get(data)
        found = [rank] if rank is not None else Prefixes(self.vocabulary, data).ids()
        return array("I", found).tobytes()

    def by_pieces(self, text: str) -> bytes:
        pieces = SPLIT_PATTERN.findall(text)
        if len(pieces) == 1:  # remembered as a chunk
            return self.piece(text)
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.chunks.ids(text), ID)

    def decode(self, ids: np.ndarray) -> bytes:
        return decode(self.vocabulary.tokens, ids)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept for its later tasks."""
    return Encoder(path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text; a null text counts as
    empty and gives no ids.  Text that looks like a special token is ordinary
    text.  ``ranks_path`` names a ``.tiktoken`` file on every machine."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks_path)
        for batch in small_batches(batches):
            found = [own.encode(t.as_py()) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)])
            ids = pa.array(np.concatenate([np.empty(0, ID), *found]).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_documents`` with the bytes their ids stand for in
    ``decoded``."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_by_rank(ranks_path)
        for batch in small_batches(batches):
            texts = [decode(tokens, ids.values.to_numpy()) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"]
            )

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.select("doc_id", "token_ids").schema)
    return encoded.select("doc_id", F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids")).mapInArrow(
        decoded, f"{columns}, decoded binary"
    )
