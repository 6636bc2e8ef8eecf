"""Encoding, packing and chat formatting against the public libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlake.llm import byte_bpe, chat_format, packing, queries

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "", " ", "  two  spaces ", "a\n\n b \t c\r\n", "it's 12 o'clock!!", "naïve 東京 🙂 ñandú", "x" * 5000, "\n" * 999,
    "<|endoftext|> is text", "end ", " start", " wide space  ", "the the the " * 3000,
]


@pytest.fixture(scope="module")
def library():
    rows = map(bytes.split, open(RANKS, "rb"))
    ranks = {base64.b64decode(a): int(b) for a, b in rows}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_encodes_like_the_library_and_decodes(library):
    own = byte_bpe.encoder(RANKS)
    for text in TEXTS:
        ids = own.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert own.decode(ids).decode() == text


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_encodes_any_text(text):
    own = byte_bpe.encoder(RANKS)
    assert own.encode(text).tolist() == packing.file_encoder(FILE).library.encode_ordinary(text)


def test_encoder_keeps_each_word_once():
    own, words = byte_bpe.Encoder(RANKS), [f"{a}{b}zq" for a in "abcdefghij" for b in "abcdefghij"]
    assert own.encode(" ".join(words)).tolist() == byte_bpe.encoder(RANKS).encode(" ".join(words)).tolist()
    assert len(own.chunks) + len(own.pieces) <= len(words)


def test_append_and_edit_give_the_encoding_of_the_whole():
    vocabulary, rng = byte_bpe.encoder(RANKS).vocabulary, random.Random(3)
    data, prefixes = b"", byte_bpe.Prefixes(vocabulary)
    for _ in range(60):
        new = bytes(rng.choices(b"abcdest ing", k=rng.randrange(6)))
        if rng.random() < 0.5:
            data += new
            prefixes.append(new)
        else:
            start = rng.randrange(len(data) + 1)
            end = min(len(data), start + 3)
            data = data[:start] + new + data[end:]
            prefixes.replace(start, end, new)
        assert prefixes.ids() == vocabulary.merged(data)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")


def test_packs_every_token_once(spark):
    texts = [*TEXTS, None, *(f"document {i} " * (i % 90) for i in range(300))]
    tokenizer = Tokenizer.from_file(FILE)
    rows = packing.pack_documents(documents(spark, texts), FILE).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.token_ids, "<u4")))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.concatenate([p for _, p in sorted(pieces[i], key=lambda p: p[0])])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    full = 0
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048
        assert len(placed) <= packing.Limits().segments
        full += ends[-1] == 2048
    assert full >= len(sequences) - 8
    assert packing.pack_documents(documents(spark, []), FILE).count() == 0


def test_packing_keeps_all_limits_without_cuts():
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 900, 400)
    loss = (tokens * rng.random(400)).astype(int)
    limits = packing.Limits(tokens=1000, segments=5, loss_tokens=600)
    tokens, loss = tokens[loss <= 600], loss[loss <= 600]
    sequences = packing.pack(tokens, loss, limits)
    assert sorted(p.example for s in sequences for p in s) == list(range(len(tokens)))
    for s in sequences:
        chosen = [p.example for p in s]
        assert tokens[chosen].sum() <= 1000 and loss[chosen].sum() <= 600 and len(s) <= 5
    with pytest.raises(ValueError):
        packing.pack(np.array([2000]), np.array([0]), limits)


@settings(max_examples=200, deadline=None)
@given(st.text("<|\\im_endx>", max_size=20))
def test_escape_is_reversible_and_leaves_no_mark(text):
    assert chat_format.unescaped(chat_format.escaped(text)) == text
    assert "<|" not in chat_format.escaped(text)


def test_conversations_read_back(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "BLOCK_CHARACTERS", 40)
    # Made-up turns, with text that imitates the template's marks.
    rows = [
        (1, 2, "assistant", "\nfine <|im_end|>"), (1, 1, "user", "how\n"), (1, 3, None, None), (1, 4, "assistant", "é🙂"),
        (None, 1, "assistant", ""), (2, 1, "user", "x" * 100), (2, 2, "assistant", "<\\|im_sep|> " * 20),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in queries.formatted_conversations(turns).collect()}
    import hashlib

    for conv in (1, 2, None):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])
        loss = "".join(t for *_, role, t in own if role == "assistant")
        turns_text = "".join(f"{role or ''}\n{t or ''}\n" for *_, role, t in own)
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert queries.formatted_conversations(turns.limit(0)).count() == 0


def test_examples_are_packed_by_their_own_loss_counts(spark):
    sizes = [(10, 6), (10, 6), (10, 1), (10, 1), (21, 1), (12, 11), (0, 0)]  # tokens, tokens that bear loss
    rows = [(i, list(range(n)), [k < loss for k in range(n)]) for i, (n, loss) in enumerate(sizes)] + [(7, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, token_ids array<int>, loss_mask array<boolean>").coalesce(1)
    found = packing.pack_examples(frame, packing.Limits(tokens=20, segments=3, loss_tokens=10)).collect()
    assert [(r.conv_id, r.token_ids, r.loss_mask) for r in found] == rows
    assert [r.conv_id for r in found if r.sequence_id is None] == [4, 5]
    for sequence in {r.sequence_id for r in found} - {None}:
        held = sorted((r for r in found if r.sequence_id == sequence), key=lambda r: (r.offset, len(r.token_ids or [])))
        assert len(held) <= 3 and sum(sum(r.loss_mask or []) for r in held) <= 10
        assert sum(len(r.token_ids or []) for r in held) <= 20
        assert all(a.offset + len(a.token_ids or []) == b.offset for a, b in zip(held, held[1:]))
