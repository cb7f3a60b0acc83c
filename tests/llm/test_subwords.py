"""SentencePiece ids and texts: the same as the library's."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from feira.llm import subwords


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def texts(library):
    """Texts made up of pieces, white space, repeated characters and rare ones."""
    rng = random.Random(3)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    yield from ["", " ", "  a  b ", "▁a ▁", "<s>a</s> <0x41> <unk>", "\x00\r\n\t x", "\U0001fae8é é", "x" * 30_000, " " * 5000]
    for _ in range(3000):
        yield "".join(rng.choice(pieces) for _ in range(rng.randint(1, 6)))
        yield "".join(rng.choice("aehrst n") for _ in range(rng.randint(1, 30)))
        yield "".join(rng.choice(" \n▁ab") for _ in range(rng.randint(1, 40)))
        yield "".join(chr(rng.choice([rng.randint(1, 0x2FFF), rng.randint(0x10000, 0x1FFFF)])) for _ in range(6))


def test_ids_are_those_of_the_library(model, library):
    encoder, rows = subwords.Encoder(model), list(texts(library))
    found = encoder.encode([t.encode() for t in rows])
    for text, ids, expected in zip(rows, found, library.encode(rows, add_bos=True, add_eos=True)):
        assert ids.tolist() == expected, text[:80]
        assert encoder.pieces.decode(expected).decode() == library.decode(expected)


def test_forgetting_words_changes_nothing(model, library, monkeypatch):
    monkeypatch.setattr(subwords, "CACHE_BYTES", 500)
    encoder = subwords.Encoder(model)
    for text in ["one two three", "four five six", "one six"] * 2:
        assert encoder.encode([text.encode()])[0].tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert len(encoder) < 6


def test_decoding_any_ids(model, library):
    pieces, rng = subwords.encoder(model).pieces, random.Random(5)
    for _ in range(3000):
        ids = [rng.choice([rng.randint(0, 300), rng.randint(0, 31_999)]) for _ in range(rng.randint(0, 6))]
        assert pieces.decode(ids).decode() == library.decode(ids), ids


def test_tables(docs, odd, none, model, library):
    encoded = subwords.encode(docs, model)
    assert encoded.columns == [*docs.columns, "piece_ids"]
    for row in subwords.decode(encoded, model).collect():
        ids = np.frombuffer(row.piece_ids, "<u4").tolist()
        assert ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == (row.text or "")
    assert subwords.encode(none, model).count() == 0
    assert sorted(r.n_tokens for r in subwords.round_trip(odd, model).where("text IS NULL OR text = ''").collect()) == [2, 2, 2]
    assert subwords.round_trip(odd, model).count() == odd.count()
