"""SentencePiece ids of whole texts and back, for byte-pair models with byte fallback.

The encoder finds ids without merging anything. For each place in a word there is
just one piece that can end the ids of everything before it. An automaton lists the
pieces that end there, and the one that may follow its predecessor is the right one.
From the end of the word, these last pieces lead back to its start. Time grows with
the length of a word, whatever it holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from feira.llm.batches import annotate

SPACE = "▁"
#: A word with the white space before it, or white space at the end. No piece reaches from one into the next.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Bytes of remembered words after which an encoder starts anew (a word also takes some 200 bytes of overhead).
CACHE_BYTES = 48 << 20


class Pieces:
    """The pieces of a model, how each is merged, and which may stand next to each other.

    ``rank`` is a piece's place in the order of merges (single characters come first),
    and ``parts`` has the two pieces that each longer piece is merged from.
    """

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in every if i not in special}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or len(self.bytes) != 256:
            raise ValueError(f"{path} needs byte fallback, and no piece may hold white space after other characters")
        self.written = [model.id_to_piece(i).replace(SPACE, " ").encode() if i not in special else b"" for i in every]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.written[self.unknown] = " ⁇ ".encode()
        self.plain = {self.unknown, *self.bytes.values()}  # a space that these begin with is part of the text

        merged = sorted((p for p in self.ids if len(p) > 1), key=lambda p: (-model.get_score(self.ids[p]), len(p)))
        self.rank = {p: -inf for p in self.ids if len(p) == 1}
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in merged:
            cuts = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            found = next((c for c in cuts if c[0] in self.rank and c[1] in self.rank and self.may_meet(*c)), None)
            if found:  # otherwise no text ever leads to this piece
                self.parts[piece] = found
                self.rank[piece] = -model.get_score(self.ids[piece])
        self.may_follow = lru_cache(1 << 17)(self.may_meet)
        self.automaton = ahocorasick.Automaton()
        for piece in self.parts:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()

    def may_meet(self, left: str, right: str) -> bool:
        """Whether the merges of two neighbours stay apart, so that both stand in the result.

        Merges are undone from the last to the first. At each step the pieces on both
        sides of the border stood there at the same time. If they could be merged, and
        that merge came before the next ones on either side, it would have been taken.
        Of equal merges, the left one comes first.
        """
        left_until = right_until = inf
        while True:
            merge = self.rank.get(left + right)
            if merge is not None and merge < left_until and merge <= right_until:
                return False
            if right in self.parts and (left not in self.parts or self.rank[right] >= self.rank[left]):
                right_until, right = self.rank[right], self.parts[right][0]
            elif left in self.parts:
                left_until, left = self.rank[left], self.parts[left][1]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with its white space written as ``SPACE``."""
        last = ["", *word]  # for each place, the last piece before it: a single character unless a longer one fits
        may_follow, found = self.may_follow, 0
        for at, (piece, size) in self.automaton.iter(word):
            if at != found:
                before = last[at + 1 - size]
                if not before or may_follow(before, piece):
                    last[at + 1] = piece
                    found = at
        out, at, ids = [], len(word), self.ids
        while at:
            piece = last[at]
            if piece in ids:
                out.append(ids[piece])
            else:  # a character that no piece has
                out += [self.bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return out[::-1]

    def decode(self, ids: Iterable[int]) -> bytes:
        """UTF-8 text of ids: begin and end ids give nothing, and bytes that form no character a mark each."""
        ids = list(ids)
        text = b"".join(map(self.written.__getitem__, ids))
        first = next((i for i in ids if self.written[i]), self.unknown)
        if first not in self.plain and text.startswith(b" "):  # the one put before the text
            text = text[1:]
        try:
            text.decode()
        except UnicodeDecodeError:
            text = text.decode(errors="mark-each-byte").encode()
        return text


def _mark_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class Encoder(dict):
    """Encodes texts word by word, each distinct word once. It maps a word to its number."""

    def __init__(self, path: str):
        import codecs

        codecs.register_error("mark-each-byte", _mark_each_byte)
        super().__init__()
        self.pieces = Pieces(path)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[list[int]] = []
        self.held = 0
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(self.pieces.encode_word(word))
        self.held += 200 + len(word) + 4 * len(self.new[-1])
        return number

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Ids of each text, between the model's begin and end ids."""
        if self.held > CACHE_BYTES:
            self.forget()
        words = [WORD.findall(SPACE + t.decode().replace(" ", SPACE)) if t else [] for t in texts]
        numbers = [np.fromiter(map(self.__getitem__, w), np.int64, len(w)) for w in words]
        if self.new:
            sizes = np.fromiter(map(len, self.new), np.int64, len(self.new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(self.new), np.int32, int(sizes.sum()))])
            self.new = []
        return [self._between_marks(n) for n in numbers]

    def _between_marks(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        firsts = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.starts[numbers] - firsts, sizes) + np.arange(sizes.sum())]
        return np.concatenate([[self.pieces.begin], ids, [self.pieces.end]]).astype("<u4")


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This Python worker's encoder for a model file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def encode(docs: DataFrame, model: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``piece_ids``, the ids of each whole text as little-endian unsigned 32-bit integers.

    Each text stands between the begin and end ids. Null texts count as empty and
    have these two only. Rows keep their place and number, and ``keep`` names the
    columns of ``docs`` to return (all by default; one named ``piece_ids`` is replaced).
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "piece_ids"]

    def make():
        words = encoder(model)
        return lambda texts: [[ids.tobytes() for ids in words.encode(texts)]]

    return annotate(docs, text_col, keep, [StructField("piece_ids", BinaryType())], make)


def decode(ids: DataFrame, model: str, ids_col: str = "piece_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that ids in the form of :func:`encode` stand for; null for null ids."""
    keep = [c for c in (ids.columns if keep is None else keep) if c != "decoded"]

    def make():
        pieces = encoder(model).pieces

        def texts(rows):
            found = [None if r is None else pieces.decode(np.frombuffer(r, "<u4").tolist()) for r in rows]
            return [pa.array(found, pa.binary()).cast(pa.string())]

        return texts

    return annotate(ids, ids_col, keep, [StructField("decoded", StringType())], make)


def round_trip(docs: DataFrame, model: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each whole text; add the number of ids and the hashes of the ids and of the text got back.

    The new columns are ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (lower-case
    hexadecimal); columns of ``docs`` with these names are replaced. Null texts count as
    empty. Ids and texts stay in their task, so rows with very long texts move nothing.
    """
    added = ["n_tokens", "ids_sha256", "decoded_sha256"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]

    def make():
        words = encoder(model)

        def sums(texts):
            ids = words.encode(texts)
            return [
                [len(i) for i in ids],
                [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
                [hashlib.sha256(words.pieces.decode(i.tolist())).hexdigest() for i in ids],
            ]

        return sums

    types = [LongType(), StringType(), StringType()]
    return annotate(docs, text_col, keep, [StructField(n, t) for n, t in zip(added, types)], make)
