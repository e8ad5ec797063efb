"""Encoding texts into the word pieces of a given model, and back.

A merge-based model leaves just one valid last piece for each beginning of a
text: the one whose boundary with the piece before it stays when the model
splits the two together. So a search along the text keeps one way back from
each boundary, and only boundaries that a further piece can start from. As soon
as all ways from them lead over one boundary, the pieces before it are final.
The ids are those of the model itself.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Characters of the words whose pieces a worker remembers; with their pieces they take about ten times as many bytes.
REMEMBERED = 1 << 22
#: Pairs of pieces that a worker remembers.
PAIRS = 1 << 19
#: How many first characters of a word lead to a remembered state of the search, and how many such states a worker keeps.
BEGINNING = 6
BEGINNINGS = 1 << 16
#: The pattern of a text that must stay whole.
WHOLE = "(?s).+"


class Pieces(NamedTuple):
    """A vocabulary: the id of each piece, the bytes that each id stands for, the first single byte's id, the longest piece, the pattern of stretches that no piece goes beyond, and the stored model."""

    ids: dict[str, int]
    texts: list[bytes]
    first_byte: int
    longest: int
    stretch: str
    model: bytes


def load(path: str) -> Pieces:
    """Read a merge-based SentencePiece model that has pieces for single bytes."""
    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    single = [i for i in range(n) if model.is_byte(i)]
    plain = {names[i]: i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    texts = [name.replace(SPACE, " ").encode() if name in plain else b"" for name in names]
    for value, i in enumerate(single):
        texts[i] = bytes([value])
    return Pieces(plain, texts, single[0], max(map(len, plain)), stretch_pattern(plain), model.serialized_model_proto())


def stretch_pattern(names: Iterable[str]) -> str:
    """Where a text can be cut so that no piece lies across: before a space, around line ends, and after a letter that no piece has before the next sign."""
    if any(SPACE in name.lstrip(SPACE) for name in names):
        return WHOLE
    pairs = {(a, b) for name in names for a, b in zip(name, name[1:])}
    after = regex.escape("".join(sorted({b for a, b in pairs if a.isalpha() and not b.isalpha()})), special_only=False)
    apart = "".join(c for c in "\n\r\t" if not any(c in name for name in names))
    other = rf"[^{SPACE}\p{{L}}{apart}]*\p{{L}}*"
    more = f"(?:[{after}]{other})*" if after else ""
    return (f"[{apart}]+|" if apart else "") + f"(?!\\Z){SPACE}*{other}{more}"


class Encoder:
    """Encodes texts, remembering the pieces of words it has seen, up to a bound."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.model = pieces, SentencePieceProcessor(model_proto=pieces.model)
        self.stretches = regex.compile(pieces.stretch)
        self.words = re.compile(WHOLE if pieces.stretch == WHOLE else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self.begun: dict[str, list[tuple[int, int]]] = {}
        self.size = 0
        self.pairs: dict[int, bool] = {}

    def stays(self, left: int, right: int, text: str) -> bool:
        """Whether the model splits the text of two pieces into just these. A line end before it is a piece of its own and keeps the text from being taken as the start of a word."""
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        found = self.pairs[left << 32 | right] = self.model.encode("\n" + text)[2:] == ([left, right] if left >= 0 else [right])
        return found

    def split(self, text: str) -> list[int]:
        """The pieces of a text. Characters in no piece are spelt in bytes, and no other piece goes beyond them.

        The ways back from the first boundaries depend on nothing after them, so texts that begin alike share them.
        """
        ids, longest, find, known = [], self.pieces.longest, self.pieces.ids.get, self.pairs.get
        done = 0  # the last final boundary
        begun = self.begun.get(text[:BEGINNING])
        back = begun.copy() if begun else [(0, -1)]  # for each boundary from there on: where its last piece starts, and that piece
        for end in range(len(back), len(text) + 1):
            found = None
            for start in range(end - 1, max(done, end - longest) - 1, -1):
                piece = find(text[start:end])
                if piece is not None:
                    before, left = back[start - done]
                    stays = known(left << 32 | piece)
                    if stays or (stays is None and self.stays(left, piece, text[before:end])):
                        found = start, piece
                        break
            if found is None:  # the character before this boundary is in no piece
                ids += self.way(back, end - 1, done)
                ids += (self.pieces.first_byte + b for b in text[end - 1].encode("utf-8", "replace"))
                done, back = end, [(end, -1)]
                continue
            back.append(found)
            if len(back) > 4 * longest:
                open_ = set(range(end - longest + 1, end + 1))
                while len(open_) > 1:
                    last = max(open_)
                    open_.remove(last)
                    open_.add(back[last - done][0])
                meeting = open_.pop()
                if meeting > done:
                    ids += self.way(back, meeting, done)
                    back, done = back[meeting - done :], meeting
        if begun is None and done == 0 and len(text) >= BEGINNING:
            if len(self.begun) >= BEGINNINGS:
                self.begun.clear()
            self.begun[text[:BEGINNING]] = back[: BEGINNING + 1]
        return ids + self.way(back, len(text), done)

    @staticmethod
    def way(back: list[tuple[int, int]], end: int, done: int) -> list[int]:
        """The pieces between the last final boundary and `end`."""
        own = []
        while end > done:
            end, piece = back[end - done]
            own.append(piece)
        return own[::-1]

    def word(self, word: str) -> bytes:
        """The ids of a word with all signs around it, which are found for each stretch by itself."""
        parts = self.stretches.findall(word)
        if len(parts) > 1:
            known = self.known.get
            found = b"".join([known(part) or self.word(part) for part in parts])
        else:
            found = array("i", self.split(word)).tobytes()
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        self.size += len(word) + 8
        self.known[word] = found
        return found

    def __call__(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers. A space is put before it. If it has the sign that stands for spaces, that sign is spelt in bytes."""
        if not text:
            return b""
        if SPACE in text:
            sign = np.array([self.pieces.first_byte + b for b in SPACE.encode()], np.int32).tobytes()
            parts = [("" if i else SPACE) + part.replace(" ", SPACE) for i, part in enumerate(text.split(SPACE))]
            return sign.join(self.spelt(part) for part in parts)
        return self.spelt(SPACE + text.replace(" ", SPACE))

    def spelt(self, text: str) -> bytes:
        known = self.known.get
        return b"".join([known(w) or self.word(w) for w in self.words.findall(text)])


def joined(ids: list[int], texts: list[bytes]) -> str:
    """The text that the ids stand for."""
    return b"".join(map(texts.__getitem__, ids))[1:].decode("utf-8", "replace")


def encoded(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and ids: the piece ids of the whole text. Null stays null, an empty text has no ids, and other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Pieces(*shared.value))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [None if t is None else encoder(t) for t in part["text"].to_pylist()]
                ends = np.cumsum([0, *(len(f or b"") // 4 for f in found)])
                bounds = pa.array(ends.astype(np.int32), mask=np.array([*(f is None for f in found), False]))
                ids = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(f or b"" for f in found), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id, ids and the text that they stand for. Null ids give a null text."""
    shared = rows.sparkSession.sparkContext.broadcast(pieces.texts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [joined(i.values.to_numpy().tolist(), shared.value) if i.is_valid else None for i in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
