"""Countable properties of texts that quality filters go by."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from circulation.llm.rolling import Prefix, Texts, byte_codes, mix, slices, window_mask, words

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_fresh_words", "n_echoes", "n_capitals", "n_digits", "n_letters", "n_marks"]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def again(codes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code, whether its text holds it more than once; and whether this is its first place in sorted order."""
    key = mix(codes ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    new = np.r_[True, key[order][1:] != key[order][:-1]][: len(key)]
    repeated, first = np.zeros(len(key), bool), np.zeros(len(key), bool)
    repeated[order] = ~(new & np.r_[new[1:], True][: len(key)])
    first[order] = new
    return repeated, first


def measure(texts: Texts, window: int = 8, stretch_words: int = 1000) -> dict[str, np.ndarray]:
    """The counts of each text of a slice.

    `n_repeat_words` are words in `window`-word stretches found twice or more in
    the text, `n_echoes` words equal to the one before. `n_fresh_words` are the
    distinct words of each `stretch_words` words in turn, added up: unlike the
    distinct words of the whole text, their share does not fall with its length.
    """
    data, offsets = texts.data, texts.offsets
    found = words(texts)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(found.offsets))
    lead = (data & 0xC0) != 0x80
    chars = np.r_[0, np.cumsum(lead, dtype=np.int64)]

    stretch = Prefix(found.code).windows(window)
    inside = np.flatnonzero(window_mask(len(found.code), found.offsets, window))
    repeated = inside[again(stretch[inside], row[inside])[0]]
    depth = np.zeros(len(row) + 1, np.int64)
    np.add.at(depth, repeated, 1)
    np.add.at(depth, repeated + window, -1)

    part = np.cumsum((np.arange(len(row)) - found.offsets[row]) % stretch_words == 0)

    echoes = np.zeros(len(row), bool)
    echoes[1:] = (found.code[1:] == found.code[:-1]) & (row[1:] == row[:-1])

    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data[:-1] == 10) + 1)
    stops = np.r_[starts[1:], len(data)][: len(starts)]
    stops = stops - (data[stops - 1] == 10) if len(starts) else stops
    wordy = np.searchsorted(found.start, stops) > np.searchsorted(found.start, starts)
    starts, stops = starts[wordy], stops[wordy]
    line_row = np.searchsorted(offsets, starts, "right") - 1
    new_line = again(Prefix(byte_codes(data)).spans(starts, stops), line_row)[1]
    n_lines = np.bincount(line_row, minlength=len(offsets) - 1)

    lower = (data >= 97) & (data <= 122)
    upper = (data >= 65) & (data <= 90)
    table = np.zeros(256, bool)
    table[list(SYMBOLS)] = True
    return {
        "n_words": np.diff(found.offsets),
        "word_chars": per_text(chars[found.stop] - chars[found.start], found.offsets),
        "n_symbols": per_text(table[data], offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_row, weights=new_line, minlength=len(offsets) - 1).astype(np.int64),
        "n_repeat_words": per_text(np.cumsum(depth[:-1]) > 0, found.offsets),
        "n_distinct_words": per_text(again(found.code, row)[1], found.offsets),
        "n_fresh_words": per_text(again(found.code, part)[1], found.offsets),
        "n_echoes": per_text(echoes, found.offsets),
        "n_capitals": per_text(upper, offsets),
        "n_digits": per_text((data >= 48) & (data <= 57), offsets),
        "n_letters": per_text(lower | upper | (data >= 0xC3), offsets),
        "n_marks": per_text((data == 33) | (data == 63), offsets),
    }


def measured(docs: DataFrame) -> DataFrame:
    """doc_id with the counts of its whole text (null: none). Other columns are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(texts.first, texts.last - texts.first), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))
