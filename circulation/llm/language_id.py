"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 14
SIZES = (1, 2, 3)
UNKNOWN = "und"
CHUNK = 1 << 18


def letters_table() -> np.ndarray:
    return np.frombuffer("".join("1" if chr(i).isalpha() else "0" for i in range(0x110000)).encode(), np.uint8) == 49


def grams(texts: list[str], letter: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased letters, every other stretch taken as one space; each text's bounds; and its number of letters. Where no n-gram of a size ends within the text stands -1."""
    low = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(low).encode("utf-32-le", "replace"), np.uint32)
    bounds = np.r_[0, np.cumsum([len(t) for t in low])]
    real = letter[codes]
    keep = real | np.r_[True, real[:-1]]
    keep[bounds[:-1]] = True
    before = np.r_[0, np.cumsum(keep)]
    count = np.diff(np.r_[0, np.cumsum(real)][bounds])
    codes, bounds = np.where(real, codes, 32)[keep].astype(np.uint32), before[bounds]
    hashed, found = np.zeros(len(codes), np.uint32), []
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    for size in SIZES:
        hashed[: len(codes) - size + 1] = (hashed[: len(codes) - size + 1] + codes[size - 1 :]) * np.uint32(0x9E3779B1)
        spread = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(18)).astype(np.int32)
        found.append(np.where(left >= size, spread, -1))
    return found, bounds, count


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Rows in runs of about 256k characters. Null counts as empty."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


class Languages:
    """The learned languages: their names in order and the log-probability of each n-gram."""

    def __init__(self, names: list[str], table: np.ndarray, prior: np.ndarray):
        self.names, self.table, self.prior = names, table, prior


def learn(labelled: DataFrame) -> Languages:
    """Count the n-grams of each language over all rows (text, lang) with a language. The counts take 16,384 numbers a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter, totals, rows = letters_table(), {}, {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, texts in chunks(batch["text"].to_pylist()):
                found, bounds, _ = grams(texts, letter)
                names, kind = np.unique(np.array(langs[first : first + len(texts)], object).astype(str), return_inverse=True)
                row = np.repeat(kind, np.diff(bounds)) * BUCKETS
                tally = sum(np.bincount((row + g)[g >= 0], minlength=len(names) * BUCKETS) for g in found).reshape(-1, BUCKETS)
                for i, name in enumerate(names.tolist()):
                    totals[name] = totals.get(name, 0) + tally[i]
                    rows[name] = rows.get(name, 0) + int((kind == i).sum())
        for name, tally in totals.items():
            some = np.flatnonzero(tally)
            yield pa.RecordBatch.from_arrays([pa.array([name] * (len(some) + 1)), pa.array(np.r_[-1, some].astype(np.int32)), pa.array(np.r_[rows[name], tally[some]].astype(np.int64))], ["lang", "gram", "n"])

    rows = labelled.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "lang string, gram int, n long")
    counts = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table, prior = np.ones((len(names), BUCKETS)), np.ones(len(names))
    for i, name in enumerate(names):
        own = counts[counts["lang"] == name]
        real = own["gram"] >= 0
        table[i, own["gram"][real]] += own["n"][real]
        prior[i] = own["n"][~real].sum()
    return Languages(names, np.log(table / table.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()))


def identified(docs: DataFrame, languages: Languages) -> DataFrame:
    """`docs` with lang_pred, the likeliest language of the whole text, and score, its posterior probability.

    A text that is null or has no letters is `und` with score 0, as is every
    text if no language was learned. Of equally likely languages the first by
    name wins. Only the column text is read; columns of `docs` that have the
    names of the two new ones are replaced.
    """
    names = languages.names
    shared = docs.sparkSession.sparkContext.broadcast((languages.table, languages.prior))
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = letters_table()
        table, prior = shared.value
        table = np.c_[table, np.zeros(len(table))]  # an n-gram of -1 says nothing
        for batch in batches:
            langs, scores = [], []
            for _, texts in chunks(batch["text"].to_pylist()):
                found, bounds, count = grams(texts, letter)
                belief = np.tile(prior, (len(texts), 1))
                for i in range(len(names)):
                    total = table[i][found[0]]
                    for more in found[1:]:
                        total += table[i][more]
                    belief[:, i] += np.diff(np.r_[0, np.cumsum(total)][bounds])
                if not names:
                    count, belief = count * 0, np.zeros((len(texts), 1))
                best = belief.argmax(axis=1)
                chance = 1 / np.exp(belief - belief.max(axis=1, keepdims=True)).sum(axis=1)
                langs += [names[k] if some else UNKNOWN for k, some in zip(best.tolist(), count.tolist(), strict=True)]
                scores.append(np.where(count > 0, chance, 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)
