"""Grouping spelling variants: words that differ by one letter.

Think of all words in one tree by their beginnings and in another by their
endings. A word with one letter skipped is then a pair of nodes, one for what
stands before the gap and one for what follows. Two words differ by one
replaced letter if they share such a pair, and by one inserted letter if a pair
of the longer word is one where the shorter has no gap. A node's number is a
fingerprint of the way to it, so neither tree is ever built, and a word costs
two rows a letter whatever the vocabulary. No pair holds more words than the
alphabet has letters, and one more.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.ranking import with_positions
from circulation.llm.rolling import Prefix, mix
from circulation.llm.store import Scratch, materialise

WORD = re.compile("[A-Za-zÀ-ÿ]+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
LOWER = {i: i + 32 for i in range(65, 91)}
#: Texts are split, and letters of the vocabulary handled, in runs of about this many characters.
STRETCH = 1 << 19
#: How many different words a task counts before it hands them on.
HELD = 300_000


def stretches(text: str) -> Iterator[str]:
    """A long text in parts that end where no word does."""
    start = 0
    while len(text) - start > STRETCH:
        gap = NO_LETTER.search(text, start + STRETCH)
        stop = gap.start() if gap else len(text)
        yield text[start:stop]
        start = stop
    yield text[start:]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in `text`: word, n. Words are runs of Latin letters, with A-Z taken as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            total: Counter[str] = Counter()
            for word, n in held.items():
                total[word if word.islower() else word.translate(LOWER)] += n
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for part in stretches(text.as_py() or ""):
                    held.update(WORD.findall(part))
                    if len(held) > HELD:
                        yield handed_on()
        yield handed_on()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gaps(words: DataFrame) -> DataFrame:
    """The node pairs of each word (place, word): head, tail, place and gap.

    `gap` is 0 where no letter is skipped, 1 where one is, and 2 where the
    letter before it is the same, so that skipping either gives the same word.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array(batch["length"])
            part = np.cumsum(size) // STRETCH
            for k in np.unique(part):
                own = np.flatnonzero(part == k)
                n = size[own].astype(np.int64)
                letters = np.frombuffer("".join(batch["word"].take(pa.array(own)).to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
                prefix, first = Prefix(mix(letters + np.uint64(1))), np.r_[0, np.cumsum(n)[:-1]]
                place = np.asarray(batch["place"])[own]
                start, stop, at = np.repeat(first, n), np.repeat(first + n, n), np.arange(len(letters))
                same = np.r_[False, letters[1:] == letters[:-1]] & (at > start)
                whole = [np.repeat(x, n + 1) for x in (first, first + n, place)]
                cut = np.arange(len(whole[0])) - np.repeat(np.arange(len(n)), n + 1)
                columns = (
                    np.r_[prefix.spans(start, at), prefix.spans(whole[0], cut)].view(np.int64),
                    np.r_[prefix.spans(at + 1, stop), prefix.spans(cut, whole[1])].view(np.int64),
                    np.r_[np.repeat(place, n), whole[2]],
                    np.r_[1 + same, np.zeros(len(cut), np.int64)].astype(np.int8),
                )
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["head", "tail", "place", "gap"])

    return words.select("place", "word", F.length("word").alias("length")).mapInArrow(pairs, "head long, tail long, place long, gap byte")


def near_words(words: DataFrame) -> DataFrame:
    """For each word (place, word) that has any: how many words differ from it by one letter, and the least place among them."""
    pairs = gaps(words).groupBy("head", "tail").agg(F.sort_array(F.collect_list(F.struct("place", "gap"))).alias("own")).where(F.size("own") > 1)

    def others(x):
        # Both with a gap: one letter replaced. One without: one letter inserted, counted at the first of equal letters.
        return F.filter("own", lambda y: (y.place != x.place) & F.when((x.gap > 0) & (y.gap > 0), True).otherwise(x.gap + y.gap == 1))

    found = pairs.select(F.explode(F.transform("own", lambda x: F.struct(x.place.alias("place"), others(x).alias("near")))).alias("x")).where(F.size("x.near") > 0)
    return found.groupBy("x.place").agg(F.sum(F.size("x.near")).cast("long").alias("n_near"), F.min(F.col("x.near")[0].place).alias("best"))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The words of `text` with the word that each is probably a variant of.

    Takes words of at least `shortest` letters that occur `least` times or
    more. Two are near if they differ by exactly one inserted, deleted or
    replaced letter. A word's form is its most frequent near word (of equals
    the first in code-point order) if that is at least `times` (more than 1) as
    frequent.
    Returns word, n, n_near, form, form_n and root, the last word on the way
    from form to form. Null and empty texts have no words; repeated rows count
    each time; columns other than `text` are ignored.
    """
    with Scratch(docs.sparkSession, "spelling") as scratch:
        counted = word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= least))
        words = scratch.keep(with_positions(counted, [F.col("n").desc(), F.col("word")], (), "place"))
        near = scratch.keep(near_words(words))
        best = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
        table = words.join(near, "place", "left").join(best, "best", "left")
        strong = F.col("form_n") >= times * F.col("n")
        table = scratch.keep(table.withColumns({c: F.when(strong, F.col(c)) for c in ("best", "form", "form_n")}))
        links = table.where("best is not null").select("place", F.col("best").alias("root"))
        # Each form is `times` as frequent as the last, so a 64-bit count bounds the way, and each round doubles its reach.
        for _ in range(int(63 / math.log2(times)).bit_length()):
            step = links.select(F.col("place").alias("root"), F.col("root").alias("next"))
            links = scratch.keep(links.join(step, "root", "left").select("place", F.coalesce("next", "root").alias("root")))
        last = words.select(F.col("place").alias("root"), F.col("word").alias("last"))
        rooted = table.join(links.join(last, "root").select("place", "last"), "place", "left")
        return materialise(rooted.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("last", "word").alias("root")), "spelling-variants")
