"""Quality scores learned from pairwise preferences.

A good text is preferred to a bad one. The Bradley-Terry model gives each text
a strength, linear in its properties, so that the difference of two strengths
is the log-odds of the preference. Its weights come from logistic regression on
feature differences. A quantile of the strengths then marks where texts count
as good.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.llm.measures import measured
from circulation.llm.store import materialise

PASS = 0.7


def features() -> list[Column]:
    """Properties of a text as numbers from 0 to 1."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("n_letters", F.lit(1))
    ratio = {
        "n_symbols": words, "n_marks": words, "n_echoes": words, "n_repeat_words": words, "n_distinct_words": words,
        "n_capitals": letters, "n_dup_lines": F.greatest("n_lines", F.lit(1)), "n_digits": letters,
    }
    plain = [F.least(F.col(k) / v, F.lit(1.0)) for k, v in ratio.items()]
    return [*plain, *(F.sqrt(x) for x in plain[:4]), F.least(F.col("word_chars") / words / 20, F.lit(1.0)), F.least(F.log1p("n_words") / 12, F.lit(1.0))]


def strength(weights: list[float]) -> Column:
    return sum((F.lit(w) * x for w, x in zip(weights, features(), strict=True)), F.lit(0.0))


def fit(good: np.ndarray, bad: np.ndarray, rounds: int = 400) -> list[float]:
    """The weights, learned from every good and every bad example, each matched with several of the other kind."""
    width = len(features())
    if not len(good) or not len(bad):
        return [0.0] * width
    pairs = 8 * max(len(good), len(bad))
    chosen = np.random.default_rng(1)
    better, worse = (np.resize(chosen.permutation(len(x)), pairs) for x in (good, bad))
    difference = good[better] - bad[chosen.permutation(worse)]
    weights = np.zeros(width)
    for _ in range(rounds):
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        slope = difference.T @ doubt / pairs - 1e-4 * weights
        curve = (difference * (doubt * (1 - doubt))[:, None]).T @ difference / pairs + 1e-4 * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / max(np.linalg.norm(step), 1e-12))
        if np.linalg.norm(step) < 1e-6:
            break
    return weights.tolist()


def border(strengths: DataFrame, below: int) -> float:
    """The middle between the `below` smallest values of `strength` and the others.

    Each pass counts the values in 1,000 stretches of the range and goes on
    within the one that holds the border, so only counts reach the driver.
    """
    low, high = strengths.agg(F.min("strength"), F.max("strength")).first()
    while low < high:
        place = F.floor((F.col("strength") - low) / (high - low) * 1000)
        inside = strengths.where(F.col("strength").between(low, high)).groupBy(place.alias("place"))
        parts = sorted(inside.agg(F.count("*").alias("n"), F.min("strength").alias("low"), F.max("strength").alias("high")).collect())
        for part, after in zip(parts, [*parts[1:], None], strict=True):
            if part.n == below and after:
                return (part.high + after.low) / 2
            if part.n >= below:
                low, high = part.low, part.high
                break
            below -= part.n
    return low


def ranked(docs: DataFrame, labelled: DataFrame, most: int = 20_000) -> DataFrame:
    """Every document's `score` from 0 to 1 and whether it passes (`predicted`, at a score of 0.7 or more).

    `labelled` holds doc_id and quality (1 or 0) of the documents to learn
    from; other labels and ids without a document are ignored. The weights come
    from at most `most` documents of either label, chosen by a hash of the id.
    The cut, which scores 0.7, comes from all of them: as many lie above it as
    are good. Null and empty texts get a score too. Without examples of both
    kinds every text scores 0.7.
    """
    table = materialise(measured(docs), "measures")
    known = labelled.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").dropDuplicates(["doc_id"])
    examples = materialise(table.join(known, "doc_id"), "examples")
    total = {row["quality"]: row["count"] for row in examples.groupBy("quality").count().collect()}
    drawn = examples.select("quality", F.array(*features()).alias("features"), F.xxhash64("doc_id").alias("draw"))
    good, bad = (np.array([r.features for r in drawn.where(F.col("quality") == q).orderBy("draw").limit(most).collect()]) for q in (1, 0))
    weights = fit(good, bad)
    cut = border(examples.select(strength(weights).alias("strength")), total[0]) if len(total) == 2 else 0.0
    score = 1 / (1 + F.exp(-(strength(weights) - cut + float(np.log(PASS / (1 - PASS))))))
    return table.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= PASS).cast("int"))
