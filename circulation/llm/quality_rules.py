"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes for it (1), against it
(-1) or abstains (0). How far each rule can be trusted is not given: it is
estimated by expectation-maximisation from how the rules agree over the whole
corpus, and a text is kept by its posterior probability of being good.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.llm.measures import measured
from circulation.llm.store import materialise

ROUNDS = 100


def votes() -> dict[str, Column]:
    """The rules. `bad` and `good` conditions on counts; between them a rule abstains."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("n_letters", F.lit(1))

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    symbols, marks, capitals = F.col("n_symbols") / words, F.col("n_marks") / words, F.col("n_capitals") / letters
    repeats, echoes, length = F.col("n_repeat_words") / words, F.col("n_echoes") / words, F.col("word_chars") / words
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    variety = F.col("n_fresh_words") / words
    return {
        "symbols": rule(symbols < 0.02, symbols > 0.1),
        "marks": rule(marks < 0.1, marks > 0.3),
        "capitals": rule(capitals < 0.15, capitals > 0.4),
        "repeats": rule(repeats < 0.1, repeats > 0.3),
        "echoes": rule(echoes < 0.05, echoes > 0.15),
        "lines": rule(lines < 0.1, lines > 0.4),
        "variety": rule(variety > 0.4, variety < 0.15),
        "word_length": rule(length.between(3, 10), (length < 2) | (length > 15)),
    }


def accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The posterior probability of being good for each pattern of votes.

    Fits, for either class, how often each rule gives each vote. Texts start
    out as bad if any rule votes against them, since each rule looks for a
    fault of its own and the others will not see it.
    """
    if not len(counts):
        return np.zeros(0)
    given = np.stack([patterns == v for v in (-1, 0, 1)]).astype(float)
    good = np.where((patterns < 0).any(axis=1), 0.001, 0.999)
    for _ in range(ROUNDS):
        chance = []
        for belief in (good, 1 - good):
            weight = belief * counts
            rate = (np.einsum("vpr,p->vr", given, weight) + 0.01) / (weight.sum() + 0.03)
            chance.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("vpr,vr->p", given, np.log(rate)))
        now = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -500, 500)))
        if np.abs(now - good).max() < 1e-6:
            return now
        good = now
    return good


def judged(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Every document's counts, votes, `posterior`, `base_failed` and `kept`.

    A text fails the base if it has under 20 words or if over 30 % of its
    words lie in 8-word stretches it repeats; it is then not kept. Null and
    empty texts have no words. Repeated rows count as often as they stand.
    Only the counts of the vote patterns, at most 3 to the number of rules,
    reach the driver.
    """
    rules = votes()
    table = materialise(measured(docs).withColumns({f"vote_{k}": v for k, v in rules.items()}), "votes")
    names = [f"vote_{k}" for k in rules]
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    patterns = table.groupBy(*names).count().toPandas()
    patterns["posterior"] = accuracies(patterns[names].to_numpy(), patterns.pop("count").to_numpy(float))
    known = table.sparkSession.createDataFrame(patterns.astype({"posterior": float}), ", ".join(f"{n} int" for n in names) + ", posterior double")
    return table.join(F.broadcast(known), names).withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= least))
