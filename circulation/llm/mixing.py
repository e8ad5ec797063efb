"""Mixing documents so that domains reach target shares of all tokens.

A classifier learned from labelled texts gives each document a probability for
every domain. Least squares then finds how often each document should be read:
rates that are not negative and under which the expected tokens of each domain
meet its target. Projected gradient descent solves it with one aggregate a
round; a round returns one number per domain.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.llm.store import materialise


def tokens() -> Column:
    return F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None, buckets: int = 4096, rounds: int = 60, tolerance: float = 1e-3) -> DataFrame:
    """How often each document should be read for the mixture to meet `targets`, a share of all tokens per domain.

    `labelled` holds text and domain of examples; those of other domains are
    ignored. Returns doc_id, key (of doc_id and text), n_tokens, shares (the
    probability of each domain, in the order of `targets`), rate and copies:
    the rate rounded up or down by a hash of the key, so that sums are kept.
    `total` is the size of the mixture in tokens; by default the least at which
    no domain has to give up documents. Null and empty texts have no tokens
    and a rate of their own like any other. Without examples or tokens of every
    domain all rates are 1. A warning tells whenever the targets are not met,
    with the shares reached.
    """
    names = list(targets)
    goal = [targets[n] / sum(targets.values()) for n in names]
    index = F.array_position(F.array(*map(F.lit, names)), F.col("domain")).cast("double") - 1
    counted = HashingTF(numFeatures=buckets, inputCol="tokens", outputCol="features")
    examples = counted.transform(labelled.where(F.col("domain").isin(names)).select(index.alias("label"), tokens().alias("tokens"))).select("label", "features")
    key = F.xxhash64("doc_id", "text").alias("key")
    if examples.select("label").distinct().count() < len(names):
        warnings.warn(f"no rates: not every domain of {names} has examples", stacklevel=2)
        flat = F.array(*[F.lit(g) for g in goal])
        return docs.select("doc_id", key, F.size(tokens()).cast("long").alias("n_tokens"), flat.alias("shares"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    model = NaiveBayes(smoothing=1.0).fit(examples)
    found = model.transform(counted.transform(docs.select("doc_id", key, tokens().alias("tokens"))))
    table = materialise(found.select("doc_id", "key", F.size("tokens").cast("long").alias("n_tokens"), vector_to_array("probability").alias("shares")), "domain-shares")

    def expected(rate: Column) -> list[float]:
        row = table.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col("shares")[i] * rate), F.lit(0.0)) for i in range(len(names)))).first()
        return list(row)

    have = expected(F.lit(1.0))
    if min(have) <= 0:
        warnings.warn(f"no rates: not every domain of {names} has tokens", stacklevel=2)
        return table.withColumns({"rate": F.lit(1.0), "copies": F.lit(1)})
    total = total or max(h / g for h, g in zip(have, goal, strict=True) if g)
    steps: list[list[float]] = []
    now = have
    for _ in range(rounds):
        missing = [total * g - n for g, n in zip(goal, now, strict=True)]
        if max(map(abs, missing)) <= tolerance * total:
            break
        steps.append([m / h for m, h in zip(missing, have, strict=True)])
        now = expected(descended(steps))
    else:
        warnings.warn(f"targets not met after {rounds} rounds: tokens of {names} are {now}, wanted {[total * g for g in goal]}", stacklevel=2)
    rate = descended(steps)
    draw = F.pmod(F.xxhash64("key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return table.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def descended(steps: list[list[float]]) -> Column:
    """A document's rate after the given steps from 1: each moves it by its share in every domain, but not below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    return F.aggregate(moves, F.lit(1.0), lambda rate, s: F.greatest(F.lit(0.0), rate + sum((F.col("shares")[i] * s[i] for i in range(len(steps[0]))), F.lit(0.0))))


def mixed(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """`docs` with every row repeated or left out as its `copies` say."""
    copies = rates.groupBy("key").agg(F.first("copies").alias("copies"))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(copies, "key").where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
