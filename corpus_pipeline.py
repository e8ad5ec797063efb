"""From raw documents to token ids for language-model training.

Each stage takes all documents that its predecessor kept, and all but the last
return the columns that they were given, whatever those are called. `run` writes
every stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.llm.jaccard_join import jaccard_groups
from circulation.llm.jobs import LANGUAGE_SHARES, PIECE_MODEL, surrogate_key, table
from circulation.llm.language_id import UNKNOWN, identified, learn
from circulation.llm.mixing import mixed, mixing_rates
from circulation.llm.piece_codec import encoded, load
from circulation.llm.store import materialise
from circulation.llm.surrogates import with_surrogates


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and note the language of those that came without one. Null and empty texts are in none."""
    found = identified(docs.select(F.struct("*").alias("row"), "text"), learn(docs.select("text", "lang")))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return known.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near duplicates, directly or through others, keep the one with the smallest id. Rows that repeat id and text go too."""
    # The join and the removal of copies both go by these two, which are never null, so that texts are shuffled only once.
    number = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("unnumbered")]
    first = jaccard_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(*number)
    rows = docs.select(F.struct("*").alias("row"), *number, F.xxhash64("text").alias("same"))
    return rows.join(first, ["id", "unnumbered"], "left_semi").dropDuplicates(["id", "unnumbered", "same"]).select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data. Null and empty texts, and all other columns, stay."""
    return with_surrogates(docs, surrogate_key(), kinds="kinds of " + " ".join(docs.columns)).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until each language has its share of all tokens. No document is left out for it."""
    return mixed(docs, mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return encoded(docs, load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("mixing", mix_languages),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
