"""The corpus jobs: each reads its tables from a dataset folder and returns its result."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.llm.embedding_dedup import linked_vectors
from circulation.llm.jaccard_join import jaccard_groups
from circulation.llm.language_id import identified, learn
from circulation.llm.mixing import mixing_rates
from circulation.llm.piece_codec import decoded, encoded, load
from circulation.llm.quality_ranking import ranked
from circulation.llm.quality_rules import judged
from circulation.llm.secret_scan import KINDS, with_secrets
from circulation.llm.substring_dedup import remove_repeated_passages
from circulation.llm.suffix_dedup import remove_repeated_bytes
from circulation.llm.surrogates import with_surrogates

#: Shares of all tokens that the languages of the corpus should have.
LANGUAGE_SHARES = {"en": 0.52, "fr": 0.18, "de": 0.18, "es": 0.12}
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once every 200-byte string found twice in the corpus is gone."""
    cut = remove_repeated_bytes(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.stop - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once the 50-word passages of earlier documents are gone."""
    return remove_repeated_passages(table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding with the number of its near duplicates and its group."""
    return linked_vectors(table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the size of its shingle set and its group of near duplicates."""
    return jaccard_groups(table(spark, root, "documents"))


def held_out(divisor: int, remainder: int) -> Column:
    """The documents that a model must not learn from, by a hash of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts and whether the quality rules, weighed by their estimated accuracy, keep it."""
    return judged(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )


def document_quality_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, learned from the labelled documents that are not held out."""
    scored = ranked(table(spark, root, "documents"), table(spark, root, "labels").where(~held_out(4, 2)))
    return scored.select("doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from the documents with a known one that are not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    found = identified(docs.select("doc_id", "text"), learn(docs.where(~held_out(3, 1))))
    return found.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), "lang_pred", "score")


@cache
def surrogate_key() -> str:
    """The key from the environment variable SURROGATE_KEY, or else a random one that lasts as long as this process."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its personal data replaced."""
    return with_surrogates(table(spark, root, "documents"), surrogate_key())


def language_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often to read each document for the languages to reach their shares of all tokens."""
    docs = table(spark, root, "documents")
    return mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES).drop("key")


def document_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each document's piece ids, with a hash of the text they decode to. The vocabulary lies in `folder`, by default TOKENIZER_DIR."""
    pieces = load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    texts = decoded(encoded(table(spark, root, "documents"), pieces), pieces)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets each document has, and where: kind:start:stop, by start."""
    found = with_secrets(table(spark, root, "documents").select("doc_id", "text"))

    def own(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    def listed(*kinds: str) -> Column:
        return F.concat_ws(",", F.transform(own(*kinds), lambda s: F.concat_ws(":", s.kind, s.start, s.stop)))

    patterns = KINDS[:3]
    counts = (F.size(own(k)).cast("long").alias(f"n_{k}") for k in patterns)
    return found.select("doc_id", *counts, F.sha2(listed(*patterns), 256).alias("base_sha256"), listed(*KINDS).alias("spans"))
