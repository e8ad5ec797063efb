"""Finding books by any word of their title or of their authors' names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


class Comparable(dict):
    """What becomes of each character once text is case-folded and decomposed.

    Accents go; letters, other marks and digits stay; all else separates words.
    """

    def __missing__(self, code: int) -> str | None:
        kind = unicodedata.category(chr(code))
        self[code] = None if kind == "Mn" else chr(code) if kind[0] in "LMN" else " "
        return self[code]


CHARACTERS = Comparable()


def words(text: str | None) -> list[str]:
    """The words of a text in the form in which the index compares them, whatever their case or accents."""
    return unicodedata.normalize("NFD", text.casefold()).translate(CHARACTERS).split(" ") if text else []


@F.pandas_udf(ArrayType(StringType()))
def words_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [w for w in words(text) if w])


def catalog_search_index(db) -> DataFrame:
    """One row per word and book: `word, book_id, in_title, in_authors`.

    The counts say how often the word stands in the title and in the first and
    last names of the book's authors, each author once, in any role. Links to
    unknown books or authors add nothing.
    """
    books = db["books"].select("book_id", "title")
    in_title = books.select("book_id", F.explode(words_of("title")).alias("word"), F.lit(1).alias("in_title"), F.lit(0).alias("in_authors"))
    names = db["authors"].select("author_id", F.explode(words_of(F.concat_ws(" ", "first_name", "last_name"))).alias("word"))
    names = names.groupBy("author_id", "word").agg(F.count(F.lit(1)).alias("in_authors"))
    links = db["book_authors"].select("book_id", "author_id").distinct().join(books.select("book_id"), "book_id", "left_semi")
    in_authors = links.join(names, "author_id").select("book_id", "word", F.lit(0).alias("in_title"), "in_authors")
    return in_title.unionByName(in_authors).groupBy("word", "book_id").agg(F.sum("in_title").alias("in_title"), F.sum("in_authors").alias("in_authors"))


def with_rarity(index: DataFrame) -> DataFrame:
    """`index` with `books_with_word`, the number of books under each word, so that a search can rank rare words higher."""
    return index.join(index.groupBy("word").agg(F.count(F.lit(1)).alias("books_with_word")), "word")


def books_with_words(index: DataFrame, search: str) -> DataFrame:
    """The books under every word of `search`, rarest words weighing most: `book_id, score`, best first."""
    wanted = sorted({w for w in words(search) if w})
    found = index.where(F.col("word").isin(wanted)).groupBy("book_id")
    return found.agg(F.count(F.lit(1)).alias("n"), F.sum(1 / F.col("books_with_word")).alias("score")).where(F.col("n") == len(wanted)).drop("n").orderBy(F.desc("score"), "book_id")
