"""Spelling variants of a corpus' words: which rare words are a frequent one with a letter wrong.

Comparing all words with each other would take the square of their number.
Instead the longer word of a pair gives two chunks, its first and second half,
and the other one all its pieces of that length, each with its place. One edit
can touch only one half; the other one stands in the other word as it was,
moved by a place at most. So words that share a half there are held together,
and the true pairs are among them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import as_bytes, stored

#: Latin letters, with those of western European languages.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is taken for a variant of another one that is so many times as frequent.
MIN_RATIO = 5
TEXTS_AT_ONCE, WORDS_AT_ONCE = 100, 200_000


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            for text in as_bytes(batch.column(0).slice(at, TEXTS_AT_ONCE)):
                counts.update(LETTERS.findall(text.lower().decode()))  # bytes know only A-Z as capitals
            if len(counts) > WORDS_AT_ONCE:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of letters stands in the texts (word, n); A-Z counts as a-z. A null text has no words."""
    return docs.select(F.col(text)).mapInArrow(count_batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece(length: Column, place: Column, chunk: Column) -> Column:
    return F.struct(length.alias("other_length"), place.alias("place"), chunk.alias("chunk"))


def chunks() -> Column:
    """Both halves of a word and where they stand in a near word as long, or one letter shorter."""
    word, length = F.col("word"), F.length("word")
    half = F.floor(length / 2).cast("int")
    found = []
    for place in (F.lit(0), half):
        chunk = F.substring(word, place + 1, half)
        found += [piece(length, place, chunk), piece(length - 1, place, chunk), piece(length - 1, place - 1, chunk)]
    return F.array(*found)


def grams() -> Column:
    """All pieces of a word as long as half of it, or of a word with a letter more, with their places."""
    word, length = F.col("word"), F.length("word")
    sizes = F.array_distinct(F.array(F.floor(length / 2).cast("int"), F.floor((length + 1) / 2).cast("int")))
    return F.flatten(
        F.transform(
            sizes,
            lambda size: F.transform(F.sequence(F.lit(0), length - size), lambda place: piece(length, place, F.substring(word, place + 1, size))),
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct `word`s that one inserted, deleted or replaced letter makes equal, each in both orders (word, near)."""
    keys = ["other_length", "place", "chunk"]
    long = words.select(F.col("word").alias("long"), F.explode(chunks()).alias("piece")).select("long", "piece.*")
    short = words.select(F.col("word").alias("short"), F.explode(grams()).alias("piece")).select("short", "piece.*")
    once = (F.length("long") > F.length("short")) | (F.col("long") > F.col("short"))
    pairs = long.join(short, keys).where(once & (F.levenshtein("long", "short", 1) == 1)).select("long", "short").distinct()
    swapped = pairs.select(F.col("short").alias("word"), F.col("long").alias("near"))
    return pairs.toDF("word", "near").unionByName(swapped)


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form of each word (word, root). Forms grow more frequent, so there are no circles."""
    found = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onwards = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(onwards, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(counts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The usual spelling of each word of `counts` (word, n), which has a row per word.

    Words with fewer letters or occurrences are left out. Returns for each other one:

    - form: the most frequent word that differs by one letter, if it is `min_ratio` times as frequent (ties: the first in order of code points)
    - root: the last word that the forms lead to, the word itself if it has none
    - n, n_near (number of words that differ by one letter) and form_n, how often the form occurs

    A null word is left out; no words give no rows. The words of a language grow
    far slower than its texts, and so do the pairs compared here.
    """
    words = stored(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    near = near_words(words).join(words.withColumnRenamed("word", "near"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("minus_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.minus_n")).alias("form_n"))
    found = words.join(best, "word", "left")
    is_form = F.col("form_n") >= min_ratio * F.col("n")
    found = found.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")
    )
    found = stored(found, "variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
