"""Concatenate and cut: pack token streams into sequences of one length with no padding between documents.

The first pass tokenizes and writes each task's documents with the tokens that
stand before them in the task. The token totals of the tasks, summed in order,
give every task its place in one endless stream. The second pass cuts the
stream at fixed windows, so a document that crosses a border yields a piece
on each side of it. Only the totals meet in one place.
"""

from __future__ import annotations

import gc
import json
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from clickmart.llm.texts import as_bytes, scratch_path

SEQUENCE_TOKENS = 4096
CACHED_WORDS = 700_000
TOKEN_BYTES = 4


class Parts(dict):
    """Token ids of the parts that words are split into, each merged when first asked for."""

    def __init__(self, tokenizer):
        from tokenizers import pre_tokenizers

        self.merge = tokenizer.model.tokenize
        # A text with every byte that UTF-8 has, to learn which character stands for each.
        every = "".join(chr(c) for c in [*range(256), *range(256, 0x110000, 64)] if not 0xD800 <= c < 0xE000)
        mapped = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(every)[0][0]
        self.characters = dict(zip(every.encode(), mapped))

    def __missing__(self, part: str) -> bytes:
        characters = part.encode().decode("latin-1").translate(self.characters)
        ids = self[part] = array("I", [token.id for token in self.merge(characters)]).tobytes()
        return ids


class WordTokenizer(dict):
    """Token ids of lower-case words, for a vocabulary whose tokens never span white space.

    The definition must normalize, split by one pattern, map bytes to
    characters and then merge pairs. Each distinct word passes these steps
    once and is remembered, up to `CACHED_WORDS` words; after that the memory
    starts afresh. Ids are unsigned little-endian 32-bit integers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        marks = sorted(token.content.lower() for token in tokenizer.get_added_tokens_decoder().values())
        self.marks = regex.compile("|".join(map(regex.escape, marks)).encode()) if marks else None
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.parts = Parts(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if not text.isascii():
            text = self.normalize(text)
        letters = text.rstrip(string.punctuation)
        if letters.isalpha():  # the usual word: letters, then perhaps punctuation
            ids = self.parts[letters] + (self.parts[text[len(letters) :]] if len(letters) < len(text) else b"")
        else:
            ids = b"".join(map(self.parts.__getitem__, self.split(text)))
        self[word] = ids
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(self.parts) > CACHED_WORDS:
            self.parts.clear()
        return [self.whole(text) if self.marks and self.marks.search(text.lower()) else self.by_word(text) for text in texts]

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.lower().split()))

    def whole(self, text: bytes) -> bytes:
        """Ids of a text with marks like "<|endoftext|>", which have ids of their own."""
        return array("I", self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker; its tables are kept out of garbage collection, which would walk them."""
    tokenizer = WordTokenizer(definition)
    gc.freeze()
    return tokenizer


def tokenized(docs: DataFrame, definition: str, end_id: int, text: str) -> DataFrame:
    """`docs` without its text, with part, start (in the part), doc_tokens and ids."""
    others = [f for f in docs.schema if f.name != text]
    added = [
        StructField("part", IntegerType()),
        StructField("part_start", LongType()),
        StructField("doc_tokens", LongType()),
        StructField("ids", BinaryType()),
    ]
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = word_tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [x + end for x in tokenizer.encode(as_bytes(rows.column(text)))]
                lengths = [len(x) // TOKEN_BYTES for x in ids]
                *starts, before = accumulate(lengths, initial=before)
                columns = {f.name: rows.column(f.name) for f in others} | {
                    "part": pa.array([part] * len(ids), pa.int32()),
                    "part_start": pa.array(starts, pa.int64()),
                    "doc_tokens": pa.array(lengths, pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(encode, StructType([*others, *added]))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack every document into sequences of `sequence_tokens` tokens; only the last one can be shorter.

    Returns a row for each piece: the key, start (tokens of the document
    before the piece), length, ids (unsigned little-endian 32-bit integers),
    doc_tokens, sequence_id and offset (the piece's place in its sequence).
    Each document ends with `end_id`.

    `tokenizer_file` is read on the driver, as a definition whose tokens never
    span white space. A null or empty text is one end token. Rows with the
    same key or text are packed one by one, and columns other than the key
    and the text are left out, so none can clash. No rows give no pieces.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "tokens")
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    tokenized(named, definition, end_id, "text").write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    offsets = accumulate((row.n for row in totals), initial=0)
    bases = spark.createDataFrame(
        [(row.part, base) for row, base in zip(totals, offsets)], "part int, base long"
    )
    size = F.lit(sequence_tokens).cast("long")
    at, n = F.col("base") + F.col("part_start"), F.col("doc_tokens")

    def piece(sequence: Column) -> Column:
        """The part of the document that lies in one sequence, cut here so that no row repeats all ids."""
        first, end = F.greatest(sequence * size, at), F.least((sequence + 1) * size, at + n)
        start, length = (first - at).alias("start"), (end - first).alias("length")
        ids = F.substring("ids", (start * TOKEN_BYTES + 1).cast("int"), (length * TOKEN_BYTES).cast("int"))
        return F.struct(start, length, ids.alias("ids"), sequence.alias("sequence_id"), (first - sequence * size).alias("offset"))

    pieces = F.transform(F.sequence(F.floor(at / size), F.floor((at + n - 1) / size)), piece)
    return (
        tokens.join(F.broadcast(bases), "part")  # one small row for each task of the first pass
        .select("key", "doc_tokens", F.explode(pieces).alias("piece"))
        .select(
            F.col("key").alias(key), "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset"
        )
    )
