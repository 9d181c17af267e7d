"""Toxicity of texts, with disguised words restored first.

Writers hide insults as "1d10t", "i d i o t" or "idiooot". Such a token is
read as a noisy form of a plain one: every character or run has a few
readings, and the Viterbi path that a character model of the corpus finds
likeliest is taken. Words and word beginnings learned from labelled texts
then score what was restored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from clickmart.llm.texts import as_bytes, stored

TRAINING_DOCUMENTS = 20_000
MIN_CHANCE = 0.5
CAUTION = 3.0
GIST_WORDS = 3
PREFIX_LENGTHS = (4, 5, 6)
CACHED_TOKENS = 500_000
COMMON_TEXTS = 2
UNKNOWN_LETTER = 3.0

#: Letters that a digit or sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
READINGS = {k.encode(): [c.encode() for c in v] for k, v in LOOKALIKES.items()}
DISGUISED = -1.5

EDGES = b".,;:?!\"'()[]{}<>*#%&|_-~/\\^=`"
CODES = bytes(
    1 + c - 97 if 97 <= c <= 122 else 1 + c - 65 if 65 <= c <= 90 else 27 if c >= 128 else 28 if 48 <= c <= 57 else 0
    for c in range(256)
)
N_CODES = 29
SPACED = re.compile(rb"(?<!\S)[a-z0-9@$!|+(](?:[ ._*-][a-z0-9@$!|+(]){2,}(?!\S)")
#: Signs that join words; none of them stands for a letter.
JOINTS = re.compile(rb"[.,;:?/\\_=&#~*%<>\[\]{}\"'-]+")
RUNS = re.compile(rb"([a-z])\1{2,}|.", re.DOTALL)


def character_model(docs: DataFrame, text: str) -> np.ndarray:
    """Log probability of each character class after two others, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_CODES**3, np.int64)
        for batch in batches:
            for raw in as_bytes(batch.column(0)):
                for at in range(0, len(raw), 1 << 20):
                    codes = np.frombuffer(b" " + raw[at : at + (1 << 20)].translate(CODES, b"\r") + b" ", np.uint8) % 32
                    codes = codes.astype(np.int32)
                    triples = (codes[:-2] * N_CODES + codes[1:-1]) * N_CODES + codes[2:]
                    total += np.bincount(triples, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    schema = StructType([StructField("triple", LongType()), StructField("n", LongType())])
    rows = docs.select(text).mapInArrow(count, schema).groupBy("triple").agg(F.sum("n").alias("n")).collect()
    counts = np.full(N_CODES**3, 0.1)
    for row in rows:  # at most one for each triple of classes
        counts[row.triple] += row.n
    counts = counts.reshape(N_CODES, N_CODES, N_CODES)
    return np.log(counts / counts.sum(2, keepdims=True))


def readings(token: bytes) -> list[list[tuple[bytes, float]]]:
    """The lattice of a token: for each character or run, what it may stand for and at what cost."""
    units = []
    for match in RUNS.finditer(token):
        unit = match[0]
        if len(unit) > 2:
            units.append([(unit[:1], 0.0), (unit[:2], 0.0)])
        else:
            units.append([(unit, 0.0), *((letter, DISGUISED) for letter in READINGS.get(unit, ()))])
    return units


class KnownWords(dict):
    """Log probabilities of words, with what a search for word borders needs to know of them all."""

    def __init__(self, chances: dict[bytes, float]):
        super().__init__(chances)
        self.lengths = sorted(set(map(len, chances)))
        self.rarest = min(chances.values(), default=0.0)


def parted(letters: bytes, words: KnownWords) -> list[bytes]:
    """The likeliest words of a spaced-out run: at each gap, the best path takes a word border or nothing.

    An unknown word costs as much as the rarest known one, and more for each letter.
    """
    best, unknown = [(0.0, 0)], (-math.inf, 0)  # score and start of the last word, at each place
    for end in range(1, len(letters) + 1):
        unknown = max(unknown, (best[end - 1][0] + words.rarest, end - 1))
        unknown = (unknown[0] - UNKNOWN_LETTER, unknown[1])
        known = [
            (best[end - n][0] + words[word], end - n)
            for n in words.lengths if n <= end and (word := letters[end - n : end]) in words
        ]
        best.append(max([unknown, *known]))
    found, end = [], len(letters)
    while end:
        found.append(letters[best[end][1] : end])
        end = best[end][1]
    return found[::-1]


def restored(lattice: list[list[tuple[bytes, float]]], model: list) -> bytes:
    """The likeliest plain form of a token, by Viterbi search over its lattice."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for unit in [*lattice, [(b" ", 0.0)]]:
        ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (one, two), (score, done) in best.items():
            for reading, cost in unit:
                a, b, total = one, two, score + cost
                for code in reading.translate(CODES):
                    total += model[a][b][code]
                    a, b = b, code
                if (a, b) not in ahead or ahead[a, b][0] < total:
                    ahead[a, b] = (total, (done, reading))
        best = ahead
    path, found = max(best.values(), key=lambda end: end[0])[1], []
    while path:
        path, reading = path
        found.append(reading)
    return b"".join(reversed(found)).strip()


def plain_words(token: bytes, model: list, words: KnownWords | None = None) -> list[bytes]:
    """The words of a lower-case token; parts with digits, signs or long runs of a letter are restored first.

    A spaced-out run is one word, or is parted into the likeliest of `words` if they are given.
    """
    if SPACED.fullmatch(token):
        drawn = re.findall(rb"[a-z]+", restored(readings(token[::2]), model))
        return [word for letters in drawn for word in parted(letters, words)] if words else drawn
    core = token.strip(EDGES)
    if core.isalpha() and not re.search(rb"([a-z])\1\1", core):
        return [core]
    found = [core] if re.search(rb"[a-z]", core) else []
    for part in JOINTS.split(token):
        if re.search(rb"[a-z]", part) and re.search(rb"[0-9@$!|+(]|([a-z])\1\1", part.rstrip(EDGES)):
            part = restored(readings(part.rstrip(EDGES)), model)
        found += re.findall(rb"[a-z\x80-\xff]+", part)
    return found


def signs(word: bytes) -> list[bytes]:
    """What a word can be known by: itself and how it begins."""
    return [word, *(word[:n] + b"-" for n in PREFIX_LENGTHS if len(word) >= n)]


def tokens(text: bytes) -> set[bytes]:
    """Distinct lower-case tokens, and runs of spaced-out characters."""
    text = text.lower()
    found = set(text.split())
    found.update(SPACED.findall(text))
    return found


class Scores(dict):
    """The chance that each token makes a text toxic, found when first asked for."""

    def __init__(self, learned: dict[bytes, float], model: list, words: KnownWords):
        self.learned, self.model, self.words = learned, model, words

    def __missing__(self, token: bytes) -> float:
        known = [self.learned[s] for word in plain_words(token, self.model, self.words) for s in signs(word) if s in self.learned]
        self[token] = chance = max(known, default=0.0)
        return chance


@F.arrow_udf(LongType())
def gist(texts: pa.Array) -> pa.Array:
    """The least hash of a text's short word sequences, which near copies mostly share."""
    found = []
    for words in (raw.lower().split() for raw in as_bytes(texts)):
        sequences = {b" ".join(words[i : i + GIST_WORDS]) for i in range(max(1, len(words) - GIST_WORDS + 1))}
        found.append(min(map(xxhash.xxh64_intdigest, sequences)) >> 1)
    return pa.array(found, pa.int64())


def learned_signs(labelled: DataFrame, model: list) -> tuple[dict[bytes, float], KnownWords]:
    """Signs of toxic texts, with a cautious estimate of how often each is right, and the words of at least `COMMON_TEXTS` texts.

    Of near copies one text counts, else every word of a text with many
    copies would look like a sign. A word's beginning is a sign only if more
    than one word shows it.
    """
    schema = StructType([StructField("sign", BinaryType()), StructField("toxic", LongType()), StructField("n", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, every = Counter(), Counter()
        for batch in batches:
            for raw, label in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                found = {s for token in tokens(raw) for word in plain_words(token, model) for s in signs(word)}
                every.update(found)
                if label:
                    toxic.update(found)
        rows = [(s, toxic[s], n) for s, n in every.items()]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], schema.names)

    share, spread = F.col("toxic") / F.col("n"), CAUTION**2 / F.col("n")
    lower = (share + spread / 2 - CAUTION * F.sqrt(share * (1 - share) / F.col("n") + spread / (4 * F.col("n")))) / (1 + spread)
    once = labelled.groupBy(gist("text").alias("gist")).agg(F.min(F.struct("text", "label")).alias("row")).select("row.*")
    counts = once.mapInArrow(count, schema).groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    counts = stored(counts, "signs")
    common = counts.where(~F.endswith("sign", F.lit(b"-")) & (F.col("n") >= COMMON_TEXTS)).select("sign", "n").collect()
    total = sum(row.n for row in common)
    rows = {bytes(row.sign): row for row in counts.withColumn("chance", lower).where(F.col("chance") >= MIN_CHANCE).collect()}
    single = {
        sign
        for word, row in rows.items() if not word.endswith(b"-")
        for sign in signs(word)[1:] if sign in rows and 2 * row.toxic > rows[sign].toxic
    }
    learned = {sign: row.chance for sign, row in rows.items() if sign not in single}
    words = {bytes(row.sign): math.log(row.n / total) for row in common}
    return learned, KnownWords({word: math.log(0.5 / total) for word in learned if not word.endswith(b"-")} | words)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    may_learn: Column | None = None,
) -> DataFrame:
    """`docs` with one more column, `toxicity`, from 0 to 1.

    Labels are taken from the rows of `labels` (key, label) for which
    `may_learn` holds, at most `TRAINING_DOCUMENTS` of them in the order of a
    hash. The character model covers all texts. Rows without a label teach
    nothing; without any labels every text scores 0.

    A text's score is the chance that at least one of its words makes it
    toxic, if each does so by itself. A null or empty text has no words. A
    column that is already called `toxicity` is replaced.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    usable = usable.where(may_learn) if may_learn is not None else usable
    sample = usable.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("key"), "label")
    sample = F.broadcast(sample.limit(TRAINING_DOCUMENTS))
    model = character_model(docs, text).tolist()
    labelled = docs.join(sample, docs[key] == sample["key"]).select(docs[text].alias("text"), "label")
    learned, words = learned_signs(labelled, model)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chances = Scores(learned, model, words)
        for texts in batches:
            found = []
            for raw in as_bytes(texts):
                clean = math.prod(1 - chances[token] for token in tokens(raw))
                found.append(1 - clean)
                if len(chances) > CACHED_TOKENS:
                    chances.clear()
            yield pa.array(found, pa.float64())

    return docs.withColumn("toxicity", score(F.col(text)))
