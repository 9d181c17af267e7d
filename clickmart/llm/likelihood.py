"""Probability of texts under a subword model that counts every segmentation.

The pieces of an existing vocabulary, with their scores as first weights, span
a lattice over each word. The forward recursion sums the probability of all
paths in log space, so a word does not depend on one way to cut it. Pieces
never cross white space, hence a text's probability is the product over its
words, and each distinct word is worked out once for the whole corpus.

Every word seen in learning is one more path through its lattice, weighted by
how often it was seen. A part of the probability, set by how many words were
seen only once or twice, is kept for the paths through the vocabulary's pieces.
So what the model knows grows with the corpus, and it can still spell new words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType

from clickmart.llm.texts import as_bytes, stored

WORD_START = "▁"
ESTIMATES = 2
UNSEEN = 0.1
BLOCK_BYTES = 16 << 20
LONG_WORD = 40
MULTIPLIER = 0x9E3779B97F4A7C15


def first_weights(vocabulary_file: str) -> dict[str, float]:
    """Log weights of the pieces of a sentencepiece file.

    Merge vocabularies score a piece by minus its rank; frequency falls with
    rank as one over it, which gives the weight.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    usable = [i for i in range(len(pieces)) if not pieces.is_control(i) and not pieces.is_unknown(i)]
    weights = {pieces.id_to_piece(i): -math.log(10 - pieces.get_score(i)) for i in usable}
    total = math.log(sum(map(math.exp, weights.values())))
    return {piece: weight - total for piece, weight in weights.items()}


class Lattice:
    """Every way to cut a word into pieces; a character without a piece is spelled in bytes."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.longest = max(map(len, weights))
        self.spelled = [weights.get(f"<0x{byte:02X}>", -20.0) for byte in range(256)]

    def edges(self, word: str) -> list[tuple[int, int, float]]:
        """(start, end, log weight) in the order of their start."""
        found, n, weights = [], len(word), self.weights
        for i in range(n):
            if (single := weights.get(word[i])) is None:
                single = sum(self.spelled[byte] for byte in word[i].encode())
            found.append((i, i + 1, single))
            for j in range(i + 2, min(n, i + self.longest) + 1):
                if (weight := weights.get(word[i:j])) is not None:
                    found.append((i, j, weight))
        return found

    @staticmethod
    def forward(edges: list[tuple[int, int, float]], n: int) -> list[float]:
        """Log probability of reaching each position by any path."""
        reached = [-math.inf] * (n + 1)
        reached[0] = 0.0
        for i, j, weight in edges:
            new, old = reached[i] + weight, reached[j]
            high, low = (new, old) if new > old else (old, new)
            reached[j] = high + math.log1p(math.exp(low - high))
        return reached

    def log_probability(self, word: str) -> float:
        return self.forward(self.edges(word), len(word))[-1]

    def add_expected(self, word: str, times: float, counts: dict[str, float]) -> None:
        """Add how often each piece is expected in `times` copies of the word."""
        edges, n = self.edges(word), len(word)
        before = self.forward(edges, n)
        after = self.forward([(n - j, n - i, w) for i, j, w in sorted(edges, key=lambda e: -e[1])], n)
        for i, j, weight in edges:
            share = times * math.exp(before[i] + weight + after[n - j] - before[n])
            piece = word[i:j]
            if j - i > 1 or piece in self.weights:
                counts[piece] += share
            else:
                for byte in piece.encode():
                    counts[f"<0x{byte:02X}>"] += share


class Lattices(Lattice):
    """The lattices of many short words at once: those of one length form an array, worked on column by column."""

    def __init__(self, weights: dict[str, float]):
        super().__init__(weights)
        hashes = np.array([self.hashes(np.array([[*map(ord, piece)]]), len(piece))[0, 0] for piece in weights], np.uint64)
        order = np.argsort(hashes)
        self.pieces = np.array([*weights], object)[order]
        self.known = hashes[order]
        self.values = np.append(np.array([*weights.values()])[order], -np.inf)  # the last stands for no piece
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True

    @staticmethod
    def hashes(codes: np.ndarray, size: int, shorter: np.ndarray | None = None) -> np.ndarray:
        """Hashes of all stretches of `size` characters, given those one character shorter or none."""
        codes = codes.astype(np.uint64)
        for end in range(size if shorter is not None else 1, size + 1):
            before = shorter[:, : codes.shape[1] - end + 1] if shorter is not None else np.uint64(0)
            shorter = (before + codes[:, end - 1 :] + np.uint64(1)) * np.uint64(MULTIPLIER)
        return shorter

    def found(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each piece length, the piece that starts at each place of each word, and its log weight."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
        numbers, weights, hashes = [], [], None
        for size in range(1, min(codes.shape[1], self.longest) + 1):
            hashes = self.hashes(codes, size, hashes)
            number = np.full(hashes.shape, -1)
            likely = self.maybe[hashes >> np.uint64(44)]
            place = np.searchsorted(self.known[:-1], hashes[likely])
            number[likely] = np.where(self.known[place] == hashes[likely], place, -1)
            numbers.append(number)
            weights.append(self.values[number])
        for row, at in zip(*np.nonzero(numbers[0] < 0)):
            weights[0][row, at] = sum(self.spelled[byte] for byte in words[row][at].encode())
        return numbers, weights

    @staticmethod
    def reached(weights: list[np.ndarray]) -> np.ndarray:
        """Log probability of reaching each position of each word by any path."""
        n, length = weights[0].shape
        total = np.zeros((length + 1, n))
        for end in range(1, length + 1):
            paths = np.stack([total[end - m] + weights[m - 1][:, end - m] for m in range(1, min(end, len(weights)) + 1)])
            best = paths.max(0)
            total[end] = best + np.log(np.exp(paths - best).sum(0))
        return total

    def by_length(self, words: list[str]) -> Iterator[np.ndarray]:
        """Places of the words of each length; a long word comes alone."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            yield from np.split(group, len(group)) if len(group) and lengths[group[0]] > LONG_WORD else [group]

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        result = np.zeros(len(words))
        for group in self.by_length(words):
            if len(group) and len(words[group[0]]) > LONG_WORD:
                result[group] = self.log_probability(words[group[0]])
            elif len(group):
                result[group] = self.reached(self.found([words[i] for i in group])[1])[-1]
        return result

    def add_all_expected(self, words: list[str], times: np.ndarray, counts: dict[str, float]) -> None:
        """Add how often each piece is expected in the words, each taken `times` times."""
        sums = np.zeros(len(self.pieces))
        for group in self.by_length(words):
            if len(group) and len(words[group[0]]) > LONG_WORD:
                self.add_expected(words[group[0]], times[group[0]], counts)
            elif len(group):
                own = [words[i] for i in group]
                numbers, weights = self.found(own)
                before = self.reached(weights).T
                after = self.reached([w[:, ::-1] for w in weights]).T[:, ::-1]
                for size, (number, weight) in enumerate(zip(numbers, weights), 1):
                    path = before[:, : before.shape[1] - size] + weight + after[:, size:] - before[:, -1:]
                    share = np.exp(path) * times[group][:, None]
                    sums += np.bincount(number[number >= 0], share[number >= 0], len(sums))
                    for row, at in zip(*np.nonzero(number < 0)) if size == 1 else ():
                        for byte in own[row][at].encode():
                            counts[f"<0x{byte:02X}>"] += share[row, at]
        for place in np.flatnonzero(sums):
            counts[self.pieces[place]] += sums[place]


def with_whole_words(log_spelled: np.ndarray, n: np.ndarray, discount: float, kinds: int, total: int) -> np.ndarray:
    """Log probability of words by all paths: in pieces, or whole if they were seen (`n` times of `total`).

    Each of the `kinds` of words seen gives up `discount` of its count to the paths through pieces.
    """
    if not total:
        return log_spelled
    with np.errstate(divide="ignore"):
        whole = np.log(np.maximum(n - discount, 0) / total)
    return np.logaddexp(whole, math.log(discount * kinds / total) + log_spelled)


def spelled(word: bytes) -> str:
    return WORD_START + word.decode("utf-8", "replace")


def block_words(docs: DataFrame) -> DataFrame:
    """(block, word, n): the distinct words of each block of `docs` (key, text, learns, block).

    `n` counts a word in the texts that may be learned from.
    """
    names = ["block", "word", "n"]
    schema = StructType([StructField(name, BinaryType() if name == "word" else LongType()) for name in names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: dict[int, Counter] = defaultdict(Counter)
        for batch in batches:
            texts, learns, blocks = (batch.column(name) for name in ("text", "learns", "block"))
            for raw, learn, block in zip(as_bytes(texts), learns.to_pylist(), blocks.to_pylist()):
                words = raw.lower().split()
                learned[block].update(words if learn else dict.fromkeys(words, 0))
        for block, counts in learned.items():
            columns = [[block] * len(counts), counts.keys(), counts.values()]
            yield pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)], names)

    return docs.repartition("block").mapInArrow(count, schema)


def estimated(words: DataFrame, weights: dict[str, float], texts: int) -> tuple[dict[str, float], float]:
    """New log weights of the pieces, and of a text's end, from their expected counts in the learned words.

    Every distinct word counts once, since pieces are there to spell words not
    seen before, and each seen word gives them the same share.
    """
    schema = StructType([StructField("piece", StringType()), StructField("n", DoubleType())])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices, counts = Lattices(weights), defaultdict(float)
        for batch in batches:
            lattices.add_all_expected([*map(spelled, batch.column(0).to_pylist())], np.ones(batch.num_rows), counts)
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.float64())], schema.names)

    found = words.where("n > 0").mapInArrow(expect, schema).groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = dict.fromkeys(weights, UNSEEN) | {row.piece: row.n + UNSEEN for row in found}  # at most one for each piece
    end = min(texts, 1) + UNSEEN
    total = math.log(sum(counts.values()) + end)
    return {piece: math.log(n) - total for piece, n in counts.items()}, math.log(end) - total


def score_texts(
    docs: DataFrame, vocabulary_file: str, learns: Column, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every text by the piece lattice and, beside it, by plain word frequencies.

    Both learn from the rows for which `learns` holds. Words are lower-cased
    in A-Z and end at ASCII white space; each text closes with an end token.

    Returns the key, n_tokens (words and the end), n_known (those seen in
    learning), train_tokens (all that was learned from), base_score (log10
    probability by word frequency, `UNSEEN` added to each count) and score
    (log10 probability of the text, all segmentations counted).

    A null or empty text is its end token alone. Rows with the same key are
    scored one by one. Other columns are left out, so none can clash.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), learns.alias("learns"))
    size, texts = docs.agg(F.sum(F.octet_length("text")), F.count(F.when(F.col("learns"), 1))).first()
    # Texts meet the scores of their words in blocks of bounded size, each with every word once.
    blocks = (size or 0) // BLOCK_BYTES + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(blocks)))
    in_blocks = stored(block_words(docs), "block-words")
    words = stored(in_blocks.groupBy("word").agg(F.sum("n").alias("n")), "words")
    distinct, total, once, twice = words.agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    weights = first_weights(vocabulary_file)
    for _ in range(ESTIMATES):
        weights, end_weight = estimated(words, weights, texts)

    learned_tokens, learned_kinds = total + texts, distinct + (texts > 0)
    seen = {"discount": (once + 1) / (once + 2 * twice + 2), "kinds": learned_kinds, "total": learned_tokens}
    norm = math.log10(learned_tokens + UNSEEN * (learned_kinds + 1))
    scored_word = StructType(
        [StructField("word", BinaryType()), StructField("n", LongType()), StructField("weight", DoubleType())]
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(weights)
        for batch in batches:
            found = lattices.log_probabilities([*map(spelled, batch.column(0).to_pylist())])
            found = with_whole_words(found, batch.column(1).to_numpy(), **seen)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], scored_word.names)

    known = in_blocks.select("block", "word").join(words.mapInArrow(weigh, scored_word), "word")
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    result = StructType(
        [StructField("key", docs.schema["key"].dataType)]
        + [StructField(name, LongType() if name[0] in "nt" else DoubleType()) for name in names]
    )

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        place = {word: i for i, word in enumerate(words["word"].to_pylist())}
        counts = words["n"].to_numpy()
        table = np.stack([counts > 0, np.log10(counts + UNSEEN), words["weight"].to_numpy() / math.log(10)], axis=1)
        end = np.array([texts_learned > 0, math.log10(texts_learned + UNSEEN), end_score / math.log(10)])
        rows = []
        for raw in (raw for chunk in texts["text"].chunks for raw in as_bytes(chunk)):
            split = raw.lower().split()
            sums = table[np.fromiter(map(place.__getitem__, split), np.int64, len(split))].sum(0) + end
            n = len(split) + 1
            rows.append((n, int(sums[0]), learned_tokens, sums[1] - n * norm, sums[2]))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.float64()] * 2)]
        return pa.Table.from_arrays([texts["key"], *columns], result.names)

    texts_learned, end_score = texts, float(with_whole_words(np.array(end_weight), np.array(texts), **seen))
    return (
        docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(add_up, result).withColumnRenamed("key", key)
    )
