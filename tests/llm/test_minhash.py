"""Near-duplicate groups by circulant MinHash."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickmart.llm import minhash, queries, shingles


def shingle_set(text: str | None) -> set[bytes]:
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: dict) -> dict:
    """(number of shingles, smallest connected id) of each text, by comparing all pairs."""
    sets = {i: shingle_set(text) for i, text in rows.items()}
    group = {i: i for i in rows}
    for i in sorted(rows):
        for j in sorted(rows):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in rows}


def found(docs) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}


def test_hashes_tell_words_and_shingles_apart():
    texts = ["One two", " one\ttwo\n", "one tw o", "", None, "a b c d e f a b c d e", "ONE TWO É", "one two é", "onetwo"]
    got = list(shingles.shingle_hashes(pa.array(texts), 5))
    hashes, counts = np.concatenate([h for h, _ in got]), np.concatenate([c for _, c in got])
    assert counts.tolist() == [len(shingle_set(t)) for t in texts]
    one = [set(part.tolist()) for part in np.split(hashes, np.cumsum(counts)[:-1])]
    assert one[0] == one[1] != one[2] and one[6] != one[7] and one[8] != one[0]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    common, a, b = (rng.integers(0, 1 << 63, n, np.uint64) for n in (600, 200, 200))
    both = minhash.signatures(np.concatenate([common, a, common, b]), np.array([800, 800]), 2000)
    assert (both[0] == both[1]).mean() == pytest.approx(0.6, abs=0.05)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 8)  # so that crowded bands are cut into blocks here too
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for size in (12, 40, 150):
        base = [word() for _ in range(size)]
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(size)] = word()
            rows.append(" ".join(text))
    rows += ["a b c", "A b\nc", "a b c d", None, "", "  ", rows[3], rows[30].upper()]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("name", F.lit("mine"))
    assert found(docs) == expected(dict(enumerate(rows)))
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_groups_of_odd_documents_match_brute_force(spark, odd_dir):
    docs = queries.read_table(spark, odd_dir, "documents")
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert found(docs) == expected(rows)


def test_rows_that_repeat_a_key_keep_their_own_group(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (2, text), (2, "other words"), (None, text), (None, None)], "doc_id long, text string")
    rows = sorted(tuple(r) for r in minhash.near_duplicates(docs).na.fill(-1).collect())
    assert rows == [(-1, 0, -1), (-1, 2, 1), (1, 2, 1), (2, 1, 2), (2, 2, 1)]
