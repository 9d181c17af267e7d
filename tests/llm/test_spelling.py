"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from clickmart.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    found = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return found


def test_variants_match_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randrange(5, 12)))
        for power in range(4):
            counts[word] = rng.choice([4, 5, 6, 25, 30, 150, 1000])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b" + word[at]]) + word[at + 1 :]
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == expected(counts)
    assert sum(r[0] is not None for r in expected(counts).values()) > 20


def test_counts_of_odd_texts(spark):
    rows = [(1, "Straße straße STRASSE, ÉTÉ été"), (2, None), (3, ""), (4, "a1b_a 語 x×y")]
    docs = spark.createDataFrame(rows, "n long, text string")
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"straße": 2, "strasse": 1, "ÉtÉ": 1, "été": 1, "a": 2, "b": 1, "x×y": 1}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
