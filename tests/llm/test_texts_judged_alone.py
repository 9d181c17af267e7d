"""Operators that judge each text by itself: line cleaning, licenses, toxicity, likelihood."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm import licenses, likelihood, quality, queries, toxicity
from tables import table_dir

PROSE = " ".join(f"River{i} meets stone{i} near bridge{i} today." for i in range(10))


def texts(spark, *rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def by_id(df, column=None):
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def test_line_cleaning_keeps_prose_and_drops_menus(spark):
    menu = "home | news | about | contact | jobs"
    rows = [PROSE, f"{menu}\n{PROSE}\nAll rights reserved.", "\n".join([menu] * 30 + [PROSE]), None, "", "Too short.", PROSE.upper(),
            "word " * 100]
    got = by_id(quality.clean_documents(texts(spark, *rows).withColumn("n_words", F.lit("mine"))))
    assert [got[i].cleaning.kept for i in range(8)] == [True, True, False, False, False, False, False, False]
    assert got[1].cleaning.clean_text == PROSE
    assert got[7].cleaning.base_failed and not got[6].cleaning.base_failed
    assert got[0].n_words == "mine" and got[3].cleaning.n_words == 0
    assert quality.clean_documents(texts(spark, "x").limit(0)).count() == 0


def test_line_cleaning_keeps_prose_of_other_scripts(spark):
    hindi = "\n".join(f"नदी {i} के पास एक पुराना गाँव है जहाँ लोग सुबह काम करते हैं।" for i in range(6))
    urdu = "\n".join(f"دریا {i} کے پاس ایک پرانا گاؤں ہے جہاں لوگ صبح کام کرتے ہیں۔" for i in range(6))
    thai = "\n".join(f"แม่น้ำ {i} อยู่ ใกล้ หมู่บ้าน เก่า ที่ ผู้คน ทำงาน ตอนเช้า" for i in range(6))
    about_privacy = PROSE + " The new privacy policy of the town was met with doubt. " + PROSE.replace("meets", "leaves").replace("near", "behind")
    rows = [hindi, urdu, thai, about_privacy, f"{PROSE}\nRead our privacy policy."]
    got = by_id(quality.clean_documents(texts(spark, *rows)), "cleaning")
    assert [got[i].clean_text for i in range(5)] == [*rows[:4], PROSE]
    assert [got[i].lost_share for i in range(4)] == [0.0] * 4 and got[3].kept and got[4].kept


def test_text_counts_match_a_plain_count(spark, odd_dir):
    def plain(text):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in (text or "").split("\n") if line.encode().strip()]
        return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(repeated))

    docs = queries.read_table(spark, odd_dir, "documents").select("text").distinct()
    for row in quality.clean_documents(docs).collect():
        got = row.cleaning
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == plain(row.text)


def test_licenses_overlap_and_phrases(spark):
    rows = [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "x under the MIT license; CC BY-NC 4.0 and cc by nc",
        "SPDX-License-Identifier: Apache-2.0", None, "", "mitigate the apache tribe", "é" * 100_000,
    ]
    got = by_id(licenses.scan_licenses(texts(spark, *rows)), "license")
    assert [got[i].labels for i in range(7)] == ["lgpl-3", "cc-by-nc,mit", "apache-2", "", "", "", ""]
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 11, "cc-by-nc,mit")
    assert got[0].first_word is None and [d.label for d in got[0].detections] == ["lgpl-3"]
    assert got[6].n_words == 1 and got[3].score == 0


def examples(parsed):
    """Texts that a parsed pattern matches, with every alternative and every optional part in one of them at least."""
    found = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts = [chr(value)]
        elif kind == "IN":
            parts = [chr(v) if str(k) == "LITERAL" else "x" for k, v in value]
        elif kind == "BRANCH":
            parts = [e for branch in value[1] for e in examples(branch)]
        elif kind == "SUBPATTERN":
            parts = examples(value[-1])
        elif kind == "MAX_REPEAT":
            parts = [e * n for n in {value[0], value[0] + 1} for e in examples(value[2])]
            parts = [p for p in dict.fromkeys(parts) if value[1] > value[0] or p]
        else:
            assert kind in ("ASSERT", "ASSERT_NOT"), kind
            continue
        size = max(len(found), len(parts))
        found = [found[i % len(found)] + parts[i % len(parts)] for i in range(size)] if size > 50 else [f + p for f in found for p in parts]
    return found


def test_every_license_rule_has_a_keyword_that_its_examples_hold():
    for keyword, keyed in licenses.RULES.items():
        for rule in keyed:
            found = examples(re._parser.parse(rule.pattern.pattern.decode()))
            assert all(keyword.decode() in example for example in found), (keyword, rule)


def test_licenses_by_other_names_headings_and_identifiers():
    labels = {
        "Licensed under the Expat license": "mit", "See the PSF license": "python-2",
        "GNU General Public License version 3": "gpl-3", "Mozilla Public License 2.0": "mpl-2", "The MIT License": "mit",
        "SPDX-License-Identifier: EPL-2.0": "epl-2", "SPDX-License-Identifier: EUPL-1.2": "eupl-1.2",
        "SPDX-License-Identifier: CDDL-1.0": "cddl-1", "SPDX-License-Identifier: Artistic-2.0": "artistic-2",
        "The film takes some artistic license": "",
        "See the MIT website": "", "under the ISC umbrella": "", "see the FreeBSD handbook": "", "see the Apache 2.0 manual": "",
        "under the FreeBSD license": "bsd-2-clause", "License: MIT": "mit", "subject to the GPL v3": "gpl-3",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
        "SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR GPL-2.0-only": "bsd-3-clause,gpl-2,mit",
        "Copyright 2020 A. All rights reserved.": "proprietary",
        "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "SPDX-License-Identifier: " + "or " * 5000: "",
    }
    assert {text: licenses.scan(text.encode())[5] for text in labels} == labels


def test_disguised_words_are_restored_and_scored(spark):
    # Made-up texts and labels; "zorgle" stands for an insult.
    clean = [f"a calm text about river number {i} and the {w} garden" for i in range(30) for w in ("old", "green")]
    toxic = [f"you {w} zorgle of case {i}" for i in range(30) for w in ("total", "utter")]
    hidden = ["what a z0rgle", "such a zorgleee", "you z o r g l e there", "the river garden", None, ""]
    docs = texts(spark, *clean, *toxic, *hidden)
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(docs, labels), "toxicity")
    assert [got[i] > 0.5 for i in range(120, 126)] == [True, True, True, False, False, False]
    assert set(by_id(toxicity.score_toxicity(docs, labels.limit(0)), "toxicity").values()) == {0.0}


def test_disguised_words_beside_others_in_a_run_or_long_token(spark):
    # Made-up texts and labels; "zorgle" stands for an insult.
    clean = [f"you are a calm man by river number {i} and the {w} garden" for i in range(30) for w in ("old", "green")]
    toxic = [f"you {w} zorgle of case {i}" for i in range(30) for w in ("total", "utter")]
    path = "-".join(["river"] * 20)
    rows = ["you are a z o r g l e man", "y o u z o r g l e", f"{path}/z0rgle/{path}", "t h e r i v e r", "0a1b" * 50_000]
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(texts(spark, *clean, *toxic, *rows), labels), "toxicity")
    assert [got[i] > 0.5 for i in range(120, 125)] == [True, True, True, False, False]


def test_words_of_any_length_part_a_run():
    long, strange = b"donaudampfschifffahrtsgesellschaftskapitaen", b"qx" * 40
    words = toxicity.KnownWords({long: -9.0, b"the": -2.0, b"old": -5.0, b"o": -8.0})
    assert toxicity.parted(b"theold" + long + b"the", words) == [b"the", b"old", long, b"the"]
    assert toxicity.parted(b"the" + strange + b"old", words) == [b"the", strange, b"old"]
    assert toxicity.parted(b"", words) == []


def test_toxicity_on_held_out_documents(spark):
    data_dir = table_dir("sf0.1")
    labels = queries.read_table(spark, data_dir, "labels").join(
        queries.read_table(spark, data_dir, "documents").where("lang = 'en'").select("doc_id"), "doc_id"
    )
    held_out = queries.toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    right = held_out.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def all_paths(word, weights):
    """Probability of a word, by trying every way to cut it."""
    if not word:
        return 1.0
    return sum(math.exp(weights[word[:i]]) * all_paths(word[i:], weights) for i in range(1, len(word) + 1) if word[:i] in weights)


def test_lattice_sums_every_segmentation():
    pieces = {"▁": 0.1, "▁a": 0.1, "a": 0.2, "b": 0.2, "ab": 0.1, "ba": 0.1, "▁ab": 0.2}
    weights = {piece: math.log(p) for piece, p in pieces.items()}
    lattice = likelihood.Lattice(weights)
    for word in ("▁", "▁a", "▁abab", "▁bbaab"):
        assert lattice.log_probability(word) == pytest.approx(math.log(all_paths(word, weights)))
    counts = Counter()
    lattice.add_expected("▁abab", 2.0, counts)
    assert sum(len(piece) * n for piece, n in counts.items()) == pytest.approx(2 * len("▁abab"))


def test_many_lattices_at_once_give_what_each_gives_alone():
    weights = likelihood.first_weights(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["▁", "▁the", "▁station", "▁stations", "▁日本語𝒳x", "▁çé", "▁a", "▁" + "ab" * likelihood.LONG_WORD]
    times = np.arange(1.0, len(words) + 1)
    alone, together = likelihood.Lattice(weights), likelihood.Lattices(weights)
    assert together.log_probabilities(words) == pytest.approx([alone.log_probability(word) for word in words])
    one, all_at_once = defaultdict(float), defaultdict(float)
    for word, n in zip(words, times):
        alone.add_expected(word, n, one)
    together.add_all_expected(words, times, all_at_once)
    assert {k: v for k, v in all_at_once.items() if v > 1e-9} == pytest.approx({k: v for k, v in one.items() if v > 1e-9})


def test_likelihood_by_word_frequency_matches_a_plain_count(spark):
    rows = ["The cat and the dog.", "the CAT", None, "", "a bird 鳥  x", "the cat and a zebra", "the cat"]
    docs = texts(spark, *rows).withColumn("score", F.lit("mine"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = by_id(likelihood.score_texts(docs, vocabulary, learns=F.col("doc_id") != 5))
    split = [[*(row or "").encode().lower().split(), None] for row in rows]
    counts = Counter(word for i, words in enumerate(split) if i != 5 for word in words)
    total = sum(counts.values())
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].score < 0
    assert got[6].score == got[1].score > got[5].score
    assert likelihood.score_texts(docs.limit(0), vocabulary, learns=F.lit(True)).count() == 0


def test_likelihoods_of_single_words_add_up_to_less_than_one(spark):
    words = sorted({w for i in range(40) for w in ("the", "a", f"word{i}", f"river{i % 7}", "garden"[: i % 6 + 1])})
    docs = texts(spark, "", *words, "the the the a river1", "wordy", "zzqxv")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = by_id(likelihood.score_texts(docs, vocabulary, learns=F.col("doc_id") < len(words) + 2), "score")
    end = got[0]
    total = 10**end + sum(10 ** (got[i + 1] - end) for i in range(len(words)))
    assert 0.3 < total < 1
    assert got[words.index("the") + 1] > got[words.index("word9") + 1] > got[len(words) + 2] > got[len(words) + 3]


def test_held_out_share_follows_the_id(spark, smallest_dir):
    for row in queries.text_likelihoods(spark, smallest_dir).select("doc_id", "held_out").collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
