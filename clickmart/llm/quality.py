"""Line-first cleaning: drop lines that are not prose, then documents that lost too much.

Each line is judged by itself, so a footer or a menu costs a good page only
that line. What the rules take away is then held against the whole text: a
document that is mostly menu, markup or shouting is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from clickmart.llm.texts import struct_array

MAX_LOST = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = b"#*$%&|<>"
#: Full stops, question and exclamation marks of the scripts that have them.
STOPS = ".!?…。．！？｡؟۔।॥։።፧။།។៕᙮"
SENTENCE_END = re.compile(rf"""[{STOPS}]["'”’»)\]」』]*(?:\s|$)|[。！？]""")
#: Thai, Lao and others that part sentences by spaces.
WITHOUT_STOPS = re.compile("[\u0e00-\u0eff]")
SEPARATORS = re.compile(r"[|»›•·]|\s[>/]\s")
MARKED_WORD = re.compile(r"[#*$%&<>=^~]{2,}(?:\s|$)")
BOILERPLATE = (
    "all rights reserved", "copyright (c)", "©", "licensed under", "cookie policy", "cookie settings",
    "privacy policy", "terms of use", "terms of service", "sign in to", "log in to", "subscribe to",
    "enable javascript", "click here",
)
#: A phrase makes a line boilerplate if it has no more words than this for each.
WORDS_PER_PHRASE = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = StructType(
    [StructField(name, LongType()) for name in COUNTS]
    + [StructField("lost_share", DoubleType()), StructField("clean_text", StringType())]
)


def failed_rule(line: str) -> str | None:
    """The first rule that a line breaks: navigation, symbols, shouting, boilerplate or punctuation."""
    words = max(1, line.count(" ") + 1)
    if (cuts := len(SEPARATORS.findall(line))) >= 3 and cuts * 10 >= words:
        return "navigation"
    if (marked := len(MARKED_WORD.findall(line))) >= 3 and marked * 5 >= words:
        return "symbols"
    if words >= 5 and line.upper() == line and line.lower() != line:
        return "shouting"
    lowered = line.lower()
    if words <= WORDS_PER_PHRASE * sum(lowered.count(phrase) for phrase in BOILERPLATE if phrase in lowered):
        return "boilerplate"
    if not SENTENCE_END.search(line) and not WITHOUT_STOPS.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def judge(raw: bytes) -> tuple:
    """Counts of one text, the share of it that failing lines hold, and what the other lines hold."""
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    kept, lost, total = [], 0, 0
    for line in lines:
        text = line.decode("utf-8", "replace").strip()
        total += len(text)
        if failed_rule(text):
            lost += len(text)
        else:
            kept.append(text)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        lost / total if total else 1.0,
        "\n".join(kept),
    )


@F.arrow_udf(RESULT)
def judged(texts: pa.Array) -> pa.Array:
    return struct_array(texts, RESULT, judge)


def clean_documents(docs: DataFrame, text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Judge every text and return `docs` with one more column, the struct `cleaning`.

    It holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    lost_share, clean_text (the lines that pass, joined by newlines),
    base_failed (under 50 words, or over half of the words in repeated
    three-word windows) and kept (neither that nor more than `max_lost` of
    the text in failing lines).

    A null or empty text has no words, so it fails. Repeated rows are judged
    alike. A column that is already called `cleaning` is replaced.
    """
    result = F.col("cleaning")
    judge_once = judged.asNondeterministic()  # else a filter on the result would judge every text again
    return (
        docs.withColumn("cleaning", judge_once(F.col(text)))
        .withColumn(
            "cleaning",
            result.withField(
                "base_failed",
                (result["n_words"] < MIN_WORDS)
                | (100 * result["n_repeat_words"] > MAX_REPEATED_PERCENT * result["n_words"]),
            ),
        )
        .withColumn(
            "cleaning",
            result.withField("kept", ~result["base_failed"] & (result["lost_share"] <= F.lit(max_lost))),
        )
    )
