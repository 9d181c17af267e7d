"""Find benchmark items in training texts, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become placeholders.
Windows of template words are joined by hash with those of the benchmark.
Words put in or left out shift the rest of an item, so windows at nearby shifts
count together. Where enough of an item lines up with a text, the slots decide:
a true copy puts the same new value wherever the item repeats an old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import bound, sent_if_few, stored

WINDOW_WORDS = 8
MIN_SHARE = 0.5

#: Private characters mark names and units; numbers keep their leading digit.
NAME, UNIT, END_OF_MARKS = "", "", ""
#: Stands between the words of one name.
JOINT = ""
NUMBER = "0"
UNITS = (
    "mm|cm|km|kg|mg|ml|m|g|l|kb|mb|gb|tb|ms|kw|kwh|mph|kph|hz|ghz|oz|lbs?|ft|inch(?:es)?|miles?|yards?"
    "|met(?:er|re)s?|kilomet(?:er|re)s?|(?:kilo)?grams?|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?"
    "|months?|years?|percent|dollars?|euros?|pounds?|cents?|degrees?"
)


def marked_words(text: Column) -> Column:
    """Lower-case words; names and units start with their mark, numbers with a digit.

    A name is a run of capitalised words inside a sentence; a unit follows a number.
    """
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:]\s)(?=\p{Lu}\p{Ll})", NAME)
    text = F.regexp_replace(text, rf"({NAME}[\p{{L}}\p{{M}}\p{{N}}]++|\G(?!^)[\p{{L}}\p{{M}}\p{{N}}]++)\s{NAME}", f"$1{JOINT}")
    text = F.regexp_replace(text, rf"(?<=\d)\s?(?=(?i:{UNITS})\b)", f" {UNIT}")
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{UNIT}{JOINT}]+"), "")


def is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def is_marked(word: Column) -> Column:
    return (word >= NAME) & (word < END_OF_MARKS)


def template(words: Column) -> Column:
    """The words with every number, name and unit replaced by its placeholder."""
    return F.transform(
        words, lambda w: F.when(is_number(w), NUMBER).when(is_marked(w), F.substring(w, 1, 1)).otherwise(w)
    )


def is_crowded(window: Column, size: int) -> Column:
    """Whether placeholders outnumber the words of a template's window, so that it says little."""
    return 2 * F.size(F.filter(window, lambda w: w.isin(NUMBER, NAME, UNIT))) > size


def has_crowded(plain: Column, size: int) -> Column:
    """Whether any window of a template is crowded; most texts have none and need no look at each window."""
    slots = F.filter(F.transform(plain, lambda w, i: F.when(w.isin(NUMBER, NAME, UNIT), i)), lambda i: i.isNotNull())
    return bound(slots, lambda slots: F.exists(
        F.transform(slots, lambda i, k: F.coalesce(F.get(slots, k + size // 2) - i < size, F.lit(False))), lambda near: near
    ))


def windows(words: Column, size: int) -> Column:
    """A hash for each window of `size` words; fewer words are one window, none have none.

    It is that of the window's template, or of its very words where the template is crowded.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    of_template = lambda plain: F.transform(starts, lambda i: F.xxhash64(F.slice(plain, i, size)))
    of_either = lambda plain: F.transform(
        starts,
        lambda i: F.when(is_crowded(F.slice(plain, i, size), size), F.xxhash64(F.slice(words, i, size)))
        .otherwise(F.xxhash64(F.slice(plain, i, size))),
    )
    hashes = lambda plain: F.when(has_crowded(plain, size), of_either(plain)).otherwise(of_template(plain))
    return F.when(F.size(words) > 0, bound(template(words), hashes))


def slot_pairs(item: Column, text: Column, shift: Column, at: Column, size: int) -> Column:
    """(value in the item, value in the text) for the item's slots inside the windows that start at `at`."""
    places = F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(i, F.least(i + size, F.size(item)) - 1))))
    slots = F.filter(places, lambda i: is_number(F.get(item, i)) | is_marked(F.get(item, i)))
    return F.transform(slots, lambda i: F.struct(F.get(item, i).alias("old"), F.get(text, i + shift).alias("new")))


def covered(at: Column, size: int) -> Column:
    """How many windows of an item are matched, counting those across an edit.

    Windows between two matched ones count if these leave out at most one word
    of the item, which was then replaced or has others beside it.
    """
    return F.aggregate(
        F.array_sort(F.array_distinct(at)),
        F.struct(F.lit(-2 * size).alias("last"), F.lit(0).alias("n")),
        lambda done, i: F.struct(
            i.alias("last"), (done["n"] + F.when(i - done["last"] <= size + 1, i - done["last"]).otherwise(1)).alias("n")
        ),
        lambda done: done["n"],
    )


def agreeing_windows(item: Column, text: Column, alignments: Column, size: int) -> Column:
    """The item's windows that the text holds at nearby shifts with one new value for each old one.

    The alignment with most windows comes first. Each other one adds its
    windows if its values agree with those before; no window of the item or
    of the text counts twice.
    """

    def add(done: Column, alignment: Column) -> Column:
        shift = alignment["shift"]
        unused = F.filter(
            alignment["at"], lambda i: ~F.array_contains(done["at"], i) & ~F.array_contains(done["places"], i + shift)
        )

        def with_new(new: Column) -> Column:
            pairs = F.array_distinct(F.concat(done["pairs"], slot_pairs(item, text, shift, new, size)))
            return bound(pairs, lambda pairs: F.when(
                F.size(pairs) == F.size(F.array_distinct(pairs["old"])),
                F.struct(
                    F.concat(done["at"], new).alias("at"),
                    F.concat(done["places"], F.transform(new, lambda i: i + shift)).alias("places"),
                    pairs.alias("pairs"),
                ),
            ).otherwise(done))

        return bound(unused, with_new)

    state = "at array<int>, places array<int>, pairs array<struct<old: string, new: string>>"
    none = F.from_json(F.lit('{"at": [], "places": [], "pairs": []}'), state)
    return F.aggregate(F.sort_array(alignments, asc=False), none, add, lambda done: done["at"])


def with_crowded(alignments: Column, crowded: Column, item: Column, text: Column, size: int) -> Column:
    """The alignments, each with the crowded windows whose templates also match beside one that is not crowded."""

    def extended(alignment: Column) -> Column:
        same = lambda i: (i + alignment["shift"] >= 0) & (
            template(F.slice(item, i + 1, size)) == template(F.slice(text, F.greatest(i + alignment["shift"], F.lit(0)) + 1, size))
        )
        at = F.when(
            F.size(F.array_except(alignment["at"], crowded)) > 0, F.array_union(alignment["at"], F.filter(crowded, same))
        ).otherwise(alignment["at"])
        return bound(at, lambda at: F.struct(F.size(at).alias("n"), alignment["shift"].alias("shift"), at.alias("at")))

    return F.when(F.size(crowded) > 0, F.transform(alignments, extended)).otherwise(alignments)


def text_identity(text: Column) -> list[Column]:
    """Hash and length that stand for a text, so that copies are looked up once."""
    return [F.xxhash64(text).alias("text_hash"), F.length(text).alias("text_length")]


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The benchmark items that each distinct text of `docs` holds.

    Returns text_hash and text_length (see `text_identity`), item, and share:
    the part of the item's windows that one region of the text holds, at least
    `min_share`. Words may be put in, left out or replaced between them.

    An item of fewer than `window_words` words is found only where a text
    consists of it. An edit with fewer than `window_words` words of the item on
    one side loses that side, which can hide an item of few words. Null and
    empty texts or items match nothing. Repeated rows of either table change
    nothing, and other columns are left out.
    """
    identity = ["text_hash", "text_length"]
    texts = docs.select(*text_identity(F.col(text)), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), marked_words(F.col(item_text)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).withColumn(
        "n_windows", F.greatest(F.size("item_words") - window_words + 1, F.lit(1))
    )
    crowded = F.filter(
        F.sequence(F.lit(0), F.col("n_windows") - 1),
        lambda i: is_crowded(template(F.slice("item_words", i + 1, window_words)), window_words),
    )
    items = stored(items.withColumn("crowded", crowded), "items")
    known = items.select("item", "n_windows", F.posexplode(windows(F.col("item_words"), window_words)).alias("at", "hash"))
    known = sent_if_few(known)

    places = texts.select(*identity, marked_words(F.col("text")).alias("words")).select(
        *identity, F.posexplode(windows(F.col("words"), window_words)).alias("place", "hash")
    )
    # A region is twice as long as an item and overlaps the next by half, so nearby shifts always share one.
    item_key, length = ["item", "n_windows"], F.greatest("n_windows", F.lit(window_words))
    region = F.floor(F.col("shift") / length)
    regions = (
        places.join(known, "hash")
        .groupBy(*identity, *item_key, (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("at"))
        .withColumn("region", F.explode(F.array(region, region - 1)))
        .groupBy(*identity, *item_key, "region")
        .agg(F.collect_list(F.struct(F.size("at").alias("n"), "shift", "at")).alias("alignments"))
        .join(items, item_key)
        .where(covered(F.concat(F.flatten("alignments.at"), "crowded"), window_words) >= min_share * F.col("n_windows"))
    )
    agreeing = bound(marked_words(F.col("text")), lambda words: agreeing_windows(
        F.col("item_words"), words,
        with_crowded(F.col("alignments"), F.col("crowded"), F.col("item_words"), words, window_words), window_words,
    ))
    # Only texts with enough matches travel, and of equal ones only one.
    regions = stored(regions, "regions")
    suspects = texts.join(sent_if_few(regions.select(identity).distinct()), identity, "left_semi").dropDuplicates(identity)
    return (
        suspects.join(regions, identity)
        .select(*identity, "item", (covered(agreeing, window_words) / F.col("n_windows")).alias("share"))
        .where(F.col("share") >= min_share)
        .groupBy(*identity, "item")
        .agg(F.max("share").alias("share"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark item; all their columns stay."""
    found = stored(leaked_items(docs, benchmark, text, **options).select("text_hash", "text_length").distinct(), "leaks")
    text_hash, length = text_identity(docs[text])
    return docs.join(sent_if_few(found), (text_hash == found["text_hash"]) & (length == found["text_length"]), "left_anti")
