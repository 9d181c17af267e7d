"""Secret scan: candidate strings in texts, with a random forest that removes false positives.

Any long run of letters and digits may be a key or a card number, a file hash,
an order id. What sets secrets apart is how they are built and what stands
around them, and the forest learns that from labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import bound, sent_if_few, stored, unused

LONG_CHARS = 12
TRAINING_FINDINGS = 20_000
TREES, DEPTH, SEED = 40, 8, 17
REPLACEMENT = "[secret removed]"

#: A run of at least LONG_CHARS characters that keys are written in, with a digit among them.
LONG_RUN = rf"(?<![\w+/-])(?=[A-Za-z_+/-]*\d)[\w+/-]{{{LONG_CHARS},}}={{0,2}}"
ISSUED = r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{36,}|(?:sk|rk)_live_\w{16,}|xox[abprs]-[\w-]{10,}|AIza[\w-]{35})$"
SECRET_NAMES = r"pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth"
HASH_NAMES = r"sha-?\d*|md5|commit|checksum|digest|revision|etag|integrity|fingerprint"
ID_NAMES = r"uuid|guid|order|invoice|phone|tel|card|account|serial|isbn|version|build|ticket"
DICTIONARY = (
    "example|sample|test|demo|dummy|change|your|user|name|admin|mail|file|image|data|table|index|report|order|page"
    "|news|blog|post|item|product|version|release|build|server|client|service|public|private|static|content|home"
    "|january|february|march|april|june|july|august|september|october|november|december|the|and|for|with|this|that"
    "|none|null|true|false|required|optional|invalid|missing|expired|wrong|reset|string|value|field|must|here|never"
)
#: The most usual pairs of letters in European languages; random letters rarely have them.
USUAL_PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi|ri|ro|ic|ne|ea|ra|ce|li|ch|ll|be|ma|si|om|ur"

#: A value assigned to a secret's name, whatever it consists of, up to its closing quote or punctuation.
NAMED = rf"(?i)(?:^|[^a-z])(?:{SECRET_NAMES})[a-z0-9_-]*[\"'`]?\s*[:=]"
ASSIGNED = rf"{NAMED}+>?\s*[\"'`]?([^\s\"'`]*?\w[^\s\"'`]*?)(?:[\"'`].*|[)>\],;.]*)\s*$"

FEATURES = {
    "chars": lambda: F.length("value"),
    "digit_share": lambda: share(r"[^0-9]"),
    "upper_share": lambda: share(r"[^A-Z]"),
    "hex_share": lambda: share(r"[^0-9a-fA-F]"),
    "sign_share": lambda: share(r"\w"),
    "changes": lambda: F.regexp_count("value", F.lit(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]")) / F.length("value"),
    "usual_pairs": lambda: F.regexp_count(F.lower("value"), F.lit(rf"(?=(?:{USUAL_PAIRS}))")) / F.length("value"),
    "distinct_share": lambda: F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
    "dictionary": lambda: 1 - share(rf"(?i){DICTIONARY}"),
    "path_marks": lambda: F.regexp_count("word", F.lit(r"[/\\]|\.[a-z]{2,4}\b|@|://")),
    "assigned": lambda: F.concat_ws(" ", "before", "word").rlike(r"[=:]\s?[\"'`]?\S+$").cast("int"),
    "near_secret": lambda: near(SECRET_NAMES),
    "near_hash": lambda: near(HASH_NAMES),
    "near_id": lambda: near(ID_NAMES),
    "issued": lambda: F.col("value").rlike(ISSUED).cast("int"),
}

#: Made-up texts that show what may follow a secret's name: first secrets, then other words.
SECRET_EXAMPLES = """
password=hunter2024|password: Zx9!kLq2|passwd = rosebud77|pwd:Tr4il&error|secret=qhzkvwpxjtmbrnygdlcfskwq|api_key: mVkQzRtLpWxYbNcJ
token=xkqjzvwpfhgtrbmd|password="blue-Horse.42"|auth_token: 9f8e7d6c5b|passphrase=wq7#Lm|secret: PqXzRkVwTbNm|password=zebra!99
"""
OTHER_EXAMPLES = """
password: required|password: must|token: the|secret: never|auth: none|password: reset|token = string|password = null|secret: we
credentials: please|token: expired|password: your|password=changeme|api_key=YOUR_API_KEY|password: ********|passphrase: something
token: invalid|secret: butter|authentication: users|password: forgotten|secret=example|token=<token>|password: minimum|auth: disabled
"""
EXAMPLE_WEIGHT = 20.0


def share(removed: str) -> Column:
    """What is left of the value without the characters or words that match."""
    return F.length(F.regexp_replace("value", removed, "")) / F.length("value")


def near(names: str) -> Column:
    """Whether the words before the value, or the word that holds it, carry one of the names."""
    around = F.concat_ws(" ", "before", F.replace("word", "value", F.lit("")))
    return around.rlike(rf"(?i)(?:^|[^a-z])(?:{names})(?:[^a-z]|$)").cast("int")


def pieces(text: Column) -> Column:
    """The words of a text, each with the white space after it, so that they add up to the text."""
    return F.split(text, r"(?<=\s)(?=\S)")


def findings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate in every text: key, place (its word's number), value, word, before.

    A candidate is what is assigned to a secret's name, or a long run of
    letters and digits. `before` holds the two words before that of the
    candidate. A text with none gives no row.
    """

    def in_text(words: Column) -> Column:
        word = lambda i: F.rtrim(F.get(words, i))
        follows = lambda i: F.get(words, i - 1).rlike(r"[:=]>?\s*$")
        places = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: ((F.length(F.get(words, i)) >= LONG_CHARS) & F.get(words, i).rlike(LONG_RUN))
            | F.get(words, i).rlike(rf"{NAMED}+>?\S") | F.coalesce(follows(i), F.lit(False)),
        )
        return F.transform(places, lambda i: F.struct(
            i.alias("place"), F.regexp_replace(F.get(words, i), r"\s+$", "").alias("word"), F.concat_ws(" ", word(i - 2), word(i - 1)).alias("before")
        ))

    assigned = F.regexp_extract(F.concat_ws(" ", "before", "word"), ASSIGNED, 1)
    runs = F.regexp_extract_all("word", F.lit(LONG_RUN), F.lit(0))
    return (
        docs.where(F.col(text).rlike(rf"{LONG_RUN}|{NAMED}"))
        .select(F.col(key).alias(key), F.explode(bound(pieces(F.col(text)), in_text)).alias("found"))
        .select(key, "found.*")
        .withColumn("value", F.explode(F.when((assigned != "") & F.contains("word", assigned), F.array(assigned)).otherwise(runs)))
    )


def labelled_examples(docs: DataFrame) -> DataFrame:
    """Findings in the made-up texts above, with `is_secret`."""
    rows = [(text, label) for texts, label in ((SECRET_EXAMPLES, True), (OTHER_EXAMPLES, False)) for text in texts.replace("\n", "|").split("|") if text]
    known = F.explode(F.array(*(F.struct(F.lit(text).alias("text"), F.lit(label).alias("is_secret")) for text, label in rows)))
    return findings(docs.sparkSession.range(1).select(known.alias("row")).select("row.*"), "is_secret")


def labelled_by_form(found: DataFrame) -> DataFrame:
    """Findings whose form settles what they are, with `is_secret`; the rest are left out.

    Stands in for findings that people have labelled: keys of known issuers
    and mixed values assigned to a secret's name are secrets; plain numbers,
    UUIDs, placeholders and named checksums are not.
    """
    value = F.col("value")
    mixed = value.rlike(r"[A-Za-z]") & (F.regexp_count("value", F.lit(r"\d")) >= 3)
    harmless = (
        value.rlike(r"^[\d_+/-]+$")
        | value.rlike(r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
        | value.rlike(r"(?i)example|sample|dummy|changeme|your_|x{6}")
        | (near(HASH_NAMES) == 1)
    )
    secret = value.rlike(ISSUED) | (mixed & (near(SECRET_NAMES) == 1))
    return found.withColumn("is_secret", F.when(harmless, False).when(secret, True)).where("is_secret is not null")


def scored(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """`found` with `score`, the forest's probability that a finding is a secret.

    The forest learns from at most `TRAINING_FINDINGS` rows of `labelled`,
    taken in the order of a hash, and from a few made-up examples.
    """
    columns = ["value", "word", "before", "is_secret"]
    sample = labelled.orderBy(F.xxhash64("value", "before", "word"), "value", "before").limit(TRAINING_FINDINGS)
    sample = sample.select(*columns, F.lit(1.0).alias("_weight")).unionByName(
        labelled_examples(found).select(*columns, F.lit(EXAMPLE_WEIGHT).alias("_weight"))
    )
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features")
    described = lambda df: assembler.transform(
        df.withColumns({f"_{name}": feature().cast("double") for name, feature in FEATURES.items()})
    )
    training = described(sample.withColumn("_label", F.col("is_secret").cast("double"))).select("_label", "_weight", "_features").cache()
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", weightCol="_weight", probabilityCol="_probability", predictionCol="_class",
        rawPredictionCol="_votes", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
    ).fit(training)
    training.unpersist()
    return forest.transform(described(found)).withColumn("score", vector_to_array("_probability")[1]).select(*found.columns, "score")


def secrets(
    docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """The findings that the forest takes for secrets: key, place, value, word, before, score.

    `labelled` holds findings with `is_secret`; without it, the findings whose
    form settles the matter are learned from. Null and empty texts have no
    findings. Rows that repeat a key are scanned one by one. Other columns
    are left out, so none can clash.
    """
    found = stored(findings(docs, key, text), "findings")
    return scored(found, labelled if labelled is not None else labelled_by_form(found)).where(F.col("score") >= min_score)


def without_secrets(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text") -> DataFrame:
    """`docs` with every secret in `text` replaced where it stands; all rows and columns stay."""
    row, places = unused(docs, "row"), unused(docs, "places")
    identity = F.struct(F.xxhash64(docs[text]), F.length(docs[text]))
    hits = secrets(docs.select(identity.alias(row), F.col(text).alias("text")), labelled, row, "text")
    hits = hits.groupBy(row, "place").agg(F.sort_array(F.collect_set("value"), asc=False).alias("values"))
    found = stored(hits.groupBy(row).agg(F.sort_array(F.collect_list(F.struct("place", "values"))).alias(places)), "secrets")

    def cleaned(words: Column) -> Column:
        """The text up to each secret with a note in its place, then the rest."""
        after = lambda k: F.coalesce(F.get(places, k)["place"] + 1, F.lit(0))
        without = lambda word, values: F.aggregate(values, word, lambda done, value: F.replace(done, value, F.lit(REPLACEMENT)))
        upto = F.transform(places, lambda hit, k: F.concat(
            F.array_join(F.slice(words, after(k - 1) + 1, hit["place"] - after(k - 1)), ""), without(F.get(words, hit["place"]), hit["values"])
        ))
        rest = F.slice(words, after(F.size(places) - 1) + 1, F.size(words))
        return F.concat(F.array_join(upto, ""), F.array_join(rest, ""))

    joined = docs.join(sent_if_few(found), identity == found[row], "left")
    return joined.select(*(
        F.when(F.col(places).isNull(), docs[c]).otherwise(bound(pieces(docs[c]), cleaned)).alias(c) if c == text else docs[c] for c in docs.columns
    ))
