"""Secrets in texts: patterns find candidates, a random forest drops false ones.

Patterns that look for keys and tokens also find long words, numbers and
hashes, and what is assigned to a credential may be code or prose. A forest of decision trees, trained on labelled findings, judges each
candidate by its length, how its characters follow each other, how much of it
consists of common letter pairs, and the words and path before it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import unused_name

#: 16 or more characters that keys are made of.
#: The first group holds the 40 characters before, or all if there are fewer.
CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z0-9+/_\-]{16})(?<=([\s\S]{40}|^[\s\S]{0,39}))([A-Za-z0-9+/_\-]{16,}+)"
#: Words that name a credential.
CREDENTIAL_WORDS = ["token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key", "credential", "auth"]
#: The name of a credential up to the sign that assigns a value to it.
NAMED = r"(?<![a-z])(?:" + "|".join(CREDENTIAL_WORDS) + r")[\"'\])]*+\s*+[:=]"
#: The whole value assigned to a credential, of any length and characters: up to the closing quote,
#: or else to the next white space or the next credential. The first group holds the name and the sign.
ASSIGNED = (
    r"(?i)(" + NAMED + r"[:=]?+\s*+[\"']?+)"
    r"""(?=((?<=")(?!")[^\r\n]+?(?=(?<!\\)")|(?<=')(?!')[^\r\n]+?(?=(?<!\\)')|(?!["'])(?:(?!""" + NAMED + r""")\S)++))"""
)
#: Signs that end a sentence or an expression, not a value without quotes.
CLOSING = ".,;)]}\"'>"
#: What often stands after the name of a credential without being one.
PLAIN_WORDS = ["required", "optional", "string", "none", "null", "true", "false", "missing", "invalid", "expired", "forgotten", "incorrect", "changed", "reset", "example", "undefined", "default", "hidden", "never", "request", "response", "settings", "config", "environ"]
#: Words before hashes and numbers that are no secret.
HARMLESS_WORDS = ["commit", "sha1", "sha256", "md5", "checksum", "digest", "uuid", "isbn", "order", "phone", "version", "revision"]
#: The most frequent letter pairs of English.
COMMON_PAIRS = ["th", "he", "in", "er", "an", "re", "on", "at", "en", "nd", "ti", "es", "or", "te", "of", "ed", "is", "it", "al", "ar", "st", "to", "nt", "ng"]
FEATURES = ["length", "switches", "digits", "dictionary", "assigned", "named", "harmless", "path", "signs", "spaces"]
REDACTED = "[secret removed]"


def places(text: str, pattern: str) -> Column:
    """All matches of a pattern with two groups: the characters before a candidate, and the candidate."""
    before, candidate = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (1, 2))
    return F.zip_with(before, candidate, lambda b, c: F.struct(b.alias("before"), c.alias("candidate")))


def candidates(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Every candidate of each text, at each of its places, with the characters before it and its features.

    ``_text`` tells the texts apart.
    """
    trimmed = F.transform(places(text, ASSIGNED), lambda p: F.when(p["before"].rlike("[\"']$"), p).otherwise(
        F.struct(p["before"].alias("before"), F.rtrim(p["candidate"], F.lit(CLOSING)).alias("candidate"))
    ))
    found = F.concat(places(text, CANDIDATE), F.filter(trimmed, lambda p: p["candidate"] != ""))
    numbered = docs.withColumn("_text", F.monotonically_increasing_id())
    return with_features(numbered.select("_text", *keep, F.explode(F.array_distinct(found)).alias("_place")).select("_text", *keep, "_place.*"))


def with_features(findings: DataFrame) -> DataFrame:
    """Describe findings (candidate, before) by numbers."""
    value, before = F.col("candidate"), F.lower("before")
    length = F.length(value)
    any_of = lambda words: before.rlike(r"(^|[^a-z])(" + "|".join(words) + r")[^a-z]*$").cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    return findings.withColumns({
        "length": length.cast("double"),
        "switches": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digits": share("[0-9]"),
        "dictionary": F.regexp_count(F.lower(value), F.lit("|".join(COMMON_PAIRS))) * 2 / length,
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"),
        "named": any_of(CREDENTIAL_WORDS),
        "harmless": any_of(HARMLESS_WORDS),
        "signs": share(r"[^\p{L}\p{N}\s]"),
        "spaces": share(r"\s"),
        "path": (before.rlike(r"[/\\.]$") | value.contains("/")).cast("double"),
    })


def labelled_findings(spark, per_kind: int = 400) -> DataFrame:
    """Labelled findings for training: random keys and harmless strings in the contexts they have in texts and code.

    Every row follows from its number by hashing, so training repeats exactly.
    """
    rows = spark.range(0, per_kind * 16, 1, 2).select("id", (F.col("id") % 16).alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("hex"))
    base64 = F.translate(F.base64(F.unhex("hex")), "=", "")
    digits = F.regexp_replace("hex", "[a-f]", "")
    word = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(9)), lambda i: F.element_at(F.array(*map(F.lit, COMMON_PAIRS)), (F.pmod(F.xxhash64("id", i), F.lit(24)) + 1).cast("int"))), "")
    credential = F.element_at(F.array(*map(F.lit, CREDENTIAL_WORDS)), (F.pmod(F.xxhash64("id"), F.lit(10)) + 1).cast("int"))
    harmless = F.element_at(F.array(*map(F.lit, HARMLESS_WORDS)), (F.pmod(F.xxhash64("id"), F.lit(12)) + 1).cast("int"))
    one_of = lambda values, salt: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))
    plain, other, sign = one_of(PLAIN_WORDS, 1), one_of(PLAIN_WORDS, 2), one_of("!@#$%&*?", 3)
    letters = F.translate("hex", "0123456789abcdef", "qwxzkvjbmpfgyhcd")
    assign = F.concat(credential, one_of([" = ", "=", ": ", ' = "', '="', "='"], 4))
    kinds = [
        (F.substring("hex", 1, 40), F.concat(credential, F.lit(' = "')), 1),
        (F.substring("hex", 1, 32), F.concat(credential, F.lit(": ")), 1),
        (base64, F.concat(credential, F.lit("=")), 1),
        (F.substring("hex", 1, 40), F.concat(harmless, F.lit(" ")), 0),
        (F.concat(word, F.lit("2")), F.lit("of the "), 0),
        (F.substring(digits, 1, 16), F.lit("call "), 0),
        (F.concat(word, F.lit("/"), F.substring(digits, 1, 4)), F.lit("https://example.com/"), 0),
        (F.substring("hex", 1, 32), F.concat(harmless, F.lit(": ")), 0),
        (F.substring(letters, 1, 16), assign, 1),
        (F.concat(F.substring(base64, 1, 5), sign, F.substring(base64, 9, 4)), assign, 1),
        (F.substring(base64, 1, 10), assign, 1),
        (F.concat(plain, F.substring(digits, 1, 3), sign), assign, 1),
        (plain, assign, 0),
        (F.concat(plain, F.lit("."), other, F.lit("()")), assign, 0),
        (F.concat_ws(" ", plain, other, F.lit("when"), plain), assign, 0),
        (word, F.lit("of the "), 0),
    ]
    pick = lambda i: F.element_at(F.array(*[k[i] if isinstance(k[i], Column) else F.lit(k[i]) for k in kinds]), (F.col("kind") + 1).cast("int"))
    return rows.select(pick(0).alias("candidate"), pick(1).alias("before"), pick(2).cast("double").alias("secret"))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel:
    """Fit a random forest to labelled findings (candidate, before, secret 0 or 1)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=trees, maxDepth=depth, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(with_features(findings))


def find_secrets(docs: DataFrame, model: PipelineModel, keep: list[str], text: str = "text") -> DataFrame:
    """The distinct secrets of every whole text: the columns ``keep``, ``candidate`` and ``score``.

    A secret that stands at several places has the highest of their scores. Null
    and empty texts hold none. Repeated rows each have their own.
    """
    judged = model.transform(candidates(docs, keep, text)).withColumn("score", vector_to_array("probability")[1])
    return judged.where("score >= 0.5").groupBy("_text", *keep, "candidate").agg(F.max("score").alias("score")).drop("_text")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document and secret; the secret itself is given as a digest and its first four characters."""
    found = find_secrets(docs, train_forest(labelled_findings(docs.sparkSession)), ["doc_id"])
    return found.select("doc_id", F.left("candidate", F.lit(4)).alias("begins"), F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("secret_sha256"), "score")


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with every secret in ``text`` replaced; texts without one stay as they are."""
    row, secrets = unused_name(docs, "row"), unused_name(docs, "secrets")
    keyed = docs.withColumn(row, F.xxhash64(text))
    texts = keyed.select(F.col(row).alias("row"), F.col(text).alias("text"))
    found = find_secrets(texts, train_forest(labelled_findings(docs.sparkSession)), ["row"])
    of_text = found.groupBy(F.col("row").alias(row)).agg(F.array_sort(F.collect_set("candidate"), lambda a, b: F.length(b) - F.length(a)).alias(secrets))
    quoted = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    # the letters of a short secret may also occur within words, which stay
    without = lambda t, s: F.when(F.length(s) < 16, F.regexp_replace(t, quoted(s), F.lit(REDACTED))).otherwise(F.replace(t, s, F.lit(REDACTED)))
    clean = F.aggregate(secrets, F.col(text), without)
    return keyed.join(of_text, row, "left").withColumn(text, F.when(F.col(secrets).isNull(), F.col(text)).otherwise(clean)).drop(row, secrets)
