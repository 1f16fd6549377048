"""Secrets in documents, with false findings removed by a random forest, in DataFrame operations only.

A pattern finds candidates: values assigned to a password, token or key, known key formats and long
random strings.  Each is described by its length, its changes between letters, digits and signs, its
variety of characters, how much of it is made of words of the corpus, the path it was found under and
the words around it.  A random forest learns from labelled findings which candidates are secrets.

Defined results: null and empty texts have no findings.  Repeated rows are reported again.  With
labels of one class (or none) nothing can be told apart, and every candidate is reported with a null
probability.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.llm.tables import hashed_sample
from casepanel.session import materialize

KEY_NAMES = r"pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth"
#: A private key from header to footer.  The key itself has no hyphens; its header lines have some.  Where the
#: footer is missing, it is the header, the long lines after it and the shorter line that ends them.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++){0,64}+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:\s++[A-Z][A-Za-z-]{2,20}+: [^\r\n]*+)*+(?:(?:\\[rn]|\s)++[A-Za-z0-9+/=]{40,}+)++"
    r"(?:(?:\\[rn]|[\r\n])++[A-Za-z0-9+/]++={0,2}+(?=[ \t]*+(?:[\r\n\\\"']|\z)))?+)?+"
)
ASSIGNED = rf"(?i:{KEY_NAMES})[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?(?:{PRIVATE_KEY}|[^\s\"']{{6,}}+)"
FORMATS = rf"AKIA[0-9A-Z]{{16}}|gh[pousr]_[A-Za-z0-9]{{36}}|xox[abprs]-[A-Za-z0-9-]{{10,}}+|{PRIVATE_KEY}"
#: 32 or more characters with a digit anywhere; starting only where the string does keeps the search linear.
RANDOM = r"(?<![+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{32,}+"
CANDIDATE = rf"(?<![A-Za-z0-9])(?:{ASSIGNED}|{FORMATS}|{RANDOM})"
#: Every text with a candidate has one of these; others skip the long pattern.
HINT = r"[0-9:=]|AKIA|gh[pousr]_|xox|-----BEGIN"
NEAR = 40  # characters on either side that count as neighbours
TRAINING_ROWS = 20_000
FEATURES = ["length", "transitions", "variety", "digits", "dictionary", "trial_path", "names_key", "names_trial"]
TRIAL_WORDS = r"(?i)\b(?:test|example|sample|dummy|fixture|mock|placeholder|hash|sha1|sha256|md5|commit|checksum)"


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, place, value, before, after, path)`` for each candidate; ``place`` numbers those of a text."""
    text = F.when(F.col("text").rlike(HINT), F.col("text"))
    rows = docs.select("doc_id", text.alias("text"), (F.col(path) if path else F.lit("")).alias("path"))
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).where(F.size("found") > 0)
    rows = rows.withColumn("gaps", F.transform(F.split("text", CANDIDATE, -1), _edges)).drop("text")
    rows = rows.select("doc_id", "path", "gaps", F.posexplode("found").alias("place", "match"))
    value = F.regexp_replace("match", rf"^(?i:{KEY_NAMES})[\"']?\s*[:=]\s*[\"']?", "")
    before = F.concat(F.col("gaps")[F.col("place")]["end"], F.regexp_extract("match", r"^[A-Za-z_-]+(?=[\"']?\s*[:=])", 0))
    after = F.col("gaps")[F.col("place") + 1]["start"]
    return rows.select("doc_id", "place", value.alias("value"), before.alias("before"), after.alias("after"), "path")


def _edges(gap: Column) -> Column:
    return F.struct(F.left(gap, F.lit(NEAR)).alias("start"), F.right(gap, F.lit(NEAR)).alias("end"))


def dictionary_coverage(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``(value, dictionary)``: the share of each value's characters in words that the corpus uses.

    Only whole words between white space count, and only those of letters, so a secret's own letters
    are no word of the dictionary.
    """
    parts = found.select("value").distinct()
    parts = parts.select("value", F.explode(F.split(F.lower("value"), r"[^\p{L}]+")).alias("word")).where("length(word) > 2")
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\s.,;:!?]+")).alias("word"))
    words = words.where(F.length("word").between(3, 40)).distinct()  # within each task first, so little is shuffled
    covered = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters"))
    return covered.select("value", (F.col("letters") / F.length("value")).alias("dictionary"))


def describe(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` with a column for each of ``FEATURES``."""
    value, runs = F.col("value"), F.col("value")
    for kind, letter in (("[a-z]+", "\u0001"), ("[A-Z]+", "\u0002"), ("[0-9]+", "\u0003"), ("[^\u0001-\u0003]+", "\u0004")):
        runs = F.regexp_replace(runs, kind, letter)
    around = F.concat_ws(" ", "before", "after")
    return found.join(dictionary_coverage(found, docs), "value", "left").select(
        *found.columns,
        F.length(value).cast("double").alias("length"),
        ((F.length(runs) - 1) / F.length(value)).alias("transitions"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("variety"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)).alias("digits"),
        F.coalesce("dictionary", F.lit(0.0)).alias("dictionary"),
        F.coalesce(F.col("path").rlike(TRIAL_WORDS), F.lit(False)).cast("double").alias("trial_path"),
        F.coalesce(F.col("before").rlike(rf"(?i)(?:{KEY_NAMES})"), F.lit(False)).cast("double").alias("names_key"),
        F.coalesce(around.rlike(TRIAL_WORDS), F.lit(False)).cast("double").alias("names_trial"),
    )


def train(described: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """A forest from findings labelled in ``labels(doc_id, value, is_secret)``; None if they are all alike."""
    chosen = hashed_sample(labels.where("is_secret IS NOT NULL").distinct(), "value", training_rows)
    known = described.join(chosen, ["doc_id", "value"]).select(*FEATURES, F.col("is_secret").cast("double").alias("label"))
    known = materialize(known.orderBy(*known.columns))  # each level of the trees reads it, in the same order each run
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=5).fit(rows.select("features", "label"))


def secrets(described: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``(doc_id, place, value, probability)`` of the candidates that the forest takes for secrets."""
    columns = ["doc_id", "place", "value"]
    if forest is None:
        return described.select(*columns, F.lit(None).cast("double").alias("probability"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)
    scored = forest.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return scored.where("probability >= 0.5").select(*columns, "probability")
