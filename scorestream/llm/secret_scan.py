"""Find secrets in texts; a random forest tells them from look-alikes.

Every long run of key characters is a candidate, and so is whatever a
credential's name is given as its value, however short. The forest judges it by
its length, the transitions between its characters, how much of it common words
cover, the path it was found at and the words around it. It is trained on
findings that somebody has labelled. Everything runs as DataFrame expressions
and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of key characters, long enough to be worth guarding.
LONG_RUN = r"(?<![\p{L}\p{N}+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![\p{L}\p{N}+/_=-])"
CREDENTIAL_WORDS = r"(?i)(key|token|secret|pass|pwd|auth|credential|private|bearer|signature)"
#: What stands between a credential's name and its value: an assignment, perhaps with a scheme, and an opening quote.
_ASSIGNS = r"""\h{0,9}(?:[:=]{1,2}>?|>)\h{0,9}(?:(?i:bearer|basic|token)\h{1,9})?\\?["'`]?"""
#: Any value of a credential. In quotes it may hold blanks; without, closing marks and the next parameter end it.
ASSIGNED_VALUE = (
    r"""(?<=[:=>\h"'`])(?![\s"'`:=>]|\\["'])(?!(?i:bearer|basic|token)\h)"""
    rf"""(?:(?<={_ASSIGNS})(?<={CREDENTIAL_WORDS}[\w.-]{{0,40}}["'\]\\]{{0,3}}{_ASSIGNS})"""
    rf"""|(?<=\s--?[\w-]{{0,60}}\h{{1,9}}["']?)(?<={CREDENTIAL_WORDS}[\w-]{{0,40}}\h{{1,9}}["']?))"""
    r"""(?:(?<=\\")[^\r\n]+?(?=\\")|(?<=(?<!\\)")[^\r\n]+?(?<!(?<!\\)\\)(?=")|(?<=')[^\r\n]+?(?<!(?<!\\)\\)(?=')|(?<=`)[^\r\n]+?(?=`)"""
    r"""|\S+?(?=[]),;.}>"'`]{0,9}(?:\s|\z)|[&;,][\w.-]{1,60}=|</))"""
)
#: Every text that either pattern finds something in has a match of these, which take far less time.
MAY_HOLD = {
    LONG_RUN: r"[A-Za-z0-9+/_-]{20}",
    ASSIGNED_VALUE: CREDENTIAL_WORDS + r"""(?:[\w.-]{0,40}["'\]\\]{0,3}\h{0,9}[:=>]|(?<=\s--?[\w-]{0,60})[\w-]{0,40}\h)""",
}
#: Characters looked at on either side of a candidate.
CONTEXT = 40
PLACEHOLDER_WORDS = r"(?i)(example|dummy|sample|placeholder|changeme|redacted|your[_ -])"
EXAMPLE_PATH = r"(?i)(test|example|fixture|sample|docs?/|readme)"
FEATURES = [
    "length",
    "digits",
    "variety",
    "transitions",
    "familiar_pairs",
    "dictionary_coverage",
    "example_path",
    "credential_words",
    "assigned",
    "placeholder_words",
]


def _places(text: Column, pattern: str) -> Column:
    """Where each match of the pattern starts (from 1) and its length, in one number: ``start << 32 | length``."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    # The text behind the last match has no size.
    steps = F.zip_with(gaps, sizes, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    nothing = F.struct(F.lit(1).cast("long").alias("next"), F.array().cast("array<bigint>").alias("places"))

    def add(done: Column, step: Column) -> Column:
        start = done["next"] + step["gap"]
        place = F.shiftleft(start, 32).bitwiseOR(step["size"].cast("long"))
        added = F.struct((start + step["size"]).alias("next"), F.array_append(done["places"], place).alias("places"))
        return F.when(step["size"].isNull(), done).otherwise(added)

    places = F.aggregate(steps, nothing, add, lambda done: done["places"])
    return F.when(text.rlike(MAY_HOLD[pattern]), places).otherwise(F.array().cast("array<bigint>"))


def find_candidates(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """Candidates of every document: ``(doc_id, path, candidate, start, before, after)``.

    A candidate that a document repeats is listed for each place where it
    stands (counted from 1), with the text around it there. Null and empty
    texts have none.
    """
    body = F.col(text)

    def cut(place: Column) -> Column:
        start, size = F.shiftright(place, 32).cast("int"), place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        first = F.greatest(start - CONTEXT, F.lit(1))
        return F.struct(
            F.substring(body, start, size).alias("candidate"),
            start.alias("start"),
            F.substring(body, first, start - first).alias("before"),
            F.substring(body, start + size, F.lit(CONTEXT)).alias("after"),
        )

    places = F.array_distinct(F.concat(_places(body, LONG_RUN), _places(body, ASSIGNED_VALUE)))
    found = F.explode(F.transform(places, cut)).alias("found")
    where = (F.col(path) if path else F.lit("")).cast("string").alias("path")
    return docs.select("doc_id", where, found).select("doc_id", "path", "found.*")


#: Shorter secrets show none of their characters.
SHOWN_FROM = 20


def common_words(docs: DataFrame, text: str = "text", most: int = 400) -> list[str]:
    """The ``most`` frequent words of three to six letters, counted over all documents."""
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word"))
    counted = words.where(F.length("word").between(3, 6)).groupBy("word").count()
    return [row.word for row in counted.orderBy(F.desc("count"), "word").limit(most).collect()]


def _share(part: Column) -> Column:
    return part / F.char_length("candidate")


def add_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Append what the forest judges a candidate by."""
    plain = F.lower("candidate")
    words = "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or "(?!)"
    pairs = "|".join(sorted({word[i : i + 2] for word in dictionary for i in range(len(word) - 1)})) or "(?!)"
    runs = F.regexp_replace("candidate", r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")
    values = {
        "length": F.char_length("candidate"),
        "digits": _share(F.char_length(F.regexp_replace("candidate", "[^0-9]", ""))),
        "variety": _share(F.size(F.array_distinct(F.split("candidate", "")))),
        "transitions": _share(F.char_length(runs)),
        "familiar_pairs": _share(F.regexp_count(plain, F.lit(f"(?=(?:{pairs}))"))),
        "dictionary_coverage": 1 - _share(F.char_length(F.regexp_replace(plain, words, ""))),
        "example_path": F.coalesce(F.col("path"), F.lit("")).rlike(EXAMPLE_PATH),
        "credential_words": F.col("before").rlike(CREDENTIAL_WORDS),
        "assigned": F.col("before").rlike(r"""[:=]\s*["']?$"""),
        "placeholder_words": F.concat("before", "candidate", "after").rlike(PLACEHOLDER_WORDS),
    }
    return candidates.withColumns({name: values[name].cast("double") for name in FEATURES})


def train_forest(findings: DataFrame, max_per_label: int = 10_000, trees: int = 40, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on findings with features and a ``label`` (1: a secret).

    At most ``max_per_label`` findings of each label are used, chosen by hash.
    Without findings of both labels there is no forest.
    """
    labelled = findings.where("label in (0, 1)").select(F.col("label").cast("double").alias("label"), "candidate", *FEATURES)
    if labelled.select("label").distinct().count() < 2:
        return None
    order = F.xxhash64("candidate", *FEATURES)
    parts = [labelled.where(F.col("label") == label).orderBy(order).limit(max_per_label) for label in (0, 1)]
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=6, featureSubsetStrategy="sqrt", seed=seed
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(reduce(DataFrame.union, parts))


def judge(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Candidates with the probability that each is a secret.

    The secret itself is left out; its digest links equal ones, and the first
    characters of a long one help to find it. Without a forest every candidate
    counts as a secret, with a probability of one half.
    """
    if model is None:
        judged = candidates.withColumn("probability", F.lit(0.5))
    else:
        judged = model.transform(candidates).withColumn("probability", vector_to_array("probability")[1])
    shown = F.when(F.char_length("candidate") >= SHOWN_FROM, F.substring("candidate", 1, 4)).otherwise(F.lit(""))
    return judged.select(
        "doc_id",
        "start",
        F.char_length("candidate").alias("length"),
        F.concat(shown, F.lit("…")).alias("preview"),
        F.sha2("candidate", 256).alias("secret_sha256"),
        "probability",
        (F.col("probability") >= 0.5).alias("is_secret"),
    )
