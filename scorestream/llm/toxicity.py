"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, marked at both ends; its vector is
the mean of theirs, and a text is the mean of its words. Embeddings and the
softmax above them are trained together, so a misspelling or an inflection
that no labelled text holds still gets the vectors of the n-grams it shares.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from scorestream.llm.arrow import add_text_columns
from scorestream.sources.tables import read_table
from scorestream.workspace import reliable_checkpoint

WORD = re.compile(r"\w+")
NGRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 21
#: Words whose contribution a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def words_of(text: str | None) -> list[str]:
    """The different lower-case words of a text in order of appearance; a null has none."""
    return list(dict.fromkeys(WORD.findall(text.lower()))) if text else []


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word's character n-grams, and where each word's begin."""
    marked = [f"<{word}>" for word in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(word) for word in marked], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    found, owners = [], []
    for size in NGRAM_SIZES:
        last = len(letters) - size + 1
        if last <= 0:
            continue
        inside = np.flatnonzero(owner[:last] == owner[size - 1 :])
        code = np.full(len(inside), size, np.uint64)
        for offset in range(size):
            code = (code ^ letters[inside + offset]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        found.append((code % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(owner[inside])
    buckets, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return buckets[order], np.searchsorted(owner[order], np.arange(len(words)))


@dataclass
class SubwordModel:
    """What scoring needs of a trained model: each n-gram's share of the log-odds, and the bias.

    The softmax is linear in the averaged vectors, so an n-gram's embedding
    and the output weights fold into one number.
    """

    log_odds: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"log_odds": self.log_odds, "bias": self.bias, "known": {}}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the positive label per text; a text without words gets the bias alone."""
        split = [words_of(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = list(set().union(*split) - self.known.keys())
        if fresh:
            buckets, starts = subwords(fresh)
            sizes = np.diff(np.append(starts, len(buckets)))
            values = np.add.reduceat(self.log_odds[buckets], starts) / sizes
            self.known.update(zip(fresh, values.tolist()))
        value = self.known.__getitem__
        odds = np.array([self.bias + (sum(map(value, words)) / len(words) if words else 0.0) for words in split])
        return 1.0 / (1.0 + np.exp(-np.clip(odds, -500, 500)))


def subword_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets a text touches and the weight of each in the average of its words."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    buckets, starts = subwords(words)
    sizes = np.diff(np.append(starts, len(buckets)))
    share = np.repeat(1 / (sizes * len(words)), sizes)
    touched, place = np.unique(buckets, return_inverse=True)
    return touched, np.bincount(place, share).astype(np.float32)


def train(
    averages: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    dimensions: int = 4,
    epochs: int = 200,
    rate: float = 0.02,
    decay: float = 1e-3,
    seed: int = 7,
) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax together by full-batch Adam: each n-gram's share of the log-odds, and the bias.

    ``averages`` has a row for each document and a column for each n-gram.
    """
    scale = 1 / np.sqrt(np.square(averages).mean(axis=0) + 1e-12)
    averages = averages * scale

    random = np.random.default_rng(seed)
    parameters = [
        random.normal(0, 0.01, (averages.shape[1], dimensions)).astype(np.float32),
        random.normal(0, 1.0, (dimensions, 2)).astype(np.float32),
        np.zeros(2, np.float32),
    ]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    target = np.eye(2, dtype=np.float32)[labels.astype(int)]
    weights = (weights / weights.sum()).astype(np.float32)[:, None]
    for step in range(1, epochs + 1):
        embedding, output, bias = parameters
        text = averages @ embedding
        scores = text @ output + bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (scores / scores.sum(axis=1, keepdims=True) - target) * weights
        gradients = [averages.T @ (error @ output.T) + decay * embedding, text.T @ error, error.sum(axis=0)]
        for i, gradient in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.99 * second[i] + 0.01 * gradient**2
            move = (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
            parameters[i] = (parameters[i] - rate * move).astype(np.float32)
    embedding, output, bias = parameters
    return (embedding @ (output[:, 1] - output[:, 0])) * scale, float(bias[1] - bias[0])


def sample_labelled(docs: DataFrame, labels: DataFrame, max_per_label: int) -> DataFrame:
    """Texts of at most ``max_per_label`` documents of each label, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); a document labelled both
    ways counts as 1. Each row carries the number of all documents with its
    label, so that training can weigh the sample like the whole.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = None
    for label in (0, 1):
        of_label = labels.where(F.col("label") == label)
        part = of_label.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label)
        part = part.crossJoin(of_label.agg(F.count(F.lit(1)).alias("labelled")))
        chosen = part if chosen is None else chosen.union(part)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def telling_subwords(bags: DataFrame, most: int) -> DataFrame:
    """The ``most`` n-grams whose presence tells the labels apart best, as ``bucket``; rare ones are left out."""
    sizes = {label: bags.where(F.col("label") == label).count() for label in (0, 1)}
    seen = bags.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
    )
    both = F.col("toxic") + F.col("clean")
    spread = (both + 1) / sum(sizes.values())
    apart = F.abs(F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]) / F.sqrt(spread * (1.001 - F.least(spread, F.lit(1.0))))
    ranked = seen.where(both >= 3).select("bucket", apart.alias("apart")).where("apart > 0")
    return ranked.orderBy(F.desc("apart"), "bucket").limit(most).select("bucket")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_per_label: int = 2000, embedded: int = 512) -> SubwordModel:
    """Train on a bounded sample of labelled documents.

    At most ``max_per_label`` documents of each label are taken apart by tasks.
    The ``embedded`` n-grams that tell the labels apart best get a vector; all
    others count in the averages with a vector of zero. Only the weights of the
    former reach the driver. A vocabulary of more than some thirty toxic words
    needs a larger ``embedded``.
    """
    bag_type = StructType([StructField("buckets", ArrayType(IntegerType())), StructField("shares", ArrayType(FloatType()))])

    def bags_of(texts: list[str | None]) -> list[list[np.ndarray]]:
        return [list(column) for column in zip(*map(subword_bag, texts))]

    sample = sample_labelled(docs, labels, max_per_label)
    bags = reliable_checkpoint(add_text_columns(sample, "text", bag_type, bags_of).drop("text"))
    bags = bags.withColumn("row", F.monotonically_increasing_id())
    rows = bags.select("row", "doc_id", "label", "labelled").toPandas().sort_values(["doc_id", "row"], ignore_index=True)
    log_odds = np.zeros(BUCKETS, np.float32)
    weights = (rows.labelled / rows.label.map(rows.groupby("label").size())).to_numpy(float)
    toxic = rows.label.to_numpy(int)
    share = float(np.average(toxic, weights=weights)) if len(rows) else 0.5
    if not len(rows) or not 0 < share < 1:
        return SubwordModel(log_odds, float(np.log((share + 1e-3) / (1 - share + 1e-3))))

    chosen = np.sort(np.array([row.bucket for row in telling_subwords(bags, embedded).collect()], np.int64))
    telling = docs.sparkSession.createDataFrame([(int(bucket),) for bucket in chosen], "bucket int")
    held = bags.select("row", F.explode(F.arrays_zip("buckets", "shares")).alias("held")).select("row", "held.*")
    found = held.join(F.broadcast(telling), F.col("buckets") == F.col("bucket")).select("row", "bucket", "shares").toPandas()
    averages = np.zeros((len(rows), len(chosen)), np.float32)
    place = dict(zip(rows["row"], range(len(rows))))
    averages[found["row"].map(place).to_numpy(int), np.searchsorted(chosen, found.bucket)] = found.shares
    log_odds[chosen], bias = train(averages, toxic, weights)
    return SubwordModel(log_odds, bias)


def score_toxicity(docs: DataFrame, model: SubwordModel, text: str = "text", score: str = "score") -> DataFrame:
    """Append the probability that a text is toxic; every row is kept.

    Null, empty and wordless texts get the model's score for no evidence. A
    column already named like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(
        docs, text, StructType([StructField(score, DoubleType())]), lambda texts: [shared.value.score(texts)]
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One fifth of the documents, by checksum of their id, is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """The model that the labels outside the held-out fifth give."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels.where(~is_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below one half, with their own columns; all of them if the labels teach nothing."""
    model = toxicity_model(spark, data_dir)
    if not model.log_odds.any():
        return docs
    scored = score_toxicity(docs, model, score="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)
