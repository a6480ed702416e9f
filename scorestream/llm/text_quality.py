"""Quality scores from how well dictionaries of good and bad text compress a document.

Two Zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad. A document resembles the side whose dictionary makes it
smaller. The bytes saved by the good dictionary over the bad one, as a share of
the document's size, become a probability by logistic regression on labelled
documents that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from scorestream.llm.arrow import add_text_columns
from scorestream.llm.toxicity import sample_labelled
from scorestream.sources.tables import read_table
from scorestream.workspace import reliable_checkpoint

#: Texts are compressed in blocks of this size, so that a long text doesn't become its own dictionary.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 110 << 10
#: Bytes of average text that every text is judged together with, so that a short one needs stronger evidence.
USUAL_BYTES = 256
LEVEL = 3


def blocks(text: str | None) -> list[bytes]:
    """The UTF-8 bytes of a text in blocks; a null or empty text has none."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]


def train_dictionary(samples: list[bytes]) -> bytes:
    """The content of a Zstandard dictionary; too few samples to train on become its content as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class DictionaryPair:
    """Compressors for good and for bad text, made anew wherever the pair is sent."""

    def __init__(self, bad: bytes, good: bytes) -> None:
        self.contents = (bad, good)
        self.compressors = [self._compressor(content) for content in self.contents]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        # A dictionary of fewer than eight bytes is refused.
        dictionary = zstandard.ZstdCompressionDict(content.ljust(8))
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
        )

    def __reduce__(self):
        return DictionaryPair, self.contents

    def savings(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Bytes that the good dictionary saves over the bad one for each text, and the texts' sizes."""
        saved, sizes = [], []
        for text in texts:
            parts = blocks(text)
            bad, good = (sum(len(c.compress(part)) for part in parts) for c in self.compressors)
            saved.append(bad - good)
            sizes.append(sum(map(len, parts)))
        return saved, sizes


@dataclass
class QualityModel:
    """Dictionaries with the logistic curve that turns their savings into a probability.

    Without dictionaries every text gets the same probability.
    """

    dictionaries: DictionaryPair | None
    usual: float
    slope: float
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        evidence = np.zeros(len(texts))
        if self.dictionaries is not None:
            evidence = relative_savings(*map(np.array, self.dictionaries.savings(texts)), self.usual)
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * evidence, -500, 500)))


def relative_savings(saved: np.ndarray, sizes: np.ndarray, usual: float) -> np.ndarray:
    """Savings per byte of each text together with ``USUAL_BYTES`` of average text."""
    return (saved + USUAL_BYTES * usual) / (sizes + USUAL_BYTES)


def fit_curve(evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a weighted logistic regression on one feature, by Newton's method."""
    centre = float(np.average(evidence, weights=weights))
    spread = float(np.sqrt(np.average((evidence - centre) ** 2, weights=weights))) or 1.0
    features = np.column_stack([np.ones(len(evidence)), (evidence - centre) / spread])
    weights = weights / weights.sum()
    curve = np.zeros(2)
    # The small penalty keeps the curve finite where the labels are perfectly apart.
    penalty = np.diag([1e-6, 1e-5])
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(features @ curve, -500, 500)))
        gradient = features.T @ (weights * (likely - labels)) + penalty @ curve
        curvature = (features * (weights * likely * (1 - likely))[:, None]).T @ features + penalty
        step = np.linalg.solve(curvature, gradient)
        curve -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return curve[1] / spread, curve[0] - curve[1] * centre / spread


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 2000, max_blocks: int = 16_000
) -> QualityModel:
    """Train on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 is good, 0 is bad). At most
    ``max_per_label`` documents of each label are used: half of them, as at
    most ``max_blocks`` different blocks a label, for the dictionaries, and the
    other half for the curve. Where one of the halves lacks a label, every text
    gets the share of good documents, or one half without any label.
    """
    sample = reliable_checkpoint(sample_labelled(docs, labels, max_per_label))
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(2)) == 0

    cut = StructType([StructField("blocks", ArrayType(BinaryType()))])
    parts = add_text_columns(sample.where(~for_curve), "text", cut, lambda texts: [[blocks(text) for text in texts]])
    parts = parts.select("label", F.explode("blocks").alias("block")).distinct()
    contents = []
    for label in (0, 1):
        chosen = parts.where(F.col("label") == label).orderBy(F.xxhash64("block"), "block").limit(max_blocks)
        contents.append([bytes(row.block) for row in chosen.select("block").collect()])

    counts = {row.label: row.n for row in sample.groupBy("label").agg(F.max("labelled").alias("n")).collect()}
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    constant = QualityModel(None, 0.0, 0.0, float(np.log(share / (1 - share))))
    if not all(contents):
        return constant

    pair = DictionaryPair(*map(train_dictionary, contents))
    measured = StructType([StructField("saved", LongType()), StructField("size", LongType())])
    rows = add_text_columns(sample.where(for_curve), "text", measured, pair.savings)
    rows = rows.select("label", "labelled", "saved", "size").toPandas().sort_values(["label", "saved", "size"])
    if rows.label.nunique() < 2:
        return constant
    weights = (rows.labelled / rows.label.map(rows.groupby("label").size())).to_numpy(float)
    saved, sizes = rows.saved.to_numpy(float), rows["size"].to_numpy(float)
    usual = float(np.average(saved / np.maximum(sizes, 1), weights=weights))
    slope, bias = fit_curve(relative_savings(saved, sizes, usual), rows.label.to_numpy(float), weights)
    return QualityModel(pair, usual, float(slope), float(bias))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Append the probability that a text is good; every row is kept.

    A null or empty text counts as average text. A column already named like
    the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(
        docs, text, StructType([StructField(score, DoubleType())]), lambda texts: [shared.value.score(texts)]
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One quarter of the documents, by checksum of their id, is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document; 0.7 and more counts as good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality_model(docs, labels.where(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
