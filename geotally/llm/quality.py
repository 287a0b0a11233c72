"""Text quality by compression against dictionaries of good and bad text.

Two Zstandard dictionaries are made from excerpts of labelled documents. A text that
compresses better with the good dictionary is likelier to be good. The normalised
difference of the two sizes, with the compression ratio itself (repetitive text is small
under either dictionary), goes through a logistic curve fitted on other labelled documents,
which turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

BLOCK = 4096  # bytes compressed at once; more would let a text's own words outweigh the dictionary
LEVEL = 3


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)


def text_features(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Normalised size difference, compression ratio and log length of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    blocks = [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)] or [b""]
    with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in (good, bad))
    both = with_good + with_bad
    return (with_bad - with_good) / both, both / 2 / (len(raw) + 50), float(np.log(len(raw) + 50))


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: list[float] | None  # of a constant and the features; None if a label is missing

    def features(self, texts: list[str | None]) -> np.ndarray:
        """A row per text."""
        good, bad = compressor(self.good), compressor(self.bad)
        return np.array([text_features(t, good, bad) for t in texts]).reshape(-1, 3)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good."""
        if self.weights is None:
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.features(texts) @ np.array(self.weights[1:]), -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 60) -> list[float]:
    """Weights of a constant and the columns of ``x``, by Newton's method on scaled columns."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), z.T @ (y - p) - ridge * w)
    return [float(w[0] - (w[1:] * mean / spread).sum()), *(w[1:] / spread).tolist()]


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                most_labels: int = 24_000, excerpt: int = 1000, dictionary_bytes: int = 1 << 19) -> QualityModel:
    """Learn from at most ``most_labels`` labelled documents.

    ``labels`` has ``id_column`` and ``quality`` (1 good, 0 bad); null labels are ignored. The
    labels are taken by a hash of their identifier. Half of them give dictionary text, an
    excerpt of ``excerpt`` characters from a hashed place in each, until a dictionary has
    ``dictionary_bytes``; the other half, as whole texts, calibrate the score. Without both
    labels every text scores 0.5.
    """
    place = F.xxhash64(F.lit("quality"), F.col(id_column))
    chosen = (labels.where(F.col("quality").isin(0, 1)).select(F.col(id_column).alias("id"), "quality", place.alias("place"))
              .orderBy("place", "id").limit(most_labels))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    known = rows.join(F.broadcast(chosen), "id")  # at most most_labels rows
    room = F.greatest(F.length("text") - excerpt, F.lit(0)) + 1
    cut = F.substring("text", (F.pmod(F.shiftright("place", 8), room) + 1).cast("int"), F.lit(excerpt))
    earlier = Window.partitionBy("quality").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.octet_length("cut") + 1).over(earlier), F.lit(0))
    excerpts = (known.where("place % 2 = 0").select("id", "quality", cut.alias("cut"), "place")
                .withColumn("before", before).where(F.col("before") < dictionary_bytes).orderBy("place", "id").collect())
    good, bad = ("\n".join(r.cut for r in excerpts if r.quality == q).encode()[:dictionary_bytes] for q in (1, 0))
    model = QualityModel(good, bad, None)
    if min(len(good), len(bad)) < 8:
        return model

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = model.features(batch.column(1).to_pylist()).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["quality", "difference", "ratio", "log_bytes"])

    fitted = known.where("place % 2 <> 0").select("quality", "text").mapInArrow(
        measured, "quality int, difference double, ratio double, log_bytes double").toPandas()
    if fitted["quality"].nunique() == 2:
        model.weights = fit_logistic(fitted.iloc[:, 1:].to_numpy(), fitted["quality"].to_numpy())
    return model


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` for every row: the probability that the whole text is good.

    Null texts score as empty ones; repeated rows score alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()))], names=[id_column, "score"])

    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(score, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")


def good_documents(documents: DataFrame, model: QualityModel, least_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents that score at least ``least_score``, columns unchanged."""
    place = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place).to_pylist()) >= least_score))

    return documents.mapInArrow(keep, documents.schema)
