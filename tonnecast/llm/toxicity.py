"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

After Wang and Manning (2012): a feature says whether a text holds an n-gram, and
its value is the log ratio of the n-gram's rates in toxic and other texts. The
features with the clearest difference enter a logistic regression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.text import read_corpus, words
from tonnecast.session import cut_lineage

GRAM_BYTES = (4, 5, 6)
BUCKET_BITS = 20
CHUNK_BYTES = 1 << 20


@dataclass
class ToxicityModel:
    """Weight of each n-gram bucket (0 for unused ones) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        total = self.intercept + float(self.weights[present(text, self.weights != 0)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def present(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct n-gram buckets of a text, only ``wanted`` ones if given. Long texts are read in chunks."""
    data = b" " + b" ".join(words(text)) + b" "
    found = []
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start:start + CHUNK_BYTES + max(GRAM_BYTES) - 1]
        # Eight bytes from every position on; an n-gram is the lowest n of them.
        eight = np.ndarray(len(chunk), "<u8", chunk + bytes(8), strides=(1,)).astype(np.uint64)
        for n in GRAM_BYTES:
            grams = eight[:max(0, len(chunk) - n + 1)] << np.uint64(64 - 8 * n)
            mixed = (grams ^ (grams >> np.uint64(29)) ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            bucket = (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            found.append(np.unique(bucket if wanted is None else bucket[wanted[bucket]]))
    return np.unique(np.concatenate(found))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with each bucket in this task, by label."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label, present(text)] += 1
    bucket = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": bucket, "other": counts[0, bucket], "toxic": counts[1, bucket]})


def _features(batches: Iterator[pd.DataFrame], wanted: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "buckets": [present(t, wanted) for t in batch["text"]]})


def _logistic(values: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the intercept and unpenalised."""
    values = np.c_[values, np.ones(len(values), values.dtype)]
    weights = np.zeros(values.shape[1])
    ridge = np.r_[np.full(len(weights) - 1, penalty), 1e-6]
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        curve = (values * (chance * (1 - chance)).astype(values.dtype)[:, None]).T @ values
        step = np.linalg.solve(curve + np.diag(ridge), values.T @ (labels - chance) - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", features: int = 1024,
                 smoothing: float = 1.0, penalty: float = 1.0) -> ToxicityModel:
    """Fit on labelled texts (1 toxic, 0 not; other labels are ignored).

    Rates of n-grams are summed over all given rows on the executors. Only the
    ``features`` most telling n-grams of each text reach the driver, so give at
    most some tens of thousands of rows. Without rows of both labels every text
    gets the share of toxic rows, or 0 if there are none.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"),
                                                              F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if len(sizes) < 2:
        return ToxicityModel(weights, 30.0 if 1 in sizes else -30.0)
    toxic_rate = (F.col("toxic") + smoothing) / (sizes[1] + 2 * smoothing)
    other_rate = (F.col("other") + smoothing) / (sizes[0] + 2 * smoothing)
    spread = F.sqrt(toxic_rate * (1 - toxic_rate) / sizes[1] + other_rate * (1 - other_rate) / sizes[0])
    chosen = (rows.mapInPandas(_counts, "bucket int, other long, toxic long")
              .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
              .select("bucket", F.log(toxic_rate / other_rate).alias("ratio"),
                      F.abs((toxic_rate - other_rate) / spread).alias("evidence"))
              .orderBy(F.desc("evidence"), "bucket").limit(features).toPandas().sort_values("bucket"))
    bucket = chosen["bucket"].to_numpy()
    wanted = np.zeros(1 << BUCKET_BITS, bool)
    wanted[bucket] = True
    sample = rows.mapInPandas(partial(_features, wanted=wanted), "label int, buckets array<int>").toPandas()
    ratio = chosen["ratio"].to_numpy()
    values = np.zeros((len(sample), len(bucket)), np.float32)
    for row, found in enumerate(sample["buckets"]):
        at = np.searchsorted(bucket, np.asarray(found, np.int32))
        values[row, at] = ratio[at]
    fitted = _logistic(values, sample["label"].to_numpy(), penalty)
    weights[bucket] = fitted[:-1] * ratio
    return ToxicityModel(weights, float(fitted[-1]))


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the toxicity (0 to 1) of a text column. Null texts are scored like empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score)

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, a quarter of all, by its id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def fit_on_labels(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on the texts of at most ``max_rows`` labelled documents that are not held out, chosen by a hash of the id."""
    chosen = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return fit_toxicity(cut_lineage(texts))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document by a classifier trained on the labelled ones that are not held out."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_on_labels(documents, read_corpus(spark, data_dir, "labels"))
    score = toxicity_score(spark, model)
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
