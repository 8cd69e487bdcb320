"""Language of texts by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent sequences of one to three letters of a
language by rank. A text gets the language whose ranks are least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonnecast.llm.text import read_corpus

PROFILE_GRAMS = 400
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letter sequences of a text (up to three code points of 21 bits) and their counts.

    Letters are lower-cased; anything else counts as one space between words.
    """
    keys, counts = [], []
    for start in range(0, len(text), CHUNK_CHARS):
        points = np.frombuffer(text[start:start + CHUNK_CHARS].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        points = np.where(_is_letter()[points], points, 32).astype(np.int64)
        points = np.r_[32, points, 32]
        points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
        pairs = points[:-1] << 21 | points[1:]
        triples = pairs[:-1] << 21 | points[2:]
        found = np.unique(np.concatenate([points[points != 32], pairs, triples]), return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    return _merged(keys, counts) if len(keys) != 1 else (keys[0], counts[0])


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, where = np.unique(np.concatenate(keys), return_inverse=True)
    return grams, np.bincount(where, np.concatenate(counts), len(grams)).astype(np.int64)


def _has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of this task, one row per language and letter sequence."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            parts = [gram_counts(t) for t in texts]
            if lang in totals:
                parts.append(totals[lang])
            totals[lang] = _merged([p[0] for p in parts], [p[1] for p in parts])
    for lang, (grams, counts) in totals.items():
        yield pd.DataFrame({"lang": lang, "gram": grams, "count": counts})


def fit_profiles(df: DataFrame, lang_col: str = "lang", text_col: str = "text",
                 size: int = PROFILE_GRAMS) -> dict[str, np.ndarray]:
    """The ``size`` most frequent letter sequences of each language, most frequent first.

    Counts cover all rows that have a text and a language; only the profiles
    reach the driver.
    """
    counts = (df.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
              .mapInPandas(_count_by_language, "lang string, gram long, count long")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size).toPandas().sort_values(["lang", "rank"])
    return {lang: rows["gram"].to_numpy() for lang, rows in top.groupby("lang")}


class LanguageGuesser:
    """Compares texts with profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_GRAMS):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        # A sequence that a profile lacks is out of place by the profile's size.
        self.ranks = np.full((len(self.names), len(self.grams) + 1), -1, np.int64)
        for row, name in enumerate(self.names):
            self.ranks[row, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def guess(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is (0 to 1); the first by name of equally near ones."""
        if not self.names or not _has_letters(text):
            return UNKNOWN, 0.0
        grams, counts = gram_counts(text)
        grams = grams[np.lexsort((grams, -counts))[:self.size]]
        at = np.searchsorted(self.grams, grams)
        at = np.where(np.r_[self.grams, -1][at] == grams, at, len(self.grams))
        ranks = self.ranks[:, at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams)))).mean(axis=1) / self.size
        best = int(away.argmin())
        return self.names[best], float(1 - away[best])


def _guess(batches: Iterator[pd.DataFrame], guesser) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [guesser.value.guess(t) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})


def guess_languages(df: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of every row.

    Texts that are null or have no letters get ``und`` and 0, as does every text
    if there are no profiles. Rows that repeat an id or have none are handled each
    for itself; other columns are ignored.
    """
    guesser = df.sparkSession.sparkContext.broadcast(LanguageGuesser(profiles))
    found = (df.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
             .mapInPandas(partial(_guess, guesser=guesser), "id string, lang_pred string, score double"))
    return found.select(F.col("id").cast(df.schema[id_col].dataType).alias(id_col), "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, a fifth of all, by its id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by profiles of the documents that are not held out."""
    documents = read_corpus(spark, data_dir, "documents")
    profiles = fit_profiles(documents.where(~held_out(F.col("doc_id"))))
    return guess_languages(documents, profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
