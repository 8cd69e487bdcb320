"""License notices in texts by diagonal voting.

Hashes of all word pairs and four-word sequences of the texts are joined with
the positions they have in known names and notices. Matches on one diagonal (position in
the text less position in the notice) vote for a copy of the notice that begins
there; neighbouring diagonals are merged, as a copy may lack or add words. What
has enough votes is compared with the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonnecast.llm.license_texts import NOTICES, PHRASES, VARIANTS
from tonnecast.llm.text import read_corpus, words
from tonnecast.session import cut_lineage


class Template(NamedTuple):
    """A license's name, which must stand in a text word for word, or a paragraph of its notice, which may differ."""

    text: str
    label: str
    is_name: bool


TEMPLATES = [*(Template(name, label, True) for name, label in (PHRASES | VARIANTS).items()),
             *(Template(text, label, False) for label, paragraphs in NOTICES.items() for text in paragraphs)]
PHRASE_GRAM, NOTICE_GRAM = 2, 4
MERGED_DIAGONALS = 3
LEAST_VOTES = 0.3
LEAST_SIMILARITY = 0.7
#: Ids of up to 20 digits, so 40 MB at most.
BROADCAST_IDS = 2_000_000
ROWS_PER_BATCH = 500


def _word_hashes(text_words: list[bytes]) -> np.ndarray:
    known: dict[bytes, int] = {}
    for w in set(text_words):
        known[w] = int.from_bytes(blake2b(w, digest_size=8).digest(), "little")
    return np.fromiter(map(known.__getitem__, text_words), np.uint64, len(text_words))


def gram_hashes(text_words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words."""
    hashes = _word_hashes(text_words)
    total = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total.view(np.int64)


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of word pairs and of four-word sequences of each text, by position."""
    def both(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        split = words(text)
        return gram_hashes(split, PHRASE_GRAM), gram_hashes(split, NOTICE_GRAM)

    for batch in batches:
        for at in range(0, len(batch), ROWS_PER_BATCH):
            part = batch.iloc[at:at + ROWS_PER_BATCH]
            pairs, fours = zip(*map(both, part["text"]))
            yield pd.DataFrame({"id": part["id"].to_numpy(), "pairs": pairs, "fours": fours})


def _likeness(notice: list[bytes], span: list[bytes]) -> tuple[float, int, int]:
    """How alike the notice and its copy in ``span`` are (0 to 1), and the copy's start and end there."""
    blocks = SequenceMatcher(None, notice, span, False).get_matching_blocks()[:-1]
    if not blocks:
        return 0.0, 0, 0
    first, last = blocks[0].b, blocks[-1].b + blocks[-1].size
    return 2 * sum(block.size for block in blocks) / (len(notice) + last - first), first, last


def _verify(batches: Iterator[pd.DataFrame], templates: list[Template]) -> Iterator[pd.DataFrame]:
    """Compare each candidate's words with its template; names must match exactly."""
    split = [words(t.text) for t in templates]
    for batch in batches:
        rows, last, text = [], None, []
        for row_id, raw, template, low, high in zip(*(batch[c] for c in ("id", "text", "template", "low", "high"))):
            if row_id != last:
                last, text = row_id, words(raw)
            notice, (name, label, is_name) = split[template], templates[template]
            start = max(0, low)
            span = text[start:high + len(notice)]
            alike = float(span == notice)
            if not is_name:
                alike, first, last = _likeness(notice, span)
                start, span = start + first, span[first:last]
            if alike >= LEAST_SIMILARITY:
                rows.append((row_id, name if is_name else None, label, start, start + len(span), alike))
        yield pd.DataFrame(rows, columns=["id", "name", "label", "start", "end", "similarity"])


def license_places(df: DataFrame, templates: list[Template] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where texts name a license or carry a paragraph of its notice.

    ``templates`` hold two words at least, those of notices four. Returns a row per
    place: ``id`` (as text), ``name`` (the name that stands there; null for a notice), ``label``, ``start`` and ``end`` in words, and
    ``similarity`` (0 to 1). Words are runs of letters, digits and non-ASCII
    characters, A-Z lower-cased. Null and empty texts have no places. Ids should be
    unique; rows without one are left out. Other columns are ignored.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    known = []
    for no, template in enumerate(templates):
        width = PHRASE_GRAM if template.is_name else NOTICE_GRAM
        hashes = gram_hashes(words(template.text), width).tolist()
        known += [(h, width, no, at, len(hashes)) for at, h in enumerate(hashes)]
    known = F.broadcast(spark.createDataFrame(known, "hash long, width int, template int, at int, grams int"))
    grams = texts.mapInPandas(_grams, "id string, pairs array<long>, fours array<long>")
    rows = grams.select("id", F.posexplode(F.concat("pairs", "fours")).alias("place", "hash"), F.size("pairs").alias("n_pairs"))
    matches = rows.join(known, "hash").select(
        "id", "template", "grams", "width",
        (F.col("place") - F.when(F.col("width") == NOTICE_GRAM, F.col("n_pairs")).otherwise(0) - F.col("at")).alias("diagonal"))
    votes = matches.groupBy("id", "template", "width", "grams", "diagonal").agg(F.count(F.lit(1)).alias("votes"))

    order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > MERGED_DIAGONALS
    # Phrases count word for word, so each of their diagonals stays alone.
    votes = votes.withColumn("new", F.when((F.col("width") == PHRASE_GRAM) | F.coalesce(apart, F.lit(True)), 1).otherwise(0))
    merged = (votes.withColumn("no", F.sum("new").over(order)).groupBy("id", "template", "width", "grams", "no")
              .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.sum("votes").alias("votes")))
    enough = F.when(F.col("width") == PHRASE_GRAM, F.col("grams")).otherwise(F.col("grams") * LEAST_VOTES)
    candidates = cut_lineage(merged.where(F.col("votes") >= enough).select("id", "template", "low", "high"))

    ids = candidates.select("id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return (candidates.join(texts.join(ids, "id", "left_semi"), "id")
            .mapInPandas(partial(_verify, templates=templates),
                         "id string, name string, label string, start long, end long, similarity double"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how often and where it names a license, and the licenses found."""
    documents = read_corpus(spark, data_dir, "documents")
    phrase = F.coalesce(F.col("name").isin(list(PHRASES)), F.lit(False))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    places = license_places(documents).groupBy(F.col("id").cast("long").alias("doc_id")).agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        joined(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("similarity").alias("score"))

    @F.pandas_udf("long")
    def n_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len(words(t)))

    return documents.select("doc_id", n_words("text").alias("n_words")).join(places, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
