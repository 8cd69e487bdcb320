"""Near duplicates by HyperMinHash (Yu and Weber, 2017): texts that share most of their five-word shingles.

A register keeps the smallest value of its own hash function over the shingles,
compressed to its number of leading zeros and the ten bits after them. Texts
that agree in a band of four registers are candidates. Candidates whose
registers suggest a high similarity are confirmed on their full shingle sets.

Groups of candidates are never expanded into all pairs. First every text is
compared with the smallest one of each of its groups; then only groups that the
links found leave in several parts are searched for further links between the
parts, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.graph import connected_components
from tonnecast.llm.text import read_corpus
from tonnecast.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 36, 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Candidates at the threshold fall short of it by this much with a chance below one in 100,000.
ESTIMATE_MARGIN = 0.16
CHUNK_WORDS = 50_000
LONG_WORD = 100
BLOCK_ROWS = 1024
BROADCAST_IDS = 2_000_000

_RANDOM = np.random.default_rng(20170601)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_XORS = _RANDOM.integers(0, 2**64, REGISTERS, np.uint64)
_FACTORS = _RANDOM.integers(0, 2**64, REGISTERS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, kept for later texts."""
    if len(_POWERS[0]) < count:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _POWERS[i] = np.cumprod(np.r_[np.uint64(1), np.full(2 * count, base, np.uint64)])
    return _POWERS


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a text.

    Words are split at ASCII white space, A-Z lower-cased. A text of fewer words
    is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    found = []
    for start in range(0, len(words) - width + 1, CHUNK_WORDS):
        chunk = words[start:start + CHUNK_WORDS + width - 1]
        # Each long word goes by its digest whatever stands around it, so equal shingles have equal hashes in all texts.
        if max(map(len, chunk)) > LONG_WORD:
            chunk = [w if len(w) <= LONG_WORD else b"\0" + hashlib.blake2b(w).hexdigest().encode()[:64] for w in chunk]
        data = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
        power, inverse = _powers(len(data))
        total = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * power[:len(data)])]
        ends = np.flatnonzero(data == 32)
        starts = np.r_[0, ends[:-1] + 1][:len(ends) - width + 1]
        found.append(np.unique(_mix((total[ends[width - 1:]] - total[starts]) * inverse[starts])))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed minima of a shingle set that is not empty."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 256):
        np.minimum(least, ((shingles[start:start + 256, None] ^ _XORS) * _FACTORS).min(axis=0), out=least)
    mantissa, exponent = np.frexp(least.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    return (zeros * 2**MANTISSA_BITS + ((2 * mantissa - 1) * 2**MANTISSA_BITS).clip(0).astype(np.int64)).astype("<u2")


def estimated_similarity(same: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the share that is equal by chance.

    Two different minima fall into one register with a chance of about
    0.72 * 2^-bits * ab / (a + b)^2.
    """
    chance = 0.72 * 2.0**-MANTISSA_BITS * size_a * size_b / np.square(size_a + size_b, dtype=float)
    return (same - chance) / (1 - chance)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row_id, text in zip(batch["id"], batch["text"]):
            shingles = shingle_set(text)
            key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
            rows.append((row_id, len(shingles), key, registers(shingles).tobytes() if len(shingles) else None))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "sketch"])


def _alike(one: np.ndarray, other: np.ndarray, threshold: float) -> bool:
    """Whether two shingle sets are similar enough; the threshold counts in whole per cents."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= round(100 * threshold) * (len(one) + len(other) - shared)


def _confirm(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Links whose full shingle sets are similar enough."""
    last, one = None, np.empty(0)
    for batch in batches:
        keep = []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, one = a, shingle_set(text_a)
            keep.append(_alike(one, shingle_set(text_b), threshold))
        yield batch.loc[keep, ["a", "b"]]


def _block_links(block: pd.DataFrame, least: float, threshold: float) -> list[tuple[int, int]]:
    """Links between different components of one block; as many as it takes to join them."""
    side, band = block["side"].to_numpy(), block["band"].iat[0]
    ids, sizes, texts = (block[c].to_numpy() for c in ("id", "n_shingles", "text"))
    sketch = np.frombuffer(b"".join(block["sketch"]), "<u2").reshape(-1, REGISTERS)
    bands = sketch.view("<u8")
    part = block["component"].to_numpy().copy()
    right = np.flatnonzero(side != 1)
    sets: dict[int, np.ndarray] = {}
    found = []
    for one in np.flatnonzero(side != 2):
        other = right[part[right] != part[one]]
        other = other[estimated_similarity((sketch[other] == sketch[one]).mean(axis=1), sizes[one], sizes[other]) >= least]
        # A pair that meets in several groups is looked at in that of its first common band.
        other = other[(bands[other] == bands[one]).argmax(axis=1) == band]
        for x in other:
            if part[x] != part[one]:
                for i in (one, x):
                    if i not in sets:
                        sets[i] = shingle_set(texts[i])
                if _alike(sets[one], sets[x], threshold):
                    found.append((ids[one], ids[x]))
                    part[part == part[x]] = part[one]
    return found


def _parts_links(batches: Iterator[pd.DataFrame], least: float, threshold: float) -> Iterator[pd.DataFrame]:
    """``_block_links`` of every block; the rows of a block arrive one after the other."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        key, block = batch["key"].to_numpy(), batch["block"].to_numpy()
        cuts = np.r_[0, np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1]
        found = [x for i, j in zip(cuts[:-1], cuts[1:]) for x in _block_links(batch.iloc[i:j], least, threshold)]
        yield pd.DataFrame(found, columns=["a", "b"])
        rest = batch.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield pd.DataFrame(_block_links(rest, least, threshold), columns=["a", "b"])


def _similar(links: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The links whose registers suggest a similarity of at least ``least``."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                one, other = (np.frombuffer(b"".join(batch[c]), "<u2").reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                alike = estimated_similarity((one == other).mean(axis=1), batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
                yield batch.loc[alike >= least, ["a", "b"]]

    side = lambda x: sketches.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"size_{x}"))
    return links.join(side("a"), "a").join(side("b"), "b").mapInPandas(keep, "a long, b long")


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of some rows, materialised; other texts are not moved unless the ids are too many to broadcast."""
    ids = cut_lineage(ids.distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return cut_lineage(texts.join(ids, "id", "left_semi"))


def _confirmed(links: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``links`` (materialised) that hold on full shingle sets."""
    texts = _texts_of(links.select(F.explode(F.array("a", "b")).alias("id")), texts)
    return (links.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .mapInPandas(partial(_confirm, threshold=threshold), "a long, b long"))


def near_duplicates(df: DataFrame, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Rows are linked when their shingle sets have a Jaccard similarity of at least
    ``threshold`` (0.7 or more, else bands miss links). Ids are unique integers;
    rows without an id are only linked through equal sets. A text without
    words (or null) is linked with nothing. Other columns are ignored.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = cut_lineage(texts.select(F.col("id").cast("string").alias("id"), "text")
                           .mapInPandas(_sketch, "id string, n_shingles long, set_key binary, sketch binary")
                           .withColumn("id", F.col("id").cast("long")))
    # Rows with equal sets go on as one: the smallest id stands for them.
    sets = cut_lineage(sketched.where("set_key is not null").groupBy("set_key", "n_shingles", "sketch")
                       .agg(F.min("id").alias("id")))
    single = sets.where("id is not null")
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    rows = single.select("id", "sketch", band.alias("band")).select(
        "band", F.xxhash64("band", F.expr(f"substring(sketch, band * {2 * BAND_REGISTERS} + 1, {2 * BAND_REGISTERS})")).alias("key"), "id")
    groups = rows.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = cut_lineage(rows.join(groups, "key"))

    least = threshold - ESTIMATE_MARGIN
    stars = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = cut_lineage(_confirmed(cut_lineage(_similar(stars, single, least)), texts, threshold))
    components = connected_components(links)

    # What is left: groups whose rows are in several components.
    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        (F.least("own", other) * F.col("blocks") + F.greatest("own", other)).alias("block"),
        F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2).alias("side")))
    left = cut_lineage(placed.join(split.select("key"), "key"))
    full = single.select("id", "sketch", "n_shingles").join(_texts_of(left.select("id"), texts), "id")
    more = cut_lineage(left.withColumns({"blocks": blocks, "own": own})
                       .select("key", "band", "id", "component", F.explode(meets).alias("at")).join(full, "id")
                       .select("key", "band", "at.block", "at.side", "id", "component", "n_shingles", "sketch", "text")
                       .repartition("key", "block").sortWithinPartitions("key", "block")
                       .mapInPandas(partial(_parts_links, least=least, threshold=threshold), "a long, b long"))
    if more.count():
        components = connected_components(links.union(more))

    of_set = sets.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return (sketched.join(of_set, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near copies it belongs to; the document with the smallest id stays."""
    found = near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
