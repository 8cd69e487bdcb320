"""Spelling variants: words one edit apart, found through a reduced alphabet (Boytsov, 2011).

Letters are hashed to a few symbols. Words one edit apart have reduced words at
most one edit apart, so the neighbourhoods of all reduced words are looked up in
the reduced vocabulary. What it finds is verified on the original words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.session import cut_lineage

#: The remainder by 8 tells the eight commonest letters of English apart, but for a and i.
SYMBOLS = 8
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 100_000
_RANDOM = np.random.default_rng(2011)
_SYMBOL_VALUES = _RANDOM.integers(1, 2**64, SYMBOLS, np.uint64)
_BASE = int(_RANDOM.integers(1, 2**63)) * 2 + 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _letters() -> bytes:
    """A Latin-1 byte table: A-Z become a-z, what is neither a-z nor in U+00C0 to U+00FF becomes a space."""
    table = bytearray(b" " * 0xC0 + bytes(range(0xC0, 0x100)))
    for lower in range(ord("a"), ord("z") + 1):
        table[lower] = table[lower - 32] = lower
    return bytes(table)


_LETTER_BYTES = _letters()


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTER_BYTES).split()


def _count(batches: Iterator[pd.DataFrame], min_length: int) -> Iterator[pd.DataFrame]:
    def rows() -> pd.DataFrame:
        found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_length]
        return pd.DataFrame(found, columns=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(letter_runs(text))
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(df: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """Words of at least ``min_length`` letters that occur at least ``min_count`` times in all texts, with their number ``n``.

    Null texts have no words. Other columns are ignored.
    """
    return (df.select(F.col(text_col).alias("text")).mapInPandas(partial(_count, min_length=min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def neighbourhood(reduced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of reduced words of one length (a row each), and of what each must look up to meet all within one edit.

    Of two neighbours one looks the other up: the longer one, or the one with the
    larger hash. So insertions are left to the other side, and replacements
    with a larger hash give the word's own hash instead.
    A word's hash is the sum of its symbols' values times powers of a base, modulo
    2^64, so an edit changes it by a difference of prefix sums.
    """
    count, length = reduced.shape
    power = np.array([pow(_BASE, i, 2**64) for i in range(length)], np.uint64)
    terms = _SYMBOL_VALUES[reduced] * power
    until = np.cumsum(terms, axis=1, dtype=np.uint64)
    own = until[:, -1:]
    deleted = until - terms + (own - until) * np.uint64(_BASE_INVERSE)
    replaced = (own - terms)[:, :, None] + power[:, None] * _SYMBOL_VALUES
    return own[:, 0], np.concatenate([deleted, np.minimum(replaced.reshape(count, -1), own)], axis=1)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the hash of its reduced word, and the distinct hashes that it looks up."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        length = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(length):
            rows = np.flatnonzero(length == size)
            letters = np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le", "surrogatepass"), "<u4")
            own, around = neighbourhood(letters.reshape(-1, size) % SYMBOLS)
            around.sort(axis=1)
            new = np.c_[np.ones(len(rows), bool), around[:, 1:] != around[:, :-1]]
            ends = np.r_[0, new.sum(axis=1).cumsum()].astype(np.int32)
            some = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [some.column("word"), some.column("n"), pa.array(own.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(around[new].view(np.int64)))],
                ["word", "n", "code", "around"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``a``, ``b`` with counts ``n_a``, ``n_b``) one inserted, deleted or replaced letter apart, each pair once.

    ``words`` holds distinct words and their number ``n``.
    """
    reduced = words.select("word", "n").mapInArrow(_reduce, "word string, n long, code long, around array<long>")
    one = reduced.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("code").alias("own"), F.explode("around").alias("code"))
    other = reduced.select("code", F.col("word").alias("b"), F.col("n").alias("n_b"))
    return (one.join(other, "code").where((F.col("own") != F.col("code")) | (F.col("a") < F.col("b")))
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b"))


def _followed(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` over ``form``; each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each word the spelling it most likely stands for.

    ``words`` holds distinct words and their number ``n``. A word's ``form`` is
    its near word of largest number ``form_n`` (the first in code-point order, if
    several), provided that is at least ``ratio`` times its own; else null.
    ``root`` is the end of the chain of forms, the word itself if it has none.
    ``n_near`` counts the near words. An empty table gives an empty result.
    """
    words = cut_lineage(words.select("word", "n"))
    pairs = cut_lineage(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    enough = -F.col("best.col1") >= ratio * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.col1")).alias("form_n")))
    roots = _followed(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
