"""Passages of benchmark items inside training documents.

Every task builds full-text indexes (:mod:`tonnecast.llm.fm_index`) over shards
of about 400,000 words of its documents, searches all windows of the benchmark
items backwards in them and merges the places found into spans. Documents are
not shuffled. Benchmark texts travel to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.fm_index import FMIndex
from tonnecast.llm.text import read_corpus, words

SHARD_WORDS = 400_000
BLOCK_BYTES = 4_000_000


def item_windows(items: list[tuple[str, str]], window: int) -> dict:
    """Numbers for the words of the items, and each distinct window with the items that hold it."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        item = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
        for start in range(max(1, len(item) - window + 1) if item else 0):
            owners.setdefault(tuple(item[start:start + window]), set()).add(item_id)
    patterns = np.zeros((len(owners), window), np.int64)
    for row, found in enumerate(owners):
        patterns[row, :len(found)] = found
    return {"numbers": numbers, "patterns": patterns, "lengths": np.array([len(k) for k in owners], np.int64),
            "owners": list(owners.values())}


def _search(shard: list[np.ndarray], block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the block's windows in a shard: document, first word, word after the last, window."""
    starts = np.r_[0, np.cumsum([len(d) + 1 for d in shard])]
    index = FMIndex(np.concatenate([part for d in shard for part in (d, [0])]), len(block["numbers"]))
    which, position = index.locate(*index.search(block["patterns"], block["lengths"]))
    doc = np.searchsorted(starts, position, side="right") - 1
    first = position - starts[doc]
    return doc, first, first + block["lengths"][which], which


def _merge(first: np.ndarray, end: np.ndarray) -> tuple[list[int], list[int]]:
    """Unite overlapping and touching spans."""
    by_first = np.argsort(first)
    first, end = first[by_first], np.maximum.accumulate(end[by_first])
    new = np.r_[True, first[1:] > end[:-1]]
    return first[new].tolist(), end[np.r_[new[1:], True]].tolist()


def _shard_rows(ids: list, texts: list[list[bytes]], blocks: list) -> pd.DataFrame:
    found: dict[int, tuple[list, list, set]] = {}
    for block in (b.value for b in blocks):
        if not len(block["lengths"]):
            continue
        numbers = block["numbers"].get
        shard = [np.fromiter((numbers(w, 0) for w in t), np.int64, len(t)) for t in texts]
        doc, first, end, which = _search(shard, block)
        by_doc = np.argsort(doc, kind="stable")
        doc, first, end, which = doc[by_doc], first[by_doc], end[by_doc], which[by_doc]
        for a, b in zip(*_runs(doc)):
            spans = found.setdefault(int(doc[a]), ([], [], set()))
            spans[0].append(first[a:b])
            spans[1].append(end[a:b])
            spans[2].update(*(block["owners"][w] for w in np.unique(which[a:b])))
    rows = []
    for no, (row_id, text) in enumerate(zip(ids, texts)):
        firsts, ends, items = found.get(no, ((), (), ()))
        merged = _merge(np.concatenate(firsts), np.concatenate(ends)) if items else ([], [])
        rows.append((row_id, len(text), *merged, sorted(items)))
    return pd.DataFrame(rows, columns=["id", "n_words", "span_starts", "span_ends", "item_ids"]).astype({"id": object})


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    if not len(values):
        return values, values
    cut = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.r_[0, cut], np.r_[cut, len(values)]


def _search_documents(batches: Iterator[pd.DataFrame], blocks: list) -> Iterator[pd.DataFrame]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for row_id, text in zip(batch["id"].tolist(), batch["text"].tolist()):
            ids.append(row_id)
            texts.append(words(text))
            size += len(texts[-1])
            if size >= SHARD_WORDS:
                yield _shard_rows(ids, texts, blocks)
                ids, texts, size = [], [], 0
    if ids:
        yield _shard_rows(ids, texts, blocks)


def _blocks(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> list:
    """The benchmark's windows as broadcasts, each made from about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    context = benchmark.sparkSession.sparkContext
    block_no = F.pmod(F.xxhash64("item", "text"), F.lit(max(count, 1)))
    return [context.broadcast(item_windows([tuple(r) for r in items.where(block_no == i).collect()], window))
            for i in range(count)]


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. An item with fewer words is searched as a whole; one without
    words is never found. Returns a row per document: its id, ``n_words``,
    the merged spans as word numbers (``span_starts``, ``span_ends``, end
    exclusive) and the sorted ``item_ids`` found. Null texts have no words;
    null item ids count as one item with an empty id; rows that repeat an id are
    handled each for itself; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    blocks = _blocks(benchmark, window, item_col, item_text_col)
    found = rows.mapInPandas(partial(_search_documents, blocks=blocks),
                             "id string, n_words long, span_starts array<long>, span_ends array<long>, item_ids array<string>")
    return found.select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), *found.columns[1:])


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words stand in benchmark passages, and of which items."""
    found = benchmark_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(F.zip_with("span_starts", "span_ends", lambda a, b: b - a), F.lit(0).cast("long"),
                        lambda total, n: total + n)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
