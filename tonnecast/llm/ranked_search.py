"""Exact ranked search of all documents for a batch of queries, by hashed max-sketches.

A document's sketch has a fixed number of coordinates. Each term is hashed to one,
which keeps the largest impact of its terms, so looking a query's terms up in the
sketch gives an upper bound of its score (Bruch et al., 2023). The documents of a
task are scored exactly in order of falling bounds, until no bound reaches the
lowest score among the best found so far.

Queries are searched in blocks of bounded size, each in one pass over the documents.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonnecast.llm.text import read_corpus, words
from tonnecast.session import cut_lineage

COORDINATES = 8192
BLOCK_BYTES = 250_000
SKETCHED_DOCUMENTS = 256
#: Bounds are summed in single precision; the sum of so many terms is off by less than this share.
ROUNDING = 1 + COORDINATES * 2.0**-23
UNIT = 10**9


@dataclass
class Statistics:
    """Documents with at least one term, and terms in all of them."""

    documents: int
    terms: int

    def weight(self, holders: int) -> int:
        """Weight of a term that ``holders`` documents hold."""
        return int(np.floor(1000 * np.log((2 * self.documents + 2) / (2 * holders + 1))))

    def length_norm(self, terms: int) -> int:
        """100 for a document of average length, 25 for a very short one."""
        return 25 + 75 * terms * self.documents // self.terms


def _term_counts(batches: Iterator[pd.DataFrame], numbers: Broadcast) -> Iterator[pd.DataFrame]:
    """How many texts of this task hold each query term; under -1 and -2 the texts with terms and all their terms."""
    known = numbers.value.keys()
    holders: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            if terms := words(text):
                holders.update(known & set(terms))
                holders[-1] += 1
                holders[-2] += len(terms)
    yield pd.DataFrame([(numbers.value.get(term, term), n) for term, n in holders.items()], columns=["term", "n"])


class Searcher:
    """Keeps the best ``k`` documents of each query among those it is shown."""

    def __init__(self, queries: list[Counter], weights: dict[bytes, int], statistics: Statistics, k: int):
        self.statistics, self.k = statistics, k
        self.queries = [[(term, count * weights[term]) for term, count in query.items() if weights[term]] for query in queries]
        self.lookups = np.zeros((COORDINATES, len(queries)), np.float32)
        for number, query in enumerate(self.queries):
            for term, weight in query:
                self.lookups[hash(term) % COORDINATES, number] += weight
        #: For each query pairs (-score, id) in order.
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.least = np.ones(len(queries))

    def _sketch(self, terms: list[bytes], norm: int) -> np.ndarray:
        """The largest impact at each coordinate. A term's weight, the same in all documents, enters with the lookup."""
        hashed, count = np.unique(np.fromiter(map(hash, terms), np.int64, len(terms)), return_counts=True)
        impact = UNIT * count // (1000 * count + 8 * norm)
        order = np.argsort(impact)
        sketch = np.zeros(COORDINATES, np.float32)
        sketch[hashed[order] % COORDINATES] = impact[order]
        return sketch

    def show(self, copies: dict[str, list[int]]) -> None:
        """Search some texts, each given with the ids of its documents."""
        found = [(terms, self.statistics.length_norm(len(terms)), sorted(ids)[:self.k])
                 for text, ids in copies.items() if (terms := words(text))]
        if not found:
            return
        bounds = np.stack([self._sketch(terms, norm) for terms, norm, _ in found]) @ self.lookups * ROUNDING
        counts: dict[int, Counter] = {}
        for number in np.flatnonzero((bounds >= self.least).any(axis=0)):
            bound, best = bounds[:, number], self.best[number]
            rows = np.flatnonzero(bound >= self.least[number])
            for row in rows[np.argsort(-bound[rows])].tolist():
                if bound[row] < self.least[number]:
                    break
                terms, norm, ids = found[row]
                if row not in counts:
                    counts[row] = Counter(terms)
                held = counts[row]
                score = sum(weight * (UNIT * held[term] // (1000 * held[term] + 8 * norm))
                            for term, weight in self.queries[number] if term in held)
                if score >= self.least[number]:
                    for row_id in ids:
                        insort(best, (-score, row_id))
                    del best[self.k:]
                    if len(best) == self.k:
                        self.least[number] = -best[-1][0]


def _search(batches: Iterator[pd.DataFrame], block: Broadcast, k: int) -> Iterator[pd.DataFrame]:
    searcher = Searcher(*block.value, k)
    for batch in batches:
        for start in range(0, len(batch), SKETCHED_DOCUMENTS):
            some, copies = batch.iloc[start:start + SKETCHED_DOCUMENTS], defaultdict(list)
            for row_id, text in zip(some["id"].tolist(), some["text"]):
                copies[text].append(row_id)
            searcher.show(copies)
    yield pd.DataFrame([(number, row_id, -score) for number, best in enumerate(searcher.best) for score, row_id in best],
                       columns=["query", "id", "score"])


def _search_block(documents: DataFrame, queries: dict[str | None, Counter], k: int) -> DataFrame:
    """The best documents of the queries of one block, as (``query_id``, ``id``, ``score``)."""
    spark = documents.sparkSession
    terms = sorted(set().union(*queries.values()))
    numbers = spark.sparkContext.broadcast({term: number for number, term in enumerate(terms)})
    counted = documents.select("text").mapInPandas(partial(_term_counts, numbers=numbers), "term long, n long")
    holders = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    statistics = Statistics(holders.get(-1, 0), holders.get(-2, 0))
    weights = {term: statistics.weight(holders.get(number, 0)) for number, term in enumerate(terms)}
    block = spark.sparkContext.broadcast((list(queries.values()), weights, statistics))
    best = (documents.where("id is not null").mapInPandas(partial(_search, block=block, k=k), "query int, id long, score long")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k))
    names = F.array(*[F.lit(query).cast("string") for query in queries])
    found = cut_lineage(best.select(F.get(names, F.col("query")).alias("query_id"), "rank", "id", "score"))
    numbers.destroy()
    block.destroy()
    return found


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query: its id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. A score sums, over the query's terms with repeats, the term's
    weight times its saturated number of occurrences in the document; only scores
    above 0 count, and equal ones rank by id. Null texts have no terms.
    Documents without an id count in the weights only; those that repeat an id are
    ranked each for itself. Equal query rows count once, and different texts of
    one query id make one query. Queries without terms or matches are absent.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = queries.select(F.col(query_id_col).cast("string").alias("id"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text")).distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    found = []
    for number in range(count):
        block: dict[str | None, Counter] = defaultdict(Counter)
        for row in texts.where(F.pmod(F.xxhash64("id"), F.lit(count)) == number).collect():
            block[row["id"]].update(words(row["text"]))
        block = {query: terms for query, terms in block.items() if terms}
        if block:
            found.append(_search_block(docs, block, k))
    if not found:
        found = [documents.sparkSession.createDataFrame([], "query_id string, rank int, id long, score long")]
    return reduce(DataFrame.union, found).select(F.col("query_id").cast(queries.schema[query_id_col].dataType).alias(query_id_col),
                                                 "rank", F.col("id").alias(id_col), "score")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
