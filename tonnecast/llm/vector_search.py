"""Exact top-k inner products by a three-phase uniform threshold (Cao and Wang, 2004).

The components of all vectors are dealt to a few lists; a list holds the part of
each score that its components make. First every block of rows gathers the best
entries of each of its lists, and the k-th best full score among them becomes the
query's cut-off. A row at or above the cut-off has at least its equal share in one
list, so blocks then collect only entries of at least that share, and resolve what
the other lists add to them.

Queries and rows meet in blocks. Neither passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonnecast.llm.text import read_corpus
from tonnecast.session import cut_lineage

LISTS = 2
BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024
#: Each task deals with a few groups of row blocks; every group gets its own copy of the queries.
GROUPS_PER_CORE = 4
NO_CUTOFF = -2**62


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of vectors of one length, in order of id, with the smallest integer type that holds them."""
    for batch in batches:
        for length, rows in batch.groupby(batch["vector"].map(len)):
            for start in range(0, len(rows), BLOCK_ROWS):
                some = rows.iloc[start:start + BLOCK_ROWS].sort_values("id")
                values = np.stack(some["vector"]) if length else np.zeros((len(some), 0), np.int64)
                kind = np.result_type(np.int8, *(np.min_scalar_type(int(f(initial=0))) for f in (values.min, values.max)))
                kind = kind if kind.kind == "i" else np.dtype(np.int64)
                yield pd.DataFrame({"length": [length], "kind": [kind.str], "vectors": [values.astype(kind).tobytes()],
                                    "ids": [some["id"].to_numpy("<i8").tobytes()], "cutoffs": [some["cutoff"].to_numpy("<i8").tobytes()]})


def _packed(vectors: DataFrame) -> DataFrame:
    return vectors.mapInPandas(_pack, "length int, kind string, vectors binary, ids binary, cutoffs binary")


def _list_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Each list's part of the inner products (queries x rows), in the fastest type that is exact for their sum."""
    largest = queries.shape[1] * max(1, *(int(np.abs(x.astype(np.int64)).max(initial=0)) for x in (queries, rows))) ** 2
    kind = np.float32 if largest < 2**22 else np.float64 if largest < 2**51 else np.int64
    return [q.astype(kind) @ r.astype(kind).T for q, r in zip(np.array_split(queries, LISTS, 1), np.array_split(rows, LISTS, 1))]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest scores of each row, and what equals the last of them."""
    return scores >= np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.ones(scores.shape, bool)


def _block_entries(query_ids: np.ndarray, row_ids: np.ndarray, lists: list[np.ndarray], cutoffs: np.ndarray, k: int, collect: bool) -> pd.DataFrame:
    """At most ``k`` entries of each query in one block of rows, with full scores."""
    asked = np.flatnonzero(np.isin(row_ids, query_ids))
    own_query, own_row = np.nonzero(query_ids[:, None] == row_ids[asked])
    for scores in lists:
        scores[own_query, asked[own_row]] = NO_CUTOFF // LISTS
    share = (-(-cutoffs // LISTS)).astype(lists[0].dtype)[:, None]
    query, row = np.nonzero(np.logical_or.reduce([scores >= share if collect else _best(scores, k) for scores in lists]))
    score = sum(scores[query, row].astype(np.int64) for scores in lists)
    enough = score >= np.maximum(cutoffs[query], NO_CUTOFF + 1)
    query, row, score = query[enough], row[enough], score[enough]
    if len(query) and np.bincount(query).max() > k:
        order = np.lexsort((row, -score, query))
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, row, score = (x[order][place < k] for x in (query, row, score))
    return pd.DataFrame({"query_id": query_ids[query], "id": row_ids[row], "score": score})


def _entries(batches: Iterator[pd.DataFrame], k: int, collect: bool) -> Iterator[pd.DataFrame]:
    """Entries of each pair of blocks: the best of each list, or with ``collect`` those that reach their query's cut-off."""
    for batch in batches:
        for block in batch.itertuples(index=False):
            query_ids, row_ids, cutoffs = (np.frombuffer(x, "<i8") for x in (block.query_ids, block.ids, block.query_cutoffs))
            queries = np.frombuffer(block.query_vectors, block.query_kind).reshape(len(query_ids), block.length)
            rows = np.frombuffer(block.vectors, block.kind).reshape(len(row_ids), block.length)
            yield _block_entries(query_ids, row_ids, _list_scores(queries, rows), cutoffs, k, collect)


def _top(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` rows with the highest inner product: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Both tables have the columns ``id`` (integer) and ``vector`` (array of
    integers). Equal scores rank by id. A row with the query's own id is no
    result. Vectors are compared with those of their own length. Rows without an
    id or a vector take no part; query ids are unique; rows that repeat an id are
    ranked each for itself. Scores must fit in 62 bits. Other columns are ignored.
    """
    context = rows.sparkSession.sparkContext
    groups = GROUPS_PER_CORE * context.defaultParallelism
    plain = lambda df: df.where("id is not null and vector is not null").select(F.col("id").cast("long").alias("id"), "vector")
    queries = plain(queries)
    blocks = cut_lineage(_packed(plain(rows).withColumn("cutoff", F.lit(NO_CUTOFF)))
                         .withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")))

    def meet(limits: DataFrame | None) -> DataFrame:
        """Every block of rows beside every block of queries. The query set is explicit; each group of rows gets all of it."""
        known = queries.withColumn("cutoff", F.lit(NO_CUTOFF)) if limits is None else queries.join(limits, "id")
        packed = _packed(known.repartition(max(1, -(-known.count() // BLOCK_QUERIES))))
        asked = packed.select("length", *[F.col(x).alias(f"query_{x}") for x in ("kind", "vectors", "ids", "cutoffs")],
                              F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        return blocks.drop("cutoffs").join(asked, ["group", "length"])

    schema = "query_id long, id long, score long"
    gathered = _top(meet(None).mapInPandas(partial(_entries, k=k, collect=False), schema), k)
    # With fewer than k entries there are no other rows, and no cut-off is safe.
    limits = cut_lineage(gathered.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(NO_CUTOFF).alias("cutoff")))
    return _top(meet(limits).mapInPandas(partial(_entries, k=k, collect=True), schema), k).select("query_id", "rank", "id", "score")


def integer_vector(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), integer_vector(F.col("embedding"), 64).alias("vector"))
    found = top_inner_products(vectors.where("id % 20 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
