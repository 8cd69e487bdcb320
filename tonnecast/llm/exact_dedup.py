"""Exact duplicates: rows whose texts are byte-equal after lower-casing A-Z.

Texts are grouped by a 128-bit hash and, inside a hash group, by their bytes, so
two texts that only share the hash stay apart. The grouping is an aggregate with
a partial step in every map task: a group of any size reaches the shuffle as one
row per task. Only columns and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.text import ascii_lower, read_corpus

DOCUMENT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY norm) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY norm) AS kept,
       sha256(norm) AS text_sha256
FROM t
"""


def exact_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` says whether the smallest or the largest id of equal texts stays. A
    null text counts as empty. Rows without an id never stay ahead of rows with
    one; if no row of a group has an id, ``keep_id`` is null and all of them are
    kept. Rows that repeat the id that stays are all kept. An empty table gives
    an empty result; other columns of ``df`` are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rows = df.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("norm"))
    choose = F.min if keep == "smallest" else F.max
    repeated = (rows.groupBy(F.unhex(F.md5("norm")).alias("hash"), "norm")
                .agg(choose("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                .where("group_size > 1")
                .select("hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size"))
    digests = rows.select("id", F.unhex(F.md5("norm")).alias("hash"), F.sha2("norm", 256).alias("text_sha256"))
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("id")).otherwise(F.col("keep_id"))
    return (digests.join(repeated, ["hash", "text_sha256"], "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("id") == keep_id, keep_id.isNull()).alias("kept"), "text_sha256"))


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``df`` without the rows that ``exact_groups`` does not keep; all columns stay. Rows without an id stay."""
    dropped = exact_groups(df, id_col, text_col, keep).where(~F.col("kept")).select(id_col)
    return df.join(dropped, id_col, "left_anti").select(df.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which copy of its text stays (the one with the largest id) and how many there are."""
    return exact_groups(read_corpus(spark, data_dir, "documents"), keep="largest")
