"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
their columns; the last returns the pieces of the sequences. ``sf_dir`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.decontamination import benchmark_passages
from tonnecast.llm.exact_dedup import drop_copies
from tonnecast.llm.near_dedup import near_duplicates
from tonnecast.llm.packing import default_tokenizer, pack_texts
from tonnecast.llm.text import read_corpus
from tonnecast.llm.toxicity import fit_on_labels, toxicity_score
from tonnecast.session import job_folder

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that a classifier fitted on the labelled ones finds toxic."""
    score = toxicity_score(spark, fit_on_labels(docs, read_corpus(spark, sf_dir, "labels")))
    return docs.where(score(F.col("text")) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; letter case of A-Z makes no difference."""
    return drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that repeat a passage of a benchmark item."""
    leaked = benchmark_passages(docs, read_corpus(spark, sf_dir, "benchmark")).where(F.size("item_ids") > 0)
    return docs.join(leaked.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, a row per piece."""
    return pack_texts(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``. Each result is written to the shared folder and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = job_folder(spark, f"corpus/{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
