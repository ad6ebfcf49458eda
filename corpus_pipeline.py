"""Prepares the documents of a data folder for training: from raw texts to packed sequences.

Each stage takes what the one before kept and writes its own result, so a stopped run
loses one stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import line_dedup, queries, secret_scan, simhash, toxicity
from storepulse.llm.tables import bounded, unused
from storepulse.session import shared_dir


def _recounted(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought up to date."""
    return documents.select(*(F.length("text").cast(documents.schema[name].dataType).alias(name) if name == "n_chars"
                              else F.col(name) for name in columns))


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score as toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.without_toxic(documents, queries.toxicity_model(documents, labels))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Removes lines that repeat earlier ones, and documents of which nothing is left then."""
    removed = unused("removed_lines", documents.columns)
    kept = line_dedup.without_repeated_lines(documents, count_column=removed)
    return _recounted(kept.where(f"{removed} = 0 OR trim(text) <> ''"), documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Ids are unique; rows that share that smallest id all stay.
    """
    groups = simhash.near_duplicates(documents, words=3, distance=3)
    copies = groups.where("doc_id <> component_id").select("doc_id").checkpoint()
    return documents.join(bounded(copies), "doc_id", "left_anti").select(*documents.columns)


def redact_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    return _recounted(secret_scan.redact(documents, words=queries.known_words()), documents.columns)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences.

    The workers also hold what the stages before needed, so fewer words are kept.
    """
    return queries.pack_documents(documents, words_kept=600_000, portion_bytes=2_000_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder; returns the packed pieces."""
    work = f"{shared_dir(spark)}/corpus-{uuid4()}"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{work}/{name}")
        documents = spark.read.parquet(f"{work}/{name}")
    return documents
