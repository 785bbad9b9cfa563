"""Preparing a table of documents for language-model training, stage by stage.

Every stage is a function of (spark, docs, folder) that returns a DataFrame.  Its result is
written as Parquet and read again as the next stage's ``docs``, so a lost executor never costs
more than one stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.jaccard import near_duplicates
from adloom.llm.language import fit_language_model, with_known_language
from adloom.llm.packing import pack_documents
from adloom.llm.repeats import without_repeats
from adloom.llm.rows import numbered
from adloom.llm.secrets import without_secrets
from adloom.session import materialize


def _like(docs: DataFrame, given: DataFrame) -> DataFrame:
    """The columns of ``given`` with the texts of ``docs``, their lengths counted anew."""
    return docs.withColumn("n_chars", F.length("text")).select(*(F.col(c).cast(kind) for c, kind in given.dtypes))


def _numbered(docs: DataFrame) -> DataFrame:
    """``row_id, text, others``: each row under a number of its own, its other columns out of the way of new names."""
    others = F.struct(*(c for c in docs.columns if c != "text"))
    rows = numbered(docs.select("doc_id", "text", others.alias("others")))
    return rows.select("row_id", "text", "others")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; those without letters go."""
    return with_known_language(docs, fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates; texts without words are in no group and stay."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), words=5, percent=75)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select("text", "others.*").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has too; documents of which nothing is left go, others stay as they are."""
    cleaned = without_repeats(_numbered(docs).withColumnRenamed("row_id", "doc_id"), size=13, keep=("others",), rejoin=False)
    return _like(cleaned.where("n_removed = 0 or n_removed < n_words").select("text", "others.*"), docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret in the texts."""
    return _like(without_secrets(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, length=1024)


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop repeated passages", drop_repeated_passages),
    ("remove secrets", remove_secrets),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
