"""The corpus operators applied to whole tables, with compact results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.llm.jaccard import near_duplicates
from adloom.llm.language import fit_language_model, identify_language
from adloom.llm.mixture import mix_sources
from adloom.llm.packing import pack_documents
from adloom.llm.pieces import decode_pieces, encode_pieces
from adloom.llm.quality import passes, rule_ledger
from adloom.llm.repeats import without_repeats
from adloom.llm.rows import ids_are_keys, numbered
from adloom.llm.secrets import scan_secrets
from adloom.llm.topk import top_products
from adloom.llm.toxicity import fit_toxicity_model, score_toxicity
from adloom.llm.warc import read_archives, write_archives
from adloom.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _fold(folds: int) -> Column:
    """A fold of each document by its id, for learning from some and testing on others."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat passages of earlier documents, and a digest of the rest."""
    rows = numbered(_table(spark, root, "documents").select("doc_id", "text")).withColumnsRenamed({"doc_id": "given_id", "row_id": "doc_id"})
    cleaned = without_repeats(rows, size=13, keep=("given_id",))
    return cleaned.select(F.col("given_id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the smallest doc_id of the near duplicates it is connected with; null if none of them has one."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    if ids_are_keys(docs):
        return near_duplicates(docs, words=5, percent=75)
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), words=5, percent=75)
    own = rows.select("row_id", "doc_id")
    first = rows.select(F.col("row_id").alias("first_id"), F.col("doc_id").alias("component_id"))
    found = groups.select(F.col("doc_id").alias("row_id"), "n_shingles", F.col("component_id").alias("first_id"))
    return found.join(own, "row_id").join(first, "first_id").select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its quality measurements, the rules that it fails as bits, and whether it is kept."""
    ledger = rule_ledger(_table(spark, root, "documents"))
    return ledger.withColumns({"base_failed": ~passes("base"), "kept": passes("v1")})


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the secrets in its text: counts, all spans, and a digest of those with a known form."""
    found = scan_secrets(_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.sha2(F.encode(joined(F.filter("secrets", lambda s: s["kind"] != "novel")), "UTF-8"), 256)
    return found.select("doc_id", *map(of_kind, ("assign", "access", "hex", "novel")), known.alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence of 1024 tokens, and a checksum of its ids."""
    pieces = pack_documents(_table(spark, root, "documents"), length=1024)
    size = (F.length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", size.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the work folder, read them back, and describe each record."""
    folder = scratch_path(spark, "warc")
    write_archives(_table(spark, root, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages_identified(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its predicted language; a third of the documents is held out from learning."""
    docs = _table(spark, root, "documents")
    model = fit_language_model(docs.where(_fold(3) != 1))
    return identify_language(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_scored(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its chance of being toxic; a fifth of the documents is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "toxic").where(_fold(5) != 0)
    scored = score_toxicity(docs, fit_toxicity_model(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("sentences").alias("toxic_sentences"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all other vectors."""
    vectors = _table(spark, root, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256.0)


def pieces_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of pieces, a hash of their ids, and a digest of the text decoded from them."""
    decoded = decode_pieces(encode_pieces(_table(spark, root, "documents")))
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))


def sources_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words a mix takes whose sources, in the order of their names, weigh 1, 2, 3 and so on again."""
    docs = _table(spark, root, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    mixed = mix_sources(docs, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), weights, most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
