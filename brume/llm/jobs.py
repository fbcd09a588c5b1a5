"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume import workspace
from brume.llm import alignment, bpe, filter_audit, fingerprints, jaccard, lines, packing, quality, repeats, search, tables, tokens, toxicity, wavelet


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix token files and return each document's
    place, length and checksum as read back from them."""
    folder = workspace.new_folder(spark, "token-files")
    docs = tables.read(spark, tables_dir, "documents")
    wavelet.write_token_files(docs, folder, tokens.vocabulary("word_bpe_49k.json"), end_id=1)
    return wavelet.read_token_files(spark.read.schema(wavelet.SHARDS).parquet(folder))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with a byte-level vocabulary; digests of both."""
    return bpe.round_trip_digests(tables.read(spark, tables_dir, "documents"), tokens.vocabulary("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(tables.read(spark, tables_dir, "documents"), tokens.vocabulary("byte_bpe_50k.json"))


def fingerprint_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, with their likeness and that to the next document."""
    return fingerprints.compare_with_next(tables.read(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 90 percent of their three-word shingles."""
    return jaccard.link_groups(tables.read(spark, tables_dir, "documents"), words=3, percent=90)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte in a string of 400 bytes that occurs elsewhere; a report per document."""
    return repeats.removal_report(tables.read(spark, tables_dir, "documents"), length=400)


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    return lines.remove_common_blocks(tables.read(spark, tables_dir, "documents"))


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the largest inner product, on vectors
    of whole 64ths. Vectors that are null or hold a null or non-finite number are left out."""
    rows = tables.read(spark, tables_dir, "embeddings")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.where(~odd).select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return search.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = tables.read(spark, tables_dir, "documents")
    weights = toxicity.train(docs, tables.read(spark, tables_dir, "labels").where(~held_out))
    scores = toxicity.score(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = tables.read(spark, tables_dir, "documents")
    weights = quality.train(docs, tables.read(spark, tables_dir, "labels").where(~held_out))
    scores = quality.score(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary and a piece model in every document."""
    docs = tables.read(spark, tables_dir, "documents")
    found = alignment.best_partners(docs, tokens.vocabulary("byte_bpe_50k.json"), tokens.vocabulary("piece_bpe_32k.model"))
    return found.withColumnRenamed("groups", "groups_sha256")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_texts(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
