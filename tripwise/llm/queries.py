"""The operators with production parameters over a folder of tables.

Each function takes ``(spark, table_dir)`` and reads whole tables.  Vocabulary
files are looked up in the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import compression_quality, jaccard_join, line_dedup, line_rules, merkle, packing, piece_bpe, secret_scan, source_divergence, token_files, top_k, toxic_passages
from tripwise.session import ship_by_value
from tripwise.sources import table_path

ship_by_value(__name__)

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "documents"))


def labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "labels"))


def _fold(folds: int) -> Column:
    """A repeatable fold of each document, from 0 on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _ids_crc32(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


def token_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write every document's token ids, end id 2, to binary files and summarise what they hold."""
    files = token_files.write(documents(spark, table_dir), vocabulary(BYTE_BPE), end_id=2)
    return token_files.read(files, _ids_crc32).withColumnRenamed("value", "ids_crc32")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens."""
    packed = packing.pack_documents(documents(spark, table_dir), vocabulary(BYTE_BPE))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document's quality; a third of the labels (fold 1 of 3) stays unseen to measure accuracy."""
    docs = documents(spark, table_dir)
    model = compression_quality.fit(docs, labels(spark, table_dir), usable=_fold(3) != 1)
    return model.score(docs.select("doc_id", "text")).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find toxic passages in every document; a fifth of the labels (fold 0 of 5) stays unseen to measure accuracy."""
    docs = documents(spark, table_dir)
    model = toxic_passages.fit(docs, labels(spark, table_dir), usable=_fold(5) != 0)
    found = model.passages(docs.select("doc_id", "text"))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def piece_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Encode every document with an end id, decode it again, and give digests of both."""
    model = vocabulary(PIECE_BPE)
    encoded = piece_bpe.encode(documents(spark, table_dir).select("doc_id", "text"), model)
    decoded = piece_bpe.decode(encoded, model)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join("ids", " ")).alias("ids_sha256"), digest(F.col("text")).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 best matches, by whole-number inner product, of every twentieth vector among all others."""
    table = spark.read.parquet(table_path(table_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    found = top_k.search(vectors, vectors.where(F.col("id") % 20 == 0), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def text_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    judged = line_rules.clean_lines(documents(spark, table_dir).select("doc_id", "text"))
    return judged.drop("text", "cleaned")


def repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without passages that an earlier document, or an earlier part of it, has already."""
    return line_dedup.remove_repeated_passages(documents(spark, table_dir).select("doc_id", "text"))


def secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Places of credentials in every document: counts of the three basic kinds, a digest of their places, and all places."""
    found = secret_scan.find_secrets(documents(spark, table_dir).select("doc_id", "text"))
    basic = ["assign", "access", "hex"]
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(basic))
    return found.select("doc_id", *map(count, basic), F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def similar_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group all documents that share at least 85 % of their four-word shingles, directly or through others."""
    return jaccard_join.similar_groups(documents(spark, table_dir), width=4, percent=85)


def source_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distances between all sources of each language by their words, and the 50 words that mark each source most."""
    return source_divergence.audit(documents(spark, table_dir))


def dataset_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Root over all documents and a proof for each, tried out on a third of them with their text in lower case.

    Such a document fails the proof if the text had a capital letter; all others pass.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    leaf = lambda text: merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(chosen, leaf(F.translate("text", letters, letters.lower())))
    leaves = documents(spark, table_dir).select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proofs = merkle.manifest(leaves, "lang", "doc_id")
    proofs = proofs.withColumn("folded_root", merkle.folded(F.coalesce("changed", "leaf"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
