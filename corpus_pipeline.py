"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each takes ``(spark, docs, table_dir)``,
works on all that the stage before it kept, and its result is written before
the next one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import compression_quality, jaccard_join, line_dedup, packing, secret_scan
from tripwise.llm.common import staged
from tripwise.llm.queries import BYTE_BPE, documents, labels, vocabulary


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and, where there is one, a fresh count of characters."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that resemble the texts labelled as bad more than those labelled as good."""
    model = compression_quality.fit(docs, labels(spark, table_dir))
    return model.score(docs, keep_text=True).where("score >= 0.5").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents that consist of nothing else go."""
    cut = line_dedup.remove_repeated_passages(docs)
    return _like(docs, cut.where("n_removed = 0 or text != ''"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id, and every document without an id."""
    groups = jaccard_join.similar_groups(docs, width=5, percent=80)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace credentials by a mask."""
    return _like(docs, secret_scan.redact(secret_scan.find_secrets(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary(BYTE_BPE))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last stage's result for the documents in ``table_dir``."""
    docs = documents(spark, table_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
