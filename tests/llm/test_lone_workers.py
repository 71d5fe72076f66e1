"""All operators run where only the driver has this package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from tripwise.session import build_session
from tripwise.llm import queries

spark = build_session("local[4]", shuffle_partitions=2)

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("tripwise") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first()["id"] == 0
docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words, token=abcdefgh"), F.col("id") % 7, F.when(F.col("id") % 3 == 0, "vile stuff").otherwise("fine stuff")).alias("text"),
                              F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(9).cast("long").alias("n_chars"))
docs.write.parquet("documents.parquet")
docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 3 == 0).cast("long").alias("toxic")).write.parquet("labels.parquet")
spark.range(40).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.col("id").cast("double")).alias("embedding")).write.parquet("embeddings.parquet")
for name in ("token_archive", "packed_sequences", "quality_scores", "toxicity_scores", "piece_round_trip", "nearest_vectors", "text_rules", "repeated_lines", "secrets", "similar_texts", "source_audit", "dataset_manifest"):
    assert getattr(queries, name)(spark, ".").count() or name == "source_audit", name
print("all ran")
"""


def test_workers_without_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOB, ROOT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
