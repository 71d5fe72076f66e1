"""Kernel features and the classifiers on them; the policies are made up, with the risky ones in a ring around the others."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tripwise.plans import models


def test_a_ring_needs_the_kernel(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for k in range(1500):
        risky = k % 4 == 0
        angle, far = rng.random() * 2 * math.pi, rng.gauss(3 if risky else 0, 0.5)
        rows.append((k, int(risky), 100 * far * math.cos(angle), 0.01 * far * math.sin(angle)))
    spark.createDataFrame(rows, "policy_id long, target int, drv_01 double, drv_02 double").write.parquet(f"{tmp_path}/policies.parquet")
    linear = models.linear_svm(spark, str(tmp_path), (1.0,)).first()
    radial = models.rbf_svm(spark, str(tmp_path), gamma=0.5).first()
    assert radial["test_error"] < 0.01 and linear["test_error"] > 0.1  # a line cuts off half of the ring at best
    top = models.svm_grid_top(spark, str(tmp_path), cs=(1.0, 10.0), gammas=(0.01, 0.5)).collect()
    assert [r["rank"] for r in top] == [1, 2, 3] and top[0]["params"].startswith("kernel=rbf, gamma=0.5") and top[0]["mean_score"] > 0.95
    table = {r["model"]: r for r in models.classifier_bakeoff(spark, str(tmp_path)).collect()}
    assert len(table) == 9 and table["knn_5"]["train_accuracy"] > 0.95 and table["knn_5"]["test_accuracy"] > 0.95
    assert all(0 <= v <= 1 for r in table.values() for v in r[1:])
