"""Preparation, balancing, scaling and the classifier report on small made-up policy tables."""

import random

import pytest
from pyspark.sql import functions as F

from tripwise.operators.tables import hash_split
from tripwise.plans import models, policies
from tripwise.sources import load


def _table(spark, folder, rows=1200, signal=True, one_class=False):
    rng = random.Random(6)
    out = []
    for k in range(rows):
        risky = rng.random() < 0.2
        speed = rng.gauss(3 if risky and signal else 0, 1)
        out.append((k, 0 if one_class else int(risky), speed if k % 9 else -1.0, rng.choice([-1, 0, 1, 2]), rng.choice([0, 1, 1, -1]), -1.0))
    df = spark.createDataFrame(out + [(rows, *out[5][1:])], "policy_id long, target int, drv_01 double, veh_01_cat int, drv_06_bin int, empty double")
    df.write.mode("overwrite").parquet(f"{folder}/policies.parquet")
    return str(folder)


def test_report_fits_the_written_predictions(spark, tmp_path):
    base = _table(spark, tmp_path)
    rows = models.safe_driver_report(spark, base, out_dir=f"{tmp_path}/predicted").collect()
    test = hash_split(load(spark, base, "policies"), "policy_id", policies.DEFAULT_TEST_SHARE, policies.DEFAULT_SEED).where("part = 'test'")
    real = {r["policy_id"]: r["target"] for r in test.collect()}
    predicted = spark.read.parquet(f"{tmp_path}/predicted").collect()
    assert len(rows) == 8 and len(predicted) == 4 * len(real)
    for r in rows:
        own = [(p["target"], p["predicted"]) for p in predicted if p["classifier"] == r["classifier"]]
        hit, said, support = own.count((r["class"],) * 2), sum(p == r["class"] for _, p in own), sum(t == r["class"] for t, _ in own)
        assert (r["precision"], r["recall"], r["support"]) == (hit / said if said else 0, hit / support, support)
        assert r["f1"] == pytest.approx(2 * hit / (said + support)) and support == list(real.values()).count(r["class"])
    for name in {r["classifier"] for r in rows}:
        assert sum(r["recall"] for r in rows if r["classifier"] == name) > 1.5
    assert sorted(rows) == sorted(models.safe_driver_report(spark, base).collect())


def test_no_report_of_one_class(spark, tmp_path):
    assert models.safe_driver_report(spark, _table(spark, tmp_path, one_class=True)).count() == 0


def test_test_rows_teach_nothing(spark, tmp_path):
    """Other values in the test part change no prepared training row."""
    base = _table(spark, tmp_path / "a")
    df = hash_split(load(spark, base, "policies"), "policy_id", policies.DEFAULT_TEST_SHARE, policies.DEFAULT_SEED)
    changed = df.withColumns({c: F.when(F.col("part") == "test", F.lit(v)).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, v in (("drv_01", 1e6), ("veh_01_cat", 77))}).drop("part")
    changed.write.parquet(f"{tmp_path}/b/policies.parquet")
    rows = [{r["policy_id"]: r["features"].toArray().tolist() for r in models.policy_training(spark, b)[0].where("part = 'train'").collect()} for b in (base, f"{tmp_path}/b")]
    assert rows[0].keys() == rows[1].keys() and rows[0]
    assert all(own == pytest.approx(rows[1][k], rel=1e-9) for k, own in rows[0].items())


def test_training_rows_are_found_once(spark, tmp_path):
    """What reads the training rows again doesn't read the policies and look for equal ones again."""
    data, _ = models.policy_training(spark, _table(spark, tmp_path), balanced=True)
    assert data.inputFiles() == [] and data.count() > 0


def test_undersample_and_scaling(spark, tmp_path):
    base = _table(spark, tmp_path)
    known = {r["policy_id"]: r for r in load(spark, base, "policies").collect()}
    kept = [(r["policy_id"], r["target"]) for r in policies.undersample(spark, base).collect()]
    ones = {k for k, r in known.items() if r["target"] == 1}
    assert {k for k, t in kept if t == 1} == ones and len(kept) == len(dict(kept)) == 2 * len(ones)
    train = {r["policy_id"] for r in policies.policy_split(spark, base).collect() if r["part"] == "train"}
    values = [r["drv_01"] for k, r in known.items() if k in train and r["drv_01"] != -1]
    low, high = min(values), max(values)
    for r in policies.minmax_scale(spark, base).where("feature = 'drv_01'").collect():
        own = known[r["policy_id"]]["drv_01"]
        assert r["scaled"] == (None if own == -1 else pytest.approx((own - low) / (high - low)))


def test_prepared_table_is_written(spark, tmp_path):
    base = _table(spark, tmp_path)
    found = policies.policy_prepare(spark, base, f"{tmp_path}/out")
    known = load(spark, base, "policies").toPandas()
    fill = {r["feature"]: r["value"] for r in spark.read.parquet(f"{tmp_path}/out/imputation").collect()}
    assert fill["drv_01"] == pytest.approx(known[known.drv_01 != -1].drv_01.mean()) and fill["drv_06_bin"] == 1 and fill["empty"] is None
    rows = {r["policy_id"]: r for r in found.collect()}
    filled = known.assign(**{c: known[c].where(known[c] != -1, fill[c]) for c in ("drv_01", "veh_01_cat", "drv_06_bin")})
    assert len(rows) == len(filled.drop(columns="policy_id").drop_duplicates()) < len(known)
    for k, own in known.set_index("policy_id").iterrows():
        if k in rows:
            code = fill["veh_01_cat"] if own.veh_01_cat == -1 else own.veh_01_cat
            assert [rows[k][f"veh_01_cat_{v}"] for v in (0, 1, 2)] == [int(code == v) for v in (0, 1, 2)]


def test_components_keep_distances(spark, tmp_path):
    base = _table(spark, tmp_path, 200)
    found = {r["policy_id"]: r for r in models.pca_features(spark, base, 5).collect()}
    data = {r["policy_id"]: r["features"].toArray() for r in models.policy_training(spark, base)[0].collect()}
    assert found.keys() == data.keys() and sum(found[1]["explained_variance"]) == pytest.approx(1, abs=1e-6)
    a, b = (sum((x - y) ** 2 for x, y in zip(*v)) for v in ((data[1], data[2]), (found[1]["components"], found[2]["components"])))
    assert a == pytest.approx(b)


def test_nothing_without_telemetry(spark, sf0001, tmp_path):
    load(spark, sf0001, "telemetry").limit(0).write.parquet(f"{tmp_path}/telemetry.parquet")
    for job in (models.driver_clustering, models.scaled_driver_clustering, models.danger_locations):
        assert job(spark, str(tmp_path)).count() == 0
        assert job(spark, str(tmp_path)).columns == job(spark, sf0001).columns
