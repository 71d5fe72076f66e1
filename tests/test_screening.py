"""COPD risks come from models that never saw the patient; all patients here are made up."""

import random

import pytest

from tripwise.plans import screening

SCHEMA = ("patient_id long, copd int, age int, sex string, smoking string, pack_years double, chest_xray string, "
          "medication string, fev1_fvc double, bmi double, visits_last_year int")


def _patients(n):
    rng = random.Random(3)
    for k in range(n):
        ill = int(k % 6 == 0)
        medicines = rng.sample(["Aspirin", "Salbutamol", "Statin"], 2)
        yield [k, ill, rng.choice([-1, 999, None, 50, 70]) or 40, rng.choice(["M", "f ", None]), rng.choice(["never", "Current "]), rng.gauss(10 + 15 * ill, 8),
               rng.choice(["normal", None]), ";".join(medicines), rng.gauss(0.8 - 0.15 * ill, 0.08) if k % 9 else None, 25.0, rng.randrange(5)]


def _risks(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/patients.parquet")
    return {r["patient_id"]: r for r in screening.copd_screening(spark, str(path), folds=2, out_dir=f"{path}/out").collect()}


def test_risks_do_not_depend_on_own_fold(spark, tmp_path):
    rows = list(_patients(240))
    found = _risks(spark, tmp_path / "a", rows)
    assert len(found) == 240 and {r["fold"] for r in found.values()} == {0, 1}
    assert all(0 <= r[c] <= 1 for r in found.values() for c in screening.RISKS)
    assert all(r["suspect"] == (r["copd"] == 0 and min(r[c] for c in screening.RISKS) >= 0.5) for r in found.values())
    for c in screening.RISKS:
        ill, well = ([r[c] for r in found.values() if r["copd"] == label] for label in (1, 0))
        assert sum(ill) / len(ill) > sum(well) / len(well) + 0.2
    metrics = spark.read.parquet(f"{tmp_path}/a/out/metrics").collect()
    assert {m["risk"] for m in metrics} == set(screening.RISKS) and all(m["roc_auc"] > 0.7 for m in metrics)

    # another diagnosis in one fold, and other spellings everywhere
    for row in rows:
        if found[row[0]]["fold"] == 0 and row[0] % 5 == 0:
            row[1] = 1 - row[1]
        row[4] = f" {row[4].upper()}"
        row[7] = " ; ".join(reversed(row[7].lower().split(";")))
    changed = _risks(spark, tmp_path / "b", rows)
    same = [all(changed[k][c] == r[c] for c in screening.RISKS) for k, r in found.items() if r["fold"] == 0]
    assert all(same)
    assert any(changed[k][screening.RISKS[0]] != r[screening.RISKS[0]] for k, r in found.items() if r["fold"] == 1)


@pytest.mark.parametrize("n", [0, 5])
def test_without_two_classes_there_is_no_risk(spark, tmp_path, n):
    found = _risks(spark, tmp_path, [[k, 0, *row[2:]] for k, row in enumerate(_patients(n))])
    assert len(found) == n and all(r["risk_trees"] is None and r["suspect"] is False for r in found.values())
