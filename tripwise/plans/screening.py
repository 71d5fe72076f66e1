"""COPD risk of every patient by models that never saw that patient.

Patients are dealt into folds by their id.  The risks of a fold come from two
models, and the values that stand for missing ones, learned from the other
folds alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.plans.evaluation import metrics_of
from tripwise.plans.policies import DEFAULT_SEED
from tripwise.session import scratch_path
from tripwise.sources import load

NUMBERS = ["age", "pack_years", "fev1_fvc", "bmi", "visits_last_year"]
#: Texts that count as features of their own.
GROUPS = {"sex": ["m", "f"], "smoking": ["current", "former", "never"], "chest_xray": ["normal", "abnormal"]}
#: Columns that medicines are hashed to.
MEDICINES = 64
#: Patients in each partition of the table that the models read over and over.
PARTITION_ROWS = 250_000
RISKS = ["risk_regression", "risk_trees"]


def patient_facts(patients: DataFrame, folds: int, seed: int) -> DataFrame:
    """patient_id, copd, fold, half (of the tuning), the numbers (null: missing) and all else as the vector ``known``."""
    text = lambda c: F.lower(F.trim(c))
    numbers = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in NUMBERS}
    numbers["age"] = F.when(F.col("age").between(1, 120), numbers["age"])
    groups = {f"{c}_{v}": F.coalesce((text(c) == v).cast("double"), F.lit(0.0)) for c, values in GROUPS.items() for v in values}
    medicines = F.filter(F.transform(F.split(F.coalesce("medication", F.lit("")), ";"), text), lambda m: m != "")
    dealt = lambda seed, parts: F.pmod(F.xxhash64("patient_id", F.lit(seed)), F.lit(parts)).cast("int")
    facts = patients.select("patient_id", "copd", dealt(seed, folds).alias("fold"), dealt(seed + 1, 2).alias("half"),
                            *[v.alias(c) for c, v in (numbers | groups).items()], F.array_sort(F.array_distinct(medicines)).alias("medicines"))
    hashed = HashingTF(numFeatures=MEDICINES, binary=True, inputCol="medicines", outputCol="hashed").transform(facts)
    return VectorAssembler(inputCols=[*groups, "hashed"], outputCol="known").transform(hashed).drop(*groups, "medicines", "hashed")


def fold_risks(facts: DataFrame, fold: int, totals: list, seed: int) -> DataFrame:
    """Risks of the patients in ``fold``; ``totals`` has the sums of every (fold, half, copd)."""
    others = [t for t in totals if t["fold"] != fold]
    size = {label: sum(t["n"] for t in others if t["copd"] == label) for label in (0, 1)}
    held = facts.where(F.col("fold") == fold)
    if not all(size.values()):
        return held.select("patient_id", "copd", "fold", *[F.lit(None).cast("double").alias(r) for r in RISKS])
    means = {c: sum(t[c] or 0.0 for t in others) / max(1, sum(t[f"n_{c}"] for t in others)) for c in NUMBERS}
    assembler = VectorAssembler(inputCols=[*NUMBERS, "known"], outputCol="features")
    ready = lambda rows: assembler.transform(rows.fillna(means))
    # both classes weigh the same
    weight = F.when(F.col("copd") == 1, 0.5 / size[1]).otherwise(0.5 / size[0]) * sum(size.values())
    train = ready(facts.where(F.col("fold") != fold)).withColumn("weight", weight).persist()

    regression = LogisticRegression(labelCol="copd", weightCol="weight", regParam=0.01, probabilityCol="regression", rawPredictionCol="raw", predictionCol="class")
    if len({(t["half"], t["copd"]) for t in others}) == 4:
        grid = ParamGridBuilder().addGrid(regression.regParam, [0.001, 0.01, 0.1]).build()
        area = BinaryClassificationEvaluator(labelCol="copd", rawPredictionCol="raw")
        regression = CrossValidator(estimator=regression, estimatorParamMaps=grid, evaluator=area, numFolds=2, foldCol="half", parallelism=3)
    trees = GBTClassifier(labelCol="copd", weightCol="weight", maxIter=20, maxDepth=3, seed=seed)
    regression, trees = regression.fit(train), trees.fit(train)
    train.unpersist()
    judged = trees.transform(regression.transform(ready(held)).drop("raw", "class"))
    chance = [vector_to_array(c)[1].alias(r) for c, r in zip(("regression", "probability"), RISKS)]
    return judged.select("patient_id", "copd", "fold", *chance)


def copd_screening(spark: SparkSession, base_dir: str, folds: int = 5, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Every patient's COPD risk by a tuned logistic regression and by boosted trees that never saw that patient.

    ``suspect`` patients have no diagnosis, but both risks are at least 0.5.
    Risks are null where the other folds lack a class.  Below ``out_dir``,
    ``risks`` holds the result and ``metrics`` F1, ROC area and
    precision-recall area of both risks over all patients.
    """
    out_dir = out_dir or scratch_path(spark, "copd-screening")
    facts = patient_facts(load(spark, base_dir, "patients"), folds, seed)
    # rows lie in the same order whatever their labels, so sums are rounded alike
    facts = facts.repartition(1 + facts.count() // PARTITION_ROWS, "patient_id").sortWithinPartitions("patient_id").persist()
    sums = [F.sum(c).alias(c) for c in NUMBERS] + [F.count(c).alias(f"n_{c}") for c in NUMBERS]
    totals = facts.groupBy("fold", "half", "copd").agg(F.count("*").alias("n"), *sums).orderBy("fold", "half", "copd").collect()

    risks = reduce(DataFrame.unionByName, [fold_risks(facts, k, totals, seed) for k in range(folds)])
    suspect = (F.col("copd") == 0) & (F.least(*RISKS) >= 0.5)
    risks = risks.withColumn("suspect", F.coalesce(suspect, F.lit(False)))
    risks.write.mode("overwrite").parquet(f"{out_dir}/risks")
    facts.unpersist()
    risks = spark.read.schema(risks.schema).parquet(f"{out_dir}/risks")
    metrics = [metrics_of(risks.where(F.col(r).isNotNull()).select(F.col("copd").alias("truth"), F.col(r).alias("s"))).withColumn("risk", F.lit(r)) for r in RISKS]
    reduce(DataFrame.unionByName, metrics).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return risks
