"""Model jobs on Spark ML: driver clustering, safe-driver classifiers with
evaluation tables, PCA, sampling for imbalance, and the COPD models.

Training tables are assembled once (``VectorAssembler``) and persisted for
the duration of a job; every fit is a distributed Spark ML estimator and
every score is computed by an aggregate over the test rows.  Only model
parameters and scalar metrics reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, NaiveBayes, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.geo import has_fix
from tripwise.operators.kernel import kernel_features, landmark_rows
from tripwise.operators.tables import exact_percentile, hash_split, right_sized, smallest_by_hash
from tripwise.operators.trips import ROW_KEY, kept_rows
from tripwise.plans.policies import DEFAULT_SEED, DEFAULT_TEST_SHARE, ID, LABEL, Preparation, policies, undersampled
from tripwise.plans.scores import driver_score
from tripwise.session import checkpoint_dir, scratch_path
from tripwise.sources import load

CLUSTER_NAMES = ["Best", "Good", "Fair", "Bad"]


# ------------------------------------------------------------------ driver clusters

def _named_clusters(model_centers: list, feature_names: list[str], spark: SparkSession) -> DataFrame:
    """Centres ranked by overall score (desc), then distance (desc), named Best..Bad."""
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(model_centers)]
    centres = spark.createDataFrame(rows, ["cluster", *[f"centre_{n}" for n in feature_names]])
    order = Window.orderBy(F.desc("centre_overall"), F.desc("centre_distance"))
    names = F.array(*[F.lit(n) for n in CLUSTER_NAMES])
    return centres.withColumn("name", F.element_at(names, F.least(F.row_number().over(order), F.lit(4))))


def driver_clustering(spark: SparkSession, base_dir: str, k: int = 4, seed: int = DEFAULT_SEED,
                      scaled: bool = False) -> DataFrame:
    """Per driver: mean distance and overall score, k-means cluster and its name; no rows without drivers."""
    drivers = driver_score(spark, base_dir).select("camera_id", "distance", "overall").persist()
    if drivers.isEmpty():
        return spark.createDataFrame([], "camera_id string, distance double, overall double, cluster int, name string, centre_distance double, centre_overall double")
    assembler = VectorAssembler(inputCols=["distance", "overall"], outputCol="raw")
    stages = [assembler]
    if scaled:
        stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True))
    km = KMeans(k=k, seed=seed, featuresCol="features" if scaled else "raw", predictionCol="cluster")
    model = Pipeline(stages=stages + [km]).fit(drivers)
    centres = model.stages[-1].clusterCenters()
    if scaled:
        scaler = model.stages[1]
        centres = [c * scaler.std.toArray() + scaler.mean.toArray() for c in centres]
    named = _named_clusters(centres, ["distance", "overall"], spark)
    out = model.transform(drivers).select("camera_id", "distance", "overall", "cluster")
    result = out.join(F.broadcast(named), on="cluster").select(
        "camera_id", "distance", "overall", "cluster", "name", "centre_distance", "centre_overall")
    return result


def scaled_driver_clustering(spark: SparkSession, base_dir: str, k: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Drivers standardised (mean 0, unit variance) before k-means; centres reported unscaled."""
    return driver_clustering(spark, base_dir, k, seed, scaled=True)


# ------------------------------------------------------------------ policy features

def policy_training(spark: SparkSession, base_dir: str, test_share: float = DEFAULT_TEST_SHARE,
                    seed: int = DEFAULT_SEED, balanced: bool = False) -> tuple[DataFrame, list[str]]:
    """Prepared policies with ``features`` (vector), ``label`` and ``part`` (train/test).

    The preparation is learned from the training part alone.  Policies of a
    part that are equal in all but their id count once.  If ``balanced``, the
    training part has as many policies of either class.
    """
    split = hash_split(policies(spark, base_dir), ID, test_share, seed)
    checkpoint_dir(spark)
    # read about ten times by what follows
    split = split.groupBy(*[c for c in split.columns if c != ID]).agg(F.min(ID).alias(ID)).checkpoint()
    if balanced:
        split = undersampled(split.where("part = 'train'"), seed).unionByName(split.where("part = 'test'"))
    preparation = Preparation(split.where("part = 'train'").drop("part"))
    data = _assembled(split, preparation)
    return right_sized(data, data.count(), 8 * (len(preparation.columns()) + 4)), preparation.columns()


def _assembled(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Policies prepared as the columns ``features`` and ``label``, with their id and ``part``."""
    columns = preparation.columns()
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(preparation.apply(df))
    return vectors.select(ID, F.col(LABEL).cast("double").alias("label"), "features", "part")


REPORT = "classifier string, class int, precision double, recall double, f1 double, support bigint"


def safe_driver_report(spark: SparkSession, base_dir: str, test_share: float = DEFAULT_TEST_SHARE,
                       seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Precision and recall per class of four classifiers on test policies.

    They learn from a training part with as many policies of either class, as
    does all that prepares the features.  The predicted class of every test
    policy is written to ``out_dir`` for each classifier.  Without both classes
    to learn from there are no rows.
    """
    split = hash_split(policies(spark, base_dir), ID, test_share, seed)
    balanced = undersampled(split.where("part = 'train'"), seed).persist()
    if balanced.select(LABEL).distinct().count() < 2:
        return spark.createDataFrame([], REPORT)
    preparation = Preparation(balanced.drop("part"))
    # the same rows in the same order for each run, since samples of trees follow them
    train = _assembled(balanced, preparation)
    parts = max(1, train.count() * 8 * len(preparation.columns()) >> 26)
    train = train.repartition(parts, ID).sortWithinPartitions(ID).persist()
    classifiers = {
        "linear_svm": LinearSVC(regParam=0.01, maxIter=50), "random_forest": RandomForestClassifier(numTrees=50, maxDepth=8, seed=seed),
        "logistic_regression": LogisticRegression(regParam=0.01), "boosted_trees": GBTClassifier(maxIter=20, maxDepth=3, seed=seed),
    }
    out_dir = out_dir or scratch_path(spark, "safe-driver-predictions")
    test = _assembled(split.where("part = 'test'"), preparation)
    for name, classifier in classifiers.items():
        predicted = classifier.fit(train).transform(test)
        predicted.select(ID, F.col("label").cast("int").alias(LABEL), F.col("prediction").cast("int").alias("predicted")).write.parquet(f"{out_dir}/classifier={name}")
    train.unpersist()
    balanced.unpersist()
    found = spark.read.schema(f"{ID} bigint, {LABEL} int, predicted int, classifier string").parquet(out_dir)
    return class_table(found, list(classifiers))


def class_table(predictions: DataFrame, classifiers: list[str]) -> DataFrame:
    """Precision, recall, F1 and support of classes 0 and 1 for each of ``classifiers``; 0 where a share has no base."""
    of = lambda c: [F.count_if((F.col(LABEL) == c) & (F.col("predicted") == c)).alias(f"hit{c}"), F.count_if(F.col("predicted") == c).alias(f"said{c}"), F.count_if(F.col(LABEL) == c).alias(f"real{c}")]
    counts = predictions.groupBy("classifier").agg(*of(0), *of(1))
    every = predictions.sparkSession.createDataFrame([(c,) for c in classifiers], "classifier string")
    rows = every.join(counts, "classifier", "left").fillna(0).select("classifier", F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), *[F.col(f"{n}{c}").alias(n) for n in ("hit", "said", "real")]) for c in (0, 1)])).alias("c")).select("classifier", "c.*")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return rows.select("classifier", "class", share(F.col("hit"), F.col("said")).alias("precision"), share(F.col("hit"), F.col("real")).alias("recall"),
                       share(2 * F.col("hit"), F.col("said") + F.col("real")).alias("f1"), F.col("real").alias("support"))


def accuracy(predictions: DataFrame, col: str = "prediction") -> float:
    row = predictions.agg(F.avg((F.col(col) == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def bagged_trees(spark: SparkSession, base_dir: str, n_trees: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Bagged decision trees (all features per split), trained on as many policies of either class: test error by ensemble size."""
    data, _ = policy_training(spark, base_dir, balanced=True)
    data = data.persist()
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    forest = RandomForestClassifier(numTrees=n_trees, featureSubsetStrategy="all", subsamplingRate=1.0,
                                    bootstrap=True, seed=seed, maxDepth=8).fit(train)
    scored = test.select(ID, "label", "features")
    for i, tree in enumerate(forest.trees):
        scored = tree.setPredictionCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setProbabilityCol(
            f"_q{i}").transform(scored).drop(f"_r{i}", f"_q{i}")
    votes = [F.col(f"_p{i}") for i in range(len(forest.trees))]
    rows = []
    aggs = []
    running = F.lit(0.0)
    for n, v in enumerate(votes, start=1):
        running = running + v
        pred = (running * 2 > n).cast("double")
        aggs.append(F.avg((pred != F.col("label")).cast("double")).alias(f"e{n}"))
    errors = scored.agg(*aggs).first()
    rows = [(n, float(errors[f"e{n}"])) for n in range(1, len(votes) + 1)]
    data.unpersist()
    return spark.createDataFrame(rows, "n_trees int, error_rate double")


def linear_svm(spark: SparkSession, base_dir: str, cs: tuple = (0.01, 0.1, 1.0, 10.0)) -> DataFrame:
    """Linear SVM for each regularisation constant C, trained on as many policies of either class: train and test error."""
    data, _ = policy_training(spark, base_dir, balanced=True)
    data = data.persist()
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    n = train.count()
    rows = []
    for c in cs:
        model = LinearSVC(regParam=1.0 / (c * n), maxIter=50, standardization=True).fit(train)
        rows.append((float(c), 1 - accuracy(model.transform(train)), 1 - accuracy(model.transform(test))))
    data.unpersist()
    return spark.createDataFrame(rows, "c double, train_error double, test_error double")


def standardised(data: DataFrame) -> DataFrame:
    """``features`` with mean 0 and variance 1 in the training part."""
    scaler = StandardScaler(inputCol="features", outputCol="_scaled", withMean=True, withStd=True).fit(data.where("part = 'train'"))
    return scaler.transform(data).drop("features").withColumnRenamed("_scaled", "features")


def _rbf_errors(data: DataFrame, c: float, gamma: float, landmarks: int, seed: int) -> tuple[float, float]:
    """Train and test error of an RBF-kernel SVM on standardised ``data``."""
    marks = landmark_rows(data.where("part = 'train'"), ID, landmarks, seed)
    mapped = kernel_features(data, marks, gamma).persist()
    train, test = mapped.where("part = 'train'"), mapped.where("part = 'test'")
    model = LinearSVC(regParam=1.0 / (c * train.count()), maxIter=50, standardization=False).fit(train)
    errors = 1 - accuracy(model.transform(train)), 1 - accuracy(model.transform(test))
    mapped.unpersist()
    return errors


def rbf_svm(spark: SparkSession, base_dir: str, c: float = 1.0, gamma: float = 0.01, landmarks: int = 200,
            seed: int = DEFAULT_SEED) -> DataFrame:
    """RBF-kernel SVM on standardised features, trained on as many policies of either class: train and test error.

    The kernel is taken between each policy and ``landmarks`` training policies.
    """
    data = standardised(policy_training(spark, base_dir, balanced=True)[0].persist())
    rows = [(float(c), float(gamma), landmarks, *_rbf_errors(data, c, gamma, landmarks, seed))]
    return spark.createDataFrame(rows, "c double, gamma double, landmarks int, train_error double, test_error double")


def cross_validated_score(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten-fold cross-validated accuracy of a decision tree on training policies, as many of either class."""
    data, _ = policy_training(spark, base_dir, balanced=True)
    train = data.where("part = 'train'").persist()
    tree = DecisionTreeClassifier(maxDepth=5, seed=seed)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, [5]).build()
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, numFolds=folds, seed=seed,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"))
    model = cv.fit(train)
    std = model.stdMetrics[0] if model.stdMetrics else None
    train.unpersist()
    return spark.createDataFrame([("decision_tree", folds, float(model.avgMetrics[0]),
                                   None if std is None else float(std))],
                                 "model string, folds int, mean_accuracy double, std_accuracy double")


def svm_grid_top(spark: SparkSession, base_dir: str, n_top: int = 3, folds: int = 3, cs: tuple = (0.1, 1.0, 10.0),
                 gammas: tuple = (0.001, 0.01, 0.1), landmarks: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Linear and RBF-kernel SVMs for each C and gamma; the top n by mean cross-validated accuracy.

    They are compared on training policies, as many of either class.
    """
    data, columns = policy_training(spark, base_dir, balanced=True)
    fold = F.pmod(F.xxhash64(ID, F.lit(seed)), F.lit(folds)).cast("int")
    train = standardised(data.persist()).where("part = 'train'").withColumn("fold", fold)
    n = train.count()
    # thousands of small jobs read these rows, so they lie in few partitions
    train = right_sized(train, n, 8 * (len(columns) + 4)).persist()
    marks = landmark_rows(train, ID, landmarks, seed)
    svm = LinearSVC(maxIter=30, standardization=False)
    grid = ParamGridBuilder().addGrid(svm.regParam, [1.0 / (c * n) for c in cs]).build()
    cv = CrossValidator(estimator=svm, estimatorParamMaps=grid, numFolds=folds, foldCol="fold", parallelism=len(cs),
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"))
    rows = []
    for gamma in (None, *gammas):
        mapped = train if gamma is None else kernel_features(train, marks, gamma).persist()
        model = cv.fit(mapped)
        kernel = "kernel=linear" if gamma is None else f"kernel=rbf, gamma={gamma}"
        rows += [(f"{kernel}, C={c}", float(mean), float(std)) for c, mean, std in zip(cs, model.avgMetrics, model.stdMetrics)]
        mapped.unpersist()
    table = spark.createDataFrame(rows, "params string, mean_score double, std_score double")
    ranked = table.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_score"), "params")))
    return ranked.where(F.col("rank") <= n_top).select("rank", "params", "mean_score", "std_score")


def classifier_bakeoff(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Nine classifier families trained on the same policies, as many of either class: train and test accuracy of each."""
    data = standardised(policy_training(spark, base_dir, balanced=True)[0].persist()).persist()
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    n = train.count()
    models = {
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=seed),
        "logistic_regression": LogisticRegression(maxIter=50),
        "linear_svm": LinearSVC(regParam=1.0 / n, maxIter=50),
        "random_forest": RandomForestClassifier(numTrees=20, seed=seed),
        "gradient_boosted_trees": GBTClassifier(maxIter=20, seed=seed),
    }
    rows = []
    for name, est in models.items():
        model = est.fit(train)
        rows.append((name, accuracy(model.transform(train)), accuracy(model.transform(test))))
    nb = NaiveBayes(modelType="gaussian").fit(train)
    rows.append(("naive_bayes", accuracy(nb.transform(train)), accuracy(nb.transform(test))))
    knn = knn_predictions(train, test, 5)
    rows.append(("knn_5", accuracy(knn_predictions(train, train, 5)), accuracy(knn)))
    rows.append(("rbf_svm", *[1 - e for e in _rbf_errors(data, 1.0, 0.01, 200, seed)]))
    rows.append(("adaboost", *_boosted(data, 20)[1:]))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double")


# ------------------------------------------------------------------ k nearest neighbours

def knn_predictions(train: DataFrame, test: DataFrame, k: int = 5) -> DataFrame:
    """Exact k-nearest-neighbour votes (Euclidean; distance ties to the
    smaller label; vote ties to the smaller label), by the blocked search of
    :func:`tripwise.operators.neighbours.nearest`."""
    from tripwise.operators.neighbours import nearest

    refs = train.select(F.col(ID).alias("id"), vector_to_array("features").alias("x"), F.col("label").alias("y"))
    queries = test.select(F.col(ID).alias("id"), vector_to_array("features").alias("x"))
    found = nearest(queries, refs, k)
    votes = found.groupBy("qid", "y").agg(F.count(F.lit(1)).alias("v"))
    best = votes.groupBy("qid").agg(F.min(F.struct(-F.col("v"), F.col("y"))).alias("b"))
    return test.select(ID, "label").join(best.select(F.col("qid").alias(ID), F.col("b.y").alias("prediction")), on=ID)


def knn_classify(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five-nearest-neighbour class of each test policy on min-max scaled features."""
    data, _ = policy_training(spark, base_dir)
    arr = data.withColumn("_a", vector_to_array("features"))
    size = len(arr.select("_a").first()["_a"])
    train_part = arr.where("part = 'train'")
    lo = train_part.agg(*[F.min(F.col("_a")[i]).alias(f"l{i}") for i in range(size)]).first()
    hi = train_part.agg(*[F.max(F.col("_a")[i]).alias(f"h{i}") for i in range(size)]).first()
    lows = F.array(*[F.lit(float(lo[f"l{i}"] or 0.0)) for i in range(size)])
    spans = F.array(*[F.lit(float((hi[f"h{i}"] or 0.0) - (lo[f"l{i}"] or 0.0)) or 1.0) for i in range(size)])
    scaled = arr.withColumn("features", array_to_vector(F.zip_with(
        F.zip_with("_a", lows, lambda x, l: x - l), spans, lambda d, s: d / s))).drop("_a").persist()
    preds = knn_predictions(scaled.where("part = 'train'"), scaled.where("part = 'test'"), k)
    out = preds.select(ID, F.col("label").cast("int").alias("target"), F.col("prediction").cast("int").alias("predicted"))
    return out


# ------------------------------------------------------------------ boosting

def _boosted(data: DataFrame, rounds: int, bins: int = 32, checkpoint_every: int = 10) -> tuple:
    """Rounds kept, train and test accuracy of AdaBoost on ``data``."""
    from tripwise.operators.boosting import adaboost_predictions, fit_adaboost

    stumps = fit_adaboost(data.where("part = 'train'"), rounds, bins, checkpoint_every)
    scored = adaboost_predictions(data, stumps, [ID, "label", "part"])
    acc = scored.groupBy("part").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"))
    by_part = {r["part"]: float(r["a"]) for r in acc.collect()}
    return len(stumps.alpha), by_part.get("train"), by_part.get("test")


def adaboost(spark: SparkSession, base_dir: str, rounds: int = 300, bins: int = 32,
             checkpoint_every: int = 10) -> DataFrame:
    """Multi-class AdaBoost (SAMME) with decision stumps: rounds kept, train and test accuracy."""
    data = policy_training(spark, base_dir)[0].persist()
    row = _boosted(data, rounds, bins, checkpoint_every)
    data.unpersist()
    return spark.createDataFrame([row], "rounds int, train_accuracy double, test_accuracy double")


# ------------------------------------------------------------------ PCA and sampling

def pca_features(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Every policy's features on the first k principal components, with the share of variance that each explains."""
    data, _ = policy_training(spark, base_dir)
    centred = StandardScaler(inputCol="features", outputCol="centred", withMean=True, withStd=False)
    model = Pipeline(stages=[centred, PCA(k=k, inputCol="centred", outputCol="pcs")]).fit(data)
    explained = F.array(*[F.lit(float(v)) for v in model.stages[-1].explainedVariance.toArray()])
    return model.transform(data).select(ID, vector_to_array("pcs").alias("components"), explained.alias("explained_variance"))


def smote_balance(spark: SparkSession, base_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Minority rows plus synthetic ones (SMOTE) until both classes have equal counts.

    Each synthetic row lies on the segment between a minority row and one of
    its k nearest minority neighbours (exact, via the blocked neighbour
    search), at a position drawn from a seeded hash.
    """
    data, _ = policy_training(spark, base_dir)
    counts = {r["label"]: r["n"] for r in data.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return data.select(ID, "label").withColumn("synthetic", F.lit(False))
    minority = min(counts, key=lambda c: (counts[c], c))
    need = counts[max(counts, key=lambda c: counts[c])] - counts[minority]
    mino = data.where(F.col("label") == minority).persist()
    arr = mino.select(ID, vector_to_array("features").alias("x"))
    neighbours = _minority_neighbours(arr, k)
    per_row = -(-need // max(1, counts[minority]))
    draws = (neighbours.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))))
             .withColumn("_u", F.pmod(F.xxhash64(ID, "_i", F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0)
             .withColumn("_pick", F.element_at("nbrs", (F.pmod(F.xxhash64("_i", ID), F.size("nbrs")) + 1).cast("int"))))
    synth = draws.join(arr.select(F.col(ID).alias("_nid"), F.col("x").alias("_nx")),
                       F.col("_pick") == F.col("_nid"))
    synth = synth.withColumn("x_new", F.zip_with("x", "_nx", lambda a, b: a + (b - a) * F.col("_u")))
    ranked = synth.withColumn("_sid", F.concat_ws(":", F.col(ID).cast("string"), F.col("_i").cast("string")))
    keep = smallest_by_hash(ranked, "_sid", need, seed + 1)
    out_syn = keep.select(F.lit(None).cast("bigint").alias(ID), F.lit(float(minority)).alias("label"),
                          F.lit(True).alias("synthetic"), "x_new")
    originals = data.select(ID, "label", F.lit(False).alias("synthetic"),
                            vector_to_array("features").alias("x_new"))
    return originals.unionByName(out_syn).withColumnRenamed("x_new", "features")


def _minority_neighbours(arr: DataFrame, k: int) -> DataFrame:
    """For each minority row its k nearest other minority rows (ids, nearest first), exactly."""
    from tripwise.operators.neighbours import nearest

    rows = arr.select(F.col(ID).alias("id"), "x", F.lit(0.0).alias("y"))
    found = nearest(rows.select("id", "x"), rows, max(1, k), exclude_self=True)
    lists = found.groupBy(F.col("qid").alias(ID)).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "nid"))), lambda s: s["nid"]).alias("nbrs"))
    return arr.join(lists, on=ID)


# ------------------------------------------------------------------ COPD models

COPD_NUMERIC = ["age", "pack_years", "fev1_fvc", "bmi", "visits_last_year"]


def patient_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Patients as features: cleaned numbers (impossible ages as null), flags, label ``copd``."""
    p = load(spark, base_dir, "patients")
    age = F.when((F.col("age") >= 1) & (F.col("age") <= 120), F.col("age").cast("double"))
    flags = {
        "male": F.upper(F.trim("sex")) == "M",
        "smoker_current": F.lower(F.trim("smoking")) == "current",
        "smoker_former": F.lower(F.trim("smoking")) == "former",
        "xray_abnormal": F.lower(F.trim("chest_xray")) == "abnormal",
        "on_medication": F.col("medication").isNotNull(),
    }
    cols = {"age": age, "pack_years": F.col("pack_years"), "fev1_fvc": F.col("fev1_fvc"),
            "bmi": F.col("bmi"), "visits_last_year": F.col("visits_last_year").cast("double")}
    cols.update({k: F.coalesce(v, F.lit(False)).cast("double") for k, v in flags.items()})
    base = p.select("patient_id", F.col("copd").cast("double").alias("label"),
                    *[v.alias(k) for k, v in cols.items()])
    means = base.agg(*[F.avg(c).alias(c) for c in COPD_NUMERIC]).first().asDict()
    filled = base.fillna({c: float(means[c] or 0.0) for c in COPD_NUMERIC})
    names = list(cols)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(filled)
    split = hash_split(assembled, "patient_id", DEFAULT_TEST_SHARE, DEFAULT_SEED)
    return right_sized(split, split.count(), 8 * (len(names) + 4)), names


def _balanced(train: DataFrame, seed: int) -> DataFrame:
    """Minority rows repeated (with a hash-based remainder) to a 50:50 class balance."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return train
    minority = min(counts, key=lambda c: (counts[c], c))
    ratio = counts[max(counts, key=lambda c: counts[c])] / counts[minority]
    whole = int(ratio)
    frac = ratio - whole
    rep = (F.lit(whole) + (F.pmod(F.xxhash64("patient_id", F.lit(seed)), F.lit(1000)) < frac * 1000).cast("int"))
    mino = train.where(F.col("label") == minority).withColumn("_n", rep)
    grown = mino.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n", "_i")
    return train.where(F.col("label") != minority).unionByName(grown)


def _copd_models(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED):
    data, names = patient_features(spark, base_dir)
    data = data.persist()
    train = _balanced(data.where("part = 'train'"), seed)
    if train.select("label").distinct().count() < 2:
        # one class only: no classifier can be fitted or scored
        return data, names, {}
    lr = LogisticRegression(maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1]).addGrid(lr.elasticNetParam, [0.0, 0.5]).build()
    # copies of a patient share a fold, so none is judged by a model that saw another copy
    folds = train.withColumn("fold", F.pmod(F.xxhash64("patient_id", F.lit(seed)), F.lit(3)).cast("int"))
    tuned = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=3, foldCol="fold",
                           evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC")).fit(folds).bestModel
    gbt = GBTClassifier(maxIter=20, maxDepth=3, seed=seed).fit(train)
    return data, names, {"logistic_regression": tuned, "boosted_trees": gbt}


def copd_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced training, tuned logistic regression and boosted trees: F1, ROC and PR areas on test."""
    data, _, models = _copd_models(spark, base_dir)
    if not models:
        return spark.createDataFrame([], "model string, f1 double, roc_auc double, pr_auc double")
    test = data.where("part = 'test'")
    rows = []
    for name, model in models.items():
        pred = model.transform(test)
        f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(pred)
        roc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(pred)
        pr = BinaryClassificationEvaluator(metricName="areaUnderPR").evaluate(pred)
        rows.append((name, float(f1), float(roc), float(pr)))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, f1 double, roc_auc double, pr_auc double")


def copd_important_variables(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Variables among the top ``top`` of every COPD model (|coefficient|*std, importances)."""
    data, names, models = _copd_models(spark, base_dir)
    if not models:
        return spark.createDataFrame([], "variable string, lr_weight double, gbt_importance double")
    arr = data.select(vector_to_array("features").alias("a"))
    std = arr.agg(*[F.stddev(F.col("a")[i]).alias(str(i)) for i in range(len(names))]).first()
    lr = models["logistic_regression"].coefficients.toArray()
    gbt = models["boosted_trees"].featureImportances.toArray()
    lr_rank = sorted(range(len(names)), key=lambda i: -abs(lr[i]) * float(std[str(i)] or 0.0))[:top]
    gbt_rank = sorted(range(len(names)), key=lambda i: -gbt[i])[:top]
    common = [i for i in lr_rank if i in gbt_rank]
    rows = [(names[i], float(abs(lr[i]) * float(std[str(i)] or 0.0)), float(gbt[i])) for i in common]
    data.unpersist()
    return spark.createDataFrame(rows, "variable string, lr_weight double, gbt_importance double")


def copd_what_if(spark: SparkSession, base_dir: str, variable: str = "pack_years", factor: float = 0.5) -> DataFrame:
    """Lower one variable (times ``factor``) for every patient; rows whose predicted class flips."""
    data, names, models = _copd_models(spark, base_dir)
    if not models:
        return spark.createDataFrame([], "patient_id bigint, variable string, before double, after double")
    idx = names.index(variable)
    model = models["logistic_regression"]
    base = model.transform(data).select("patient_id", "features", F.col("prediction").alias("before"))
    changed = base.withColumn("features", array_to_vector(F.transform(
        vector_to_array("features"), lambda v, i: F.when(i == idx, v * factor).otherwise(v))))
    after = model.transform(changed).select("patient_id", "before", F.col("prediction").alias("after"))
    return after.where(F.col("before") != F.col("after")).select(
        "patient_id", F.lit(variable).alias("variable"), "before", "after")


# ------------------------------------------------------------------ telemetry model

def danger_locations(spark: SparkSession, base_dir: str, places: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Heat-map cells of positions a model predicts unsafe (lowest guard-score quartile).

    A decision tree learns the unsafe label from speed, front distance, ttc
    and heading; the rows it predicts unsafe are counted per rounded cell.
    """
    from tripwise.functions.scores import guard_score

    rows = kept_rows(load(spark, base_dir, "telemetry")).where(has_fix())
    feats = ["speed", "front_distance", "ttc", "front_reduction_speed", "hdop"]
    scored = rows.select(*ROW_KEY, "lat", "lon", *[F.coalesce(F.col(c), F.lit(-1.0)).alias(c) for c in feats],
                         guard_score().alias("g")).where(F.col("g").isNotNull())
    scored = scored.persist()
    cut = exact_percentile(scored, "g", 0.25)
    if cut is None:
        return spark.createDataFrame([], "cell_lat double, cell_lon double, weight bigint")
    labelled = scored.withColumn("label", (F.col("g") <= F.lit(float(cut))).cast("double"))
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(labelled)
    model = DecisionTreeClassifier(maxDepth=5, seed=seed).fit(assembled)
    unsafe = model.transform(assembled).where(F.col("prediction") == 1.0)
    return (unsafe.select(F.bround("lat", places).alias("cell_lat"), F.bround("lon", places).alias("cell_lon"))
            .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("weight")))


# ------------------------------------------------------------------ rotation forest

def rotation_forest(spark: SparkSession, base_dir: str, n_trees: int = 20, k: int = 5,
                    sample_share: float = 0.7, seed: int = DEFAULT_SEED, max_depth: int = 10) -> DataFrame:
    """Rotation forest of ``n_trees`` trees on random subsets of ``k`` features,
    strict majority vote; one row per test policy with its votes and class."""
    from tripwise.operators.rotation import fit_rotation_forest, forest_votes

    data, _ = policy_training(spark, base_dir)
    data = data.persist()
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    plan, trees = fit_rotation_forest(train, ID, n_trees, k, sample_share, seed, max_depth)
    votes = forest_votes(test, plan, trees, ID)
    return votes.select(ID, F.col("label").cast("int").alias("target"), "votes", "trees",
                        F.col("prediction").cast("int").alias("predicted"))
