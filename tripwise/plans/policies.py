"""Safe-driver policy table: profiling, cleaning, splitting, sampling, scaling.

Features are all columns except ``policy_id`` and ``target``; ``-1`` means
missing.  The kind of a feature is given by its name: ``*_cat`` categorical
codes, ``*_bin`` 0/1 flags, anything else numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators.tables import hash_split, long_form, smallest_by_hash
from tripwise.session import scratch_path
from tripwise.sources import load

ID, LABEL = "policy_id", "target"
DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.34


def features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ID, LABEL)]


def kind_of(name: str) -> str:
    if name.endswith("_cat"):
        return "cat"
    if name.endswith("_bin"):
        return "bin"
    return "num"


def policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy table with ``-1`` turned into null in every feature."""
    raw = load(spark, base_dir, "policies")
    return raw.select(ID, LABEL, *[F.when(F.col(c) != -1, F.col(c)).alias(c) for c in features(raw)])


def policy_class_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of each target class."""
    counts = load(spark, base_dir, "policies").groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(LABEL, "rows", (F.col("rows") / total).alias("share"))


def policy_missing_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target class: rows, missing feature cells and their share of all cells."""
    df = policies(spark, base_dir)
    feats = features(df)
    missing = sum((F.col(c).isNull().cast("long") for c in feats), F.lit(0).cast("long"))
    return (df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("missing"))
            .withColumn("share", F.col("missing") / (F.col("rows") * float(len(feats)))))


def policy_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature and class: non-null count, distinct values, min, max and mean."""
    df = policies(spark, base_dir)
    tall = long_form(df, [LABEL], features(df))
    return tall.groupBy("feature", LABEL).agg(
        F.count("value").alias("non_null"), F.count_distinct("value").alias("distinct"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))


def policy_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each value (null included) of every categorical and binary feature."""
    df = policies(spark, base_dir)
    coded = [c for c in features(df) if kind_of(c) in ("cat", "bin")]
    tall = long_form(df, [ID], coded, value_type="bigint")
    return tall.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))


def policy_split(spark: SparkSession, base_dir: str, test_share: float = DEFAULT_TEST_SHARE,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Repeatable train/test assignment of each policy from a hash of its id."""
    return hash_split(load(spark, base_dir, "policies").select(ID), ID, test_share, seed)


def undersample(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """All minority-class rows plus exactly as many majority rows, chosen by a seeded hash."""
    return undersampled(load(spark, base_dir, "policies").select(ID, LABEL), seed)


def undersampled(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The rows of ``df`` in the smaller class and as many of the larger one; all rows if there is one class."""
    counts = {r[LABEL]: r["n"] for r in df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return df
    minority = min(counts, key=lambda t: (counts[t], t))
    majority = max(counts, key=lambda t: (counts[t], -t))
    kept_major = smallest_by_hash(df.where(F.col(LABEL) == majority), ID, counts[minority], seed)
    others = df.where(F.col(LABEL) != majority)
    return others.unionByName(kept_major)


def imputation_values(df: DataFrame) -> dict:
    """Mode (ties: smallest) of categorical/binary features, mean of numeric ones."""
    feats = features(df)
    aggs = [(F.mode(c, True) if kind_of(c) != "num" else F.avg(c)).alias(c) for c in feats]
    return df.agg(*aggs).first().asDict()


class Preparation:
    """Fill values and category codes learned from some policies, to prepare others in the same way."""

    def __init__(self, known: DataFrame):
        self.fill = {c: 0 if v is None else v for c, v in imputation_values(known).items()}
        cats = [c for c in self.fill if kind_of(c) == "cat"]
        seen = self._filled(known).agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cats]).first() if cats else None
        self.codes = {c: seen[c] for c in cats}

    def _filled(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in self.fill.items()})

    def columns(self) -> list[str]:
        return [name for c in self.fill for name in ([f"{c}_{v}" for v in self.codes[c]] if c in self.codes else [c])]

    def apply(self, df: DataFrame) -> DataFrame:
        """``df`` with features in number form: a flag for each known code, none for a code that wasn't known."""
        flags = {f"{c}_{v}": (F.col(c) == v).cast("int") for c, codes in self.codes.items() for v in codes}
        return self._filled(df).withColumns(flags).drop(*self.codes)


def prepare_policies(df: DataFrame) -> tuple[DataFrame, dict, dict]:
    """Impute, one-hot encode categorical features, drop duplicate rows.

    Returns the prepared table, the imputation values and the category
    values seen (both small: one entry per feature / code).
    """
    feats = features(df)
    fill = imputation_values(df)
    filled = df.select(ID, LABEL, *[F.coalesce(F.col(c), F.lit(fill[c]).cast(df.schema[c].dataType)).alias(c)
                                    if fill[c] is not None else F.col(c) for c in feats])
    cats = [c for c in feats if kind_of(c) == "cat"]
    seen = filled.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cats]).first().asDict() if cats else {}
    deduped = filled.groupBy(LABEL, *feats).agg(F.min(ID).alias(ID))
    out_cols = [ID, LABEL]
    for c in feats:
        if kind_of(c) == "cat":
            out_cols += [F.when(F.col(c) == v, 1).otherwise(0).alias(f"{c}_{v}") for v in seen[c]]
        else:
            out_cols.append(F.col(c))
    return deduped.select(*out_cols), fill, seen


def policy_prepare(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write policies cleaned for training (imputed, one-hot, duplicates once), and read them.

    Below ``out_dir``, ``table`` holds the policies and ``imputation`` the
    value that stands for a missing one in each feature.
    """
    prepared, fill, _ = prepare_policies(policies(spark, base_dir))
    out_dir = out_dir or scratch_path(spark, "policies-prepared")
    prepared.write.mode("overwrite").parquet(out_dir + "/table")
    values = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in fill.items()],
                                   "feature string, value double")
    values.coalesce(1).write.mode("overwrite").parquet(out_dir + "/imputation")
    return spark.read.schema(prepared.schema).parquet(out_dir + "/table")


def minmax_scale(spark: SparkSession, base_dir: str, test_share: float = DEFAULT_TEST_SHARE,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Numeric features scaled to 0..1 with bounds from the training part only (long form)."""
    clean = policies(spark, base_dir)
    numeric = [c for c in features(clean) if kind_of(c) == "num"]
    df = hash_split(clean, ID, test_share, seed)
    tall = long_form(df, [ID, "part"], numeric)
    bounds = (tall.where(F.col("part") == "train").groupBy("feature")
              .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    scaled = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return (tall.join(F.broadcast(bounds), on="feature", how="left")
            .select(ID, "feature", scaled.alias("scaled")))


def copd_subgroup_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive COPD rate within rule-defined patient subgroups."""
    p = load(spark, base_dir, "patients")
    rules = {
        "smoker": F.lower(F.trim("smoking")) == "current",
        "male": F.upper(F.trim("sex")) == "M",
        "age_60_plus": (F.col("age") >= 60) & (F.col("age") <= 120),
        "abnormal_xray": F.lower(F.trim("chest_xray")) == "abnormal",
        "on_medication": F.col("medication").isNotNull(),
    }
    aggs = []
    for name, rule in rules.items():
        inside = F.coalesce(rule, F.lit(False))
        aggs += [F.count_if(inside).alias(f"{name}__n"), F.count_if(inside & (F.col("copd") == 1)).alias(f"{name}__p")]
    wide = p.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("subgroup"), F.col(f"{n}__n").alias("patients"),
                                           F.col(f"{n}__p").alias("positives")) for n in rules]))
    out = wide.select(stacked.alias("s")).select("s.*")
    return out.withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.col("patients")))
