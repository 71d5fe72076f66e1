"""Both classifiers on made-up texts with a known signal, measured on texts whose labels they don't see."""

import random

import pytest
from pyspark.sql import functions as F

from tripwise.llm import compression_quality, toxic_passages

HELD_OUT = "doc_id % 4 = 0"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(2000)]
    rows = []
    for k in range(800):
        text = rng.choices(words, k=rng.randint(20, 120))
        good, toxic = k % 5 != 0, k % 3 == 0
        if toxic:
            for _ in range(4):
                text.insert(rng.randrange(len(text)), rng.choice(["zzvile", "zznasty", "zzawful"]))
        rows.append((k, " ".join(w if good else w.upper() + "##" for w in text), int(good), int(toxic)))
    rows += [(800, None, None, 1), (801, "", 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text", F.lit("x").alias("score"), F.lit(1).alias("label")), table.drop("text")


def accuracy(scored, labels, label):
    judged = scored.select("doc_id", "score").join(labels, "doc_id").where(F.expr(HELD_OUT) & F.col(label).isNotNull() & (F.col("doc_id") < 800))
    return judged.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_quality(tables):
    documents, labels = tables
    scored = compression_quality.fit(documents, labels, usable=~F.expr(HELD_OUT)).score(documents)
    assert accuracy(scored, labels, "quality") > 0.97
    assert scored.where("score between 0 and 1").count() == 802


def test_toxicity(tables):
    documents, labels = tables
    found = toxic_passages.fit(documents, labels, usable=~F.expr(HELD_OUT)).passages(documents)
    assert accuracy(found, labels, "toxic") > 0.97
    assert found.where("score between 0 and 1").count() == 802


@pytest.mark.parametrize("module", [compression_quality, toxic_passages])
def test_without_labels_scores_are_even(tables, module):
    documents, labels = tables
    model = module.fit(documents, labels.limit(0))
    scored = model.score(documents) if module is compression_quality else model.passages(documents)
    assert {r["score"] for r in scored.select("score").collect()} == {0.5}


def test_passages_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 14)
        scores = [(k, rng.choice([1.5, 2.5, 4.0, -0.5])) for k in range(n) if rng.random() < 0.5]
        total = [dict(scores).get(k, -toxic_passages.DRIFT) for k in range(n)]
        found = toxic_passages.maximal_passages(scores)
        best = max((sum(total[a:b]) for a in range(n) for b in range(a + 1, n + 1)), default=0)
        assert max((s for _, _, s in found), default=0) == pytest.approx(max(best, 0))
        for a, b, s in found:
            assert s == pytest.approx(sum(total[a : b + 1])) and s > 0
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_short_words_can_be_toxic(spark):
    """A made-up word of three letters marks the toxic texts; it says nothing as the beginning of a longer word."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(500)] + ["zoqabcd"]
    texts = [(k, " ".join(rng.choices(words, k=40) + ["Zoq!" if k % 3 == 0 else "zoqabcd"] * 3), int(k % 3 == 0)) for k in range(900)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found = toxic_passages.fit(table, table.drop("text"), usable=~F.expr(HELD_OUT)).passages(table.drop("toxic"))
    assert accuracy(found, table, "toxic") > 0.97


def test_very_long_texts_teach_quality(spark):
    rng = random.Random(10)
    word = lambda letters: "".join(rng.choices(letters, k=6))
    good, bad = [word("abcde") for _ in range(300)], [word("vwxyz") for _ in range(300)]
    rows = [(k, " ".join(rng.choices(good if k % 2 else bad, k=25_000 if k < 40 else 50)), k % 2) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.fit(table, table.drop("text"), usable=F.expr("doc_id < 40"))
    assert min(len(model.good), len(model.bad)) > 10_000
    assert accuracy(model.score(table.drop("quality")), table, "quality") > 0.97
    assert compression_quality.fit(table.limit(0), table.drop("text")).score(table.limit(0)).count() == 0
    assert toxic_passages.fit(table.limit(0), table.drop("text"), "quality").passages(table.limit(0)).count() == 0
