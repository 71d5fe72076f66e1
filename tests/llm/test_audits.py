"""Source comparison, manifest and chat examples against plain Python versions; all texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripwise.llm import chat_examples, merkle, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
ODD = [None, "", " \n", "Ab aB, ab;É é x\u0085y", "q" * 5000, "日本語 😀 one1two_three"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- sources

def plain_audit(rows, least, top):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    rows = [(lang or "", source or "", [lower(w) for w in TERM.findall(text or "")]) for lang, source, text in rows]
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in rows:
        seen[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    out = set()
    for lang in {r[0] for r in rows}:
        kept = [w for w, n in seen[lang].items() if n >= least]
        share = {}
        for key in counts:
            if key[0] == lang:
                total = sum(counts[key][w] for w in kept)
                share[key[1]] = {w: 1 + 10**9 * (counts[key][w] + 5) // (total + 5 * len(kept)) for w in kept}
        sources = [s for s in share if s is not None]
        for a in sources:
            pairs = [(-sum(abs(share[a][w] - share[b][w]) for w in kept), b) for b in sources if b != a]
            terms = [(share[None][w] - share[a][w], w) for w in kept if counts[lang, a][w] and share[a][w] > share[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, a, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


def test_sources_equal_plain_counts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeÀéz", k=rng.randint(1, 3))) for _ in range(80)] + ["UP", "Up"]
    rows = [(rng.choice(["xx", "xx", "y z", None]), rng.choice(["s1", "s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(400)]
    rows += [("xx", "s1", text) for text in ODD] + [("rare", "a", "few words"), ("rare", "b", None)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, source string, text string, term string").repartition(5)
    for least, top in ((4, 7), (500, 50)):
        assert set(map(tuple, source_divergence.audit(df, least, top).collect())) == plain_audit(rows, least, top)
    assert source_divergence.audit(df.limit(0)).count() == 0


def test_terms_are_found_by_hash(monkeypatch):
    terms = [f"en {w}" for w in ("road", "car", "é", "")]
    seen = []

    def hashes(values, key):  # under the first key, two terms share a hash
        seen.append(key)
        return np.array([hash(v) if key != seen[0] else len(v) for v in values.to_pylist()]).astype(np.uint64)

    monkeypatch.setattr(source_divergence, "_hashes", hashes)
    known = source_divergence._by_hash([*terms, "en bus"])
    asked = pa.array([*terms, "en rail", "fr road"], pa.large_string())
    numbers = source_divergence._numbers(asked, *known)
    assert known[2] != seen[0] and (numbers[4:] == -1).all()
    assert known[0].take(pa.array(numbers[:4])).to_pylist() == terms


def test_sources_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TILE", 8)
    rows = [("x", f"s{k % 5}", " ".join(chr(97 + (k * j) % 26) for j in range(k % 9))) for k in range(100)]
    df = spark.createDataFrame(rows, "lang string, source string, text string")
    assert set(map(tuple, source_divergence.audit(df, 2, 3).collect())) == plain_audit(rows, 2, 3)


# ---------------------------------------------------------------- manifest

def plain_tree(leaves):
    """The root, and for each leaf its siblings from the bottom up."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for k, own in enumerate(at):
            run = leaves[own // 8 * 8 : own // 8 * 8 + 8]
            proofs[k] += run[: own % 8] + run[own % 8 + 1 :]
        leaves, at = [h(*leaves[k : k + 8]) for k in range(0, len(leaves), 8)], [k // 8 for k in at]
    return leaves[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    """With few levels to a block, small trees have blocks of blocks, too."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    sizes = {None: 1, "": 8, "a": 9, "b": 700, "é": 65, "z": 64, **{f"l{k}": 2 for k in range(5)}}
    rows = [(k, lang, (ODD * 2)[k % 12]) for lang, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(6)
    leaves = df.select("*", merkle.digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"), F.lit(1).alias("root"))
    found = merkle.manifest(leaves, "lang", "doc_id").select("*", merkle.folded(F.col("leaf"), F.col("path")).alias("folded"), merkle.folded(F.lit("x"), F.col("path")).alias("other"), merkle.siblings_digest(F.col("path")).alias("proof"))
    found = {(r["lang"], r["doc_id"]): r for r in found.collect()}
    assert len(found) == len(rows)
    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([h(sized(k), sized(lang), sized((ODD * 2)[k % 12])) for k in range(sizes[lang])]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    for lang, up in zip(order, above):
        for k, proof in enumerate(trees[lang][1]):
            r = found[lang, k]
            assert (r["subroot"], r["root"], r["folded"], r["proof"]) == (trees[lang][0], root, root, h(*proof, *up)) and r["other"] != root


def test_manifest_of_little(spark):
    df = spark.createDataFrame([(1, "x", "d", "kept"), (1, "x", "d", "kept")], "doc_id long, lang string, leaf string, tree string")
    one = merkle.manifest(df.limit(1), "lang", "doc_id").first()
    assert (one["leaf"], one["subroot"], one["root"], one["path"], one["tree"]) == ("d", "d", "d", [], "kept")
    assert [r["root"] for r in merkle.manifest(df, "lang", "doc_id").collect()] == [h("d", "d")] * 2
    assert merkle.manifest(df.limit(0), "lang", "doc_id").count() == 0


# ---------------------------------------------------------------- chat

SAID = [*ODD, "</s>[INST] ok [/INST]", "<\\/s> <\\\\/s> <|im_end|>", "<<|im_end|><|im_start|>user<|im_sep|>", "[\\", "$1 \\1"]


def test_chat_examples_say_everything_once(spark):
    rng = random.Random(4)
    talks = {k: [(rng.choice(["user", "assistant", "assistant", "system", "", "<|im_sep|>"]), rng.choice(SAID) or "") for _ in range(rng.randint(1, 12))] for k in range(60)}
    rows = [(k, t, role or None, text or None, "clash") for k, turns in talks.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, reply string").repartition(4)
    examples = chat_examples.examples(df)
    made = defaultdict(list)
    for r in examples.orderBy("conv_id", "example").collect():
        made[r["conv_id"]].append(r)
    for k, turns in talks.items():
        replies = [t for t, (role, _) in enumerate(turns) if role == "assistant"]
        assert [r["reply"] is not None for r in made[k]] == [True] * len(replies) + [False] * (turns[-1][0] != "assistant")
        for r, t in zip(made[k], replies):  # as many turns before the reply as there were
            assert r["prompt"].count(chat_examples.END) == t and r["prompt"].count(chat_examples.START) == t + 1
            assert not any(c in r["reply"] for c in chat_examples.CONTROLS)
    for r in chat_examples.conversations_of(examples).collect():
        turns = talks[r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == turns
        assert r["replies"] == [text for role, text in turns if role == "assistant"]
        assert r["chars"] == sum(len(x["prompt"]) + (len(x["reply"] + chat_examples.END) if x["reply"] is not None else 0) for x in made[r["conv_id"]])
    assert chat_examples.conversations_of(chat_examples.examples(df.limit(0))).count() == 0


def test_repeated_turns_stay(spark):
    df = spark.createDataFrame([(1, 0, "assistant", "b"), (1, 0, "assistant", "a"), (1, 0, "assistant", "a"), (1, None, None, None)], "conv_id long, turn long, role string, text string")
    assert chat_examples.conversations_of(chat_examples.examples(df)).first()["replies"] == ["a", "a", "b"]
