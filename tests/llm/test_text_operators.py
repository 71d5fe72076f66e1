"""Operators on small built tables against plain Python versions; all texts here are made up for the tests."""

import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripwise.llm import byte_bpe, jaccard_join, line_dedup, line_rules, packing, piece_bpe, secret_scan, token_files, top_k
from tripwise.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "a", "A a\tb", "tie tie tie tie", "é ü 日本語 😀 x", "x  y \n z", "▁ a▁b", "<|endoftext|> </s>", "q" * 3000, "one two three four five six " * 900]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Every odd text twice, with columns named like those that the operators add."""
    rows = [(k, text, "x", "y", "z") for k, text in enumerate(ODD * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, secrets string, kept string").repartition(3)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def library_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(ids):
    return crc32(np.asarray(ids, "<u4").tobytes())


def test_added_tokens_get_their_own_ids(tmp_path):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers, trainers

    library = Tokenizer(models.BPE())
    library.pre_tokenizer, library.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    library.train_from_iterator(filter(None, ODD), trainers.BpeTrainer(vocab_size=300, initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), show_progress=False))
    library.add_special_tokens(["<|endoftext|>"])
    library.save(str(tmp_path / "small.json"))
    bpe = byte_bpe.ByteBpe(str(tmp_path / "small.json"))
    for text in [*filter(None, ODD), "<|endoftext|>", "one two<|endoftext|>three  <|endoftext|>\n", "<|endoftext |>"]:
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(bpe.encode("<|endoftext|>"), "<u4").tolist() == [library.token_to_id("<|endoftext|>")]


def test_words_of_letters_are_not_cut_again():
    bpe, cut = byte_bpe.ByteBpe(vocabulary("byte_bpe_50k.json")), []
    split = bpe.split
    bpe.split = lambda text: cut.append(text) or split(text)
    text = "one two élan 日本 two, x\ny two"
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library_ids(text)
    assert cut == ["one", " two,", " x\ny"]


def test_token_files_round_trip(odd, empty):
    files = token_files.write(odd, vocabulary("byte_bpe_50k.json"), 2)
    found = {r["doc_id"]: r for r in token_files.read(files, lambda ids: crc32(ids.astype("<u4").tobytes())).collect()}
    start = 0
    for k, text in enumerate(ODD * 2):
        ids = library_ids(text) + [2]
        assert (found[k]["start"], found[k]["n_tokens"], found[k]["value"]) == (start, len(ids), digest(ids))
        start += len(ids)
    assert token_files.read(token_files.write(empty, vocabulary("byte_bpe_50k.json"), 2)).count() == 0


def test_ids_beyond_16_bits(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = pre_tokenizers.ByteLevel.alphabet()
    library = Tokenizer(models.BPE(vocab={x: 70_000 + k for k, x in enumerate(sorted(letters))}, merges=[]))
    library.save(str(tmp_path / "high.json"))
    df = spark.createDataFrame([(1, "ab a")], "doc_id long, text string")
    files = token_files.write(df, str(tmp_path / "high.json"), 2)
    assert files.first()["id_bytes"] == 4
    assert token_files.read(files, lambda ids: int(ids[:-1].min())).first()["value"] >= 70_000


def test_packing_is_gapless_and_tight(odd, empty):
    rows = packing.pack_documents(odd, vocabulary("byte_bpe_50k.json"), capacity=512).collect()
    places, lengths = {}, Counter()
    for r in rows:
        ids = (library_ids((ODD * 2)[r["doc_id"]]) + [0])[r["start"] : r["start"] + r["length"]]
        assert digest(ids) == r["ids_crc32"] and len(ids) == r["length"] and (r["length"] == 512 or r["piece"] == 0)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        lengths[r["doc_id"]] += r["length"]
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 512
    assert lengths == {k: len(library_ids(text)) + 1 for k, text in enumerate(ODD * 2)}
    assert len(places) == -(-sum(lengths.values()) // 512)
    assert packing.pack_documents(empty, vocabulary("byte_bpe_50k.json")).count() == 0


def test_plan_places_every_piece_once():
    rng = random.Random(1)
    counts = {rng.randint(1, 100): rng.randint(1, 5000) for _ in range(60)}
    used, held = Counter(), Counter()
    for length, rank, n, first, offset in packing.plan(counts, 100).tolist():
        assert used[length] == rank and offset + length <= 100
        used[length] += n
        for sequence in range(first, first + n):
            assert held[sequence] == offset
            held[sequence] += length
    assert used == counts


def test_pieces_equal_the_library(odd, empty):
    model = vocabulary("piece_bpe_32k.model")
    bpe = piece_bpe.PieceBpe(model)
    encoded = piece_bpe.encode(odd.drop("ids"), model)
    for r in piece_bpe.decode(encoded, model).collect():
        ids = bpe.library.encode((ODD * 2)[r["doc_id"]] or "")
        assert r["ids"] == ids + [2] and r["text"] == bpe.library.decode(ids)
    for text in filter(None, ODD):  # the own merges, without the library's check
        words = ["▁" + word for word in bpe._split(text)]
        assert [i for word in words for i in bpe.merge(word)] == bpe.library.encode(text)
        assert np.frombuffer(b"".join(bpe.merge_all(words)), np.int32).tolist() == bpe.library.encode(text)
    assert piece_bpe.encode(empty, model).count() == 0


def test_search_equals_sorting(spark):
    rng = np.random.default_rng(2)
    vectors = {k: rng.integers(-3, 4, 5).astype(float).tolist() for k in range(300)}
    vectors[300], vectors[301] = vectors[0], []
    df = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    for k, table in ((7, df), (500, df.where("id < 40"))):
        known = {r["id"]: r["vector"] for r in table.collect()}
        found = sorted(map(tuple, top_k.search(table, table.where("id % 10 = 0"), k).collect()))
        score = lambda a, b: sum(x * y for x, y in zip(known[a], known[b]))
        assert found == [(q, n + 1, i, -s) for q in sorted(known) if q % 10 == 0 for n, (s, i) in enumerate(sorted((-score(q, i), i) for i in known if i != q)[:k])]
    assert top_k.search(df.limit(0), df, 3).count() == 0


def similar(texts, width, percent):
    sets = {}
    for k, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[k] = {tuple(words)} if 0 < len(words) < width else {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("sizes", [jaccard_join.Sizes(), jaccard_join.Sizes(tile=10, region=30, depth=2)])
def test_similar_groups_equal_all_pairs(spark, sizes):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(500)]
    base, texts = rng.choices(words, k=80), dict(enumerate(ODD))
    for k in range(len(ODD), 260):
        own = list(base) if k % 4 else rng.choices(words, k=rng.randint(1, 60))
        for _ in range(rng.randint(0, 4) if k % 4 else 0):
            own[rng.randrange(80)] = rng.choice(words)
        texts[k] = " ".join(own)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(df, 4, 85, sizes).collect()}
    assert found == similar(texts, 4, 85)


def test_dense_groups_joined_by_one_pair(spark):
    """Texts that are near different pivots are compared, too, after a second division of their region."""
    texts = {}
    for family in range(8):
        for at in [*range(11), *range(21, 32)]:  # similar up to a distance of 11, so only 10 and 21 join the two groups
            texts[len(texts)] = " ".join(f"f{family}w{k}" for k in range(at, at + 100))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    outlines = jaccard_join._set_rows(df, 1).where("doc_id is not null").select(F.col("doc_id").alias("id"), "n", "outline")
    regions = df.select(F.floor(F.col("doc_id") / 22).alias("region"), F.col("doc_id").alias("id"), F.lit(-1).cast("long").alias("label"))
    links = jaccard_join._region_links(regions, outlines, lambda ids: jaccard_join._sets(df, 1), 80, jaccard_join.Sizes(tile=4, region=8, depth=2))
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: k - k % 22 for k in texts}


def test_documents_without_an_id_stay(spark):
    """They are not compared, but their secrets (made up here) are masked like all others."""
    text = "one two three four five six seven token=abcdefg"
    df = spark.createDataFrame([(None, text), (None, text), (3, text), (4, text)], "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, jaccard_join.similar_groups(df).collect())) == [(3, 4, 3), (4, 4, 3)]
    kept = corpus_pipeline.keep_one_of_similar(spark, df, "")
    masked = corpus_pipeline.mask_secrets(spark, kept, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in masked) == [(k, "one two three four five six seven [SECRET]") for k in (0, 0, 3)]


def test_similar_groups_of_nothing(empty):
    assert jaccard_join.similar_groups(empty).count() == 0


def test_secrets_and_masks(spark, odd, empty):
    texts = ['x password = "abcdef1" é token:abc secret="token":abcdefg', "AKIA" + "A1" * 9 + " " + "0f" * 12 + " api-key=zzzzzz apiKey=zzzzzz", None, "😀 " + "ab" * 12]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(df)
    spans = {r["doc_id"]: [(s["kind"], (texts[r["doc_id"]] or "")[s["start"] : s["end"]]) for s in r["secrets"]] for r in found.collect()}
    assert spans[0] == [("assign", 'password = "abcdef1')]
    assert spans[1] == [("access", "AKIA" + "A1" * 9), ("hex", "0f" * 12), ("assign", "apiKey=zzzzzz")]
    assert spans[2] == [] and spans[3] == [("hex", "ab" * 12)]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.redact(found).collect()}
    assert masked[1] == "[SECRET] [SECRET] api-key=zzzzzz [SECRET]" and masked[2] is None and masked[3] == "😀 [SECRET]"
    assert secret_scan.find_secrets(odd).where(F.size("secrets") > 0).count() == 0
    assert secret_scan.find_secrets(empty).count() == 0


def test_private_keys_are_found_whole(spark):
    # made up for the test: no real keys
    begin, end, lines = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["MIIE+/" + "Qx7" * 19, "Zk" * 32, "aB3="]
    body = "\n".join(lines)
    keys = [
        f"{begin}\n{body}\n{end}",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}\n{end}",
        "\\n".join([begin, *lines, end]),
        f"{begin}\r\n" + "\r\n".join(lines),
        f"{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}",
        f"{begin} {lines[0]} {lines[1]}",
        "\\n".join([begin, *lines]),
        begin,
        f"{begin}\n" + f"{lines[1]}\n" * 40_000 + end,
    ]
    texts = [f"é before {key}{after}" for key in keys for after in ("", "\nand after it", f"\nthen {keys[0]} - end")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(df)
    for r in found.collect():
        whole = [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["secrets"] if s["kind"] == "private_key"]
        assert whole == [keys[r["doc_id"] // 3]] + keys[:1] * (r["doc_id"] % 3 == 2)
    masked = {r["doc_id"]: r["text"] for r in secret_scan.redact(found).collect()}
    assert [masked[k] for k in range(len(texts))] == ["é before [SECRET]", "é before [SECRET]\nand after it", "é before [SECRET]\nthen [SECRET] - end"] * len(keys)


def test_every_match_has_the_trigrams_of_its_rule():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("(abcd|xy?z1)+.efg") == [frozenset({"abc", "bcd", "efg"}), frozenset({"xyz", "yz1", "efg"}), frozenset({"xz1", "efg"})]


def test_line_rules_count_like_python(odd, empty):
    for r in line_rules.clean_lines(odd).collect():
        text = (ODD * 2)[r["doc_id"]] or ""
        words = WORD.findall(text)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + n for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for n in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] and not r["kept"]
    assert line_rules.clean_lines(empty).count() == 0


def test_line_rules_keep_prose_and_drop_menus(spark):
    rng = random.Random(3)
    line = lambda end: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(25)) + end
    prose, menu = "\n".join(line(".") for _ in range(4)), "\n".join(line("").replace(" ", " | ") for _ in range(4))
    df = spark.createDataFrame([(0, prose), (1, menu), (2, prose + "\nAll rights reserved.")], "doc_id long, text string")
    found = {r["doc_id"]: (r["kept"], r["cleaned"]) for r in line_rules.clean_lines(df).collect()}
    assert found == {0: (True, prose), 1: (False, ""), 2: (True, prose)}


@pytest.mark.parametrize("end", [".", "?»", "…", "。」", "।", "॥", "؟", "۔", "։", "።", "။", "។"])
def test_line_rules_know_the_ends_of_sentences(spark, end):
    rng = random.Random(5)
    text = "\n".join(" ".join("".join(rng.choices("अआइدرسαβγ", k=5)) for _ in range(25)) + end for _ in range(4))
    found = line_rules.clean_lines(spark.createDataFrame([(0, text)], "doc_id long, text string")).first()
    assert found["kept"] and found["cleaned"] == text


def test_later_passages_go(spark, odd, empty):
    long = " ".join(f"w{k}" for k in range(50))
    texts = ["a\nb\nc\nd", "x\n a\nb\n\nc\ny", f"{long}\nz", f"q\n{long}", "a\nb", None, "r\nr\nr\nr\nr"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_passages(df).collect()}
    assert found == {0: (texts[0], 0), 1: ("x\ny", 4), 2: (texts[2], 0), 3: ("q", 1), 4: ("a\nb", 0), 5: (None, 0), 6: ("r", 4)}
    assert line_dedup.remove_repeated_passages(odd).count() == 2 * len(ODD)
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_texts_without_repeats_are_not_shuffled(spark):
    text = F.when(F.col("id") % 100 == 7, "a\nb\nc").otherwise(F.concat_ws("\n", F.lit("a"), "id", F.lit("c")))
    df = spark.range(0, 400, numPartitions=4).select(F.col("id").alias("doc_id"), text.alias("text"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = line_dedup.remove_repeated_passages(df).withColumn("part", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["doc_id"] for r in rows if r["n_removed"]} == {107, 207, 307} and len(rows) == 400
    # what was together still is, but for a few texts whose ids share a hash with one that is cut
    where = Counter((r["doc_id"] // 100, r["part"]) for r in rows if not r["n_removed"])
    assert [n for _, n in where.most_common(4)] >= [95] * 4


def test_later_runs_of_words_go_from_long_lines(spark):
    rng = random.Random(4)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    line = lambda words: "".join(w + rng.choice([" ", "  ", "\t"]) for w in words)
    words = spark.range(2000).select(F.concat(F.lit("u"), "id").alias("w"), (F.xxhash64("w").bitwiseAND(F.lit(7)) == 0).alias("marked"))
    unmarked = [r["w"] for r in words.where("not marked").collect()]
    texts, expected = [], []
    for n in (49, 50, 51, 130):
        for before, after in ((0, 7), (7, 0), (30, 60), (0, 0)):
            for run in (new(n), [unmarked.pop() for _ in range(n)]):
                b, c = line(new(before)), line(new(after))
                texts += [line(new(9) + run + new(9)), f"first\n  {b}{line(run)}{c}\nlast"]
                cut = f"first\n  {(b + c).rstrip()}\nlast" if before or after else "first\nlast"
                expected += [(texts[-2], 0), (texts[-1], 0) if n < 50 else (cut, int(not before and not after))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_passages(df).collect()}
    assert [found[k] for k in range(len(texts))] == expected


def test_only_runs_that_may_repeat_are_compared(spark):
    rng = random.Random(6)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts = []
    for _ in range(20):
        short, copied, tabbed = new(30), " ".join(new(200)), "\t".join(new(60))
        texts += [" ".join(new(100) + short + new(100)), " ".join(new(100) + short + new(100)), copied, copied, tabbed, f"x\n{tabbed}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    covered = spark.createDataFrame([(k, [0]) for k in range(3, len(texts), 6)], "doc_id long, _covered array<int>")
    runs = line_dedup._runs(df, covered)
    compared = Counter(r["doc_id"] % 6 for r in runs.collect())
    # thirty shared words: hardly any run has no other marked word; lines whose copy goes as a whole: none; lines without spaces: all eleven runs
    assert compared[0] + compared[1] < 200 and compared[2] + compared[3] == 0 and compared[4] == compared[5] == 20 * 11
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(df).collect()}
    assert [found[k] for k in range(len(texts))] == [{3: "", 5: "x"}.get(k % 6, text) for k, text in enumerate(texts)]
