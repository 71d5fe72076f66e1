"""How far the sources of each language differ in their words, and by which words.

Spark's CountVectorizer finds the vocabulary.  A document's terms carry its
language, so one fit gives each language a vocabulary of its own: all terms in
at least ``least_documents`` of its documents.  Every document becomes a sparse
vector of exact counts, and the vectors are summed by source.  Smoothed shares of the terms, in
billionths and as whole numbers, are then compared between all sources of a
language, in tiles of some terms by all sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.common import staged
from tripwise.session import ship_by_value

ship_by_value(__name__)

#: Added to every count.
SMOOTHING = 5
UNIT = 1_000_000_000
#: Shares compared at a time: terms of a tile times sources.
TILE = 1 << 18
#: Documents whose words are held in memory at a time.
ROWS = 1_000
#: Entries of vectors and sums that a task holds at most.
HELD = 1_500_000

#: ASCII letters as lower case, other ASCII characters as space; bytes of longer characters stay.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """All terms of a batch (lang, source, text), each after its language and a space, and the row of each."""
    texts = batch["text"].cast(pa.large_string())
    _, offsets, data = texts.buffers()
    first, last = np.frombuffer(offsets, np.int64)[[texts.offset, texts.offset + len(texts)]]
    spaced = (data or pa.py_buffer(b""))[first:last].to_pybytes().translate(_LETTERS)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] - first
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(spaced))
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    rows = pc.list_parent_indices(words)
    return pc.binary_join_element_wise(batch["lang"].cast(pa.large_string()).take(rows), words.flatten(), pa.scalar(" ", pa.large_string())), np.asarray(rows)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            yield batch.slice(k, ROWS)


def _terms(documents: DataFrame) -> DataFrame:
    """The terms of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words, rows = _words(batch)
            ends = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), words.cast(pa.string()))], ["terms"])

    return documents.mapInArrow(run, "terms array<string>")


def _hashes(terms: pa.Array, key: str) -> np.ndarray:
    return hash_array(terms.to_numpy(zero_copy_only=False), hash_key=key, categorize=False)


def _by_hash(terms: list[str]) -> tuple[pa.Array, np.ndarray, str]:
    """Different ``terms`` in the order of their hashes, these hashes, and a key that gives each term its own."""
    vocabulary = pa.array(terms, pa.large_string())
    for key in map("{:016d}".format, count()):
        hashes = _hashes(vocabulary, key)
        order = np.argsort(hashes)
        hashes = hashes[order]
        if (hashes[1:] != hashes[:-1]).all():
            return vocabulary.take(pa.array(order)), hashes, key


def _numbers(terms: pa.Array, vocabulary: pa.Array, hashes: np.ndarray, key: str) -> np.ndarray:
    """The places of ``terms`` in a vocabulary of ``_by_hash``, -1 for others; its size hardly matters for the time."""
    at = np.minimum(np.searchsorted(hashes, _hashes(terms, key)), len(hashes) - 1)
    return np.where(np.asarray(pc.equal(vocabulary.take(pa.array(at)), terms)), at, -1)


def _summed_vectors(documents: DataFrame, vocabulary: tuple[pa.Array, np.ndarray, str]) -> DataFrame:
    """lang, source, number and count: the documents' sparse count vectors, summed by source within each partition."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def added(sums: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in sums]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in sums]), len(keys)).astype(np.int64)

    def out(sums: list[tuple[np.ndarray, np.ndarray]], groups: dict[tuple[str, str], int]) -> Iterator[pa.RecordBatch]:
        keys, counts = added(sums)
        langs, sources = (pa.array(x, pa.string()) for x in zip(*groups))
        for k in range(0, len(keys), HELD // 8):
            part = keys[k : k + HELD // 8]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(part >> 32)), sources.take(pa.array(part >> 32)), pa.array((part & 0xFFFFFFFF).astype(np.int32)), pa.array(counts[k : k + HELD // 8])], ["lang", "source", "number", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        sums: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in _parts(batches):
            words, rows = _words(batch)
            words = words.dictionary_encode()
            numbers = _numbers(words.dictionary, *shared.value)[np.asarray(words.indices)]
            kept = numbers >= 0
            # a document's vector: row and number of each term that it has, and how often
            entries, counts = np.unique(rows[kept] << 32 | numbers[kept], return_counts=True)
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], np.int64)
            sums.append((group[entries >> 32] << 32 | entries & 0xFFFFFFFF, counts))
            if sum(len(k) for k, _ in sums) > HELD:
                sums = [added(sums)]
                if len(sums[0][0]) > HELD // 2:
                    yield from out(sums, groups)
                    sums = []
        if sums:
            yield from out(sums, groups)

    return documents.mapInArrow(run, "lang string, source string, number int, count long")


def _counts(documents: DataFrame, least_documents: int) -> DataFrame:
    """lang, source, term, number (of the term) and count, for all kept terms that a source has."""
    spark = documents.sparkSession
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # texts have no empty term, so these rows only keep the vocabulary from being empty, which the fit would refuse
    some = spark.range(least_documents).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_documents), vocabSize=2**31 - 1).fit(_terms(documents).unionByName(some))
    vocabulary = _by_hash(model.vocabulary)
    sums = _summed_vectors(documents, vocabulary).groupBy("lang", "source", "number").agg(F.sum("count").alias("count"))
    known = spark.createDataFrame(pa.table({"number": pa.array(np.arange(len(vocabulary[0])), pa.int32()), "term": vocabulary[0].cast(pa.string())}))
    return sums.join(known, "number").withColumn("term", F.substring_index("term", " ", -1)).where("term != ''")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of ``count``, in billionths, rounded down."""
    above = F.lit(UNIT).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, a, b, value: the summed differences of the shares of two sources, a < b.

    ``shares`` has lang, number, place and share; ``sources`` has lang and
    bases, the shares of a missing term by the place of a source.  A tile
    holds some terms of a language with all their shares.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for k in range(len(batch)):
                lang, base = batch["lang"][k].as_py(), np.asarray(batch["bases"][k].values)
                entries = batch["entries"][k].values
                _, row = np.unique(np.asarray(entries.field("number")), return_inverse=True)
                table = np.tile(base, (row.max() + 1, 1))
                table[row, np.asarray(entries.field("place"))] = np.asarray(entries.field("share"))
                own = sums.setdefault(lang, np.zeros((len(base), len(base)), np.int64))
                for a in range(len(base) - 1):
                    own[a, a + 1 :] += np.abs(table[:, a + 1 :] - table[:, a : a + 1]).sum(0)
        for lang, own in sums.items():
            a, b = np.triu_indices(len(own), 1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(own[a, b])], ["lang", "a", "b", "value"])

    tiles = shares.join(sources, "lang").withColumn("tile", F.floor(F.col("number") * F.size("bases") / TILE))
    tiles = tiles.groupBy("lang", "tile").agg(F.first("bases").alias("bases"), F.collect_list(F.struct("number", "place", "share")).alias("entries"))
    found = tiles.select("lang", "bases", "entries").mapInArrow(run, "lang string, a int, b int, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language in ``documents`` (lang, source, text; null counts as empty).

    Returns lang, source, part, item, value and rank (by falling value).  Part
    ``pair`` has every other source of the language with the sum of all
    differences in share; part ``term`` has the ``top`` terms that the source
    uses more than its language does.  A language without a term in enough
    documents has distances of 0.  An empty table gives no rows.
    """
    counts = staged(_counts(documents, least_documents), "term-counts")
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_lang = counts.groupBy("lang", "number").agg(F.sum("count").alias("all_count"))
    langs = of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_count").alias("all_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(langs, "lang", "left")
    base = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    groups = staged(groups.select("*", base.alias("base"), (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")), "term-sources")

    shares = counts.join(groups.drop("base"), ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    bases = groups.where("terms > 0").groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "base"))), lambda x: x["base"]).alias("bases"))
    apart = _distances(shares.select("lang", "number", "place", "share"), bases)
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = groups.select("lang", "source", "place").join(other, "lang").where("place != other")
    pairs = pairs.withColumns({"a": F.least("place", "other"), "b": F.greatest("place", "other")}).join(apart, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    usual = shares.join(of_lang, ["lang", "number"]).withColumn("usual", _share(F.col("all_count"), F.col("all_total"), F.col("terms")))
    terms = usual.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top))
