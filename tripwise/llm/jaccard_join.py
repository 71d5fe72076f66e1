"""Groups of texts whose sets of word shingles are similar, exactly.

Jaccard distance is a metric, so a few pivots can divide the texts: each pivot
has a region, and texts near the border of two regions go to both.  Unrelated
texts are all at distance 1 from each other, though, so a pivot is only of use
to texts that share something rare with it.  Therefore

1.  texts with equal sets are reduced to one,
2.  each text names the few shingles of which a similar text must share one;
    it takes the rarest, so texts that only share a well-known passage don't meet,
3.  for each such shingle the most typical of its texts is the pivot, and the
    texts that share any of a pivot's shingles form its region,
4.  regions are cut into overlapping windows by set size, and very large ones
    again by the distance to a pivot: by the triangle inequality similar texts
    differ in it by no more than they are apart,
5.  what remains of a region is compared in tiles of bounded size, first by
    outlines of the sets, then by the sets of the texts that are still possible.

Texts close to the same pivot belong together without being compared.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.common import discard, staged
from tripwise.llm.components import connected_components
from tripwise.llm.shingles import mix, shingle_sets
from tripwise.session import ship_by_value

ship_by_value(__name__)

#: A shingle in more than one of so many texts is common.
COMMON_SHARE = 2000
#: Shingles are counted together with all others that begin with the same bits; the counts travel in pieces.
COUNTED_BITS = 22
PIECE = 1 << 16
#: Texts that are looked up by a copy of their ids in each executor; more are shuffled.
BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Sizes:
    """Texts compared in one tile, in a region that is not divided any further, and how often regions are divided."""

    tile: int = 512
    region: int = 4096
    depth: int = 2


#: More than there are steps of set sizes.
STEPS = 1 << 20

#: Sets of this size get outlines with as many places, others with an eighth of them.
LONG_OUTLINE = 1024


def _outline(shingles: np.ndarray) -> bytes:
    """How many shingles, up to 255, begin with each value of their first bits: outlines differ by no more than their sets."""
    bits = 10 if len(shingles) >= LONG_OUTLINE else 7
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).clip(max=255).astype(np.uint8).tobytes()


def _apart(outlines: list[np.ndarray]) -> np.ndarray:
    """The least number of shingles in which each two sets differ, by their outlines."""
    short = np.stack([x if len(x) < LONG_OUTLINE else x.reshape(-1, 8).sum(1).clip(max=255) for x in outlines]).astype(np.int32)
    apart = np.stack([np.abs(short - own).sum(1) for own in short])
    at = np.flatnonzero([len(x) == LONG_OUTLINE for x in outlines])
    if len(at) > 1:
        long = np.stack([outlines[k] for k in at]).astype(np.int32)
        apart[np.ix_(at, at)] = np.stack([np.abs(long - own).sum(1) for own in long])
    return apart


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _set_rows(documents: DataFrame, width: int) -> DataFrame:
    """One row per text with the size, a 128-bit hash and the outline of its set, and rows with the ``counts`` of a partition's shingles by ``piece``."""
    names = ["doc_id", "n", "h1", "h2", "outline", "piece", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = None
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            if not sets:
                continue
            size = np.array([len(s) for s in sets])
            hashes = [np.array([s.sum(dtype=np.uint64) if f is None else f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (None, mix)]
            outlines = pa.array([_outline(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), *map(pa.array, hashes), outlines, pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary())], names)
            own = np.bincount(_bucket(np.concatenate(sets)), minlength=1 << COUNTED_BITS)
            times = own if times is None else times + own
        if times is not None:
            pieces = [zlib.compress(x.astype(np.uint32).tobytes(), 1) for x in times.reshape(-1, PIECE)]
            none = pa.nulls(len(pieces), pa.int64())
            yield pa.RecordBatch.from_arrays([none] * 4 + [pa.nulls(len(pieces), pa.binary()), pa.array(range(len(pieces)), pa.int64()), pa.array(pieces)], names)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, h1 long, h2 long, outline binary, piece long, counts binary")


def _commonness(times: np.ndarray | float) -> np.ndarray:
    """A step of a logarithmic scale for each count."""
    return np.round(8 * np.log2(1.0 + times)).astype(np.uint16)


def _all_counts(rows: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are in all partitions together: a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist()):
                sums.setdefault(piece, np.zeros(PIECE, np.int64))
                sums[piece] += np.frombuffer(zlib.decompress(counts), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array([_commonness(x).tobytes() for x in sums.values()], pa.binary())], ["piece", "counts"])

    found = rows.where("piece is not null").select("piece", "counts").repartition("piece").mapInArrow(run, "piece long, counts binary")
    out = np.zeros(1 << COUNTED_BITS, np.uint16)
    for piece, counts in found.collect():
        out[piece * PIECE : (piece + 1) * PIECE] = np.frombuffer(counts, np.uint16)
    return out


def _needed(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares at least with a similar one."""
    return -(-percent * n // 100)


def _postings(documents: DataFrame, width: int, percent: int, commonness: np.ndarray, common: int) -> DataFrame:
    """(shingle, doc_id, common): of two similar sets, at least one shingle is posted by both.

    All texts post their first shingles in the same order, the rarest first by
    the ``commonness`` of their buckets; from ``common`` on they are marked.
    Of equal sets in a partition one is posted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(commonness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            shingles, owners, often_posted = [np.empty(0, np.uint64)], [], [np.empty(0, bool)]
            for doc_id, own in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width)):
                key = (len(own), own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64))
                if not len(own) or key in met:
                    continue
                met.add(key)
                some = len(own) - _needed(len(own), percent) + 1
                seen = shared.value[_bucket(own)]
                first = np.argsort(seen, kind="stable")[:some]
                shingles.append(own[first])
                often_posted.append(seen[first] >= common)
                owners.append((doc_id, some))
            ids = np.repeat(np.array([d for d, _ in owners], np.int64), [n for _, n in owners])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(ids), pa.array(np.concatenate(often_posted))], ["shingle", "doc_id", "common"])

    return documents.select("doc_id", "text").mapInArrow(run, "shingle long, doc_id long, common boolean")


def _around_pivots(posted: DataFrame) -> DataFrame:
    """(pivot, id, step) for each shingle of ``posted`` (shingle, id, place) that two sets have: the most typical of them is the pivot."""
    pivots = posted.groupBy("shingle").agg(F.max(F.struct("place", "id"))["id"].alias("pivot"), F.min("id").alias("low"), F.max("id").alias("high"))
    return posted.join(pivots.where("low < high").select("shingle", "pivot"), "shingle").select("pivot", "id", (F.col("place") % STEPS).alias("step"))


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """(id, shingles): the sets as binary columns of sorted 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                some = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array([s.tobytes() for s in shingle_sets(some["text"], width)], pa.binary())], ["id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "id long, shingles binary")


def _spanning(near: np.ndarray) -> list[list[tuple[int, int]]]:
    """A tree of links for each connected part, of two rows at least, of a symmetric table of neighbours."""
    trees, free = [], np.ones(len(near), bool)
    for start in range(len(near)):
        if free[start]:
            free[start], edge, tree = False, [start], []
            while edge:
                at = edge.pop()
                new = np.flatnonzero(near[at] & free)
                free[new] = False
                edge += new.tolist()
                tree += [(at, int(k)) for k in new]
            if tree:
                trees.append(tree)
    return trees


def _strangers(labels: np.ndarray) -> np.ndarray:
    """Pairs of different rows whose labels don't connect them already."""
    return ((labels[:, None] != labels) | (labels == -1)) & ~np.eye(len(labels), dtype=bool)


def _links(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar texts of one tile."""
    size = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    kept = times[column] > 1
    row, column = row[kept], np.unique(column[kept], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = (column >= low) & (column < low + 8192)
        held = np.zeros((len(sets), 8192), np.float32)
        held[row[part], column[part] - low] = 1
        both += held @ held.T
    near = (100 * both >= percent * (size[:, None] + size - both)) & _strangers(labels)
    return [(int(ids[a]), int(ids[b])) for tree in _spanning(near) for a, b in tree]


def _by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each tile; tiles lie in one piece but may cross batches."""
    tile, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["tile"] != tile and held:
                yield tile, held
                held = []
            tile = row["tile"]
            held.append(row)
    if held:
        yield tile, held


def _possible(rows: DataFrame, percent: int) -> DataFrame:
    """The ``rows`` (tile, id, label, n, outline) that may have a similar text in their tile, judging by outlines.

    Their new tiles are named after the texts that may be connected, so that
    the same few texts, met in several regions, are compared once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for _, held in _by_tile(batches):
            if len(held) > 1:
                apart = _apart([np.frombuffer(r["outline"], np.uint8) for r in held])
                ids, size, labels = (np.array([r[c] for r in held]) for c in ("id", "n", "label"))
                near = ((100 + percent) * apart <= (100 - percent) * (size[:, None] + size)) & _strangers(labels)
                for tree in _spanning(near):
                    at = np.array([tree[0][0], *(b for _, b in tree)])
                    tile = int(mix(ids[at].astype(np.uint64)).sum(dtype=np.uint64).view(np.int64))
                    out += [(tile, int(ids[k]), int(labels[k])) for k in at]
            if len(out) >= 10_000:
                yield _batch(out, ["tile", "id", "label"])
                out = []
        yield _batch(out, ["tile", "id", "label"])

    found = _together(rows.select("tile", "id", "label", "n", "outline")).mapInArrow(run, "tile long, id long, label long")
    return found.distinct()


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")


def _tile_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each ``tile`` of ``rows`` (tile, id, label, shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in _by_tile(batches):
            if len(held) > 1:
                ids, labels = (np.array([r[c] for r in held]) for c in ("id", "label"))
                yield _batch(_links(ids, labels, [np.frombuffer(r["shingles"], np.uint64) for r in held], percent), ["a", "b"])

    return _together(rows.select("tile", "id", "label", "shingles")).mapInArrow(run, "a long, b long")


def _batch(rows: list[tuple[int, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * len(names))], names)


def _distances(rows: DataFrame) -> DataFrame:
    """``rows`` with the Jaccard ``distance`` of their ``shingles`` and ``pivot_shingles`` in place of these."""
    kept = [c for c in rows.columns if c not in ("shingles", "pivot_shingles")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.empty(len(batch))
            for k, (x, y) in enumerate(zip(batch["shingles"], batch["pivot_shingles"])):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                out[k] = 1 - both / (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(out)], [*kept, "distance"])

    return rows.select(*kept, "shingles", "pivot_shingles").mapInArrow(run, rows.select(*kept).schema.add("distance", "double"))


def _region_links(regions: DataFrame, outlines: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, sizes: Sizes) -> DataFrame:
    """Links between the texts of each region; ``regions`` has region, id, label (-1: none).

    ``outlines`` has id, n, outline; ``sets_of`` gives id and shingles for a table of ids.
    """
    links = []
    reach = (1 - percent / 100) * 1.001  # a little more, against rounding
    for depth in range(sizes.depth + 1):
        count = regions.groupBy("region").agg(F.count("*").alias("size"), F.sum((F.col("label") == -1).cast("long")).alias("outer"), F.max(F.struct(F.col("label") == -1, F.xxhash64("id"), "id"))["id"].alias("pivot"))
        labelled = F.array().cast("array<struct<label:long,n:long>>")
        if depth:
            each = regions.where("label != -1").groupBy("region", "label").agg(F.count("*").alias("n"))
            count = count.join(each.groupBy("region").agg(F.collect_list(F.struct("label", "n")).alias("labelled")), "region", "left")
            labelled = F.coalesce("labelled", labelled)
        count = count.withColumn("labelled", labelled).where("size > 1 and (outer > 0 or size(labelled) > 1)")
        counted = staged(regions.join(count, "region"), "regions")
        large = counted.where(F.col("size") > sizes.region) if depth < sizes.depth else counted.limit(0)
        small = counted.where(F.col("size") <= sizes.region) if depth < sizes.depth else counted
        # each label has blocks of its own, before those of the other texts; they meet all blocks but those of the same label
        in_blocks = lambda groups: F.aggregate(groups, F.lit(0).cast("long"), lambda n, g: n + F.ceil(g["n"] / sizes.tile))
        inner = in_blocks(F.col("labelled"))
        blocks = inner + F.ceil(F.col("outer") / sizes.tile)
        single = F.col("size") <= sizes.tile
        free = F.col("label") == -1
        low = F.when(free, inner).otherwise(in_blocks(F.filter("labelled", lambda g: g["label"] < F.col("label"))))
        high = F.when(free, blocks).otherwise(in_blocks(F.filter("labelled", lambda g: g["label"] <= F.col("label"))))
        block = low + F.pmod(F.xxhash64("id"), high - low)
        every = F.sequence(F.lit(0).cast("long"), blocks - 1)
        meets = F.when(single, F.array(F.lit(0).cast("long"))).when(free, every).otherwise(F.filter(every, lambda other: (other < low) | (other >= high)))
        tiles = small.select("region", "id", "label", F.when(single, F.lit(0).cast("long")).otherwise(block).alias("block"), F.explode(meets).alias("other"))
        tiles = tiles.select(F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("tile"), "id", "label")
        tiles = staged(_possible(tiles.join(outlines, "id"), percent), "tiles")
        if depth == 0:
            sets = sets_of(tiles.select("id").union(large.select("id")).distinct())
        links.append(_tile_links(tiles.join(sets, "id"), percent))
        if depth == sizes.depth or large.isEmpty():
            break
        pivots = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
        near = staged(_distances(large.select("region", "id", "label", "pivot").join(sets, "id").join(pivots, "pivot")), "distances")
        links.append(near.where((F.col("distance") <= 1 - percent / 100 + 1e-12) & (F.col("id") != F.col("pivot"))).select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        ring = F.floor(F.col("distance") / reach)
        label = F.when((F.col("label") == -1) & (F.col("distance") <= 1 - percent / 100 + 1e-12), F.col("pivot")).otherwise(F.col("label"))
        regions = near.select(F.explode(F.array(ring, ring + 1)).alias("ring"), "region", "id", label.alias("label")).select(F.xxhash64("region", "ring").alias("region"), "id", "label")
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80, sizes: Sizes = Sizes()) -> DataFrame:
    """Components of the texts linked by a Jaccard similarity of at least ``percent`` hundredths.

    ``documents`` has doc_id (long, unique) and text.  Returns for every row
    doc_id, n_shingles (distinct runs of ``width`` words) and component_id, the
    smallest doc_id that links lead to.  Texts without words, null ones
    included, are linked with nothing.  Rows without a doc_id are compared with
    nothing and have no row in the result.
    """
    documents = documents.where("doc_id is not null")
    rows = staged(_set_rows(documents, width), "set-rows")
    texts = rows.where("doc_id is not null").select("doc_id", "n", "h1", "h2")
    total, shingles = texts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = int(_commonness(max(3, total / COMMON_SHARE) + 2 * shingles / (1 << COUNTED_BITS)))

    equal = texts.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("id"))
    members = staged(texts.join(equal, ["n", "h1", "h2"], "left").select("doc_id", "n", F.coalesce("id", "doc_id").alias("id")), "members")

    postings = posted = staged(_postings(documents, width, percent, _all_counts(rows), common), "postings")
    # Rows are shuffled by shingle once, for the counts and for the join with them, so the counts name all columns.
    # Common shingles are known to be shared; a few of them may hold most rows, so they are not brought together.
    rare = posted.where("not common and shingle is not null and doc_id is not null").select("shingle", "doc_id").repartition("shingle")
    shared = rare.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("shingle")
    posted = rare.join(shared, "shingle").withColumn("common", F.lit(False)).unionByName(posted.where("common"))
    posted = staged(posted.join(members, "doc_id").select("shingle", "id", "n", "common").distinct(), "shared-postings")
    discard(postings)
    # the original of many copies has no shingles of its own among those it posts
    typical = posted.groupBy("id").agg((F.count("*") / F.max("n")).alias("typical"))
    # similar sets differ in size by no more than the threshold, so they lie in the same or in neighbouring steps
    step = F.floor(F.log("n") / max(1e-3, -math.log(percent / 100) * 1.001))
    placed = posted.join(typical, "id").select("shingle", "id", "common", (F.floor(F.col("typical") * 1_000_000) * STEPS + step).alias("place"))
    placed = placed.where("shingle is not null and id is not null and place is not null")
    near = _around_pivots(placed.where("not common").drop("common").repartition("shingle")).unionByName(_around_pivots(placed.where("common").drop("common"))).distinct()
    regions = near.select(F.explode(F.array("step", F.col("step") + 1)).alias("step"), "pivot", "id").select(F.xxhash64("pivot", "step").alias("region"), "id", F.lit(-1).cast("long").alias("label"))
    regions = staged(regions, "regions")
    discard(posted)
    outlines = rows.where("doc_id is not null").select(F.col("doc_id").alias("id"), "n", "outline")

    def sets_of(ids: DataFrame) -> DataFrame:
        ids = ids.withColumnRenamed("id", "doc_id")
        ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
        return staged(_sets(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi"), width), "sets")

    linked = connected_components(_region_links(regions, outlines, sets_of, percent, sizes))
    return members.join(linked, "id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
