"""Zones of unsafe places equal a plain search over all cells; all positions are made up."""

import random

import pytest

from tripwise.operators.regions import touching_regions
from tripwise.plans import danger_zones
from tripwise.sources import load


def _regions(cells):
    left, found = set(cells), []
    while left:
        reached, region = [left.pop()], set()
        while reached:
            x, y = reached.pop()
            region.add((x, y))
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            reached += near
        found.append(frozenset(region))
    return set(found)


def _check(spark, cells, tile):
    rows = touching_regions(spark.createDataFrame(sorted(cells), "x long, y long"), tile).collect()
    assert sorted((r["x"], r["y"]) for r in rows) == sorted(cells)
    found = {}
    for r in rows:
        found.setdefault(r["region"], set()).add((r["x"], r["y"]))
    assert {frozenset(f) for f in found.values()} == _regions(cells)


def test_regions_across_tiles(spark):
    rng = random.Random(4)
    _check(spark, {(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(2300)}, 4)


def test_a_long_winding_chain_is_one_region(spark):
    chain = {(x, y) for x in range(0, 40, 2) for y in range(40)} | {(x, 39 if x % 4 == 1 else 0) for x in range(1, 39, 2)}
    _check(spark, chain | {(100, 100)}, 4)


def test_no_cells(spark):
    assert touching_regions(spark.createDataFrame([], "x long, y long")).count() == 0


def test_no_rows(spark, sf001, tmp_path):
    load(spark, sf001, "telemetry").limit(0).write.parquet(f"{tmp_path}/telemetry.parquet")
    assert danger_zones.danger_zones(spark, str(tmp_path)).count() == 0
