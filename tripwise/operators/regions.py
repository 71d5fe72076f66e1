"""Regions of grid cells that touch, joined tile by tile.

Cells are grouped into square tiles and joined inside each.  Then tiles grow
fourfold, and only cells at the rim of the former tiles can still join two
regions.  So the number of steps depends on the extent of the grid, not on how
long a chain of cells is, and no task sees more than the rims in its tile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import checkpoint_dir, ship_by_value

ship_by_value(__name__)

TILE = 256
GROWTH = 4


def joined(tile: pd.DataFrame) -> pd.DataFrame:
    """Regions of one tile (x, y from 0, region) that belong to another one with a smaller number."""
    names, own = np.unique(tile["region"], return_inverse=True)
    place = (tile["x"].to_numpy() << 32) + tile["y"].to_numpy()
    order = np.argsort(place)
    pairs = []
    for step in (1, (1 << 32) - 1, 1 << 32, (1 << 32) + 1):  # one cell north, and the three to the east
        at = np.minimum(np.searchsorted(place, place + step, sorter=order), len(place) - 1)
        touching = place[order[at]] == place + step
        pairs.append((own[touching], own[order[at[touching]]]))
    a, b = np.concatenate(pairs, axis=1)
    least = np.arange(len(names))
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least != least[least]).any():
            least = least[least]
    moved = least != np.arange(len(names))
    return pd.DataFrame({"region": names[moved], "into": names[least[moved]]})


def touching_regions(cells: DataFrame, tile: int = TILE) -> DataFrame:
    """``cells`` (x, y: whole numbers, each cell once) with ``region``, equal for cells that touch at a side or corner.

    Cells are also connected through others, however long the chain.
    """
    checkpoint_dir(cells.sparkSession)
    west, east, south, north = cells.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if west is None:
        return cells.select("x", "y", F.lit(0).cast("long").alias("region"))
    x, y = F.col("x").cast("long") - west, F.col("y").cast("long") - south
    regions = cells.select("x", "y", (x * (north - south + 1) + y).alias("region"))
    done = 1
    while True:
        rim = (x % done).isin(0, done - 1) | (y % done).isin(0, done - 1)
        tiles = regions.where(rim).select(x.alias("x"), y.alias("y"), "region").groupBy(F.floor(F.col("x") / tile), F.floor(F.col("y") / tile))
        moved = tiles.applyInPandas(joined, "region long, into long")
        regions = regions.join(moved, "region", "left").select("x", "y", F.coalesce("into", "region").alias("region")).checkpoint()
        if tile > max(east - west, north - south):
            return regions
        done, tile = tile, tile * GROWTH
