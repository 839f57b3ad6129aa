"""Cells of donors that point in similar directions, with bounds on what each can offer.

Unit vectors are split again and again at the median of their widest coordinate, which
leaves cells of about equal size that don't overlap. A cell's box holds the least and the
greatest value of every coordinate among its donors. The distance from a row's unit vector to
the box bounds the distance to each donor inside, and so its cosine: |u - v|² = 2 - 2 cos. Boxes
of whole branches lead to the cells near a row without a look at all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Donors that a cell should hold, and about the most cells of all groups together. Their splits
# are learned from about SAMPLE_PER_CELL donors for each cell, so half a million at most.
CELL_DONORS = 2048
MOST_CELLS = 1 << 15
SAMPLE_PER_CELL = 16
# Covers the tie margin of 1e-12 in the cosine and rounding.
SLACK = 1e-11
# Distances from rows to boxes that are held at a time.
AT_ONCE = 1 << 20
# The cell of all rows whose group is too small to be split.
WHOLE = -1


@dataclass
class Cells:
    """A complete binary tree: node i goes on to 2i + 1 up to its threshold, else to 2i + 2."""

    dims: np.ndarray
    thresholds: np.ndarray
    depth: int

    def of(self, units: np.ndarray) -> np.ndarray:
        node = np.zeros(len(units), np.int64)
        for _ in range(self.depth):
            right = units[np.arange(len(units)), self.dims[node]] > self.thresholds[node]
            node = 2 * node + 1 + right
        return (node - len(self.dims)).astype(np.int32)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms == 0, 1.0, norms)[:, None]


def split_cells(units: np.ndarray, depth: int) -> Cells:
    """Learn ``depth`` levels of splits; a set that can't be split stays in the left branch."""
    nodes = (1 << depth) - 1
    cells = Cells(np.zeros(nodes, np.int64), np.full(nodes, np.inf), depth)
    parts = [units]
    for node in range(nodes):
        part = parts[node]
        parts[node] = None
        right = np.zeros(len(part), bool)
        if len(part) > 1:
            dim = int(np.argmax(np.subtract(*np.quantile(part, [0.95, 0.05], axis=0))))
            middle = np.median(part[:, dim])
            right = part[:, dim] > middle
            if right.any():
                cells.dims[node], cells.thresholds[node] = dim, middle
        parts += [part[~right], part[right]]
    return cells


def _by_group(rows: pd.DataFrame, groups: list[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each group's values and the positions of its rows."""
    if not groups:
        yield (), np.arange(len(rows))
        return
    for _, part in rows[groups].reset_index(drop=True).groupby(groups, sort=False):
        yield tuple(part.iloc[0].tolist()), part.index.to_numpy()


def learn_cells(donors: DataFrame, names: list[str], groups: list[str],
                cell_donors: int = CELL_DONORS) -> dict[tuple, Cells]:
    """Cells for each group of at least two cells' donors, by the group's values.

    Splits are learned from an evenly spread sample of bounded size. Every donor gets a cell.
    """
    sizes = donors.groupBy(*groups).agg(F.count("*").alias("_n"))
    cell_donors = max(cell_donors, (sizes.agg(F.sum("_n")).first()[0] or 0) // MOST_CELLS)
    large = {tuple(r)[:-1]: r["_n"] for r in sizes.where(F.col("_n") >= 2 * cell_donors).collect()}
    if not large:
        return {}
    step = max(1, cell_donors // SAMPLE_PER_CELL)
    sample = donors.where(F.pmod(F.xxhash64("row_id"), F.lit(step)) == 0).select(*groups, *names).toPandas()
    units = unit_vectors(sample[names].to_numpy(np.float64))
    return {group: split_cells(units[at], int(large[group] // cell_donors).bit_length() - 1)
            for group, at in _by_group(sample, groups) if group in large}


def cell_of(cells: dict[tuple, Cells], names: list[str], groups: list[str]) -> Column:
    """The cell of its group that a row's vector falls into, or WHOLE if the group has none."""
    @F.pandas_udf("int")
    def place(rows: pd.DataFrame) -> pd.Series:
        found = np.full(len(rows), WHOLE, np.int32)
        units = unit_vectors(rows[names].to_numpy(np.float64))
        for group, at in _by_group(rows, groups):
            if group in cells:
                found[at] = cells[group].of(units[at])
        return pd.Series(found)

    return place(F.struct(*names, *groups))


class Boxes:
    """Bounds of the unit vectors in the cells of one group, and in each branch of its tree."""

    def __init__(self, depth: int, cells: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.n_cells = 1 << depth
        lows, highs = np.full((self.n_cells, low.shape[1]), np.inf), np.full((self.n_cells, low.shape[1]), -np.inf)
        lows[cells], highs[cells] = low, high
        self.levels = [(lows, highs)]
        for _ in range(depth):
            lows, highs = np.minimum(lows[::2], lows[1::2]), np.maximum(highs[::2], highs[1::2])
            self.levels.insert(0, (lows, highs))

    def within(self, units: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector and a cell whose squared distance is at most the vector's ``reach``.

        Goes down the tree and leaves out branches that are too far away.
        """
        row, cell = np.arange(len(units)), np.zeros(len(units), np.int64)
        for low, high in self.levels[1:]:
            row, cell = np.repeat(row, 2), np.repeat(2 * cell, 2)
            cell[1::2] += 1
            u = units[row]
            gap = np.maximum(np.maximum(low[cell] - u, u - high[cell]), 0.0)
            near = np.einsum("ij,ij->i", gap, gap) <= reach[row]
            row, cell = row[near], cell[near]
        return row, cell


def cell_boxes(donors: DataFrame, cells: dict[tuple, Cells], names: list[str], groups: list[str]) -> dict[tuple, Boxes]:
    """Bounds of the unit vectors in each cell, about MOST_CELLS in all."""
    norm = F.sqrt(sum((F.col(n) * F.col(n) for n in names[1:]), F.col(names[0]) * F.col(names[0])))
    units = [F.when(norm == 0, 0.0).otherwise(F.col(n) / norm) for n in names]
    found = donors.where(F.col("_cell") != WHOLE).groupBy(*groups, "_cell").agg(
        *[F.min(u).alias(f"lo_{n}") for u, n in zip(units, names)],
        *[F.max(u).alias(f"hi_{n}") for u, n in zip(units, names)]).toPandas()
    ids = found["_cell"].to_numpy()
    low, high = (found[[f"{side}_{n}" for n in names]].to_numpy(np.float64) for side in ("lo", "hi"))
    return {group: Boxes(cells[group].depth, ids[at], low[at], high[at]) for group, at in _by_group(found, groups)}


def promising_cells(rows: DataFrame, names: list[str], groups: list[str], boxes: dict[tuple, Boxes]) -> DataFrame:
    """Each row once for every further cell that may hold a donor as similar as the best so far.

    ``rows`` has row_id, the vector, its own ``_cell`` and ``similarity``, the best found there
    (-1 if that cell is empty). The result has the same columns, with the other ``_cell``.
    Where ``groups`` names columns, only cells of a row's own group count.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit_vectors(batch[names].to_numpy(np.float64))
            reach = 2 - 2 * batch["similarity"].to_numpy() + SLACK
            own = batch["_cell"].to_numpy()
            for group, members in _by_group(batch, groups):
                if group not in boxes:
                    continue
                step = max(1, AT_ONCE // boxes[group].n_cells)
                for start in range(0, len(members), step):
                    at = members[start:start + step]
                    row, cell = boxes[group].within(units[at], reach[at])
                    row, cell = at[row], cell.astype(np.int32)
                    other = cell != own[row]
                    yield batch[["row_id", *groups, *names, "similarity"]].iloc[row[other]].assign(_cell=cell[other])

    kept = rows.select("row_id", *groups, *names, "similarity", "_cell")
    return kept.mapInPandas(run, kept.schema)
