"""The nearest other members of a group, by distance in a few number columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import reliable_checkpoint

#: A group is cut into at most SLABS parts along each column, so that a cell holds about CELL_PLACES places.
SLABS, CELL_PLACES = 32, 2_000
#: Distances less than this apart are ties.
TIE = 1e-9


def _distances(asked: np.ndarray, places: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """All distances from ``asked`` to ``places``, some rows at a time."""
    step = max(1, 4_000_000 // places.size)
    for start in range(0, len(asked), step):
        rows = slice(start, start + step)
        yield rows, np.sqrt(((asked[rows, None] - places) ** 2).sum(axis=2))


def _points(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=float)


def _cells(places: DataFrame, group: str, n_columns: int) -> DataFrame:
    """Number the cells of each group, cut into equal shares along one column after the other."""
    slabs = F.least(F.lit(SLABS), F.ceil(F.pow(F.count("*") / CELL_PLACES, F.lit(1 / n_columns))))
    cells = places.join(places.groupBy(group).agg(slabs.alias("slabs")), group).withColumn("cell", F.lit(0))
    for axis in range(n_columns):
        value = F.col("at")[axis]
        splits = cells.groupBy(group, "cell").agg(
            F.percentile_approx(value, [i / SLABS for i in range(1, SLABS)], 1_000).alias("splits"))
        share = F.size(F.filter("splits", lambda s: s < F.col("at")[axis]))
        cells = reliable_checkpoint(cells.join(splits, [group, "cell"]).withColumn(
            "cell", (F.col("cell") * SLABS + F.floor(share * F.col("slabs") / SLABS)).cast("int")).drop("splits"))
    return cells.drop("slabs")


def _gap(low: str, high: str, other_low: str, other_high: str, n_columns: int) -> Column:
    """The distance between two boxes; a point is a box whose corners are equal."""
    sides = [F.greatest(F.lit(0.0), F.col(other_low)[i] - F.col(high)[i], F.col(low)[i] - F.col(other_high)[i])
             for i in range(n_columns)]
    return F.sqrt(sum((s * s for s in sides[1:]), sides[0] * sides[0]))


def nearest_in_group(rows: DataFrame, group: str, name: str, columns: list[str], k: int = 5) -> DataFrame:
    """The ``k`` nearest others of each row within its group: group, name, position, other, distance.

    ``rows`` has one row for each group and name. Positions count from 1 by Euclidean
    distance over ``columns``; distances less than 1e-9 apart are ties, won by the smaller
    name. Groups with fewer others give all of them. Rows with a missing group, name or
    value take no part.

    Rows with equal values share one place, which keeps its ``k + 1`` smallest names. Places
    are dealt to cells of near ones. A search of its own cell tells each place how far its
    neighbours can be, and only cells within that distance are searched for them. So the
    work follows the number of rows, not its square, and no task holds more than a cell and
    the places near it.
    """
    n_columns = len(columns)
    members = reliable_checkpoint(rows.dropna(subset=[group, name, *columns]).select(
        group, name, F.array(*[F.col(c).cast("double") for c in columns]).alias("at")))
    in_place = Window.partitionBy(group, "at").orderBy(name)
    places = reliable_checkpoint(
        members.withColumn("_n", F.row_number().over(in_place)).where(F.col("_n") <= k + 1)
        .groupBy(group, "at").agg(F.collect_list(name).alias("names")))
    cells = _cells(places, group, n_columns)
    kind = dict(members.dtypes)

    def reach(cell: pd.DataFrame) -> pd.DataFrame:
        at, sizes = _points(cell["at"]), cell["names"].map(len).to_numpy()
        radius = np.full(len(at), np.inf)
        for rows, far in _distances(at, at):
            near = np.argsort(far, axis=1, kind="stable")[:, :k + 1]
            enough = np.cumsum(sizes[near], axis=1) > k
            last = np.take_along_axis(far, near, axis=1)[np.arange(len(near)), enough.argmax(axis=1)]
            radius[rows] = np.where(enough.any(axis=1), last, np.inf)
        return cell[[group, "cell", "at"]].assign(radius=radius)

    asked = reliable_checkpoint(cells.groupBy(group, "cell").applyInPandas(
        reach, f"`{group}` {kind[group]}, cell int, at array<double>, radius double"))
    boxes = cells.join(asked, [group, "cell", "at"]).groupBy(group, "cell").agg(
        F.array(*[F.min(F.col("at")[i]) for i in range(n_columns)]).alias("low"),
        F.array(*[F.max(F.col("at")[i]) for i in range(n_columns)]).alias("high"), F.max("radius").alias("most"))
    boxes = reliable_checkpoint(boxes)
    others = boxes.select(group, F.col("cell").alias("to"), F.col("low").alias("to_low"), F.col("high").alias("to_high"))
    close = boxes.join(others, group).where(
        _gap("low", "high", "to_low", "to_high", n_columns) <= F.col("most") + TIE).select(
        group, "cell", "to", "to_low", "to_high")
    visits = asked.join(close, [group, "cell"]).where(
        _gap("at", "at", "to_low", "to_high", n_columns) <= F.col("radius") + TIE)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["names"].isna()
        guests, hosts = cell[asks], cell[~asks]
        found = []
        for rows, far in _distances(_points(guests["at"]), _points(hosts["at"])):
            part = guests.iloc[rows]
            i, j = np.nonzero(far <= part["radius"].to_numpy()[:, None] + TIE)
            found.append(pd.DataFrame({group: part[group].to_numpy()[i], "at": part["at"].to_numpy()[i],
                                       "names": hosts["names"].to_numpy()[j], "distance": far[i, j]}))
        return pd.concat(found)

    no_names = F.lit(None).cast(f"array<{kind[name]}>").alias("names")
    met = visits.select(group, F.col("to").alias("cell"), "at", "radius", no_names).union(
        cells.select(group, "cell", "at", F.lit(None).cast("double"), "names"))
    found = met.groupBy(group, "cell").applyInPandas(
        search, f"`{group}` {kind[group]}, at array<double>, names array<{kind[name]}>, distance double")

    by_distance = Window.partitionBy(group, "at").orderBy("distance")
    named = found.select(group, "at", "distance", F.explode("names").alias("other"))
    starts = F.coalesce(F.col("distance") - F.lag("distance").over(by_distance) >= TIE, F.lit(False)).cast("int")
    ranked = (named.withColumn("_starts", starts).withColumn("_tie", F.sum("_starts").over(by_distance))
              .withColumn("_n", F.row_number().over(Window.partitionBy(group, "at").orderBy("_tie", "other")))
              .where(F.col("_n") <= k + 1))
    listed = ranked.groupBy(group, "at").agg(F.sort_array(F.collect_list(F.struct("_n", "other", "distance"))).alias("near"))
    own = F.slice(F.filter("near", lambda x: x["other"] != F.col(name)), 1, k)
    return (members.join(listed, [group, "at"]).select(group, name, F.posexplode(own).alias("_i", "_near"))
            .select(group, name, (F.col("_i") + 1).alias("position"), F.col("_near.other").alias("other"),
                    F.col("_near.distance").alias("distance")))
