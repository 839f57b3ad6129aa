"""Cosine nearest-donor search and donor repair.

Rows with an invalid cell ("dirty" rows) are repaired from the most similar row
without one (a "donor"). Similarity is the cosine of the rows' encoded vectors,
with -1 in invalid cells; a zero vector scores 0 against everything.

Donors lie in cells of similar direction; each large group given by the caller has its
own. A dirty row meets the donors of its own cell first, and then only those of cells
whose bound can beat the best it has found, so the pairs compared grow with the rows and
not with their square. Within a cell or a small group, work is cut into tiles: dirty rows
are hashed into ``I`` blocks and donors into ``J`` blocks, sized from the row counts, and
each side is replicated across the other's blocks. Each tile is one pandas task that
multiplies unit vectors in bounded chunks and keeps, per dirty row, only the donors within
a hair of its best score; those few candidates are rescored with the exact formula
(fixed summation order) and the final pick happens in Spark. Memory per task is
bounded by the block sizes, never by the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.functions.validity import any_true
from rankwise.operators.donor_cells import CELL_DONORS, WHOLE, cell_boxes, cell_of, learn_cells, promising_cells
from rankwise.session import stored
from rankwise.spec import VECTOR_COLUMNS

# Two scores closer than this are a tie, won by the smaller donor key.
TIE_EPS = 1e-12
# Extra slack for the blocked matrix product before exact rescoring.
SHORTLIST_SLACK = 1e-12
DIRTY_BLOCK = 2048
DONOR_BLOCK = 16384
# Scores that a task holds at a time; so few stay in a CPU's cache.
CHUNK = 1 << 18
# Pairs that a task compares at least, and those that make its fixed costs small. Small searches
# use the lower number, so that every core has work.
TASK_PAIRS, LARGE_TASK_PAIRS = 16_000_000, 160_000_000
MAX_TILE_TASKS = 20_000
MAX_BROADCAST_GROUPS = 100_000

PAIR_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("donor_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
])


def vector_names(cols: list[str] = VECTOR_COLUMNS) -> list[str]:
    return [f"v_{c}" for c in cols]


def with_vector(df: DataFrame, cols: list[str] = VECTOR_COLUMNS, sentinel=-1.0) -> DataFrame:
    """Add v_<col>: the column as double, with ``sentinel`` (0 if None) in invalid cells."""
    fill = 0.0 if sentinel is None else float(sentinel)
    return df.withColumns({
        f"v_{c}": F.when(F.col(f"bad_{c}"), F.lit(fill)).otherwise(F.col(c).cast("double"))
        for c in cols
    })


def exact_similarity(left: str, right: str, cols: list[str] = VECTOR_COLUMNS):
    """Cosine of two vectors held in columns ``{left}v_*`` and ``{right}v_*``.

    Dot products and squared norms are summed left to right in column order, so the
    value is bit-for-bit repeatable; 0 when either norm is 0.
    """
    names = vector_names(cols)
    dot = None
    na = None
    nb = None
    for n in names:
        a, b = F.col(f"{left}{n}"), F.col(f"{right}{n}")
        dot = a * b if dot is None else dot + a * b
        na = a * a if na is None else na + a * a
        nb = b * b if nb is None else nb + b * b
    denom = F.sqrt(na) * F.sqrt(nb)
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot / denom)


def _exact_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine, summed left to right like ``exact_similarity``."""
    dot = a[:, 0] * b[:, 0]
    na = a[:, 0] * a[:, 0]
    nb = b[:, 0] * b[:, 0]
    for k in range(1, a.shape[1]):
        dot = dot + a[:, k] * b[:, k]
        na = na + a[:, k] * a[:, k]
        nb = nb + b[:, k] * b[:, k]
    denom = np.sqrt(na) * np.sqrt(nb)
    with np.errstate(invalid="ignore", divide="ignore"):
        out = np.where(denom == 0, 0.0, dot / np.where(denom == 0, 1.0, denom))
    return out


def _tile_shortlist(names: list[str], approximate: bool = False, known: bool = False):
    """Tile task.

    Exact mode ranks by a product of unit vectors, whose error is far below SHORTLIST_SLACK.
    Donors within a hair of the row's best are scored again exactly (fixed summation order)
    and leave the tile. Many donors of a large table are closer together than single
    precision can tell. Approximate mode uses it and keeps its winner only. If ``known``, the
    rows come with the best ``similarity`` found elsewhere, and donors that can't match it are left out.
    """
    def run(dirty: pd.DataFrame | pa.Table, donors: pd.DataFrame | pa.Table) -> pd.DataFrame:
        if not len(dirty) or not len(donors):
            return pd.DataFrame({"row_id": pd.Series([], dtype="int64"),
                                 "donor_id": pd.Series([], dtype="int64"),
                                 "similarity": pd.Series([], dtype="float64")})
        d, c = (np.column_stack([np.asarray(side[n], np.float64) for n in names]) for side in (dirty, donors))
        d_ids, c_ids = (np.asarray(side["row_id"], np.int64) for side in (dirty, donors))
        dn = np.sqrt(np.einsum("ij,ij->i", d, d))
        cn = np.sqrt(np.einsum("ij,ij->i", c, c))
        kind = np.float32 if approximate else np.float64
        du = (d / np.where(dn == 0, 1.0, dn)[:, None]).astype(kind)
        cu_t = np.ascontiguousarray((c / np.where(cn == 0, 1.0, cn)[:, None]).astype(kind).T)
        c_rank = np.argsort(np.argsort(c_ids))
        least = np.full(len(d), -np.inf)
        if known:
            least = np.asarray(dirty["similarity"], np.float64) - (TIE_EPS + SHORTLIST_SLACK)
        out_r, out_c = [], []
        step = max(1, CHUNK // len(c))
        for start in range(0, len(d), step):
            s = du[start:start + step] @ cu_t
            if approximate:
                k = s.argmax(axis=1)
                r = np.arange(len(k))
            else:
                best = s.max(axis=1)
                hopeful = np.flatnonzero(best >= least[start:start + step])
                near = s[hopeful] >= (best[hopeful] - (TIE_EPS + SHORTLIST_SLACK))[:, None]
                r, k = np.divmod(np.flatnonzero(near), len(c))
                r = hopeful[r]
                exact = _exact_rows(d[r + start], c[k])
                top = np.full(len(s), -np.inf)
                np.maximum.at(top, r, exact)
                keep = exact >= top[r] - (TIE_EPS + SHORTLIST_SLACK)
                r, k, exact = r[keep], k[keep], exact[keep]
                # Whatever ties in the end, a donor can't win beside a more similar one of smaller id.
                order = np.lexsort((c_rank[k], -exact, r))
                r, k = r[order], k[order]
                place = c_rank[k] - r * len(c)
                first = np.ones(len(r), bool)
                first[1:] = place[1:] < np.minimum.accumulate(place)[:-1]
                r, k = r[first], k[first]
            out_r.append(r + start)
            out_c.append(k)
        r = np.concatenate(out_r)
        k = np.concatenate(out_c)
        sim = _exact_rows(d[r], c[k])
        return pd.DataFrame({"row_id": d_ids[r], "donor_id": c_ids[k], "similarity": sim})
    return run


def _tile_task(names: list[str], approximate: bool, known: bool):
    """``_tile_shortlist`` over Arrow tables. There are thousands of tiles, and making data frames takes longer
    than comparing the rows of most."""
    shortlist = _tile_shortlist(names, approximate, known)

    def run(dirty: pa.Table, donors: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(shortlist(dirty, donors), preserve_index=False)
    return run


def _norm_sq(cols: list[str]):
    total = None
    for n in vector_names(cols):
        total = F.col(n) * F.col(n) if total is None else total + F.col(n) * F.col(n)
    return total


def _block_plan(dirty: DataFrame, donors: DataFrame, groups: list[str],
                dirty_block: int, donor_block: int) -> DataFrame:
    """Per group: number of dirty blocks I and donor blocks J, and of pairs to compare."""
    nd = dirty.groupBy(*groups).agg(F.count("*").alias("_nd"))
    nc = donors.groupBy(*groups).agg(F.count("*").alias("_nc"))
    plan = nd.join(nc, groups)
    return plan.select(
        *groups, (F.col("_nd") * F.col("_nc")).alias("_pairs"),
        F.greatest(F.lit(1), F.ceil(F.col("_nd") / dirty_block)).cast("int").alias("_I"),
        F.greatest(F.lit(1), F.ceil(F.col("_nc") / donor_block)).cast("int").alias("_J"),
    )


def pick_best(candidates: DataFrame, eps: float = TIE_EPS) -> DataFrame:
    """From (row_id, donor_id, similarity) candidates keep one per row_id.

    The highest similarity wins; scores within ``eps`` of it tie and the smallest
    donor_id among them wins.
    """
    w = Window.partitionBy("row_id")
    tied = (candidates.withColumn("_best", F.max("similarity").over(w))
            .where(F.col("similarity") >= F.col("_best") - F.lit(eps)))
    return (tied.groupBy("row_id")
            .agg(F.min(F.struct("donor_id", "similarity")).alias("_m"))
            .select("row_id", "_m.donor_id", "_m.similarity"))


def task_count(tiles: int, pairs: int, cores: int) -> int:
    """Tasks for a search: four for each core, or more if they would pass LARGE_TASK_PAIRS."""
    wanted = max(4 * cores, -(-pairs // LARGE_TASK_PAIRS))
    return max(1, min(tiles, wanted, -(-pairs // TASK_PAIRS), MAX_TILE_TASKS))


def _search_groups(d: DataFrame, c: DataFrame, gcols: list[str], names: list[str], dirty_block: int,
                   donor_block: int, approximate: bool) -> DataFrame:
    """Compare every row with all donors of its group, in tiles, and keep the best of each tile.

    If ``d`` has ``similarity``, the best found elsewhere, donors that can't match it are left out.
    """
    known = ["similarity"] if "similarity" in d.columns else []
    plan = _block_plan(d, c, gcols, dirty_block, donor_block)
    stats = plan.agg(F.count("*").alias("groups"),
                     F.sum(F.col("_I") * F.col("_J")).alias("tiles"), F.sum("_pairs").alias("pairs")).first()
    plan = plan.drop("_pairs")
    # One plan row per group; broadcast it only while the group count is small.
    if (stats["groups"] or 0) <= MAX_BROADCAST_GROUPS:
        plan = F.broadcast(plan)
    d_rep = (d.join(plan, gcols)
             .withColumn("_i", F.pmod(F.xxhash64("row_id"), F.col("_I")).cast("int"))
             .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_J") - 1))))
    c_rep = (c.join(plan, gcols)
             .withColumn("_j", F.pmod(F.xxhash64("row_id"), F.col("_J")).cast("int"))
             .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_I") - 1))))
    keys = [*gcols, "_i", "_j"]
    # Tiles have small inputs for their work, so adaptive coalescing would serialize them. Both sides share this
    # partitioning, so the co-group adds no further shuffle.
    parts = task_count(stats["tiles"] or 1, stats["pairs"] or 1, d.sparkSession.sparkContext.defaultParallelism)
    d_rep = d_rep.select(*keys, "row_id", *names, *known).repartition(parts, *keys)
    c_rep = c_rep.select(*keys, "row_id", *names).repartition(parts, *keys)
    return (d_rep.groupBy(*keys).cogroup(c_rep.groupBy(*keys))
            .applyInArrow(_tile_task(names, approximate, bool(known)), PAIR_SCHEMA))


def _search_cells(d: DataFrame, c: DataFrame, gcols: list[str], cell_donors: int, names: list[str],
                  dirty_block: int, donor_block: int, approximate: bool) -> DataFrame:
    """Search each row's own cell of donors first, then those cells whose bound can beat what it found."""
    cells = learn_cells(c, names, gcols, cell_donors)
    place = cell_of(cells, names, gcols) if cells else F.lit(WHOLE)
    d = stored(d.select("row_id", *gcols, *names, place.alias("_cell")))
    c = stored(c.select("row_id", *gcols, *names, place.alias("_cell")))
    sizes = ([*gcols, "_cell"], names, dirty_block, donor_block, approximate)
    first = stored(_search_groups(d, c, *sizes))
    if not cells:
        return pick_best(first)
    best = first.groupBy("row_id").agg(F.max("similarity").alias("similarity"))
    split = d.where(F.col("_cell") != WHOLE).join(best, "row_id", "left").fillna(-1.0, ["similarity"])
    rest = stored(promising_cells(split, names, gcols, cell_boxes(c, cells, names, gcols)))
    return pick_best(first.unionByName(_search_groups(rest, c, *sizes)))


def nearest_donor(dirty: DataFrame, donors: DataFrame, cols: list[str] = VECTOR_COLUMNS,
                  block_by: list[str] | None = None, dirty_block: int = DIRTY_BLOCK,
                  donor_block: int = DONOR_BLOCK, approximate: bool = False,
                  cell_donors: int = CELL_DONORS) -> DataFrame:
    """Exact most-similar donor for every dirty row: (row_id, donor_id, similarity).

    ``dirty`` and ``donors`` hold ``row_id`` and the v_<col> vector columns (plus any
    ``block_by`` columns). With ``block_by``, donors are searched only within the
    dirty row's group; rows whose group has no donor (or is NULL) get no row. Donors are
    searched through cells of about ``cell_donors``; groups of fewer than two cells as a whole.

    ``approximate=True`` ranks donors in single precision and skips the tie
    shortlist: about twice as fast, with a similarity loss around 1e-6. The
    reported similarity is still the exact cosine of the chosen pair.
    """
    names = vector_names(cols)
    gcols = list(block_by or [])
    # Both sides usually come from one table; fresh column identities keep the
    # co-grouping unambiguous.
    d = dirty.select("row_id", *gcols, *names)
    d = d.toDF(*d.columns)
    c = donors.select("row_id", *gcols, *names)
    c = c.toDF(*c.columns)
    if gcols:
        grouped = ~any_true([F.col(g).isNull() for g in gcols])
        d, c = d.where(grouped), c.where(grouped)
    # Identical donor vectors score identically; the smallest key would win anyway.
    c = stored(c.groupBy(*gcols, *names).agg(F.min("row_id").alias("row_id")))
    zero = _norm_sq(cols) == 0
    best = _search_cells(d.where(~zero), c, gcols, cell_donors, names, dirty_block, donor_block, approximate)

    # A zero vector scores 0 against every donor, so the smallest donor key wins.
    first = c.groupBy(*gcols).agg(F.min("row_id").alias("donor_id")).where("donor_id is not null")
    d_zero = d.where(zero)
    zero_best = ((d_zero.join(first, gcols) if gcols else d_zero.crossJoin(F.broadcast(first)))  # one row
                 .select("row_id", "donor_id", F.lit(0.0).alias("similarity")))
    return best.unionByName(zero_best)


def cosine_pairs(dirty: DataFrame, donors: DataFrame, cols: list[str] = VECTOR_COLUMNS,
                 dirty_block: int = DIRTY_BLOCK, donor_block: int = DONOR_BLOCK) -> DataFrame:
    """Every (dirty row, donor) pair with its exact cosine similarity.

    The output has (dirty rows) x (donors) rows by definition. Both sides are cut into blocks
    once, and each task pairs one block with another, so no row is written more than once.
    """
    names = vector_names(cols)

    def blocks(rows: DataFrame, key: str, side: str, size: int) -> DataFrame:
        columns = [F.col("row_id").alias(key), *[F.col(n).alias(f"{side}{n}") for n in names]]
        return rows.select(*columns).repartition(max(1, math.ceil(rows.count() / size)))

    pairs = blocks(dirty, "row_id", "d_", dirty_block).crossJoin(blocks(donors, "donor_id", "c_", donor_block))
    return pairs.select("row_id", "donor_id", exact_similarity("d_", "c_", cols).alias("similarity"))
