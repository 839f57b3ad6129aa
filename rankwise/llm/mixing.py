"""Mix sources to target weights along a training curriculum."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.joins import join_lookup
from rankwise.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to the sources in turn, and how each source's weight moves over the run:
#: relative levels at evenly spaced times from the first to the last training step.
WEIGHTS = (5.0, 2.0, 1.0)
SCHEDULES = ((1.0, 1.0, 2.0), (1.0, 1.0), (2.0, 1.0, 1.0))


def word_count(text: str) -> Column:
    """Number of words in a text column; null counts as 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def time_of_demand(share: Column, levels: tuple[float, ...]) -> Column:
    """When, from 0 to 1, a source with this weight schedule has used up ``share`` of its words.

    The weight runs in straight lines between ``levels``; its integral is the demand so
    far, and each line's part of the integral is inverted by the quadratic formula.
    """
    steps = len(levels) - 1
    areas = [(a + b) / 2 for a, b in zip(levels, levels[1:])]
    begins = [0.0, *accumulate(areas)]
    time = None
    for i in range(steps):
        need = F.greatest(share * begins[-1] - begins[i], F.lit(0.0))
        root = F.sqrt(F.greatest(levels[i] ** 2 + 2 * (levels[i + 1] - levels[i]) * need, F.lit(0.0)))
        part = F.when(need > 0, 2 * need / (levels[i] + root)).otherwise(0.0)
        here = (i + F.least(part, F.lit(1.0))) / steps
        time = here if time is None else F.when(share * begins[-1] >= begins[i], here).otherwise(time)
    return time


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: source, source_size, turn, target.

    ``sizes`` has one row for each source: source, source_size. Sources in code-point
    order, null last, get the weights in turn and share ``budget`` times all words. No
    target exceeds ``most`` times its source; what is over goes to the others by weight.
    The common words-per-weight level that settles this is the largest one found when
    sources are filled in order of how soon they are full.
    """
    everyone = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = sizes.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1)).withColumn(
        "full", most * F.col("source_size"))
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source"))
    filled = F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (budget * F.sum("source_size").over(everyone) - filled) / left
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least("full", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_size", "turn", "target"))


def mix(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS,
        schedules: tuple[tuple[float, ...], ...] = SCHEDULES, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide how many words of each document a training run takes, and when.

    ``rows`` needs source and size (words, long) and may carry any other columns. Adds
    source_size, target (words wanted from the source), taken (words taken from this row,
    repeats counted) and positions: for each time the row is used, its place in the run
    from 0 to 1. A source is read in a fixed shuffled order, again from the start when it
    is used up, until its target is met to the word; so the last document may give only
    its leading words. Rows of size 0 and rows beyond the target have no positions.

    A row's place in its source is the words of all earlier hashed buckets plus those
    before it in its own bucket. The buckets grow in number as the square root of the
    rows, so that neither one bucket nor one source's list of buckets is ever large, even
    if one source holds most rows. Null sources form one source. Equal rows are used one
    after another.
    """
    draw = F.xxhash64(*rows.columns)
    buckets = max(1, round(rows.count() ** 0.5))
    rows = rows.withColumn("__draw", draw).withColumn("__bucket", F.pmod("__draw", F.lit(buckets)))
    sums = reliable_checkpoint(rows.groupBy("source", "__bucket").agg(F.sum("size").alias("words")))
    targets = reliable_checkpoint(source_targets(
        sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, most))
    before = sums.select("source", "__bucket", F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__before"))
    inside = F.coalesce(F.sum("size").over(
        Window.partitionBy("source", "__bucket").orderBy("__draw").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    placed = join_lookup(join_lookup(rows.withColumn("__inside", inside), reliable_checkpoint(before),
                                     ["source", "__bucket"]), targets, ["source"])
    at, want = F.col("__before") + F.col("__inside"), F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(want / F.col("source_size"))).otherwise(0).cast("long")
    last = F.greatest(F.lit(0), F.least("size", want - rounds * F.col("source_size") - at))
    uses = F.when(F.col("size") > 0, rounds + (last > 0).cast("long")).otherwise(0)

    def time(k: Column) -> Column:
        share = (at + k * F.col("source_size")) / want
        return F.coalesce(*(F.when(F.col("turn") == i, time_of_demand(share, levels))
                            for i, levels in enumerate(schedules)))

    positions = F.when(uses > 0, F.transform(F.sequence(F.lit(0).cast("long"), uses - 1), time)).otherwise(
        F.array().cast("array<double>"))
    return (placed.withColumn("taken", rounds * F.col("size") + last).withColumn("positions", positions)
            .drop("__draw", "__bucket", "__inside", "__before", "turn"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Range-sort mixed rows by their first position; unused rows follow in shuffled order."""
    spread = 1 + F.pmod(F.xxhash64(*(c for c in mixed.columns if c != "positions")), F.lit(1 << 20)) / (1 << 20)
    return mixed.orderBy(F.coalesce(F.try_element_at("positions", F.lit(1)), spread))


def training_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of a training run in order, with the columns of ``docs``.

    A document appears once for each use, the last one of a source cut after the words
    still wanted.
    """
    mixed = mix(docs.select("source", word_count("text").alias("size"), F.struct("*").alias("doc")), **settings)
    uses = mixed.select("doc", "size", "taken", F.posexplode("positions").alias("use", "position"))
    wanted = F.least(F.col("size"), F.col("taken") - F.col("use") * F.col("size"))
    words = F.split(F.col("doc.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(wanted < F.col("size"), F.array_join(F.slice(words, F.lit(1), wanted.cast("int")), "")).otherwise(
        F.col("doc.text"))
    return (uses.select("position", F.col("doc").withField("text", text).alias("doc"))
            .orderBy("position").select("doc.*"))
