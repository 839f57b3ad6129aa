"""Profiling and reporting jobs over ranking submissions and the institute master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.text import fold_text, strip_space
from rankwise.functions.validity import valid_score
from rankwise.operators.ranks import average_rank
from rankwise.operators.revisions import CURRENT_COLUMNS, latest_revision, merge_latest
from rankwise.session import run_path
from rankwise.sources import store
from rankwise.sources.tables import raw_rankings, rankings, read_table
from rankwise.spec import KEY, RANKING_COLUMNS

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
# Rank error of the quantile sketch is about 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def _states(spark: SparkSession, base_dir: str) -> DataFrame:
    # The states table has 28 rows and does not grow with the data: safe to broadcast.
    return F.broadcast(read_table(spark, base_dir, "states"))


def yearly_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = rankings(spark, base_dir)
    ok = valid_score()
    return rows.groupBy("year").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("institute_id").alias("n_institutes"),
        F.count_if(ok).alias("n_valid_score"),
        F.avg(F.when(ok, F.col("score"))).alias("avg_score"),
        F.min(F.when(ok, F.col("score"))).alias("min_score"),
        F.max(F.when(ok, F.col("score"))).alias("max_score"),
        F.avg(F.when(~F.isnan("pr_score"), F.col("pr_score"))).alias("avg_pr_score"))


def state_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """(state_key, state_code): folded names and folded codes of the 28 states."""
    st = read_table(spark, base_dir, "states")
    names = st.select(fold_text(F.col("state_name")).alias("state_key"), "state_code")
    codes = st.select(fold_text(F.col("state_code")).alias("state_key"), "state_code")
    return F.broadcast(names.unionByName(codes).dropDuplicates(["state_key"]))


def with_state_code(df: DataFrame, lookup: DataFrame) -> DataFrame:
    keyed = df.withColumn("_state_key", fold_text(F.col("state")))
    return (keyed.join(lookup, keyed["_state_key"] == lookup["state_key"], "left")
            .drop("_state_key", "state_key"))


def state_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = rankings(spark, base_dir).select(KEY, "state")
    return with_state_code(rows, state_code_lookup(spark, base_dir)).select(KEY, "state", "state_code")


def current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies of a row do not change its key's latest revision, so they are not removed first."""
    return latest_revision(raw_rankings(spark, base_dir))


def latest_revision_merge(spark: SparkSession, base_dir: str, batches: int = 2) -> DataFrame:
    """Upsert submissions, batch by batch in loaded_at order, into a persistent
    target holding the latest revision per (institute_id, year).

    The input is cut into ``batches`` consecutive loaded_at ranges (by calendar
    year of loaded_at); each merge commits a new target snapshot. The last batch is
    merged a second time to show the merge is idempotent.
    """
    rows = raw_rankings(spark, base_dir)
    years = [r[0] for r in rows.select(F.year("loaded_at").alias("y")).distinct().orderBy("y").collect()]
    size = max(1, -(-len(years) // batches))
    spans = [years[i:i + size] for i in range(0, len(years), size)]
    target = run_path(spark, "current-rankings")
    for span in spans + spans[-1:]:
        begin, end = (F.lit(f"{y}-01-01").cast("timestamp") for y in (span[0], span[-1] + 1))
        batch = rows.where((F.col("loaded_at") >= begin) & (F.col("loaded_at") < end))
        store.commit(spark, target, merge_latest(store.read_current(spark, target), batch))
    return store.read_current(spark, target).select(*CURRENT_COLUMNS)


def _ranked_current(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_rows(spark, base_dir)
    return cur.where(F.col("overall_rank").isNotNull() & (F.col("overall_rank") != -1))


def state_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = with_state_code(current_rows(spark, base_dir), state_code_lookup(spark, base_dir))
    zones = _states(spark, base_dir).select("state_code", "zone")
    ok = valid_score()
    agg = cur.groupBy("state_code", "year").agg(
        F.count("*").alias("n_institutes"), F.avg(F.when(ok, F.col("score"))).alias("avg_score"))
    return agg.join(zones, "state_code", "left").select(
        "state_code", "zone", "year", "n_institutes", "avg_score")


def top_ranked_per_year(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best overall ranks per year (a top-k report).

    ``row_number() <= n`` lets Spark cut each partition to its own top ``n`` per
    year before the shuffle, so a year never travels whole.
    """
    cur = _ranked_current(spark, base_dir)
    w = Window.partitionBy("year").orderBy(F.asc("overall_rank"), F.asc("institute_id"))
    top = cur.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return top.select("year", F.col("position").cast("int"), "institute_id", "name", "overall_rank")


def rank_change_by_institute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change from the previous ranked year; at most one current row per year, so
    an institute's window is a handful of rows."""
    cur = _ranked_current(spark, base_dir).select("institute_id", "year", "overall_rank")
    w = Window.partitionBy("institute_id").orderBy("year")
    out = cur.withColumns({"prev_year": F.lag("year").over(w),
                           "prev_rank": F.lag("overall_rank").over(w)})
    return out.where(F.col("prev_year").isNotNull()).select(
        "institute_id", "year", "prev_year", "overall_rank", "prev_rank",
        (F.col("prev_rank") - F.col("overall_rank")).cast("int").alias("change"))


def institute_rank_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each institute's current submission per year beside its previous year's.

    One row per current (institute_id, year): overall rank, score and perception
    rank, with the same three of the latest earlier year (NULL for the first). An
    institute has at most one current row per year, so its window stays small
    whatever its number of raw submissions.
    """
    cur = current_rows(spark, base_dir).select("institute_id", "year", "overall_rank", "score",
                                               "pr_rank")
    w = Window.partitionBy("institute_id").orderBy("year")
    return cur.select(
        "institute_id", "year", "overall_rank", "score", "pr_rank",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("overall_rank").over(w).alias("prev_overall_rank"),
        F.lag("score").over(w).alias("prev_score"),
        F.lag("pr_rank").over(w).alias("prev_pr_rank"))


def rank_score_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation of score and overall rank per year (average ranks for ties)."""
    cur = _ranked_current(spark, base_dir).where(valid_score()).select(
        "institute_id", "year", "score", F.col("overall_rank").cast("double").alias("orank"))
    ranked = average_rank(cur, ["year"], "score", "r_score")
    ranked = average_rank(ranked, ["year"], "orank", "r_rank")
    agg = ranked.groupBy("year").agg(F.count("*").alias("n"),
                                     F.corr("r_score", "r_rank").alias("spearman"))
    return agg.select("year", "n", F.when(F.isnan("spearman"), F.lit(None))
                      .otherwise(F.col("spearman")).alias("spearman"))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year score quantiles from a mergeable sketch (rank error about 1e-4 n)."""
    rows = rankings(spark, base_dir).where(valid_score())
    q = rows.groupBy("year").agg(
        F.percentile_approx("score", QUANTILES, QUANTILE_ACCURACY).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("qs").alias("score_q"))
    return q.select("year", F.inline(pairs)).select("year", "p", "score_q")


def approx_distinct_institutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct institutes per year and stored state text."""
    rows = rankings(spark, base_dir)
    est = F.approx_count_distinct("institute_id", rsd=DISTINCT_RSD)
    return rows.groupBy("year", "state").agg(F.greatest(F.lit(1), est).cast("bigint").alias("n_institutes"))


def institute_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = rankings(spark, base_dir)
    hist = rows.groupBy("institute_id").agg(
        F.count("*").alias("n_rows"), F.countDistinct("year").alias("n_years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    inst = read_table(spark, base_dir, "institutes").select("institute_id", "name", "kind", "state_code")
    names = _states(spark, base_dir).select("state_code", "state_name")
    out = inst.join(names, "state_code", "left").join(hist, "institute_id", "left")
    return out.select("institute_id", "name", "kind", "state_name",
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce("n_years", F.lit(0)).cast("bigint").alias("n_years"),
                      "first_year", "last_year")


def campus_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = rankings(spark, base_dir)
    city = F.lower(strip_space(F.col("city")))
    return rows.groupBy("institute_id", "year").agg(
        F.count("*").alias("n_rows"), F.countDistinct(city).alias("n_cities"))


def dedupe_replayed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_rankings(spark, base_dir)
    return raw.groupBy(KEY).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def duplicate_content_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row ids sharing identical content with the smallest id of their group.

    Groups are found by one aggregate over a content struct (NULLs and NaNs group
    together) and attached back by a join on the same struct, so even a very large
    group is never gathered in one task.
    """
    rows = rankings(spark, base_dir).select(KEY, F.struct(*RANKING_COLUMNS).alias("content"))
    groups = (rows.groupBy("content")
              .agg(F.min(KEY).alias("first_row_id"), F.count("*").alias("group_size"))
              .where(F.col("group_size") > 1))
    return rows.join(groups, "content").select(KEY, "first_row_id", "group_size")


def orphan_institutes(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = rankings(spark, base_dir)
    per_id = rows.groupBy("institute_id").agg(
        F.count("*").alias("n_rows"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    master = read_table(spark, base_dir, "institutes").select("institute_id")
    return per_id.join(master, "institute_id", "left_anti")


def late_rows_report(spark: SparkSession, base_dir: str, min_days: int = 3) -> DataFrame:
    rows = raw_rankings(spark, base_dir)
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("reported_at")
    return rows.where(delay_us >= F.lit(min_days * 86_400_000_000)).select(
        KEY, "institute_id", "year", "reported_at", "loaded_at",
        (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")).distinct()


def incremental_load_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load ranking_rows batch by batch into a target, stopping halfway once and
    restarting, then restarting again after the last batch (which adds nothing)."""
    from rankwise.plans.incremental import batch_spans, load_incrementally

    rows = raw_rankings(spark, base_dir)
    target = run_path(spark, "incremental-target")
    half = max(1, len(batch_spans(rows)) // 2)
    load_incrementally(spark, rows, target, max_batches=half)
    load_incrementally(spark, rows, target)
    return load_incrementally(spark, rows, target)
