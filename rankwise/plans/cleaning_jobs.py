"""Jobs over the ranking table: validity, dictionaries, donor search and repair.

Each job takes a session and the folder holding the parquet tables and returns a
DataFrame; none collects data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import cleaning as ops
from rankwise.operators.donors import cosine_pairs as pair_scores
from rankwise.operators.donors import nearest_donor as donor_search
from rankwise.operators.encoding import apply_dictionaries, fit_dictionaries
from rankwise.operators.repair import donor_fill as fill_from_donors
from rankwise.operators.repair import donor_rows, merge_repaired as union_repaired
from rankwise.operators.rule_repair import ValidRange, repair_by_rules
from rankwise.plans.cleaning import clean, dirty_part, donor_part, encoded_rankings, match_donors
from rankwise.session import output_path, run_path
from rankwise.sources import store
from rankwise.sources.csv_io import write_csv
from rankwise.sources.tables import raw_rankings, rankings, wide_rankings
from rankwise.spec import CLEAN_COLUMNS, INDEX_COLUMNS, KEY, TEXT_COLUMNS


def cleaned_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(wide_rankings(spark, base_dir)).cleaned


def invalidate_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores outside the open interval (35, 65) become -1; NULL and NaN stay."""
    return ops.invalidate_range(rankings(spark, base_dir).select(KEY, "score"), "score")


def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing perception ranks (NULL or NaN) become -1."""
    return ops.fill_missing(rankings(spark, base_dir).select(KEY, "pr_rank"), ["pr_rank"])


def rows_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rows_with_nulls(raw_rankings(spark, base_dir)).distinct()


def dirty_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.dirty_rows(raw_rankings(spark, base_dir)).distinct()


def invalid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.invalid_cells(raw_rankings(spark, base_dir)).distinct()


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.clean_rows(rankings(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL cells per column of the raw table, every stored row counted."""
    return ops.null_counts(raw_rankings(spark, base_dir))


def invalid_cell_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = ops.invalid_cells(raw_rankings(spark, base_dir), keep=("year",)).distinct()
    return cells.groupBy("year", "column_name").agg(F.count("*").alias("n_invalid"))


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-ordered dictionary of institute ids."""
    d = fit_dictionaries(rankings(spark, base_dir), ["institute_id"])
    return d.select(F.col("value").alias("institute_id"), "n_rows", "idx")


def string_index_many(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four text columns of every row encoded by their own dictionaries."""
    rows = rankings(spark, base_dir).select(KEY, *TEXT_COLUMNS)
    enc = apply_dictionaries(rows, fit_dictionaries(rows, TEXT_COLUMNS), TEXT_COLUMNS)
    return enc.select(KEY, *INDEX_COLUMNS)


def cosine_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dirty row against every donor row, with the exact cosine."""
    enc = encoded_rankings(wide_rankings(spark, base_dir))
    return pair_scores(dirty_part(enc), donor_part(enc))


def nearest_donor(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_donors(encoded_rankings(wide_rankings(spark, base_dir)))


def nearest_donor_within_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors limited to rows with the same stored state text; NULL when none."""
    enc = encoded_rankings(wide_rankings(spark, base_dir))
    found = match_donors(enc, block_by=["state_idx"])
    return (dirty_part(enc).select(KEY).join(found, KEY, "left")
            .select(KEY, "donor_id", "similarity"))


def nearest_donor_within_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors limited to rows of the same ranking year; NULL when none.

    Blocking by year divides the search cost by about the number of years and keeps
    a repaired value from the same ranking round.
    """
    enc = encoded_rankings(wide_rankings(spark, base_dir))
    found = match_donors(enc, block_by=["year"])
    return (dirty_part(enc).select(KEY).join(found, KEY, "left")
            .select(KEY, "donor_id", "similarity"))


def approx_nearest_donor(spark: SparkSession, base_dir: str) -> DataFrame:
    """A near-best donor per dirty row, ranked in single precision."""
    enc = encoded_rankings(wide_rankings(spark, base_dir))
    return donor_search(dirty_part(enc), donor_part(enc), approximate=True)


def donor_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired dirty rows only."""
    enc = encoded_rankings(wide_rankings(spark, base_dir))
    return fill_from_donors(enc, match_donors(enc))


def merge_repaired(spark: SparkSession, base_dir: str) -> DataFrame:
    enc = encoded_rankings(wide_rankings(spark, base_dir))
    return union_repaired(donor_rows(enc), fill_from_donors(enc, match_donors(enc)))


def clean_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full cleaning job, with its audit and hand-off steps.

    Profiles NULLs before and after, publishes the cleaned table as headed CSV files (one
    for each task) in place of the last run's, writes a hand-off copy to a new path (failing
    if it exists), and returns the cleaned table.
    """
    result = clean(wide_rankings(spark, base_dir))
    out = run_path(spark, "cleaned")
    ops.null_counts(raw_rankings(spark, base_dir)).write.parquet(f"{out}/null_counts_input")
    ops.null_counts(result.cleaned).write.parquet(f"{out}/null_counts_output")
    store.commit(spark, output_path(spark, "cleaned-rankings"), result.cleaned, write_csv)
    write_csv(result.cleaned, f"{out}/handoff", mode="errorifexists")
    return result.cleaned.select(*CLEAN_COLUMNS)


#: Validity of the ranking figures alone, whatever text and year a submission has.
FIGURE_RULES = {"pr_score": ValidRange(0, 100), "pr_rank": ValidRange(low=1), "score": ValidRange(35, 65, strict=True),
                "overall_rank": ValidRange(low=1)}


def clean_figures_by_rules(spark: SparkSession, base_dir: str,
                           rules: dict[str, ValidRange] = FIGURE_RULES) -> DataFrame:
    """Repair the columns that ``rules`` names from the row most alike in its valid ones."""
    fixed = repair_by_rules(rankings(spark, base_dir), rules, keep=("year",))
    return fixed.select(KEY, *rules, "year", "was_imputed", "donor_id")


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """n_input, n_output, n_repaired and remaining bad cells of the cleaned table."""
    from rankwise.functions.validity import count_true, is_invalid
    from rankwise.spec import NUMBER_COLUMNS, SENTINEL

    cleaned = cleaned_table(spark, base_dir)
    n_input = raw_rankings(spark, base_dir).select(KEY).distinct().count()
    bad = []
    for c in INDEX_COLUMNS:
        bad.append(F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) == F.lit(SENTINEL)))
    bad += [is_invalid(c) for c in NUMBER_COLUMNS]
    return cleaned.agg(
        F.lit(n_input).cast("bigint").alias("n_input"),
        F.count("*").alias("n_output"),
        F.count_if("was_imputed").alias("n_repaired"),
        F.sum(count_true(bad)).cast("bigint").alias("n_bad_cells"))


def donor_reuse_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    m = match_donors(encoded_rankings(wide_rankings(spark, base_dir)))
    return m.groupBy("donor_id").agg(F.count("*").alias("n_repaired"))


def preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned rows by row_id (a top-k, not a sample)."""
    encoded = encoded_rankings(wide_rankings(spark, base_dir))
    first = encoded.select(KEY).orderBy(KEY).limit(n)
    last = first.agg(F.max(KEY)).first()[0]
    shown = F.col(KEY) <= F.lit(last)
    scope = encoded.where(~F.col("dirty") | shown)  # donors come from the whole table
    repaired = fill_from_donors(scope, match_donors(scope))
    return union_repaired(donor_rows(encoded.where(shown)), repaired).orderBy(KEY).limit(n)


def imputation_holdout_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hide known values in donor rows, repair them, and measure the error.

    Rows with row_id mod 10 = 3 lose their score, rows with row_id mod 10 = 7 their
    perception rank; the remaining donor rows are the donors. Indices come from all
    rows, and the similarity vector and tie rule are those of the cleaning job.
    """
    enc = encoded_rankings(wide_rankings(spark, base_dir))
    pool = donor_part(enc)
    digit = F.col(KEY) % 10
    masked_col = F.when(digit == 3, F.lit("score")).when(digit == 7, F.lit("pr_rank"))
    pool = pool.withColumn("masked", masked_col)
    stand_in = (pool.where(F.col("masked").isNotNull())
                .withColumn("v_score", F.when(F.col("masked") == "score", F.lit(-1.0))
                            .otherwise(F.col("v_score")))
                .withColumn("v_pr_rank", F.when(F.col("masked") == "pr_rank", F.lit(-1.0))
                            .otherwise(F.col("v_pr_rank"))))
    donors = pool.where(F.col("masked").isNull())
    found = donor_search(stand_in, donors)
    truth = stand_in.select(KEY, "masked", F.when(F.col("masked") == "score", F.col("score"))
                            .otherwise(F.col("pr_rank")).alias("truth"))
    fills = donors.select(F.col(KEY).alias("donor_id"), F.col("score").alias("d_score"),
                          F.col("pr_rank").alias("d_pr_rank"))
    scored = (truth.join(found, KEY, "left").join(fills, "donor_id", "left")
              .withColumn("repaired", F.when(F.col("masked") == "score", F.col("d_score"))
                          .otherwise(F.col("d_pr_rank"))))
    err = F.col("repaired") - F.col("truth")
    return (scored.groupBy(F.col("masked").alias("column_name"))
            .agg(F.count("*").alias("n_masked"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))
