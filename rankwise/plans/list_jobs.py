"""Jobs that publish, trace and forecast the current ranking list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.text import fold_text
from rankwise.operators.features import assemble_vector
from rankwise.operators.models import fit_linear, linear_value, regression_metrics
from rankwise.operators.neighbours import nearest_in_group
from rankwise.operators.revisions import NATURAL_KEY
from rankwise.plans.cleaning_jobs import cleaned_table
from rankwise.plans.modeling import pca_inputs
from rankwise.plans.profile_jobs import current_rows, state_code_lookup, with_state_code
from rankwise.session import output_path, reliable_checkpoint, run_path
from rankwise.sources import store
from rankwise.sources.tables import rankings, read_table
from rankwise.spec import KEY, PCA_COLUMNS

FIGURES = ["pr_score", "pr_rank", "score", "overall_rank"]


def _current_cleaned(spark: SparkSession, base_dir: str, keep: list[str]) -> DataFrame:
    """Current rows with their figures as the cleaning of the whole table repaired them."""
    cleaned = cleaned_table(spark, base_dir).select(KEY, *FIGURES, "was_imputed")
    return current_rows(spark, base_dir).select(*NATURAL_KEY, KEY, *keep).join(cleaned, KEY)


def publish_current_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranking list for readers: repaired current rows with registered names, kinds and states.

    Institutes that are not registered keep their submitted name, and the state that their
    text names. The list is published by year, in place of the last run's.
    """
    lookup = state_code_lookup(spark, base_dir)
    rows = with_state_code(_current_cleaned(spark, base_dir, ["name", "state"]), lookup).withColumnsRenamed(
        {"name": "_name", "state_code": "_code"})
    known = read_table(spark, base_dir, "institutes").select("institute_id", "name", "kind", "state_code")
    states = read_table(spark, base_dir, "states").select("state_code", "state_name", "zone")
    named = (rows.join(known, "institute_id", "left").withColumns({
        "state_code": F.when(F.col("kind").isNull() & F.col("name").isNull(), F.col("_code")).otherwise(F.col("state_code")),
        "name": F.coalesce("name", "_name")}).join(F.broadcast(states), "state_code", "left"))  # a fixed number of states
    listed = named.select("institute_id", "year", KEY, "name", "kind", "state_name", "zone", *FIGURES, "was_imputed")
    path = output_path(spark, "current-rankings")
    store.commit(spark, path, listed, lambda df, folder: df.write.partitionBy("year").parquet(folder))
    return store.read_current(spark, path).select(*listed.columns)


def submission_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submission that was ever current, with the period in which it was.

    A submission becomes current if no earlier arrival of its institute and year has a higher
    revision, and none that arrives with it beats it. Arrivals are compared within days, and
    days with each other, so an institute with very many submissions is spread over tasks.
    """
    values = ["name", "city", "state", "pr_score", "pr_rank", "score", "overall_rank"]
    day = [*NATURAL_KEY, "_day"]
    rows = rankings(spark, base_dir).select(KEY, *NATURAL_KEY, "revision", "loaded_at", *values,
                                            F.to_date("loaded_at").alias("_day"), F.unix_micros("loaded_at").alias("_at"))
    earlier_days = Window.partitionBy(*NATURAL_KEY).orderBy("_day")
    highest = rows.groupBy(*day).agg(F.max("revision").alias("_top")).select(
        *day, F.max("_top").over(earlier_days.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    earlier = Window.partitionBy(*day).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy(*day).orderBy("_at", "revision", KEY)
    judged = rows.withColumns({"_earlier": F.max("revision").over(earlier), "_next": F.lead("_at").over(in_order)})
    was_current = ((F.col("_next").isNull() | (F.col("_next") > F.col("_at")))
                   & (F.col("revision") >= F.coalesce(F.greatest("_before", "_earlier"), F.col("revision"))))
    current = reliable_checkpoint(judged.join(highest, day).where(was_current))
    # The first of the next day with a current row ends the period of a day's last one.
    ends = current.groupBy(*day).agg(F.min("loaded_at").alias("_first")).select(
        *day, F.lead("_first").over(earlier_days).alias("_later"))
    path = run_path(spark, "submission-history")
    (current.withColumn("_end", F.lead("loaded_at").over(Window.partitionBy(*day).orderBy("_at"))).join(ends, day)
     .select(KEY, *NATURAL_KEY, "revision", F.col("loaded_at").alias("valid_from"),
             F.coalesce("_end", "_later").alias("valid_to"), *values).write.parquet(path))
    return spark.read.parquet(path)


def resolve_unknown_institutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions under an unregistered id, with the one registered institute of their name and state."""
    master = read_table(spark, base_dir, "institutes")
    rows = rankings(spark, base_dir).join(master.select("institute_id"), "institute_id", "left_anti")
    rows = with_state_code(rows.select(KEY, "institute_id", "name", "state"), state_code_lookup(spark, base_dir))
    candidates = master.groupBy(fold_text(F.col("name")).alias("_name"), "state_code").agg(
        F.count("*").alias("n_candidates"), F.min("institute_id").alias("master_id"))
    found = rows.withColumn("_name", fold_text(F.col("name"))).join(candidates, ["_name", "state_code"], "left")
    return found.select(KEY, "institute_id", F.coalesce("n_candidates", F.lit(0).cast("long")).alias("n_candidates"),
                        F.when(F.col("n_candidates") == 1, F.col("master_id")).alias("master_id"))


def forecast_next_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each institute's overall rank for the coming year, by a linear model of past moves.

    The error over the latest year's moves, of a model that knows only earlier ones, is
    written beside the forecast's model: n, rmse and r2, NULL if there are no such moves.
    """
    rows = reliable_checkpoint(_current_cleaned(spark, base_dir, []).drop("was_imputed"))
    later = rows.select("institute_id", (F.col("year") - 1).alias("year"), F.col("overall_rank").cast("double").alias("label"))
    moves = reliable_checkpoint(assemble_vector(rows.join(later, ["institute_id", "year"]).where("label is not null"), FIGURES))
    latest = rows.agg(F.max("year")).first()[0]

    def predicted(train: DataFrame):
        if train.isEmpty():
            return F.lit(None).cast("double")
        model = fit_linear(train)
        return linear_value(model.intercept, model.coefficients, FIGURES)

    recent = F.col("year") == F.lit(latest) - 1
    held_out = moves.where(recent).withColumn("prediction", predicted(moves.where(~recent)))
    regression_metrics(held_out).write.parquet(run_path(spark, "forecast-errors"))
    return rows.where(F.col("year") == latest).select(
        "institute_id", (F.col("year") + 1).alias("year"), "overall_rank", predicted(moves).alias("predicted_rank"))


def peer_institutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five institutes with the most similar figures, for every institute and year, nearest first.

    Figures are standardized over all cleaned rows, as for the principal components.
    """
    figures = [f"z_{c}" for c in PCA_COLUMNS]
    placed = pca_inputs(cleaned_table(spark, base_dir)).select(KEY, *figures)
    current = current_rows(spark, base_dir).select(*NATURAL_KEY, KEY).join(placed, KEY)
    return nearest_in_group(current, "year", "institute_id", figures).select(
        "institute_id", "year", "position", F.col("other").alias("peer_id"), "distance")
