"""Jobs over newly delivered ranking files: cleaning them, and scoring them with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import cleaning as ops
from rankwise.operators.donors import nearest_donor, vector_names
from rankwise.operators.drift import column_drift
from rankwise.operators.encoding import fit_dictionaries
from rankwise.operators.features import assemble_vector, minmax_expr, minmax_stats
from rankwise.operators.models import coefficients, fit_linear, linear_value, regression_metrics
from rankwise.operators.repair import donor_fill, donor_rows, merge_repaired
from rankwise.operators.split import is_train
from rankwise.plans.cleaning import clean, dirty_part, donor_part, encoded_rankings
from rankwise.plans.file_jobs import ingest_ranking_files
from rankwise.plans.modeling import model_frame
from rankwise.session import output_path, reliable_checkpoint, run_path
from rankwise.sources import store
from rankwise.sources.csv_io import write_csv
from rankwise.sources.tables import rankings, wide_rankings
from rankwise.spec import (CLEAN_COLUMNS, FEATURE_COLUMNS, FEATURE_SOURCES, KEY, LABEL, RANKING_COLUMNS, SENTINEL,
                           TEXT_COLUMNS, VECTOR_COLUMNS)


def _delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed rows of all delivered files, known by their lines."""
    return ingest_ranking_files(spark, base_dir).select(F.col("line_id").alias(KEY), *RANKING_COLUMNS)


def clean_ranking_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean delivered files end to end: parse, set malformed lines aside, encode and repair.

    Any field may be missing and is then repaired like any other invalid cell. NULLs are
    counted before and after, and the cleaned table is published as CSV in place of the last run's.
    """
    rows = _delivered(spark, base_dir)
    cleaned = clean(rows).cleaned.select(*CLEAN_COLUMNS)
    out = run_path(spark, "cleaned-files")
    ops.null_counts(rows).write.parquet(f"{out}/null_counts_input")
    ops.null_counts(cleaned).write.parquet(f"{out}/null_counts_output")
    cleaned = cleaned.withColumnRenamed(KEY, "line_id")
    store.commit(spark, output_path(spark, "cleaned-ranking-files"), cleaned, write_csv)
    return cleaned


def save_linear_model(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Train the linear model of the year and save all that scoring new rows takes.

    Under ``path`` lie the dictionaries, the donors, the features' limits, the training rows'
    features, and the model's terms as a snapshot that a better model can follow.
    """
    fit_dictionaries(rows, TEXT_COLUMNS).write.parquet(f"{path}/dictionaries")
    done = clean(rows, dictionaries=spark.read.parquet(f"{path}/dictionaries"))
    donor_part(done.encoded).select(KEY, *VECTOR_COLUMNS, *vector_names()).write.parquet(f"{path}/donors")
    limits = [(c, low, high) for c, (low, high) in minmax_stats(done.cleaned, FEATURE_SOURCES).items()]
    spark.createDataFrame(limits, "column_name string, low double, high double").write.parquet(f"{path}/limits")
    train = model_frame(done.cleaned).where("is_train").select("label", *FEATURE_COLUMNS, "features")
    train.write.parquet(f"{path}/train")
    _save_terms(spark, spark.read.parquet(f"{path}/train"), f"{path}/model")


def _save_terms(spark: SparkSession, train: DataFrame, path: str) -> None:
    terms = coefficients(fit_linear(train), FEATURE_COLUMNS) if not train.isEmpty() else []
    store.commit(spark, path, spark.createDataFrame(terms, "term string, value double"))


def _predicted(terms: DataFrame):
    """A saved model's value as a column; NULL if a feature is, or if there was nothing to learn from."""
    found = {r.term: r.value for r in terms.collect()}  # one row for each feature, and the intercept
    if not found:
        return F.lit(None).cast("double")
    return linear_value(found["intercept"], [found[c] for c in FEATURE_COLUMNS], FEATURE_COLUMNS)


def delivered_features(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Repair new rows and scale their features by what ``save_linear_model`` left in ``path``.

    Adds the scaled features and donor_id (NULL for rows without an invalid cell) to row_id
    and the submitted year. Each row's values depend on that row and the saved tables alone.
    """
    donors = spark.read.parquet(f"{path}/donors")
    encoded = encoded_rankings(rows, spark.read.parquet(f"{path}/dictionaries"))
    repaired = donor_fill(encoded, nearest_donor(dirty_part(encoded), donors), donors)
    limits = {r.column_name: (r.low, r.high) for r in spark.read.parquet(f"{path}/limits").collect()}
    scaled = merge_repaired(donor_rows(encoded), repaired).select(
        KEY, "donor_id", *[minmax_expr(c, *limits[c], 3).alias(o) for c, o in zip(FEATURE_SOURCES, FEATURE_COLUMNS)])
    return scaled.join(rows.select(KEY, LABEL), KEY)


def score_new_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the year of newly delivered rows with the saved and reloaded linear model."""
    path, out = run_path(spark, "year-model"), run_path(spark, "new-scores")
    save_linear_model(spark, wide_rankings(spark, base_dir), path)
    rows = delivered_features(spark, _delivered(spark, base_dir), path)
    rows.select(F.col(KEY).alias("line_id"), LABEL, _predicted(store.read_current(spark, f"{path}/model")).alias("prediction"),
                "donor_id").write.parquet(out)
    return spark.read.parquet(out)


def retrain_with_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain the linear model with delivered rows, and publish it only if it predicts held-out ones better.

    Delivered rows without a year or with a missing feature are left out. The better model
    becomes the newest snapshot of the saved one; otherwise that stays as it is.
    """
    path = run_path(spark, "year-model")
    save_linear_model(spark, wide_rankings(spark, base_dir), path)
    new = delivered_features(spark, _delivered(spark, base_dir), path).where(F.col(LABEL) != int(SENTINEL))
    new = reliable_checkpoint(new.dropna(subset=FEATURE_COLUMNS).select(
        F.col(LABEL).cast("double").alias("label"), *FEATURE_COLUMNS, is_train().alias("is_train")))
    known, test = spark.read.parquet(f"{path}/train").drop("features"), new.where("not is_train")
    both = known.unionByName(new.where("is_train").drop("is_train"))
    _save_terms(spark, assemble_vector(both, FEATURE_COLUMNS), f"{path}/retrained")
    found = []
    for name, train in (("model", known), ("retrained", both)):
        terms = store.read_current(spark, f"{path}/{name}")
        errors = regression_metrics(test.withColumn("prediction", _predicted(terms))).first()
        found.append((train.count(), errors.n, errors.rmse, errors.r2))
    better = found[0][2] is not None and found[1][2] is not None and found[1][2] < found[0][2] * (1 - 1e-9)
    if better:
        store.commit(spark, f"{path}/model", store.read_current(spark, f"{path}/retrained"))
    return spark.createDataFrame(
        [("current", *found[0], not better), ("retrained", *found[1], better)],
        "model string, n_train long, n_test long, rmse double, r2 double, is_published boolean")


def delivery_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far newly delivered submissions differ, column by column, from the table the models learn from."""
    return column_drift(rankings(spark, base_dir), _delivered(spark, base_dir))
