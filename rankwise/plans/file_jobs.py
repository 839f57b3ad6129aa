"""Jobs over delivered ranking CSV files, and CSV hand-off of the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwise.plans.cleaning_jobs import cleaned_table
from rankwise.session import reliable_checkpoint, run_path
from rankwise.sources import ranking_csv as rc
from rankwise.sources.csv_io import read_csv, write_csv
from rankwise.sources.tables import read_table
from rankwise.spec import CLEAN_COLUMNS

CLEAN_SCHEMA = ("row_id bigint, institute_id_idx double, name_idx double, city_idx double, "
                "state_idx double, pr_score double, pr_rank double, score double, year int, "
                "overall_rank int, was_imputed boolean, donor_id bigint")


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.parsed_lines(read_table(spark, base_dir, "ranking_csv_lines"))


def ingest_ranking_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every well-formed line, written as a table; malformed lines
    are written to a quarantine with their reason."""
    parsed = reliable_checkpoint(_parsed(spark, base_dir))
    out = run_path(spark, "ingest")
    rc.quarantine(parsed).write.parquet(f"{out}/quarantine")
    rc.typed_records(parsed).write.parquet(f"{out}/rankings")
    return spark.read.parquet(f"{out}/rankings")


def quarantine_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.quarantine(_parsed(spark, base_dir))


def file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.file_inventory(_parsed(spark, base_dir))


def csv_write_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned table twice to one path as a single headed CSV file; the
    second write replaces the first. Returns the path read back."""
    cleaned = reliable_checkpoint(cleaned_table(spark, base_dir).select(*CLEAN_COLUMNS))
    path = run_path(spark, "cleaned-csv")
    write_csv(cleaned, path, mode="overwrite", single_file=True)
    write_csv(cleaned, path, mode="overwrite", single_file=True)
    return read_csv(spark, path, schema=CLEAN_SCHEMA)


def csv_write_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the hand-off CSV to a new path; a second write there must fail and
    leave the first output intact. Returns the path read back."""
    cleaned = reliable_checkpoint(cleaned_table(spark, base_dir).select(*CLEAN_COLUMNS))
    path = run_path(spark, "handoff-csv")
    write_csv(cleaned, path, mode="errorifexists")
    try:
        write_csv(cleaned, path, mode="errorifexists")
    except Exception as exc:
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"a second write to {path} did not fail")
    return read_csv(spark, path, schema=CLEAN_SCHEMA)

