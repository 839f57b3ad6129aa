"""Encoding ranking rows for donor search, and repairing dirty rows from donors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions.validity import any_true, is_invalid
from rankwise.operators.donors import with_vector
from rankwise.operators.encoding import apply_dictionaries, fit_dictionaries
from rankwise.spec import INT_COLUMNS, KEY, NUMBER_COLUMNS, TEXT_COLUMNS, VECTOR_COLUMNS


def encode_text(rows: DataFrame, dictionaries: DataFrame | None = None) -> DataFrame:
    """row_id, the four text columns' indices (NULL for NULL text) and the five numeric columns.

    Given ``dictionaries`` may lack some text, which then gets the dictionary's size as index.
    """
    if dictionaries is None:
        dictionaries = fit_dictionaries(rows, TEXT_COLUMNS)
    enc = apply_dictionaries(rows.select(KEY, *TEXT_COLUMNS, *NUMBER_COLUMNS),
                             dictionaries, TEXT_COLUMNS, handle_invalid="size")
    return enc.select(KEY, *VECTOR_COLUMNS)


def mark_invalid(encoded: DataFrame, sentinel: float | None = -1.0) -> DataFrame:
    """Add ``bad_<col>`` for each vector column, ``dirty``, and the vector ``v_<col>``.

    The vector has the sentinel in invalid cells. All of it follows from the row alone, so it
    need not be stored.
    """
    enc = encoded.withColumns({f"bad_{c}": is_invalid(c, sentinel) for c in VECTOR_COLUMNS})
    enc = enc.withColumn("dirty", any_true([F.col(f"bad_{c}") for c in VECTOR_COLUMNS]))
    return with_vector(enc, VECTOR_COLUMNS, sentinel)


def encode_rankings(rows: DataFrame, sentinel: float | None = -1.0,
                    dictionaries: DataFrame | None = None) -> DataFrame:
    """Index the text columns (``encode_text``) and flag every invalid cell (``mark_invalid``).

    ``rows`` holds one row per row_id.
    """
    return mark_invalid(encode_text(rows, dictionaries), sentinel)


def _typed(c: str, value):
    return value.cast("int") if c in INT_COLUMNS else value.cast("double")


def donor_rows(encoded: DataFrame) -> DataFrame:
    """Donor rows in the cleaned layout: was_imputed false, donor_id NULL."""
    return encoded.where(~F.col("dirty")).select(
        KEY, *[_typed(c, F.col(c)).alias(c) for c in VECTOR_COLUMNS],
        F.lit(False).alias("was_imputed"), F.lit(None).cast("bigint").alias("donor_id"))


def donor_fill(encoded: DataFrame, matches: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Repair each dirty row from its matched donor, one of the clean rows or of ``donors``.

    Every invalid cell takes the donor's value; valid cells stay. Without a match
    (no donors) invalid cells become NULL. One row per dirty row.
    """
    dirty = encoded.where(F.col("dirty")).select(
        KEY, *VECTOR_COLUMNS, *[f"bad_{c}" for c in VECTOR_COLUMNS])
    donors = (encoded.where(~F.col("dirty")) if donors is None else donors).select(
        F.col(KEY).alias("donor_id"), *[F.col(c).alias(f"d_{c}") for c in VECTOR_COLUMNS])
    joined = (dirty.join(matches.select(KEY, "donor_id"), KEY, "left")
              .join(donors, "donor_id", "left"))
    return joined.select(
        KEY,
        *[_typed(c, F.when(F.col(f"bad_{c}"), F.col(f"d_{c}")).otherwise(F.col(c))).alias(c)
          for c in VECTOR_COLUMNS],
        F.lit(True).alias("was_imputed"), F.col("donor_id").cast("bigint"))


def merge_repaired(clean: DataFrame, repaired: DataFrame) -> DataFrame:
    """UNION ALL of donor rows and repaired rows, keeping column types."""
    return clean.unionByName(repaired)

