"""The cleaning workflow: encode, mark invalid cells, find donors, repair, merge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.donors import nearest_donor
from rankwise.operators.repair import donor_fill, donor_rows, encode_text, mark_invalid, merge_repaired
from rankwise.session import stored


@dataclass
class Cleaning:
    encoded: DataFrame
    matches: DataFrame
    cleaned: DataFrame


def encoded_rankings(rows: DataFrame, dictionaries: DataFrame | None = None) -> DataFrame:
    """Encoded rows, stored: every later stage reads them more than once.

    Without ``dictionaries``, ``rows`` are read once to fit them and once to apply them.
    """
    return mark_invalid(stored(encode_text(rows, dictionaries)))


def dirty_part(encoded: DataFrame) -> DataFrame:
    return encoded.where(F.col("dirty"))


def donor_part(encoded: DataFrame) -> DataFrame:
    return encoded.where(~F.col("dirty"))


def match_donors(encoded: DataFrame, block_by: list[str] | None = None) -> DataFrame:
    return nearest_donor(dirty_part(encoded), donor_part(encoded), block_by=block_by)


def clean(rows: DataFrame, checkpoint: bool = True, dictionaries: DataFrame | None = None) -> Cleaning:
    """Turn raw ranking rows (one per row_id) into the cleaned, fully repaired table.

    Columns: row_id, four text indices, five numeric columns, was_imputed, donor_id.
    """
    encoded = encoded_rankings(rows, dictionaries)
    matches = match_donors(encoded)
    cleaned = merge_repaired(donor_rows(encoded), donor_fill(encoded, matches))
    if checkpoint:
        cleaned = stored(cleaned)
    return Cleaning(encoded, matches, cleaned)
