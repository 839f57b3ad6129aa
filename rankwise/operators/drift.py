"""How far the values of newly arrived rows differ from those of a known table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.validity import is_invalid
from rankwise.session import reliable_checkpoint
from rankwise.spec import NUMBER_COLUMNS, TEXT_COLUMNS

#: Running totals of a number column are taken in so many ranges of its values, each in a task of its own.
RANGES = 200


def _value_counts(known: DataFrame, new: DataFrame) -> DataFrame:
    """How many known and new rows have each value, for every column; invalid cells count as one value."""
    null = F.lit(None)
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), is_invalid(c).alias("invalid"),
        F.when(~is_invalid(c), F.col(c) if c in TEXT_COLUMNS else null).cast("string").alias("text"),
        F.when(~is_invalid(c), F.col(c) if c in NUMBER_COLUMNS else null).cast("double").alias("number"))
        for c in [*TEXT_COLUMNS, *NUMBER_COLUMNS]])
    rows = known.select(F.lit(False).alias("is_new"), F.inline(cells)).union(
        new.select(F.lit(True).alias("is_new"), F.inline(cells)))
    return rows.groupBy("column_name", "invalid", "text", "number").agg(
        F.count_if(~F.col("is_new")).alias("known"), F.count_if("is_new").alias("new"))


def _running_totals(numbers: DataFrame) -> DataFrame:
    """Each number's known and new rows at or below it, its own included."""
    splits = numbers.groupBy("column_name").agg(
        F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 10_000).alias("splits"))
    placed = reliable_checkpoint(numbers.join(F.broadcast(splits), "column_name").withColumn(  # one row for each column
        "range", F.size(F.filter("splits", lambda s: s < F.col("number")))).drop("splits"))
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = placed.groupBy("column_name", "range").agg(F.sum("known").alias("a"), F.sum("new").alias("b")).select(
        "column_name", "range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    within = Window.partitionBy("column_name", "range").orderBy("number")
    totals = placed.withColumns({"a": F.sum("known").over(within), "b": F.sum("new").over(within)})
    return totals.join(F.broadcast(lower), ["column_name", "range"]).withColumns(  # at most RANGES rows for each column
        {"a": F.col("a") + F.col("a_before"), "b": F.col("b") + F.col("b_before")})


def column_drift(known: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each ranking column: column_name, invalid_known, invalid_new, unseen, distance.

    invalid_known and invalid_new are the shares of rows with an invalid cell. unseen is the
    share of valid new texts that no known row has (NULL for numbers). distance compares the
    valid values and lies between 0 (equal shares) and 1: the largest difference between the
    two cumulative shares for numbers, half the summed differences of all shares for texts.
    Shares of nothing are NULL. Rows are counted by value before any total is taken, so a
    very common value is no burden.
    """
    counts = reliable_checkpoint(_value_counts(known, new))
    columns = known.sparkSession.createDataFrame([(c,) for c in [*TEXT_COLUMNS, *NUMBER_COLUMNS]], "column_name string")
    valid = F.when(~F.col("invalid"), True)
    sizes = counts.groupBy("column_name").agg(
        *(F.sum(c).alias(f"rows_{c}") for c in ("known", "new")),
        *(F.coalesce(F.sum(F.when(valid, F.col(c))), F.lit(0)).alias(f"valid_{c}") for c in ("known", "new")))
    sizes = reliable_checkpoint(sizes)
    values = counts.where(~F.col("invalid")).join(F.broadcast(sizes), "column_name")  # one row for each column

    def apart(known_rows: str, new_rows: str):
        return F.abs(F.try_divide(known_rows, "valid_known") - F.try_divide(new_rows, "valid_new"))

    texts = values.where("text is not null").groupBy("column_name").agg(
        F.try_divide(F.sum(F.when(F.col("known") == 0, F.col("new")).otherwise(0)), F.first("valid_new")).alias("unseen"),
        (F.sum(apart("known", "new")) / 2).alias("distance"))
    numbers = _running_totals(values.where("number is not null")).groupBy("column_name").agg(
        F.lit(None).cast("double").alias("unseen"), F.max(apart("a", "b")).alias("distance"))
    return (columns.join(sizes, "column_name", "left").join(texts.union(numbers), "column_name", "left")
            .select("column_name", *(F.try_divide(F.col(f"rows_{c}") - F.col(f"valid_{c}"), f"rows_{c}").alias(f"invalid_{c}")
                                     for c in ("known", "new")), "unseen",
                    F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance")))
