"""Repair of misspelt city names, so that sales by city aren't split over spellings.

No list of cities is needed: within a state, a rare spelling one slip away from a much more common
one is taken for a misspelling of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import checkpoint_dir

TIMES_AS_COMMON = 4  # how much more common a city must be than its misspelling
LEAST_LETTERS = 4  # shorter names are too often one letter apart

# The name itself and the name without each of its letters. Names one slip apart share one of these.
SHORTENED = """array_distinct(array_append(
    transform(sequence(1, length(letters)), i -> concat(left(letters, i - 1), substr(letters, i + 1))), letters))"""


def build_city_corrections(customers: DataFrame) -> DataFrame:
    """(state, spelling, city) of every spelling in ``customers`` that should be written otherwise.

    White space doesn't tell cities apart: of spellings that differ in nothing else, the most
    common one is right. A slip is a letter left out, added, changed or moved. If several
    common cities are one slip away, the most common one is taken; a city that is itself
    corrected corrects no other. Rows are first counted per spelling, in one pass. Spellings then meet through
    an equality join on shortened names, each of which few names can share.
    """
    checkpoint_dir(customers.sparkSession)
    state, city = F.col("customer_state").alias("state"), F.col("customer_city").alias("spelling")
    spellings = customers.groupBy(state, city).agg(F.count(F.lit(1)).alias("rows"))
    spellings = spellings.withColumn("letters", F.regexp_replace("spelling", r"[\s\p{Z}]+", "")).where("letters != ''").checkpoint()
    names = spellings.groupBy("state", "letters").agg(
        F.sum("rows").alias("rows"), F.max_by("spelling", F.struct("rows", "spelling")).alias("city")
    )
    keyed = names.withColumn("short", F.explode(F.expr(SHORTENED))).withColumn("short", F.xxhash64("state", "short"))
    common = keyed.select(F.col("state").alias("of_state"), F.col("letters").alias("right"), F.col("rows").alias("right_rows"), "city", "short")
    slip = F.expr("levenshtein(letters, right, 1) >= 0 or array_sort(split(letters, '')) = array_sort(split(right, ''))")
    likely = (F.length("letters") >= LEAST_LETTERS) & (F.col("rows") * TIMES_AS_COMMON <= F.col("right_rows"))
    same_state = F.col("state").eqNullSafe(F.col("of_state"))
    found = keyed.drop("city").join(common, "short").where(same_state & likely & slip)
    misspelt = found.select(F.col("state").alias("of_state"), F.col("letters").alias("right")).distinct()
    both = ["of_state", "right"]
    kept = found.join(misspelt.select(*[F.col(c).alias(f"bad_{c}") for c in both]), F.expr("of_state <=> bad_of_state and right = bad_right"), "left_anti")
    repaired = kept.groupBy("state", "letters").agg(F.max_by("city", F.struct("right_rows", "right")).alias("repaired"))
    repaired = repaired.select(F.col("state").alias("of_state"), F.col("letters").alias("wrong"), "repaired")
    written = names.join(repaired, F.expr("state <=> of_state and letters = wrong"), "left")
    written = written.select(F.col("state").alias("of_state"), F.col("letters").alias("name"), F.coalesce("repaired", "city").alias("city"))
    return (
        spellings.join(written, F.expr("state <=> of_state and letters = name"))
        .where("spelling != city")
        .select("state", "spelling", "city")
    )


def repair_cities(customers: DataFrame, corrections: DataFrame) -> DataFrame:
    """``customers`` with the city as typed and as corrected. Corrections hold no common spelling, so the join has no hot key."""
    corrected = F.expr("customer_state <=> state and customer_city = spelling")
    return customers.join(corrections, corrected, "left").select(
        "customer_id", "customer_state", F.col("customer_city").alias("typed_city"), F.coalesce("city", "customer_city").alias("city")
    )
