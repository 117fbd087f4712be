"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Of all rates that give each
source its target of words, those are chosen that stay closest, by relative entropy, to
taking each document once. They have the form exp(tilt * size), cut off at the most
copies allowed, with one tilt per source, found by Newton steps on the convex dual
problem. Rates are then rounded to whole copies. Everything is built-in DataFrame work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import free_names, stored, table

WORD = r"[^\x20\x09-\x0D]+"
# Documents that are rounded together; more are dealt to groups by a hash of their id.
TOGETHER = 2000
# Parts of a source's target by which the rates, and then the whole copies, may miss it.
CLOSE_RATES = 1e-4
CLOSE_COPIES = 2e-3
STEPS_AT_ONCE = 3


@dataclass(frozen=True)
class Mix:
    """How to mix: weights that the sources take in turn, all words taken as a share of those there are, most copies."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    copies: int = 2


def source_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size): its part, by weight, of the words to take.

    Sources in code point order, null last, take the weights in turn. No target exceeds
    ``mix.copies`` times its source's size; the excess goes to the others by weight. So all
    others get one amount per weight, the ``level``: sources are filled in the order of what
    they hold per weight until the level that the rest would get is no more than that.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(mix.weights) + 1
    filled = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, mix.weights)), place.cast("int")))
        .withColumn("room", F.col("source_size") * float(mix.copies))
        .withColumn("before", F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("rest", (F.sum("source_size").over(everything) * mix.share - F.col("before")) / F.col("open"))
    )
    enough = F.when(F.col("rest") * F.col("weight") <= F.col("room"), F.struct("before", "rest"))
    level = F.min(enough).over(everything)["rest"]
    target = F.least(F.col("room"), F.coalesce(level * F.col("weight"), F.col("room")))
    return filled.withColumn("target", target).select(*sources.columns, "target")


def newton_step(sizes: DataFrame, state: DataFrame, copies: int) -> DataFrame:
    """One step for every source: rates at the present tilt, their words, and a better tilt.

    ``low`` and ``high`` hold the solution. A step that would leave them halves them instead.
    """
    scaled = F.col("size") / F.col("mean")
    rate = F.least(F.exp(F.least(F.col("tilt") * scaled, F.lit(700.0))), F.lit(float(copies)))
    words = F.col("n") * F.col("size") * rate
    sums = (
        sizes.join(state.select("source_key", "tilt", "mean"), "source_key")
        .groupBy("source_key")
        .agg(F.sum(words).alias("words"), F.sum(F.when(rate < copies, words * scaled).otherwise(0.0)).alias("slope"))
    )
    gap = F.col("words") - F.col("target")
    newton = F.col("tilt") - gap / F.when(F.col("slope") > 0, F.col("slope"))
    half = (F.col("low") + F.col("high")) / 2
    inside = newton.isNotNull() & (newton > F.coalesce("low", newton - 1)) & (newton < F.coalesce("high", newton + 1))
    close = F.abs(gap) <= F.col("target") * CLOSE_RATES
    beyond = F.when(gap > 0, F.col("tilt") * 2 - 1).otherwise(F.col("tilt") * 2 + 1)
    return (
        state.join(sums, "source_key")
        .withColumn("low", F.when(gap <= 0, F.col("tilt")).otherwise(F.col("low")))
        .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
        .withColumn("done", F.col("done") | close)
        .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).when(inside, newton).otherwise(F.coalesce(half, beyond)))
        .select(*state.columns)
    )


def tilts(rows: DataFrame, targets: DataFrame, copies: int) -> DataFrame:
    """The tilt of each source whose target is neither nothing nor all it can give: (source_key, tilt, mean).

    Sizes count in units of the source's mean. A step reads one row per source and size,
    however many documents have it.
    """
    sizes = stored(rows.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    means = sizes.groupBy("source_key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    nothing = F.lit(None).cast("double")
    state = (
        targets.where((F.col("target") > 0) & (F.col("target") < F.col("source_size") * copies))
        .join(means, "source_key")
        .select("source_key", "target", "mean", F.lit(0.0).alias("tilt"), nothing.alias("low"), nothing.alias("high"))
        .withColumn("done", F.lit(False))
    )
    state = stored(state, "tilts")
    while not state.where("not done").isEmpty():
        for _ in range(STEPS_AT_ONCE):
            state = newton_step(sizes, state, copies)
        state = stored(state, "tilts")
    return state.select("source_key", "tilt", "mean")


def rounded(rows: DataFrame, groups: int) -> DataFrame:
    """Turn ``rate`` into whole ``copies``, so that in a group the copies follow the sum of the rates.

    Documents of one source and group are ordered by size; each takes the whole numbers
    that the running sum of rates passes. So what one is rounded up, another of about its
    size is rounded down. Where the sum starts is a hash, so that small groups don't all
    round the same way.
    """
    group = Window.partitionBy("source_key", "group").orderBy("size", F.xxhash64("doc_id"), "row")
    start = F.pmod(F.xxhash64("source_key", "group"), F.lit(1_000_000)) / 1e6
    upto = F.floor(start + F.sum("rate").over(group.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.coalesce(F.sum("rate").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    # Dealt anew, as rows may come from a join by source alone, which would leave a large source in one task.
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups))).repartition("source_key", "group")
    return grouped.withColumn("copies", upto - F.floor(start + before))


def evened(rows: DataFrame, targets: DataFrame, copies: int) -> DataFrame:
    """Bring sources that rounding left off their target closer to it, one document of each at a time.

    A document whose size comes nearest to the gap gains or loses a copy, as long as that
    narrows the gap. Large sources are close from the start and aren't read again.
    """
    changes = None
    words = rows.groupBy("source_key").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    gaps = stored(targets.join(words, "source_key").select("source_key", "target", (F.col("target") - F.col("words")).alias("gap")), "gaps")
    while True:
        wide = gaps.where(F.abs("gap") > F.col("target") * CLOSE_COPIES)
        if wide.isEmpty():
            break
        free = rows if changes is None else rows.join(changes, "row", "left_anti")
        fits = F.when(F.col("gap") > 0, F.col("copies") < copies).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("gap") - F.col("size"))
        best = (
            free.join(wide, "source_key")
            .where(fits & (left < F.abs("gap")))
            .groupBy("source_key")
            .agg(F.min(F.struct(left.alias("left"), F.xxhash64("doc_id").alias("order"), "row", "size", F.signum("gap").alias("change"))).alias("best"))
            .select("source_key", "best.row", "best.size", F.col("best.change").cast("long").alias("change"))
        )
        best = stored(best, "changes")
        if best.isEmpty():
            break
        changes = best.select("row", "change") if changes is None else changes.unionByName(best.select("row", "change"))
        moved = F.coalesce(F.col("size") * F.col("change"), F.lit(0))
        gaps = stored(
            gaps.join(best, "source_key", "left").select("source_key", "target", (F.col("gap") - moved).alias("gap")), "gaps"
        )
    if changes is None:
        return rows
    return rows.join(changes, "row", "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))


def mixed(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How often the mix takes each row of ``documents`` (doc_id, text, source), and its source's target.

    A document's size is its number of words; null text has none. A null source is a source
    of its own. The result depends on the rows alone, not on how they are dealt to tasks,
    unless rows repeat both doc_id and size. Rows without doc_id and repeated rows are
    documents of their own.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # joins drop null keys
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select("doc_id", "source", name.alias("source_key"), size.alias("size"))
    rows = stored(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, mix), "targets")
    tilted = targets.join(tilts(rows, targets, mix.copies), "source_key", "left")
    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(700.0))), F.lit(float(mix.copies)))
    whole = F.when(F.col("target") > 0, F.lit(float(mix.copies))).otherwise(0.0)
    groups = rows.count() // TOGETHER + 1
    rated = rows.join(tilted.drop("source"), "source_key").withColumn("rate", F.coalesce(rate, whole))
    copied = stored(rounded(rated, groups), "copies")
    return evened(copied, targets, mix.copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate", "source"
    )


def mix_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``documents``, all columns, with as many rows for each as the mix takes copies.

    Rows that share a doc_id, or have none, each get the average of their copies, rounded.
    """
    taken_id, copies, copy = free_names(documents, "taken_id", "taken_copies", "taken_copy")
    taken = mixed(documents, mix).groupBy(F.col("doc_id").alias(taken_id)).agg(F.round(F.avg("copies")).cast("int").alias(copies))
    taken = stored(taken, "copies").where(F.col(copies) > 0)
    joined = documents.join(taken, documents["doc_id"].eqNullSafe(taken[taken_id]))
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*documents.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``: half as many words again as there are, sources weighing 5, 2 and 1 in turn."""
    return mixed(table(spark, folder, "documents"))
