"""A compact filter for the rows of a large table whose key is in a set of keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import checkpoint_dir

# Slots per expected key, and the fewest and most slots: 128 KB and 64 MB of bits.
SLOTS_PER_KEY, FEWEST_SLOTS, MOST_SLOTS = 16, 1 << 20, 1 << 29

# From so many rows on, it pays to find the repeated keys before choosing a row of each.
MANY_ROWS = 100_000


class KeyFilter:
    """One bit for each slot that a key of the set hashes to.

    The bits are broadcast, so rows are dropped where they are read and only the others are
    shuffled. No row of the set is lost. About one other key in ``SLOTS_PER_KEY`` passes too,
    the same ones in every table that is filtered: use it where a few more keys do no harm.
    NULL keys never pass.
    """

    def __init__(self, keys: DataFrame, expected: int):
        checkpoint_dir(keys.sparkSession)
        (self.key,) = keys.columns
        self.slots = min(MOST_SLOTS, max(FEWEST_SLOTS, SLOTS_PER_KEY * expected))
        self.bits = (
            keys.where(F.col(self.key).isNotNull())
            .groupBy(F.bitmap_bucket_number(self._slot()).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(self._slot())).alias("_bits"))
            .checkpoint()
        )

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.slots)) + 1

    def keep(self, rows: DataFrame) -> DataFrame:
        """The rows whose key passes."""
        return self._marked(rows).where("_passes").select(*rows.columns)

    def leave(self, rows: DataFrame) -> DataFrame:
        """The rows whose key doesn't pass: none of them has a key of the set."""
        return self._marked(rows).where("NOT _passes").select(*rows.columns)

    def _marked(self, rows: DataFrame) -> DataFrame:
        at = F.bitmap_bit_position(self._slot())
        byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        passes = F.col(self.key).isNotNull() & (F.getbit(byte, (at % 8).cast("int")) == 1)
        joined = rows.join(F.broadcast(self.bits), F.bitmap_bucket_number(self._slot()) == F.col("_bucket"), "left")
        return joined.withColumn("_passes", F.coalesce(passes, F.lit(False)))


def choose_among_repeated(
    rows: DataFrame, keys: Sequence[str], choose: Callable[[DataFrame], DataFrame], many_rows: int = MANY_ROWS
) -> DataFrame:
    """``choose(rows)``, where ``choose`` keeps one row of each key, for stored rows whose keys mostly come once.

    Of many rows only those whose key has several are shuffled. They are found by a hash of
    the key, at the cost of two more scans.
    """
    count = rows.count()
    if count < many_rows:
        return choose(rows)
    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    several = hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    several = KeyFilter(several.select("_key"), count // 4)
    return choose(several.keep(hashed).drop("_key")).unionByName(several.leave(hashed).drop("_key"))


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key isn't among ``keys``, few of all: rows that the filter rules out aren't shuffled."""
    few = KeyFilter(keys, keys.count())
    return few.leave(rows).unionByName(few.keep(rows).join(keys, few.key, "left_anti"))
