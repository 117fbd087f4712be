"""Near-duplicates by SimHash: fingerprints that differ in at most three of 64 bits.

A fingerprint is cut into two halves. Of two fingerprints that differ in three bits, one
half differs in one bit at most, so the halves agree in all but one place: each half is
indexed 32 times, each time with another bit left out, and equal variants are joined.
Candidates are then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import stored, table
from orderlake.operators.graph import edge_components

SEED = 42
HALF = 32
# Fingerprints of one variant that are compared all with all at once; more are first parted by a byte of the other half.
AT_ONCE = 512


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles, repeats included; zero for a text without words.

    Words are what ASCII white space separates, after lower-casing A-Z. A bit is one if
    it is set in over half of the shingles' XXH64.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and the fingerprint of the whole text, as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def variants(distinct: DataFrame) -> DataFrame:
    """64 rows per fingerprint: each half with each of its bits left out. ``variant`` holds the half, the place and the rest."""
    place = F.explode(F.sequence(F.lit(0), F.lit(2 * HALF - 1)))
    return distinct.select("fingerprint", place.alias("place")).select(
        "fingerprint",
        F.expr(
            f"(place << {HALF}) | ((fingerprint >>> (place div {HALF} * {HALF})::int)"
            f" & 4294967295L & ~(1L << (place % {HALF})))"
        ).alias("variant"),
    )


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def spanning_links(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what lies within ``max_bits`` in an array of distinct fingerprints: no more than it has members.

    A walk from member to member compares each with those not reached yet.
    """
    links, left = [], group
    while len(left):
        reach, left = [left[0]], left[1:]
        while reach and len(left):
            at = reach.pop()
            near = distance(left, at) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in left[near]]
                reach += list(left[near])
                left = left[~near]
    return links


def parted_links(group: np.ndarray, variant: int, max_bits: int) -> list[tuple[int, int]]:
    """As spanning_links, for groups of any size: fingerprints within three bits agree in one byte of the other half."""
    if len(group) <= AT_ONCE or max_bits > 3:
        return spanning_links(group, max_bits)
    other = 0 if variant >> HALF >= HALF else HALF
    links = []
    for shift in range(other, other + HALF, 8):
        byte = (group >> np.uint64(shift)) & np.uint64(255)
        order = np.argsort(byte, kind="stable")
        for part in np.split(group[order], np.flatnonzero(np.diff(byte[order])) + 1):
            links += spanning_links(part, max_bits)
    return links


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits``, without listing every such pair."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one bit left out find distances of up to 3")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_variant, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(variant: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]]) if len(variant) else np.zeros(0, int)
            sizes = np.diff(np.r_[starts, len(variant)])
            out = []
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                out += parted_links(found[start : start + size], int(variant[start]), max_bits)
            pairs = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            variant = np.concatenate([rest_variant, batch["variant"].to_numpy()])
            found = np.concatenate([rest, batch["fingerprint"].to_numpy().view(np.uint64)])
            last = int(np.searchsorted(variant, variant[-1]))  # the last group may go on in the next batch
            yield links(variant[:last], found[:last])
            rest_variant, rest = variant[last:], found[last:]
        yield links(rest_variant, rest)

    ordered = variants(distinct).repartition("variant").sortWithinPartitions("variant")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), its fingerprint and the smallest doc_id reachable by near links.

    Null texts and texts without words have fingerprint zero and are linked like any
    other. Repeated rows stay. Rows without doc_id take part; component_id is null where no row of a component has one.
    """
    rows = stored(fingerprints(documents, words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = edge_components(stored(near_links(distinct.select("fingerprint"), max_bits), "near-links"), "a", "b")
    known = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "component").select("fingerprint", "component_id")
    code = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return rows.join(named, "fingerprint").select("doc_id", code.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents``, all columns, with the first document of each near-duplicate group. Rows without doc_id stay."""
    dropped = near_duplicates(documents).where("doc_id > component_id").select("doc_id").distinct()
    return documents.join(stored(dropped, "near-copies"), "doc_id", "left_anti").select(*documents.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, three bits."""
    return near_duplicates(table(spark, folder, "documents"), words=3, max_bits=3)
