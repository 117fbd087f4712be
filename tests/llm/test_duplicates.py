"""Exact and near-duplicates against brute force, on small tables with odd rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import exact_dedup, simhash

DOCUMENTS = "doc_id long, text string, source string, kept string"


def odd_documents(spark):
    rows = [(1, "Same Text"), (2, "same text"), (3, "SAME TEXT"), (4, ""), (5, None), (6, "É"), (7, "é"), (8, "a b c " * 5000)]
    rows += [(9, "repeated"), (9, "repeated"), (None, "same text"), (10, "same text ")]
    return spark.createDataFrame([(i, text, "s", "own column") for i, text in rows], DOCUMENTS)


def test_exact_duplicates_keep_the_largest_id(spark):
    found = exact_dedup.mark_duplicates(odd_documents(spark)).collect()
    assert len(found) == 12
    by_id = defaultdict(list)
    for row in found:
        by_id[row.doc_id].append((row.keep_id, row.group_size, row.kept))
    assert by_id[1] == by_id[2] == by_id[None] == [(3, 4, False)] and by_id[3] == [(3, 4, True)]
    assert by_id[4] == [(5, 2, False)] and by_id[5] == [(5, 2, True)]
    assert by_id[6] == [(6, 1, True)] and by_id[7] == [(7, 1, True)], "only A-Z is lower-cased"
    assert sorted(by_id[9]) == [(9, 2, False), (9, 2, True)]
    empty = next(row for row in found if row.doc_id == 5)
    assert empty.text_sha256 == hashlib.sha256(b"").hexdigest()


def test_exact_index_splits_full_buckets(spark):
    documents = spark.range(400).selectExpr("id AS doc_id", "'text ' || id AS text")
    index = exact_dedup.build_index(documents, bucket_entries=50)
    sizes = [row["count"] for row in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 400 and len(sizes) > 4 and max(sizes) <= 50
    assert exact_dedup.mark_duplicates(documents, bucket_entries=50).where("kept").count() == 400


def test_texts_that_share_a_key_are_told_apart_in_their_bucket(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_key", lambda text: F.length(text).cast("long"))
    documents = spark.range(90).selectExpr("id AS doc_id", "'text ' || (10 + id % 30) AS text")
    index = exact_dedup.build_index(documents)
    chains = index.groupBy("bucket", "key").agg(F.count("*").alias("texts"), F.collect_set("group_size").alias("sizes"))
    assert [(row.texts, row.sizes) for row in chains.collect()] == [(30, [3])]
    assert sorted(row.doc_id for row in exact_dedup.mark_duplicates(documents).where("kept").collect()) == list(range(60, 90))


def test_dropping_duplicates_keeps_columns_and_one_row_each(spark):
    kept = exact_dedup.drop_duplicates(odd_documents(spark))
    assert kept.columns == ["doc_id", "text", "source", "kept"]
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id) == [3, 5, 6, 7, 8, 9, 10]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert exact_dedup.mark_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0


def test_links_connect_what_lies_within_three_bits(spark):
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(20)]
    numbers = {c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4))) for c in centres for _ in range(60)}
    numbers = np.array(sorted(numbers), np.uint64)
    table = spark.createDataFrame([(int(n),) for n in numbers.view(np.int64)], "fingerprint long")
    group = {int(n): int(n) for n in numbers}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for n in numbers:
        for near in numbers[np.bitwise_count(numbers ^ n) <= 3]:
            group[root(int(n))] = root(int(near))
    expected = {int(n): root(int(n)) for n in numbers}
    group = {int(n): int(n) for n in numbers}
    for a, b in simhash.near_links(table).collect():
        a, b = (int(np.int64(x).view(np.uint64)) for x in (a, b))
        assert (a ^ b).bit_count() <= 3
        group[root(a)] = root(b)
    pairs = {(expected[int(n)], root(int(n))) for n in numbers}
    assert len(pairs) == len(set(expected.values())) == len({b for _, b in pairs})


def test_large_groups_are_parted_without_losing_links():
    random.seed(4)
    group = np.array(sorted({random.getrandbits(12) for _ in range(1500)}), np.uint64)
    whole, parted = simhash.spanning_links(group, 3), simhash.parted_links(group, 32 << 32, 3)
    assert len(whole) == len(group) - 1
    reached, todo = set(), [int(group[0])]
    links = defaultdict(set)
    for a, b in parted:
        links[a].add(b), links[b].add(a)
    while todo:
        at = todo.pop()
        if at not in reached:
            reached.add(at)
            todo += links[at]
    assert reached == set(map(int, group))


def test_near_duplicates_of_odd_documents(spark):
    found = {row.doc_id: row for row in simhash.near_duplicates(odd_documents(spark)).collect()}
    assert found[4].fingerprint == found[5].fingerprint == "0" * 16
    assert found[5].component_id == 4 and found[3].component_id == found[10].component_id == 1
