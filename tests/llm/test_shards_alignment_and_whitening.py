import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import sharding, token_alignment, whitening
from orderlake.llm.tokens import tokenizer_file

DOCUMENTS = "doc_id long, text string, hashed long, part string, slot int"


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# --- shards


def test_largest_item_goes_to_the_least_loaded_shard():
    assert sharding.least_loaded([2, 7, 3, 5, 4], 2) == [1, 0, 0, 1, 1]
    assert sharding.least_loaded([], 3) == []


def test_equal_texts_share_a_shard_and_shards_have_near_equal_sizes(spark, tmp_path):
    texts = ["copy " * 9] * 60 + [None, "", "", "é"] + [f"text {i} " * (1 + i % 17) for i in range(900)]
    rows = [(i if i % 50 else None, text, 0, "x", 7) for i, text in enumerate(texts)]
    folder = write_table(spark, tmp_path, "documents", rows, DOCUMENTS)
    found = sharding.document_shards(spark, folder).toPandas()
    assert len(found) == len(rows) and set(found["law"]) == {"bytes"} and found["grown_shard"].isna().all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 18 * 17 + 8  # no more than the largest single text
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert (found.groupby("text_crc32")["shard"].nunique() == 1).all()
    expected = {(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows if i is not None}
    assert {tuple(map(int, r)) for r in found.dropna(subset="doc_id")[["doc_id", "size", "text_crc32"]].to_numpy()} == expected


def test_small_groups_are_joined_into_parcels_and_all_columns_stay(spark):
    rows = spark.range(3000).select(F.col("id").alias("hashed"), F.lit(1).alias("parcel"), F.lit("old").alias("shard"))
    found = sharding.add_shards(rows, "hashed", F.lit(10), shards=3, parcels=20)
    assert found.columns == ["hashed", "parcel", "shard"]
    counts = {r["shard"]: r["count"] for r in found.groupBy("shard").count().collect()}
    assert sum(counts.values()) == 3000 and max(counts.values()) - min(counts.values()) <= 80


def test_an_empty_table_gives_no_shards(spark, tmp_path):
    assert sharding.document_shards(spark, write_table(spark, tmp_path, "documents", [], DOCUMENTS)).isEmpty()


# --- alignment


def test_groups_end_where_tokens_of_both_kinds_end():
    assert token_alignment.common_groups([2, 5, 6, 9], [1, 5, 7, 9]) == [(0, 2, 0, 2), (2, 4, 2, 4)]
    assert token_alignment.common_groups([1, 2, 3], [3]) == [(0, 3, 0, 1)]
    generator = np.random.default_rng(3)
    for _ in range(300):
        ends = [sorted({*generator.integers(1, 40, generator.integers(0, 20)).tolist(), 40}) for _ in "ab"]
        groups = token_alignment.common_groups(*ends)
        assert [ends[0][a1 - 1] for _, a1, _, _ in groups] == sorted(set(ends[0]) & set(ends[1]))
        assert [ends[1][b1 - 1] for *_, b1 in groups] == sorted(set(ends[0]) & set(ends[1]))


def brute_force_alignment(texts):
    """Tokens of whole texts, cut at all common ends, with links counted in plain dictionaries."""
    a = token_alignment.Vocabulary(*token_alignment.byte_level_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    b = token_alignment.Vocabulary(*token_alignment.piece_tokenizer(tokenizer_file("piece_bpe_32k.model")))
    documents, counts = [], {}
    for text in texts:
        ids = [v.encode(" " + text) if text else [] for v in (a, b)]
        if not text or any(v.spelling(i) != (" " + text).encode() for v, i in zip((a, b), ids)):
            documents.append((0, 0, "", []))
            continue
        ends = [v.ends(i) for v, i in zip((a, b), ids)]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = [
            [[i for i, e in zip(own, end) if low < e <= high] for own, end in zip(ids, ends)]
            for low, high in zip(cuts, cuts[1:])
        ]
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        spelt = ";".join("|".join(",".join(map(str, part)) for part in group) for group in groups)
        documents.append((len(ids[0]), len(ids[1]), spelt, links))
        for pair in set(links):
            counts[pair] = counts.get(pair, 0) + 1
    most = {}
    for (x, _), count in counts.items():
        most[x] = max(count, most.get(x, 0))
    return [
        (n_a, n_b, spelt.count("|"), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(spelt.encode()).hexdigest() if spelt else "")
        for n_a, n_b, spelt, links in documents
    ]


def test_documents_are_aligned_as_by_brute_force(spark, tmp_path):
    texts = [
        "The quick brown fox, unbelievably quick!", "the Quick brown\n\n fox  jumps ", None, "", " ", "   ", "a ▁ b", "a\0b c", "tab\t x \x1c y",
        "日本語 のテキスト 🎉🎉 naïve Straße İstanbul", "<s> </s> <|endoftext|> quoted", "antidisestablishmentarianism " * 40, "x" * 3000,
    ] * 2
    rows = [(i, text, 0, "x", 7) for i, text in enumerate(texts)]
    folder = write_table(spark, tmp_path, "documents", rows, DOCUMENTS)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.aligned_documents(spark, folder).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_alignment([t or "" for t in texts])


def test_no_documents_to_align(spark, tmp_path):
    assert token_alignment.aligned_documents(spark, write_table(spark, tmp_path, "documents", [], DOCUMENTS)).isEmpty()


# --- whitening


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("kind", ["spread", "equal", "tied", "one", "close"])
def test_largest_eigenpairs(size, kind):
    generator = np.random.default_rng(size)
    turn, _ = np.linalg.qr(generator.standard_normal((size, size)))
    values = {
        "spread": generator.random(size) * 1e6, "equal": np.ones(size), "tied": generator.integers(1, 4, size) * 1.0,
        "one": np.eye(size)[0], "close": np.linspace(1, 1.001, size),
    }[kind]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.largest_eigenpairs(matrix, 4)
    expected = np.sort(values)[::-1][:4]
    np.testing.assert_allclose(found, expected[expected > 0], rtol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max())
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


EMBEDDINGS = "vec_id long, embedding array<float>, x string"


def test_whitened_vectors_equal_those_of_a_plain_eigendecomposition(spark, tmp_path):
    generator = np.random.default_rng(5)
    vectors = (generator.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32).tolist()
    odd = [None, [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "a") for i, v in enumerate(vectors + vectors[:50] + odd)]
    found = whitening.whitened_vectors(spark, write_table(spark, tmp_path, "embeddings", rows, EMBEDDINGS)).toPandas()
    assert len(found) == 350 * 4 and set(found["n"]) == {300}
    x = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ components / np.sqrt(values))[:, ::-1][:, :4]
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(np.abs(got[:300]), np.abs(expected), atol=1e-9)
    np.testing.assert_array_equal(got[300:], got[:50])
    explained = found.drop_duplicates("component").sort_values("component")["explained"]
    np.testing.assert_allclose(explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    deviation = found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].to_numpy()[:300]
    np.testing.assert_array_equal(deviation, ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1))


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [0.5, 0.5], "a")] * 3, [(1, None, "a")], [(1, [], "a")]):
        assert whitening.whiten(spark.createDataFrame(rows, EMBEDDINGS)).isEmpty()


def test_deviations_beyond_64_bits_are_null():
    x, total = np.array([[2**40], [3]], np.int64), np.array([4], np.int64)
    assert whitening.deviations(x, 2, total) == [None, 4]
