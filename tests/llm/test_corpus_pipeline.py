"""The whole pipeline, from documents with odd rows to packed sequences."""

import random
from collections import defaultdict

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def test_from_documents_to_packed_sequences(spark, tmp_path):
    # Made up for the test: sentences of a few words, shouted junk, exact and near copies, and rows without text or id.
    random.seed(7)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "en", "ir", "ole", "um")]
    good = [" ".join(random.choices(words, k=80)) for _ in range(120)]
    junk = [" ".join(random.choices(["BUY", "!!!", "NOW", "$$$"], k=60)) + str(i) for i in range(60)]
    texts = dict(enumerate(good + junk))
    texts |= {500 + i: text.upper() if i % 2 else text for i, text in enumerate(good[:10])}  # copies but for case
    texts |= {600 + i: f"{text} {text} {text} {text} end" for i, text in enumerate(good[10:12])}
    texts |= {700 + i: f"{text} {text} {text} {text} fin" for i, text in enumerate(good[10:12])}  # near copies of those
    rows = [(i, text, "xx", f"s{i % 3}", len(text), "own") for i, text in texts.items()]
    rows += [(900, None, None, None, None, None), (901, "", None, None, 0, None), (None, good[5] + " no id", "xx", "s0", 0, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 120)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    documents, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.stored(stage(spark, documents, str(tmp_path)), "stage")
        assert documents.columns == [part.split()[0] for part in DOCUMENTS.split(", ")]
        kept.append({r.doc_id for r in documents.collect()})
    after_quality, after_exact, after_near, after_mix = kept
    assert set(range(120)) <= after_quality and not after_quality & set(range(120, 180))
    assert {i for i in range(10)} & after_exact == set() and set(range(500, 510)) <= after_exact, "the largest id stays"
    assert {10, 11} <= after_near and not after_near & {600, 601, 700, 701}, "repeating a text hardly changes it"
    assert after_mix <= after_near and len(after_mix & after_near) > 0.8 * len(after_near)

    sequences, pieces = defaultdict(list), defaultdict(int)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id] += row.length
    assert set(pieces) == after_mix
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))


def test_no_documents_at_all(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
