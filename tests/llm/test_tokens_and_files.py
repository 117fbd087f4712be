"""Round trips of token files, packed sequences and web archives, on small tables with odd rows."""

import gzip
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import elias_fano, packing, token_files, warc
from orderlake.llm.common import new_folder
from orderlake.llm.tokens import PieceEncoder, tokenizer_file

TEXTS = ["", None, "one", "a  b", "x.\nY z", "  x \n y  ", "it's  don't 'sx", "É\nÉ. IT'S", "<|endoftext|> hi", "İ. x", "a\0b", "\x1c q"]
TEXTS += ["word " * 9000, "one", "Σ ΑΣ. x", "é. a.́ b", "\t \t", "!?. $$$ w$$$"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    encoder = PieceEncoder(tokenizer_file(name), remembered=3)
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder.encode(TEXTS, 2)):
            whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == [*whole, 2], text


@pytest.mark.parametrize("numbers", [[], [7], [-5, -5, 0, 3], [0] * 3000, list(range(0, 9_000_000, 977)), [2**62, 2**62 + 9]])
def test_coded_numbers_come_back(numbers):
    code = elias_fano.EliasFano(elias_fano.encode(np.array(numbers, np.int64)))
    assert code.select(0, len(numbers)).tolist() == numbers
    for first, last in ((0, 1), (1, 3), (1020, 1030), (2047, 2050)):
        assert code.select(first, last).tolist() == numbers[first:last]


def documents(spark):
    rows = [(i if i != 3 else None, text, 1) for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int"), rows


def test_token_files_round_trip(spark):
    table, rows = documents(spark)
    folder, path = new_folder(spark, "tokens"), tokenizer_file("byte_bpe_50k.json")
    files = token_files.write_token_files(table, folder, path, end_id=2, id_bytes=2)
    found = sorted(token_files.read_token_files(files, folder).collect(), key=lambda row: row.start)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    tokenizer.encode_special_tokens = True
    for doc_id, text, _ in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(row) for row in found] == expected


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_every_id_is_packed_once_within_the_limits(spark, limits):
    table, rows = documents(spark)
    table = table.dropDuplicates(["doc_id"]).selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'ask this', null) AS prompt")
    found = packing.pack(table, tokenizer_file("word_bpe_49k.json"), 2, limits).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append(row), sequences[row.sequence_id].append(row)
    assert set(pieces) == {row[0] for row in rows}
    for own in pieces.values():
        own.sort(key=lambda row: row.start)
        assert [row.start for row in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(row.length for row in own) == own[0].doc_tokens
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        total = sum(row.length for row in own)
        assert [row.offset for row in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert total == limits.tokens or total & (total - 1) == 0
        assert total <= limits.tokens and len(own) <= limits.segments and sum(r.loss_tokens for r in own) <= limits.loss_tokens


def test_archives_store_equal_pages_once(spark):
    # Made up for the test: the third page holds random bytes, as text, with the start of a gzip member.
    odd = "\x1f\x08 " + os.urandom(40_000).hex()
    pages = {1: "long page " * 20, 2: "short", 3: odd, 4: None, 5: "long page " * 20, 6: "short", 7: "", 8: "long page " * 20}
    table = spark.createDataFrame([(i, f"http://h/{i}\nx", html, "u") for i, html in pages.items()], "page_id long, url string, html string, digest string")
    folder = new_folder(spark, "warc")
    archives = warc.write_archives(table, folder)
    for size in (500, warc.RANGE_BYTES):
        found = {row.page_id: row for row in warc.read_archives(archives, folder, size).collect()}
        assert len(found) == len(pages)
        for page_id, html in pages.items():
            payload, row = (html or "").encode(), found[page_id]
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert (row.record_type, row.refers_to) == (("revisit", 1) if page_id in (5, 8) else ("response", None))
    read = warc.read_archives(archives, folder, 500).select("page_id", F.spark_partition_id().alias("task"))
    assert read.select("task").distinct().count() > 4, "ranges are read by several tasks"
    for row in archives.collect():
        with gzip.open(row.path) as file:
            assert file.read(8) == b"WARC/1.1", "other tools can read the archive"
