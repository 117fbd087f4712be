"""Binary token files: the ids of many documents in one array, with coded document boundaries.

A file holds, one after the other:

* the ids of all its documents, 2 or 4 bytes each, little-endian;
* the Elias-Fano code of the documents' ends in that array;
* the Elias-Fano code of the documents' own ids, ascending, those without one left out;
* a tail: the lengths of the three parts, the number of documents without an id, which
  come first, and the bytes per token id.

A training job maps the array into memory and asks the boundary code for the ends of
any document, without a table of 8 bytes a document.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import elias_fano
from orderlake.llm.common import new_folder, stored, table
from orderlake.llm.tokens import encoder, tokenizer_file

TAIL = "<QQQQB"
DOCUMENTS_AT_ONCE = 20_000  # that one reading task takes from a file
FILES = "file_no int, path string, documents long, ids long"
RANGES = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 4) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text) to ``folder``, in ascending order of doc_id.

    Each text is encoded whole and followed by ``end_id``; null counts as empty. The
    files' ranges of doc_id follow each other; documents without doc_id come first.
    ``id_bytes`` may be 2 where all ids are below 65,536. Returns one row per file. A file
    counts only if it is listed there: a task that is run again writes a new one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, forget = encoder(tokenizer).encode, encoder(tokenizer).forget
        filesystem, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.tokens")
        lengths, names, unnamed = [], [], 0
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        with filesystem.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.slice(at, 500)
                    ids = encode(part["text"].to_pylist(), end_id)
                    lengths += [len(x) // 4 for x in ids]
                    out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}").tobytes())
                    unnamed += part["doc_id"].null_count
                    names.append(part["doc_id"].drop_null().to_numpy())
            ends = np.cumsum(np.array(lengths, np.int64))
            parts = elias_fano.encode(ends), elias_fano.encode(np.concatenate([np.zeros(0, np.int64), *names]))
            total = int(ends[-1]) if lengths else 0
            out.write(b"".join(parts) + struct.pack(TAIL, total * id_bytes, len(parts[0]), len(parts[1]), unnamed, id_bytes))
        forget()
        row = {"file_no": [TaskContext.get().partitionId()], "path": [path], "documents": [len(lengths)], "ids": [total]}
        yield pa.RecordBatch.from_pandas(pd.DataFrame(row).astype({"file_no": "int32"}), preserve_index=False)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed files: where its ids start among all ids, their number and checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _read_range(folder, row.path, row.first, row.last, row.before)

    before = F.sum("ids").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    first = F.explode(F.sequence(F.lit(0), F.col("documents") - 1, F.lit(DOCUMENTS_AT_ONCE)))
    ranges = (
        files.withColumn("before", F.coalesce(before, F.lit(0)))
        .where("documents > 0")
        .select("path", "before", "documents", first.alias("first"))
        .withColumn("last", F.least(F.col("first") + DOCUMENTS_AT_ONCE, "documents"))
    )
    # An explicit number of partitions, one a range, as adaptive execution would merge the few bytes of their names into one task.
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RANGES)


def _read_range(folder: str, path: str, first: int, last: int, before: int) -> pd.DataFrame:
    filesystem, _ = fs.FileSystem.from_uri(folder)
    with filesystem.open_input_file(path) as file:
        size, tail = file.size(), struct.calcsize(TAIL)
        ids_size, ends_size, names_size, unnamed, id_bytes = struct.unpack(TAIL, file.read_at(tail, size - tail))
        ends = elias_fano.EliasFano(file.read_at(ends_size, ids_size))
        names = elias_fano.EliasFano(file.read_at(names_size, ids_size + ends_size))
        bounds = np.concatenate([ends.select(first - 1, first) if first else [0], ends.select(first, last)]).astype(np.int64)
        named = names.select(max(0, first - unnamed), max(0, last - unnamed))
        sums = []
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            ids = np.frombuffer(file.read_at((end - begin) * id_bytes, begin * id_bytes), f"<u{id_bytes}")
            sums.append(zlib.crc32(ids.astype("<u4")))
    doc_id = pd.array([None] * (last - first - len(named)) + named.tolist(), dtype="Int64")
    return pd.DataFrame({"doc_id": doc_id, "start": bounds[:-1] + before, "n_tokens": np.diff(bounds), "ids_crc32": sums})


def document_token_ranges(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files written from ``documents``.

    Repeated rows get a range each; a null text has only the end id.
    """
    files_folder = new_folder(spark, "tokens")
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizers)
    files = write_token_files(table(spark, folder, "documents"), files_folder, tokenizer, end_id=2, id_bytes=2)
    return read_token_files(files, files_folder)
