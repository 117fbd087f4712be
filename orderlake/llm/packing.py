"""Packing token sequences of a fixed length under several limits at once.

Vector bin packing: a piece of a document takes tokens, one segment and tokens that bear
loss. A sequence is filled with the piece whose needs have the largest dot product with
what the sequence has left; once none fits whole, that piece is cut to fill it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import table
from orderlake.llm.tokens import encoder, tokenizer_file

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"
)
NAMES = [part.split()[0] for part in PIECES.split(", ")]
WAITING = 2048  # pieces among which the next one is chosen


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Piece:
    """The ids of a document from ``start`` up to ``end``; the first ``prompt`` of the document bear no loss."""

    doc_id: int | None
    ids: bytes
    prompt: int
    start: int
    end: int

    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.prompt))

    def cut(self, tokens: int, loss_tokens: int) -> int:
        """The end of the longest part from the start that keeps to both limits."""
        return min(self.end, self.start + tokens, max(self.start, self.prompt) + loss_tokens)


class Packer:
    """Fills sequences from the documents of one task.

    A sequence that can't be filled is cut back to the largest power of two, the rest
    of it going into the next one, so that none needs padding.
    """

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Piece] = []
        self.needs = np.zeros((2 * WAITING, 3))
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, prompt: int = 0) -> None:
        start, end = 0, len(ids) // 4
        while start < end:
            piece = Piece(doc_id, ids, prompt, start, end)
            piece.end = piece.cut(self.limits.tokens, self.limits.loss_tokens)
            start = piece.end
            if piece.end - piece.start == self.limits.tokens:
                self._write([piece])
            else:
                self._wait(piece)
                if len(self.waiting) >= WAITING:
                    self._fill()

    def finish(self) -> None:
        while self.waiting:
            self._fill()

    def _wait(self, piece: Piece) -> None:
        if len(self.waiting) == len(self.needs):
            self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])
        self.needs[len(self.waiting)] = piece.end - piece.start, 1, piece.loss()
        self.waiting.append(piece)

    def _take(self, at: int) -> Piece:
        piece, last = self.waiting[at], self.waiting.pop()
        if last is not piece:
            self.waiting[at] = last
            self.needs[at] = self.needs[len(self.waiting)]
        return piece

    def _fill(self) -> None:
        left, chosen = self.most.copy(), []
        while self.waiting and left[0] and left[1]:
            needs = self.needs[: len(self.waiting)]
            worth = needs @ (left / self.most**2)
            fits = (needs <= left).all(axis=1)
            at = int(np.argmax(np.where(fits, worth, -1.0) if fits.any() else worth))
            piece = self._take(at)
            end = piece.cut(int(left[0]), int(left[2]))
            if end == piece.start:  # only tokens that bear loss are left, and no more of them may go in
                self._wait(piece)
                break
            if end < piece.end:
                self._wait(Piece(piece.doc_id, piece.ids, piece.prompt, end, piece.end))
                piece.end = end
            left -= piece.end - piece.start, 1, piece.loss()
            chosen.append(piece)
        total = self.limits.tokens - int(left[0])
        over = total - (1 << (total.bit_length() - 1)) if left[0] else 0
        while over:
            piece = chosen[-1]
            moved = min(over, piece.end - piece.start)
            self._wait(Piece(piece.doc_id, piece.ids, piece.prompt, piece.end - moved, piece.end))
            piece.end -= moved
            over -= moved
            if piece.end == piece.start:
                chosen.pop()
        self._write(chosen)

    def _write(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            length = p.end - p.start
            crc = zlib.crc32(memoryview(p.ids)[4 * p.start : 4 * p.end])
            self.rows.append((p.doc_id, p.start, length, crc, len(p.ids) // 4, self.sequence, offset, p.loss()))
            offset += length
        self.sequence += 1


def pack(documents: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Pack the ids of ``documents`` (doc_id, text, and ``prompt`` if there is such a column) into sequences.

    The ids are those of ``prompt``, which bear no loss, then those of ``text`` and
    ``end_id``; null counts as empty. Every id lies in exactly one piece. Each task packs the
    documents it reads, so nothing is shuffled; sequence ids are unique, not gapless.
    Repeated rows and rows without doc_id are packed like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = Packer(limits, TaskContext.get().partitionId() << 36)

        def rows() -> pa.RecordBatch:
            found, packer.rows = packer.rows, []
            columns = zip(*found) if found else [[]] * len(NAMES)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], NAMES)

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                prompts = part["prompt"].to_pylist()
                before = [x[:-4] for x in encode(prompts, end_id)] if any(prompts) else [b""] * len(prompts)
                for doc_id, first, ids in zip(part["doc_id"].to_pylist(), before, encode(part["text"].to_pylist(), end_id)):
                    packer.add(doc_id, first + ids, len(first) // 4)
                yield rows()
        packer.finish()
        yield rows()
        encoder(tokenizer).forget()

    prompt = F.col("prompt") if "prompt" in documents.columns else F.lit(None).cast("string").alias("prompt")
    return documents.select("doc_id", "text", prompt).mapInArrow(run, PIECES)


def pack_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``documents`` in sequences of 4096 tokens of the lower-case word vocabulary, all of which bear loss."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizers)
    return pack(documents.select("doc_id", "text"), tokenizer, end_id=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all ``documents`` and where each lies in the packed sequences."""
    return pack_documents(table(spark, folder, "documents"))
