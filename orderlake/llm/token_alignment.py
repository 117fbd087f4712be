"""Aligning the tokens of two tokenizers: which tokens of one cover the same bytes as which of the other.

Where a token of each ends at the same byte, a text can be cut. Divide and conquer finds all
such cuts: one near the middle, by bisection, then those of both halves. What lies between
two neighbouring cuts is a group, whose tokens are linked to each other. Counted over a
corpus, the links tell which token of one vocabulary stands for which of the other, for
instance to carry embeddings or logits over from one model to another.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import stored, table
from orderlake.llm.tokens import tokenizer_file

# Both tokenizers end a token before a space that follows another character.
WORDS = re.compile(r"(?<=\S)(?= )")
REMEMBERED = 400_000  # distinct words that one task remembers; beyond that it forgets those not seen lately
TOGETHER = 200  # words that are encoded as one text
BLOCK = 16_000_000  # characters of the documents whose pairs are listed together
CUT_DOCUMENTS = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<int>, times array<int>, a array<int>, b array<int>, documents array<int>"
)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

# Encodes a text that begins with a space.
Encoder = Callable[[str], list[int]]


def byte_level_tokenizer(path: str) -> tuple[Encoder, list[bytes]]:
    """What encodes a text that begins with a space by a byte-level BPE file, and the bytes of each of its ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Printable characters of Latin-1 stand for their own byte, and those from 256 on for the other bytes in order.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    entries = [b""] * tokenizer.get_vocab_size()
    for token, at in tokenizer.get_vocab().items():
        entries[at] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, entries


def piece_tokenizer(path: str) -> tuple[Encoder, list[bytes]]:
    """The same for a sentencepiece file, which puts the first space before a text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entries = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    space = [model.piece_to_id("▁")]
    return lambda text: model.encode(text[1:], num_threads=1) or space, entries


def common_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Where to cut two token sequences, given the byte at which each token ends.

    Both end at the same byte. Each group is (from a, to a, from b, to b), in order.
    """
    groups, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        cut = None
        if a1 - a0 > 1 and b1 - b0 > 1:
            at, step = (a0 + a1) // 2 - 1, 1
            while a0 <= at < a1 - 1:  # outwards from the middle
                there = bisect_left(b, a[at], b0, b1 - 1)
                if b[there] == a[at] and there < b1 - 1:
                    cut = at + 1, there + 1
                    break
                at += step
                step = -step - 1 if step > 0 else -step + 1
        if cut:
            waiting += [(cut[0], a1, cut[1], b1), (a0, cut[0], b0, cut[1])]
        else:
            groups.append((a0, a1, b0, b1))
    return groups


class Vocabulary:
    """A tokenizer with the bytes and the decimal text of each of its ids."""

    def __init__(self, encode: Encoder, entries: list[bytes]) -> None:
        self.encode, self.entries = encode, entries
        self.sizes = np.array([len(entry) for entry in entries])
        self.texts = [str(i) for i in range(len(entries))]

    def spelling(self, ids: list[int]) -> bytes:
        return b"".join([self.entries[i] for i in ids])

    def ends(self, ids: list[int]) -> list[int]:
        """The byte at which each token ends."""
        return self.sizes[ids].cumsum().tolist()


class Aligner:
    """Aligns texts word by word, each distinct word once."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self.a, self.b = a, b
        # Per word its tokens of both kinds, groups, links as pairs of ids, and groups as text.
        self.known: dict[str, tuple[int, int, int, bytes, str] | None] = {}
        self.older: dict[str, tuple[int, int, int, bytes, str] | None] = {}

    def words(self, text: str) -> list[str]:
        """``text`` with a space before it, cut where both tokenizers end a token."""
        text = " " + text
        if "  " in text or "\0" in text:
            return WORDS.split(text)
        return text.replace(" ", "\0 ").split("\0")[1:]

    def learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED // 2:
            self.older, self.known = self.known, {}
        new = words.difference(self.known)
        earlier = [word for word in new if word in self.older]
        self.known.update(zip(earlier, map(self.older.__getitem__, earlier)))
        new.difference_update(earlier)
        ends = [word for word in new if word[-1].isspace()]  # white space would join that of the next word
        rest = list(new.difference(ends))
        for row in [[word] for word in ends] + [rest[at : at + TOGETHER] for at in range(0, len(rest), TOGETHER)]:
            self._learn_row(row)

    def _learn_row(self, words: list[str]) -> None:
        """Align words as one text, which costs less than one text each. Words that their tokens don't spell are known as None."""
        text = "".join(words)
        a, b = self.a.encode(text), self.b.encode(text)
        if self.a.spelling(a) == text.encode() == self.b.spelling(b):
            ends_a, ends_b, end, a0, b0 = self.a.ends(a), self.b.ends(b), 0, 0, 0
            for word in words:
                end += len(word.encode())
                a1, b1 = bisect_left(ends_a, end, a0) + 1, bisect_left(ends_b, end, b0) + 1
                self.known[word] = self.align(a[a0:a1], b[b0:b1], ends_a[a0:a1], ends_b[b0:b1])
                a0, b0 = a1, b1
        elif len(words) == 1:
            self.known[text] = None
        else:
            for word in words:
                self._learn_row([word])

    def align(self, a: list[int], b: list[int], ends_a: list[int], ends_b: list[int]) -> tuple[int, int, int, bytes, str]:
        """The number of tokens and groups, the links and the groups as text, of two token sequences of one text."""
        groups, links, spelt, texts_a, texts_b = common_groups(ends_a, ends_b), [], [], self.a.texts, self.b.texts
        for a0, a1, b0, b1 in groups:
            if a1 - a0 == 1 == b1 - b0:
                links.append(a[a0] << 32 | b[b0])
                spelt.append(f"{texts_a[a[a0]]}|{texts_b[b[b0]]}")
            else:
                links += [x << 32 | y for x in a[a0:a1] for y in b[b0:b1]]
                spelt.append(",".join([texts_a[x] for x in a[a0:a1]]) + "|" + ",".join([texts_b[y] for y in b[b0:b1]]))
        return len(a), len(b), len(groups), array("q", links).tobytes(), ";".join(spelt)


def cut_documents(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The tokens, groups and links of each document (doc_id, text), and the distinct pairs of each block of documents.

    A document's ``pairs`` are places in its block's list, each linked as often as ``times`` says. The list
    itself, with the number of the block's documents that hold each pair, is a row without
    ``n_a``. A block thus repeats a pair once, however many of its documents hold it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Vocabulary(*byte_level_tokenizer(a_file)), Vocabulary(*piece_tokenizer(b_file)))
        names = [part.split()[0] for part in CUT_DOCUMENTS.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int32())] * 5
        block, rows, links, size = TaskContext.get().partitionId() << 32, [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal block, rows, links, size
            held = [np.unique(found, return_counts=True) for found in links]
            pairs, documents = np.unique(np.concatenate([np.zeros(0, np.int64), *[p for p, _ in held]]), return_counts=True)
            for at in range(0, len(rows), 500):
                part = [
                    (block, *row, np.searchsorted(pairs, own).astype(np.int32), times.astype(np.int32), None, None, None)
                    for row, (own, times) in zip(rows[at : at + 500], held[at : at + 500])
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)
            for at in range(0, len(pairs), 100_000):
                some = pairs[at : at + 100_000]
                whole = block, at, None, None, None, None, None, None, None, some >> 32, some & (2**32 - 1), documents[at : at + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([v if v is None or isinstance(v, int) else v.astype(np.int32)], k) for v, k in zip(whole, kinds)], names)
            block, rows, links, size = block + 1, [], [], 0

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part["text"].to_pylist()]
                split = [aligner.words(text) if text else [] for text in texts]
                aligner.learn(set().union(*split))
                for doc_id, words in zip(part["doc_id"].to_pylist(), split):
                    found = [aligner.known[word] for word in words]
                    if not found or None in found:
                        rows.append((doc_id, 0, 0, 0, 0, ""))
                        links.append(np.zeros(0, np.int64))
                        continue
                    n_a, n_b, groups, linked, spelt = zip(*found)
                    links.append(np.frombuffer(b"".join(linked), np.int64))
                    digest = hashlib.sha256(";".join(spelt).encode()).hexdigest()
                    rows.append((doc_id, sum(n_a), sum(n_b), sum(groups), len(links[-1]), digest))
                size += sum(map(len, texts))
                if size >= BLOCK:
                    yield from finished()
        if rows:
            yield from finished()

    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, CUT_DOCUMENTS), "cut-documents")


def pair_places(cut: DataFrame) -> DataFrame:
    """One row per block and pair: the pair's place in the block's list and the number of the block's documents that hold it."""
    lists = cut.where("n_a is null").select("block", F.col("doc_id").alias("first"), F.arrays_zip("a", "b", "documents").alias("listed"))
    return lists.select("block", "first", F.posexplode("listed").alias("at", "pair")).select(
        "block", (F.col("first") + F.col("at")).cast("int").alias("place"), "pair.a", "pair.b", "pair.documents"
    )


def pair_counts(cut: DataFrame) -> DataFrame:
    """How many documents hold each linked pair (a, b), and whether that is the most for its token ``a``."""
    counts = pair_places(cut).groupBy("a", "b").agg(F.sum("documents").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How each document's tokens by a byte-level BPE file (a) and a sentencepiece file (b) are linked.

    Both encode the text after a space. Per document: tokens, groups, links, the links whose pair no other pair of
    the same token ``a`` exceeds in documents (ties included), the sum of the links' numbers of documents, and a digest
    of the groups. Null and empty texts, and texts that the tokens don't spell, have no tokens. Every row counts as a document,
    repeated ones and those without doc_id too. Extra columns are ignored.
    """
    cut = cut_documents(documents, a_file, b_file)
    counts = stored(pair_counts(cut), "pair-counts")
    places = pair_places(cut).join(counts, ["a", "b"]).select(F.col("block").alias("listed_by"), "place", "count", "best")

    def score(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        count[pairs["place"]], best[pairs["place"]] = pairs["count"], pairs["best"]
        held = list(zip(rows["pairs"], rows["times"]))
        return rows.assign(
            n_best=[int(best[own] @ times) for own, times in held], count_sum=[int(count[own] @ times) for own, times in held]
        )[[part.split()[0] for part in ALIGNED.split(", ")]]

    rows = cut.where("n_a is not null").select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times")
    return rows.groupBy("block").cogroup(places.groupBy("listed_by")).applyInPandas(score, ALIGNED)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary are linked in each of the ``documents``."""
    files = tokenizer_file("byte_bpe_50k.json", tokenizers), tokenizer_file("piece_bpe_32k.model", tokenizers)
    return align_documents(table(spark, folder, "documents"), *files)
