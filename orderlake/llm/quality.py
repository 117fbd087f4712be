"""Document quality: random-indexing word vectors, pooled per document, and a small neural network.

Every word has a fixed sparse random vector. A word's own vector is the sum of the random
vectors of its neighbours in all documents, so words used alike lie close together. A
document is the mean of its words' vectors. A two-layer network, fitted on a sample of the
labelled documents, tells good ones from bad ones, and a temperature fitted on texts it hasn't seen makes its scores probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.common import free_names, table

# The most labelled documents that a model is fitted on: those whose ids have the smallest hash.
TRAINING_DOCUMENTS = 8000
LONGEST = 200_000  # characters of a text that the network learns from
WORDS = 1 << 15  # slots for words; words that share a slot share a vector
SIZE = 64
ONES = 4  # places of a random vector that aren't zero
HIDDEN = 32
NEIGHBOURS = 2
EPOCHS = 60
REJECTED_BELOW = 0.3
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|\n")
REMEMBERED = 200_000

# Slots of marks that describe a word beside its letters.
AGAIN, CAPITALS, SHORT = 0, 1, 2
MARKS = 3


class Slots(dict):
    """The slot of each word, whatever its case; one for each task, so that its memory goes with the task."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = MARKS + zlib.crc32(word.lower().encode("utf-8", "replace")) % (WORDS - MARKS)
        return found


def tokens(text: str | None, slots: Slots) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's words and punctuation, and how often each mark applies.

    Marks: the word repeats the one before it; it is all capitals, of two letters or more;
    the text has no words at all.
    """
    words = TOKEN.findall(text or "")
    found = np.fromiter(map(slots.__getitem__, words), np.int64, len(words))
    marks = np.zeros(MARKS)
    marks[AGAIN] = np.count_nonzero(found[1:] == found[:-1])
    marks[CAPITALS] = sum(map(str.isupper, filter(lambda w: len(w) > 1, words)))
    marks[SHORT] = not words
    return found, marks


def random_ones() -> tuple[np.ndarray, np.ndarray]:
    """The places of every slot's fixed random vector that aren't zero, and their signs. A place can be there twice."""
    random = np.random.default_rng(1)
    drawn = [(random.integers(0, SIZE, WORDS), random.choice([-1, 1], WORDS)) for _ in range(ONES)]
    places, signs = zip(*drawn)
    return np.stack(places, axis=1), np.stack(signs, axis=1)


def add_neighbours(context: np.ndarray, texts: list[np.ndarray], ones: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to each slot's row of ``context`` the random vectors of its neighbours in ``texts``."""
    places, signs = ones
    gap = np.full(NEIGHBOURS, -1)  # keeps apart the words of texts that follow each other
    joined = np.concatenate([gap, *(part for found in texts for part in (found, gap))])
    flat = context.reshape(-1)
    for at in range(0, len(joined), 100_000):
        part = joined[at : at + 100_000 + NEIGHBOURS]
        for step in range(1, NEIGHBOURS + 1):
            left = part[: min(100_000, len(part) - step)]
            right = part[step : step + len(left)]
            both = (left >= 0) & (right >= 0)
            left, right = left[both], right[both]
            for own, near in ((left, right), (right, left)):
                np.add.at(flat, (own[:, None] * SIZE + places[near]).reshape(-1), signs[near].reshape(-1))


def word_contexts(documents: DataFrame) -> np.ndarray:
    """For each slot, the sum of its neighbours' random vectors over the texts of all ``documents``.

    Each task adds up its own documents; the tables of the tasks, whose size doesn't depend
    on that of the documents, are then summed by slot.
    """
    names = [f"v{place}" for place in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, ones, slots = np.zeros((WORDS, SIZE), np.int64), random_ones(), Slots()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                add_neighbours(context, [tokens(text, slots)[0] for text in batch["text"].slice(at, 1000).to_pylist()], ones)
        used = np.flatnonzero(context.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, context[used].T.copy())], ["slot", *names])

    found = documents.select("text").mapInArrow(run, ", ".join(f"{name} long" for name in ["slot", *names]))
    sums = found.groupBy("slot").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    context = np.zeros((WORDS, SIZE), np.int64)
    for place, name in enumerate(names):
        context[sums["slot"].to_numpy(), place] = sums[name].to_numpy()
    return context


def word_vectors(context: np.ndarray) -> np.ndarray:
    """Each slot's vector: the sum of its neighbours' random vectors, of length one, plus its own."""
    fixed = np.zeros((WORDS, SIZE), np.float32)
    for place, sign in zip(*(part.T for part in random_ones())):
        fixed[np.arange(WORDS), place] += sign
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return (context / np.maximum(length, 1) + fixed / np.sqrt(ONES)).astype(np.float32)


def pooled(vectors: np.ndarray, text: str | None, slots: Slots) -> np.ndarray:
    """A text's features: the mean of its words' vectors, and the share of its words that each mark applies to."""
    found, marks = tokens(text, slots)
    total = np.zeros(SIZE)
    for at in range(0, len(found), 8192):
        total += vectors[found[at : at + 8192]].sum(axis=0)
    return np.concatenate([total, marks]) / max(1, len(found))


@dataclass
class QualityModel:
    """Word vectors, the scale of the features, two layers and a temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, bias, outer, last = self.layers
        return np.tanh((features - self.mean) / self.scale @ inner + bias) @ outer + last

    def scores(self, texts: list[str | None], slots: Slots) -> np.ndarray:
        """The probability that each text is good."""
        features = np.array([pooled(self.vectors, text, slots) for text in texts]).reshape(len(texts), SIZE + MARKS)
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str | None], good: np.ndarray, vectors: np.ndarray) -> QualityModel:
    """Fit a model on word vectors. Every fifth text is kept from the network and sets the temperature."""
    slots = Slots()
    features = np.array([pooled(vectors, text, slots) for text in texts]).reshape(len(texts), SIZE + MARKS)
    held = np.arange(len(texts)) % 5 == 4
    x, y = features[~held], good[~held].astype(float)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(SIZE + MARKS), np.ones(SIZE + MARKS))
    random = np.random.default_rng(2)
    layers = [random.normal(0, 0.1, (SIZE + MARKS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    layers[2] = random.normal(0, 0.1, HIDDEN)
    model = QualityModel(vectors, mean, scale, layers, 1.0)
    fit_network(model, (x - mean) / scale, y, random)
    if held.any():
        logits, truth = model.logits(features[held]), good[held]
        signed = np.where(truth == 1, logits, -logits)
        options = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, -signed / t).mean() + 0.001 / t for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
    return model


def fit_network(model: QualityModel, x: np.ndarray, y: np.ndarray, random: np.random.Generator) -> None:
    """Minimise the cross-entropy, both classes weighing alike but for a root, with Adam on small batches."""
    share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    weight = np.where(y == 1, share**-0.5, (1 - share) ** -0.5)
    first, second, step = [np.zeros_like(p) for p in model.layers], [np.zeros_like(p) for p in model.layers], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at : at + 64]
            inner, bias, outer, last = model.layers
            hidden = np.tanh(x[rows] @ inner + bias)
            error = (sigmoid(hidden @ outer + last) - y[rows]) * weight[rows] / len(rows)
            back = error[:, None] * outer * (1 - hidden**2)
            slopes = [x[rows].T @ back + 1e-4 * inner, back.sum(axis=0), hidden.T @ error + 1e-4 * outer, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope**2 - second[i])
                rate = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                model.layers[i] = model.layers[i] - 0.003 * rate


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id. Documents without id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model from the word vectors of all ``documents`` and up to ``most`` that have a quality label and aren't held out.

    Documents with several labels take part once for each; texts of over LONGEST characters don't. The sample is by the hash of
    doc_id, so it is the same in every run.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = documents.where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST).select("doc_id", "text").join(F.broadcast(known), "doc_id").limit(most).collect()
    rows.sort(key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), row["doc_id"], row["quality"], row["text"] or ""))
    vectors = word_vectors(word_contexts(documents))
    return train([row["text"] for row in rows], np.array([row["quality"] for row in rows], int), vectors)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents``, all columns, with ``score``: the probability that the whole text is good. Null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = pa.array(shared.value.scores(part["text"].to_pylist(), slots), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "score"])

    own = documents.drop("score")
    return own.mapInArrow(run, T.StructType([*own.schema.fields, T.StructField("score", T.DoubleType())]))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document, its score by a model fitted on the labelled ones that aren't held out.

    ``predicted`` is 1 for documents that are good enough to keep: those that score at
    least REJECTED_BELOW.
    """
    found = score(documents.select("doc_id", "text"), fit(documents, labels))
    good = (F.col("score") >= REJECTED_BELOW).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents``, all columns, without those that the classifier rejects."""
    (own,) = free_names(documents, "own_score")
    kept = score(documents.withColumnRenamed("score", own), fit(documents, labels)).where(F.col("score") >= REJECTED_BELOW)
    return kept.drop("score").withColumnRenamed(own, "score").select(*documents.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from ``labels``."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
