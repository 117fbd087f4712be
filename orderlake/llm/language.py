"""Language identification by character language models with interpolated Kneser-Ney smoothing.

There is one model per language. For each order, a table holds the hashes of all n-grams
seen, sorted, and for each of them every language's log-probability of its last character,
already interpolated with the shorter n-grams. Text is looked up by binary search. The
language under which a text has the lowest cross-entropy per character wins.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import drawn, table

# The most documents of each language that its model is fitted on: those whose ids have the smallest hash.
TRAINING_DOCUMENTS = 600
ORDER = 4
LONGEST = 200_000  # characters of a text that models learn from
DISCOUNT = 0.75
UNKNOWN = "und"
# How many of the held-back training texts the rejection threshold lets through.
ACCEPTED = 0.99
CHARACTERS_AT_ONCE = 1 << 18

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 for anything that isn't a letter."""
    if not _letters:
        lower = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(sys.maxunicode + 1)]
        _letters.append(np.array(lower, np.uint32))
    return _letters[0]


def characters(text: str | None) -> np.ndarray:
    """The text's letters in lower case, with one 0 for each run of other characters, and at both ends.

    Empty if the text has no letter.
    """
    codes = letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    if not codes.any():
        return codes[:0]
    codes = np.concatenate([[0], codes, [0]])
    return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])].astype(np.uint64)


def ngram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """A hash of the ``order`` characters up to each place from ``order - 1`` on."""
    out = np.zeros(max(0, len(codes) - order + 1), np.uint64)
    for step in range(order):
        out = (out + codes[step : step + len(out)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Order:
    """The n-grams of one length that any language has, and their contexts, as sorted hash arrays with a column per language."""

    hashes: np.ndarray
    logs: np.ndarray  # log-probability of the last character after the others
    contexts: np.ndarray
    weights: np.ndarray  # log of what the context leaves to shorter n-grams


@dataclass
class LanguageModels:
    """The models of all languages, longest n-grams first, and what their entropies mean."""

    languages: list[str]
    orders: list[Order]
    unseen: float = -14.0  # log-probability of a character that no language has
    temperature: float = 0.05
    threshold: float = np.inf

    def entropies(self, text: str | None) -> np.ndarray | None:
        """The cross-entropy per character of the whole text under each language; None without letters or languages."""
        codes = characters(text)
        if not len(codes) or not self.languages:
            return None
        total = np.zeros(len(self.languages))
        for at in range(1, len(codes), CHARACTERS_AT_ONCE):
            before = min(at, ORDER - 1)
            total += self._logs(codes[at - before : at + CHARACTERS_AT_ONCE], before)
        return -total / (len(codes) - 1)

    def _logs(self, codes: np.ndarray, first: int) -> np.ndarray:
        """The summed log-probabilities of the characters from ``first`` on, by the longest n-gram that is known."""
        total = np.zeros(len(self.languages))
        left = np.arange(first, len(codes))
        for order, known in zip(range(ORDER, 0, -1), self.orders):
            early, late = left[left < order - 1], left[left >= order - 1]
            place, seen = find(known.hashes, ngram_hashes(codes, order)[late - order + 1])
            total += known.logs[place[seen]].sum(axis=0)
            late = late[~seen]
            if order > 1 and len(late):
                place, seen = find(known.contexts, ngram_hashes(codes, order - 1)[late - order + 1])
                total += known.weights[place[seen]].sum(axis=0)
            left = np.concatenate([early, late])
        return total + len(left) * self.unseen

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The text's language, the probability of that, and whether the text is like those trained on."""
        found = self.entropies(text)
        if found is None:
            return UNKNOWN, 0.0, False
        best = int(found.argmin())
        others = np.exp(np.maximum((found[best] - found) / self.temperature, -700))
        return self.languages[best], float(1 / others.sum()), bool(found[best] <= self.threshold)


def find(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would stand in a sorted array, and whether it does."""
    if not len(hashes):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return place, hashes[place] == keys


def ngrams(texts: list[np.ndarray], order: int) -> tuple[np.ndarray, ...]:
    """The distinct n-grams of texts: hash, occurrences, hash without the last and without the first character."""
    parts = []
    for codes in texts:
        if len(codes) >= order:
            found, first, number = np.unique(ngram_hashes(codes, order), return_index=True, return_counts=True)
            shorter = ngram_hashes(codes, order - 1)
            parts.append((found, number, shorter[first], shorter[first + 1]))
    if not parts:
        return tuple(np.zeros(0, np.uint64) for _ in range(4))
    every, number, lead, rest = (np.concatenate(column) for column in zip(*parts))
    found, first, at = np.unique(every, return_index=True, return_inverse=True)
    return found, np.bincount(at, number), lead[first], rest[first]


def kneser_ney(texts: dict[str, list[np.ndarray]]) -> list[Order]:
    """The smoothed models of all languages, longest n-grams first.

    The longest n-grams count their occurrences; a shorter one counts the different
    characters seen before it. From every count the discount is taken and given, by
    context, to the shorter n-gram.
    """
    tables, uses = [], []
    for order in range(ORDER, 0, -1):
        own = [ngrams(known, order) for known in texts.values()]
        every, first = np.unique(np.concatenate([found for found, *_ in own]), return_index=True)
        lead, rest = (np.concatenate([part[i] for part in own])[first] for i in (2, 3))
        used = np.zeros((len(every), len(own)))
        for i, (found, number, _, longer) in enumerate(own):
            used[np.searchsorted(every, found), i] = number if order == ORDER else 1
            if order < ORDER:
                before = tables[-1]
                has = uses[-1][:, i] > 0
                follow = np.bincount(np.searchsorted(every, before[2][has]), minlength=len(every))
                used[:, i] = np.maximum(used[:, i], follow)
        tables.append((every, lead, rest))
        uses.append(used)
    lower, probability = tables[-1][0], (uses[-1] + 0.1) / (uses[-1] + 0.1).sum(axis=0)
    none = np.zeros(0, np.uint64)
    orders = [Order(lower, np.log(probability), none, np.zeros((0, len(texts))))]
    for (every, lead, rest), used in zip(tables[-2::-1], uses[-2::-1]):
        contexts, at = np.unique(lead, return_inverse=True)
        whole, kinds = (np.stack([np.bincount(at, column) for column in values.T], axis=1) for values in (used, used > 0))
        weight = np.where(whole > 0, DISCOUNT * kinds / np.maximum(whole, 1), 1.0)
        shorter = probability[np.searchsorted(lower, rest)]
        probability = np.maximum(used - DISCOUNT, 0) / np.maximum(whole, 1)[at] + weight[at] * shorter
        lower = every
        orders.append(Order(every, np.log(probability), contexts, np.log(weight)))
    return orders[::-1]


def train(texts: dict[str, list[str | None]]) -> LanguageModels:
    """Fit a model per language. Every fifth text is kept back and sets the temperature and the threshold."""
    texts = {name: [text for text in own if len(characters(text))] for name, own in sorted(texts.items())}
    codes = {name: [characters(text) for text in own] for name, own in texts.items() if own}
    if not codes:
        return LanguageModels([], [])
    fitted = {name: [c for i, c in enumerate(own) if i % 5 != 4] for name, own in codes.items()}
    model = LanguageModels(list(codes), kneser_ney(fitted))
    held = [(i, model.entropies(text)) for i, name in enumerate(codes) for text in texts[name][4::5]]
    held = [(i, found) for i, found in held if found is not None]
    if held:
        truth, found = np.array([i for i, _ in held]), np.array([f for _, f in held])
        own = found[np.arange(len(found)), truth]
        options = np.geomspace(0.01, 1, 40)
        losses = [np.logaddexp.reduce(-(found - own[:, None]) / t, axis=1).mean() + 1e-4 / t for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
        model.threshold = float(np.quantile(found.min(axis=1), ACCEPTED))
    return model


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id. Documents without id are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModels:
    """Models from up to ``most`` documents of each language that have a ``lang`` and aren't held out.

    Texts of over LONGEST characters aren't learnt from, so that the sample's size is bounded.
    """
    known = documents.where(F.col("lang").isNotNull() & (F.length("text") <= LONGEST) & ~held_out())
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    some = known.select("doc_id", "lang", "text").join(counts, "lang").where(drawn("doc_id", most, F.col("documents")))
    rows = some.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).collect()
    rows.sort(key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), row["doc_id"], row["text"] or ""))
    texts: dict[str, list] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return train(texts)


def identify(documents: DataFrame, model: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every row of ``documents`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0. ``accepted`` is false for texts
    unlike all languages: their entropy is higher than that of all but a few training texts.
    Repeated rows each get their answer.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch["text"]]
            columns = zip(*found) if found else [[], [], []]
            kinds = pa.string(), pa.float64(), pa.bool_()
            arrays = [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score", "accepted"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those whose ``lang`` is known."""
    documents = table(spark, folder, "documents")
    return identify(documents, fit(documents)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
