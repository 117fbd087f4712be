"""Token ids of whole texts, from the ``tokenizers`` library.

A text's ids are those of its space-separated pieces, one after the other, as the
tokenizers used here never join characters across a space that follows something
else. Each distinct piece is encoded once per Python worker and then looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

import numpy as np

# A space belongs to the piece that it starts, unless more white space is before it.
PIECES = re.compile(r"(?<=\S)(?= )")
# Characters that form a piece of their own after a letter.
PUNCTUATION = ".,;:!?$%&*#|"
# Distinct pieces that one worker remembers; beyond that it forgets those not seen lately.
REMEMBERED = 600_000
# Words that are encoded as one text, which costs less than one text each.
TOGETHER = 200

_encoders: dict[str, "PieceEncoder"] = {}


def encoder(path: str) -> "PieceEncoder":
    """The encoder for a tokenizer file, one per Python worker."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


class PieceEncoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # what was known before ``known`` was begun
        same = [found.ids for found in self.tokenizer.encode_batch(["\n Word ", "word"], add_special_tokens=False)]
        self.folds = same[0] == same[1]  # neither case nor white space matters
        # What each token adds to the measure that tells where a word ends in a row of words: its bytes, or 1 for a word's end.
        self.measures = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, at in self.tokenizer.get_vocab().items():
            self.measures[at] = token.endswith("</w>") if self.folds else len(token)

    def encode(self, texts: Iterable[str | None], end_id: int) -> list[bytes]:
        """The ids of each text (null counts as empty), followed by ``end_id``."""
        end = end_id.to_bytes(4, "little")
        split = [self._pieces(text or "") for text in texts]
        found = [list(map(self.known.get, pieces)) for pieces in split]
        gaps = [[at for at, ids in enumerate(own) if ids is None] for own in found]
        self.learn({pieces[at] for pieces, missing in zip(split, gaps) for at in missing})
        for pieces, own, missing in zip(split, found, gaps):
            for at in missing:
                own[at] = self.known[pieces[at]]
            own.append(end)
        return list(map(b"".join, found))

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of all ``pieces`` in ``known``."""
        if len(self.known) > self.remembered // 2:
            self.older, self.known = self.known, {}
        self._learn(self._missing(pieces))

    def forget(self) -> None:
        """Free the memory of all pieces, which the next task on the worker may need for other work."""
        self.known, self.older = {}, {}

    def _missing(self, pieces: set[str]) -> set[str]:
        """The pieces that have to be encoded; those known earlier are taken over."""
        missing = pieces.difference(self.known)
        earlier = [piece for piece in missing if piece in self.older]
        self.known.update(zip(earlier, map(self.older.__getitem__, earlier)))
        return missing.difference(earlier)

    def _learn(self, pieces: set[str]) -> None:
        """Encode unseen pieces; punctuation after a word is looked up apart from the word."""
        parts = {}
        for piece in pieces:
            word = piece.rstrip(PUNCTUATION)
            letter = word[-1:]  # one whose lower case is several characters may end in a mark, which joins punctuation
            if word != piece and letter.isalpha() and len(letter.lower()) == 1:
                parts[piece] = word, piece[len(word) :]
        words = pieces.difference(parts)
        words |= self._missing({part for pair in parts.values() for part in pair})
        plain = [w for w in words if (w if self.folds else w[1:]).isalpha() and (self.folds or w[0] == " ")]
        others = list(words.difference(plain))
        for at in range(0, len(plain), TOGETHER):
            others += self._learn_words(plain[at : at + TOGETHER])
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = array("I", found.ids).tobytes()
        for piece, (word, rest) in parts.items():
            self.known[piece] = self.known[word] + self.known[rest]

    def _learn_words(self, words: list[str]) -> list[str]:
        """Encode words of letters in a row, as one text; returns them if their ends can't be told apart."""
        row = (" " if self.folds else "").join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([row], add_special_tokens=False)[0].ids, np.uint32)
        reached = self.measures[ids].cumsum()
        wanted = np.arange(1, len(words) + 1) if self.folds else np.cumsum([len(w.encode()) for w in words])
        ends = np.searchsorted(reached, wanted) + 1
        if reached[-1] != wanted[-1] or (reached[ends - 1] != wanted).any():
            return words
        found, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = found[start:end]
            start = end
        return []

    def _pieces(self, text: str) -> list[str]:
        if self.folds:
            return (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
        if "  " in text or "\0" in text:
            return PIECES.split(text)
        return text.replace(" ", "\0 ").split("\0")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
