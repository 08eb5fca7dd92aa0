"""Token ids of many texts, each distinct word encoded once.

Pre-tokenizers never join what a space separates, so a text's ids are those of
its words in turn. Words repeat far more often than they are new; a worker
keeps the ids of the words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import regex
from tokenizers import Tokenizer

LETTERS = regex.compile(r"\p{L}+")
#: A lone comma or full stop after a letter that no normalization changes much.
LONE_MARK = re.compile(r"([.,])(?<=[A-Za-zÀ-ÖØ-öø-ÿ][.,])(?=[ \n])")
#: Words of letters that the tokenizer gets as one text.
LOT = 100
KEPT_WORDS = 300_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _stays_letters(word: str) -> bool:
    """False where a normalized letter ends in a mark, which joins what follows it."""
    return word.isascii() or normalize("NFC", word.lower()).isalpha()


class WordEncoder:
    """Encodes texts as the tokenizer file would, without added special tokens.

    `spaced` tells how the tokenizer treats a space: True when it belongs to the
    word after it (byte-level vocabularies), False when it is dropped. At most
    `keep` words stay in memory.
    """

    def __init__(self, path: str, spaced: bool, keep: int = KEPT_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.space = " " if spaced else ""
        self.spaced, self.keep = spaced, keep
        self.words: dict[str, bytes | None] = {}
        self.tails: dict[str, bytes] = {}
        #: Whether upper case means nothing to the tokenizer.
        self.lower = self.tokenizer.encode("AbC").ids == self.tokenizer.encode("abc").ids
        #: Which tokens begin a word, or end one where spaces are dropped.
        self.edge = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.edge[i] = token.startswith("Ġ") if spaced else token.endswith("</w>")

    def _library(self, texts: list[str]) -> list[bytes]:
        kind = "H" if self.dtype.itemsize == 2 else "I"
        return [array(kind, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spelled(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters: many at once as one text, which is cut
        at the edges of words. Where the edges don't match, each word by itself."""
        out = []
        lots = [words[i : i + LOT] for i in range(0, len(words), LOT)]
        for lot, ids in zip(lots, self._library([self.space + " ".join(lot) for lot in lots]), strict=True):
            edges = np.flatnonzero(self.edge[np.frombuffer(ids, self.dtype)])
            if len(edges) == len(lot):
                at = ((edges + (not self.spaced)) * self.dtype.itemsize).tolist()
                at = [*at, len(ids)] if self.spaced else [0, *at]
                out += [ids[a:b] for a, b in zip(at, at[1:])]
            else:
                out += self._library([self.space + word for word in lot])
        return out

    def _learn(self, new: set[str]) -> None:
        """Add the ids of new words, or None where a text must be encoded whole."""
        plain, whole, split = set(filter(str.isalpha, new)), [], []
        for word in new - plain:
            if self.spaced and (not word or word[0].isspace()):
                self.words[word] = None  # spaces in a row depend on each other
                continue
            # Letters end where an ASCII mark, digit or line break follows, so
            # "word" serves "word," and "word." as well.
            run = LETTERS.match(word)
            if run and word[run.end() : run.end() + 1].isascii() and _stays_letters(run[0]):
                split.append((word, run[0], word[run.end() :]))
            else:
                whole.append(word)
        plain.update(head for _, head, _ in split)
        heads = list(plain - self.words.keys())
        tails = list({tail for _, _, tail in split} - self.tails.keys())
        self.words.update(zip(heads, self._spelled(heads), strict=True))
        self.words.update(zip(whole, self._library([self.space + word for word in whole]), strict=True))
        self.tails.update(zip(tails, self._library(tails), strict=True))
        self.words.update((word, self.words[head] + self.tails[tail]) for word, head, tail in split)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of ids for each text."""
        if len(self.words) > self.keep:
            self.forget()
        gc.disable()  # there are no cycles among the many small objects made here
        try:
            if not self.spaced:
                # White space is dropped, so a line break parts words like a space, and one
                # before a lone mark changes nothing but lets "word," be learnt as "word".
                texts = [LONE_MARK.sub(r" \1", text).replace("\n", " ") for text in texts]
            if self.lower:  # other letters may combine with marks, and special strings have a case
                texts = [text.lower() if text.isascii() and "<|" not in text else text for text in texts]
            split = [text.split(" ") for text in texts]
            starts = self._library([words.pop(0) for words in split]) if self.spaced else [b""] * len(texts)
            self._learn(set().union(*split) - self.words.keys())
            return [np.frombuffer(self._joined(*text), self.dtype) for text in zip(texts, starts, split, strict=True)]
        finally:
            gc.enable()

    def forget(self) -> None:
        """Free the words, for other work that the worker may get."""
        self.words.clear()
        self.tails.clear()

    def _joined(self, text: str, start: bytes, words: list[str]) -> bytes:
        try:
            return start + b"".join(map(self.words.__getitem__, words))
        except TypeError:
            return self._library([text])[0]


@lru_cache(maxsize=2)
def word_encoder(path: str, spaced: bool, keep: int = KEPT_WORDS) -> WordEncoder:
    """The worker's encoder for a file, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    return WordEncoder(path, spaced, keep)


def by_size(texts: list[str], most: int):
    """Ranges (start, end) of the list holding about `most` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
