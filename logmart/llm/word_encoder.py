"""Encode many texts with a tokenizer file, running the tokenizer once per distinct word."""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

TO_SPACE = str.maketrans("\n\t", "  ")
#: A word of plain Latin letters, and the ASCII marks after it but for apostrophes and what may open a special token.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{-~]*)").fullmatch


class WordEncoder:
    """Token ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops white space encodes a text as the sequence of its
    words, so each word's ids are kept and reused.  About ``most_words``
    are kept; beyond that the store starts anew.  Texts of any other tokenizer go
    through it whole.  Where the tokenizer also lower-cases words and parts them
    from the marks that follow, plain words go straight to its model, which then
    sees each spelling once.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (self.tokenizer.normalizer is not None and self.tokenizer.pre_tokenizer is not None
                        and self._whole("a b\n c\t") == [i for w in "abc" for i in self._whole(w)])
        self._forget()
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.spelling: dict[int, str] = {}
        self.by_letters = self.by_word and all(
            self._whole(letters + marks) == [*self._piece(self._spelled(letters)), *self._piece(marks)]
            for letters, marks in (("Ab", ","), ("ÉCOLEß", "!!"), ("zÿ", "_-*")))

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids = array("I")
        self.ends = array("q", [0])

    def _piece(self, piece: str) -> tuple[int, ...]:
        found = self.pieces.get(piece)
        if found is None:
            found = self.pieces[piece] = tuple([t.id for t in self.tokenizer.model.tokenize(piece)])
        return found

    def _spelled(self, letters: str) -> str:
        """A run of letters as the model spells it; the tokenizer says how it spells each letter."""
        letters = letters.lower()
        if letters.isascii():
            return letters
        for letter in set(letters):
            if ord(letter) not in self.spelling:
                self.spelling[ord(letter)] = "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return letters.translate(self.spelling)

    def _word(self, word: str) -> tuple[int, ...]:
        plain = PLAIN(word) if self.by_letters else None
        if plain:
            letters = self._piece(self._spelled(plain[1]))
            return letters + self._piece(plain[2]) if plain[2] else letters
        if any(token in word for token in self.special):
            return tuple(self._whole(word))
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return tuple(i for piece, _ in pieces for i in self._piece(piece))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if not self.by_word:
            each = [self._whole(t) for t in texts]
            return np.array([i for ids in each for i in ids], dtype=np.uint32), np.array([len(i) for i in each], dtype=np.int64)
        if len(self.words) > self.most_words:
            self._forget()
        if len(self.pieces) > self.most_words:
            self.pieces.clear()
        spaced = [text.translate(TO_SPACE) if "\t" in text else text.replace("\n", " ") for text in texts]
        words = " ".join(spaced).split(" ") if texts else []
        for word in set(words).difference(self.words):
            self.ids.extend(self._word(word))
            self.words[word] = len(self.ends) - 1
            self.ends.append(len(self.ids))
        at = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))
        ends = np.array(self.ends, dtype=np.int64)
        lengths = ends[at + 1] - ends[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        taken = np.repeat(ends[at] - total[:-1], lengths) + np.arange(total[-1])
        return np.array(self.ids, dtype=np.uint32)[taken], np.diff(total[np.cumsum([0, *(t.count(" ") + 1 for t in spaced)])])
