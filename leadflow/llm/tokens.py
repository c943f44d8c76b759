"""Token ids of whole texts, with a public tokenizer file and the ``tokenizers`` library.

A tokenizer that drops white space treats every word on its own. For such a file the
ids of words seen before are reused, which is many times faster than encoding each
text anew and gives the same ids; any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

MAX_WORDS = 2_000_000  # remembered per process by default, about 300 MB; half of them are words met lately
MARK = "+"
_NOT_SPACE = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to tokenizers
_RUN_OF_MARKS = re.compile(r"(?:[^\w\s]|_)[.,](?!\S)")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}  # words met lately
        self.older: dict[str, bytes] = {}  # words met before; what isn't met again is forgotten with the next change
        probe = ["the", ".", "re", ",", "a", "1", ".", "'s", "é"]
        alone = [b"".join(self._whole(probe))]
        self.by_word = self._whole([" \n\t "]) == [b""] and all(
            self._whole([text]) == alone for text in (" ".join(probe), "\n\t ".join(probe), "the. re, a 1. 's é")
        )
        mark = np.frombuffer(self._whole([MARK])[0], "<u4")
        self.mark = int(mark[0]) if mark.size == 1 else -1
        self.folds_case = self._whole(["The RE tHe"]) == self._whole(["the re the"])

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _apart(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded as one text with a mark between the words, which is faster."""
        ids = self._whole([f" {MARK} ".join(words)])[0]
        cuts = np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark) * 4
        if cuts.size != len(words) - 1:  # some word holds the mark itself
            return self._whole(words)
        cuts = cuts.tolist()
        return [ids[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(ids)], strict=True)]

    def __call__(self, text: str | None) -> bytes:
        """The ids of one text; none for a null text."""
        if not text:
            return b""
        if not self.by_word or any(mark in text for mark in _NOT_SPACE):
            return self._whole([text])[0]
        if self.folds_case and text.isascii():
            text = text.lower()
        if not _RUN_OF_MARKS.search(text):  # then a full stop or comma that ends a word is a token of its own
            text = f"{text} ".replace(". ", " . ").replace(", ", " , ").replace(".\n", " . ")
        words = text.split()
        found = list(map(self.words.get, words))
        if None in found:
            missing = {w: self.older.get(w) for w in set(words).difference(self.words)}
            new = [w for w, ids in missing.items() if ids is None]
            missing.update(zip(new, self._apart(new), strict=True))
            self.words.update(missing)
            found = list(map(self.words.get, words))
            if 2 * len(self.words) > self.max_words:
                self.older, self.words = self.words, {}
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(path: str, max_words: int = MAX_WORDS) -> Encoder:
    """The encoder of a tokenizer file, made once per process."""
    return Encoder(path, max_words)
