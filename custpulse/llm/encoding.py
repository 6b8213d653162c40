"""Encoding whole texts with a tokenizer of the `tokenizers` library, word by word.

Natural text repeats its words, and both supported kinds of tokenizer (byte-level
BPE and BPE with word ends) start a new piece wherever a word follows white space.
So a text's ids are the ids of its words one after another, and a bounded cache of
encoded words saves most of the merging work.  Punctuation after a word starts a new piece
too, so it is looked up by itself, and a word needs no entry for each mark that follows it.
Texts in which white space touches white space are encoded as a whole, because there a
tokenizer may group it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Letters with the white space character before them, up to an ASCII character that is none; else
# all up to the next white space.
_WORD = re.compile(r"[ \t-\r]?(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])|[^ \t-\r]++)")


def _separator(tokenizer: Tokenizer) -> tuple[str, int] | None:
    """A token that splits a text before anything else is done to it, so that both sides are encoded apart."""
    for number, token in tokenizer.get_added_tokens_decoder().items():
        text = token.content
        if not (token.normalized or token.lstrip or token.rstrip or token.single_word) and text.rfind(text[0]) == 0:
            return text, number
    return None


class TextEncoder:
    """Turns texts into ids, as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, tokenizer_json: str, max_words: int = 1_300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.separator = _separator(self.tokenizer)
        self.max_words = max_words
        # Words not used since the newer half was begun are forgotten when it is full.
        self.words: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _each(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded as one text with a token between them: a call for each costs more."""
        if not self.separator:
            return self._whole(words)
        mark, mark_id = self.separator
        ids = np.frombuffer(self._whole([mark.join(words)])[0], "<u4")
        ends = np.flatnonzero(ids == mark_id)
        if len(ends) != len(words) - 1:  # a word holds such a token itself
            return self._whole(words)
        raw, cuts = ids.tobytes(), [-4, *(4 * ends).tolist(), 4 * len(ids)]
        return [raw[a + 4:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.max_words // 2:
            self.older, self.words, new = self.words, {}, words
        known = self.older.keys() & new
        self.words.update((w, self.older[w]) for w in known)
        fresh = list(new - known)
        for at in range(0, len(fresh), 1000):
            part = fresh[at:at + 1000]
            self.words.update(zip(part, self._each(part)))
        # Other white space inside a word may join with its neighbours.
        self.words.update((w, None) for w in fresh if not w.isascii() and len(w.split()) != 1)

    def encode(self, text: str | None) -> bytes:
        """All ids of one text; a null text has none."""
        if not text:
            return b""
        words = _WORD.findall(text)
        if sum(map(len, words)) != len(text):
            return self._whole([text])[0]
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self._learn(set(words))
        except TypeError:
            return self._whole([text])[0]
        ids = [self.words[w] for w in words]
        return self._whole([text])[0] if None in ids else b"".join(ids)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space; words hold no ASCII white space."""
        spaced = [" " + w for w in words]
        if not self.words.keys() >= (distinct := set(spaced)):
            self._learn(distinct)
        ids = [self.words[w] for w in spaced]
        return ids if None not in ids else [self._whole([w])[0] if i is None else i for w, i in zip(spaced, ids)]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer_json)


def tokenizer_text(file_name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, read once by the driver and sent with the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()
