"""Token ids of whole texts with a ready-made tokenizer, word by word through a cache.

Both supported vocabularies cut a text at white space before merging, so the ids of a text
are the ids of its words put together. Natural text repeats its words, and looking a word
up costs a fraction of merging it anew.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F

CACHED_WORDS, CACHED_LENGTH = 600_000, 100
"""How many words, and how long ones, a Python worker remembers: about 90 MB. Workers outlive their
task, so each one's memory counts for as long as the executor runs."""

# White space as the tokenizers see it: the information separators are ordinary characters.
_SEPARATOR = re.compile(r"[\x1c-\x1f]")
# The first alternative finds nothing that the others wouldn't, but finds common words sooner.
_WORD_WITH_SPACE = re.compile(r" [!-~]++(?![^ \n])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


# Byte-level vocabularies write each byte as a printable character: itself where it is
# printable in Latin-1, else the next free one from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {
    byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)
}
_SPACE = chr(BYTE_CHARACTERS[ord(" ")])
_PUNCTUATION = ".,;:!?)(\"%*#&$|-"


class WordCache(dict):
    """Ids of each word met so far, as little-endian unsigned 32-bit integers.

    A word that is new is reduced first: punctuation at its end is looked up on its own,
    and a plain Latin word goes straight to the vocabulary's merges. Every other word passes
    through the whole tokenizer.

    Words live in two generations. When the younger one is full it becomes the older one, whose
    words are forgotten unless they occur again; so the common words stay.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        from tokenizers import Tokenizer

        def ids(text: str) -> list[int]:
            return self.tokenizer.encode(text, add_special_tokens=False).ids

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # A tokenizer that drops white space can share a word's entry between all its
        # surroundings; otherwise the white space before a word belongs to it.
        self.keeps_space = ids("a  b") != ids("a b")
        self.lower_cases = ids("A") == ids("a")

    def __missing__(self, word: str) -> bytes:
        known = self.older.get(word)
        if known is not None:
            return self._remember(word, known)
        letters = word[1:] if self.keeps_space and word[:1] == " " else word
        if letters.isascii() and letters.isalpha():
            # Each letter is written as itself; most new words take this path.
            written = letters if letters is word else _SPACE + letters
            return self._remember(word, self._merge(written))
        body = word.rstrip(_PUNCTUATION)
        if body != word and body[-1:].lower().isalpha():
            return self[body] + self[word[len(body) :]]
        latin = letters.isalpha() and max(letters) < "\u0250"
        lowered = letters.lower() if latin and self.lower_cases else letters
        if latin and lowered != letters and lowered.isalpha():
            return self[lowered]
        if latin and lowered == letters:
            return self._remember(word, self._merge(word.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        return self._remember(word, array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes())

    def _merge(self, written: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text counts as an empty one."""
        text = text or ""
        if self.lower_cases:
            # A-Z first and all at once, so that words meet in one entry; the tokenizer does the rest.
            text = text.encode().lower().decode()
        if self.keeps_space:
            words = _WORD_WITH_SPACE.findall(text)
        elif _SEPARATOR.search(text):
            words = [word.decode() for word in text.encode().split()]
        else:
            words = text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=4)
def word_cache(path: str) -> WordCache:
    return WordCache(path)


def token_count(path: str, extra: int = 0):
    """A column function: the number of tokens of a text, plus ``extra``."""

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = word_cache(path)
        for texts in parts:
            yield pd.Series([len(cache.encode(t)) // 4 + extra for t in texts], dtype="int64")

    return count
