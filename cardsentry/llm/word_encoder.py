"""Subword encoding with a memo of words, for tokenizers whose tokens never cross white space."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

_MEMO_LIMIT = 1_200_000
#: Letters whose lower case and composed form do not depend on their neighbours, then ASCII marks.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_PROBE = "plain Words, Été. straße! garçon?! it' naïve; ÿ) ÀÉÎÕÜ ñandú&&& x' don' y_ z__"


class WordEncoder(dict):
    """Maps a word's bytes to its ids, little-endian 32-bit integers, and remembers them.

    Valid for tokenizers that drop white space and split on it before merging,
    where the ids of a text are those of its words in a row. Simple words go
    straight to the merge model, if a probe shows that this gives the same ids.
    The memo is emptied when full, which costs time only.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        if self._whole("one, two  Three\n4") != b"".join(map(self._whole, ("one,", "two", "Three", "4"))):
            raise ValueError("this tokenizer's tokens depend on white space; encode whole texts instead")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the model writes the bytes of non-ASCII letters, learned from letters that hold them.
        self.alphabet = {byte: shown for i in range(0xC0, 0x180) for byte, shown in
                         zip(chr(i).encode(), as_bytes.pre_tokenize_str(chr(i))[0][0], strict=True)}
        self.direct = all(self._simple(m[1], m[2]) == self._whole(w)
                          for w in _PROBE.split() if (m := _SIMPLE.fullmatch(w)))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _simple(self, letters: str, marks: str) -> bytes:
        if not (letters := letters.lower()).isascii():
            letters = letters.encode().decode("latin-1").translate(self.alphabet)
        tokens = self.merge(letters)
        if marks:
            tokens += self.merge(marks)
        return array("I", [token.id for token in tokens]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        simple = self.direct and _SIMPLE.fullmatch(text)
        found = self[word] = self._simple(simple[1], simple[2]) if simple else self._whole(text)
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null is the empty text."""
        if len(self) > _MEMO_LIMIT:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, kept between the tasks of a worker."""
    return WordEncoder(definition)
