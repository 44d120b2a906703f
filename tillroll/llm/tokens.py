"""Token ids of texts, by a word-level tokenizer file."""

from __future__ import annotations

import re
import struct
from functools import cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words whose ids are kept; beyond it a worker starts afresh.
KEPT_WORDS = 1_000_000
#: Letters that every Unicode version knows and that are composed already.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
MARKS = b".,;:!?"


class WordIds(dict):
    """Ids of words, as little-endian unsigned 32-bit numbers, found when first asked for.

    For tokenizers that drop white space, lower-case the rest and give the
    words between blanks ids of their own. The ids of a text are then those of
    its words, of which most occur again and again."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if LETTERS.fullmatch(text):
            # One word for certain, so the steps before the vocabulary are known.
            letters = text.lower()
            if not text.isascii():
                letters = self.byte_level.pre_tokenize_str(letters)[0][0]
            ids = [t.id for t in self.model.tokenize(letters)]
        elif word[-1] in MARKS and LETTERS.fullmatch(text[:-1]):
            self[word] = self[word[:-1]] + self[word[-1:]]
            return self[word]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return self[word]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text."""
        if b"<|" in text:
            # Special tokens are found before letters become lower case.
            ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


@cache
def word_ids(path: str) -> WordIds:
    """One table per tokenizer file and worker process, which later tasks use again."""
    return WordIds(path)
