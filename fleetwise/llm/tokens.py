"""Token ids of whole texts, for use inside Spark tasks.

The vocabulary (lower case, white space dropped) never joins characters across
white space, so a text's ids are the ids of its words in order.  Words repeat,
so each worker keeps the ids of the words it has met; a text then costs one
dictionary look-up per word instead of a full merge.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

END_ID = 1
WORD_FILE = "word_bpe_49k.json"
# The vocabulary always parts letters from these marks at a word's end.
MARKS = b".,!?;:#*$%&"
LATIN_END = "\u0250"
# Words kept per worker (about 200 bytes each); when they are more, it starts anew.
KEPT_WORDS = 500_000
# Longer words are rare and seldom repeat, so they are not kept.
KEPT_LENGTH = 64


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the word vocabulary in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


class Shown(dict):
    """Letter -> the characters that stand for its bytes in the vocabulary."""

    def __init__(self, split):
        super().__init__()
        self.split = split

    def __missing__(self, letter: str) -> str:
        self[letter] = self.split(letter)[0][0]
        return self[letter]


class WordIds(dict):
    """UTF-8 word -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.encode = tokenizer.encode
        self.merge = tokenizer.model.tokenize
        self.shown = Shown(tokenizer.pre_tokenizer.pre_tokenize_str)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.look_up(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def look_up(self, word: bytes) -> bytes:
        """Ids of a word not met before, from its letters' ids where those are known."""
        letters = word.rstrip(MARKS)
        # Of composed Latin letters, all that the vocabulary does before merging is
        # to lower-case them; merging alone takes a third of the time.
        if letters.isalpha():
            known = letters.lower()
            if known == word:
                return self.merged(word.decode())
        else:
            text = letters.decode("utf-8", "replace")
            lower = text.lower()
            if not text.isalpha() or max(text) >= LATIN_END or len(lower) != len(text):
                whole = self.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
                return array("I", whole.ids).tobytes()
            known = lower.encode()
            if known == word:
                return self.merged("".join(map(self.shown.__getitem__, text)))
        marks = word[len(letters) :]
        return self[known] + self[marks] if marks else self[known]

    def merged(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.merge(letters)]).tobytes()

    def document(self, text: bytes) -> bytes:
        """Ids of a whole text and the end id, 4 bytes each."""
        return b"".join(map(self.__getitem__, text.split())) + END_ID.to_bytes(4, "little")


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """This worker's ids for the vocabulary at ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def crc32(ids) -> int:
    """Unsigned crc32 of ids held as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids) & 0xFFFFFFFF
