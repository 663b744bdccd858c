"""Encoding whole texts with a tokenizer file, word by word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A worker remembers words in about so many bytes. Then it starts afresh, but looks back at the words before once
#: more, so frequent ones stay. Words of more than ``LONGEST_KEPT`` characters are never kept.
MOST_BYTES = 128 << 20
LONGEST_KEPT = 200
#: What an entry takes besides its characters and ids.
ENTRY_BYTES = 200

#: The tokenizer's own split of a text into pieces, for lower-case letters, digits and marks of Latin-1.
LETTERS, NUMBERS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}]+")
LATIN = re.compile(r"[!-~¡-ÿ]+")
#: The model takes bytes as characters; those that don't print are moved to U+0100 and beyond.
_MOVED = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF) or b == 0xAD]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(_MOVED)}


class WordEncoder(dict):
    """Token ids of texts for tokenizers that drop white space and never join across it.

    Such a tokenizer gives a text the ids of its words, one after the other. The encoder maps each word to its
    ids' bytes and asks the tokenizer for words it has not met. Texts are cut at spaces, tabs and line breaks
    only; other white space stays inside a word. Latin words are put in lower case and split here, and their
    pieces go to the tokenizer's model; all others go through its whole chain.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.before: dict[str, bytes] = {}
        self.held = 0

    def _encoded(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
        if not LATIN.fullmatch(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids if word else []
            return array("I", ids).tobytes()
        lower = word.lower()
        pieces = PIECES.findall(lower)
        if lower != word or len(pieces) > 1:
            return b"".join([self[piece] for piece in pieces])
        characters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.model.tokenize(characters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word)
        if found is None:
            found = self._encoded(word)
        if len(word) <= LONGEST_KEPT:
            if self.held > MOST_BYTES:
                self.before, self.held = dict(self), 0
                self.clear()
            self[word] = found
            self.held += ENTRY_BYTES + len(found)
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers, without special tokens. Null counts as empty."""
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the text of its JSON file).

    Tasks already use every core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def read_definition(folder: str, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text, which travels to the tasks: only the session's machine needs the file."""
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()
