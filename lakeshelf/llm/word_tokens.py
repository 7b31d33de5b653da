"""Token ids of whole texts from a vocabulary that drops white space.

Such a tokenizer treats each run of characters between spaces on its own, so a
worker encodes a word once with the tokenizers library and looks it up after.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

from lakeshelf.llm.bpe import byte_letters

# Words kept with their ids by each Python worker, at most.
REMEMBERED_WORDS = 550_000
BYTE_LETTERS = byte_letters()


class WordMemory(dict):
    """The ids of words, encoded when a word is first asked for.

    Once half of the words that fit are new, those not asked for since the last time are forgotten."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        """Signs after letters are tokens of their own, and Latin-1 letters need no more than
        lower case and the vocabulary's merges."""
        if word.isalpha():
            if word.isascii() or max(word) < "\u0100":
                letters = word.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
                return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters)])
        elif (stem := word.rstrip(punctuation)) != word and stem.isalpha():
            return self[stem] + self[word[len(stem):]]
        return b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def forget(self) -> None:
        if len(self) > REMEMBERED_WORDS // 2:
            self.older.clear()
            self.older.update(self)
            self.clear()


class WordTokenizer:
    """The tokenizers library with a memory of words."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = WordMemory(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers, without added special tokens."""
        encoded = []
        for text in texts:
            self.known.forget()
            encoded.append(b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" "))))
        return encoded


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer per Python worker and file."""
    return WordTokenizer(tokenizer_file)
