"""Token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

# White space as the byte-level pre-tokenizer sees it, and letters that it never joins to the marks after them.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
MARKS = ".,;:!?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte that has none of its own."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + at for at, byte in enumerate(b for b in range(256) if b not in shown)}


BYTE_LETTERS = byte_letters()


class Memory(dict):
    """Ids of words met so far; a new word is encoded when it is first asked for."""

    def __init__(self, encode, older: Memory | None = None):
        super().__init__()
        self.encode, self.older, self.chars = encode, older or {}, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        self.chars += len(word)
        self[word] = ids
        return ids


class RememberingEncoder:
    """Cuts texts into words that are encoded independently, and remembers the ids of each.

    With ``max_words`` words or ``max_chars`` characters the memory turns old and
    a new one begins; words met again move over, the others go when the new one
    is full.  That changes no result.
    """

    letters = re.compile(f"[{LETTER}]+")

    def __init__(self, path: str, max_words: int = 600_000, max_chars: int = 16_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.max_words, self.max_chars = max_words, max_chars
        self.known = Memory(self.encode_word)

    def is_plain(self, word: str) -> bool:
        """Letters only, which pre-tokenizers leave whole."""
        return word.isalpha() and (word.isascii() or self.letters.fullmatch(word) is not None)

    def merge(self, word: str) -> bytes:
        """Ids of a word that the pre-tokenizer leaves whole, straight from the model's merges."""
        written = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()

    def merge_any(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def split(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode_word(self, word: str) -> bytes:
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.max_words or self.known.chars > self.max_chars:
            self.known.older = {}
            self.known = Memory(self.encode_word, self.known)
        return [b"".join(map(self.known.__getitem__, self.split(text))) for text in texts]


class WordEncoder(RememberingEncoder):
    """For a tokenizer that drops white space and puts letters in lower case.

    Such a tokenizer never joins characters across a space or line break, nor
    letters and a mark after them, so the ids of a text are those of its words in turn.
    """

    def split(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def encode_word(self, word: str) -> bytes:
        if word[-1:] in MARKS and self.is_plain(word[:-1]):
            return self.known[word[:-1].lower()] + self.known[word[-1:]] if len(word) > 1 else self.merge_any(word)
        if self.is_plain(word):
            lower = word.lower()
            return self.merge(word) if lower == word else self.known[lower]
        return self.merge_any(word)


class ByteLevelEncoder(RememberingEncoder):
    """For a byte-level tokenizer, whose words carry the space before them.

    A run of white space gives its last character to the next word and is a word
    of its own before that; letters end at a mark.  No token reaches over such a
    place.  A text that spells a special token goes to the tokenizer whole.
    """

    words = re.compile(f"[{SPACE}]+(?=[{SPACE}][^{SPACE}])|\\n(?=[^{SPACE}])| ?[{LETTER}]+(?=[{SPACE}{MARKS}]|$)|[{SPACE}]?[^{SPACE}]+|[{SPACE}]+")

    def __init__(self, path: str, **memory: int):
        super().__init__(path, **memory)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def split(self, text: str) -> list[str]:
        return [text] if any(token in text for token in self.special) else self.words.findall(text)

    def encode_word(self, word: str) -> bytes:
        return self.merge(word) if self.is_plain(word.removeprefix(" ")) else self.merge_any(word)


@cache
def load_word_encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


@cache
def load_byte_level_encoder(path: str) -> ByteLevelEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteLevelEncoder(path)
