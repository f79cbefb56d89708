"""Token ids of words for tokenizers whose tokens never cross a space."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
# Above this code point, normalisation can join or reorder characters.
PLAIN_BELOW = 0x250
MAX_CACHED = 100_000
MAX_CACHED_CHARS = 40


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def split_words(text: str) -> list[str]:
    """The text between spaces and line feeds. Runs of them give empty strings."""
    return text.replace("\n", " ").split(" ")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell a byte as its own Latin-1 character if that
    is visible, and as the next free character from U+0100 on if not."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit integers.

    A bounded number of words is remembered. Lower-casing tokenizers that split
    by a pattern and then apply byte-level BPE are followed step by step, which
    is several times faster than a full call per word; every other word or
    tokenizer goes through the library.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self._check_spaces_separate()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [(spec[part] or {}).get(part + "s", []) if part == "normalizer"
                 else (spec[part] or {}).get("pretokenizers", [])
                 for part in ("normalizer", "pre_tokenizer")]
        self.plain = [[s["type"] for s in x] for x in steps] == [
            ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
        if self.plain:
            self.parts = regex.compile(steps[1][0]["pattern"]["Regex"]).findall
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        wide = f"[{chr(PLAIN_BELOW)}-{chr(0x10FFFF)}]"
        self.unusual = re.compile("|".join([wide, *special])).search
        self.letters = _byte_letters()

    def _check_spaces_separate(self) -> None:
        ids = lambda s: self.tokenizer.encode(s, add_special_tokens=False).ids
        if ids("one two,\nthree") != ids("one") + ids("two,") + ids("three"):
            raise ValueError("this tokenizer's tokens can cross a space")

    def __missing__(self, word: str) -> bytes:
        if not self.plain or self.unusual(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return self._keep(word, struct.pack(f"<{len(ids)}I", *ids))
        low = word.lower()
        if low.isalpha():
            found = self.get(low) if low != word else None
            return self._keep(word, found or self._letters_only(low))
        if low[:-1].isalpha() and low[-1] in ".,":
            return self._keep(word, self[low[:-1]] + self[low[-1]])
        return self._keep(word, b"".join(map(self._part, self.parts(low))))

    def _part(self, part: str) -> bytes:
        return self.get(part) or self._keep(part, self._letters_only(part))

    def _letters_only(self, part: str) -> bytes:
        """Ids of a piece that the tokenizer does not split before BPE."""
        if not (part.isascii() and part.isprintable()):
            part = part.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= MAX_CACHED_CHARS and len(self) < MAX_CACHED:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, split_words(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python process."""
    return WordEncoder(path)
