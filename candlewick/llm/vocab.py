"""Byte-pair vocabularies and memoised encoding of repeated words.

Vocabulary files are read once, by the driver, and travel to the tasks as text,
so executors need no copy of the file.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Hashable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level vocabulary splits text before merging.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pre-token always ends before a space that a visible character follows.
SAFE_CUT = re.compile(r" (?=\S)")
#: How a word-end vocabulary splits lower-cased text; white space is dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Entries of a memo, some 200 bytes each. A Python worker keeps its memos from one operator to the next.
MEMO_ENTRIES = 1 << 20


def read_vocabulary(path: str) -> str:
    """Text of a tokenizer JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}


class Memo(dict):
    """Results of `make` by key; emptied when full, so its memory is bounded."""

    def __init__(self, make: Callable[[Hashable], object], entries: int = MEMO_ENTRIES):
        super().__init__()
        self.make, self.entries = make, entries

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


class ByteVocabulary:
    """A byte-level BPE vocabulary whose merges are listed in id order."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_of = {char: byte for byte, char in byte_characters().items()}
        self.ranks = {
            bytes(map(byte_of.__getitem__, token)): number
            for token, number in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.spelling = {number: token for token, number in self.ranks.items()} | {
            number: token.encode() for token, number in self.special.items()
        }
        self.merger = tiktoken.Encoding("vocabulary", pat_str=PRETOKEN, mergeable_ranks=self.ranks, special_tokens=self.special)
        self.pretoken = regex.compile(PRETOKEN)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._after_space = Memo(lambda chunk: self._merge(" " + chunk))

    def _merge(self, text: str) -> bytes:
        return np.array(self.merger.encode(text, allowed_special="all"), "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian 32-bit integers."""
        first, *rest = SAFE_CUT.split(text)
        return b"".join([self._merge(first), *map(self._after_space.__getitem__, rest)])

    def pretokens(self, text: str) -> list[str]:
        """Special tokens and the strings within which merging happens, in order."""
        parts = self.special_split.split(text) if self.special_split else [text]
        return [t for part in parts for t in ([part] if part in self.special else self.pretoken.findall(part))]

    def merge_bytes(self, piece: bytes) -> list[int]:
        """Ids of one pre-token or part of one."""
        return self.merger._encode_single_piece(piece) if piece else []

    def encode_pretoken(self, token: str) -> list[int]:
        return [self.special[token]] if token in self.special else self.merge_bytes(token.encode())


class WordVocabulary:
    """A BPE vocabulary with word ends over lower-cased text without white space."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._characters = {byte: char for byte, char in byte_characters().items() if chr(byte) != char}
        self._word = Memo(self._merge)
        self._chunk = Memo(self._encode_chunk)

    def _merge(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self._characters)
        return np.array([token.id for token in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        # Latin text is split here, so that a word is merged once whatever its case and punctuation.
        if chunk and max(chunk) < "ɐ" and "<|" not in chunk:
            return b"".join(map(self._word.__getitem__, WORD.findall(unicodedata.normalize("NFC", chunk).lower())))
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian 32-bit integers."""
        return b"".join(map(self._chunk.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def byte_vocabulary(source: str) -> ByteVocabulary:
    """The vocabulary of a Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteVocabulary(source)


@functools.lru_cache(maxsize=2)
def word_vocabulary(source: str) -> WordVocabulary:
    """The vocabulary of a Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordVocabulary(source)


def release_vocabularies() -> None:
    """Free the vocabularies and memos that earlier operators left in this Python worker."""
    byte_vocabulary.cache_clear()
    word_vocabulary.cache_clear()
