"""Encoding and decoding with a byte-level merge tokenizer, given as the JSON
description that the tokenizers library reads.

A short word is held as the cuts between its parts and, beside them, the ranks
that neighbouring parts would merge with.  The list of ranks is scanned for its
minimum, the cut there goes, and the two ranks next to it are looked up anew,
until no neighbours merge.  Scanning costs the square of the length, so long
words, such as a line of a million dashes, keep their ranks in a heap instead.

Words are held as strings with one character per byte (Latin-1), so that plain
English needs no conversion.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import repeat
from operator import add

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vigilmap.llm.coded_texts import coded_texts

SHORT_WORD = 100
NO_RANK = 1 << 60
CACHED_PARTS = 400_000

# How the tokenizer splits texts before merging.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character all Unicode versions agree on letters and digits.
SETTLED = "\u0530"

SPACE_BEFORE_SPACE = regex.compile(r" (?:\s|$)")
SPACED_WORD = regex.compile(r"\s*\S+|\s+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a tokenizer's file: itself where it is printable
    and no space, the others in order from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteCodec:
    lead = b""

    def __init__(self, description: str, special_tokens: bool = True):
        """With ``special_tokens`` their strings inside texts become their ids,
        without it they are ordinary text."""
        settings = json.loads(description)
        model, split = settings["model"], settings["pre_tokenizer"]
        expected = (model["type"], split["type"], split["use_regex"], split["add_prefix_space"], settings["normalizer"])
        if expected != ("BPE", "ByteLevel", True, False, None):
            raise ValueError("not a plain byte-level merge tokenizer")
        self.split_by_library = Tokenizer.from_str(description).pre_tokenizer.pre_tokenize_str
        byte_of = {c: chr(b) for b, c in enumerate(byte_characters())}
        as_bytes = lambda token: "".join(map(byte_of.__getitem__, token))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {as_bytes(left + right): rank for rank, (left, right) in enumerate(pairs)}
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        self.bytes_of = {i: token.encode("latin-1") for token, i in self.ids.items()}
        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in added.items()}
        self.special = added if special_tokens else {}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str, list[int]] = {}

    def words(self, text: bytes) -> list[str]:
        string = text.decode("utf-8", "replace")
        if any(token in string for token in self.special):
            return [w for part in self.special_pattern.split(string)
                    for w in ([part] if part in self.special else self._spaced_words(part))]
        return self._spaced_words(string)

    @staticmethod
    def _spaced_words(text: str) -> list[str]:
        """Cut before white space, where no token goes on."""
        if SPACE_BEFORE_SPACE.search(text):
            return SPACED_WORD.findall(text)
        first, *others = text.split(" ")
        return [*filter(None, [first]), *map(" ".__add__, others)]

    def encode_word(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        ids: list[int] = []
        for part in self._parts(word):
            ids += self.known.get(part) or self._encode_part(part)
        return ids

    def _parts(self, word: str) -> Iterator[str]:
        if word and max(word) >= SETTLED:
            return (word[start:end] for _, (start, end) in self.split_by_library(word))
        return PARTS.findall(word)

    def _encode_part(self, part: str) -> list[int]:
        letters = part if part.isascii() else part.encode().decode("latin-1")
        cuts = self.merge(letters) if len(letters) <= SHORT_WORD else self.merge_long(letters)
        ids = [self.ids[letters[a:b]] for a, b in zip(cuts, cuts[1:])]
        if len(letters) <= SHORT_WORD:
            if len(self.known) >= CACHED_PARTS:
                self.known.clear()
            self.known[part] = ids
        return ids

    def merge(self, word: str) -> list[int]:
        """Where the tokens of a short word begin, and its end."""
        rank = self.ranks.get
        cuts = list(range(len(word) + 1))
        ranks = list(map(rank, map(add, word, word[1:]), repeat(NO_RANK)))
        while ranks and (best := min(ranks)) != NO_RANK:
            at = ranks.index(best)
            del cuts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(word[cuts[at - 1]:cuts[at + 1]], NO_RANK)
            if at < len(ranks):
                ranks[at] = rank(word[cuts[at]:cuts[at + 2]], NO_RANK)
        return cuts

    def merge_long(self, word: str) -> list[int]:
        """As ``merge``, in a time that grows little faster than the word."""
        size = len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        waiting = [(self.ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in self.ranks]
        heapq.heapify(waiting)

        def offer(start: int) -> None:
            if start >= 0 and after[start] < size:
                end = after[after[start]]
                if (rank := self.ranks.get(word[start:end])) is not None:
                    heapq.heappush(waiting, (rank, start, end))

        while waiting:
            _, start, end = heapq.heappop(waiting)
            middle = after[start]
            if middle in (0, size) or after[middle] != end:
                continue  # one of the two parts has merged since
            after[start], after[middle] = end, 0
            before[end] = start
            offer(before[start])
            offer(start)
        cuts = [0]
        while cuts[-1] < size:
            cuts.append(after[cuts[-1]])
        return cuts

    def encode(self, text: bytes) -> list[int]:
        return [i for word in self.words(text) for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer: bytes, keep: tuple[str, ...] = ("doc_id",),
                     outputs: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """Token ids and decoded texts of every row; see ``coded_texts`` for
    ``outputs`` and the results of null, empty and repeated texts.

    Strings of special tokens inside texts become their ids, as the library
    does by default.  A text is held whole by its task."""
    description = tokenizer.decode()
    return coded_texts(docs, lambda: ByteCodec(description), keep, outputs)
