"""Encoding and decoding with a SentencePiece model of merge type.

A sequence of pieces is what merging yields exactly when each two neighbours,
merged anew from their characters, come out as they are.  So the longest
matches that an Aho-Corasick automaton finds are tried from left to right; a
match that does not go with its left neighbour gives way to a shorter one, and
where none is left the position is marked as failed in a bitfield and the
piece before it is shortened.
"""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame

from vigilmap.llm.coded_texts import coded_texts
from vigilmap.llm.piece_vocabulary import MARK, PieceVocabulary

CACHED_PAIRS = 1_000_000
NO_PIECE = float("-inf")


class _LongestWithin(dict):
    """A character that begins no piece stands for itself."""

    def __missing__(self, character: str) -> str:
        return character


class PieceCodec:
    lead = b" "

    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        self.words = self.vocabulary.words
        self.matches = ahocorasick.Automaton()
        for piece in self.vocabulary.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # The longest piece that begins each string some piece begins with.
        self.within = _LongestWithin({"": ""})
        for piece in sorted(self.vocabulary.ids, key=len):
            for end in range(1, len(piece)):
                self.within.setdefault(piece[:end], self.within[piece[:end - 1]] or piece[0])
            self.within[piece] = piece
        self.reach = max(map(len, self.vocabulary.ids))
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.bytes_of = {i: piece.replace(MARK, " ").encode() for i, piece in self.vocabulary.pieces.items()}
        if self.vocabulary.byte_ids:
            self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.vocabulary.byte_ids)}
        else:
            self.bytes_of[self.vocabulary.unknown] = self.vocabulary.processor.decode([self.vocabulary.unknown]).encode()

    def merge(self, text: str) -> list[str]:
        """Merges a short text pair by pair: the best score first, then the leftmost."""
        score, parts = self.vocabulary.scores.get, list(text)
        joined = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NO_PIECE:
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        known = self.adjacent.get((left, right))
        if known is None:
            if len(self.adjacent) >= CACHED_PAIRS:
                self.adjacent.clear()
            known = self.adjacent[left, right] = self.merge(left + right) == [left, right]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of one word (characters that are no piece stand alone)."""
        chosen: list[str] = []
        at = 0
        for last, piece in self.matches.iter_long(word):
            if last + 1 != at + len(piece) or chosen and not self.compatible(chosen[-1], piece):
                break
            chosen.append(piece)
            at = last + 1
        return chosen if at == len(word) else self._backtrack(word, chosen, at)

    def _longest(self, word: str, at: int) -> str:
        rest = word[at:at + self.reach]
        return self.within[rest[:self.matches.longest_prefix(rest)] or rest[0]]

    def _backtrack(self, word: str, chosen: list[str], at: int) -> list[str]:
        """Goes on from ``chosen``, which covers ``word`` up to ``at``."""
        failed = 0
        piece = self._longest(word, at)
        while True:
            while piece and (failed >> at + len(piece) & 1 or chosen and not self.compatible(chosen[-1], piece)):
                piece = self.within[piece[:-1]]
            if piece:
                chosen.append(piece)
                at += len(piece)
                if at == len(word):
                    return chosen
                piece = self._longest(word, at)
            else:
                failed |= 1 << at
                piece = chosen.pop()
                at -= len(piece)
                piece = self.within[piece[:-1]]

    def encode_word(self, word: str) -> list[int]:
        ids = self.vocabulary.ids
        return [i for piece in self.split(word)
                for i in ((ids[piece],) if piece in ids else self.vocabulary.character_ids(piece))]

    def encode(self, text: bytes) -> list[int]:
        return [i for word in self.vocabulary.words(text) for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def encode_documents(docs: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",),
                     outputs: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """Token ids and decoded texts of every row; see ``coded_texts`` for
    ``outputs`` and the results of null, empty and repeated texts."""
    return coded_texts(docs, lambda: PieceCodec(model), keep, outputs)
