"""What a SentencePiece model of merge type holds, read through its library.

Encoding merges adjacent symbols whose concatenation is a piece, the piece
with the best score first and the leftmost first among equals.  No piece has a
word mark after another character, so texts can be cut before every word mark
and the parts ("words") encoded on their own.
"""

from __future__ import annotations

import re
from functools import cached_property

import sentencepiece

MARK = "▁"  # stands for a space


class PieceVocabulary:
    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.get_piece_size()
        plain = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        bytes_ = {int(p.id_to_piece(i)[1:-1], 16): i for i in range(size) if p.is_byte(i)}
        self.byte_ids = [bytes_[b] for b in range(256)] if len(bytes_) == 256 else None
        self.unknown = p.unk_id()

    @cached_property
    def word_pattern(self) -> re.Pattern:
        """Words of a normalised text.  Line breaks, where no piece has them,
        merge with nothing and stand alone."""
        if any("\n" in piece for piece in self.ids):
            return re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        return re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")

    def words(self, text: bytes) -> list[str]:
        normal = self.processor.normalize(text.decode("utf-8", "replace"))
        return self.word_pattern.findall(normal)

    def character_ids(self, character: str) -> tuple[int, ...]:
        """Ids of a character that is no piece: its bytes, or the unknown id."""
        if self.byte_ids is None:
            return (self.unknown,)
        return tuple(self.byte_ids[b] for b in character.encode())
