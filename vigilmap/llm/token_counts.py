"""Token counts by merging many words at once in ragged numpy arrays.

The distinct words of a batch form one flat array of symbols.  In every round
each word's best pair (lowest rank, then leftmost) is merged, in all words
together; words without a pair left leave the array.  A document has as many
tokens as its words have symbols left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.piece_vocabulary import PieceVocabulary
from vigilmap.llm.text_arrays import selected_columns, text_bytes

CACHED_WORDS = 1_000_000
NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Ranks of symbol pairs, as sorted arrays."""

    def __init__(self, vocabulary: PieceVocabulary):
        pieces = list(vocabulary.ids)
        characters = sorted({c for piece in pieces for c in piece} - set(pieces))
        symbols = {s: i for i, s in enumerate(pieces + characters)}
        self.other = len(symbols)  # characters that occur in no piece
        self.size = np.uint64(len(symbols) + 1)
        levels = {s: r for r, s in enumerate(sorted(set(vocabulary.scores.values()), reverse=True))}
        pairs = [(symbols[p[:cut]] * int(self.size) + symbols[p[cut:]], levels[vocabulary.scores[p]], symbols[p])
                 for p in pieces for cut in range(1, len(p)) if p[:cut] in symbols and p[cut:] in symbols]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        self.keys, self.ranks, self.merged = table[:, 0].astype(np.uint64), table[:, 1].astype(np.int32), table[:, 2]

        # A rank may be merged everywhere in a word at once if only one piece has
        # it and no pair with that piece ranks before it.
        owners = np.zeros(len(levels), np.int64)
        np.add.at(owners, [levels[vocabulary.scores[p]] for p in pieces], 1)
        earliest = np.full(int(self.size), NO_RANK)
        for side in (self.keys // self.size, self.keys % self.size):
            np.minimum.at(earliest, side.astype(np.int64), self.ranks)
        self.at_once = owners == 1
        own_rank = np.array([levels[vocabulary.scores[p]] for p in pieces], np.int64)
        self.at_once[own_rank[earliest[:len(pieces)] < own_rank]] = False

        single = [(ord(s), i) for s, i in symbols.items() if len(s) == 1]
        self.by_character = np.full(0x110000, self.other, np.int32)
        self.by_character[[c for c, _ in single]] = [i for _, i in single]
        # Tokens that a symbol gives in the end: characters that are no piece give their bytes.
        self.is_piece = np.arange(int(self.size)) < len(pieces)
        self.by_bytes = vocabulary.byte_ids is not None

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) * self.size + right.astype(np.uint64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK), self.merged[at]


def symbols_left(words: list[str], table: MergeTable) -> np.ndarray:
    """Number of tokens of every word (none of them empty)."""
    counts = np.zeros(len(words), np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    symbol = table.by_character[letters]
    width = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF) if table.by_bytes else np.ones(len(letters), int)
    while len(symbol):
        rank, merged = np.full(len(symbol), NO_RANK), np.zeros(len(symbol), np.int64)
        rank[:-1], merged[:-1] = table.lookup(symbol[:-1], symbol[1:])
        rank[:-1][word[:-1] != word[1:]] = NO_RANK
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lengths = np.diff(starts, append=len(word))
        best = np.repeat(np.minimum.reduceat(rank, starts), lengths)

        done = best == NO_RANK
        tokens = np.where(table.is_piece[symbol[done]], 1, width[done])
        np.add.at(counts, word[done], tokens)

        here = np.flatnonzero((rank == best) & ~done)
        first = np.diff(word[here], prepend=-1) != 0
        # Of pairs that overlap, as in "aaa", every second one counts from the left.
        run_start = (np.diff(here, prepend=-2) != 1) | first
        place = np.arange(len(here)) - np.maximum.accumulate(np.where(run_start, np.arange(len(here)), 0))
        here = here[first | (table.at_once[rank[here]] & (place % 2 == 0))]
        symbol[here] = merged[here]
        stays = ~done
        stays[here + 1] = False
        symbol, word, width = symbol[stays], word[stays], width[stays]
    return counts


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens) per document row, for a
    SentencePiece model of merge type given by its file's bytes.

    Null and empty texts have no tokens.  Begin and end marks are not counted;
    strings that look like special tokens are ordinary text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model)
        table, known = MergeTable(vocabulary), {}
        for batch in batches:
            sizes, tokens = [], []
            for start in range(0, batch.num_rows, 1000):
                texts = [t.as_buffer().to_pybytes() for t in batch.column("text").slice(start, 1000)]
                words = [vocabulary.words(t) for t in texts]
                fresh = list(set().union(*words).difference(known))
                if len(known) + len(fresh) > CACHED_WORDS:
                    known, fresh = {}, list(set().union(*words))
                known.update(zip(fresh, symbols_left(fresh, table).tolist()))
                sizes += map(len, texts)
                tokens += [sum(map(known.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    narrow = selected_columns(docs, doc_id=F.col("doc_id").cast("long"), text=text_bytes())
    return narrow.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
