"""Texts scored by packed word pairs against the model worked out in plain Python."""

import random
import tracemalloc
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from vigilmap.llm import katz, word_pairs
from vigilmap.llm.katz import discounts, fit_katz, score_texts


def expected(train, texts):
    """(n_tokens, n_known, base_score, score) of every text."""
    split = lambda t: ["<s>", *(t or "").lower().split(), "</s>"]
    pairs = Counter(p for t in train for p in zip(split(t), split(t)[1:]))
    words = Counter(w for t in train for w in split(t)[1:])
    factors = discounts(Counter(pairs.values()))
    single = lambda w: (words[w] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))
    left = {p: c * (factors[c - 1] if c <= 5 else 1) for p, c in pairs.items()}
    after = defaultdict(list)
    for p in pairs:
        after[p[0]].append(p)
    total, weight = {}, defaultdict(lambda: 1.0)
    for a, found in after.items():
        total[a], used = sum(pairs[p] for p in found), sum(left[p] for p in found)
        total[a] += used > total[a] - 1e-6
        weight[a] = (1 - used / total[a]) / max(1 - sum(single(b) for _, b in found), 1e-12)
    for text in texts:
        tokens = split(text)
        logs = [log10(left[a, b] / total[a] if (a, b) in pairs else weight[a] * single(b))
                for a, b in zip(tokens, tokens[1:])]
        yield (len(tokens) - 1, sum(w in words for w in tokens[1:]), sum(log10(single(w)) for w in tokens[1:]), sum(logs))


@pytest.mark.parametrize("numbered, bucket_tokens, block_pairs", [(1 << 19, 1 << 21, 1 << 20), (7, 150, 40), (0, 400, 300)])
def test_scores_equal_the_model_in_plain_python(spark, monkeypatch, numbered, bucket_tokens, block_pairs):
    monkeypatch.setattr(katz, "NUMBERED", numbered)
    monkeypatch.setattr(word_pairs, "BLOCK_PAIRS", block_pairs)
    for module in (katz, word_pairs):
        monkeypatch.setattr(module, "BUCKET_TOKENS", bucket_tokens)
    # Made-up texts: frequent and rare words, one fixed phrase, repeated rows.
    pick = random.Random(4)
    texts = [" ".join(f"W{int(pick.paretovariate(0.7))}" for _ in range(pick.randint(0, 30))) + " always so"
             for _ in range(120)]
    texts += [None, "", "", texts[0], texts[0], "unheard of", "unheard\tof so always", "é always"]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for last in (90, 0):
        got = {r.doc_id: r for r in score_texts(docs, fit_katz(docs.filter(f"doc_id < {last}")), "doc_id").collect()}
        assert len(got) == len(rows)
        for (i, _), (n, known, base, score) in zip(rows, expected(texts[:last], texts)):
            assert (got[i].n_tokens, got[i].n_known) == (n, known)
            assert got[i].base_score == pytest.approx(base, abs=1e-9) and got[i].score == pytest.approx(score, abs=1e-9)


class Task:
    """Stands for a table of texts and keeps what its tasks would run."""

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        self.run = run


def test_a_full_block_of_pairs_is_packed_in_little_memory():
    # Made-up texts: 4,000 of 250 words each.
    words = np.random.default_rng(5).zipf(1.3, (4000, 250)) % 100_000
    texts = pa.array([" ".join(map(str, t)).encode() for t in words.tolist()])
    batch = pa.RecordBatch.from_arrays([texts, pa.array(range(len(texts)))], ["_bytes", "_text"])
    task = Task()
    word_pairs.pair_blocks(task, word_pairs.NumberedWords(np.zeros(0, np.uint64), np.zeros(0, np.int64), 5), per_text=True)
    tracemalloc.start()
    try:
        blocks = list(task.run(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    tokens = [word_pairs.unpack(p.as_py(), n.as_py(), 4)[2].sum() for b in blocks for n, p in zip(b["n"], b["pairs"])]
    assert sum(tokens) == 4000 * 251
    assert peak < 80e6
