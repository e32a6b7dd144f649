"""The byte-level codec and the alignment of two tokenizers, against the
tokenizers' own libraries, on small made-up texts: null, empty and repeated
ones, special tokens, rare characters, long words and clashing column names."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vigilmap.llm import queries
from vigilmap.llm.byte_codec import ByteCodec, byte_characters, encode_documents
from vigilmap.llm.token_alignment import align_tokens

PARTS = ["a", "b", "e", "in", "or", "st", " ", "  ", "\n", "\t", "é", "中", "\U0001F600", ".", "0", "=", "'s", "'ll",
         "<|endoftext|>", "<s>", "\x00", "\x85", "և", "\U00030000", "\x1c"]
SCHEMA = "doc_id long, text string, ids string, block string, _text string"


def made_up_texts(count: int) -> list[str]:
    pick = random.Random(13)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def description() -> bytes:
    return queries.tokenizer_model("byte_bpe_50k.json")


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in texts], SCHEMA)


ODD = [(0, None), (1, ""), (2, "▁ a mark"), (3, "again"), (3, "again"), (None, "no id"), (4, " two  spaces "),
       (5, "x" * 5000), *enumerate(made_up_texts(60), 10)]


def test_ids_and_texts_equal_the_library(description):
    library, plain = (Tokenizer.from_str(description.decode()) for _ in range(2))
    plain.encode_special_tokens = True
    codec, plain_codec = ByteCodec(description.decode()), ByteCodec(description.decode(), special_tokens=False)
    for text in [*made_up_texts(3000), "a" * 9000, "=-" * 2000, "的" * 999, "\n" * 300]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text.encode()) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
        assert plain_codec.encode(text.encode()) == plain.encode(text, add_special_tokens=False).ids


def test_both_ways_of_merging_agree(description):
    codec, pick = ByteCodec(description.decode()), random.Random(5)
    for _ in range(500):
        word = "".join(pick.choices("aeinorst", k=pick.randint(1, 90)))
        assert codec.merge(word) == codec.merge_long(word)


def test_documents_get_ids_and_their_text_back(spark, description):
    library = Tokenizer.from_str(description.decode())
    coded = encode_documents(rows(spark, ODD), description, outputs=("ids", "decoded", "n_tokens", "ids_sha256"))
    want = Counter()
    for i, t in ODD:
        ids = library.encode(t or "", add_special_tokens=False).ids
        want[i, tuple(ids), t or "", len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, tuple(r.ids), *r[2:]) for r in coded.collect()) == want
    assert encode_documents(rows(spark, []), description).count() == 0


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[:n + 1])) for n in range(len(tokens))]
    return list(zip([0, *ends], ends))


def test_alignment_equals_all_pairs_of_spans(spark, description):
    model = queries.tokenizer_model()
    first, second = Tokenizer.from_str(description.decode()), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    second_bytes = lambda i: (bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                              else second.id_to_piece(i).replace("▁", " ").encode())
    texts = [(i, t if t is None else t[:200]) for i, t in ODD]
    found, links = [], []
    for i, t in texts:
        a = first.encode(" " + t, add_special_tokens=False).ids if t else []
        b = second.encode(t) if t else []
        a_bytes, b_bytes = [bytes(map(byte_of.get, first.id_to_token(x))) for x in a], list(map(second_bytes, b))
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {t}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links.append([(x, y) for x, (s, e) in zip(a, a_spans) for y, (u, v) in zip(b, b_spans) if s < v and u < e])
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        within = lambda ids, where, s, e: ",".join(str(x) for x, (u, v) in zip(ids, where) if s <= u and v <= e)
        groups = [f"{within(a, a_spans, s, e)}|{within(b, b_spans, s, e)}" for s, e in zip([0, *cuts], cuts)]
        found.append((i, len(a), len(b), len(cuts), len(links[-1]), ";".join(groups)))
    counts = Counter(pair for of_text in links for pair in of_text)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    want = Counter((*f[:5], sum(counts[p] == highest[p[1]] for p in of_text), sum(counts[p] for p in of_text), f[5])
                   for f, of_text in zip(found, links))
    assert any(f[1] == 0 and t for f, (_, t) in zip(found, texts))  # a text that one side does not give back
    assert Counter(map(tuple, align_tokens(rows(spark, texts), description, model).collect())) == want
    assert align_tokens(rows(spark, []), description, model).count() == 0
