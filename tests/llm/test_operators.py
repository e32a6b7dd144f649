"""Each text operator against a brute-force version on small made-up rows:
null and empty texts, a null id, repeated rows, a long text, columns whose
names clash with the operators' own, and empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from vigilmap.llm import passage_dedup, queries, repeated_bytes
from vigilmap.llm.bloom_cascade import build_cascade
from vigilmap.llm.decontamination import find_contamination
from vigilmap.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from vigilmap.llm.katz import discounts, fit_katz, score_texts
from vigilmap.llm.language_id import fit_language_model, identify_languages
from vigilmap.llm.passage_dedup import remove_repeated_passages
from vigilmap.llm.piece_codec import PieceCodec, encode_documents
from vigilmap.llm.repeated_bytes import longest_previous_factors, remove_repeated_bytes
from vigilmap.llm.simhash import fingerprint_links, simhash_groups
from vigilmap.llm.components import connected_components
from vigilmap.llm.token_counts import count_tokens
from vigilmap.llm.url_rules import judge_urls

WORDS = "the of sea wind Ärger niño stone river, a road. 42 light\n".split(" ")
SCHEMA = "doc_id long, text string, lang string, key string, spans int, _text string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(7)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(30)]
    shared = " ".join(pick.choices(WORDS, k=40))
    texts += [f"{texts[1]} {shared}", f"{shared}  {texts[2]}", texts[3], texts[3], "", None, " \t\n", "x" * 3000,
              "of sea " * 400, shared]
    rows = list(enumerate(texts))
    return [*rows, (None, texts[4]), (5, texts[5])]  # no id; a row that repeats another


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "k", 1, "t") for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def found(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, keep[t or ""], len(groups[t or ""]), sha(t or "")) for i, t in ROWS)
    result = exact_duplicates(docs)
    assert found(result, "doc_id", "keep_id", "group_size", "text_sha256") == want
    assert result.filter("kept").count() == len(groups)
    assert exact_duplicates(empty).count() == 0


def test_golomb_lists_round_trip():
    for top in (3, 1000, 1 << 48):
        values = np.unique(np.random.default_rng(1).integers(0, top, 500))
        assert (golomb_decode(golomb_encode(values)) == values).all()


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_fingerprint_groups_equal_all_pairs(spark, bits):
    pick = random.Random(bits)
    # A dense cluster, whose posting lists are too long for pairs, and scattered values.
    values = {pick.getrandbits(64) for _ in range(200)}
    centre = pick.getrandbits(64)
    values |= {centre ^ sum(1 << b for b in pick.sample(range(0, 64, 3), 3)) for _ in range(400)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for n, a in enumerate(values):
        for b in values[:n]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert all(got.get(v, v) == find(v) for v in values)


def test_simhash_groups(docs, empty):
    rows = simhash_groups(docs).collect()
    assert len(rows) == len(ROWS)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[34].fingerprint == by_id[35].fingerprint == "0" * 16 and by_id[36].component_id == 34
    assert by_id[33].component_id == by_id[32].component_id == 3 and not by_id[32].kept and by_id[3].kept
    assert simhash_groups(empty).count() == 0


def without_repeated_passages(rows) -> Counter:
    first: dict = {}
    order = lambda i: math.inf if i is None else i
    for i, t in rows:
        w = (t or "").encode().split()
        for a in range(len(w) - 12):
            key = tuple(w[a:a + 13])
            first[key] = min(first.get(key, math.inf), order(i))
    want = Counter()
    for i, t in rows:
        w = (t or "").encode().split()
        gone = {b for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < order(i) for b in range(a, a + 13)}
        want[i, len(w), len(gone), b" ".join(x for b, x in enumerate(w) if b not in gone).decode()] += 1
    return want


def test_repeated_passages(docs, empty):
    want = without_repeated_passages(ROWS)
    assert found(remove_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept_text") == want
    assert remove_repeated_passages(empty).count() == 0


def without_repeated_bytes(texts: dict[int, bytes], keep_first: bool) -> Counter:
    places = defaultdict(list)
    for i in sorted(texts):
        for a in range(len(texts[i]) - 79):
            places[texts[i][a:a + 80]].append((i, a))
    want = Counter()
    for i, d in texts.items():
        gone = {b for a in range(len(d) - 79)
                if (places[d[a:a + 80]][0] != (i, a) if keep_first else len(places[d[a:a + 80]]) > 1)
                for b in range(a, a + 80)}
        want[i, len(d), len(gone), sum(b - 1 not in gone for b in gone),
             sha(bytes(x for b, x in enumerate(d) if b not in gone))] += 1
    return want


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_bytes(docs, empty, keep_first):
    docs = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    want = without_repeated_bytes({i: (t or "").encode() for i, t in ROWS if i is not None}, keep_first)
    got = remove_repeated_bytes(docs, 80, keep_first)
    assert found(got, "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)) == want
    assert remove_repeated_bytes(empty).count() == 0


@pytest.fixture(scope="module")
def crowd() -> dict[int, str]:
    """Made-up texts that all have one passage, each in its own surroundings."""
    pick = random.Random(11)
    words = lambda n: " ".join(str(pick.randrange(10 ** 4)) for _ in range(n))
    passage = words(30)
    return {i: f"{words(20)} {passage} {words(20)}" for i in range(400)}


@pytest.mark.parametrize("keep_first", [True, False])
def test_a_crowded_passage_is_not_sorted_in_one_task(spark, crowd, monkeypatch, keep_first):
    edges_of = repeated_bytes._edges

    def watched(*args):
        edges = edges_of(*args)

        def run(table):
            assert max(Counter(table["meeting"].to_pylist()).values()) <= 256
            return edges(table)

        return run

    monkeypatch.setattr(repeated_bytes, "_edges", watched)
    got = remove_repeated_bytes(spark.createDataFrame(list(crowd.items()), "doc_id long, text string"), 80, keep_first)
    want = without_repeated_bytes({i: t.encode() for i, t in crowd.items()}, keep_first)
    assert found(got, "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)) == want


def test_few_windows_of_a_crowded_passage_are_compared(spark, crowd, monkeypatch):
    matched, compared = repeated_bytes.repeated_windows, []

    def counted(windows, *args):
        compared.append(windows.count())
        return matched(windows, *args)

    monkeypatch.setattr(repeated_bytes, "repeated_windows", counted)
    docs = spark.createDataFrame(list(crowd.items()), "doc_id long, text string")
    assert remove_repeated_bytes(docs, 80, keep_first=False).filter("n_removed > 0").count() == len(crowd)
    assert sum(compared) <= 4 * len(crowd)


def test_a_common_minimiser_does_not_fill_one_bucket(spark, crowd, monkeypatch):
    count_of = passage_dedup._count

    def watched(window):
        count = count_of(window)

        def run(table):
            assert sum(table["n"].to_pylist()) < 400
            return count(table)

        return run

    monkeypatch.setattr(passage_dedup, "_count", watched)
    monkeypatch.setattr(passage_dedup, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(passage_dedup, "SENT_BYTES", 1000)
    monkeypatch.setattr(passage_dedup, "COMMON_WINDOWS", 300, raising=False)
    monkeypatch.setattr(passage_dedup, "SAMPLED", 4, raising=False)
    got = remove_repeated_passages(spark.createDataFrame(list(crowd.items()), "doc_id long, text string"))
    assert found(got, "doc_id", "n_words", "n_removed", "kept_text") == without_repeated_passages(crowd.items())


def test_longest_previous_factors_of_a_known_word():
    text = "abaabab"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    shared = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    factors = dict(zip(order, longest_previous_factors(order, shared)))
    assert [factors[i] for i in range(7)] == [0, 0, 1, 3, 2, 2, 1]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_contamination(spark, docs, empty, block_bytes):
    items = [(1, ROWS[30][1][-120:]), (2, "Sea, WIND"), (3, ""), (4, None), (None, "river a road")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
    windows = defaultdict(set)
    for item, t in items:
        w = split(t)
        for a in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[a:a + 13])].add(item)
    want = Counter()
    for i, t in ROWS:
        w, hit, ids = split(t), set(), set()
        for window, owners in windows.items():
            for a in range(len(w) - len(window) + 1):
                if tuple(w[a:a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    ids |= owners - {None}
        want[i, len(w), len(hit), ",".join(sorted(map(str, ids)))] += 1
    got = find_contamination(docs, benchmark, block_bytes=block_bytes)
    assert found(got, "doc_id", "n_words", "n_hit", F.concat_ws(",", "item_ids")) == want
    assert find_contamination(empty, benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_tokens_equal_the_library(spark, docs, empty):
    model = queries.tokenizer_model()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    pick = random.Random(3)
    for _ in range(2000):
        text = "".join(pick.choices("abeinorst  \n▁é中\U0001F600.0=", k=pick.randint(0, 40)))
        ids = library.encode(text)
        assert codec.encode(text.encode()) == ids and codec.decode(ids) == library.decode(ids)
    want = Counter((i, len(library.encode(t or "")), len((t or "").encode())) for i, t in ROWS)
    assert found(count_tokens(docs, model), "doc_id", "n_tokens", "n_bytes") == want
    coded = encode_documents(docs, model, outputs=("n_tokens", "ids", "decoded"))
    want = Counter((i, tuple(library.encode(t or "")), library.decode(library.encode(t or ""))) for i, t in ROWS)
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in coded.collect()) == want
    assert count_tokens(empty, model).count() == encode_documents(empty, model).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_backoff_probabilities_sum_to_one(spark, docs, order):
    train = docs.filter("doc_id < 20")
    model = fit_katz(train, order)
    words = sorted({w for i, t in ROWS if i is not None and i < 20 for w in t.encode().lower().split()})
    # Probability of every possible next word, by the difference that it makes.
    heads = ["of sea", "the", "never seen"]
    rows = [(h, f"{h} {w.decode()}") for h in heads for w in [*words, b"neverbefore"]]
    tables = {r.text: r for r in score_texts(spark.createDataFrame(rows, "head string, text string"), model, "text")
              .collect()}
    single = {r.text: r for r in score_texts(spark.createDataFrame([(h,) for h in heads], "text string"), model,
                                             "text").collect()}
    for head in heads:
        assert single[head].score < 0 and single[head].n_tokens == len(head.split()) + 1
        assert all(tables[f"{head} {w.decode()}"].n_tokens == len(head.split()) + 2 for w in words)
    assert all(0 < f < 1 for f in discounts({1: 100, 2: 40, 3: 20, 4: 12, 5: 8, 6: 6}))
    weights = spark.read.parquet(f"{model.folder}/ngrams/length=2")
    contexts = spark.read.parquet(f"{model.folder}/counts/length=2").select("gram", "context", "rest")
    lower = spark.read.parquet(f"{model.folder}/words").select(
        F.col("gram").alias("rest"), model.probability(F.col("count")).alias("below"))
    totals = (weights.join(contexts, "gram").join(lower, "rest").groupBy("context")
              .agg(F.sum("p").alias("seen"), (1 - F.sum("below")).alias("unseen"))
              .join(spark.read.parquet(f"{model.folder}/contexts/length=2"), "context"))
    assert totals.filter(F.abs(F.col("seen") + F.col("weight") * F.col("unseen") - 1) > 1e-9).count() == 0


def test_a_higher_count_never_keeps_less():
    pick = random.Random(9)
    even = [discounts({r: round(1e6 / r ** 2.2) for r in range(1, 7)})]
    uneven = [discounts({r: pick.randint(0, 50) for r in range(1, 7)}) for _ in range(300)]
    for factors in [*even, *uneven, discounts({})]:
        kept = [r * f for r, f in enumerate(factors, 1)]
        assert 0 < kept[0] and kept == sorted(kept) and all(f < 1 for f in factors)
    assert even[0][0] < 0.5  # not the half count that stands in elsewhere


def test_languages(spark, docs, empty):
    pick = random.Random(5)
    vocabulary = {"en": "the wind and with thought", "de": "der und über straße nicht", "fr": "le où être façon dans",
                  "es": "el niño año según donde"}
    rows = [(n, " ".join(pick.choices(words.split(), k=12)), lang)
            for n, (lang, words) in enumerate(list(vocabulary.items()) * 40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(labelled.filter("doc_id >= 40"))
    unseen = identify_languages(labelled.filter("doc_id < 40"), model, keep=("doc_id", "lang"))
    assert unseen.filter("lang <> lang_pred or score < 0 or score > 1").count() == 0
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert odd[34] == odd[35] == odd[36] == "und" and odd[0] in vocabulary
    assert identify_languages(docs, fit_language_model(empty)).filter("lang_pred <> 'und'").count() == 0


def test_urls(spark):
    urls = ["https://A.Example.org/en/12?x", "http://example.org/es/", "http://notexample.org/es/x", "x.com/de/",
            "http://x.com/de/a#b", "http://com/fr/", "http://x.net/", "http://example.org", None, "",
            "a://b://example.org/es/"]
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.org", "/en/12", "example.org/en/1", "block"), 1: ("example.org", "/es/", "example.org/es/", "block"),
        2: ("notexample.org", "/es/x", "org/", "allow"), 3: ("", "", None, "allow"),
        4: ("x.com", "/de/a", "com/de/", "block"), 5: ("com", "/fr/", "com/fr/", "allow"),
        6: ("x.net", "/", None, "allow"), 7: ("example.org", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("", "", None, "allow"), 10: ("b:", "//example.org/es/", None, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).filter("verdict = 'block'").count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = build_cascade(universe, universe.filter("key % 7 = 0"), 20_000)
    hashed = universe.select("key", F.xxhash64("key").alias("a"), F.xxhash64(F.lit("second"), "key").alias("b")).toPandas()
    assert (cascade.contains(hashed["a"].to_numpy(), hashed["b"].to_numpy()) == (hashed["key"].astype(int) % 7 == 0)).all()
    assert len(cascade.levels) > 1
