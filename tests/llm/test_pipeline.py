"""The pipeline on small made-up documents: what each stage keeps, columns with
clashing names, documents without labels, an empty table and a stopped run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from vigilmap.llm import queries

VOCABULARY = {"en": "the wind and with thought over every river", "de": "der und über straße nicht jedes haus am"}
SCHEMA = "doc_id long, text string, lang string, source string, score int, _text string, key string, document int"


def text(pick: random.Random, lang: str, words: int = 40) -> str:
    return " ".join(w + str(pick.randrange(50)) for w in pick.choices(VOCABULARY[lang].split(), k=words))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    texts = [(n, text(pick, lang), lang) for n, lang in enumerate(["en", "de"] * 60)]
    item = text(pick, "en", 20)
    texts += [(200, texts[0][1], "en"), (201, texts[1][1], None), (202, texts[2][1] + " ", "en"),
              (203, item, "en"), (204, None, "en"), (205, "", None), (206, "12 34", "de"), (207, texts[5][1], "de"),
              (207, texts[5][1], "de")]
    return texts, item


def table(spark, texts):
    return spark.createDataFrame([(i, t, lang, "s", i, "x", "x", 1) for i, t, lang in texts], SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_each_stage_keeps_the_right_documents(spark, rows, tmp_path):
    texts, item = rows
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, texts)
    dropped = []
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path)).checkpoint()
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert kept.exceptAll(docs).count() == 0
        before, after = ids(docs), ids(kept)
        dropped.append([i for i in sorted(set(before)) for _ in range(before.count(i) - after.count(i))])
        docs = kept
    # No letters; the smaller id of equal texts; more white space is a near copy; the benchmark's passage.
    assert dropped == [[204, 205, 206], [0, 1, 5, 207], [202], [203]]
    coded = pipeline.token_ids(spark, docs, str(tmp_path))
    assert ids(coded) == ids(docs) and coded.filter("n_tokens <> size(ids)").count() == 0


def test_documents_stay_where_no_language_can_be_learned(spark, rows):
    docs = table(spark, [(i, t, None) for i, t, _ in rows[0]])
    assert ids(pipeline.known_language(spark, docs, "")) == ids(docs)


def test_an_empty_table_passes_through(spark, tmp_path):
    empty = table(spark, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert all(stage(spark, empty, str(tmp_path)).count() == 0 for _, stage in pipeline.STAGES)


def test_a_stopped_run_goes_on_after_its_last_stage(spark, rows, tmp_path, monkeypatch):
    table(spark, rows[0][:30]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, rows[1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ran = []

    def stage(name, stop=False):
        def run(spark, docs, folder):
            ran.append(name)
            if stop:
                raise RuntimeError("stopped")
            return docs.filter("doc_id > 0")
        return name, run

    monkeypatch.setattr(pipeline, "STAGES", [stage("one"), stage("two", stop=True)])
    with pytest.raises(RuntimeError):
        pipeline.run(spark, str(tmp_path))
    monkeypatch.setattr(pipeline, "STAGES", [stage("one"), stage("two")])
    assert pipeline.run(spark, str(tmp_path)).count() == 29 and ran == ["one", "two", "two"]
    queries.read(spark, str(tmp_path), "documents").limit(5).write.parquet(str(tmp_path / "documents.parquet/more"))
    pipeline.run(spark, str(tmp_path))
    assert ran[3:] == ["one", "two"]
