"""Every stage of the corpus pipeline on odd rows; all texts are made up."""

from __future__ import annotations

import collections

import numpy as np
import pytest

import corpus_pipeline as pipeline
from pageperf.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, removed string"


def _text(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(words))


@pytest.fixture(scope="module")
def table(spark):
    jobs.prepare(spark)

    def build(texts, *more):
        rows = [(i, text, None, f"s{i % 2}" if i % 5 else None, len(text or ""), "clash", "clash") for i, text in enumerate(texts)]
        return spark.createDataFrame([*rows, *more], SCHEMA).repartition(3)

    return build


@pytest.fixture
def nothing(table):
    return table([]).where("false")


def test_toxic_documents_go(spark, table, nothing, tmp_path):
    texts = [_text(i, 30) + (" vile" * 3 if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(100)] + [(101, None, None), (999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = pipeline.drop_toxic(spark, table(texts), str(tmp_path))
    assert kept.columns == pipeline.COLUMNS
    assert {r.doc_id for r in kept.collect()} == {i for i in range(202) if i % 4 or i >= 200}
    assert pipeline.drop_toxic(spark, nothing, str(tmp_path)).count() == 0


def test_repeated_passages_go(spark, table, nothing):
    passage = _text(1, 80)
    kept = pipeline.drop_repeated_passages(spark, table([f"{_text(2, 9)}\n{passage}", passage, f"{passage}\nend", None, "", " "]), "")
    assert kept.columns == pipeline.COLUMNS
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        0: (f"{_text(2, 9)}\n{passage}", 59 + 1 - 6 + 479), 2: ("end", 3), 3: (None, None), 4: ("", 0), 5: (" ", 1)}
    assert pipeline.drop_repeated_passages(spark, nothing, "").count() == 0


def test_one_near_duplicate_stays(spark, table, nothing):
    text = _text(3, 100)
    repeat = (0, text, None, None, 599, "clash", "clash")
    docs = table([text, text + " end", _text(4, 50), None, None, "", text], repeat, repeat, (0, _text(5, 60), None, None, 1, "", ""))
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == pipeline.COLUMNS
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == {
        (0, text): 1, (0, _text(5, 60)): 1, (2, _text(4, 50)): 1, (3, None): 1, (4, None): 1, (5, ""): 1}
    assert pipeline.drop_near_duplicates(spark, nothing, "").count() == 0


def test_the_mix_holds_pieces_of_its_documents(spark, table, nothing):
    texts = [_text(i, 40 * i) for i in range(12)] + [_text(99, 30_000), None, " "]
    docs = table(texts)
    mixed = pipeline.mix_by_weight(spark, docs, "")
    rows = mixed.collect()
    assert mixed.columns == pipeline.COLUMNS
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in rows)
    assert abs(sum(len(r.text.split()) for r in rows) - 1.5 * sum(len((t or "").split()) for t in texts)) < 3
    assert pipeline.mix_by_weight(spark, nothing, "").count() == 0


def test_encoded_texts_keep_their_bytes(spark, table, nothing):
    texts = ["the page loads", None, "", "é 漢字"]
    got = {r.doc_id: r for r in pipeline.encode_texts(spark, table(texts), "").collect()}
    assert {i: r.n_bytes for i, r in got.items()} == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert all(r.n_tokens == len(r.ids) for r in got.values())
    assert pipeline.encode_texts(spark, nothing, "").count() == 0
