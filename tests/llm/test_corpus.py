"""Corpus operators against brute force on small rows, odd ones included.

All texts are made up.
"""

from __future__ import annotations

import collections
import math

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from pageperf.llm import bpe, class_model, fingerprints, jobs, line_runs, mixing, nearest, similar, suffixes, toxicity
from pageperf.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string"


@pytest.fixture(scope="module", autouse=True)
def prepared(spark):
    jobs.prepare(spark)


def _text(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    passage, other = _text(1, 60), _text(2, 80)
    texts = [
        f"{_text(3, 12)}\n{passage}\n{_text(4, 9)}", f"{passage.upper()}\n\n{other}", f"{other}\n{passage}", None, "", " \n ", "one",
        _text(5, 4000), _text(5, 4000), other.replace(other[:5], "zzzzz", 1), "ab" * 200, "ab" * 150, "é ü　漢字 🙂", f"{passage}\n{passage}",
    ]
    return [(i, text, None, None if i % 3 == 0 else f"s{i % 3}", None, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows + [rows[2]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_runs_of_lines_go(documents, nothing):
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(documents).collect()}
    passage, other = _text(1, 60), _text(2, 80)
    assert passage in got[0] and other in got[1] and passage.upper() not in got[1]
    assert (got[2], got[3], got[4], got[6], got[13]) == ("", None, "", "one", "")
    assert line_runs.drop_repeated_runs(nothing).count() == 0


def test_repeated_passages_inside_long_lines_go(spark):
    passage = f"{_text(30, 33)}. {_text(31, 47)}. "
    texts = [(i, f"{_text(40 + i, 35)}. {passage}{_text(50 + i, 35)}") for i in range(2)]
    got = {r.doc_id: r for r in line_runs.drop_repeated_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    at = texts[1][1].index(passage)
    assert got[0].text == texts[0][1] and got[1].text == texts[1][1].replace(passage, "")
    assert [tuple(span) for span in got[1].removed] == [(at, at + len(passage))]


def test_repeated_bytes_go(documents, rows, nothing):
    got = {r.doc_id: bytes(r.kept) for r in suffixes.drop_repeated_bytes(documents).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        grams = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {at for k, gram in enumerate(grams) if gram in seen for at in range(k, k + 50)}
        seen.update(grams)
        assert got[doc_id] == bytes(b for at, b in enumerate(data) if at not in gone)
    assert suffixes.drop_repeated_bytes(nothing).count() == 0


def test_similar_texts_share_a_class(documents, nothing):
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.join_similar(documents).collect()}
    assert got[7] == got[8] == (7, 1)
    assert got[2] == (1, 2)  # the same lines in another order, and its own repeated row
    assert got[3] == (3, 0) and got[4] == (4, 0)
    assert similar.join_similar(nothing).count() == 0


def test_near_copies_in_many_blocks_are_all_counted(spark):
    base = _text(9, 200).split()
    texts = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1:]])) for i in range(40)]
    got = similar.join_similar(spark.createDataFrame(texts, "doc_id long, text string"), block=8).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_components(spark):
    links = [(str(i), str(i + 1)) for i in range(10, 40)] + [("b", "a"), ("c", "c")]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a string, b string")).collect()))
    assert got == {str(i): "10" for i in range(11, 41)} | {"b": "a"}


def test_ids_equal_the_reference_tokenizer_and_decode_to_the_text(documents, nothing):
    path = bpe.default_ranks()
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in bpe.decode(bpe.encode(documents, path), path).collect():
        assert row.ids == whole.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()
    assert bpe.encode(nothing, path).count() == 0


@pytest.mark.parametrize("text", ["a b  c\n\n d's 12 ??", "x" * 90 + " y", " " * 70 + "z", "it's we'll " * 20])
def test_chunks_are_stitched_at_true_boundaries(text):
    for chunk, overlap in [(7, 3), (16, 8), (50, 1)]:
        assert [piece for part in bpe.pre_tokens(text, chunk, overlap) for piece in part] == regex.findall(bpe.SPLIT_PATTERN, text)


def test_mix_takes_each_sources_target(documents, rows, nothing):
    listed, pieces = mixing.mix_sources(documents, block_words=50, shard_words=300)
    sizes = {r.doc_id: r["size"] for r in listed.collect()}
    assert sizes == {i: len([w for w in regex.split(r"[\x20\x09-\x0D]+", text or "") if w]) for i, text, *_ in rows}
    taken = collections.Counter()
    for piece in pieces.collect():
        taken[piece.doc_id] += piece.last - piece.first
    assert all(taken[i] <= 2 * size for i, size in sizes.items())
    for target in {r.target for r in listed.collect()}:
        ids = [r.doc_id for r in listed.where(F.col("target") == target).collect()]
        assert abs(sum(taken[i] for i in set(ids)) - target) < 1
    assert mixing.mixed_texts(documents, pieces).count() == pieces.count()
    assert mixing.mix_sources(nothing)[1].count() == 0


def test_tokens_are_found_at_their_places():
    known = np.array([0, 5, 6, 7, 2**62, 2**63 + 1, 2**64 - 2], np.uint64)
    tokens = np.array([2**64 - 1, 7, 0, 1, 2**64 - 2, 2**62, 8, 5, 2**63, 2**63 + 1], np.uint64)
    assert class_model.places(tokens, known).tolist() == [-1, 3, 0, -1, 6, 4, -1, 1, -1, 5]
    assert class_model.places(tokens, known[:0]).tolist() == [-1] * 10
    assert class_model.places(tokens[:0], known).tolist() == []


def test_class_model_scores_by_counts_and_sums_to_one(spark, documents, nothing):
    training = spark.createDataFrame([(1, "The cat sat"), (2, "the dog sat"), (3, None)], "doc_id long, text string")
    model, rest = class_model.fit(training, n_classes=2)
    texts = spark.createDataFrame([(i, word) for i, word in enumerate(["the", "cat", "sat", "dog", "never seen"])] + [(9, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in class_model.score(texts, model, rest).collect()}
    total = 9 + 0.1 * 6
    assert math.isclose(got[0].base_score, math.log10(2.1 / total) + math.log10(3.1 / total))
    assert (got[4].n_tokens, got[4].n_known, got[9].n_tokens) == (3, 1, 1)
    assert class_model.score(documents, *class_model.fit(nothing)).count() == documents.count()


def test_rare_words_get_classes_from_all_neighbours(spark):
    rng = np.random.default_rng(8)
    kinds = [[f"{kind}{i}" for i in range(60)] for kind in "abc"]  # made-up words: a before b before c
    texts = [(i, " ".join(str(rng.choice(kinds[j % 3])) for j in range(30))) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    model, rest = class_model.fit(table, n_classes=3, max_clustered=40, max_core=20, min_share=0.006)
    assert rest.count() > 60 and model.n_distinct == len(model.tokens) + rest.count()
    assert model.steps.sum() == model.n_tokens == 60 * 31
    assert np.sort(model.steps[:3, :3].ravel())[-3:].sum() > 0.9 * model.steps[:3, :3].sum()
    scores = class_model.score(table, model, rest).collect()
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores) + 60 * 10


def test_class_model_equals_plain_python(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 40) % 300) for _ in range(40)] + ["", None, "w1 " * 3000]  # made-up words
    table = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, labels string, `at_row` long")
    model, rest = class_model.fit(table, n_classes=4, max_clustered=30, max_core=10, min_share=0.002)
    known = {int(t): (int(n), int(c)) for t, n, c in zip(model.tokens, model.counts, model.classes)}
    known |= {r.token: (r.n, r["class"]) for r in rest.collect()}
    rows = [class_model.tokens_of(pa.array([t or ""]))[0].tolist() for t in texts]
    steps = np.zeros((6, 6))
    for row in rows:
        labels = [5, *(known[t][1] for t in row)]  # the class of ends stands before a text's first token
        np.add.at(steps, (labels[:-1], labels[1:]), 1)
    assert (model.steps == steps).all()
    smooth, size = (steps + 0.1) / (steps + 0.1).sum(axis=1, keepdims=True), steps.sum(axis=0)
    got = {r.doc_id: r for r in class_model.score(table, model, rest).collect()}
    for i, row in enumerate(rows):
        labels = [5, *(known[t][1] for t in row)]
        expected = sum(math.log10(smooth[a, b] * known[t][0] / (size[b] + 0.1 * (b == 4))) for a, b, t in zip(labels, labels[1:], row))
        assert math.isclose(got[i].score, expected, rel_tol=1e-9) and (got[i].labels, got[i].at_row) == ("kept", i)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, x.tolist()) for i, x in enumerate(rng.normal(size=(60, 7)))]
    vectors += [(60, None), (61, [float("nan")] * 7), (62, [None] * 7), (63, vectors[3][1]), (64, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.float32(x).astype(float)) for i, x in vectors if i < 60 or i == 63}
    expected = {(q, rank, i, int(whole[q] @ whole[i])) for q in (0, 20, 40)
                for rank, i in enumerate(sorted((i for i in whole if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:5], 1)}
    assert set(map(tuple, nearest.nearest(table, table.where("vec_id in (0, 20, 40)")).collect())) == expected
    assert nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_gathers_no_queries_on_the_driver(spark):
    table = spark.range(40).selectExpr("id as vec_id", "array(float(id), 1f) as embedding")
    plan = nearest.nearest(table, table.where("vec_id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_of_equal_and_edited_texts(spark):
    texts = [(i, _text(100 + i // 2, 80)) for i in range(40)] + [(40, None), (41, "")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = fingerprints.fingerprints(table, ["doc_id"], fingerprints.lexicon(table, 0.5, 5))
    got = {r.doc_id: r.fingerprint for r in found.collect()}
    assert all(got[i] == got[i + 1] for i in range(0, 42, 2)) and len(set(got.values())) == 21
    pair = spark.createDataFrame([("a b", "b c"), ("a", "a")], "x string, y string")
    assert [r[0] for r in pair.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()] == [1 / 3, 1.0]


def test_toxicity_on_held_out_texts(spark, nothing):
    texts = [(i, _text(i, 30) + (" vile" * (1 + i % 3) if i % 4 == 0 else "")) for i in range(400)] + [(400, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 200")
    found = {r.doc_id: r for r in toxicity.score(table, toxicity.fit(table, labels)).collect()}
    right = sum(found[i].is_toxic == (i % 4 == 0) for i in range(200, 400))
    assert right >= 190 and not found[400].is_toxic
    empty = toxicity.fit(table, labels.limit(0))
    assert toxicity.score(table, empty).where("is_toxic").count() == 0 and toxicity.score(nothing, empty).count() == 0
