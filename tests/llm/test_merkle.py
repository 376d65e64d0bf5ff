"""The manifest against a tree built by hand; all texts are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pageperf.llm import jobs, merkle

SCHEMA = "doc_id long, text string, lang string, tree string, first string, size int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and each leaf's siblings."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    parents = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    root, above = tree(parents)
    return root, [leaves[i ^ 1:(i ^ 1) + 1] + above[i // 2] for i in range(len(leaves))]


def test_manifest_equals_a_tree_built_by_hand(spark):
    jobs.prepare(spark)
    langs = ["de"] * 37 + ["en"] * 5 + [None] * 2 + ["é"] + [""] * 16
    rows = [(i, None if i % 7 == 0 else f"text {i} ü" * (i % 3), lang, "clash", "clash", 1) for i, lang in enumerate(langs)]
    rows += [(None, "no id", "de", None, None, None), rows[3], rows[3]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    row_digest = merkle.row_digest(F.col("doc_id"), F.col("text"))
    found = merkle.manifest(table.withColumn("digest", row_digest), "digest", "lang", "doc_id", keep=["doc_id", "lang"], band=2)
    got = found.select("doc_id", "lang", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof"),
                       merkle.folded(F.col("leaf"), F.col("siblings")).alias("folded"), merkle.folded(F.lit("x"), F.col("siblings")).alias("other")).collect()

    def leaf(doc_id, text, *_):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    names = sorted(set(langs), key=lambda n: (n is not None, (n or "").encode()))
    groups = [sorted((r for r in rows if r[2] == name), key=lambda r: (r[0] is not None, r[0] or 0)) for name in names]
    trees = [tree([leaf(*r) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    want = [(r[0], r[2], leaf(*r), subroot, root, digest(*siblings, *higher))
            for group, (subroot, paths), higher in zip(groups, trees, above) for r, siblings in zip(group, paths)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:6]) for r in got)
    assert {r.folded for r in got} == {root}
    assert root not in {r.other for r in got}


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    jobs.prepare(spark)
    table = spark.createDataFrame([(1, "abc", None)], "doc_id int, digest string, lang string")
    row, = merkle.manifest(table, "digest", "lang", "doc_id").collect()
    assert (row.leaf, row.subroot, row.root, row.siblings) == ("abc", "abc", "abc", [])
    assert merkle.manifest(table.where("false"), "digest", "lang", "doc_id").count() == 0
