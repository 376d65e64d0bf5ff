"""Removal of repeated units and runs against brute force; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from pageperf.llm import jobs, line_runs, repeated_units

SCHEMA = "doc_id long, text string, _version string, removed string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts that share sentences, lines and passages."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    sentences = [" ".join(rng.choices(words, k=rng.randint(1, 25))) + rng.choice([".", "!", "", ",", "é."]) for _ in range(60)]
    passages = [rng.choices(sentences, k=8) for _ in range(6)]
    out = [None, "", " \n ", "Read more", "read  more\n"]
    for _ in range(60):
        parts = [s for _ in range(rng.randint(1, 5)) for s in (rng.choice(passages) if rng.random() < 0.5 else rng.choices(sentences, k=3))]
        out.append("".join(part + rng.choice([" ", " ", "\n", " \n\n "]) for part in parts))
    return [*out, "same line\n" * 3000, out[-1], out[-2].upper()]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "clash", None) for i, text in enumerate(texts)]
    spark.createDataFrame(rows + [rows[7]], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def without(text: str, spans) -> str:
    return "".join(c for i, c in enumerate(text) if not any(s["start"] <= i < s["end"] for s in spans))


def test_later_units_go(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.remove_repeated_units(spark, folder).collect()}
    seen, passages = set(), set()
    for i, text in enumerate(texts):
        units, held = [], []
        for piece in re.findall(r"\S+\s*", text or ""):
            held.append(piece)
            ends = piece.rstrip()[-1] in ".!?" or "\n" in piece
            if ends and sum(len(u.split()) for u in held) >= 25:
                units.append("".join(held))
                held = []
        if held:
            short = sum(len(u.split()) for u in held) < 25
            units[-1 if short else len(units):] = ["".join([*units[-1:], *held] if short else held)]
        words = "".join(units).split()
        gone, place = set(), 0
        for unit in units:
            key = " ".join(unit.lower().split())
            end = place + len(unit.split())
            if key in seen:
                gone.update(range(place, end))
            seen.add(key)
            place = end
        for start in range(len(words) - 49):
            passage = " ".join(words[start:start + 50]).lower()
            if passage in passages:
                gone.update(range(start, start + 50))
            passages.add(passage)
        assert (got[i].text or "").split() == [word for at, word in enumerate(words) if at not in gone]
        assert got[i].text == (None if text is None else without(text, got[i].removed))
    assert got[4].text == "" and got[3].n_spans == 0


def test_passages_go_wherever_they_begin(spark):
    rng = random.Random(3)
    passage = " ".join(f"p{rng.randrange(900)}" for _ in range(51))
    once = "".join(f"l{i} " for i in range(20))
    rows = [(1, f"One two. {passage} three."), (2, f"É, quite another beginning {passage.upper()}  goes on here."), (3, passage[:-1] + "?"), (4, once * 4)]
    got = {r.doc_id: r for r in repeated_units.drop_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1]
    assert got[2].text == "É, quite another beginning goes on here."
    assert got[3].text == passage.split()[-1][:-1] + "?"
    assert got[4].text == once


def lines_of(text: str) -> list[list[str]]:
    """Pieces of ten words at most that end with a sentence or line."""
    out: list[list[str]] = []
    fresh = True
    for word, space in re.findall(r"(\S+)(\s*)", text):
        if fresh or len(out[-1]) == 10:
            out.append([])
        out[-1].append(re.sub("[A-Z]", lambda letter: letter.group().lower(), word))
        fresh = word[-1] in ".!?" or "\n" in space
    return out


def test_repeated_runs_go(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.remove_repeated_line_runs(spark, folder).collect()}
    seen: set[tuple] = set()
    n_removed = 0
    for i, text in enumerate(texts):
        lines = lines_of(text or "")
        gone = set()
        for start in range(len(lines)):
            run: list[str] = []
            for end in range(start, min(len(lines), start + 60)):
                run += lines[end]
                if len(run) >= 50:
                    key = tuple(map(tuple, lines[start:end + 1]))
                    if key in seen:
                        gone.update(range(start, end + 1))
                    seen.add(key)
        assert [w.lower() for w in (got[i].text or "").split()] == [w.lower() for k, line in enumerate(lines) if k not in gone for w in line]
        assert got[i].text == (None if text is None else without(text, got[i].removed))
        n_removed += len(gone)
    assert n_removed > 100
    assert line_runs.drop_repeated_runs(spark.createDataFrame([], SCHEMA)).count() == 0
