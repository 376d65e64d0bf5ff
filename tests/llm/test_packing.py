"""Packed sequences hold every text once and have little padding; all texts are made up."""

from __future__ import annotations

import collections
import random

import pytest
import tokenizers

from pageperf.llm import jobs, packing


def padding(total: int, length: int) -> int:
    return 0 if total & (total - 1) == 0 else length - total


def test_pieces_cover_every_text_once(spark):
    jobs.prepare(spark)
    rng = random.Random(4)
    words = ["load", " slow", "'s", " 12", "!?", "\n\n  ", " überall", " 漢字", "<|endoftext|>"]
    texts = [None, "", " ", "a" * 3000, " " * 60_000 + "x", *("".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))) for _ in range(200)), *["page load"] * 150]
    table = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)], "doc_id int, text string, ids string, part int").repartition(4)
    pieces = packing.pack(table, packing.default_tokenizer(), length=64, max_padding=2).collect()

    reference = tokenizers.Tokenizer.from_file(packing.default_tokenizer())
    reference.encode_special_tokens = True
    got, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(got[piece.doc_id])
        got[piece.doc_id] += piece.ids
        sequences[piece.sequence_id].append((piece.offset, len(piece.ids)))
    assert dict(got) == {i: [*reference.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}
    for found in sequences.values():
        end = 0
        for offset, size in sorted(found):
            assert offset == end
            end += size
        assert end <= 64 and padding(end, 64) <= 2
    assert packing.pack(table.where("false"), packing.default_tokenizer()).count() == 0


@pytest.mark.parametrize("histogram", [{600: 10**6}, {1: 10**9}, {1023: 5, 1: 3}, {n: n for n in range(1, 1024)}, {512: 7, 300: 10**5, 2: 1}])
def test_any_histogram_packs_with_little_padding(histogram):
    plan = packing.plan_packing(histogram, 1024, 8)
    for size, n in histogram.items():
        for rank in {0, n // 2, n - 1}:
            assert sum(piece for piece, _, _ in plan.pieces(size, rank)) == size
    total = sum(size * n for size, n in histogram.items())
    whole = plan.tail[0] // 1024 + plan.streamed
    assert whole * 1024 - (total - (plan.tail[-1] - plan.tail[0])) <= 8 * plan.streamed
    assert all((b - a) & (b - a - 1) == 0 for a, b in zip(plan.tail, plan.tail[1:]))


def test_lengths_go_to_the_shortest_pack():
    assert packing.packing_patterns({6: 1, 5: 1, 3: 1, 2: 1}, 10) == {((6, 1), (2, 1)): 1, ((5, 1), (3, 1)): 1}
