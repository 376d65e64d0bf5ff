"""Removal of byte strings that repeat across texts, by sorted suffixes.

A sample of each text's byte sequences tells which stretches can repeat in
another text.  Those stretches are brought together where the text with the
smallest id has them, neighbouring ones as one run.  The suffixes of the runs
are sorted, and neighbours with a long enough common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.llm.spans import VERSION, merged, versioned
from pageperf.llm.text import gram_hashes, mix, slices, utf8_view

GRAM = 20
BLOCK_BYTES = 4096
RUN_BYTES = 1 << 20
CACHE_BYTES = 1 << 18  # texts sampled at once, so that their hashes stay in the processor's cache
BETWEEN = b"\xff"  # not part of any UTF-8 text


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; 64 more zero bytes follow the end."""
    out = np.concatenate([data, np.zeros(71, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out


def sorted_suffixes(data: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes of ``data`` in the order of their first ``depth`` bytes or more.

    Two stages: suffixes smaller than their successor are sorted directly.
    All others follow from one scan over the buckets of first bytes, for such a
    suffix stands in the order of its successor, which a scan has met before.
    """
    n = len(data)
    after = np.concatenate([data[1:].astype(np.int16), [-1]])
    turn = np.where(after != data, np.arange(n), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]  # where the run of equal bytes ends
    smaller = after[turn] > data[turn]

    order = np.flatnonzero(smaller)
    order = order[np.argsort(words[order])]
    new = np.concatenate([[True], words[order[1:]] != words[order[:-1]]]) if len(order) else np.zeros(0, bool)
    for k in range(8, depth, 8):
        group = np.cumsum(new)
        tied = np.flatnonzero(~new | np.concatenate([~new[1:], [False]])) if len(new) else new
        if not len(tied):
            break
        part, group = order[tied], group[tied]
        following = words[part + k]
        differs = np.flatnonzero((group[1:] == group[:-1]) & (following[1:] != following[:-1]))
        mixed = np.zeros(group[-1] + 1, bool)  # groups that go on alike keep their order
        mixed[group[differs]] = True
        at = np.flatnonzero(mixed[group])
        sorted_at = at[np.lexsort([following[at], group[at]])]
        order[tied[at]], following[at] = part[sorted_at], following[sorted_at]
        new[tied[1:]] |= following[1:] != following[:-1]

    first = np.searchsorted(data[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = []
        placed = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(placed):  # a run of one byte is met from its end
            bucket.append(placed)
            placed = placed[placed > 0] - 1
            placed = placed[(data[placed] == byte) & ~smaller[placed]]
        bucket.append(order[first[byte]:first[byte + 1]])
        found = np.concatenate(bucket)
        out.append(found)
        ahead = found[found > 0] - 1
        ahead = ahead[(data[ahead] > byte) & ~smaller[ahead]]
        ahead = ahead[np.argsort(data[ahead], kind="stable")]
        heads, starts = np.unique(data[ahead], return_index=True)
        for head, part in zip(heads.tolist(), np.split(ahead, starts[1:])):
            waiting[head].append(part)
    return np.concatenate(out)


def repeats(data: np.ndarray, owner: np.ndarray, inside: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position on also start where a smaller ``owner`` is; only positions ``inside`` count."""
    words = _words(data)
    order = sorted_suffixes(data, words, length)
    order = order[inside[order]]
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in [*range(0, length - 7, 8), length - 8]:  # common prefixes of neighbours
        following = words[order + k]
        same &= following[1:] == following[:-1]
    out = np.zeros(len(data), bool)
    if len(order):
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        least = np.minimum.reduceat(owner[order], starts)
        out[order] = owner[order] > np.repeat(least, np.diff(np.append(starts, len(order))))
    return out


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of texts in which all strings of ``length`` bytes share their smallest sampled sequence.

    Returns the text, the hash of that sequence (``anchor``), the place of the
    first string and the number of strings of each stretch, in text order.
    """
    span = length - GRAM + 1
    least, width = gram_hashes(data, GRAM), 1
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:n] == row[length - 1:]
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:n] != row[:n - 1]) | (whole[1:] != whole[:-1])])
    begin = np.flatnonzero(change)
    size = np.diff(np.append(begin, n))
    begin, size = begin[whole[begin]], size[whole[begin]]
    return row[begin], least[begin].view(np.int64), begin - offsets[row[begin]], size


def shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Anchors that several texts have, listed by text (``wanted``).

    ``place`` tells where an anchor stands first: a block of the text with the
    smallest id.  It is the same in every text that has the anchor.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", CACHE_BYTES):
            row, anchor, begin, _ = stretches(*utf8_view(part.column("text")), length)
            order = np.lexsort([anchor, row])
            again = (row[order][1:] == row[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
            kept = np.sort(order[np.concatenate([[True], ~again])]) if len(order) else order
            taken = part.select(["doc_id", VERSION]).take(pa.array(row[kept]))
            yield pa.RecordBatch.from_arrays([pa.array(anchor[kept]), *taken.columns, pa.array(begin[kept] // BLOCK_BYTES)], ["anchor", "doc_id", VERSION, "block"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros((4, 0), np.int64)  # the first row of the anchor that the last batch ended with
        told = False
        for batch in batches:
            rows = np.concatenate([head, [column.to_numpy() for column in batch.columns]], axis=1)
            if not rows.shape[1]:
                continue
            anchor, doc_id, version, block = rows
            starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            sizes = np.diff(np.append(starts, len(anchor)))
            place = np.repeat(mix(mix(doc_id[starts].view(np.uint64)) + block[starts].view(np.uint64)).view(np.int64), sizes)
            several = np.repeat(sizes > 1, sizes)
            several[0] &= not (told and head.shape[1])
            told = bool(sizes[-1] > 1 or (told and head.shape[1] and len(starts) == 1))
            head = rows[:, starts[-1]:starts[-1] + 1]
            yield pa.RecordBatch.from_arrays([pa.array(x[several]) for x in (doc_id, version, anchor, place)], ["doc_id", VERSION, "anchor", "place"])

    sampled = texts.where("doc_id is not null").mapInArrow(sample, f"anchor long, doc_id long, {VERSION} long, block long")
    ordered = sampled.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "block")
    return ordered.mapInArrow(share, f"doc_id long, {VERSION} long, anchor long, place long").groupBy("doc_id", VERSION).agg(
        F.collect_list(F.struct("anchor", "place")).alias("wanted"))


def repeated_spans(documents: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Byte spans (``span``) of each text that a text with a smaller id has too.
    ``texts`` are the ``documents``, partitioned by id and version."""
    rows = texts.join(shared_anchors(documents, length), ["doc_id", VERSION], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbouring stretches with the same place go there as one run."""
        for part in slices(batches, "text"):
            part = part.filter(part.column("wanted").is_valid())
            data, offsets = utf8_view(part.column("text"))
            raw, lists = data.tobytes(), part.column("wanted")
            row, anchor, begin, size = stretches(data, offsets, length)
            if not len(row):
                continue
            wanted, place = (x.to_numpy() for x in lists.flatten().flatten())
            names = np.unique(wanted)
            code = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy())) * len(names) + np.searchsorted(names, wanted)
            order = np.argsort(code)
            named = np.minimum(np.searchsorted(names, anchor), len(names) - 1)
            at = order[np.minimum(np.searchsorted(code[order], row * len(names) + named), len(code) - 1)]
            found = (names[named] == anchor) & (code[at] == row * len(names) + named)
            row, begin, size, place = row[found], begin[found], size[found], place[at[found]]
            joined = (row[1:] == row[:-1]) & (place[1:] == place[:-1]) & (begin[:-1] + size[:-1] == begin[1:])
            first = np.flatnonzero(np.concatenate([[True], ~joined]))
            last = np.append(first[1:], len(row)) - 1
            start, end = offsets[row[first]] + begin[first], offsets[row[first]] + begin[last] + size[last] + length - 1
            runs = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
            taken = part.select(["doc_id", VERSION]).take(pa.array(row[first]))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(place[first]), pa.array(begin[first].astype(np.int32)), pa.array(runs, pa.binary())],
                                             ["doc_id", VERSION, "place", "begin", "bytes"])

    together = rows.mapInArrow(cut, f"doc_id long, {VERSION} long, place long, begin int, bytes binary")
    together = together.repartition("place").sortWithinPartitions("place", "doc_id")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # runs that later ones of the same place may repeat
        fresh: list[tuple] = []
        total = known = 0
        for batch in batches:
            for item in zip(*(column.to_pylist() for column in batch.columns)):
                fresh.append(item)
                total += len(item[4])
                if total >= max(RUN_BYTES, known):  # so that held runs are not sorted too often
                    spans, new = _judged(held + fresh, len(held), length)
                    yield spans
                    held = [x for x in held + new if x[2] == item[2]]
                    fresh, total, known = [], 0, sum(len(x[4]) for x in held)
        if fresh:
            yield _judged(held + fresh, len(held), length)[0]

    return together.mapInArrow(judge, f"doc_id long, {VERSION} long, span struct<start: int, end: int>")


def _judged(items: list[tuple], known: int, length: int) -> tuple[pa.RecordBatch, list[tuple]]:
    """Spans of the items after the first ``known`` that repeat, and their parts that hold anything new."""
    data = np.frombuffer(BETWEEN.join(item[4] for item in items) + BETWEEN, np.uint8)
    sizes = np.array([len(item[4]) + 1 for item in items])
    item = np.repeat(np.arange(len(items)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - starts[item]
    inside = place <= sizes[item] - 1 - length
    again = repeats(data, np.array([x[0] for x in items])[item], inside, length)
    at = np.flatnonzero(again & (item >= known))
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(item[at]) > 0)])) if len(at) else at
    last = np.append(first[1:], len(at)) - 1 if len(at) else at
    begin = np.array([x[3] for x in items])
    span_start = (place[at[first]] + begin[item[at[first]]]).astype(np.int32)
    span_end = (place[at[last]] + begin[item[at[last]]] + length).astype(np.int32)
    of = item[at[first]].tolist()
    spans = pa.StructArray.from_arrays([pa.array(span_start, pa.int32()), pa.array(span_end, pa.int32())], ["start", "end"])
    batch = pa.RecordBatch.from_arrays([pa.array([items[i][0] for i in of], pa.int64()), pa.array([items[i][1] for i in of], pa.int64()), spans], ["doc_id", VERSION, "span"])
    at = np.flatnonzero(inside & ~again & (item >= known))
    edge = np.flatnonzero((np.diff(at) > 1) | (np.diff(item[at]) > 0))
    new = []
    for first, last in zip(at[np.append(0, edge + 1)].tolist(), at[np.append(edge, -1)].tolist()) if len(at) else ():
        doc_id, version, place_id, start, text = items[item[first]]
        new.append((doc_id, version, place_id, start + int(place[first]), text[place[first]:place[last] + length]))
    return batch, new


def drop_repeated_bytes(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a text with a smaller ``doc_id``.

    Texts count as UTF-8 bytes, NULL as empty; matches never cross texts and
    are judged on the input.  Returns ``doc_id``, ``n_bytes``, ``kept`` (the
    remaining bytes) and ``removed`` (byte spans).  Rows that share an id
    don't take from each other, and rows without one stay whole.  ``length``
    is at least 27.
    """
    documents = versioned(documents.select("doc_id", "text"))
    texts = documents.repartition("doc_id", VERSION)  # shuffled once for both joins
    spans = repeated_spans(documents, texts, length).groupBy("doc_id", VERSION).agg(F.collect_set("span").alias("removed"))
    joined = texts.join(spans, ["doc_id", VERSION], "left").select("doc_id", "text", "removed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8_view(part.column("text"))
            kept, removed = [], []
            for i, found in enumerate(part.column("removed").to_pylist()):
                raw = data[offsets[i]:offsets[i + 1]].tobytes()
                spans = merged([(s["start"], s["end"]) for s in found or ()])
                edges = [0, *(edge for span in spans for edge in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                             ["doc_id", "n_bytes", "kept", "removed"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, kept binary, removed array<struct<start: int, end: int>>")
