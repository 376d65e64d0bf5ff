"""Removal of repeated passages across a corpus, by digests of normalised units.

A unit is a paragraph or a part of one: text is split at line and sentence
ends, and pieces are joined until they hold 25 words, half of a long passage.
Short lines thus count only together with their surroundings.

Where units end depends on the text before them, so a passage that stands in
two texts can be cut in two ways.  Every passage of 50 words is therefore a
unit, too.  The 25 words in it with the smallest hash are its fingerprint, which
neighbouring passages mostly share; together they are a stretch.  Only stretches
whose fingerprint stands at more than one place are compared, first as a whole.
Their single passages follow where a fingerprint has different surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.llm.line_runs import SLICE_BYTES, fingerprint_filter, passes
from pageperf.llm.spans import VERSION, normalised, remove_spans, versioned
from pageperf.llm.text import SpanHasher, mix, slices, utf8_view, word_hashes, word_spans
from pageperf.session import stage

FINGERPRINT_WORDS = 25

# A sentence with the white space after it; a line end ends one, too.
_SENTENCE = re.compile(r"[^\n]*?(?:[.!?](?=\s)\s*|\n\s*|\Z)")


def unit_spans(text: str, unit_words: int) -> Iterator[tuple[int, int]]:
    """Offsets of the units of ``text``; a short rest joins the last one."""
    spans: list[tuple[int, int]] = []
    start = held = 0
    for match in _SENTENCE.finditer(text):
        held += len(match.group().split())
        if held >= unit_words:
            spans.append((start, match.end()))
            start, held = match.end(), 0
    if held and spans:
        spans[-1] = spans[-1][0], len(text)
    elif held:
        spans.append((0, len(text)))
    return iter(spans)


def unit_digests(documents: DataFrame, id_column: str, unit_words: int) -> DataFrame:
    """One row for each unit: its text's id, offsets and 128-bit digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, starts, ends, digests = [], [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                for start, end in unit_spans(text or "", unit_words):
                    row.append(i)
                    starts.append(start)
                    ends.append(end)
                    digests.append(xxhash.xxh3_128_digest(normalised(text[start:end])))
            taken = part.take(pa.array(row, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [taken.column(id_column), taken.column(VERSION), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
                [id_column, VERSION, "start", "end", "digest"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, VERSION, "text").mapInArrow(run, f"{id_column} {kind}, {VERSION} long, start int, end int, digest binary")


def passages(column: pa.Array, n_words: int) -> tuple[np.ndarray, ...]:
    """Every passage of ``n_words`` words within a text, in order, and the stretches they make up.

    Returns each passage's text, first character, the character where the next
    word begins (-1 at the end of the text) and digest; then each stretch's first
    passage, number of passages, digest and fingerprint.  Words end at ASCII
    white space, and A-Z count as a-z.
    """
    data, offsets = utf8_view(column)
    starts, ends = word_spans(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
    n = len(starts) - n_words + 1
    if n <= 0:
        whole, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return whole, whole, whole, hashes, whole, whole, hashes, hashes
    span_hash = SpanHasher(word_hashes(data, starts, ends))
    at = np.arange(len(starts) - FINGERPRINT_WORDS + 1)
    hashes = span_hash(at, at + FINGERPRINT_WORDS)
    # Half of each hash, followed by its place: the first of equal ones is the smallest.
    least, width = (hashes >> np.uint64(32) << np.uint64(32)) | at.view(np.uint64), 1
    span = n_words - FINGERPRINT_WORDS + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])

    text = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(starts, offsets)))
    first = np.flatnonzero(text[:n] == text[n_words - 1:])
    # Characters before each word, counted without the later bytes of each character.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begin = characters[starts] - characters[offsets[text]]
    following = np.append(np.where(text[1:] == text[:-1], begin[1:], -1), -1)
    digests = span_hash(first, first + n_words)

    place = (least[first] & np.uint64(0xFFFFFFFF)).view(np.int64)
    head = np.flatnonzero(np.diff(place, prepend=-1))
    size = np.diff(np.append(head, len(place)))
    whole = span_hash(first[head], first[head] + size + n_words - 1)
    return text[first], begin[first], following[first + n_words - 1], digests, head, size, whole, mix(hashes[place[head]])


def repeated_stretches(documents: DataFrame, id_column: str, n_words: int) -> DataFrame:
    """``digest`` and characters (``start``, ``end``) of the stretches that may stand, in whole or in part, at more than one place.

    ``passages`` lists the same for the passages in them, where they may repeat without the whole.
    """

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            *_, digests, fingerprints = passages(part.column("text"), n_words)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (fingerprints, digests)], ["fingerprint", "digest"])

    counts = documents.select("text").mapInArrow(selected, "fingerprint long, digest long").groupBy("fingerprint").agg(
        F.count("*").alias("n"), (F.min("digest") < F.max("digest")).alias("differs"))
    repeated = stage(counts.where("n > 1").drop("n"), "fingerprints")
    shared = documents.sparkSession.sparkContext.broadcast((fingerprint_filter(repeated), fingerprint_filter(repeated.where("differs"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            text, start, end, digests, head, size, whole, fingerprints = passages(part.column("text"), n_words)
            kept, listed = (passes(fingerprints, bits) for bits in shared.value)
            inside = np.repeat(listed, size)
            each = [pa.array(start[inside], pa.int32()), pa.array(end[inside], pa.int32(), mask=end[inside] < 0), pa.array(digests[inside].view(np.int64))]
            bounds = np.concatenate([[0], np.cumsum(np.where(listed, size, 0)[kept])])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(each, ["start", "end", "digest"]))
            head, last = head[kept], end[(head + size - 1)[kept]]
            yield pa.RecordBatch.from_arrays(
                [*part.select([id_column, VERSION]).take(pa.array(text[head])).columns, pa.array(start[head], pa.int32()),
                 pa.array(last, pa.int32(), mask=last < 0), pa.array(whole[kept].view(np.int64)), lists],
                [id_column, VERSION, "start", "end", "digest", "passages"])

    kind = documents.schema[id_column].dataType.simpleString()
    unit = "start int, end int, digest long"
    return documents.select(id_column, VERSION, "text").mapInArrow(
        run, f"{id_column} {kind}, {VERSION} long, {unit}, passages array<struct<{unit}>>")


def later_spans(units: DataFrame, id_column: str) -> DataFrame:
    """Offsets (``span``) of all ``units`` but the first with each digest."""
    place = F.struct(id_column, VERSION, "start")
    # First places are read from a table, so that Spark can split the join where one unit is very common.
    first = stage(units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-places")
    return units.join(first, "digest").where(place > F.col("first")).select(id_column, VERSION, F.struct("start", "end").alias("span"))


def drop_repeated_units(documents: DataFrame, id_column: str = "doc_id", unit_words: int = 25, passage_words: int = 50) -> DataFrame:
    """Keep each unit's first occurrence in the corpus and remove the others.

    Occurrences rank by ``id_column`` (NULL first), then by position.  Units
    hold ``unit_words`` words or more, or a whole shorter text, and are compared
    without regard to letter case and white space.  Every passage of
    ``passage_words`` words is a unit, too, wherever it begins; white space after
    it goes with it.  Whether units repeat is judged on the input.  Returns
    ``documents`` with ``text`` cut and ``removed``, the offsets of what went.
    NULL and empty texts stay as they are, and rows that repeat a whole row
    share its rank, so they keep what it keeps.
    """
    documents = versioned(documents, id_column)
    units = stage(unit_digests(documents, id_column, unit_words), "units")
    stretches = stage(repeated_stretches(documents, id_column, passage_words), "stretches")
    # A passage stands first in a stretch that does, too.
    first = stretches.where(F.size("passages") > 0).groupBy("digest").agg(F.min(F.struct(id_column, VERSION, "start", "passages")).alias("first"))
    single = stage(first.select(f"first.`{id_column}`", f"first.{VERSION}", F.inline("first.passages")), "passages")
    later = [later_spans(table, id_column) for table in (units, stretches.drop("passages"), single)]
    return remove_spans(documents, later[0].union(later[1]).union(later[2]), id_column)
