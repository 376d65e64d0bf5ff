"""Removal of repeated passages, found by winnowing.

Lines are cut into pieces at sentence ends and after ten words at most, so a
passage is also found inside longer lines: pieces are the same wherever it
stands, from its first sentence end on.  From here on, "line" means a piece.

Windows are the shortest runs of lines that hold ``min_words`` words, one from
each line on and one up to each line.  The line with the smallest hash in a
window is its fingerprint, so equal windows have equal fingerprints, and
neighbouring windows mostly share one.  First only the fingerprints are counted;
windows whose fingerprint stands nowhere else can't repeat and go no further.
The others are joined to the earliest equal window.  Matches extend in both
directions through the windows that begin or end at the lines beside them, so
together they cover every repeated run from its first line to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.llm.spans import VERSION, remove_spans, versioned
from pageperf.llm.text import SpanHasher, mix, slices, utf8_view, word_hashes, word_spans
from pageperf.session import stage

PIECE_WORDS = 10
SLICE_BYTES = 1 << 20  # hashing needs some sixty times as much
FILTER_BITS = 27  # of a fingerprint: 16 MB of bits
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


def pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pieces of a string column: hash, number of words and first character, and where each text's pieces begin.

    Words end at ASCII white space, A-Z count as a-z, and neither blank lines
    nor the width of white space matter.
    """
    data, offsets = utf8_view(column)
    starts, ends = word_spans(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    bounds = np.searchsorted(starts, offsets)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    ended = np.isin(data[ends - 1], _SENTENCE_ENDS)
    ended[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
    first = np.concatenate([[True], ended[:-1]])
    first[bounds[:-1][bounds[:-1] < len(starts)]] = True
    begin = np.flatnonzero(first)
    place = (np.arange(len(starts)) - np.repeat(begin, np.diff([*begin, len(starts)]))) % PIECE_WORDS
    heads = np.flatnonzero(place == 0)
    hashes = mix(np.add.reduceat(mix(word_hashes(data, starts, ends) + place.astype(np.uint64)), heads))
    # Characters before each piece, counted without the later bytes of each character.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = np.searchsorted(offsets, starts[heads], side="right") - 1
    return hashes, np.diff([*heads, len(starts)]), characters[starts[heads]] - characters[offsets[text]], np.searchsorted(heads, bounds)


def windows(hashes: np.ndarray, words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First line, last line and digest of every window within a text, and the line that is its fingerprint."""
    held = np.concatenate([[0], np.cumsum(words)])
    line = np.arange(len(hashes))
    text = np.searchsorted(bounds, line, side="right") - 1
    until = np.searchsorted(held, held[:-1] + min_words)
    onward = until <= bounds[text + 1]
    since = np.searchsorted(held, held[1:] - min_words, side="right") - 1
    back = since >= bounds[text]
    # A window that is the shortest both ways counts once.
    spans = np.unique(np.concatenate([line[onward] * (len(line) + 1) + until[onward], since[back] * (len(line) + 1) + line[back] + 1]))
    start, end = np.divmod(spans, len(line) + 1)
    if not len(start):
        return start, end, start, start
    order = np.argsort(hashes, kind="stable")
    rank = np.empty(len(hashes) + 1, np.int64)
    rank[order], rank[-1] = line, len(hashes)
    smallest = order[np.minimum.reduceat(rank, np.column_stack([start, end]).ravel())[::2]]
    return start, end - 1, SpanHasher(hashes)(start, end).view(np.int64), smallest


def fingerprint_filter(fingerprints: DataFrame) -> np.ndarray:
    """A bit for each possible beginning of a ``fingerprint``, set if one of the given ones has it.

    Its size is fixed.  The more fingerprints are given, the more others pass
    that needn't; none of those given is held back.
    """
    bit = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    set_bits = F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))"))
    found = fingerprints.groupBy(F.shiftright(bit, 6).alias("at")).agg(set_bits.alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def passes(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each fingerprint passes the ``fingerprint_filter``."""
    bit = (fingerprints >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[bit >> 6] >> (bit & 63)) & 1 > 0


def repeated_windows(documents: DataFrame, id_column: str, min_words: int) -> DataFrame:
    """``digest`` and characters (``start``, ``end``) of the windows that may stand at more than one place."""

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, words, _, bounds = pieces(part.column("text"))
            smallest = np.unique(windows(hashes, words, bounds, min_words)[3])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[smallest].view(np.int64))], ["fingerprint"])

    counts = documents.select("text").mapInArrow(selected, "fingerprint long").groupBy("fingerprint").agg(F.count("*").alias("n"))
    shared = documents.sparkSession.sparkContext.broadcast(fingerprint_filter(counts.where("n > 1")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, words, starts, bounds = pieces(part.column("text"))
            first, last, digests, smallest = windows(hashes, words, bounds, min_words)
            kept = passes(hashes[smallest], shared.value)
            first, last = first[kept], last[kept]
            text = np.searchsorted(bounds, first, side="right") - 1
            final = last + 1 == bounds[text + 1]  # up to the end of the text
            ends = pa.array(np.append(starts, 0)[last + 1], pa.int32(), mask=final)
            yield pa.RecordBatch.from_arrays(
                [*part.select([id_column, VERSION]).take(pa.array(text)).columns, pa.array(starts[first], pa.int32()), ends, pa.array(digests[kept])],
                [id_column, VERSION, "start", "end", "digest"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, VERSION, "text").mapInArrow(run, f"{id_column} {kind}, {VERSION} long, start int, end int, digest long")


def drop_repeated_runs(documents: DataFrame, id_column: str = "doc_id", min_words: int = 50) -> DataFrame:
    """Remove runs of lines, or of pieces of them, of at least ``min_words`` words that stand earlier in the corpus.

    Earlier means a smaller ``id_column`` (NULL first), or further up in the
    same text; whether a run repeats is judged on the input.  Lines are compared
    without regard to the case of A-Z and to white space.  A passage inside
    longer lines goes if its whole pieces hold ``min_words`` words.  White space
    after a run goes with it.  Returns ``documents`` with ``text`` cut and
    ``removed``, the offsets of what went.  NULL and empty texts stay as they
    are, and rows that repeat a whole row keep what it keeps.
    """
    documents = versioned(documents, id_column)
    found = stage(repeated_windows(documents, id_column, min_words), "windows")
    place = F.struct(id_column, VERSION, "start")
    # First places are read from a table, so that Spark can split the join where one window is very common.
    first = stage(found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-places")
    later = found.join(first, "digest").where(place > F.col("first"))
    return remove_spans(documents, later.select(id_column, VERSION, F.struct("start", "end").alias("span")), id_column)
