"""Packing of tokenised texts into sequences of fixed length for training.

Texts are first cut into whole sequences and a rest.  Only the histogram of
the rests' lengths is packed: from the longest length down, each goes into the
shortest pack, and what is kept are packing patterns (the lengths in a pack)
with counts.  Packs that stay short are taken apart again, and their texts laid
end to end and cut where a sequence is full.  Texts find their place in a
pattern by their rank among those of the same length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageperf.llm.bpe import SPLIT_PATTERN
from pageperf.llm.text import slices
from pageperf.session import stage

END_ID = 0
# The fast tokenizer can't take white space of this length in one piece.
LONG_SPACE = re.compile(r"\s{50000}")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others in order from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def text_encoder(vocabulary: str):
    """Function from a text to its ids under a byte-level BPE ``vocabulary`` (JSON of the tokenizers library).

    The ids are those of that library.  They come from tiktoken, which is
    several times faster, with the ranks that the vocabulary implies.
    """
    original = tokenizers.Tokenizer.from_str(vocabulary)
    original.encode_special_tokens = True
    alphabet = byte_alphabet()
    special = set(original.get_added_tokens_decoder())
    ranks = {bytes(alphabet[c] for c in token): i for token, i in original.get_vocab(with_added_tokens=False).items() if i not in special}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if len(text) >= 50000 and LONG_SPACE.search(text):
            return original.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def tokenised(documents: DataFrame, tokenizer_path: str, length: int, id_column: str, text_column: str) -> DataFrame:
    """``ids`` of every text and its end, with the size of its ``rest`` and its
    place among the texts of its task: ``ordinal`` among those with an equal
    rest, ``blocks`` whole sequences before its own."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        seen = np.zeros(length, np.int64)
        blocks = 0
        for part in slices(batches, "text"):
            ids, rests, ordinals, before = [], [], [], []
            for text in part.column("text").to_pylist():
                found = np.array([*encode(text or ""), END_ID], np.int32)
                rest = len(found) % length
                ids.append(found)
                rests.append(rest)
                ordinals.append(seen[rest])
                before.append(blocks)
                seen[rest] += 1
                blocks += len(found) // length
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids))), pa.array(rests, pa.int32()), pa.array(ordinals, pa.int64()), pa.array(before, pa.int64())],
                ["id", "ids", "rest", "ordinal", "blocks"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, rest int, ordinal long, blocks long").withColumn("part", F.spark_partition_id())


def packing_patterns(histogram: dict[int, int], length: int) -> dict[tuple[tuple[int, int], ...], int]:
    """Patterns, each a run of (length, how often), and how many packs follow them.

    Lengths are placed from the longest to the shortest, each in the shortest
    packs, as often as need be; new packs are begun where none has room.
    """
    packs: defaultdict[int, defaultdict[tuple, int]] = defaultdict(lambda: defaultdict(int))  # by their room
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max((r for r in packs if r >= size), default=length)
            if room == length:
                packs[length][()] = -(-left // (length // size))
            pattern, count = packs[room].popitem()
            times = min(room // size, -(-left // count))
            filled = min(count, left // times)
            if filled < count:
                packs[room][pattern] = count - filled
            if not packs[room]:
                del packs[room]
            packs[room - times * size][(*pattern, (size, times))] += filled
            left -= filled * times
    return {pattern: count for patterns in packs.values() for pattern, count in patterns.items() if pattern}


@dataclass
class Slots:
    """Where the texts of one rest length go: runs of ranks, ascending.

    Ranks from ``first`` on belong to ``packs`` packs that start with sequence
    ``sequence`` and hold the length several times from ``offset`` on; where
    ``packs`` is 0 they are laid end to end from position ``offset`` of the stream.
    """

    first: list[int]
    packs: list[int]
    sequence: list[int]
    offset: list[int]


@dataclass
class Plan:
    """Slots by rest length, and the positions at which the stream is cut after its last whole sequence."""

    length: int
    slots: dict[int, Slots]
    streamed: int
    tail: list[int]

    def pieces(self, rest: int, rank: int) -> list[tuple[int, int, int]]:
        """Size, sequence and offset of the pieces of a text's rest."""
        slots = self.slots[rest]
        i = int(np.searchsorted(slots.first, rank, side="right")) - 1
        at, packs = rank - slots.first[i], slots.packs[i]
        if packs:
            return [(rest, slots.sequence[i] + at % packs, slots.offset[i] + at // packs * rest)]
        out = []
        start = slots.offset[i] + at * rest
        end = start + rest
        whole = self.tail[0]
        while start < end:
            if start < whole:
                sequence, begin = divmod(start, self.length)
                begin, stop = start - begin, start - begin + self.length
            else:
                k = int(np.searchsorted(self.tail, start, side="right"))
                sequence, begin, stop = whole // self.length + k - 1, self.tail[k - 1], self.tail[k]
            out.append((min(end, stop) - start, self.streamed + sequence, start - begin))
            start = min(end, stop)
        return out


def plan_packing(histogram: dict[int, int], length: int, max_padding: int) -> Plan:
    """Pack rests by the histogram of their lengths; sequences are numbered from 0."""
    slots = {size: Slots([], [], [], []) for size in histogram}
    used = dict.fromkeys(histogram, 0)
    sequence, loose = 0, defaultdict(int)
    for pattern, count in sorted(packing_patterns(histogram, length).items()):
        total = sum(size * times for size, times in pattern)
        if length - total > max_padding:
            for size, times in pattern:
                loose[size] += count * times
            continue
        offset = 0
        for size, times in pattern:
            place = slots[size]
            for values, value in zip((place.first, place.packs, place.sequence, place.offset), (used[size], count, sequence, offset)):
                values.append(value)
            used[size] += count * times
            offset += size * times
        sequence += count
    position = 0
    for size, count in sorted(loose.items(), reverse=True):
        place = slots[size]
        for values, value in zip((place.first, place.packs, place.sequence, place.offset), (used[size], 0, 0, position)):
            values.append(value)
        position += size * count
    # What is left of the stream becomes sequences of falling powers of two, which need no padding.
    tail = [position - position % length]
    while tail[-1] < position:
        tail.append(tail[-1] + (1 << (position - tail[-1]).bit_length() - 1))
    return Plan(length, slots, sequence, tail)


def pack(documents: DataFrame, tokenizer_path: str, length: int = 1024, max_padding: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``length`` tokens.

    Each text is followed by id 0.  Returns one row for each piece of a text:
    ``id_column``, ``start`` (the text's ids before it), its ``ids``,
    ``doc_tokens``, and where it stands: ``sequence_id`` and ``offset``.
    Sequences lack at most ``max_padding`` tokens, or hold a power of two; only
    texts that fit no such pack are cut there.  Sequence ids are unique but have gaps.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library.
    NULL and empty texts are their end alone; repeated rows and ids are packed
    each by itself; an empty table gives no rows.
    """
    tokens = stage(tokenised(documents, tokenizer_path, length, id_column, text_column), "tokens")
    counts = tokens.groupBy("part", "rest").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stage(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "rests")
    histogram = {rest: n for rest, n in counts.where("rest > 0").groupBy("rest").agg(F.sum("n")).collect()}
    shared = documents.sparkSession.sparkContext.broadcast(plan_packing(histogram, length, max_padding))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            row, starts, sizes, sequences, offsets = [], [], [], [], []
            totals = pc.list_value_length(batch.column("ids")).to_numpy()
            for i, (total, rest, rank, block) in enumerate(zip(totals.tolist(), *(batch.column(c).to_pylist() for c in ("rest", "rank", "block")))):
                found = [(length, block + k, 0) for k in range(total // length)] + (plan.pieces(rest, rank) if rest else [])
                start = 0
                for size, sequence, offset in found:
                    row.append(i)
                    starts.append(start)
                    sizes.append(size)
                    sequences.append(sequence)
                    offsets.append(offset)
                    start += size
            # The pieces of all rows cover the ids of the batch in order.
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pc.list_flatten(batch.column("ids")))
            at = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), pa.array(starts, pa.int64()), ids, pa.array(totals.astype(np.int64)).take(at), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    # Whole sequences of one text are numbered by task, above all that are packed.
    block = F.shiftleft(F.col("part").cast("long") + 1, 40) + F.col("blocks")
    placed = tokens.join(counts.drop("n"), ["part", "rest"]).select("id", "ids", "rest", (F.col("before") + F.col("ordinal")).alias("rank"), block.alias("block"))
    kind = tokens.schema["id"].dataType.simpleString()
    return placed.mapInArrow(run, f"id {kind}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id_column)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``length`` and ``ids_crc32`` (of little-endian 32-bit ids) in place of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.list_flatten(batch.column("ids")).to_numpy().astype("<u4")
            sizes = pc.list_value_length(batch.column("ids")).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[end - size:end]) for size, end in zip(sizes.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["ids"]).columns, pa.array(sizes), pa.array(sums, pa.int64())],
                                             [*(name for name in batch.schema.names if name != "ids"), "length", "ids_crc32"])

    rest = pieces.drop("ids")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return pieces.select(*rest.columns, "ids").mapInArrow(run, f"{fields}, length long, ids_crc32 long")


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
