"""Mix sources to target weights.

The words of each source form one stream, cut into blocks of equal length.
How many blocks of each source every output shard gets is settled first, by a
splitting tree: the shards are halved again and again, and at each split a
multivariate hypergeometric draw deals the node's blocks to the two halves.
Every shard then takes its own stretch of each source's permuted blocks, so no
block is drawn twice within a pass, and orders what it took at random.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageperf.llm.text import slices, with_fields
from pageperf.session import stage

WORDS = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_GROUP = 1000


def targets(sizes: list[int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by the
    repeating ``weights``; what exceeds ``limit`` times a source goes to the others."""
    left, out = share * sum(sizes), [0.0] * len(sizes)
    open_ = {i for i, size in enumerate(sizes) if size > 0}
    while open_:
        total = sum(weights[i % len(weights)] for i in open_)
        over = {i for i in open_ if left * weights[i % len(weights)] / total > limit * sizes[i]}
        for i in over or open_:
            out[i] = limit * sizes[i] if over else left * weights[i % len(weights)] / total
        left -= sum(out[i] for i in over)
        open_ = open_ - over if over else set()
    return out


def split_quotas(node: tuple[int, int], quotas: np.ndarray, offsets: np.ndarray, seed: int, until: int = 1
                 ) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Deal a node's blocks of each source to its shards ``[first, last)``.

    Yields nodes of at most ``until`` shards with their quotas, and where in
    each source's permuted blocks their stretches begin.  A draw depends on
    the node and the seed alone.
    """
    first, last = node
    if last - first <= until:
        yield node, quotas, offsets
        return
    middle = (first + last) // 2
    rng = np.random.default_rng([seed, first, last])
    amount = int(quotas.sum()) * (middle - first) // (last - first)
    left = rng.multivariate_hypergeometric(quotas, amount, method="marginals")
    yield from split_quotas((first, middle), left, offsets, seed, until)
    yield from split_quotas((middle, last), quotas - left, offsets + left, seed, until)


def permuted(positions: np.ndarray, n: int, seed: list[int]) -> np.ndarray:
    """Where a fixed random order of ``range(n)`` puts ``positions``."""
    rng = np.random.default_rng([*seed, n])
    highest = min(n, 2**62 // n)
    factor = int(rng.integers(1, highest + 1))
    while math.gcd(factor, n) > 1:
        factor = factor % highest + 1
    return (factor * positions + int(rng.integers(n))) % n


def source_streams(sizes: DataFrame) -> DataFrame:
    """``sizes`` (``source``, ``doc_id``, ``version``, ``size``) with ``start``,
    the words before each document in its source's stream.

    Documents are gathered in groups of about ``DOCUMENTS_PER_GROUP`` by a
    hash, so a large source is summed in many tasks.
    """
    counts = sizes.groupBy("source").agg(F.count("*").alias("n"))
    groups = F.greatest(F.lit(1), F.ceil(F.col("n") / DOCUMENTS_PER_GROUP))
    sizes = sizes.join(counts, sizes["source"].eqNullSafe(counts["source"])).select(
        sizes["*"], F.pmod(F.xxhash64("doc_id", "version"), groups).alias("group"))
    totals = sizes.groupBy("source", "group").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("group")) - F.col("words")
    totals = totals.select(F.col("source").alias("s"), F.col("group").alias("g"), before.alias("before"))
    within = Window.partitionBy("source", "group").orderBy("doc_id", "version", "copy")
    sizes = sizes.withColumn("within", F.sum("size").over(within) - F.col("size"))
    return (sizes.join(totals, sizes["source"].eqNullSafe(totals["s"]) & (sizes["group"] == totals["g"]))
            .select("source", "doc_id", "version", "copy", "size", (F.col("before") + F.col("within")).alias("start")))


def mix_sources(documents: DataFrame, block_words: int = 4096, shard_words: int = 1_000_000, seed: int = 17,
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all sources of ``documents`` (``doc_id``, ``text``, ``source``).

    Returns two tables.  The first has one row for each document with its
    ``size`` in words, its source's ``source_size`` and ``target``.  The second
    has one row for each piece that the mix takes: ``shard``, ``place`` (order
    in the shard), and the words ``[first, last)`` of the document.  A source
    gives its target rounded to whole words; where that exceeds the source,
    all its words are taken once before any is taken again.  Reruns agree.

    The table of sources and, for each, its blocks per group of shards pass
    through the driver; texts don't.  NULL is a source of its own and comes
    last; NULL and empty texts have no words and give no piece; rows that
    repeat a whole row count one by one.
    """
    spark = documents.sparkSession
    sizes = documents.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("version"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    sizes = sizes.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("source")))
    streams = stage(source_streams(sizes), "streams")
    sources = streams.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    names = [None if pd.isna(name) else name for name in sources["source"]]
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    names, total = [names[i] for i in order], [int(sources["size"].iloc[i]) for i in order]
    goal = targets(total, weights, share, limit)

    schema = "source string, number int, source_size long, target double"
    known = spark.createDataFrame([(name, i, total[i], goal[i]) for i, name in enumerate(names)], schema)
    listed = streams.join(known, streams["source"].eqNullSafe(known["source"])).select(
        "doc_id", "version", "copy", "size", "start", "number", "source_size", "target")

    words = [round(x) for x in goal]
    blocks = [_n_blocks(size, taken, block_words) for size, taken in zip(total, words)]
    shards = max(1, -(-sum(words) // shard_words))
    nodes = split_quotas((0, shards), np.array(blocks, np.int64), np.zeros(len(blocks), np.int64), seed, -(-shards // 256))
    rows = [(first, last, quotas.tolist(), offsets.tolist()) for (first, last), quotas, offsets in nodes] if names else []
    tree = spark.createDataFrame(rows, "first int, last int, quotas array<long>, offsets array<long>").repartition(max(1, min(len(rows), 64)))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for node in frame.itertuples():
                for (shard, _), quotas, offsets in split_quotas((node.first, node.last), np.array(node.quotas), np.array(node.offsets), seed):
                    yield _drawn(shard, quotas, offsets, total, words, block_words, seed)

    drawn = tree.mapInPandas(draw, "shard int, place long, number int, block long, begin long, until long")
    last_word = F.col("start") + F.col("size") - 1
    parts = listed.where("size > 0").select(
        "doc_id", "version", "copy", "size", "start", "number",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last_word / block_words))).alias("block"))
    pieces = (parts.join(drawn, ["number", "block"])
              .select("doc_id", "version", "copy", "shard", "place",
                      (F.greatest("start", "begin") - F.col("start")).alias("first"),
                      (F.least(F.col("start") + F.col("size"), F.col("until")) - F.col("start")).alias("last"))
              .where("first < last"))
    return listed.drop("start", "number"), pieces


def _n_blocks(size: int, taken: int, block_words: int) -> int:
    """Blocks to draw for ``taken`` words of a source of ``size``: whole passes first, then a part of one."""
    passes, rest = divmod(taken, size) if size else (0, 0)
    return passes * -(-size // block_words) + -(-rest // block_words)


def _drawn(shard: int, quotas: np.ndarray, offsets: np.ndarray, total: list[int], words: list[int], block_words: int, seed: int) -> pd.DataFrame:
    """One shard's blocks in random order, as words ``[begin, until)`` of their source's stream."""
    found = []
    for number in np.flatnonzero(quotas).tolist():
        size, per_pass = total[number], -(-total[number] // block_words)
        passes, rest = divmod(words[number], size)
        positions = np.arange(offsets[number], offsets[number] + quotas[number])
        turn, place = positions // per_pass, positions % per_pass
        block, length = np.empty_like(place), np.full(len(place), block_words)
        for t in np.unique(turn).tolist():
            at = turn == t
            # The last block is shorter; a part of a pass leaves it to the end, so that its words add up.
            order = per_pass if t < passes else max(1, size // block_words)
            shuffled = permuted(place[at] % order, order, [seed, number, t])
            block[at] = np.where(place[at] < order, shuffled, order)
            if t == passes:
                length[at] = np.minimum(block_words, rest - place[at] * block_words)
        begin = block * block_words
        found.append(pd.DataFrame({"number": number, "block": block, "begin": begin, "until": np.minimum(begin + length, size)}))
    out = pd.concat(found, ignore_index=True) if found else pd.DataFrame({"number": [], "block": [], "begin": [], "until": []}, dtype="int64")
    out.insert(0, "place", np.random.default_rng([seed, shard]).permutation(len(out)))
    out.insert(0, "shard", shard)
    return out


def mixed_texts(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """The rows of the mix: for each of ``pieces`` the columns of its document,
    with ``text`` cut to the piece, ``shard`` and ``place``."""
    documents = documents.drop("shard", "place").withColumn("_version", F.xxhash64("doc_id", "text"))
    documents = documents.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id", "_version").orderBy("source")))
    lists = pieces.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_v")).agg(
        F.collect_list(F.struct("copy", "shard", "place", "first", "last")).alias("_pieces"))
    joined = documents.join(lists, documents["doc_id"].eqNullSafe(lists["_id"]) & (documents["_version"] == lists["_v"]))
    names = [c for c in documents.columns if c not in ("_version", "_copy")]
    return cut_words(joined.select(*names, F.filter("_pieces", lambda piece: piece["copy"] == F.col("_copy")).alias("_pieces")))


def cut_words(rows: DataFrame) -> DataFrame:
    """One row for each of ``_pieces``: ``text`` cut to its words, with the white space after them, ``shard`` and ``place``."""
    word = re.compile(WORDS)
    others = [c for c in rows.columns if c not in ("text", "_pieces")]

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(frames, "text"):
            row, texts, shards, places = [], [], [], []
            for i, (text, pieces) in enumerate(zip(part.column("text").to_pylist(), part.column("_pieces").to_pylist())):
                starts = [0, *(m.start() for m in word.finditer(text))][1:] + [len(text)] if pieces else []
                for piece in pieces:
                    row.append(i)
                    texts.append(text[starts[piece["first"]] if piece["first"] else 0:starts[piece["last"]]])
                    shards.append(piece["shard"])
                    places.append(piece["place"])
            same = part.select(others).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*same.columns, pa.array(texts, pa.string()), pa.array(shards, pa.int32()), pa.array(places, pa.int64())], [*others, "text", "shard", "place"])

    cut = rows.mapInArrow(run, with_fields(rows.select(*others).schema, "text string, shard int, place long"))
    return cut.select(*(c for c in rows.columns if c != "_pieces"), "shard", "place")
