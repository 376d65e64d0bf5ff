"""Join of texts whose sets of word n-grams are alike (Jaccard similarity).

MinHash signatures are cut into bands; texts that agree in a band become
candidates.  The number of bands and of hashes in each follow from the wanted
recall.  Texts with the same set are compared once, and every candidate pair
is verified on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.llm.components import connected_components
from pageperf.llm.spans import VERSION, same_row, versioned
from pageperf.llm.text import mix, slices, words
from pageperf.session import stage


def banding(threshold: float, recall: float, max_bands: int = 20) -> tuple[int, int]:
    """Bands and rows of the most selective banding that finds a pair at the threshold with at least ``recall``."""
    best = (1, 1)
    for rows in range(1, 33):
        hit = threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - hit)) if hit < 1 else 1
        if bands <= max_bands:
            best = (bands, rows)
    return best


def ngram_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Ascending hashes of the distinct ``n``-word sequences of each text.
    Words end at ASCII white space; A-Z count as a-z.  A shorter text is one sequence."""
    hashes, bounds = words(column)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(min(n, len(hashes))):
        grams[:len(hashes) - k] += mix(hashes[k:] + np.uint64(k))
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= n:
            out.append(np.unique(grams[first:last - n + 1]))
        elif last > first:
            out.append(np.array([mix(hashes[first:last] + np.arange(last - first, dtype=np.uint64)).sum(dtype=np.uint64)]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(documents: DataFrame, id_column: str, n: int, bands: int, rows: int) -> DataFrame:
    """A digest of each text's n-gram set, and its hashes by band; both NULL for texts without words."""
    rng = np.random.default_rng(31)
    factors = rng.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            digests, found = [], []
            for grams in ngram_sets(part.column("text"), n):
                if not len(grams):
                    digests.append(None)
                    found.append(None)
                    continue
                digests.append(xxhash.xxh3_128_hexdigest(grams.tobytes()))
                least = np.full(bands * rows, 2**64 - 1, np.uint64)
                for i in range(0, len(grams), 1024):
                    hashed = grams[i:i + 1024, None] * factors + shifts
                    np.minimum(least, hashed.min(axis=0), out=least)
                packed = least.reshape(bands, rows)
                found.append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - 2**63 for k, band in enumerate(packed)])
            yield pa.RecordBatch.from_arrays(
                [part.column(id_column), part.column(VERSION), pa.array(digests, pa.string()), pa.array(found, pa.list_(pa.int64()))],
                [id_column, VERSION, "digest", "bands"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, VERSION, "text").mapInArrow(run, f"{id_column} {kind}, {VERSION} long, digest string, bands array<long>")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left set with each right set."""
    sets = [*left, *right]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)
    place = np.full(len(count), -1)
    place[common] = np.arange(len(common))
    keep = place[column] >= 0
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for begin in range(0, len(common), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        dense = np.zeros((len(sets), min(width, len(common) - begin)), np.float32)
        dense[row[a:b], column[a:b] - begin] = 1
        out += dense[:len(left)] @ dense[len(left):].T
    return out


def verified(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Check all pairs between two blocks of texts, or within one.

    Returns each text that is similar to another with the copies of those it is
    similar to (``links``) and ``root``, one text for all that are joined here.
    """
    first, second = frame["first"].iloc[0], frame["second"].iloc[0]
    left = frame[frame["block"] == first]
    right = frame[frame["block"] == second]
    a, b = ([np.asarray(x, np.int64) for x in side["grams"]] for side in (left, right))
    both = shared_counts(a, b)
    size_a, size_b = (np.array([len(x) for x in side], np.float64) for side in (a, b))
    similar = both >= threshold * (size_a[:, None] + size_b[None, :] - both) - 1e-9
    if first == second:
        np.fill_diagonal(similar, False)
        nodes, linked = left, similar
    else:
        nodes = pd.concat([left, right])
        linked = np.block([[np.zeros((len(a), len(a)), bool), similar], [similar.T, np.zeros((len(b), len(b)), bool)]])
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(nodes)).min(axis=1, initial=len(nodes)))
        if (least == label).all():
            break
        label = least
    names, at = nodes["digest"].to_numpy(), np.flatnonzero(linked.any(axis=1))
    return pd.DataFrame({"digest": names[at], "root": names[label[at]], "links": (linked @ nodes["copies"].to_numpy())[at]})


def join_similar(documents: DataFrame, id_column: str = "doc_id", n: int = 5, threshold: float = 0.8,
                 recall: float = 0.995, block: int = 256) -> DataFrame:
    """One row for each text with its class and its number of similar texts.

    Texts are similar if their sets of ``n``-word sequences have a Jaccard
    similarity of ``threshold`` or more.  ``n_links`` counts the other rows
    similar to a row; ``class_id`` is the smallest ``id_column`` among the
    rows that such links join, directly or through others.  A pair at the
    threshold is found with a probability of ``recall``, closer pairs more
    surely; no pair below it is reported.

    Candidates that bands join are compared in blocks of about ``block``
    texts, so pairs never become rows.  Texts without words (NULL included) are
    similar to none.  Equal ids stay rows of their own.
    """
    documents = versioned(documents, id_column)
    signed = stage(signatures(documents, id_column, n, *banding(threshold, recall)), "signatures")
    texts = (signed.where("digest is not null").groupBy("digest")
             .agg(F.count("*").alias("copies"), F.min(F.struct(id_column, VERSION, "bands")).alias("of")))
    texts = stage(texts.select("digest", "copies", f"of.{id_column}", f"of.{VERSION}", "of.bands"), "texts")

    banded = texts.select("digest", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("digest").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(banded.join(hubs, "band").select(F.col("digest").alias("a"), F.col("hub").alias("b")))
    groups = candidates.select("root", F.col("node").alias("digest")).union(candidates.select("root", F.col("root").alias("digest")).distinct())
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("n_blocks"))
    groups = groups.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("digest"), "n_blocks").cast("int"))

    members = texts.drop("bands").join(groups, "digest")
    members = documents.join(members, same_row(documents, members, id_column)).select("text", "digest", "copies", "root", "n_blocks", "block")
    members = members.dropDuplicates(["digest"])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [s.view(np.int64) for s in ngram_sets(part.column("text"), n)]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(sets, pa.list_(pa.int64()))], [*part.schema.names[1:], "grams"])

    sets = members.mapInArrow(grams, "digest string, copies long, root string, n_blocks int, block int, grams array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    pairs = sets.withColumn("other", other).select(
        "digest", "copies", "root", "block", "grams", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    checked = stage(pairs.groupBy("root", "first", "second").applyInPandas(
        lambda frame: verified(frame, threshold), "digest string, root string, links long"), "checked")

    classes = connected_components(checked.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("digest").agg(F.sum("links").alias("links"))
    named = (texts.select("digest", "copies", id_column).join(links, "digest", "left").join(classes, texts["digest"] == classes["node"], "left")
             .select("digest", id_column, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "digest").alias("root")))
    least = named.groupBy("root").agg(F.min(id_column).alias("class_id"))
    named = named.join(least, "root").select("digest", "class_id", "n_links")
    return signed.join(named, "digest", "left").select(
        id_column, F.coalesce("class_id", id_column).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
