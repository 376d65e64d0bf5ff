"""Runnable corpus jobs: each takes a session and the folder holding the input
tables, ``<table>.parquet``, and returns one row per document or vector.

Texts themselves are reduced to digests and counts where a job says so; the
operators in the other modules return them whole.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import pageperf
from pageperf.llm import bpe, class_model, line_runs, mixing, nearest, packing, repeated_units, similar, suffixes, toxicity, whitening

# Texts are long, so a batch sent to a Python task holds fewer rows than by default.
ROWS_PER_BATCH = "1000"

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, so that tasks can
    import it wherever the session was started."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    _shipped.add(app)
    root = os.path.dirname(os.path.abspath(pageperf.__file__))
    if not os.path.isdir(root):  # the package itself was shipped as an archive
        return
    folder = tempfile.mkdtemp(prefix="pageperf-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/pageperf", "zip", os.path.dirname(root), os.path.basename(root)))


def prepare(spark: SparkSession) -> None:
    """Set up a session for the text operators."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of ``data_dir``."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _removal(result: DataFrame) -> DataFrame:
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return result.select("doc_id", "text", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "removed")


def remove_repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the paragraphs, parts of them and passages of 50
    words that an earlier document (or an earlier place in it) has already; with the number of
    characters and spans removed and their offsets in the original text."""
    return _removal(repeated_units.drop_repeated_units(read_table(spark, data_dir, "documents")))


def remove_repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand
    earlier in the corpus, whole lines or parts of them; with the number of characters and spans removed
    and their offsets in the original text."""
    return _removal(line_runs.drop_repeated_runs(read_table(spark, data_dir, "documents")))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic,
    by a model trained on the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score(documents.select("doc_id", "text"), model).drop("text")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, a digest of its token ids, and one
    of the bytes they decode to."""
    ranks = bpe.default_ranks()
    encoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document, next to
    its size, its source's size and the words wanted from that source."""
    listed, pieces = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    taken = pieces.groupBy("doc_id", "version", "copy").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    same = listed["doc_id"].eqNullSafe(taken["doc_id"]) & (listed["version"] == taken["version"]) & (listed["copy"] == taken["copy"])
    return listed.join(taken, same, "left").select(
        listed["doc_id"], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many documents
    are similar to it: 0.8 or more of their five-word sequences in common."""
    return similar.join_similar(read_table(spark, data_dir, "documents"))


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a class-based model and under
    word counts alone, both learned from nine tenths of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model, rest = class_model.fit(documents.where("not held_out"))
    scored = class_model.score(documents, model, rest)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes when strings of 50 bytes that an earlier
    document has are removed, and a digest of what stays."""
    result = suffixes.drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return result.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of
    1024 tokens, with a checksum of its token ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), packing.default_tokenizer())
    return packing.with_checksums(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the four strongest components, at unit
    variance, with how much of the spread each component explains.
    ``deviation`` is NULL where it exceeds a long."""
    rows = whitening.quantised(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")).drop("embedding")
    model = whitening.fit(rows)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(value / model.trace)) for value in model.values)).cast("array<double>")
    component = F.col("place") + 1
    return whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", component.alias("component"), F.lit(model.size).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened", F.element_at(explained, component).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
