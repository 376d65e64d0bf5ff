"""Turn a table of documents into token ids for training a language model.

Toxic documents go, then long passages that repeat, then near-duplicates; the
sources are mixed to their weights and the mix is encoded.  Every stage takes
``(spark, docs, data_dir)`` and works on all rows that the stage before it kept.

All stages accept an empty table and columns beyond those of documents, which
they leave out.  Rows with a NULL or empty text are harmless and alike to
nothing, so the first three stages keep them; they hold no words to mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.llm import bpe, line_runs, mixing, similar, toxicity
from pageperf.llm.jobs import prepare, read_table
from pageperf.session import stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic, by a model trained on the labelled ones.

    Without labels of both kinds nothing counts as toxic.
    """
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs.select(*COLUMNS), model).where("not is_toxic").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that stand
    earlier; those of which nothing is left go.

    Rows that repeat a whole row keep what it keeps.
    """
    prepare(spark)
    cut = line_runs.drop_repeated_runs(docs.select(*COLUMNS))
    empty = (F.size("removed") > 0) & ~F.col("text").rlike(r"\S")
    return cut.where(~F.coalesce(empty, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    Where ids repeat, the text decides which row stays; of equal rows one does.
    """
    prepare(spark)
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
    classes = similar.join_similar(rows.withColumn("place", F.struct("doc_id", "key")), id_column="place")
    first = classes.where("place = class_id").select("place.key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key", "doc_id"]).select(*COLUMNS)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents, so that each source has its share of the words; a piece keeps its document's id."""
    prepare(spark)
    docs = docs.select(*COLUMNS)
    _, pieces = mixing.mix_sources(docs)
    return mixing.mixed_texts(docs, pieces).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, their number, and how many bytes they decode to; a NULL text has none."""
    prepare(spark)
    ranks = bpe.default_ranks()
    encoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_by_weight),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name)
    return docs
