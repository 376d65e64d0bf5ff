"""Text units with their offsets, and cutting spans out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.llm.text import slices, with_fields
from pageperf.session import stage

VERSION = "_text_version"


def versioned(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` with a hash of id and text, so that rows that share an id but not a text stay apart."""
    return documents.withColumn(VERSION, F.xxhash64(id_column, "text"))


def same_row(left: DataFrame, right: DataFrame, id_column: str = "doc_id"):
    """Join condition for the rows of ``versioned`` tables; NULL ids match too."""
    return (left[VERSION] == right[VERSION]) & left[id_column].eqNullSafe(right[id_column])


def normalised(unit: str) -> str:
    """Letter case and the width of white space don't count when units are compared."""
    return " ".join(unit.lower().split())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same characters as ascending spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def remove_spans(documents: DataFrame, spans: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Cut spans out of ``text`` and keep their original offsets in ``removed``.

    ``documents`` and ``spans`` (``span``: struct of start and end, NULL for the
    end of the text) both come from ``versioned`` rows.  Texts without spans stay as they are, with an
    empty list.
    """
    # Read from a table, the spans have a known size: Spark broadcasts few and shuffles many.
    lists = stage(spans.groupBy(id_column, VERSION).agg(F.collect_set("span").alias("removed")), "spans")
    documents = documents.drop("removed")
    joined = documents.join(lists, same_row(documents, lists, id_column), "left").select(*(documents[c] for c in documents.columns), lists["removed"])
    place = joined.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = part.column("removed").to_pylist()
            sizes = pc.utf8_length(part.column("text")).to_pylist()
            removed = [merged([(s["start"], size if s["end"] is None else s["end"]) for s in spans or ()]) for spans, size in zip(found, sizes)]
            touched = pa.array([bool(spans) for spans in removed])
            texts = part.column("text").filter(touched).to_pylist()
            for i, spans in enumerate(filter(None, removed)):
                edges = [0, *(edge for span in spans for edge in span), len(texts[i])]
                texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
            columns = list(part.columns[:-1])
            columns[place] = pc.replace_with_mask(columns[place], touched, pa.array(texts, part.schema.types[place]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns.append(pa.array([[{"start": a, "end": b} for a, b in spans] for spans in removed], kind))
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    schema = with_fields(documents.schema, "removed array<struct<start: int, end: int>>")
    return joined.mapInArrow(run, schema).drop(VERSION)
