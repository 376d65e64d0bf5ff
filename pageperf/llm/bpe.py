"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

A text is cut into overlapping chunks that are split into pre-tokens
independently of each other.  A chunk may begin inside a pre-token, so its
first boundaries can be wrong; they are right from the first boundary that
the chunk before it has too, because the split pattern only looks forward.
Chunks are stitched there.  Each pre-token is then encoded by itself, once
per distinct piece.
"""

from __future__ import annotations

import base64
import functools
import os
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from pageperf.llm.text import slices, with_fields

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
CACHED_PIECES = 300_000


class PieceIds(dict):
    """Packed token ids by pre-token, encoded on first use; emptied when full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(self._encoding.encode_ordinary(piece), np.int32).tobytes()
        self[piece] = ids
        return ids


def parse_ranks(raw: bytes) -> dict[bytes, int]:
    """Rank of each token's bytes, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines())}


@functools.lru_cache(maxsize=2)
def _piece_ids(raw: bytes) -> PieceIds:
    return PieceIds(parse_ranks(raw))


@functools.lru_cache(maxsize=2)
def _token_bytes(raw: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(raw).items()}


def pre_tokens(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[list[str]]:
    """Pre-tokens of ``text`` in order, one list for each chunk."""
    find = regex.compile(SPLIT_PATTERN).findall
    if len(text) <= chunk + overlap:
        yield find(text)
        return
    start = 0  # a true boundary: everything before it has been returned
    for cut in range(chunk, len(text) + chunk, chunk):
        if start >= len(text):
            return
        end = min(cut + overlap, len(text))
        if end <= start:
            continue
        pieces = find(text[start:end])
        if end == len(text):
            yield pieces
            return
        ends = np.cumsum([len(piece) for piece in pieces]) + start
        # The last pre-token may continue beyond the chunk, so it proves nothing.
        ahead = set((np.cumsum([len(piece) for piece in find(text[cut:end])]) + cut)[:-1].tolist()) | {cut}
        shared = next((k for k in range(bisect_left(ends, cut), len(pieces) - 1) if int(ends[k]) in ahead), None)
        # Without a shared boundary the next chunk starts at the last one known to be right.
        keep = len(pieces) - 1 if shared is None else shared + 1
        yield pieces[:keep]
        start = int(ends[keep - 1]) if keep else start


def encode(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the token ids (``ids``, array of int) of every text.

    ``ranks_path`` names a rank file on the machine that starts the job; its
    tokens (bounded by the vocabulary) are sent to the tasks.  Texts are
    encoded whole.  A NULL text counts as empty and gets no ids; repeated rows
    stay repeated; an empty table gives an empty result.
    """
    with open(ranks_path, "rb") as file:
        raw = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = _piece_ids(raw.value).__getitem__
        for part in slices(batches, "text"):
            packed = [b"".join(b"".join(map(get, pieces)) for pieces in pre_tokens(text or ""))
                      for text in part.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes of each row's
    tokens, one after the other.  NULL ids count as none; a column ``decoded``
    of the input is replaced."""
    with open(ranks_path, "rb") as file:
        raw = encoded.sparkSession.sparkContext.broadcast(file.read())
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = _token_bytes(raw.value).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = [b"".join(map(get, ids or ())) for ids in part.column(ids_column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, with_fields(encoded.schema, "decoded binary"))


def default_ranks() -> str:
    """The multilingual rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
