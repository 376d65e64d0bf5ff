"""Expected toxicity of texts by ordinal regression.

Severity grades 0 < 1 < 2 < ... are modelled by cumulative links
``P(grade >= k) = sigmoid(w . x - threshold_k)``.  All thresholds share the
weights ``w``; ``x`` marks which words and word beginnings a text contains.
The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.llm.text import slices, with_fields
from pageperf.session import stage

WORD = re.compile(r"\w+")
PREFIXES = range(4, 9)
CACHED_WORDS = 300_000


@dataclass
class OrdinalModel:
    """``weights`` by feature; ``thresholds`` ascending, one for each grade above 0."""

    weights: dict[int, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...: one row for each score."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds)[None, :] - score[:, None], -40, 40)))


def word_features(word: str) -> tuple[int, ...]:
    """Codes of a word and of its beginnings; inflected and compound words share the latter."""
    parts = [word + "$", *(word[:n] for n in PREFIXES if n <= len(word))]
    return tuple(xxhash.xxh64_intdigest(part) >> 1 for part in parts)


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def labelled_features(labelled: DataFrame) -> DataFrame:
    """``toxic``, ``n_words`` and distinct feature codes of labelled texts (``toxic``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = [_words(text) for text in part.column("text").to_pylist()]
            codes = [sorted({code for word in found for code in word_features(word)}) for found in words]
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array([len(found) for found in words], pa.int32()), pa.array(codes, pa.list_(pa.int64()))],
                ["toxic", "n_words", "codes"])

    return labelled.select("toxic", "text").mapInArrow(run, "toxic int, n_words int, codes array<long>")


def telling_features(features: DataFrame, n_texts: int, n_toxic: int, limit: int) -> DataFrame:
    """The ``limit`` features (``code``, ascending) that differ most between toxic and other texts, with their standard score ``z``."""
    counts = features.select(F.explode("codes").alias("code"), F.sign("toxic").alias("toxic")).groupBy("code").agg(F.count("*").alias("n"), F.sum("toxic").alias("in_toxic"))
    expected = F.col("n") * n_toxic / n_texts
    scored = counts.select("code", ((F.col("in_toxic") - expected) / F.sqrt(expected * (1 - F.col("n") / n_texts) + 1)).alias("z"))
    return scored.orderBy(F.desc(F.abs("z")), "code").limit(limit).orderBy("code")


def only_features(features: DataFrame, names: np.ndarray) -> DataFrame:
    """``toxic``, ``n_words`` and which of the ascending ``names`` each text has (``places``)."""
    shared = features.sparkSession.sparkContext.broadcast(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pc.list_flatten(batch.column("codes")).to_numpy()
            at = np.minimum(np.searchsorted(shared.value, codes), len(shared.value) - 1)
            known = shared.value[at] == codes
            bounds = np.cumsum([0, *pc.list_value_length(batch.column("codes")).to_numpy()])
            kept = pa.array(np.concatenate([[0], np.cumsum(known)])[bounds], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("n_words"), pa.ListArray.from_arrays(kept, pa.array(at[known], pa.int32()))],
                                             ["toxic", "n_words", "places"])

    return features.mapInArrow(run, "toxic int, n_words int, places array<int>")


def severity_grades(toxic: np.ndarray, marked: np.ndarray, n_words: np.ndarray, grades: int) -> np.ndarray:
    """Grades 0 to ``grades`` from yes/no labels: 0 is not toxic; toxic texts are
    cut into equal parts by the share of their words that mark toxic texts."""
    out = np.zeros(len(toxic), np.int64)
    share = marked[toxic] / np.maximum(n_words[toxic], 1)
    out[toxic] = 1 + np.searchsorted(np.quantile(share, np.arange(1, grades) / grades), share, side="right") if toxic.any() else 0
    return out


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = 10_000, max_features: int = 5_000, grades: int = 2) -> OrdinalModel:
    """Train on at most ``max_labelled`` labelled texts, chosen by a hash of their id.

    ``max_labelled`` and ``max_features`` bound what reaches the driver.  Of all
    features those that differ most between toxic and other texts are used.
    Labels that are NULL or have no text in ``documents`` are left out; without
    toxic and other examples the model calls nothing toxic.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = stage(labelled_features(labelled), "features")
    n_texts, n_toxic = features.agg(F.count("*"), F.coalesce(F.sum(F.sign("toxic")), F.lit(0))).first()
    if not 0 < n_toxic < n_texts:
        return OrdinalModel()
    best = telling_features(features, n_texts, int(n_toxic), max_features).toArrow()
    names, z = best["code"].to_numpy(), best["z"].to_numpy()
    rows = only_features(features, names).toArrow()
    toxic, n_words = rows["toxic"].to_numpy() > 0, rows["n_words"].to_numpy()
    places = rows["places"].combine_chunks()
    row, column = np.repeat(np.arange(len(toxic)), np.diff(places.offsets.to_numpy())), places.flatten().to_numpy()

    marked = np.bincount(row, z[column] > 6, minlength=len(toxic))
    grade = severity_grades(toxic, marked, n_words, grades)
    weights, thresholds = _maximise(row, column, len(names), grade, grades)
    solid = np.flatnonzero(weights)
    return OrdinalModel(dict(zip(names[solid].tolist(), weights[solid].tolist())), thresholds.tolist())


def _maximise(row: np.ndarray, column: np.ndarray, n_features: int, grade: np.ndarray, grades: int,
              steps: int = 400, l1: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of highest likelihood less ``l1`` times the weights' sum, by scaled gradient steps."""
    n = len(grade)
    reached = grade[:, None] >= np.arange(1, grades + 1)[None, :]
    share = np.clip(reached.mean(axis=0), 1 / n, 1 - 1 / n)
    weights, thresholds = np.zeros(n_features), np.log((1 - share) / share)
    seen_w, seen_t = np.full(n_features, 1e-8), np.full(grades, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, weights[column], minlength=n)
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -40, 40)))
        # P(grade = k) is the difference of neighbouring cumulative links.
        padded = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        slope = np.hstack([np.zeros((n, 1)), above * (1 - above), np.zeros((n, 1))])
        at = np.arange(n)
        p = np.maximum(padded[at, grade] - padded[at, grade + 1], 1e-12)
        lower, upper = slope[at, grade] / p, slope[at, grade + 1] / p
        d_score = (lower - upper) / n
        d_thresholds = np.array([(upper[grade == k - 1].sum() - lower[grade == k].sum()) / n for k in range(1, grades + 1)])
        d_weights = np.bincount(column, d_score[row], minlength=n_features)
        seen_w, seen_t = seen_w + d_weights**2, seen_t + d_thresholds**2
        rate = 0.3 / np.sqrt(seen_w)
        weights += rate * d_weights
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * l1, 0)
        thresholds = np.maximum.accumulate(thresholds + 0.3 / np.sqrt(seen_t) * d_thresholds + 1e-6 * np.arange(grades))
    return weights, thresholds


def score(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Rows of ``documents`` with ``expected_severity`` (0 to the highest grade)
    and ``is_toxic``: grade 1 or more is likelier than grade 0.

    Whole texts are scored.  NULL and empty texts have no features and count as
    not toxic.  Input columns of the two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("expected_severity", "is_toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = shared.value.weights, {}
        for part in slices(batches, "text"):
            scores = np.zeros(part.num_rows)
            for i, text in enumerate(part.column("text").to_pylist()):
                hits: set[int] = set()
                for word in _words(text):
                    found = known.get(word)
                    if found is None:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        found = known[word] = tuple(code for code in word_features(word) if code in weights)
                    if found:
                        hits.update(found)
                scores[i] = sum(weights[code] for code in sorted(hits))
            above = shared.value.at_least(scores)
            likely = above[:, 0] > 0.5 if above.shape[1] else np.zeros(len(scores), bool)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(above.sum(axis=1)), pa.array(likely)],
                                             [*part.schema.names, "expected_severity", "is_toxic"])

    return kept.mapInArrow(run, with_fields(kept.schema, "expected_severity double, is_toxic boolean"))
