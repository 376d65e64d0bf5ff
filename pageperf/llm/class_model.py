"""Scores of texts under a class-based bigram language model.

``P(word | word before) = P(class | class before) * P(word | class)``.
Exchange clustering starts from the most frequent words: in turn, words move
to the class in which their neighbours are likeliest.  Then every word of the
training texts gets its class in the same way, from all of its neighbours.
Words never seen form one more class, and the end of a text another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageperf.llm.text import slices, words
from pageperf.session import stage

END = np.uint64(0xE0D0E0D0E0D0E0D)
SMOOTHING = 0.1


@dataclass
class ClassModel:
    """Frequent tokens (ascending hashes) with counts and classes, and how classes follow each other."""

    tokens: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    in_class: np.ndarray
    n_tokens: int
    n_distinct: int

    def base(self) -> float:
        """What a token's smoothed count is divided by without classes."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text's followed by END, and the offset of each text."""
    hashes, bounds = words(column)
    return np.insert(hashes >> np.uint64(1), bounds[1:], END), bounds + np.arange(len(bounds))


def places(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where ascending ``known`` holds each token, or -1.

    Tokens are hashes and so spread evenly: their leading bits tell nearly where
    they stand, and few steps are left from there.
    """
    if not len(known):
        return np.full(len(tokens), -1)
    bits = len(known).bit_length() + 1
    shift = np.uint64(64 - bits)
    first = np.concatenate([[0], np.cumsum(np.bincount((known >> shift).view(np.int64), minlength=1 << bits))])
    at = first[tokens >> shift]
    ended = np.append(known, np.uint64(2**64 - 1))
    ahead = np.flatnonzero(ended[at] < tokens)
    while len(ahead):
        at[ahead] += 1
        ahead = ahead[ended[at[ahead]] < tokens[ahead]]
    return np.where((ended[at] == tokens) & (at < len(known)), at, -1)


def token_counts(training: DataFrame) -> DataFrame:
    """``token`` and its number in all training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, n = np.unique(tokens_of(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])

    return training.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def neighbours(training: DataFrame, known: np.ndarray, core: np.ndarray) -> np.ndarray:
    """How often each token of ``known`` follows and precedes each of ``core`` (``known`` x twice ``core``)."""
    shared = training.sparkSession.sparkContext.broadcast((known, core))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, core = shared.value
        for part in slices(batches, "text"):
            tokens, offsets = tokens_of(part.column("text"))
            a, c = places(tokens, known), places(tokens, core)
            inside = np.ones(len(tokens), bool)
            inside[offsets[:-1]] = False  # nothing stands before a text's first token
            at = np.flatnonzero(inside)
            follows = at[(a[at] >= 0) & (c[at - 1] >= 0)]
            precedes = at[(a[at - 1] >= 0) & (c[at] >= 0)]
            width = 2 * len(core)
            cells, n = np.unique(np.concatenate([a[follows] * width + c[follows - 1], a[precedes - 1] * width + len(core) + c[precedes]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    cells = training.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    out = np.zeros(len(known) * 2 * len(core), np.float32)
    for chunk in cells.to_batches():
        out[chunk["cell"].to_numpy()] = chunk["n"].to_numpy()
    return out.reshape(len(known), -1)


def exchange(beside: np.ndarray, core: np.ndarray, n_classes: int, sweeps: int = 20) -> np.ndarray:
    """Class of each word, from its counts beside the core words (``core``: their rows).

    A sweep offers half of the words, chosen at random, the class under which
    the classes beside them are likeliest.
    """
    rng = np.random.default_rng(5)
    label = np.arange(len(beside)) % n_classes
    for sweep in range(sweeps):
        to_class = np.zeros((len(core), n_classes), np.float32)
        to_class[np.arange(len(core)), label[core]] = 1
        sides = np.hstack([beside[:, :len(core)] @ to_class, beside[:, len(core):] @ to_class])
        totals = np.zeros((n_classes, 2 * n_classes))
        np.add.at(totals, label, sides)
        totals += 0.5
        size = totals.sum(axis=1, keepdims=True)
        beside_class = totals.sum(axis=0, keepdims=True)
        # Log-likelihood of a word's neighbours in each class, less what they have in any.
        gain = sides @ np.log(totals / size / beside_class * totals.sum()).T
        best = gain.argmax(axis=1)
        moved = (best != label) & (rng.random(len(label)) < (0.5 if sweep < sweeps - 1 else 1))
        if not moved.any():
            break
        label = np.where(moved, best, label)
    return label


SIDES = "token long, cells array<short>, n array<int>"


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``, as sums over larger batches leave fewer rows."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)


def slots(hashes: np.ndarray, at: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each token, ``at`` where ``tokens`` holds it, and the hashes these numbers stand for."""
    others, number = np.unique(hashes[at < 0], return_inverse=True)
    out = at.copy()
    out[at < 0] = len(tokens) + number
    return out, np.concatenate([tokens, others])


def packed(names: np.ndarray, slot: np.ndarray, cells: np.ndarray, n: np.ndarray | None, width: int) -> pa.RecordBatch:
    """One row for each token ``names[slot]``, with its different cells (under ``width``) and their counts."""
    if n is None:
        keys, sums = np.unique(slot * width + cells, return_counts=True)
    else:
        keys, place = np.unique(slot * width + cells, return_inverse=True)
        sums = np.bincount(place, n, len(keys))
    own = keys // width
    first = np.flatnonzero(np.diff(own, prepend=-1))
    bounds = pa.array(np.append(first, len(keys)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in ((keys % width).astype(np.int16), sums.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(names[own[first]].view(np.int64)), *lists], ["token", "cells", "n"])


def rare_pairs(training: DataFrame, tokens: np.ndarray) -> DataFrame:
    """Every occurrence of a token that isn't in ``tokens``, with those to its ``left`` (NULL at a text's start) and ``right``.

    Neighbours in ``tokens`` are given by their place there, as ``-1 - place``.
    """
    shared = training.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, offsets = tokens_of(part.column("text"))
            place = places(found, shared.value)
            code = np.where(place >= 0, -1 - place, found.view(np.int64))
            at = np.flatnonzero(place < 0)
            left = pa.array(code[at - 1], mask=np.isin(at, offsets[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(found[at].view(np.int64)), left, pa.array(code[at + 1])], ["token", "left", "right"])

    return stage(training.select("text").mapInArrow(run, "token long, left long, right long"), "pairs")


def beside_classes(training: DataFrame, tokens: np.ndarray, classes: np.ndarray, pairs: DataFrame, rest: DataFrame | None, k: int) -> DataFrame:
    """How often each class stands before (cells under ``k``) and after each token of the training texts.

    Classes of ``tokens`` are looked up in tasks, those of all others by a join
    of their ``pairs`` with ``rest``.  Neighbours without a class (-1, or no
    ``rest``) don't count.
    """
    shared = training.sparkSession.sparkContext.broadcast((tokens, classes))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, offsets = tokens_of(part.column("text"))
            at = places(found, shared.value[0])
            label = labels_at(at, shared.value[1])
            left, right = before(label, offsets, k), np.append(label[1:], -1)
            right[offsets[1:] - 1] = -1  # nothing stands after a text's end
            slot, names = slots(found, at, shared.value[0])
            yield packed(names, np.concatenate([slot[left >= 0], slot[right >= 0]]), np.concatenate([left[left >= 0], right[right >= 0] + k]), None, 2 * k)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, 500_000):
            label = batch["class"].to_numpy().astype(np.int64)
            inside = batch["left"].is_valid().to_numpy(zero_copy_only=False)
            code = np.concatenate([batch["left"].drop_null().to_numpy(), batch["right"].to_numpy()])
            slot, names = slots(code.view(np.uint64), np.where(code < 0, -1 - code, -1), shared.value[0])
            yield packed(names, slot, np.concatenate([label[inside] + k, label]), None, 2 * k)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the last token so far, which may go on in the next batch
        for batch in gathered(batches, 50_000):
            rows = sum_rows(batch if last is None else pa.concat_batches([last, batch]), 2 * k)
            yield rows.slice(0, rows.num_rows - 1)
            last = rows.slice(rows.num_rows - 1)
        if last is not None:
            yield last

    sides = training.select("text").mapInArrow(known, SIDES)
    if rest is not None:
        sides = sides.union(pairs.join(rest.select("token", "class"), "token").select("left", "right", "class").mapInArrow(joined, SIDES))
    return stage(sides.repartition("token").sortWithinPartitions("token").mapInArrow(summed, SIDES), "sides")


def transitions(training: DataFrame, tokens: np.ndarray, classes: np.ndarray, pairs: DataFrame, rest: DataFrame, k: int) -> np.ndarray:
    """How often each class follows each other one in the training texts (``k`` x ``k``, the class before first)."""
    shared = training.sparkSession.sparkContext.broadcast((tokens, classes))
    schema = "left long, right long, token long, n long"

    def counted(totals: np.ndarray) -> pa.RecordBatch:
        cells = np.flatnonzero(totals)
        return pa.RecordBatch.from_arrays(
            [pa.array(cells // k), pa.array(cells % k), pa.nulls(len(cells), pa.int64()), pa.array(totals[cells])], ["left", "right", "token", "n"])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(k * k, np.int64)
        for part in slices(batches, "text"):
            found, offsets = tokens_of(part.column("text"))
            label = labels_at(places(found, shared.value[0]), shared.value[1])
            left = before(label, offsets, k)
            totals += np.bincount((left * k + label)[(left >= 0) & (label >= 0)], minlength=k * k)
        yield counted(totals)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(k * k, np.int64)
        for batch in gathered(batches, 500_000):
            own = batch["class"].to_numpy().astype(np.int64)
            # Before a text's first token stands the class of ends.  A rare token to the left counts this pair itself.
            start = batch["left"].is_null().to_numpy(zero_copy_only=False)
            left, right = batch["left"].fill_null(0).to_numpy(), batch["right"].to_numpy()
            left_class = np.where(start, k - 1, labels_at(np.where(left < 0, -1 - left, -1), shared.value[1]))
            right_class = labels_at(np.where(right < 0, -1 - right, -1), shared.value[1])
            totals += np.bincount((left_class * k + own)[left_class >= 0], minlength=k * k)
            totals += np.bincount((own * k + right_class)[right_class >= 0], minlength=k * k)
            both = right_class < 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[both]), pa.nulls(both.sum(), pa.int64()), pa.array(right[both]), pa.array(np.ones(both.sum(), np.int64))],
                ["left", "right", "token", "n"])
        yield counted(totals)

    labelled = rest.select("token", "class")
    steps = training.select("text").mapInArrow(known, schema).union(pairs.join(labelled, "token").select("left", "right", "class").mapInArrow(rare, schema))
    out = np.zeros((k, k))
    sums = steps.join(labelled, "token", "left").groupBy("left", F.coalesce("right", "class").alias("right")).agg(F.sum("n"))
    for left, right, n in sums.collect():
        out[left, right] = n
    return out


def labels_at(at: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Classes of tokens by their places in the model; -1 where it doesn't hold them."""
    return np.where(at >= 0, classes[at], -1) if len(classes) else np.full(len(at), -1)


def sum_rows(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """``packed`` rows in the order of their tokens, with those of the same token added up."""
    _, cells, n = flat(rows)
    tokens = rows["token"].to_numpy()
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    slot = np.repeat(np.cumsum(new) - 1, pc.list_value_length(rows["cells"]).to_numpy())
    return packed(tokens[new], slot, cells, n, width)


def flat(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token, cell and count of every cell of ``packed`` rows."""
    cells, n = pc.list_flatten(rows["cells"]), pc.list_flatten(rows["n"])
    sizes = pc.list_value_length(rows["cells"]).to_numpy()
    return np.repeat(rows["token"].to_numpy(), sizes), cells.to_numpy().astype(np.int64), n.to_numpy()


def class_totals(sides: DataFrame, tokens: np.ndarray, classes: np.ndarray, rest: DataFrame | None, k: int) -> np.ndarray:
    """Sums of ``sides`` over the tokens of each class (``k`` x twice ``k``)."""
    shared = sides.sparkSession.sparkContext.broadcast((tokens, classes))
    if rest is None:
        sides = sides.withColumn("class", F.lit(-1))
    else:
        sides = sides.join(rest.select("token", "class"), "token", "left").withColumn("class", F.coalesce("class", F.lit(-1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(2 * k * k)
        for batch in gathered(batches, 50_000):
            found, cells, n = flat(batch)
            at = places(found.view(np.uint64), shared.value[0])
            own = np.repeat(batch["class"].to_numpy(), pc.list_value_length(batch["cells"]).to_numpy()).astype(np.int64)
            label = np.where(at >= 0, labels_at(at, shared.value[1]), own)
            out += np.bincount((label * 2 * k + cells)[label >= 0], n[label >= 0], len(out))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out))), pa.array(out)], ["cell", "n"])

    out = np.zeros(2 * k * k)
    for cell, n in sides.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out.reshape(k, 2 * k)


def assigned(sides: DataFrame, totals: np.ndarray, k: int) -> DataFrame:
    """``token`` and the ``class`` in which its neighbours are likeliest; ends keep theirs."""
    smooth = totals[:k - 2] + 0.5
    gain = np.log(smooth / smooth.sum(axis=1, keepdims=True) / smooth.sum(axis=0, keepdims=True) * smooth.sum()).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, 10_000):
            _, cells, n = flat(batch)
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["cells"]).to_numpy())
            counts = np.bincount(row * 2 * k + cells, n, batch.num_rows * 2 * k).reshape(-1, 2 * k)
            best = (counts @ gain).argmax(axis=1)
            best[batch["token"].to_numpy().view(np.uint64) == END] = k - 1
            yield pa.RecordBatch.from_arrays([batch["token"], pa.array(best.astype(np.int16))], ["token", "class"])

    return sides.select("token", "cells", "n").mapInArrow(run, "token long, class short")


def before(label: np.ndarray, offsets: np.ndarray, n_classes: int) -> np.ndarray:
    """Class before each token; before a text's first stands the class of ends."""
    out = np.concatenate([[n_classes - 1], label[:-1]])[:len(label)]
    out[offsets[:-1]] = n_classes - 1
    return out


def fit(training: DataFrame, n_classes: int = 64, max_clustered: int = 16_384, max_core: int = 512, min_share: float = 2e-7,
        sweeps: int = 2) -> tuple[ClassModel, DataFrame]:
    """Learn from all texts of ``training``; returns the model and the counts and classes of the tokens it leaves out.

    The model holds tokens that make up ``min_share`` of all or more, so at
    most ``1 / min_share``.  Clustering starts with the ``max_clustered`` most
    frequent of them beside the ``max_core`` most frequent; each of the
    ``sweeps`` that follow then gives every token its class, from the second on
    by the classes of all tokens beside it.
    """
    k = n_classes + 2
    counts = stage(token_counts(training), "tokens")
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end of a text stays in the model even where texts are so long that it is rare.
    is_frequent = (F.col("n") >= max(1, min_share * n_tokens)) | (F.col("token") == int(END))
    frequent = counts.where(is_frequent).toArrow()
    tokens, n = frequent["token"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(tokens)
    tokens, n = tokens[order], n[order]
    by_count = np.lexsort([tokens, -n])
    by_count = by_count[tokens[by_count] != END]
    clustered = np.sort(by_count[:max_clustered])
    core = np.sort(by_count[:max_core])
    classes = np.full(len(tokens), -1)
    if len(clustered):
        beside = neighbours(training, tokens[clustered], tokens[core])
        classes[clustered] = exchange(beside, np.searchsorted(clustered, core), n_classes)
    classes[tokens == END] = k - 1
    pairs = rare_pairs(training, tokens)
    rest = None
    for _ in range(sweeps):
        sides = beside_classes(training, tokens, classes, pairs, rest, k)
        found = assigned(sides, class_totals(sides, tokens, classes, rest, k), k)
        labelled = stage(counts.join(found, "token", "left").withColumn("class", F.coalesce("class", F.lit(0).cast("short"))), "classes")
        known = labelled.where(is_frequent).select("token", "class").toArrow()
        classes[np.searchsorted(tokens, known["token"].to_numpy().view(np.uint64))] = known["class"].to_numpy()
        rest = labelled.where(~is_frequent)
    steps = transitions(training, tokens, classes, pairs, rest, k)
    in_class = steps.sum(axis=0)
    in_class[k - 2] += SMOOTHING  # words never seen
    return ClassModel(tokens, n, classes, steps, in_class, n_tokens, n_distinct), rest


def score(documents: DataFrame, model: ClassModel, rest: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text and its end: ``base_score``
    by smoothed word counts alone, ``score`` by the class model.  Tokens that
    the model doesn't hold are looked up in ``rest`` by a join.  A NULL text
    counts as empty and has its end as only token; repeated rows stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [c for c in documents.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    # Input columns travel as one, so that their names can't clash with those used here.
    named = documents.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        emitted = np.log10(m.counts / m.in_class[m.classes]) if len(m.tokens) else np.zeros(0)
        plain = np.log10((m.counts + SMOOTHING) / m.base())
        for part in slices(batches, "text"):
            found, offsets = tokens_of(part.column("text"))
            at = places(found, m.tokens)
            known = at >= 0
            label, class_score = np.full(len(found), -1, np.int16), np.zeros(len(found))
            label[known], class_score[known] = m.classes[at[known]], emitted[at[known]]
            base_score = np.full(len(found), -np.log10(m.base()))
            base_score[known] = plain[at[known]]
            first = offsets[:-1]
            missing = np.concatenate([[0], np.cumsum(~known)])[offsets].astype(np.int32)
            sums = [np.add.reduceat(x, first) for x in (known.astype(np.int64), base_score, class_score)] if len(first) else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in part.schema.names if c != "text"), pa.array(np.diff(offsets)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(missing), pa.array(found[~known].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(label))],
                [*(c for c in part.schema.names if c != "text"), "n_tokens", "n_known", "base_score", "score", "missing", "labels"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.steps)
        step = np.log10((m.steps + SMOOTHING) / (m.steps + SMOOTHING).sum(axis=1, keepdims=True))
        for batch in batches:
            label = pc.list_flatten(batch["labels"]).to_numpy().astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["labels"]).to_numpy())]).astype(np.int64)
            others = pc.list_flatten(batch["others"])
            n, own = (pc.struct_field(others, f).to_numpy(zero_copy_only=False) for f in ("n", "class"))
            gap = label < 0
            label[gap] = own
            class_score = step[before(label, offsets, k), label]
            class_score[gap] += np.log10(np.where(n > 0, n, SMOOTHING) / m.in_class[own])
            sums = np.add.reduceat(class_score, offsets[:-1]) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(batch["score"].to_numpy() + sums)], [*batch.schema.names[:-3], "score"])

    scores = "n_tokens long, n_known long, base_score double, score double"
    result, open_result = (T.StructType([named.schema["row"], *T.StructType.fromDDL(text)]) for text in (scores, f"{scores}, missing array<long>, labels array<short>"))
    scored = named.mapInArrow(run, open_result)
    scored = stage(scored.withColumn("at_row", F.monotonically_increasing_id()), "scored")
    looked_up = scored.select("at_row", F.posexplode("missing").alias("at", "token")).join(rest, "token", "left")
    unseen = F.lit(len(model.steps) - 2).cast("short")
    found = F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", unseen).alias("class"))
    more = looked_up.groupBy("at_row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"), F.array_sort(F.collect_list(found)).alias("others"))
    return scored.join(more, "at_row", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score", "labels", "others").mapInArrow(
            finish, result).select("row.*", "n_tokens", "n_known", "base_score", "score")
