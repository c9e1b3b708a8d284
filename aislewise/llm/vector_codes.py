"""Compress vectors to short codes: product quantisation in exact integers.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  The codebooks are found by Lloyd's
iteration.  Most parts keep their entry from one round to the next, and bounds
show which: for each part we store its entry, an upper bound for the distance
to it, the next few entries in order of distance with lower bounds, and one
outer bound for all the others.  When entries move, the bounds are widened by
as much.  A part is measured again only where the bounds overlap, against the
listed entries if the outer bound still holds, else against all; these
measurements are exact integers, so rounding never decides.  How many entries
are listed follows from how many were needed in the round before.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.saved import saved

#: A component x becomes the integer floor(SCALE * x).
SCALE = 4096
#: Larger integers would overflow the sums of squares.
LARGEST = 2**29
#: Vectors stored in one row of the working table.
BLOCK = 4096
#: How far, in proportion, bounds must be apart to count as apart.
SLACK = 1e-9


class Bounds:
    """The state of ``n`` parts: ``entry`` and ``upper`` (n), ``listed`` (n, b)
    and ``lower`` (n, b + 1), whose last column is the outer bound."""

    def __init__(self, entry, upper, listed, lower):
        self.entry, self.upper, self.listed, self.lower = entry, upper, listed, lower

    @classmethod
    def measured(cls, parts: np.ndarray, codebook: np.ndarray, b: int) -> "Bounds":
        """Measure against every entry; of equal distances the lower entry wins."""
        squares = ((parts[:, None, :] - codebook[None]) ** 2).sum(axis=2)
        order = np.argsort(squares, axis=1, kind="stable")
        distance = np.sqrt(np.take_along_axis(squares, order, axis=1).astype(float))
        beyond = distance[:, b + 1] if b + 1 < len(codebook) else np.full(len(parts), np.inf)
        return cls(order[:, 0].astype(np.uint8), distance[:, 0], order[:, 1:b + 1].astype(np.uint8),
                   np.column_stack([distance[:, 1:b + 1], beyond]))

    def moved(self, parts: np.ndarray, codebook: np.ndarray, shift: np.ndarray, b: int) -> int:
        """Follow entries that moved by ``shift``, and list ``b`` entries from
        now on.  Returns how many listed entries had to be looked at, at most."""
        self.upper = self.upper + shift[self.entry]
        lower = self.lower - np.column_stack([shift[self.listed], np.full(len(parts), shift.max())])
        # Each bound now holds for its entry and all after it.
        self.lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
        open_ = np.flatnonzero(self._overlap(self.lower[:, 0]))
        own = codebook[self.entry[open_]]
        self.upper[open_] = np.sqrt(((parts[open_] - own) ** 2).sum(axis=1).astype(float))
        needed = self._overlap(self.lower.T, open_).sum(axis=0)
        width = self.listed.shape[1]
        inner, outer = open_[(needed > 0) & (needed <= width)], open_[needed > width]
        if len(inner):
            near = np.sort(np.column_stack([self.entry[inner], self.listed[inner]]), axis=1)
            squares = ((parts[inner][:, None, :] - codebook[near]) ** 2).sum(axis=2)
            order = np.argsort(squares, axis=1, kind="stable")
            near, distance = np.take_along_axis(near, order, axis=1), np.sqrt(np.take_along_axis(squares, order, axis=1).astype(float))
            self.entry[inner], self.upper[inner] = near[:, 0], distance[:, 0]
            self.listed[inner], self.lower[inner, :-1] = near[:, 1:], distance[:, 1:]
        if b < width:
            self.lower = np.column_stack([self.lower[:, :b], self.lower[:, b:].min(axis=1)])
            self.listed = self.listed[:, :b].copy()
        if len(outer):
            new = Bounds.measured(parts[outer], codebook, self.listed.shape[1])
            self.entry[outer], self.upper[outer] = new.entry, new.upper
            self.listed[outer], self.lower[outer] = new.listed, new.lower
        return int(needed[needed <= width].max(initial=0))

    def _overlap(self, lower: np.ndarray, rows=slice(None)) -> np.ndarray:
        upper = self.upper[rows]
        return upper + SLACK * (1 + upper) >= lower[..., rows]

    def pack(self) -> list[bytes]:
        return [np.ascontiguousarray(x).tobytes() for x in (self.entry, self.upper, self.listed, self.lower)]

    @classmethod
    def unpack(cls, entry: bytes, upper: bytes, listed: bytes, lower: bytes) -> "Bounds":
        n = len(entry)
        return cls(np.frombuffer(entry, np.uint8).copy(), np.frombuffer(upper).copy(),
                   np.frombuffer(listed, np.uint8).reshape(n, -1).copy(), np.frombuffer(lower).reshape(n, -1).copy())


STATE = "entry binary, upper binary, listed binary, lower binary, needed int"


def integer_blocks(vectors: DataFrame, size: int, keep: list[str]) -> DataFrame:
    """The usable vectors as integers, thousands in a row, with the columns
    ``keep`` as arrays."""

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.filter(pc.fill_null(pc.equal(pc.list_value_length(table["embedding"]), size), False))
            for first in range(0, len(table), BLOCK):
                rows = table.slice(first, BLOCK)
                values = pc.list_flatten(rows["embedding"]).to_numpy().astype(float).reshape(-1, size) * SCALE
                good = (np.abs(values) < LARGEST).all(axis=1)  # null components have become NaN
                if good.any():
                    rows = rows.filter(pa.array(good)).combine_chunks()
                    ends = pa.array([0, len(rows)], pa.int32())
                    lists = [pa.ListArray.from_arrays(ends, rows[c].combine_chunks()) for c in keep]
                    numbers = np.floor(values[good]).astype(np.int32).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([numbers], pa.binary()), *lists], ["numbers", *keep])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("embedding", *keep).mapInArrow(
        run, ", ".join(["numbers binary", *(f"`{c}` array<{kinds[c]}>" for c in keep)]))


def _parts(numbers: bytes, size: int, parts: int) -> np.ndarray:
    """Part by part: an array (parts, vectors, components)."""
    table = np.frombuffer(numbers, np.int32).astype(np.int64).reshape(-1, parts, size // parts)
    return table.transpose(1, 0, 2)


def assign(blocks: DataFrame, codebooks: np.ndarray, before: np.ndarray | None, b: int, keep: list[str]) -> DataFrame:
    """Give every part its nearest entry.  ``before`` holds the codebooks that
    the stored bounds belong to; without it, everything is measured."""
    size = codebooks.shape[0] * codebooks.shape[2]
    shift = None if before is None else np.sqrt(((codebooks - before) ** 2).sum(axis=2).astype(float))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row, states, needed = batch.slice(i, 1), [], 0
                parts = _parts(row["numbers"][0].as_py(), size, len(codebooks))
                packed = None if before is None else [
                    np.frombuffer(row[c][0].as_py(), np.uint8).reshape(len(codebooks), -1) for c in ("entry", "upper", "listed", "lower")]
                for p, own in enumerate(parts):
                    if packed is None:
                        state = Bounds.measured(own, codebooks[p], b)
                    else:
                        state = Bounds.unpack(*(x[p].tobytes() for x in packed))
                        needed = max(needed, state.moved(own, codebooks[p], shift[p], b))
                    states.append(state.pack())
                yield pa.RecordBatch.from_arrays(
                    [row[c] for c in ("numbers", *keep)] + [pa.array([b"".join(s)], pa.binary()) for s in zip(*states)]
                    + [pa.array([needed], pa.int32())], ["numbers", *keep, "entry", "upper", "listed", "lower", "needed"])

    kinds = ", ".join(f"`{c}` {t}" for c, t in blocks.dtypes if c in ("numbers", *keep))
    return blocks.mapInArrow(run, f"{kinds}, {STATE}")


def means(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """New codebooks: each entry the rounded-down mean of its parts.  Tasks
    send sums, one row for each entry; unused entries stay."""
    count, entries, width = codebooks.shape

    def run(batches):
        total = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            for numbers, entry in zip(batch["numbers"], batch["entry"]):
                parts = _parts(numbers.as_py(), count * width, count)
                for p, own in enumerate(np.frombuffer(entry.as_py(), np.uint8).reshape(count, -1)):
                    order = np.argsort(own, kind="stable")
                    used, first = np.unique(own[order], return_index=True)
                    total[p, used, :width] += np.add.reduceat(parts[p][order], first, axis=0)
                    total[p, used, width] += np.bincount(own)[used]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = assigned.select("numbers", "entry").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    table = np.zeros(count * entries * (width + 1), np.int64)
    for row in sums.collect():  # as many rows as the codebooks have numbers
        table[row.place] = row.total
    table = table.reshape(count, entries, width + 1)
    n = table[:, :, width:]
    return np.where(n > 0, table[:, :, :width] // np.maximum(n, 1), codebooks)


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                 keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes for all ``vectors`` (``vec_id``, ``embedding``), and the codebooks.

    The codes have ``vec_id``, the columns named in ``keep``, ``code`` (two hex
    digits for each part's entry) and ``error`` (the squared distance between
    the integer vector and its entries).  The codebooks are an array (part,
    entry, component); they start from the vectors with the smallest ids.

    Left out are vectors that are null, of another length than most, or hold
    a component that is null, not finite or beyond 131,071 either way.
    Repeated rows each get their code; with fewer vectors than ``entries``,
    the codebooks are as short; without any vector both results are empty.
    """
    whole = vectors.where("embedding is not null and vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), *keep)
    x = F.col("embedding")
    sound = whole.where(F.forall(x, lambda v: F.coalesce(F.abs(v * SCALE) < LARGEST, F.lit(False)) & ~F.isnan(v)) & (F.size(x) > 0))
    common = sound.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        kinds = ", ".join(f"`{c}` {t}" for c, t in whole.dtypes if c != "embedding")
        return vectors.sparkSession.createDataFrame([], f"{kinds}, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    if common.n % parts:
        raise ValueError(f"vectors of {common.n} components can't be cut into {parts} equal parts")
    first = sound.where(F.size(x) == common.n).orderBy("vec_id", "embedding").limit(entries).collect()
    books = np.floor(np.array([r.embedding for r in first]) * SCALE).astype(np.int64)
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2)
    keep = ["vec_id", *keep]
    state, before = saved(integer_blocks(whole, common.n, keep)), None
    most, least = max(1, entries // 4), max(1, entries // 8)
    b = min(most, len(first) - 1)
    for _ in range(rounds):
        state = saved(assign(state, books, before, b, keep))
        if before is not None:
            b = min(b, max(least, state.agg(F.max("needed")).first()[0]))
        before, books = books, means(state, books)
    return _coded(assign(state, books, before, b, keep), books, keep), books


def _coded(assigned: DataFrame, books: np.ndarray, keep: list[str]) -> DataFrame:
    """One row for each vector."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                entry = np.frombuffer(batch["entry"][i].as_py(), np.uint8).reshape(len(books), -1)
                parts = _parts(batch["numbers"][i].as_py(), books.shape[0] * books.shape[2], len(books))
                error = sum(((own - book[e]) ** 2).sum(axis=1) for own, book, e in zip(parts, books, entry))
                digits = entry.T.tobytes().hex()
                width = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [batch[c][i].values for c in keep]
                    + [pa.array([digits[k:k + width] for k in range(0, len(digits), width)]), pa.array(error)],
                    [*keep, "code", "error"])

    kinds = {c: t.removeprefix("array<").removesuffix(">") for c, t in assigned.dtypes}
    return assigned.select("numbers", "entry", *keep).mapInArrow(
        run, ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", code string, error long")


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of eight parts for all ``embeddings``, with the error of each
    vector and of all vectors with its label."""
    codes, books = vector_codes(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), keep=("label",))
    codes = saved(codes)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
