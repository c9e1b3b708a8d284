"""Pack token sequences of documents into as few fixed-size sequences as possible.

Only the number of pieces of each length matters for the plan, and there are
no more lengths than tokens in a sequence.  So the driver gets one histogram,
whatever the size of the corpus, and solves the configuration linear program
over it: a configuration is a set of lengths that fits a sequence, and each
length must be covered as often as it occurs.  Multiplicative weights raise the
price of lengths that are covered least; a knapsack table finds the most
valuable configurations at these prices.  The fractional counts are rounded
down, what is left is planned again, and a best fit places the last few pieces.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.saved import saved
from aislewise.llm.tokens import text_encoder, tokenizer_path


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode each text, add the end id, and cut it only if it is longer than
    ``capacity``: a row for each piece with its place, length and checksum."""

    def run(batches):
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, piece, start, length, crc = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encoder.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    ids.append(doc_id)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_contents(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The knapsack table: for each space the highest total price of lengths
    that fit, and the length to take first (0: none)."""
    value, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        options = price[1:space + 1] + value[space - 1::-1][:space]
        k = int(options.argmax())
        if options[k] > 0:
            value[space], first[space] = options[k], k + 1
    return value, first


def configurations(counts: np.ndarray, capacity: int, rounds: int = 60, step: float = 0.1) -> dict[tuple[int, ...], float]:
    """Approximate the linear program: configurations and how often to use each."""
    lengths = np.flatnonzero(counts)
    weight, used = np.ones(len(counts)), {}
    for _ in range(rounds):
        price = np.zeros(capacity + 1)
        price[lengths] = lengths / capacity * weight[lengths]
        value, first = best_contents(price, capacity)
        worth = price[lengths] + value[capacity - lengths]
        added = np.zeros(len(counts))
        for length in lengths[worth >= (1 - step) * worth.max()]:
            chosen, space = [int(length)], capacity - length
            while first[space]:
                chosen.append(int(first[space]))
                space -= first[space]
            kinds, times = np.unique(chosen, return_counts=True)
            # Add as much as raises no length's coverage by more than a step.
            amount = float(((step * counts[kinds] - added[kinds]) / times).min())
            if amount > 0:
                added[kinds] += amount * times
                key = tuple(sorted(chosen, reverse=True))
                used[key] = used.get(key, 0.0) + amount
        weight *= np.exp(-added / np.maximum(counts, 1))
    covered = np.zeros(len(counts))
    for key, amount in used.items():
        np.add.at(covered, list(key), amount)
    most = float((covered[lengths] / counts[lengths]).max())
    return {key: amount / most for key, amount in used.items()}


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Place pieces from long to short, each where the least space is left."""
    spaces: list[tuple[int, int]] = []
    contents: list[list[int]] = []
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(int(counts[length])):
            k = bisect.bisect_left(spaces, (length, -1))
            if k == len(spaces):
                contents.append([])
                space, place = capacity, len(contents) - 1
            else:
                space, place = spaces.pop(k)
            contents[place].append(length)
            if space > length:
                bisect.insort(spaces, (space - length, place))
    return [tuple(c) for c in contents]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations with whole numbers of uses that hold exactly ``counts[n]``
    pieces of each length ``n``."""
    rest, plan = counts.astype(np.int64).copy(), []
    if len(rest) > capacity and rest[capacity]:
        plan.append(((capacity,), int(rest[capacity])))
        rest[capacity] = 0
    while rest.sum() > 4 * capacity:
        before = rest.sum()
        for key, amount in sorted(configurations(rest, capacity).items(), key=lambda x: -x[1]):
            kinds, times = np.unique(key, return_counts=True)
            uses = min(int(amount), int((rest[kinds] // times).min()))
            if uses:
                rest[kinds] -= uses * times
                plan.append((key, uses))
        if rest.sum() > 0.9 * before:
            break
    return plan + [(key, 1) for key in best_fit(rest, capacity)]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into sequences.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).  A null or
    empty text is one piece of the end id alone; a repeated row is packed
    again; no rows give no sequences.  Other columns are ignored.
    """
    pieces = saved(saved(token_pieces(docs, tokenizer, capacity, end_id))
                   .repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece")
                   .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row.length] = row["count"]
    parts = {r.part: r.n for r in pieces.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before = np.zeros(max(parts, default=0) + 2, np.int64)
    for k, n in parts.items():
        before[k + 1] = n
    before, shorter = np.cumsum(before), np.cumsum(counts) - counts

    # Each place of a configuration takes the next pieces of its length.
    taken, sequence, slots = shorter.copy(), 0, []
    for key, uses in plan_sequences(counts, capacity):
        offset = 0
        for length in key:
            slots.append((taken[length], sequence, offset))
            taken[length] += uses
            offset += length
        sequence += uses
    slots = np.array(sorted(slots), np.int64).reshape(-1, 3)
    sent = docs.sparkSession.sparkContext.broadcast((before, slots))

    def place(batches):
        before, slots = sent.value
        for batch in batches:
            at = batch.column(5).to_numpy()
            rank = before[at >> 33] + (at & (2**33 - 1))
            slot = slots[np.searchsorted(slots[:, 0], rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 1] + rank - slot[:, 0]), pa.array(slot[:, 2])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return pieces.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
