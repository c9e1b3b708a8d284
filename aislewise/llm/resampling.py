"""Draw the documents that resemble a target collection (importance resampling).

Texts are compared by hashed word runs.  A run's hash is the CRC-32 of its
bytes, and no run is ever put together to get it: each text is scanned once,
with one space before each word, and the running CRC at every word's end is
stored.  A CRC is linear over GF(2), so the CRC of any run follows from the
running CRCs at its two ends: shift the first by the run's length, as if zero
bytes had followed, and it cancels out of the second.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.saved import saved
from aislewise.llm.words import PUNCTUATION, lower_ascii, text_blocks
from aislewise.operators.ranking import number_rows

#: The reversed CRC-32 polynomial.
POLYNOMIAL = 0xEDB88320
ONES = np.uint32(0xFFFFFFFF)
SPACE = 0x20

SEGMENT = "ids array<long>, sizes array<long>, crcs binary, lengths binary"


def _byte_table() -> np.ndarray:
    """What each byte value adds to a CRC."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


BYTES = _byte_table()


def step(crc: np.ndarray, byte) -> np.ndarray:
    """The running CRC after one more byte."""
    return BYTES[(crc ^ byte) & np.uint32(255)] ^ (crc >> np.uint32(8))


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (tables[0][crc & np.uint32(255)] ^ tables[1][(crc >> np.uint32(8)) & np.uint32(255)]
            ^ tables[2][(crc >> np.uint32(16)) & np.uint32(255)] ^ tables[3][crc >> np.uint32(24)])


def _zero_tables() -> list[np.ndarray]:
    """For each power of two, look-up tables for a shift by so many zero bytes."""
    values = np.arange(256, dtype=np.uint32)
    one = np.stack([step(values << np.uint32(8 * k), np.uint32(0)) for k in range(4)])
    tables = [one]
    while len(tables) < 40:
        tables.append(np.stack([_apply(tables[-1], row) for row in tables[-1]]))
    return tables


ZEROS = _zero_tables()


def shift(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The running CRCs after ``count`` more zero bytes each."""
    crc, bit = crc.copy(), 0
    while (left := count >> bit).any():
        rows = np.flatnonzero(left & 1)
        crc[rows] = _apply(ZEROS[bit], crc[rows])
        bit += 1
    return crc


def running_crcs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CRC of ``data`` up to each place in ``at``, from a register of 0.

    The bytes are laid out in rows of equal length that advance side by side;
    what comes before a row is then shifted in.  Zero bytes in front change
    nothing, so they fill up the first row."""
    width = max(1, math.isqrt(len(data)))
    lanes = -(-len(data) // width)
    front = lanes * width - len(data)
    table = np.concatenate([np.zeros(front, np.uint8), data]).reshape(lanes, width).T.astype(np.uint32)
    own = np.empty((width + 1, lanes), np.uint32)
    own[0] = 0
    for k in range(width):
        own[k + 1] = step(own[k], table[k])
    before = np.zeros(lanes + 1, np.uint32)
    for k in range(lanes):
        before[k + 1] = shift(before[k:k + 1], np.array([width]))[0] ^ own[width, k]
    lane, place = np.divmod(at + front, width)
    return shift(before[lane], place) ^ np.append(own, np.zeros((width + 1, 1), np.uint32), axis=1)[place, lane]


def scan(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan a block of lower-case texts.  Returns the number of words of each,
    and for each text its start followed by the ends of its words: the running
    CRCs there, and the bytes of the word that ends there."""
    inside = ~PUNCTUATION[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    kept = np.flatnonzero(inside)
    word = np.cumsum(begins[kept])  # from 1
    clean = np.full(len(kept) + (word[-1] if len(word) else 0), SPACE, np.uint8)
    clean[np.arange(len(kept)) + word] = data[kept]
    starts = np.flatnonzero(begins)
    lengths = np.bincount(word, minlength=1)[1:]
    before = np.searchsorted(starts, offsets)
    sizes = np.diff(before)
    ends = np.concatenate([[0], np.cumsum(lengths + 1)])
    # A text's entries: where it starts, then each of its words' ends.
    entry = np.arange(len(lengths) + len(sizes)) - np.repeat(np.arange(len(sizes)), sizes + 1)
    first = np.cumsum(sizes + 1) - sizes - 1
    own = np.concatenate([[0], lengths])[entry]
    own[first] = 0
    return sizes, running_crcs(clean, ends[entry]), own


def run_crcs(sizes: np.ndarray, crcs: np.ndarray, lengths: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 of every run of ``words`` words, joined by single spaces,
    and the number of the text that holds it."""
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    left = np.flatnonzero(text[:-words] == text[words:])
    end = np.cumsum(lengths.astype(np.int64) + 1)
    start = step(crcs[left], np.uint32(SPACE)) ^ ONES
    return crcs[left + words] ^ shift(start, end[left + words] - end[left] - 1) ^ ONES, text[left]


def scanned(texts: DataFrame) -> DataFrame:
    """Running CRCs of whole texts (``id``, ``text``), a few megabytes a row."""

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                sizes, crcs, lengths = scan(lower_ascii(data), offsets)
                small = lengths.astype(np.min_scalar_type(int(lengths.max(initial=0))))
                yield pa.RecordBatch.from_pydict({
                    "ids": [batch.column(0)[first:last].to_pylist()], "sizes": [sizes.tolist()],
                    "crcs": [crcs.tobytes()], "lengths": [small.tobytes()]})

    return texts.mapInArrow(run, SEGMENT)


def _segment(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    crcs = np.frombuffer(row["crcs"], np.uint32)
    lengths = np.frombuffer(row["lengths"], f"u{len(row['lengths']) // max(1, len(crcs))}" if len(crcs) else "u1")
    return np.array(row["sizes"], np.int64), crcs, lengths


def bucket_counts(segments: DataFrame, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket.  A task sends one row a bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for n in range(shortest, longest + 1):
                    total += np.bincount(run_crcs(*_segment(row), n)[0] % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in segments.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, the log of how much more often the target uses it than
    the corpus, in thousandths; one is added to every count."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((int(b) + 1) * (s + buckets) / ((int(a) + 1) * (t + buckets))))
                     for a, b in zip(corpus, target)], np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 1, longest: int = 1,
                      buckets: int = 10_000, least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) of at least
    ``least_words`` words, without replacement, those more often whose runs of
    ``shortest`` to ``longest`` words are typical of ``target`` (``text``).

    Words are runs of ASCII letters and digits, A to Z in lower case, and of
    non-ASCII characters.  Returns a row for each document: ``doc_id``,
    ``n_words``, ``n_features`` (its runs, repeats counted), ``weight`` (mean
    gain of their buckets), ``score`` (the weight plus Gumbel noise that
    depends on ``seed`` and ``doc_id`` alone, so that the highest scores are
    a weighted draw) and ``rank`` (1, 2, 3 ... by score, then ``doc_id``; null
    if not drawn).

    A null or empty text has no runs and weight 0.  Repeated rows are
    documents of their own with equal scores.  An empty target, or an empty
    table, is no error.
    """
    rows = saved(scanned(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))))
    wanted = scanned(target.select(F.lit(0).cast("long"), F.col("text").cast("string")))
    gains = bucket_gains(bucket_counts(rows, shortest, longest, buckets), bucket_counts(wanted, shortest, longest, buckets))

    def weigh(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes, crcs, lengths = _segment(row)
                count, total = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
                for n in range(shortest, longest + 1):
                    crc, text = run_crcs(sizes, crcs, lengths, n)
                    count += np.bincount(text, minlength=len(sizes))
                    total += np.bincount(text, gains[crc % np.uint32(buckets)], len(sizes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(sizes), pa.array(count), pa.array(total // np.maximum(count, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = saved(rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    place = number_rows(scored, [F.desc(fit), F.desc("score"), F.col("doc_id")], "place")
    return place.select("doc_id", "n_words", "n_features", "weight", "score",
                        F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of all ``documents``, drawn by their likeness to the ``benchmark`` texts."""
    drawn = importance_sample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
