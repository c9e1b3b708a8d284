"""Remove passages that an earlier document already holds.

Texts are paths in a De Bruijn graph: every run of ``length`` words is an edge
between the runs that overlap it.  Edges that several documents use are
repeated text.  Most of these lie on long paths without branches, whose edges
all occur in the same documents, so such a path is looked up once, not edge by
edge.

1. Each edge has a seed, the smallest of its five-word runs.  Seeds of more than
   one document are marked in a bitmap; other edges can't be repeated and are
   not shuffled at all.
2. For each repeated seed we find the first document that uses it, and whether
   the text around it is the same wherever it occurs.  If so, no path branches
   there, and its edges occur wherever the seed does.
3. Only edges at branching seeds are counted one by one.
4. Documents are cut into unbranched paths and single edges, which are joined
   with their first document, and turned back into spans of words.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.saved import saved
from aislewise.llm.words import BLANKS, mix, text_blocks, word_hashes

SEED_WORDS = 5
#: Bits of a bitmap (16 MB).  It only spares rows the way to a join: with more
#: values than bits more rows take it, and the result is the same.
MARKS = 2**27


def _rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words of a block."""
    total = np.full(max(0, len(hashes) - length + 1), length, np.uint64)
    for k in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - length + 1 + k]
    return mix(total)


class Edges:
    """The edges of a block of texts: ``edge`` and ``seed`` hashes, ``text``
    (the text's row), ``place`` (its first word's number in the text), and
    ``spot`` (the seed's place in the block)."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, length: int):
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.flatnonzero(owner[:max(0, len(hashes) - length + 1)] == owner[length - 1:])
        self.hashes, self.bounds, self.reach = hashes, bounds, length - min(SEED_WORDS, length)
        seeds = _rolling(hashes, min(SEED_WORDS, length))
        best, self.spot = seeds[at], at.copy()
        for k in range(1, self.reach + 1):
            less = seeds[at + k] < best
            best[less], self.spot[less] = seeds[at[less] + k], at[less] + k
        self.text, self.edge, self.seed = owner[at], _rolling(hashes, length)[at], best
        self.place = at - bounds[self.text]

    def around(self, rows: np.ndarray) -> np.ndarray:
        """A hash of all words that edges with these rows' seeds reach, and one
        more on either side; places beyond the text count as one word."""
        spot, first, last = self.spot[rows], self.bounds[self.text[rows]], self.bounds[self.text[rows] + 1]
        total = np.zeros(len(rows), np.uint64)
        for k in range(-self.reach - 1, self.reach + SEED_WORDS + 1):
            inside = (spot + k >= first) & (spot + k < last)
            total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, self.hashes[np.where(inside, spot + k, 0)], 1)
        return mix(total)


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray, Edges]]:
    """For each block of a batch (id, text): its first row, its ids, its edges."""
    ids = batch.column(0).to_numpy()
    for first, last, data, offsets in text_blocks(batch.column(1)):
        hashes, bounds = word_hashes(data, offsets, BLANKS)
        yield first, ids[first:last], Edges(hashes, bounds, length)


def marked(values: DataFrame) -> np.ndarray:
    """A bitmap in which the numbers in the only column are marked."""
    at = F.pmod(F.col(values.columns[0]), F.lit(MARKS)) + 1  # buckets count from 1 and hold 32,768 values from 1 on
    rows = values.groupBy(F.bitmap_bucket_number(at).alias("k")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    marks = np.zeros((MARKS // 32_768, 4096), np.uint8)
    for k, bits in zip(rows["k"].to_pylist(), rows["bits"]):
        marks[k - 1] = np.frombuffer(bits.as_py(), np.uint8)
    return marks.ravel()


def is_marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values.astype(np.int64) & (MARKS - 1)
    return (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def repeated_seeds(docs: DataFrame, length: int) -> DataFrame:
    """The seeds that more than one document holds."""

    def run(batches):
        for batch in batches:
            for _, _, edges in _blocks(batch, length):
                order = np.argsort(edges.seed, kind="stable")
                seed, text = edges.seed[order], edges.text[order]
                first = np.flatnonzero(np.append(True, seed[1:] != seed[:-1])[:len(seed)])
                last = np.append(first[1:], len(seed))[:len(first)] - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed[first].view(np.int64)), pa.array(1 + (text[first] != text[last]))], ["seed", "documents"])

    return docs.mapInArrow(run, "seed long, documents long").groupBy("seed").agg(
        F.sum("documents").alias("n")).where("n > 1").select("seed")


def traced_seeds(docs: DataFrame, length: int, common) -> DataFrame:
    """The seeds of more than one document: ``key``, ``first_doc`` (the
    smallest id) and ``branches`` (whether the text around them differs).
    ``common`` is the broadcast bitmap of repeated seeds."""

    def run(batches):
        for batch in batches:
            for _, ids, edges in _blocks(batch, length):
                rows = np.flatnonzero(np.append(True, np.diff(edges.spot) > 0)[:len(edges.spot)])
                rows = rows[is_marked(common.value, edges.seed[rows])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edges.seed[rows].view(np.int64)), pa.array(ids[edges.text[rows]]),
                     pa.array(edges.around(rows).view(np.int64))], ["key", "doc_id", "around"])

    return _repeated(docs.mapInArrow(run, "key long, doc_id long, around long"),
                     (F.min("around") != F.max("around")).alias("branches"))


def _repeated(rows: DataFrame, *more: Column) -> DataFrame:
    """The keys of more than one document, with the first."""
    return (rows.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), *more)
            .where("first_doc < last_doc").drop("last_doc"))


def single_edges(docs: DataFrame, length: int, branching) -> DataFrame:
    """The repeated edges at ``branching`` seeds: ``key``, ``first_doc``."""

    def run(batches):
        for batch in batches:
            for _, ids, edges in _blocks(batch, length):
                used = is_marked(branching.value, edges.seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edges.edge[used].view(np.int64)), pa.array(ids[edges.text[used]])], ["key", "doc_id"])

    return _repeated(docs.mapInArrow(run, "key long, doc_id long"))


def pieces(docs: DataFrame, length: int, common, branching) -> DataFrame:
    """Documents cut into unbranched paths and single edges of possibly
    repeated text: ``key`` (a path's first seed, or the edge), ``doc_id``,
    ``text_key``, and the words from ``start`` up to ``end``."""

    def run(batches):
        for batch in batches:
            for first, ids, edges in _blocks(batch, length):
                used = np.flatnonzero(is_marked(common.value, edges.seed))
                if not len(used):
                    continue
                single = is_marked(branching.value, edges.seed[used])
                new = np.append(True, (np.diff(used) > 1) | (np.diff(edges.text[used]) > 0) | single[1:] | single[:-1])
                heads = np.flatnonzero(new)
                head, tail = used[heads], used[np.append(heads[1:], len(used)) - 1]
                key = np.where(single[heads], edges.edge[head], edges.seed[head])
                held, text = np.unique(edges.text[head], return_inverse=True)
                keys = np.array([text_key(batch.column(1)[first + int(t)].as_py()) for t in held])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[held[text]]), pa.array(keys[text]),
                     pa.array(edges.place[head]), pa.array(edges.place[tail] + length)],
                    ["key", "doc_id", "text_key", "start", "end"])

    return docs.mapInArrow(run, "key long, doc_id long, text_key long, start long, end long")


def text_key(text: str) -> int:
    """Tells apart texts that share an id, in two bytes."""
    return zlib.crc32(text.encode()) >> 16


def repeated_spans(docs: DataFrame, length: int = 13) -> DataFrame:
    """The words of ``docs`` (``doc_id``, ``text``) that lie in a run of
    ``length`` words which a document with a smaller id holds too:
    ``doc_id``, ``text_key``, ``start``, ``end`` (word numbers), ``source``
    (the first document with that passage).  Spans may overlap."""
    context = docs.sparkSession.sparkContext
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = context.broadcast(marked(repeated_seeds(texts, length)))
    seeds = saved(traced_seeds(texts, length, common))
    branching = context.broadcast(marked(seeds.where("branches").select("key")))
    firsts = seeds.where("not branches").select("key", "first_doc").union(single_edges(texts, length, branching))
    return pieces(texts, length, common, branching).join(firsts, "key").where("first_doc < doc_id").select(
        "doc_id", "text_key", "start", "end", F.col("first_doc").alias("source"))


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove from each of ``docs`` (``doc_id``, ``text``; other columns are
    ignored) the words of passages that an earlier document holds.

    Words are what spaces and the control characters 9 to 13 leave between
    them.  A word goes if some run of ``length`` words that covers it also
    occurs in a document with a smaller ``doc_id``; all is judged on the texts
    as given, so the order of the work doesn't matter.  Returns a row for each
    row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    words left, joined by single spaces.

    A null text has no words, a text of fewer than ``length`` loses none.
    Rows with the same id never take words from each other, and a row without
    an id neither takes nor loses any.
    """
    return _cleaned(docs, length, lambda words: b" ".join(words).decode(), "text")


def _cleaned(docs: DataFrame, length: int, show, name: str) -> DataFrame:
    """``show`` makes the column ``name`` of the words that are left.  Only
    texts that may lose words are shuffled to their spans."""
    context = docs.sparkSession.sparkContext
    spans = saved(repeated_spans(docs, length).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc_id", "of"))
    losers = context.broadcast(marked(spans.select("of")))

    def split(batches):
        for batch in batches:
            ids = batch.column(0)
            may_lose = is_marked(losers.value, ids.fill_null(0).to_numpy())
            counts, shown, texts, keys = [], [], [], []
            for text, later in zip(batch.column(1), may_lose):
                text = text.as_py() or ""
                words = [] if later else text.encode().split()
                counts.append(len(words))
                shown.append(None if later else show(words))
                texts.append(text if later else None)
                keys.append(text_key(text) if later else None)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(shown, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "text_key", "n_words", name, "whole"])

    def finish(batches):
        for batch in batches:
            counts, removed, shown = batch.column(1).to_pylist(), [], batch.column(2).to_pylist()
            for i, (text, spans) in enumerate(zip(batch.column(3), batch.column(4))):
                removed.append(0)
                if text.is_valid:
                    words = text.as_py().encode().split()
                    kept = np.ones(len(words), bool)
                    for span in spans.as_py() or ():
                        kept[span["start"]:span["end"]] = False
                    counts[i], removed[i] = len(words), int(len(words) - kept.sum())
                    shown[i] = show([words[k] for k in np.flatnonzero(kept)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(shown, pa.string())], ["doc_id", "n_words", "n_removed", name])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        split, f"doc_id long, text_key long, n_words long, {name} string, whole string")
    joined = rows.join(spans.withColumnRenamed("text_key", "key"), (F.col("doc_id") == F.col("of")) & (F.col("text_key") == F.col("key")), "left")
    return joined.select("doc_id", "n_words", name, "whole", "spans").mapInArrow(
        finish, f"doc_id long, n_words long, n_removed long, {name} string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all ``documents`` without passages of earlier ones, as a digest."""
    return _cleaned(spark.read.parquet(f"{sf_dir}/documents.parquet"), 13,
                    lambda words: hashlib.sha256(b" ".join(words)).hexdigest(), "kept_sha256")
