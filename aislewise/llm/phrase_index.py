"""Positional inverted index over documents, and benchmark decontamination.

The index is stored in segments of a few megabytes of text.  A segment lists,
for each term, the positions at which it occurs.  Looking up a phrase starts
from its rarest term in the segment and keeps the places at which the other
terms stand at their own offsets: exactly there for phrase matches, or up to a
few words off for proximity matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.saved import saved
from aislewise.llm.words import PUNCTUATION, lower_ascii, text_blocks, word_hashes

#: Positions left free between two documents of a segment, more than any
#: permitted slack, so that no match runs from one into the next.
GAP = 64
#: Test texts are looked up in blocks of about this size, each sent to all
#: tasks; a larger test set takes more blocks, not more memory.
ITEM_BLOCK_BYTES = 8_000_000

SEGMENT = ("rows array<long>, ids array<long>, sizes array<long>, "
           "terms binary, counts binary, positions binary")


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Index ``docs`` (``doc_id``, ``text``), one row per segment.  With a
    sorted ``vocabulary`` of term hashes only those terms are stored, which is
    all that look-ups of known texts need."""

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(2)):
                hashes, bounds = word_hashes(lower_ascii(data), offsets, PUNCTUATION)
                sizes = np.diff(bounds)
                place = np.arange(len(hashes)) + np.repeat(np.arange(last - first) * GAP, sizes)
                if vocabulary is not None:
                    near = np.searchsorted(vocabulary, hashes).clip(max=max(len(vocabulary) - 1, 0))
                    known = vocabulary[near] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                    hashes, place = hashes[known], place[known]
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes[order], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "rows": [batch.column(0)[first:last].to_pylist()], "ids": [batch.column(1)[first:last].to_pylist()],
                    "sizes": [sizes.tolist()], "terms": [terms.tobytes()],
                    "counts": [counts.astype(np.int32).tobytes()], "positions": [place[order].astype(np.int32).tobytes()]})

    return docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), F.col("text").cast("string")
                       ).mapInArrow(run, SEGMENT)


def phrases(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words of each text (all its words, if fewer):
    the text's number, the run's size, and its term hashes, padded with 0."""
    owner, size, terms = [], [], []
    for first, last, data, offsets in text_blocks(texts):
        hashes, bounds = word_hashes(lower_ascii(data), offsets, PUNCTUATION)
        for i in range(last - first):
            own = hashes[bounds[i]:bounds[i + 1]]
            if len(own):
                n = min(length, len(own))
                table = np.zeros((len(own) - n + 1, length), np.uint64)
                table[:, :n] = np.lib.stride_tricks.sliding_window_view(own, n)
                owner.append(np.full(len(table), first + i))
                size.append(np.full(len(table), n))
                terms.append(table)
    if not owner:
        return np.zeros(0, int), np.zeros(0, int), np.zeros((0, length), np.uint64)
    return np.concatenate(owner), np.concatenate(size), np.concatenate(terms)


def match(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, size: np.ndarray, wanted: np.ndarray,
          slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Find phrases in one segment: the phrases' numbers and start positions."""
    if not len(terms) or not len(wanted):
        return np.zeros(0, int), np.zeros(0, int)
    width = int(positions.max()) + 2 * GAP + wanted.shape[1]
    listed = np.repeat(np.arange(len(terms)), counts) * width + positions + GAP  # ascending
    begins = np.cumsum(counts) - counts
    place = np.searchsorted(terms, wanted).clip(max=len(terms) - 1)
    used = np.arange(wanted.shape[1]) < size[:, None]
    alive = np.flatnonzero(((terms[place] == wanted) | ~used).all(1))
    place, used = place[alive], used[alive]
    # The rarest term's list gives the first candidates, then the next rarest
    # thins them out, and so on.
    order = np.argsort(np.where(used, counts[place], np.iinfo(np.int64).max), axis=1, kind="stable")
    if not len(alive):
        return np.zeros(0, int), np.zeros(0, int)
    rarest = place[np.arange(len(alive)), order[:, 0]]
    n = counts[rarest].astype(np.int64)
    phrase = np.repeat(np.arange(len(alive)), n)
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = positions[begins[rarest][phrase] + inner] - order[phrase, 0]
    for k in range(1, wanted.shape[1]):
        if not len(phrase):
            break
        offset = order[phrase, k]
        key = place[phrase, offset] * width + start + offset + GAP
        low = np.searchsorted(listed, key - slack)
        found = (low < len(listed)) & (listed[low.clip(max=len(listed) - 1)] <= key + slack)
        good = found | ~used[phrase, offset]
        phrase, start = phrase[good], start[good]
    return alive[phrase], start


def look_up(index: DataFrame, names: list[str], texts: pa.Array, length: int, slack: int = 0) -> DataFrame:
    """All places where a run of ``length`` words of a text occurs: ``row``,
    ``item_id``, ``start``, ``end`` (word numbers in the document), with
    overlapping places of one text joined."""
    owner, size, wanted = phrases(texts, length)
    sent = index.sparkSession.sparkContext.broadcast((names, owner, size, wanted))

    def run(batches):
        names, owner, size, wanted = sent.value
        for batch in batches:
            for segment in batch.to_pylist():
                found, start = match(np.frombuffer(segment["terms"], np.uint64), np.frombuffer(segment["counts"], np.int32).astype(np.int64),
                                     np.frombuffer(segment["positions"], np.int32).astype(np.int64), size, wanted, slack)
                if not len(found):
                    continue
                begins = np.cumsum([0, *segment["sizes"][:-1]]) + np.arange(len(segment["sizes"])) * GAP
                doc = np.searchsorted(begins, np.maximum(start, 0), side="right") - 1
                end = np.minimum(start + size[found], begins[doc] + np.array(segment["sizes"])[doc])
                start, item = np.maximum(start, begins[doc]), owner[found]
                order = np.lexsort((start, item, doc))
                doc, item, start, end = doc[order], item[order], start[order], end[order]
                new = np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
                                | (start[1:] > np.maximum.accumulate(end)[:-1]))
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_pydict({
                    "row": np.array(segment["rows"])[doc[first]], "item_id": [names[i] for i in item[first]],
                    "start": start[first] - begins[doc[first]], "end": np.maximum.reduceat(end, first) - begins[doc[first]]})

    return index.mapInArrow(run, "row long, item_id string, start long, end long")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, length: int = 13, share: float = 0.05) -> DataFrame:
    """Find the benchmark passages that documents hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of ASCII letters and
    digits (in lower case) and non-ASCII characters.  A document's word is hit
    if it lies in an occurrence of ``length`` consecutive words of an item, or
    of a whole shorter item.

    Returns for each row of ``docs``: ``row`` (its number in the index),
    ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted distinct item ids as
    text) and ``contaminated`` (whether words are hit, and at least ``share``
    of all).  Null and empty texts have no words.  Items with a null id or
    without words match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // ITEM_BLOCK_BYTES)
    tests = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) for i in range(blocks)]
    vocabulary = None
    if blocks <= 1:
        texts = items.toArrow()
        vocabulary = np.unique(phrases(texts["text"], 1)[2])
    index = saved(build_index(docs, vocabulary))
    hits = spark.createDataFrame([], "row long, item_id string, start long, end long")
    for test in tests:
        table = test.toArrow()
        hits = hits.union(look_up(index, table["item_id"].to_pylist(), table["text"], length))
    span = F.array_sort(F.collect_list(F.struct("start", "end")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, x: F.struct(F.greatest(done["end"], x["end"]).alias("end"),
                                 (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["start"]))).alias("n")),
        lambda done: done["n"])
    found = hits.groupBy("row").agg(span.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")).select(
        "row", covered.alias("n_hit"), "items")
    rows = index.select(F.explode(F.arrays_zip("rows", "ids", "sizes")).alias("d")).select(
        F.col("d.rows").alias("row"), F.col("d.ids").alias("doc_id"), F.col("d.sizes").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(found, "row", "left").select(
        "row", "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(share) - F.lit(1e-6))).alias("contaminated"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table, with a digest of the items found."""
    found = contaminated_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                   spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
