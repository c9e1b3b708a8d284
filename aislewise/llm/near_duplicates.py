"""Near-duplicate documents by HyperMinHash sketches and exact comparison.

Two documents are near duplicates when the Jaccard similarity of their sets
of word runs (shingles) reaches a threshold.  The steps:

1. Every text becomes a sketch of 128 registers.  A shingle's hash picks a
   register; the register keeps the smallest remaining hash as its number of
   leading zeros and the 10 bits that follow.  Texts with equal sets are one
   class from here on, so thousands of exact copies cost as much as one text.
2. Bands of four registers put similar classes into common buckets.
3. Shingles that no other class in a bucket has can't be common to two texts.
   A class with too many of them is linked with nothing and leaves; the same
   count rules out most other pairs that are not similar enough.
4. In each bucket a few members, the hubs, are compared with all the others on
   the full shingle sets.  Members with the fewest shingles of their own come
   first: they are at the centre of a family, and links to them join nearly
   all of it.
5. Hubs that have met everybody leave the bucket, and new ones are taken, now
   many at a time, until each bucket holds a single component.  So no link that
   joins two components goes untested.  The few members still there take their
   shingle sets along, and only links between components leave a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.components import connected_components
from aislewise.llm.saved import saved
from aislewise.llm.words import BLANKS, lower_ascii, mix, runs, text_blocks, word_hashes

REGISTERS = 128
MANTISSA_BITS = 10
BAND_ROWS = 4
#: Hubs of a bucket in the first round, and in each round after it.
HUBS, NEXT_HUBS = 4, 4096
#: Rows with shingle sets that are taken up at once; each may need ten times its size.
STEP_ROWS = 2500
#: Bits of the bitmap that preselects texts for the exact comparison (8 MB).
MARKS = 2**26


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed word runs of every text in a column."""
    for first, last, data, offsets in text_blocks(column):
        hashes, bounds = word_hashes(lower_ascii(data), offsets, BLANKS)
        for i in range(last - first):
            yield np.unique(runs(hashes[bounds[i]:bounds[i + 1]], words))


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compress a shingle set to registers; 0 marks an empty one."""
    best = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(best, (shingles >> np.uint64(57)).astype(np.int64), shingles & np.uint64(2**57 - 1))
    filled = best < np.uint64(2**57)
    bits = np.where(filled, np.frexp(best.astype(np.float64))[1], 0).astype(np.int64)  # bit length
    zeros = 57 - bits
    below = np.maximum(bits - 1, 0)
    rest = np.where(filled, best, 0).astype(np.uint64) & ((np.uint64(1) << below.astype(np.uint64)) - np.uint64(1))
    shift = below - MANTISSA_BITS
    mantissa = np.where(shift >= 0, rest >> np.maximum(shift, 0).astype(np.uint64),
                        rest << np.maximum(-shift, 0).astype(np.uint64)).astype(np.int64)
    return np.where(filled, ((zeros + 1) << MANTISSA_BITS) + mantissa, 0).astype(np.uint16)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that tell a shingle set from all others."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()]).tobytes()


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: id, set size, 128-bit key of the set, registers."""

    def run(batches):
        for batch in batches:
            sizes, keys, regs = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                if len(s):
                    keys.append(set_key(s))
                    regs.append(registers(s).tobytes())
                else:
                    keys.append(None)
                    regs.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(regs, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, registers binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def fill_empty(table: np.ndarray) -> np.ndarray:
    """Let empty registers borrow from filled ones, the same way in every
    sketch, so that short texts agree on a band about as often as long ones
    of the same similarity."""
    own, out = table > 0, table.copy()
    for attempt in range(24):
        donor = np.random.default_rng(attempt).integers(0, REGISTERS, REGISTERS)
        out = np.where(out == 0, np.where(own[:, donor], table[:, donor], 0), out)
    for _ in range(REGISTERS - 1):
        if (out > 0).all():
            break
        out = np.where(out == 0, np.roll(out, -1, axis=1), out)
    return out


def band_keys(classes: DataFrame) -> DataFrame:
    """A row for each class (``key``, ``id``, ``registers``) and band, with its bucket."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            table = fill_empty(_matrix(batch.column(2))).astype(np.uint64)
            bands = REGISTERS // BAND_ROWS
            keys = np.empty((len(table), bands), np.uint64)
            for b in range(bands):
                key = np.full(len(table), b + 1, np.uint64)
                for k in range(BAND_ROWS):
                    key = mix(key * np.uint64(65_537) + table[:, b * BAND_ROWS + k])
                keys[:, b] = key
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), bands)),
                 pa.array(np.repeat(batch.column(1).to_numpy(), bands))], ["bucket", "key", "id"])

    return classes.select("key", "id", "registers").mapInArrow(run, "bucket long, key long, id long")


def _steps(batches) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few at a time."""
    for batch in batches:
        yield from (batch.slice(i, STEP_ROWS) for i in range(0, batch.num_rows, STEP_ROWS))


def _buckets(batches, hubs: int):
    """Walk through members ordered by bucket: the rows, where each bucket
    starts among them, and how many leading rows were seen before.  Only the
    hubs of the current bucket are held between batches."""
    head = None
    for batch in batches:
        if batch.num_rows:
            rows = batch if head is None else pa.concat_batches([head, batch])
            bucket = rows.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            yield rows, starts, 0 if head is None else head.num_rows
            head = rows.slice(starts[-1], hubs)


def _places(starts: np.ndarray, n: int) -> np.ndarray:
    """The place of each of ``n`` rows in its bucket, from 0."""
    return np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))


MEMBER = ["bucket", "key", "id", "n", "shared", "component"]


def _ordered(members: DataFrame, *more: str) -> DataFrame:
    """Members by bucket, those of the smallest components first, then those
    with the fewest shingles of their own, and otherwise in one order for all
    buckets, so that a family that shares many buckets meets the same few hubs
    in all of them."""
    return (members.repartition("bucket")
            .sortWithinPartitions("bucket", "weight", F.expr("(n - shared) / n"), F.xxhash64("key"), "key")
            .select(*MEMBER, *more))


def similar_sizes(n, shared, m, others, threshold: float):
    """Whether sets of ``n`` and ``m`` shingles, of which only ``shared`` and
    ``others`` occur anywhere else, can have enough in common."""
    return (1 + threshold) * np.minimum(shared, others) >= threshold * (n + m) - 1e-6


def hub_pairs(members: DataFrame, hubs: int, threshold: float) -> DataFrame:
    """Pair the first ``hubs`` members of each bucket with all after them,
    unless they are in one component or too different in size: the ids ``a``
    and ``b`` and the classes' keys ``x`` and ``y``."""

    def run(batches):
        for rows, starts, seen in _buckets(batches, hubs):
            _, key, id_, n, shared, component = (rows.column(i).to_numpy() for i in range(len(MEMBER)))
            place = _places(starts, len(key))
            for h in range(min(hubs, int(place.max()))):
                other = np.flatnonzero(place > h)
                other = other[other >= seen]
                hub = other - place[other] + h
                good = ((component[hub] != component[other])
                        & similar_sizes(n[hub], shared[hub], n[other], shared[other], threshold))
                if good.any():
                    one, two = hub[good], other[good]
                    swap = key[one] > key[two]
                    one, two = np.where(swap, two, one), np.where(swap, one, two)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (id_[one], id_[two], key[one], key[two])],
                                                     ["a", "b", "x", "y"])

    return _ordered(members).mapInArrow(run, "a long, b long, x long, y long").distinct()


def hub_links(members: DataFrame, sets: DataFrame, hubs: int, threshold: float) -> DataFrame:
    """Compare the first ``hubs`` members of each bucket with all after them on
    their shingle sets, and return links (``a``, ``b``) that join all
    components between which there are any."""
    percent = round(threshold * 10_000)

    def run(batches):
        for rows, starts, seen in _buckets(_steps(batches), hubs):
            _, _, id_, n, shared, component = (rows.column(i).to_numpy() for i in range(len(MEMBER)))
            component, links = component.copy(), []
            words = np.unique(np.frombuffer(b"".join(rows.column(len(MEMBER)).to_pylist()), np.uint64), return_inverse=True)[1]
            bounds, marked = np.append(0, np.cumsum(n)), np.zeros(len(words), bool)
            for first, last in zip(starts, np.append(starts[1:], len(n))):
                for hub in range(first, min(first + hubs, last - 1)):
                    after = max(hub + 1, seen)
                    other = after + np.flatnonzero(
                        (component[after:last] != component[hub])
                        & similar_sizes(n[hub], shared[hub], n[after:last], shared[after:last], threshold))
                    if not len(other):
                        continue
                    start, own = other[0], words[bounds[hub]:bounds[hub + 1]]
                    marked[own] = True
                    common = np.add.reduceat(marked[words[bounds[start]:bounds[last]]], bounds[start:last] - bounds[start],
                                             dtype=np.int64)[other - start]
                    marked[own] = False
                    linked = other[10_000 * common >= percent * (n[hub] + n[other] - common)]
                    joined, at = np.unique(component[linked], return_index=True)
                    links += [(id_[hub], id_[i]) for i in linked[at]]
                    here = component[first:last]
                    here[np.isin(here, joined)] = component[hub]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _ordered(members.join(sets.select("key", "shingles"), "key"), "shingles").mapInArrow(run, "a long, b long")


def unsettled(members: DataFrame, labels: DataFrame, hubs: int) -> DataFrame:
    """What is left to compare: the members after the hubs, in buckets where
    these still belong to several components by the new ``labels``."""

    def run(batches):
        for rows, starts, seen in _buckets(batches, hubs):
            place = _places(starts, rows.num_rows)
            place[:seen] = 0
            yield rows.select(MEMBER[:-1]).filter(pa.array(place >= hubs))

    sizes = labels.groupBy("component").agg(F.count("*").alias("weight"))
    large = members.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > hubs)
    rest = (_ordered(members.join(large, "bucket", "left_semi")).mapInArrow(run, "bucket long, key long, id long, n long, shared long")
            .join(labels.join(sizes, "component").withColumnRenamed("node", "id"), "id", "left")
            .select(*MEMBER[:-1], F.coalesce("component", "id").alias("component"),
                    F.coalesce("weight", F.lit(1)).alias("weight")))
    return saved(mixed_buckets(rest))


def mixed_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component."""
    mixed = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return members.join(mixed, "bucket", "left_semi")


def mark_of(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(MARKS))


def marked_ids(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the hashes of all ``ids`` are marked.
    It spares most other texts the way to the join that picks the right ones."""
    marks = np.zeros(MARKS // 8, np.uint8)
    at = mark_of("id") + 1  # buckets count from 1 and hold 32,768 values from 1 on
    for row in ids.groupBy(F.bitmap_bucket_number(at).alias("k")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toLocalIterator():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        places = np.flatnonzero(bits) + (row.k - 1) * 32_768
        np.bitwise_or.at(marks, places >> 3, (1 << (places & 7)).astype(np.uint8))
    return marks


def is_marked(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each place ``at`` of a bitmap is marked."""
    return (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def class_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """The shingle sets of ``classes`` (``key``, ``id``): ``key``, size ``n``, ``shingles``."""

    def run(batches):
        marks = sent.value
        for batch in _steps(batches):
            batch = batch.filter(pa.array(is_marked(marks, batch.column(1).to_numpy())))
            sets = [s for s in shingle_sets(batch.column(0), words) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "n", "shingles"])

    sent = docs.sparkSession.sparkContext.broadcast(marked_ids(classes.select("id")))
    return (docs.select(F.col("text").cast("string"), mark_of("doc_id").alias("mark"))
            .mapInArrow(run, "set_key binary, n long, shingles binary")
            .select(F.xxhash64("set_key").alias("key"), "n", "shingles")
            .join(classes, "key", "left_semi").dropDuplicates(["key"]))


def shared_shingles(sets: DataFrame) -> DataFrame:
    """For each set its size ``n`` and how many of its shingles are also in another one (``shared``)."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):  # each set becomes hundreds of rows
                sizes = part.column(1).to_numpy()
                shingles = np.frombuffer(b"".join(part.column(2).to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(np.repeat(part.column(0).to_numpy(), sizes))],
                                                 ["shingle", "key"])

    own = (sets.select("key", "n", "shingles").mapInArrow(run, "shingle long, key long")
           .groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other")).where("key = other")
           .groupBy("key").agg(F.count("*").alias("own")))
    return sets.select("key", "n").join(own, "key", "left").select("key", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"))


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose full shingle sets reach the threshold."""
    percent = round(threshold * 10_000)

    def run(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                good.append(10_000 * common >= percent * (len(both) - common))
            kept = pa.array(good, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept)], ["a", "b"])

    side = lambda c: sets.select(F.col("key").alias(c), F.col("shingles").alias(f"s{c}"))
    return pairs.join(side("x"), "x").join(side("y"), "y").select("a", "b", "sx", "sy").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group the near duplicates among ``docs`` (``doc_id``, ``text``; other
    columns are ignored).

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest ``doc_id`` reachable over links,
    itself included) and ``kept`` (whether it is that document).  A document
    whose text is null, empty or blank is linked with nothing.  A repeated row
    gets the same result as the first; rows with a null id are left out.
    """
    docs = docs.where("doc_id is not null")
    rows = saved(sketches(docs, words))
    classes = saved(rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")))
    members = saved(mixed_buckets(band_keys(classes.withColumn("key", F.xxhash64("set_key"))).withColumn("component", F.col("id"))))
    sets = saved(class_sets(docs, members.select("key", "id").distinct(), words))
    able = shared_shingles(sets).where(F.col("shared") >= threshold * F.col("n") - 1e-6)
    members = saved(mixed_buckets(members.join(able, "key").withColumn("weight", F.lit(0).cast("long"))))
    labels, hubs = None, HUBS
    while not members.isEmpty():
        if labels is None:
            labels = connected_components(confirmed(hub_pairs(members, hubs, threshold), sets, threshold))
        else:
            links = saved(hub_links(members, sets, hubs, threshold))
            if not links.isEmpty():
                labels = connected_components(links.union(labels))
        members, hubs = unsettled(members, labels, hubs), NEXT_HUBS
    named = classes.select("set_key", "id")
    if labels is None:
        named = named.withColumnRenamed("id", "component")
    else:
        named = named.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
            "set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on runs of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, threshold=0.8)
