"""Approximate nearest neighbours with multiprobe p-stable hashing.

Each table hashes a vector by six random projections cut into steps of equal
width.  Close vectors mostly share a bucket or lie in one next to it, so a
query also visits neighbouring buckets, the likeliest first.  What the tables
find is merged and ranked by exact distance.  The width follows from distances
between neighbours in the table, and a query that finds too few goes on to
wider buckets and in the end to all vectors.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.llm.saved import saved

TABLES, PROJECTIONS, PROBES = 12, 6, 120
#: The width of a step, in distances to the last neighbour wanted, which is
#: measured for so many vectors; nine in ten of these have it nearer.
WIDTH, MEASURED = 1.5, 64
#: A query with too few neighbours tries steps wider by these factors.
WIDER = (1, 4, 16)
#: Queries are sent to the tasks in blocks of so many.
QUERY_BLOCK = 4_096

_STEPS = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))


class StableHashes:
    """Random projections for all tables.  ``width`` is in units of distance."""

    def __init__(self, dimensions: int, width: float, tables: int = TABLES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.width, self.tables = width, tables
        self.axes = rng.normal(size=(dimensions, tables * PROJECTIONS))
        self.shift = rng.uniform(0, width, tables * PROJECTIONS)
        self.mixers = rng.integers(1, 2**62, PROJECTIONS) | 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Vector by table by projection, in steps."""
        return ((vectors @ self.axes + self.shift) / self.width).reshape(-1, self.tables, PROJECTIONS)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return (np.floor(self.places(vectors)).astype(np.int64) * self.mixers).sum(axis=2)

    def probes(self, vectors: np.ndarray, most: int = PROBES) -> np.ndarray:
        """The buckets to visit, vector by table by probe, in order of the
        estimated chance that a neighbour is there: the nearer a query lies to
        the borders it would have to cross, the better."""
        places = self.places(vectors)
        low = np.floor(places)
        part = places - low
        cost = (part**2) @ (_STEPS == -1).T.astype(float) + ((1 - part)**2) @ (_STEPS == 1).T.astype(float)
        best = np.argsort(cost, axis=2, kind="stable")[:, :, :most]
        return ((low.astype(np.int64)[:, :, None, :] + _STEPS[best]) * self.mixers).sum(axis=3)


def _vectors(column: pa.Array | pa.ChunkedArray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a column, and their rows: those of the right size
    with finite components, not all zero."""
    sized = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    # Null components become NaN.
    vectors = pc.list_flatten(column.filter(sized)).to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return np.flatnonzero(sized.to_numpy(zero_copy_only=False))[good], vectors[good]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, width: float | None = None) -> DataFrame:
    """For each row of ``queries`` the ``k`` nearest rows of ``vectors`` found,
    both with ``vec_id`` and ``embedding``; other columns are ignored.  There
    are fewer than ``k`` only if the table has no more.  ``width`` is that of
    the hash steps, by default measured.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    Euclidean distance), ties to the smaller ``vec_id``.  A vector is not its
    own neighbour.  Vectors that are null, all zero, of another length than
    most, or hold null or non-finite components take no part.  Each task keeps
    only its own ``k`` best for a query, so many equal vectors do no harm.
    """
    spark = vectors.sparkSession
    wanted = lambda df: df.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors, queries = wanted(vectors), wanted(queries)
    size = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if size and size.n > 0:
        width = width or measured_width(vectors, size.n, k)
        blocks = -(-queries.count() // QUERY_BLOCK)
        for b in range(blocks):
            block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow().combine_chunks()
            if block.num_rows:
                rows, own = _vectors(block["embedding"], size.n)
                ids = block["vec_id"].to_numpy()[rows]
                for hashes in [*(StableHashes(size.n, width * factor) for factor in WIDER), None]:
                    hits = saved(_search(vectors, hashes, ids, own, k))
                    found = found.union(hits)
                    done = hits.distinct().groupBy("query_id").count().where(F.col("count") >= k).select("query_id").toArrow()
                    short = ~np.isin(ids, done["query_id"].to_numpy())
                    ids, own = ids[short], own[short]
                    if not len(ids):
                        break
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def measured_width(vectors: DataFrame, dimensions: int, k: int) -> float:
    """A step width that fits the distances of vectors to their ``k``-th
    neighbour, measured for a few vectors among all."""
    some = vectors.where(F.size("embedding") == dimensions).orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).toArrow()
    some = some.combine_chunks()
    rows, own = _vectors(some["embedding"], dimensions)
    nearest = F.slice(F.array_sort(F.collect_list("score")), 1, k)
    last = _search(vectors, None, some["vec_id"].to_numpy()[rows], own, k).where("score > 0").groupBy("query_id").agg(
        F.element_at(nearest, -1).alias("last")).toArrow()["last"].to_numpy()
    return WIDTH * float(np.quantile(last, 0.9)) if len(last) else WIDTH


def _search(vectors: DataFrame, hashes: StableHashes | None, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each task's batches for every query, among
    those in the buckets it visits, or among all without ``hashes``."""
    sent = vectors.sparkSession.sparkContext.broadcast((hashes, ids, queries))

    def run(batches):
        hashes, ids, queries = sent.value
        for batch in batches:
            rows, own = _vectors(batch.column(1), queries.shape[1])
            if not len(rows) or not len(ids):
                continue
            names = batch.column(0).to_numpy()[rows]
            if hashes:
                buckets = hashes.buckets(own)
                order = np.argsort(buckets, axis=0, kind="stable")
                lists = [buckets[order[:, t], t] for t in range(hashes.tables)]
            out = []
            for name, query in zip(ids, queries):
                near = np.full(len(own), hashes is None)
                if hashes:
                    probes = hashes.probes(query[None])[0]
                    for t in range(hashes.tables):
                        first, last = (np.searchsorted(lists[t], probes[t], side) for side in ("left", "right"))
                        for a, b in zip(first[first < last], last[first < last]):
                            near[order[a:b, t]] = True
                near = np.flatnonzero(near & (names != name))
                distance = np.sqrt(((own[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((names[near], distance))[:k]
                out.append((np.full(len(best), name), names[near[best]], distance[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all ``embeddings``."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
