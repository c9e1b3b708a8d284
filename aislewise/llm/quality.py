"""A quality classifier learned from good texts and unlabelled ones.

Only good texts are known for certain; the rest of the web is a mixture.  The
classifier minimises the non-negative unbiased risk of positive-unlabelled
learning: the loss on unlabelled texts, less what the good ones among them are
expected to contribute, but never below zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.words import BLANKS, lower_ascii, text_blocks, word_hashes

#: At most so many texts of each kind are used for training.
MOST_EXAMPLES = 20_000

_CLASSES = np.zeros((13, 256))
for _k, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" ", b"\n\r", b".,", b"!?", b"#*$%&",
                             b"|<>{}[]\\^~_=+", b"\"'()-:;/", b"@", range(0, 9)]):
    _CLASSES[_k, list(_bytes)] = 1
FEATURES = 2 * (len(_CLASSES) + 6)


def text_features(column: pa.Array) -> np.ndarray:
    """Describe whole texts: shares of kinds of characters, word lengths,
    repetition of words and lines; each as it is and on a log scale."""
    out = np.zeros((len(column), len(_CLASSES) + 6))
    for first, last, data, offsets in text_blocks(column):
        hashes, bounds = word_hashes(lower_ascii(data), offsets, BLANKS)
        lines, line_bounds = word_hashes(data, offsets, _LINE_ENDS)
        for i in range(last - first):
            size = offsets[i + 1] - offsets[i]
            words, own = hashes[bounds[i]:bounds[i + 1]], lines[line_bounds[i]:line_bounds[i + 1]]
            if not len(words):
                continue
            row = out[first + i]
            row[:len(_CLASSES)] = _CLASSES @ np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256) / size
            _, counts = np.unique(words, return_counts=True)
            row[len(_CLASSES):] = (size / len(words) / 20, len(counts) / len(words), counts.max() / len(words),
                                   (words[1:] == words[:-1]).mean() if len(words) > 1 else 0,
                                   1 - len(np.unique(own)) / max(len(own), 1), np.log(len(words)) / 12)
    return np.concatenate([out, np.log(out + 1e-3) / 7 + 1], axis=1)


_LINE_ENDS = np.zeros(256, bool)
_LINE_ENDS[[10, 13]] = True


class QualityModel(NamedTuple):
    """One hidden layer; ``score`` is the estimated chance of a good text."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward((features - self.mean) / self.scale, self.hidden, self.output)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x, hidden, output):
    inner = np.maximum(np.c_[x, np.ones(len(x))] @ hidden, 0)
    return inner, np.c_[inner, np.ones(len(x))] @ output


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 32,
                            steps: int = 1_500, rate: float = 0.005, seed: int = 1) -> QualityModel:
    """Minimise ``prior * E+[l(1)] + max(0, Eu[l(0)] - prior * E+[l(0)])`` with
    the logistic loss, where ``prior`` is the share of good texts at large."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-2
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    params = [rng.normal(0, (2 / good.shape[1]) ** 0.5, (good.shape[1] + 1, units)), np.zeros(units + 1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), 512)], unlabelled[rng.integers(0, len(unlabelled), 1024)]
        x = np.concatenate([p, u])
        inner, out = _forward(x, *params)
        chance = _sigmoid(out)
        is_good = np.arange(len(x)) < len(p)
        rest = -np.log(1 - chance[~is_good] + 1e-9).mean() + prior * np.log(1 - chance[is_good] + 1e-9).mean()
        # Gradients with respect to the output, by part of the risk.
        as_good = np.where(is_good, prior * (chance - 1) / len(p), 0)
        as_bad = np.where(is_good, -prior * chance / len(p), chance / len(u))
        slope = as_good + as_bad if rest >= 0 else -as_bad
        back = np.outer(slope, params[1][:-1]) * (inner > 0)
        slopes = [np.c_[x, np.ones(len(x))].T @ back + 3e-3 * params[0], np.c_[inner, np.ones(len(x))].T @ slope]
        for param, grad, (m, v) in zip(params, slopes, moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            now = rate * (1 - step / steps) + 1e-5
            param -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, *params)


def _sample(ids: DataFrame, docs: DataFrame, most: int) -> np.ndarray:
    """Features of the texts of at most ``most`` of the ``ids``, picked by hash."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(text_features(batch.column(0))), pa.list_(pa.float64()))], ["x"])

    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    table = rows.mapInArrow(run, "x array<double>").toArrow()
    return np.array(table["x"].to_pylist(), float).reshape(-1, FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> QualityModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``quality``; 1 for good).  Documents labelled good are the positives, a
    sample of all documents is the unlabelled text.  The share of good texts is
    estimated from the labels.  Without any good text there is no model."""
    known = labels.where("quality is not null")
    counts = known.agg(F.avg(F.col("quality").cast("double")).alias("prior")).first()
    good = _sample(known.where("quality = 1"), docs, most)
    if not len(good):
        return None
    # The estimate stays off the ends, where the risk has no negative part.
    prior = min(max(counts.prior, 0.02), 0.98)
    return fit_positive_unlabelled(good, _sample(docs, docs, most), prior)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs`` (``doc_id``,
    ``text``; other columns are ignored).  Null and empty texts are scored
    like a text without words; without a model every score is 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = sent.value
        for batch in batches:
            scores = np.zeros(batch.num_rows) if model is None else model.score(text_features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str, cut: float = 0.3) -> DataFrame:
    """The quality of every text in ``documents``, learned from the labels
    outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))
