"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the characters of its
words, kept in sorted arrays of hashed character runs.  A text belongs to the
language under which it has the lowest cross-entropy per letter, and is
rejected if even that is far above what the language's own texts have.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
#: A text is rejected if its cross-entropy (in nats a character) exceeds the
#: language's by this much, plus so many standard errors of a text its length.
EXCESS, ERRORS = 1.5, 6.0
BLOCK_CHARACTERS = 1_000_000
#: Characters whose chances are held at once: a few hundred bytes for each.
STEP_CHARACTERS = 25_000
#: Words remembered by a task while it judges texts.
MOST_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x100000001B3)


def count_runs(docs: DataFrame) -> DataFrame:
    """Count the character runs in all texts of ``docs`` (``text``, ``lang``):
    for each character of a word, it and the up to three before it."""

    def run(batches):
        words: dict[str, Counter] = defaultdict(Counter)
        runs: dict[str, Counter] = defaultdict(Counter)

        def expand():
            for lang, counter in words.items():
                own = runs[lang]
                for word, n in counter.items():
                    word = f" {word} "
                    for end in range(2, len(word) + 1):
                        own[word[max(0, end - ORDER):end]] += n
            words.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                words[lang].update(_WORD.findall(text.as_py().lower()))
                if sum(map(len, words.values())) > 200_000:
                    expand()
        expand()
        for lang, counter in runs.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(counter), "run": list(counter),
                                              "n": list(counter.values())})

    known = docs.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    return known.mapInArrow(run, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _keys(codes: np.ndarray) -> np.ndarray:
    """The hash of each row of character codes."""
    keys = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        keys = keys * _BASE + column
    return keys


def run_codes(runs: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Counted runs (``run``, ``n``) by their length, as rows of character codes and counts."""
    found = defaultdict(list)
    for batch in runs.to_batches(max_chunksize=100_000):
        sizes = pc.utf8_length(batch["run"])
        for size in range(1, ORDER + 1):
            own = batch.filter(pc.equal(sizes, size))
            if own.num_rows:
                found[size].append((_codes(own["run"].to_pylist())[0].reshape(-1, size), own["n"].to_numpy().astype(float)))
    return {size: tuple(map(np.concatenate, zip(*parts))) for size, parts in found.items()}


class LanguageModels:
    """The models of all languages, from all their counted runs (see ``run_codes``)."""

    def __init__(self, counts: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]):
        self.languages = sorted(counts)
        size = len(self.languages)
        last = [np.unique(codes[:, -1]) for runs in counts.values() for codes, _ in runs.values()]
        alphabet = np.unique(np.concatenate([np.zeros(0, np.uint64), *last]))
        self.floor = 1.0 / (len(alphabet) + 1_000)  # some is left for characters never seen
        # By length of run: its language, keys and values.
        shares: list[list[tuple]] = [[] for _ in range(ORDER + 1)]
        rests: list[list[tuple]] = [[] for _ in range(ORDER + 1)]
        for k, lang in enumerate(self.languages):
            longer = np.zeros((0, ORDER + 1), np.uint64)
            for order in range(ORDER, 0, -1):
                # A shorter run counts once for each character seen before it,
                # and one that begins a word as often as it was seen.
                begin, seen = counts[lang].get(order, (np.zeros((0, order), np.uint64), np.zeros(0)))
                own = np.concatenate([longer[:, 1:], begin])
                keys, first, place = np.unique(_keys(own), return_index=True, return_inverse=True)
                n = np.bincount(place, np.concatenate([np.ones(len(longer)), seen]), len(keys))
                longer = own[first]
                contexts, place, kinds = np.unique(_keys(longer[:, :-1]), return_inverse=True, return_counts=True)
                total = np.bincount(place, n, len(contexts))
                shares[order].append((k, keys, np.maximum(n - DISCOUNT, 0) / total[place]))
                rests[order].append((k, contexts, DISCOUNT * kinds / total))
        # What a run leaves to shorter ones is kept beside its own share, so
        # that one search finds both.
        self.tables = [self._sorted(shares[order], rests[order + 1] if order < ORDER else [], size)
                       for order in range(ORDER + 1)]
        self.usual = np.zeros((2, size))
        for k, lang in enumerate(self.languages):
            losses, seen = [], []
            for codes, n in counts[lang].values():
                for first in range(0, len(codes), 100_000):
                    losses.append(-np.log(self._last(codes[first:first + 100_000])[:, k]))
                seen.append(n)
            loss, n = np.concatenate(losses), np.concatenate(seen)
            mean = (loss * n).sum() / n.sum()
            self.usual[:, k] = mean, np.sqrt((n * (loss - mean) ** 2).sum() / n.sum())

    @staticmethod
    def _sorted(shares: list[tuple], rests: list[tuple], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of runs and, per run, shares and rests of all languages;
        a last row stands for unknown runs."""
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(keys for _, keys, _ in shares + rests)]))
        values = np.concatenate([np.zeros((len(known) + 1, size)), np.ones((len(known) + 1, size))], axis=1)
        for first, parts in ((0, shares), (size, rests)):
            for k, keys, own in parts:
                values[np.searchsorted(known, keys), first + k] = own
        return known, values

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
        known, values = table
        if not len(known):
            return np.repeat(values, len(keys), axis=0)
        place = np.searchsorted(known, keys).clip(max=len(known) - 1)
        return values[np.where(known[place] == keys, place, len(known))]

    def _probabilities(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Of each character, given those before it in its word, by language."""
        size = len(self.languages)
        chance = np.full((len(codes), size), self.floor)
        rest = np.repeat(self._find(self.tables[0], np.zeros(1, np.uint64))[:, size:], len(codes), axis=0)
        runs = codes.copy()
        for order in range(1, ORDER + 1):
            inside = place >= order - 1
            found = self._find(self.tables[order], runs)
            chance = np.where(inside[:, None], found[:, :size] + rest * chance, chance)
            # The run that ends before a character is its context next time.
            rest = np.concatenate([np.ones((1, size)), found[:-1, size:]])
            runs = np.append(np.uint64(0), runs[:-1]) * _BASE + codes
        return chance

    def _last(self, codes: np.ndarray) -> np.ndarray:
        """Of the last character of each row of codes, by language."""
        rows, size = codes.shape
        return self._probabilities(codes.ravel(), np.tile(np.arange(size), rows))[size - 1::size]

    def losses(self, words: list[str]) -> np.ndarray:
        """The negative log-likelihood of each word, by language."""
        codes, place, ends = _codes([f" {w} " for w in words])
        starts, out = np.append(0, ends[:-1]), np.zeros((len(words), len(self.languages)))
        for first in range(0, len(codes), STEP_CHARACTERS):
            # A word may be a whole text without spaces, so characters are
            # judged step by step, each with the run before it.
            end, before = min(first + STEP_CHARACTERS, len(codes)), max(first - ORDER, 0)
            loss = -np.log(self._probabilities(codes[before:end], place[before:end])[first - before:])
            loss[place[first:end] == 0] = 0
            word, last = np.searchsorted(starts, [first, end - 1], side="right") - 1
            out[word:last + 1] += np.add.reduceat(loss, np.append(first, starts[word + 1:last + 1]) - first, axis=0)
        return out


def _codes(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character codes of all strings in a row, places in them, and their ends."""
    codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    return codes, np.arange(len(codes)) - np.repeat(ends - sizes, sizes), ends


class WordLosses:
    """The losses of words by language, remembered from text to text."""

    def __init__(self, models: LanguageModels):
        self.models, self.index = models, {}
        self.loss = np.zeros((0, len(models.languages)))
        self.letters = self.sizes = np.zeros(0, np.int64)

    def places(self, texts: list[str]) -> list[list[int]]:
        """For each text the rows of its words in ``loss``, ``letters`` and ``sizes``."""
        if len(self.index) > MOST_WORDS:
            self.__init__(self.models)
        index = self.index
        words = [[index.setdefault(w, len(index)) for w in _WORD.findall(t)] for t in texts]
        new = list(itertools.islice(index, len(self.loss), None))
        if new:
            self.loss = np.concatenate([self.loss, self.models.losses(new)])
            letters = [len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in new]
            self.letters = np.concatenate([self.letters, np.array(letters, np.int64)])
            self.sizes = np.concatenate([self.sizes, np.array([len(w) + 1 for w in new], np.int64)])
        return words


def fit_languages(docs: DataFrame) -> LanguageModels:
    """Learn from every row of ``docs`` with a text and a ``lang``."""
    runs = count_runs(docs).persist()
    counts = {lang: run_codes(runs.where(F.col("lang") == lang).select("run", "n").toArrow())
              for (lang,) in runs.select("lang").distinct().collect()}
    runs.unpersist()
    return LanguageModels(counts)


def _texts(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column in lower case, about a million characters at a time."""
    block, size = [], 0
    for text in column:
        block.append((text.as_py() or "").lower())
        size += len(block[-1])
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add to every row of ``docs`` (which has ``text``) the columns
    ``lang_pred``, ``lang_score`` (0 to 1, the share of the language among all
    by likelihood), ``lang_entropy`` (nats a character) and ``lang_accepted``.

    A text that is null or has no letter gets ``und``, score 0, a null entropy
    and is not accepted; so does any text if no language was learned.  Other
    columns are kept; earlier columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    added = ["lang_pred", "lang_score", "lang_entropy", "lang_accepted"]
    docs = docs.drop(*added)
    at = docs.columns.index("text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
                       + ["lang_pred string", "lang_score double", "lang_entropy double", "lang_accepted boolean"])

    def judge(texts: list[str], known: WordLosses) -> list[tuple]:
        models = known.models
        if not models.languages:
            return [("und", 0.0, None, False)] * len(texts)
        words = known.places(texts)
        loss, letters, sizes = known.loss, known.letters, known.sizes
        out = []
        for own in words:
            if not own or not letters[own].any():
                out.append(("und", 0.0, None, False))
                continue
            total, n = loss[own].sum(axis=0), int(sizes[own].sum())
            best = int(total.argmin())
            mean, spread = models.usual[:, best]
            entropy = float(total[best]) / n
            out.append((models.languages[best], float(1 / np.exp(np.maximum(total[best] - total, -700)).sum()), entropy,
                        bool(entropy <= mean + EXCESS + ERRORS * spread / np.sqrt(n))))
        return out

    def run(batches):
        known = WordLosses(sent.value)
        for batch in batches:
            found = list(itertools.chain.from_iterable(judge(block, known) for block in _texts(batch.column(at))))
            columns = list(zip(*found)) or [()] * 4
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                             [*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every text in ``documents``, learned from the labelled
    documents outside a held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out)
    models = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_entropy").alias("entropy"), F.col("lang_accepted").alias("accepted"))
