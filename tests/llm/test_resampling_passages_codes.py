"""Importance resampling, removal of repeated passages and vector codes
against plain Python versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from aislewise.llm import repeated_passages, resampling, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_texts(seed, n=60):
    """Random prose with shared passages, copies, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeÉß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    passage = [rng.choice(words) for _ in range(40)]
    texts = []
    for _ in range(n):
        own = [rng.choice(words) for _ in range(rng.randint(0, 120))]
        if rng.random() < 0.6:
            a, b = sorted(rng.sample(range(41), 2))
            own[len(own) // 2:len(own) // 2] = passage[a:b]
        texts.append(rng.choice(["  ", " ", ", \n"]).join(own))
    return texts + [None, "", " \t ", "One", texts[3], texts[3], " ".join(["same"] * 50), " ".join(["same"] * 30),
                    "x" * 70_000 + " end", " ".join(rng.choice(words) for _ in range(30_000))]


@pytest.mark.parametrize("shortest,longest", [(1, 1), (1, 3)])
def test_resampling_equals_a_plain_version(spark, shortest, longest):
    texts, wanted = made_up_texts(1), made_up_texts(2, 5)[:8]

    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500
                       for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]

    own = [features(t) for t in texts]
    s, t = Counter(x for _, f in own for x in f), Counter(x for w in wanted for x in features(w)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    expected = {}
    for i, (words, f) in enumerate(own):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(words), len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(fit[:len(fit) * 30 // 100], 1):
        expected[i][4] = rank
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, weight int").repartition(5)
    target = spark.createDataFrame([(x,) for x in wanted], "text string")
    got = resampling.importance_sample(docs, target, 30, shortest, longest, buckets=500, seed="7").collect()
    assert {r.doc_id: list(r[1:]) for r in got} == expected


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.importance_sample(docs.limit(0), docs).count() == 0
    assert resampling.importance_sample(docs, docs.limit(0)).first().rank is None


def plainly_without_repeats(rows, length):
    first = {}
    words = [(i, (text or "").encode().split()) for i, text in rows]
    for i, w in words:
        for k in range(len(w) - length + 1):
            run = tuple(w[k:k + length])
            first[run] = min(first.get(run, i), i)
    for i, w in words:
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(length)}
        yield i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


@pytest.mark.parametrize("length", [13, 5, 3])
def test_repeated_passages_equal_a_plain_version(spark, length):
    rows = list(enumerate(made_up_texts(3)))
    random.Random(4).shuffle(rows)
    rows += [rows[0], (rows[1][0], rows[2][1])]  # a repeated row, and an id given twice
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(5)
    got = sorted(tuple(r) for r in repeated_passages.without_repeats(docs, length).collect())
    assert got == sorted(plainly_without_repeats(rows, length))


def test_rows_without_id_keep_their_words(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (4, text), (5, text)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(docs).collect()}
    assert got == {None: 0, 4: 0, 5: 20}
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((i, np.floor(4096 * np.array(v, float)).astype(int).reshape(parts, -1)) for i, v in rows)
    books = np.array([v for _, v in rows[:entries]]).transpose(1, 0, 2)
    for turn in range(rounds + 1):
        nearest = [[int(((books[p] - v[p]) ** 2).sum(1).argmin()) for p in range(parts)] for _, v in rows]
        for p in range(parts if turn < rounds else 0):
            for e in range(books.shape[1]):
                if own := [v[p] for (_, v), code in zip(rows, nearest) if code[p] == e]:
                    books[p, e] = sum(own) // len(own)
    return {i: (bytes(code).hex(), int(sum(((books[p, code[p]] - v[p]) ** 2).sum() for p in range(parts))))
            for (i, v), code in zip(rows, nearest)}, books


@pytest.mark.parametrize("n,scale", [(900, 1.0), (300, 0.001), (5, 1.0)])
def test_vector_codes_equal_plain_iteration(spark, n, scale):
    """The small scale gives many equal distances and repeated vectors."""
    rng = np.random.default_rng(n)
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(rng.permutation(n), rng.normal(size=(n, 8)) * scale)]
    odd = [(-1, None), (-2, [float("nan")] * 8), (-3, [None] + [1.0] * 7), (-4, [float("inf")] * 8), (-5, [1.0]), (-6, [])]
    table = spark.createDataFrame([(i, v, None if i % 3 else "a") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, error string").withColumnRenamed("error", "label")
    codes, books = vector_codes.vector_codes(table.repartition(3), parts=4, entries=16, rounds=5, keep=("label",))
    expected, final = plain_codes(rows, 4, 16, 5)
    got = codes.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected
    assert (books == final).all()
    assert all(r.label == (None if r.vec_id % 3 else "a") for r in got)


def test_vector_codes_of_an_empty_table(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    codes, books = vector_codes.vector_codes(empty)
    assert codes.count() == 0 and books.size == 0
