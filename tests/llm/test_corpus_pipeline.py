"""Stages of the corpus pipeline, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from aislewise.llm import near_duplicates
from aislewise.session import checkpoint_root
from aislewise.sources import files
from corpus_pipeline import drop_benchmark_texts, drop_near_duplicates, numbered, without


def _text(seed):
    return " ".join("".join(random.Random(f"{seed} {i}").choices("abcdefgh", k=6)) for i in range(60))


def test_rows_without_an_own_id_are_judged_by_their_texts(spark, scratch_dir):
    near = _text(1) + " more"
    rows = [(None, _text(1)), (None, _text(2)), (None, _text(3)), (7, _text(4)), (7, near), (7, _text(5)), (8, _text(4)), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r.text for r in drop_near_duplicates(spark, docs, scratch_dir).collect()]
    assert len(got) == 7 and len({_text(1), near} & set(got)) == 1
    assert sorted(t for t in got if t and t not in (_text(1), near)) == sorted(map(_text, (2, 3, 4, 5)))

    spark.createDataFrame([("q", _text(2))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = drop_benchmark_texts(spark, docs, scratch_dir).collect()
    assert sorted(r.text or "" for r in got) == sorted(t or "" for _, t in rows if t != _text(2))


def test_numbered_rows_leave_no_copy_of_the_texts(spark, scratch_dir):
    docs = spark.createDataFrame([(1, _text(1)), (2, _text(1)), (3, _text(2))], "doc_id long, text string")
    assert drop_near_duplicates(spark, docs, scratch_dir).count() == 2
    assert not files.exists(spark, f"{checkpoint_root(spark)}/aislewise/numbered")


def test_rows_of_a_stored_table_are_told_apart_without_a_copy_of_it(spark, scratch_dir):
    rows = [(i % 3 or None, _text(i % 40)) for i in range(2_000)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    before = files.size_of(spark, checkpoint_root(spark)) if files.exists(spark, checkpoint_root(spark)) else 0
    keyed = numbered(docs)
    assert files.size_of(spark, checkpoint_root(spark)) - before < 100_000 < sum(len(t) for _, t in rows)
    keys = {r.row_key: r.text for r in keyed.collect()}
    assert len(keys) == len(rows) and keys == {r.row_key: r.text for r in keyed.repartition(3).collect()}

    dropped = sorted(keys)[::7]
    left = without(keyed, spark.createDataFrame([(k,) for k in dropped], "id long")).collect()
    assert sorted(r.row_key for r in left) == sorted(set(keys) - set(dropped))
    got = drop_near_duplicates(spark, docs, scratch_dir)
    assert got.columns == docs.columns and sorted(r.text for r in got.collect()) == sorted(map(_text, range(40)))


def test_rows_with_shingle_sets_are_taken_up_in_steps():
    batches = [pa.RecordBatch.from_arrays([pa.array(np.arange(n))], ["id"]) for n in (0, 7_001, 3)]
    steps = list(near_duplicates._steps(batches))
    assert max(s.num_rows for s in steps) <= near_duplicates.STEP_ROWS
    assert np.concatenate([s.column(0).to_numpy() for s in steps]).tolist() == [*range(7_001), *range(3)]
