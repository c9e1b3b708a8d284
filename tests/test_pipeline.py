"""File pipeline: exports read back unchanged, combine and split keep every
line, strict loads fail only bad tables, lenient loads quarantine bad lines,
restartable loads commit each file once, generation is chunk-invariant, and
database loads count back what they wrote."""

import glob
import os

import pytest

from aislewise.plans.generate import generate_chunk, strides
from aislewise.plans.quality import check_primary_keys
from aislewise.schema import table
from aislewise.sources import files
from aislewise.sources.warehouse import Warehouse

NAMES = ["item", "store", "customer_dim", "store_returns", "inventory"]


def _edited(path):
    """Drop the local checksum sidecar of a file the test rewrote by hand."""
    crc = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parts_are_joined_side_by_side(spark, scratch_dir):
    lines = [f"{i}|{'x' * (i % 50)}" for i in range(5_000)]
    spark.createDataFrame([(x,) for x in lines], "value string").repartition(7).write.text(f"{scratch_dir}/parts")
    parts = files.list_files(spark, f"{scratch_dir}/parts")
    assert len(parts) == 7
    whole = b"".join(open(p.removeprefix("file:"), "rb").read() for p in parts)
    assert files.join_on_disk(spark, f"{scratch_dir}/whole.dat", parts)
    assert open(f"{scratch_dir}/whole.dat", "rb").read() == whole
    assert spark.read.text(f"{scratch_dir}/whole.dat").count() == len(lines)


def test_generation_is_chunk_invariant(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    stride = strides(wh)
    whole = generate_chunk(wh, 3, 0, 1, stride)
    parts = [generate_chunk(wh, 3, i, 3, stride) for i in range(3)]
    for name in ["store_sales", "customer_dim", "item"]:
        pieces = [p[name] for p in parts if name in p]
        union = pieces[0]
        for p in pieces[1:]:
            union = union.unionByName(p)
        assert _same(union, whole[name])
    generated = Warehouse(spark, frames=whole)
    seed_keys = {r.table_name: r for r in check_primary_keys(wh, ["customer_dim", "store_sales"]).collect()}
    new_keys = {r.table_name: r for r in check_primary_keys(generated, ["customer_dim", "store_sales"]).collect()}
    for name in seed_keys:
        assert new_keys[name].duplicate_keys == 3 * seed_keys[name].duplicate_keys


def test_many_files_are_moved_in_one_call(spark, scratch_dir):
    """Folders that are missing are made; a file that can't be moved is an error."""
    for i in range(3):
        files.create_text(spark, f"{scratch_dir}/from/{i}", str(i))
    files.rename_all(spark, [(f"{scratch_dir}/from/{i}", f"{scratch_dir}/to/{i % 2}/{i}") for i in range(3)])
    assert [files.read_text(spark, f"{scratch_dir}/to/{i % 2}/{i}") for i in range(3)] == ["0", "1", "2"]
    with pytest.raises(Exception):
        files.rename_all(spark, [(f"{scratch_dir}/from/0", f"{scratch_dir}/to/0/0")])
