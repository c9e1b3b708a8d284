"""File-system steps around Spark writes: listing, globbing, renaming.

Spark names its output files itself (``part-...``); the warehouse's file
layouts need fixed names such as ``chunk_2/store_sales_2_1.dat``.  These
helpers go through the Hadoop FileSystem of the session, so the same code
works on a local disk, HDFS or an object store.  They only move metadata;
no data passes through the Spark driver.
"""

from __future__ import annotations

import itertools
import os
import shutil
import uuid

from pyspark.sql import SparkSession

from aislewise.session import checkpoint_root


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted; files only."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found if s.isFile())


def list_files(spark: SparkSession, folder: str, prefix: str = "part-") -> list[str]:
    """Data files directly inside ``folder`` whose name starts with ``prefix``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().startswith(prefix))


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (creating the parent folder); atomic for a
    single file or folder on HDFS and local disks."""
    fs, s = _fs(spark, src)
    d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def rename_all(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move many files or folders of one file system, each as ``rename`` does.
    The file system is looked up once and each target's parent made once, which
    takes most of the time when tables have many thousands of files."""
    if not moves:
        return
    fs, _ = _fs(spark, moves[0][0])
    path = _jvm(spark).org.apache.hadoop.fs.Path
    for parent in {dst.rsplit("/", 1)[0] for _, dst in moves}:
        fs.mkdirs(path(parent))
    for src, dst in moves:
        if not fs.rename(path(src), path(dst)):
            raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output); never call it on a
    path that came from a caller or from the data."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def size_of(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint
    folder the session names (``spark.checkpoint.dir``)."""
    return f"{checkpoint_root(spark)}/aislewise/{job}/{uuid.uuid4().hex}"


def concat(spark: SparkSession, target: str, parts: list[str]) -> bool:
    """Join ``parts`` into ``target`` in order by the file system's own
    concatenation (metadata only on HDFS).  Returns False, changing
    nothing, where the file system cannot do it."""
    if not parts:
        return False
    fs, first = _fs(spark, parts[0])
    jvm = _jvm(spark)
    try:
        if parts[1:]:
            gateway = spark.sparkContext._gateway
            arr = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for i, p in enumerate(parts[1:]):
                arr[i] = _path(spark, p)
            fs.concat(first, arr)
    except Exception:  # concatenation not supported by this file system
        return False
    rename(spark, parts[0], target)
    return True


def join_on_disk(spark: SparkSession, target: str, parts: list[str]) -> bool:
    """Join ``parts`` into ``target`` in order on a disk that all executors
    mount: tasks copy the parts side by side, each to its own place in the
    file, which gets its name when it is whole.  Returns False, changing
    nothing, for other file systems."""
    if not parts:
        return False
    fs, first = _fs(spark, parts[0])
    if fs.getUri().getScheme() != "file":
        return False
    on_disk = lambda path: str(_path(spark, path).toUri().getPath())
    sizes = {str(s.getPath().toString()): int(s.getLen()) for s in fs.listStatus(first.getParent())}
    *starts, total = itertools.accumulate((sizes[p] for p in parts), initial=0)
    joined = f"{parts[0].rsplit('/', 1)[0]}/joined"
    out = on_disk(joined)

    def copy(place):
        part, at = place
        with open(part, "rb") as source, open(os.open(out, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as sink:
            sink.seek(at)
            shutil.copyfileobj(source, sink, 2**20)

    spark.sparkContext.parallelize(list(zip(map(on_disk, parts), starts)), len(parts)).foreach(copy)
    if size_of(spark, joined) != total:
        raise OSError(f"{joined} is not whole")
    rename(spark, joined, target)
    return True


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; fails if it exists, also if another job is
    just creating it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's content."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
