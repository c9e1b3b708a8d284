"""Token sequences in files of length-delimited binary records.

A record is: the payload's length (8 bytes), a masked checksum of these bytes
(4), the payload, and its masked checksum (4), all little-endian.  The payload
is the document's id (8 bytes), the width of a token id (1 byte: 2 or 4) and
the token ids.  A separate index (Parquet, in the folder ``index``) gives each
record's file, offset and size, so that readers can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.llm.tokens import text_encoder, tokenizer_path
from aislewise.sources.files import work_dir

INDEX = "part int, record long, doc_id long, file string, offset long, size long, before long, n_tokens long"


def masked(data: bytes) -> int:
    """A checksum that stays useful if the data hold checksums themselves."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))])


def unframe(record: bytes) -> bytes:
    """The payload of a record; a damaged one raises ValueError."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:12 + length]
    if check != masked(record[:8]) or len(record) != length + 16 or record[-4:] != struct.pack("<I", masked(payload)):
        raise ValueError("a record does not match its checksums")
    return payload


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, as tasks reach it, and the path there."""
    if folder.startswith("file:/") and not folder.startswith("file:///"):
        folder = "file:///" + folder[6:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into record files in ascending
    ``doc_id`` order and return the index, stored beside them.

    ``folder`` must be one that all executors share.  Each attempt of a task
    writes a file of its own, and the index names those of the attempts that
    counted, so a lost executor leaves at most unused files.  Null texts count
    as empty; rows with a null id are left out.
    """

    def run(batches):
        from pyspark import TaskContext

        context, encoder = TaskContext.get(), text_encoder(tokenizer)
        part, end = context.partitionId(), np.array([end_id], "<u4")
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        record = offset = before = 0
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(np.frombuffer(encoder.encode(text.as_py()), "<u4"), end)
                    width = 2 if ids.max() < 2**16 else 4
                    data = frame(struct.pack("<qB", doc_id, width) + ids.astype(f"<u{width}").tobytes())
                    out.write(data)
                    rows.append((part, record, doc_id, name, offset, len(data), before, len(ids)))
                    record, offset, before = record + 1, offset + len(data), before + len(ids)
                if rows:
                    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                     [c.split()[0] for c in INDEX.split(", ")])

    (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, INDEX).write.parquet(f"{folder}/index"))
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, in its order within each
    partition: its columns ``doc_id`` and ``before``, ``part`` and the token
    ids as ``ids`` (little-endian unsigned 32-bit integers)."""

    def run(batches):
        system, path = file_system(folder)
        name = source = None
        for batch in batches:
            out = []
            for part, doc_id, file, offset, size, before in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, source = file, system.open_input_file(f"{path}/{file}")
                payload = unframe(source.read_at(size, offset))
                stored, width = struct.unpack_from("<qB", payload)
                if stored != doc_id:
                    raise ValueError("the index names another document than the record")
                out.append(np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(5), pa.array(out, pa.binary())],
                                             ["part", "doc_id", "before", "ids"])

    return index.select("part", "doc_id", "file", "offset", "size", "before").mapInArrow(
        run, "part int, doc_id long, before long, ids binary")


def document_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token records, read the files
    back, and return for each document its place in the stream of all ids,
    the number of its ids and their checksum."""
    folder = work_dir(spark, "records")
    index = write_records(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return read_records(index, folder).join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
