"""Binary token files: length-delimited records with masked checksums, and an offset index.

A file is a run of records.  Each record holds one document's ids (with its end
id) as little-endian unsigned 16- or 32-bit integers::

    length of the data  8 bytes     masked CRC-32 of the length  4 bytes
    the data                        masked CRC-32 of the data    4 bytes

The index is a Parquet table beside the files with one row per record, so that
a reader can fetch records in any order.  It is written by Spark's committer
and names only complete files; one left by a lost task is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.pieces import file_encoder

END_ID = 0
HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
# Characters of text behind one file.
TEXT_PER_FILE = 32_000_000


def masked(data: bytes) -> int:
    """CRC-32 turned by 15 bits plus a constant, so that data holding checksums checks well too."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return HEADER.pack(len(data), masked(length)) + data + FOOTER.pack(masked(data))


def read_frame(stream) -> bytes:
    """The data of the record that starts here; raises ValueError if it is damaged."""
    head = stream.read(HEADER.size)
    if len(head) < HEADER.size or HEADER.unpack(head)[1] != masked(head[:8]):
        raise ValueError("damaged record length")
    n = HEADER.unpack(head)[0]
    data, foot = stream.read(n), stream.read(FOOTER.size)
    if len(data) < n or len(foot) < FOOTER.size or FOOTER.unpack(foot)[0] != masked(data):
        raise ValueError("damaged record data")
    return data


def write_token_files(
    texts: DataFrame, folder: str, tokenizer_path: str, id_bytes: int = 2, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write it to ``folder``, in ascending order of key over all files.

    A null text counts as empty: its record is the end id alone.  Null keys
    come first; rows that share a key are neighbours in any order.  No rows
    give an empty index.  ``id_bytes`` is 2 or 4.  Other columns are left out.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    end = np.array([END_ID], f"<u{id_bytes}").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_path, "H" if id_bytes == 2 else "I", keep_space=True)
        store, root = fs.FileSystem.from_uri(folder)
        part, name, at, start = TaskContext.get().partitionId(), f"tokens-{uuid.uuid4().hex}.bin", 0, 0
        out = None
        for b in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{name}")
            places = []
            for ids in encoder.encode(b.column(1).to_pylist()):
                record = frame(ids + end)
                out.write(record)
                n = len(ids) // id_bytes + 1
                places.append((part, at, start, n))
                at, start = at + len(record), start + n
            columns = np.array(places, np.int64).reshape(-1, 4).T
            names = pa.array([name] * len(places), pa.string())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), names, *map(pa.array, columns)], ["key", "file", "part", "at", "start_in_file", "n_tokens"]
            )
        if out is not None:
            out.close()

    index = (
        rows.repartitionByRange(1 + size // TEXT_PER_FILE, "key")
        .sortWithinPartitions("key")
        .mapInArrow(write, f"key {kind}, file string, part long, at long, start_in_file long, n_tokens long")
    )
    index.withColumnRenamed("key", key).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, id_bytes: int = 2, key: str = "doc_id") -> DataFrame:
    """Read every record back: key, ``start`` (ids before it over all files), ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index").withColumnRenamed(key, "key")
    # One row per file, so a single task can add them up.
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    kind = index.schema["key"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, stream = None, None
        for b in batches:
            found = []
            for file, at in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                if file != name:
                    name, stream = file, store.open_input_file(f"{root}/{file}")
                if stream.tell() != at:
                    stream.seek(at)
                ids = np.frombuffer(read_frame(stream), f"<u{id_bytes}")
                found.append((len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            columns = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(3), *map(pa.array, columns)], ["key", "start", "n_tokens", "ids_crc32"]
            )

    n = max(1, files.count())
    records = index.join(files, "file").select("key", "file", "at", (F.col("before") + F.col("start_in_file")).alias("start"))
    return (
        records.repartition(n, "file")
        .sortWithinPartitions("file", "at")
        .mapInArrow(read, f"key {kind}, start long, n_tokens long, ids_crc32 long")
        .withColumnRenamed("key", key)
    )
