"""Token counts of the documents in flat token files that have no index.

Each file is one run of fixed-width ids with an end id after every document.
Tasks scan blocks of the files for that id with numpy.  A prefix scan over
the blocks' totals then places every boundary in its file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def read_range(path: str, start: int, size: int) -> bytes:
    """Bytes of a file on any storage that pyarrow reaches."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        return file.read_at(size, start)


def token_counts(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, n_tokens) for every document of the token files in ``folder``.

    ``document`` counts from 0 in each file, ``start`` is the place of its
    first token, and the end id is not counted.  Two end ids in a row are a
    document without tokens.  Tokens after the last end id are a document too.
    ``dtype`` is numpy's name for the ids' width and byte order.  Empty files
    have no documents, and a file that does not hold whole ids raises an error.
    """
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width)
    files = (spark.read.format("binaryFile").load(folder).select("path", "length")
             .withColumn("tokens", F.expr(
                 f"if(length % {width} = 0, length div {width}, raise_error(concat('not whole ids: ', path)))")))
    blocks = (files.where("tokens > 0")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(tokens - 1) div {step}"))))
              .repartition("path", "block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, block in zip(*(c.to_pylist() for c in batch.columns)):
                first = block * step
                count = min(step, tokens - first)
                ids = np.frombuffer(read_range(path, first * width, count * width), dtype)
                ends = np.flatnonzero(ids == end_id) + first
                if first + count == tokens and (not len(ends) or ends[-1] != tokens - 1):
                    ends = np.append(ends, tokens)  # the last document lacks its end id
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([len(ends)]),
                     pa.array([int(ends[-1]) if len(ends) else None], pa.int64()), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    ["file", "block", "n_ends", "last_end", "ends"])
    scanned = blocks.select("path", "tokens", "block").mapInArrow(
        scan, "file string, block long, n_ends long, last_end long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (scanned.withColumn("documents", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
            .withColumn("previous", F.coalesce(F.max("last_end").over(before), F.lit(-1)))
            .select("file", "documents", "previous", "ends", F.posexplode("ends").alias("i", "end"))
            .withColumn("start", F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1)) + 1)
            .select("file", (F.col("documents") + F.col("i")).alias("document"), "start",
                    (F.col("end") - F.col("start")).alias("n_tokens")))
