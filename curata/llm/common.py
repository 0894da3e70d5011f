"""Helpers shared by the training-data operators: column checks, stored intermediate tables, text slices."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.session import new_run_dir

#: Characters of text handled at once inside a Python task, which bounds its memory.
SLICE_CHARS = 1_000_000

_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in folder (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_slices(texts: Iterable[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges [start, end) of consecutive texts with about limit characters together, one text at least."""
    start, size, end = 0, 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= limit:
            yield start, end
            start, size = end, 0
    if start < end:
        yield start, end


def text_pieces(text: str, limit: int = SLICE_CHARS) -> Iterator[str]:
    """A text in pieces of about limit characters, cut before a single space between two words.

    Word patterns that may take one leading space never match across such a cut.
    """
    start = 0
    while len(text) - start > limit:
        cut = _CUT.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Workspace:
    """Intermediate tables of one run, as Parquet in a new folder under the shared checkpoint folder.

    A stored table cuts the lineage and survives the loss of executors. drop()
    removes a table that this workspace wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.count = 0
        self.paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write df and return the written table."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        out._workspace = self  # keeps the id in paths unique while the table is in use
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def map_rows(df: DataFrame, inputs: list, worker, result: str) -> DataFrame:
    """Run an Arrow function over all rows and keep their other columns.

    worker takes an iterator of lists of Arrow columns (one per input) and yields,
    for each, lists of Arrow columns as the DDL string result names them. Columns
    of df with the name of a result column are replaced.
    """
    added = T.StructType.fromDDL(result)
    names = {name.lower() for name in added.names}
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    source = df.select(others.alias("others"), *[value.alias(f"input_{i}") for i, value in enumerate(inputs)])
    schema = T.StructType([source.schema["others"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.Array] = []

        def columns():
            for batch in batches:
                kept.append(batch.column(0))
                yield batch.columns[1:]

        for columns_out in worker(columns()):
            yield pa.RecordBatch.from_arrays([kept.pop(), *columns_out], ["others", *added.names])

    out = source.mapInArrow(run, schema)
    return out.select("others.*", *added.names).drop("_")
