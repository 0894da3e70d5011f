"""Removing lines that many documents repeat, such as menus, notices and licence lines."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import Workspace, map_rows

_SPACE = b" \t\n\r\x0b\x0c"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of every line, None for lines with a key of fewer than min_chars characters.

    The key is the line without white space at its ends, with A-Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(_SPACE).lower()
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(key) if long else None)
    return keys


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents without the lines that at least min_docs of them hold.

    Lines are compared by their keys (see line_keys). A repeated line stays only in
    the document with the largest doc_id that holds it; the lines left are joined in
    their order. Takes doc_id and text and returns all columns of docs with the new
    text, n_lines (before dropping; a null or empty text is one empty line) and
    n_dropped. Rows with the same doc_id count as one document; rows without a
    doc_id are returned as they are and not counted.

    Only hashes are shuffled to find the lines. Counts are summed before the
    shuffle, so a line that a third of all documents hold is no hot group.
    """
    space = Workspace(docs.sparkSession, "lines")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {key for key in line_keys(text.as_py(), min_chars) if key}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["line", "id"])

    lines = space.store(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
                        .mapInArrow(explode, "line binary, id long"))
    repeated = (lines.groupBy("line").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
                .where(F.col("n") >= min_docs).select("line", "keeper"))
    drops = (lines.join(repeated, "line").where("id != keeper")
             .groupBy("id").agg(F.collect_set("line").alias("_dropped_lines")).withColumnRenamed("id", "_dropped_from"))
    found = docs.join(drops, docs["doc_id"] == drops["_dropped_from"], "left")

    def rewrite(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for texts, dropped in batches:
            new, before, gone = [], [], []
            for text, drop in zip(texts, dropped):
                text, drop = text.as_py(), set(drop.as_py() or ())
                if drop:
                    old = text.split("\n")
                    kept = [line for line, key in zip(old, line_keys(text, min_chars)) if key not in drop]
                    new.append("\n".join(kept))
                    before.append(len(old))
                    gone.append(len(old) - len(kept))
                else:
                    new.append(text)
                    before.append((text or "").count("\n") + 1)
                    gone.append(0)
            yield [pa.array(new, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]

    return map_rows(found, [found["text"], found["_dropped_lines"]], rewrite,
                    "text string, n_lines long, n_dropped long").select(*docs.columns, *[
                        c for c in ("n_lines", "n_dropped") if c not in docs.columns])
