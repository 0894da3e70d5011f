"""The stored tables as a folder of Parquet tables, with versioned writes.

A store maps each table name to the Parquet paths that make it up. Rewriting a
table writes a whole new version to a new folder; appending writes only the new
rows to a new part, and the table becomes the union of its parts. A write never
targets a path that the store is reading from, so a failed or retried job
cannot destroy the table it reads.

Store.update() notes the paths in the folder's log, and the next job that opens that
folder sees every table as it was left. Each version is one log file that only one
job can create: of two jobs that change a store at once, the later one finds its
version taken and applies its change again, to the store as the other left it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.schemas import ALL_TABLES, DERIVED_TABLES, NUMBERED_TABLES, STORED_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def _file(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers find it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file whole, unless there is one at path already; says whether it did.

    The file is renamed into place, which fails if another writer was first. HDFS and stores
    with an atomic rename guarantee that; others need a committer of their own.
    """
    target, files = _file(spark, path)
    draft, _ = _file(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = files.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, target, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
        return True
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote in this run, once nothing reads it any more."""
    target, files = _file(spark, path)
    files.delete(target, True)


def log_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/store_log/{version:012d}.json"


def newest_version(spark: SparkSession, folder: str) -> int:
    """The newest version in a folder's log, 0 without one."""
    log, files = _file(spark, f"{folder.rstrip('/')}/store_log")
    if not files.exists(log):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(log)]
    return max((int(name[:-len(".json")]) for name in names if name.endswith(".json")), default=0)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], ALL_TABLES[name])


def _conformed(name: str) -> list[Column]:
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in ALL_TABLES[name].fields]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast to the fixed schema of a stored table, in its column order."""
    return df.select(*_conformed(name))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(a, timestamps) and isinstance(b, timestamps):
        return True
    return a == b


def new_part(folder: str, name: str) -> str:
    """A path in folder that no earlier write has used."""
    return f"{folder.rstrip('/')}/parts/{name}-{uuid.uuid4().hex}.parquet"


def schema_problems(actual: T.StructType, name: str) -> list[str]:
    """Differences between a table's schema and the fixed one (empty when they agree)."""
    expected = STORED_TABLES[name]
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        return [f"{name}: columns {[n for n, _ in got]} differ from {[n for n, _ in want]}"]
    return [f"{name}.{n}: type {g.simpleString()} differs from {w.simpleString()}"
            for (n, g), (_, w) in zip(got, want) if not _same_type(g, w)]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at path."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


@dataclass(frozen=True)
class Store:
    """The stored tables, each a list of Parquet paths, as one version of a folder's log names them.

    top_ids holds the largest id of tables that were appended to, so the next append need not
    look for it; batches holds the last micro-batch that each stream has added.
    """

    spark: SparkSession
    paths: dict[str, tuple[str, ...]] = field(default_factory=dict)
    version: int = 0
    top_ids: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Store":
        """The newest store in folder's log, or else the tables that lie in it under their own names."""
        version = newest_version(spark, folder)
        if not version:
            return cls(spark, {name: (table_path(folder, name),) for name in STORED_TABLES})
        state = json.loads(spark.read.text(log_path(folder, version), wholetext=True).first()[0])
        return cls(spark, {name: tuple(parts) for name, parts in state["paths"].items()}, version,
                   state["top_ids"], state["batches"])

    @classmethod
    def continued(cls, spark: SparkSession, folder: str, out_dir: str) -> "Store":
        """The store that earlier jobs recorded in out_dir, or the one in folder when this is the first."""
        if newest_version(spark, out_dir):
            return cls.at(spark, out_dir)
        return replace(cls.at(spark, folder), version=0)

    @classmethod
    def update(cls, spark: SparkSession, folder: str, out_dir: str, change: Callable[["Store"], "Store"]) -> "Store":
        """Record in out_dir what change makes of its newest store (of the one in folder at first).

        When another job records a version in the meantime, change runs again on that version, so
        it must derive everything that depends on stored rows, such as new ids, from the store it
        is given. A change that returns its store as it is records nothing.
        """
        while True:
            store = cls.continued(spark, folder, out_dir)
            changed = change(store)
            if changed is store:
                return store
            changed = replace(changed, version=store.version + 1)
            state = {"paths": changed.paths, "top_ids": changed.top_ids, "batches": changed.batches}
            if create_once(spark, log_path(out_dir, changed.version), json.dumps(state)):
                return changed

    def with_batch(self, stream: str, batch_id: int) -> "Store":
        """The same store, noting that a stream's micro-batch is part of it."""
        return replace(self, batches={**self.batches, stream: batch_id})

    def has_batch(self, stream: str, batch_id: int) -> bool:
        return self.batches.get(stream, -1) >= batch_id

    def next_id(self, name: str) -> int:
        """One more than the largest id of a table (1 for an empty one)."""
        if name not in self.top_ids:
            self.top_ids[name] = int(self.table(name).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
        return self.top_ids[name] + 1

    def table(self, name: str) -> DataFrame:
        """The current rows of a stored table, in its fixed column order."""
        parts = self.paths.get(name, ())
        if not parts:
            return empty_table(self.spark, name)
        df = self.spark.read.parquet(*parts)
        return df.select([f.name for f in ALL_TABLES[name].fields])

    def _check_target(self, target: str) -> None:
        for parts in self.paths.values():
            if target in parts:
                raise ValueError(f"refusing to write {target}: the store reads from it")

    def _pointed(self, name: str, parts: tuple[str, ...], **top_id: int) -> "Store":
        others = {n: top for n, top in self.top_ids.items() if n != name}
        return replace(self, paths={**self.paths, name: parts}, top_ids=others | top_id)

    def _without_derived(self, name: str) -> "Store":
        return replace(self, paths={n: parts for n, parts in self.paths.items() if n not in DERIVED_TABLES.get(name, ())})

    def replace(self, name: str, df: DataFrame, folder: str) -> "Store":
        """Write a whole new version of a table to folder and point the store at it."""
        target = table_path(folder, name)
        self._check_target(target)
        conform(df, name).write.mode("overwrite").parquet(target)
        return self._without_derived(name)._pointed(name, (target,))

    def append(self, name: str, df: DataFrame, folder: str, extra: tuple[str, ...] = ()) -> "Store":
        """Write new rows of a table as a new part in folder; the table is the union of its parts.

        The part keeps the columns named by extra too, for readers of the part itself.
        """
        target = new_part(folder, name)
        df.select(*_conformed(name), *extra).write.parquet(target)
        top_id = {}
        if name in NUMBERED_TABLES:
            top = self.spark.read.parquet(target).agg(F.max("id")).first()[0]
            top_id = {name: max(self.next_id(name) - 1, top or 0)}
        return self._pointed(name, self.paths.get(name, ()) + (target,), **top_id)

    def newest_part(self, name: str) -> DataFrame:
        """The rows that were appended last, with their extra columns."""
        return self.spark.read.parquet(self.paths[name][-1])

    def rewrite(self, name: str, df: DataFrame, folder: str) -> "Store":
        """Write a whole new version of a table as a new part in folder, whatever the store reads there."""
        target = new_part(folder, name)
        conform(df, name).write.parquet(target)
        return self._without_derived(name)._pointed(name, (target,))

    def empty(self, name: str, folder: str) -> "Store":
        """Make a table empty by pointing it at a new, empty version."""
        return self.rewrite(name, empty_table(self.spark, name), folder)

    def row_counts(self) -> DataFrame:
        """One row per stored table with its row count."""
        frames = [self.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("table_name"), "row_count") for name in STORED_TABLES]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def open_store(spark: SparkSession, folder: str) -> DataFrame:
    """Make sure the five stored tables exist with their fixed schema.

    A missing table is created empty; an existing one is only read, and a
    schema that differs from the fixed one fails the job. Running it twice
    changes nothing. Returns one row per table with its row count.
    """
    problems: list[str] = []
    for name in STORED_TABLES:
        path = table_path(folder, name)
        if exists(spark, path):
            problems += schema_problems(spark.read.parquet(path).schema, name)
        else:
            empty_table(spark, name).write.mode("errorifexists").parquet(path)
    if problems:
        raise ValueError("stored tables do not match their schema: " + "; ".join(problems))
    return Store.at(spark, folder).row_counts()
