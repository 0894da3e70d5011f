"""Reading the tables a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata import schemas
from curata.session import new_run_dir
from curata.sources.store import Store, read_parquet

INCOMING = {
    "rec_requests": schemas.REC_REQUESTS,
    "engagement_events": schemas.ENGAGEMENT_EVENTS,
    "genre_lines": schemas.GENRE_LINES,
    "dump_lines": schemas.DUMP_LINES,
}


class Tables:
    """The stored and incoming tables of one folder.

    With out_dir, the stored tables are those that earlier jobs left there, if any did.
    """

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = folder
        self.store = Store.continued(spark, folder, out_dir) if out_dir else Store.at(spark, folder)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STORED_TABLES:
            return self.store.table(name)
        if name in INCOMING:
            df = read_parquet(self.spark, self.folder, name)
            return df.select([F.col(f.name) for f in INCOMING[name].fields])
        raise AttributeError(name)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)
