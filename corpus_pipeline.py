"""The training-corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on every document that the stage
before it kept, and returns a DataFrame with the columns of docs; the last returns
the packed sequences' pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import lines, near_text, packing, pii, quality
from curata.llm.common import Workspace
from curata.llm.jobs import GOOD_SCORE, learnable_labels
from curata.sources.store import read_parquet

#: Fewer than packing alone remembers: the workers' memory also holds what the stages before it left.
PACKING_MEMO_WORDS = 400_000


def _as_before(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of docs from changed, with n_chars counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs, learnable_labels(spark, tables_dir))
    return quality.score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out the lines that three or more documents repeat."""
    return _as_before(docs, lines.drop_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    dropped = near_text.group_near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return _as_before(docs, pii.replace_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, memo_words=PACKING_MEMO_WORDS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    space = Workspace(spark, "corpus")
    docs = read_parquet(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = space.store(stage(spark, docs, tables_dir))
        if number:
            space.drop(docs)
        docs = result
    return docs
