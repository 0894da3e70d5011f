"""Jobs over a folder of tables: each applies one operator to its whole table and returns its result as digests or rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import bpe, contamination, lines, main_text, near_text, neighbours, packing, pii, quality, ranked_search, repeats
from curata.sources.store import read_parquet

#: Documents whose labels no model learns from: a fifth, by a hash of doc_id.
HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"
#: Texts with at least this probability of good quality are kept.
GOOD_SCORE = 0.3


def bpe_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both, to compare tokenizer runs."""
    encoded = bpe.encode_documents(read_parquet(spark, tables_dir, "documents"))
    return bpe.decode_documents(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that three or more documents repeat; per document, how many lines went and what is left."""
    kept = lines.drop_repeated_lines(read_parquet(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece of a document."""
    return packing.pack_documents(read_parquet(spark, tables_dir, "documents")).select(
        "doc_id", "start", F.expr("length(token_bytes) div 4").alias("length"),
        F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_parquet(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def learnable_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels of the four fifths of doc_ids that a model may learn from."""
    return read_parquet(spark, tables_dir, "labels").where(f"NOT {HELD_OUT}").select("doc_id", "quality")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the quality labels from four fifths of the doc_ids and score every document."""
    docs = read_parquet(spark, tables_dir, "documents")
    model = quality.train_quality_model(docs, learnable_labels(spark, tables_dir))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def surrogates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets in every document; the new texts and where surrogates stand in them."""
    replaced = pii.replace_personal_data(read_parquet(spark, tables_dir, "documents").select("doc_id", "text"))
    return replaced.select("doc_id", "text", F.size("replaced").cast("long").alias("n_replaced"), "replaced")


def near_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are equal by 80 percent or more."""
    return near_text.group_near_duplicates(read_parquet(spark, tables_dir, "documents"), words=2, percent=80)


def shared_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeats.find_shared_passages(read_parquet(spark, tables_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_vectors(read_parquet(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of 0.98 or more."""
    return neighbours.group_near_vectors(read_parquet(spark, tables_dir, "embeddings"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of ten words that benchmark items hold too, and in which items."""
    found, item_sets = contamination.find_benchmark_passages(
        read_parquet(spark, tables_dir, "documents"), read_parquet(spark, tables_dir, "benchmark"))

    def digest(names):
        return F.sha2(F.array_join(F.array_sort(names), ",").cast("binary"), 256)

    names = F.col("item_ids").cast("array<string>")
    items = item_sets.select("item_set", F.size("item_ids").cast("long").alias("n_items"), digest(names).alias("items_sha256"))
    n_hit = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"]), F.lit(0))
    return found.join(items, "item_set", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best by its words."""
    return ranked_search.rank_documents(read_parquet(spark, tables_dir, "documents"), read_parquet(spark, tables_dir, "benchmark"))
