"""Preparing a collection of documents for training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; the
last one returns where each piece of each remaining document is packed.  Between
stages the documents are written as Parquet and read back, so a lost executor
never sends the work back further than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import byte_bpe, jobs, language, line_dedup, near_dedup, packing, secret_scan
from tickmart.sinks.stage import StagedTables, staged_until_done
from tickmart.sources.tables import read_table


def _wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as one column, so that no further column can clash with one of its own."""
    return docs.select(F.struct("*").alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a clear language; ``lang`` becomes the one found."""
    jobs.prepare_session(spark)
    found = language.identify(spark, _wrapped(docs), F.col("row.text"), F.col("row.lang"), F.col("row.source"))
    lang = F.coalesce("language_id.language", "row.lang").alias("lang")
    return found.where("language_id.kept").select(*(lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents that were nothing else."""
    jobs.prepare_session(spark)
    rest = line_dedup.delete_repeated_passages(spark, docs)
    return rest.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates.

    Documents are told apart by ``doc_id``, and the smallest one of a group stays.
    Where that is missing or repeated, every row gets a number of its own, so
    different texts that share an id are judged apart.
    """
    jobs.prepare_session(spark)
    staged = StagedTables(spark, "similar")
    numbered = _wrapped(docs).withColumn("number", F.col("row.doc_id"))
    if not docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        in_order = _wrapped(docs).sort(F.col("row.doc_id").asc_nulls_last())
        numbered = staged.put(in_order.withColumn("number", F.monotonically_increasing_id()), "numbered")
    texts = numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    found = near_dedup.group_near_duplicates(spark, texts)
    dropped = staged.put(found.where("not kept").select(F.col("doc_id").alias("number")), "dropped")
    return numbered.join(dropped, "number", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets within the texts."""
    jobs.prepare_session(spark)
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    found = _wrapped(docs).withColumn("secrets", secret_scan.find_secrets(spark, F.col("row.text"), ranks))
    masked = found.withColumn("text", secret_scan.mask(F.col("row.text"), F.col("secrets")))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return masked.select(*(own.get(c, F.col(f"row.`{c}`")) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    jobs.prepare_session(spark)
    return packing.pack_documents(spark, docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", delete_repeated_passages),
    ("near-duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    staged, last = StagedTables(spark, "corpus"), None
    for name, stage in STAGES:
        with staged_until_done():
            docs = staged.put(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        if last:
            staged.drop(last)
        last = name.replace(" ", "-")
    return docs
