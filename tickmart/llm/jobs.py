"""Jobs that run the text operators over whole tables.

Each is a function of ``(spark, tables_dir)`` that reads ``documents``,
``pages``, ``labels`` or ``embeddings`` from ``tables_dir``.  Vocabulary files
come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import (
    byte_bpe,
    exact_dedup,
    fingerprint,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    ranked_search,
    repetition,
    secret_scan,
    url_filter,
    vector_search,
)
from tickmart.session import ship_package
from tickmart.sources.tables import read_table

HOST_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def prepare_session(spark: SparkSession) -> None:
    """Let Python workers import this package and take texts in small batches.

    Texts are much longer than the values that the default batch of 10,000 rows
    is meant for; a batch size that the session has set itself stays.
    """
    ship_package(spark)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(batch) == "10000":
        spark.conf.set(batch, "1000")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(spark, F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by host rules, or by how its URL is spelled."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), HOST_RULES)


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether it is sure enough to keep it."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify(spark, docs, F.col("text"), F.col("lang"), F.col("source"))
    return found.select("doc_id", "language_id.*")


def identify_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    pages = _table(spark, tables_dir, "pages")
    html = F.col("html")
    found = language.identify(
        spark, pages, language.markup_text(html), language.markup_language(html), F.col("url")
    )
    return found.select("page_id", "language_id.*")


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and which one stays."""
    return near_dedup.group_near_duplicates(spark, _table(spark, tables_dir, "documents"))


def delete_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.delete_repeated_passages(spark, _table(spark, tables_dir, "documents"))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts by kind."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(spark, F.col("text"), ranks).alias("secrets"))
    base = F.filter("secrets", lambda s: s.kind.isin(*secret_scan.BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secret_scan.BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of each one whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    docs = _table(spark, tables_dir, "documents")
    return fingerprint.compare_with_edits(spark, docs, fingerprint.lexicon(docs))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    return quality.score_quality(spark, docs, read_table(spark, tables_dir, "labels"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"))


def summarise_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): how many stretches repeat the same
    few words, the longest of them, and digests of all of them and of the text
    that is left when each is cut down to one period."""
    prepare_session(spark)
    found = docs.select("doc_id", repetition.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    by_length = F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start.alias("start"), r.period.alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(by_length))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = _table(spark, tables_dir, "documents")
    return ranked_search.search(spark, docs, read_table(spark, tables_dir, "benchmark"))


def group_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and which one stays."""
    return exact_dedup.group_equal_texts(spark, read_table(spark, tables_dir, "documents"))
