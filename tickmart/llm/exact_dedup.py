"""Finding texts that are equal but for white space, by recipes of chunks.

Every text is cut into chunks where its own content says so, and each chunk is
replaced by a short identifier.  A text's recipe is its list of identifiers, in
order: two texts are equal exactly when their recipes are.  So long texts are
compared, grouped and sent around as lists that are some twenty times shorter.

That is exact only if no two different chunks share an identifier, which is
checked: the distinct chunks, each moved once however many texts hold it, are
counted by identifier.  Should two ever clash, all identifiers are made anew.

Everything runs as built-in functions inside Spark.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.sinks.stage import StagedTables

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A chunk ends with the first character after its 255th that isn't a letter, so
# texts that differ in one place have the same chunks again soon after it.
_CHUNK = r"(?s).{255,2047}?\P{L}|.{1,2048}"
_SHARES = 1024  # into which the members of each group are dealt


def without_white_space(text: Column) -> Column:
    for sign in WHITE_SPACE:
        text = F.replace(text, F.lit(sign), F.lit(""))
    return text


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def _identifier(chunk: Column, attempt: int) -> Column:
    """128 bits that stand for a chunk, others in each attempt."""
    return F.struct(
        F.xxhash64(F.lit(2 * attempt), chunk).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("b")
    )


def _clashing(bare: DataFrame, attempt: int) -> bool:
    """Whether two different chunks of the texts share an identifier."""
    distinct = bare.select(F.explode(_chunks(F.col("bare"))).alias("chunk")).distinct()
    shared = distinct.groupBy(_identifier(F.col("chunk"), attempt).alias("id")).agg(F.count("*").alias("n"))
    return not shared.where("n > 1").isEmpty()


def group_equal_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The group of equal texts that every row of ``docs`` (doc_id, text) belongs to.

    Texts are equal if they are the same without ASCII white space; NULL counts
    as empty, and all empty texts are equal.  One row of each group is ``kept``:
    the one whose text has the most characters, white space included, then the
    one with the smallest ``doc_id`` (NULL last), then any one of repeated rows.

    Returns doc_id, keep_id (the ``doc_id`` of the row that stays), group_size,
    kept, and text_sha256, the SHA-256 of the text without white space.
    """
    staged = StagedTables(spark, "exact-dedup")
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), without_white_space(text).alias("bare"))
    attempt = next(i for i in count() if not _clashing(bare, i))
    recipe = F.transform(_chunks(F.col("bare")), lambda chunk: _identifier(chunk, attempt))
    rows = staged.put(
        bare.select(
            "doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"), recipe.alias("recipe"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("share", F.pmod("row", F.lit(_SHARES))),
        "recipes",
    )
    # However large a group is, no task gets more than one share of its rows, or a row for each share.
    order = F.struct((-F.col("n_chars")).alias("n"), F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    shares = rows.groupBy("recipe", "share").agg(F.count("*").alias("size"), F.min(order).alias("first"))
    groups = shares.groupBy("recipe").agg(F.sum("size").alias("group_size"), F.min("first").alias("keep"))
    found = shares.select("recipe", "share").join(groups, "recipe")
    return rows.join(found, ["recipe", "share"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
