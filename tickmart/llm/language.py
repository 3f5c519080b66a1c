"""Telling the language of documents from several kinds of evidence.

The text speaks through a character model.  Besides it there is what the page
declares, the suffix of its address, and what other pages of its host are
written in.  Each piece of evidence alone is often missing or wrong; Bayes' rule
weighs them: the text and the declaration give likelihoods, and the host gives
the prior.  A host's prior is its own mix of languages, drawn towards the mix of
its address suffix the fewer pages it has, which is in turn drawn towards that
of all pages.

Character counts by declared language, and the mixes by host and suffix, are
grouped aggregations over all documents.  A language has a model as soon as
there is enough text to learn it from, however rare it is among all documents;
where even that is missing, the declaration alone counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.worker_memory import release
from tickmart.llm.words import blocks
from tickmart.sinks.stage import StagedTables

_SLOTS = 1 << 13
_LEAST_TRIPLES = 5000  # of characters in declared texts, for a language to have a model
_PSEUDO_TRIPLES = 1000.0
_TABLES_AT_ONCE = 256  # of counts by language, 64 kB each, in a task
_DECLARED_RIGHT = 0.9
_WEIGHT = 0.2  # of a character triple, as neighbouring ones say much the same
_PSEUDO_PAGES = 20.0
# ASCII letters in lower case and all bytes of other characters; the rest are spaces.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def declared_code(declared: Column) -> Column:
    """The language of a tag such as ``en-US``: its first part in lower case."""
    return F.nullif(F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2,8})", 1), F.lit(""))


def markup_language(html: Column) -> Column:
    """What the ``lang`` attribute of a page's ``html`` element says."""
    found = F.regexp_extract(html, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,8}(?:-[a-z0-9]+)*)""", 1)
    return F.nullif(found, F.lit(""))


def markup_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.trim(F.regexp_replace(bare, r"&[a-zA-Z#0-9]+;", " "))


def address_host(address: Column) -> Column:
    """The host of a URL, or the whole address where it isn't one."""
    return F.lower(F.regexp_extract(address, r"(?s)^(?:.*?://)?([^/?#]*)", 1))


def address_suffix(host: Column) -> Column:
    """The last label of a host name; none for a name without dots."""
    return F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit(""))


def _triples(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the slots of their character triples, and each text's end in them."""
    for _, block in blocks(texts):
        # Two spaces between texts keep their triples apart, so no text's score depends on its neighbours.
        padded = b"  ".join([b"", *block, b""]).translate(_FOLD)
        data = np.frombuffer(padded, np.uint8).astype(np.uint32)
        code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        used = code != 0x202020
        slots = ((code * np.uint32(0x9E3779B1)) >> np.uint32(19))[used]
        ends = np.cumsum([len(text) + 2 for text in block])
        yield slots, np.cumsum(used)[ends - 1]


def _triple_counts(docs: DataFrame) -> DataFrame:
    """(declared, slot, n): how often each declared language has each triple slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        found: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for code, table in found.items():
                slots = np.flatnonzero(table)
                columns = [pa.array([code] * len(slots), pa.string()), pa.array(slots), pa.array(table[slots])]
                yield pa.record_batch(columns, names=["declared", "slot", "n"])
            found.clear()

        for batch in batches:
            codes = iter(batch.column("declared").to_pylist())
            for slots, ends in _triples(batch.column("text").to_pylist()):
                for start, end in zip(np.concatenate([[0], ends]), ends):
                    code = next(codes)
                    if code not in found:
                        if len(found) == _TABLES_AT_ONCE:
                            yield from counted()
                        found[code] = np.zeros(_SLOTS, np.int64)
                    found[code] += np.bincount(slots[start:end], minlength=_SLOTS)
        yield from counted()

    return (
        docs.where("declared is not null")
        .select("declared", F.col("text").cast("binary").alias("text"))
        .mapInArrow(count, "declared string, slot long, n long")
        .groupBy("declared", "slot")
        .agg(F.sum("n").alias("n"))
    )


def _character_model(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages with enough text, and the log-probability of each triple slot (rows) in each (columns).

    Where a language has little text, its probabilities are drawn towards those
    of all languages together, so a small model is no likelier for odd texts.
    """
    enough = counts.groupBy("declared").agg(F.sum("n").alias("total")).where(F.col("total") >= _LEAST_TRIPLES)
    rows = counts.join(enough.select("declared"), "declared", "left_semi").toArrow()
    codes = rows.column("declared").to_pylist()
    languages = sorted(set(codes))
    place = {code: i for i, code in enumerate(languages)}
    found = np.zeros((_SLOTS, len(languages)))
    found[rows.column("slot").to_numpy(), [place[code] for code in codes]] = rows.column("n").to_numpy()
    overall = found.sum(1, keepdims=True) + 0.5
    found += _PSEUDO_TRIPLES * overall / overall.sum()
    return languages, np.log(found / found.sum(0)).astype(np.float32)


def _text_evidence(spark: SparkSession, text: Column, model: np.ndarray) -> Column:
    """The weighted log-likelihood of ``text`` in each language; NULL without letters."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        release()
        found = []
        for slots, ends in _triples(texts.to_pylist()):
            lengths = np.diff(ends, prepend=0)
            totals = np.empty((len(ends), shared.value.shape[1]))
            for i, column in enumerate(shared.value.T):
                sums = np.cumsum(np.append(np.float32(0), column[slots]), dtype=np.float64)
                totals[:, i] = np.diff(sums[ends], prepend=0) * _WEIGHT
            found += [row.tolist() if n else None for row, n in zip(totals, lengths)]
        return pa.array(found, pa.list_(pa.float64()))

    # Spark would judge each text again for a condition on the outcome, in a further Python worker.
    return evidence.asNondeterministic()(text.cast("binary"))


def identify(
    spark: SparkSession, docs: DataFrame, text: Column, declared: Column, address: Column, least: float = 0.5
) -> DataFrame:
    """Add a struct ``language_id`` of language, confidence and kept to ``docs``.

    A column of that name in ``docs`` is replaced.
    ``language`` is the likeliest one of those with enough declared text to learn
    from, and ``confidence`` its posterior probability.  A text that is declared
    to be in another language keeps that one, with the confidence that
    declarations deserve in general.  ``kept`` is false where the confidence is
    below ``least`` or the text has no letters; such a text, NULL included, has
    no language.  If no language has enough text, undeclared texts with letters
    are kept without a language.
    """
    staged = StagedTables(spark, "language")
    row = docs.select(
        F.struct("*").alias("row"), text.alias("text"), declared_code(declared).alias("declared"),
        address_host(address).alias("host"),
    )
    others = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "language_id"]
    languages, model = _character_model(staged.put(_triple_counts(row), "triples"))
    if not languages:
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        told = letters & F.col("declared").isNotNull()
        return row.select(*others, F.struct(
            F.when(told, F.col("declared")).alias("language"),
            F.when(told, F.lit(_DECLARED_RIGHT)).alias("confidence"),
            (letters & (~told | F.lit(_DECLARED_RIGHT >= least))).alias("kept"),
        ).alias("language_id"))
    row = row.withColumn("likelihoods", _text_evidence(spark, F.col("text"), model))
    hosts = staged.put(_host_priors(row, len(languages)), "hosts")
    names = F.array(*map(F.lit, languages))
    wrong = (1 - _DECLARED_RIGHT) / max(1, len(languages) - 1)

    def weigh(likelihood: Column, i: Column) -> Column:
        says = F.when(F.get(names, i) == F.col("declared"), _DECLARED_RIGHT).otherwise(wrong)
        said = F.when(F.array_contains(names, F.col("declared")), F.log(says)).otherwise(0.0)
        return likelihood + said + F.coalesce(F.log(F.get("prior", i)), F.lit(0.0))

    weighed = row.join(hosts, "host", "left").withColumn("scores", F.transform("likelihoods", weigh))
    best = F.array_max("scores")
    mass = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    # A declared language without a model can't be compared with the others.
    only_declared = F.col("likelihoods").isNotNull() & ~F.array_contains(names, F.col("declared"))
    confidence = F.when(only_declared, F.lit(_DECLARED_RIGHT)).otherwise(F.round(1 / mass, 6))
    likeliest = F.get(names, (F.array_position("scores", best) - 1).cast("int"))
    return weighed.select(*others, F.struct(
        F.when(only_declared, F.col("declared")).otherwise(likeliest).alias("language"),
        confidence.alias("confidence"),
        F.coalesce(confidence >= least, F.lit(False)).alias("kept"),
    ).alias("language_id"))


def _host_priors(row: DataFrame, n: int) -> DataFrame:
    """(host, prior): each host's smoothed mix of languages, judged by text alone."""
    best = F.array_position("likelihoods", F.array_max("likelihoods"))
    judged = row.where("likelihoods is not null and host is not null").groupBy("host").agg(
        *(F.sum(F.when(best == i + 1, 1).otherwise(0)).alias(f"n{i}") for i in range(n))
    )
    judged = judged.withColumn("suffix", F.coalesce(address_suffix(F.col("host")), F.lit("")))
    counts = [f"n{i}" for i in range(n)]
    suffixes = judged.groupBy("suffix").agg(*(F.sum(c).alias(f"s{c}") for c in counts))
    overall = judged.agg(*(F.sum(c).alias(c) for c in counts)).head()
    everywhere = sum(x or 0 for x in overall) + n

    def mix(prefix: str, above: list[Column]) -> list[Column]:
        size = sum((F.col(prefix + c) for c in counts), F.lit(_PSEUDO_PAGES))
        return [(F.col(prefix + c) + _PSEUDO_PAGES * share) / size for c, share in zip(counts, above)]

    suffix_mix = mix("s", [F.lit(((x or 0) + 1) / everywhere) for x in overall])
    return judged.join(suffixes, "suffix").select("host", F.array(*mix("", suffix_mix)).alias("prior"))
