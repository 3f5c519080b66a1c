"""A quality classifier from few labels, by co-training two views of a document.

One classifier sees only the text, the other only the page's metadata.  They
start from the same labelled documents.  In each round, either one labels the
unlabelled documents that it is surest about, and the other one learns from
them too.  At last both are calibrated on labelled documents held out from all
this, and their calibrated scores are combined to score every document.

Fitting uses a bounded sample, picked by a hash of the ids; scoring covers all
documents.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.words import blocks, word_hashes

_PAIRS, _PAGE_SLOTS = 256, 64


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """Per text: how often each kind of character pair and how many distinct words it has."""
    rows = []
    for _, block in blocks(texts):
        hashes, counts = word_hashes(block)
        for text, words in zip(block, np.split(hashes, np.cumsum(counts)[:-1])):
            data = np.frombuffer(text, np.uint8).astype(np.uint32)
            pairs = ((data[:-1] * np.uint32(257) + data[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(24)
            found = np.sqrt(np.bincount(pairs, minlength=_PAIRS) / max(1, len(pairs)))
            rows.append([*found, len(np.unique(words)) / max(1, len(words)), np.log1p(len(words)) / 10])
    return np.array(rows, np.float32).reshape(len(texts), _PAIRS + 2)


def page_features(labels: list[list], length: list[int | None]) -> np.ndarray:
    """Per page: its labels, hashed, and its length; ``labels`` has a list for each column."""
    found = np.zeros((len(length), _PAGE_SLOTS + 2), np.float32)
    for column, values in enumerate(labels):
        for row, value in enumerate(values):
            found[row, zlib.crc32(f"{column}:{value}".encode()) % _PAGE_SLOTS] = 1
    size = np.log1p(np.maximum(np.array([n or 0 for n in length], np.float64), 0)) / 10
    found[:, -2], found[:, -1] = size, size**2
    return found


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logit(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


@dataclass(frozen=True)
class QualityModel:
    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray  # of the calibrated text and page scores
    calibration: tuple[np.ndarray, np.ndarray]
    least_score: float

    def views(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        both = ((text, self.text), (page, self.page))
        return np.column_stack(
            [logit(logit(x, w)[:, None], c) for (x, w), c in zip(both, self.calibration)]
        )

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logit(self.views(text, page), self.combined), -30, 30)))


def co_train(
    text: np.ndarray, page: np.ndarray, labels: np.ndarray, rounds: int = 5, added: float = 0.05,
    kept_good: float = 0.99,
) -> QualityModel:
    """Fit from features of both views; ``labels`` are 1 (good), 0 (bad) and -1 (unknown).

    A quarter of the labelled rows is held out for calibration.  In each round,
    either view labels the share ``added`` of the unknown rows that it is surest
    about, good and bad in the proportion of the labels.  ``least_score`` is set
    so that the share ``kept_good`` of the good rows held out reach it.
    """
    known = np.flatnonzero(labels >= 0)
    held, trained = known[::4], np.setdiff1d(known, known[::4])
    unknown = np.flatnonzero(labels < 0)
    share = labels[trained].mean() if len(trained) else 1.0
    views = (text, page)
    learnt = [labels.astype(np.float64).copy() for _ in views]
    rows = [trained, trained]
    for _ in range(rounds):
        weights = [fit_logistic(x[r], y[r]) for x, r, y in zip(views, rows, learnt)]
        picked = []
        for view, weight in zip(views, weights):
            order = unknown[np.argsort(logit(view[unknown], weight), kind="stable")]
            n = int(added * len(unknown))
            bad, good = order[: round(n * (1 - share))], order[len(order) - round(n * share) :]
            picked.append((bad, good))
        for teacher, pupil in ((0, 1), (1, 0)):
            bad, good = picked[teacher]
            learnt[pupil][bad], learnt[pupil][good] = 0, 1
            rows[pupil] = np.union1d(rows[pupil], np.concatenate([bad, good]))
    weights = [fit_logistic(x[r], y[r]) for x, r, y in zip(views, rows, learnt)]
    calibration = tuple(
        fit_logistic(logit(x[held], w)[:, None], labels[held]) for x, w in zip(views, weights)
    )
    model = QualityModel(*weights, np.zeros(3), calibration, 0.0)
    combined = fit_logistic(model.views(text[held], page[held]), labels[held])
    model = QualityModel(*weights, combined, calibration, 0.0)
    good = held[labels[held] == 1]
    least = np.quantile(model.score(text[good], page[good]), 1 - kept_good) if len(good) else 0.0
    return QualityModel(*weights, combined, calibration, float(min(least, 0.5)))


def score_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, page_columns: tuple[str, ...] = ("lang", "source"),
    length_column: str = "n_chars", sample: int = 6000,
) -> DataFrame:
    """doc_id, score (0 to 1) and kept for every row of ``docs``.

    ``docs`` has doc_id, text and the metadata columns; ``labels`` has doc_id
    and quality (1 good, 0 bad).  At most ``sample`` labelled and as many
    unlabelled documents are fitted on.  NULLs count as an empty text, an own
    label and a length of 0.  With labels of one kind only, or none, nothing can
    be told apart: every score is 1 and every document kept.
    """
    marks = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = docs.select("doc_id").join(marks, "doc_id", "left")
    draw = lambda part: ids.where(part).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = draw("quality is not null").union(draw("quality is null and doc_id is not null"))
    picked = spark.createDataFrame(picked.toArrow()) if not picked.isEmpty() else picked
    columns = [F.col(c).cast("string").alias(f"page_{i}") for i, c in enumerate(page_columns)]
    rows = docs.select(
        "doc_id", F.col("text").cast("binary").alias("text"), *columns, F.col(length_column).cast("long").alias("length")
    )
    views = "struct<text:array<float>,page:array<float>>"

    @F.arrow_udf(views)
    def features(texts: pa.Array, length: pa.Array, *pages: pa.Array) -> pa.Array:
        page = page_features([p.to_pylist() for p in pages], length.to_pylist())
        both = [pa.array(list(x), pa.list_(pa.float32())) for x in (text_features(texts.to_pylist()), page)]
        return pa.StructArray.from_arrays(both, names=["text", "page"])

    names = [f"page_{i}" for i in range(len(page_columns))]
    fitted = (
        rows.join(F.broadcast(picked), "doc_id")  # two samples at most
        .select("doc_id", "quality", features("text", "length", *names).alias("x"))
        .orderBy("doc_id")
        .select("quality", "x.*")
        .toArrow()
    )
    known = fitted.column("quality").fill_null(-1).to_numpy()
    if not {0, 1} <= set(known.tolist()):
        return docs.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    matrix = lambda c: fitted.column(c).combine_chunks().flatten().to_numpy().reshape(fitted.num_rows, -1)
    model = spark.sparkContext.broadcast(co_train(matrix("text"), matrix("page"), known))

    @F.arrow_udf("double")
    def score(texts: pa.Array, length: pa.Array, *pages: pa.Array) -> pa.Array:
        page = page_features([p.to_pylist() for p in pages], length.to_pylist())
        return pa.array(np.round(model.value.score(text_features(texts.to_pylist()), page), 6))

    scored = rows.select("doc_id", score("text", "length", *names).alias("score"))
    return scored.withColumn("kept", F.col("score") >= float(np.floor(model.value.least_score * 1e6) / 1e6))
