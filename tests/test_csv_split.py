"""CSV splitting of raw lines, checked by round trip through Python's csv writer."""

import csv
import io
import random

from pyspark.sql import functions as F

from tickmart.functions.csvtext import field, split_fields, strip_cr

ALPHABET = 'ab ,"x1-.'


def _random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        width = rng.randint(1, 9)
        rows.append([("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))) for _ in range(width)])
    return rows


def _line(fields) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


def test_split_matches_csv_writer(spark):
    rows = [r for r in _random_rows(7) if _line(r) != ""]
    df = spark.createDataFrame([(i, _line(r)) for i, r in enumerate(rows)], "i int, line string")
    f = split_fields("line")
    out = df.select("i", F.size(f).alias("n"), *[field(f, k).alias(f"f{k}") for k in range(1, 10)]).collect()
    for r in sorted(out, key=lambda x: x.i):
        want = rows[r.i]
        assert r.n == len(want), (want, _line(want))
        assert [r[f"f{k}"] for k in range(1, len(want) + 1)] == want


def test_quoted_field_of_any_length(spark):
    text = 'a,b""c' * 20_000
    row = spark.createDataFrame([(f'x,"{text}",y',)], "line string").select(split_fields("line").alias("f"))
    got = row.select(F.size("f"), field(F.col("f"), 2), field(F.col("f"), 3)).head()
    assert tuple(got) == (3, text.replace('""', '"'), "y")


def test_one_trailing_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a,b\r",), ("a,b\r\r",), ("a\rb",)], "line string")
    assert [r.x for r in df.select(strip_cr("line").alias("x")).collect()] == ["a,b", "a,b\r", "a\rb"]
