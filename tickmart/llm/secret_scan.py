"""Finding and masking secrets in texts.

Three patterns find secrets of known form: assignments to a telling name,
cloud access keys and long hexadecimal runs.  Others are found by how badly
they compress: a subword vocabulary writes words and names with several
characters per token, but random strings with hardly two.  Strings that are
random by nature and harmless (digests that are labelled as such, UUIDs) and
strings that merely look odd (identifiers made of words, numbers, markup) are
left out of that test.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.worker_memory import keep

SPANS = "array<struct<kind:string,start:int,end:int>>"
BASE_KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
# A match of the open-ended pattern ends where its run of characters ends, so
# asking for the least length at once finds the same ones.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128})")
_DIGEST_LABEL = re.compile(r"(?:md5|sha-?\d*|digest|checksum|etag|commit|integrity)\W{0,3}$", re.IGNORECASE)
# Words, possibly capitalised, and numbers, joined by the usual separators.  Runs are
# taken whole (``++``), as trying all ways to split a long one would never end.
_IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|\d++|[/_=+-])+")
# Names without digits, such as IS_IN_A_LIST, may also have shorter words between separators.
_NAME = re.compile(
    r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|(?<![A-Za-z])(?:[A-Z]?[a-z]{1,2}|[A-Z]{1,2})(?![A-Za-z])|[/_=+-])+"
)


class SecretFinder:
    def __init__(self, rank_file: bytes, characters_per_token: float):
        import tiktoken

        entries = (line.split() for line in rank_file.splitlines() if line)
        self._encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=r"\S+|\s+",
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in entries},
            special_tokens={},
        )
        self._ratio = characters_per_token

    def _random(self, text: str, start: int, found: str) -> bool:
        if not re.search("[A-Za-z]", found):
            return False
        if _UUID.fullmatch(found) or _IDENTIFIER.fullmatch(found) or _NAME.fullmatch(found):
            return False
        if _DIGEST.fullmatch(found) and _DIGEST_LABEL.search(text[max(0, start - 16) : start]):
            return False
        return len(found) < self._ratio * len(self._encoding.encode_ordinary(found))

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in characters, by start, then assign, access, hex, random."""
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        found += [
            (m.start(), 3, m.end())
            for m in _CANDIDATE.finditer(text)
            if self._random(text, m.start(), m[0])
        ]
        kinds = (*BASE_KINDS, "random")
        return [(kinds[kind], start, end) for start, kind, end in sorted(found)]


def _finder(rank_file: bytes, ratio: float) -> SecretFinder:
    return keep(("secrets", hash(rank_file), ratio), lambda: SecretFinder(rank_file, ratio))


def find_secrets(
    spark: SparkSession, text: Column, rank_file: bytes, characters_per_token: float = 2.2
) -> Column:
    """The secrets in ``text``: an array of kind, start and end (exclusive), in characters.

    A NULL or empty text has none.  Spans of different kinds may overlap.
    """
    shared = spark.sparkContext.broadcast(rank_file)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        finder = _finder(shared.value, characters_per_token)
        rows = (
            [{"kind": k, "start": s, "end": e} for k, s, e in finder.spans(text.as_py())]
            for text in texts
        )
        return pa.array(rows, pa.list_(span))

    return found(text)


def mask(text: Column, secrets: Column, by: str = "[secret]") -> Column:
    """``text`` with every span of ``secrets`` replaced, overlapping spans as one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        done = F.when(span.start >= state.at, F.concat(state.done, gap, F.lit(by))).otherwise(state.done)
        return F.struct(done.alias("done"), F.greatest(state.at, span.end).alias("at"))

    rest = lambda state: F.concat(state.done, F.substring(text, state.at + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
