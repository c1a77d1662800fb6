"""Finding and masking credentials in texts.

An Aho-Corasick automaton finds the keywords that credentials start with; a regular expression is then
matched only where a keyword stands. Kinds whose tokens end in a checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.common import bound_batches, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Tokens of code and package hosts: a prefix, 30 base-62 characters and the base-62 crc32 of those 30.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
HEX_RUN, HEX_LENGTH = b"h" * 24, 24
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX = bytes(ord("h") if chr(i) in "0123456789abcdef" else ord(".") for i in range(256))
MASK = "[SECRET]"


def has_checksum(body: str, checksum: str) -> bool:
    """Whether ``checksum`` is the base-62 crc32 of ``body``, in six digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == checksum


class SecretFinder:
    """Finds the spans of secrets in a text, as (start, kind, end) in code points."""

    def __init__(self):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for kind, words in KEYWORDS.items():
            for word in words:
                self.automaton.add_word(word, (kind, len(word)))
        self.automaton.make_automaton()

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """All spans by start, then kind in the order of ``KINDS``; none for a null or empty text."""
        if not text:
            return []
        # One byte per code point, so that places in it are places in the text.
        flat = text.encode("latin-1", "replace")
        found, ends = [], dict.fromkeys(KINDS, 0)
        for last, (kind, length) in self.automaton.iter(flat.lower().decode("latin-1")):
            start = last - length + 1
            if start < ends[kind]:
                continue
            if kind == "assign" and (m := ASSIGN.match(text, start)):
                ends[kind] = m.end()
                if len(m[2]) >= 6:
                    found.append((start, 0, m.end()))
            elif kind == "access" and (m := ACCESS.match(text, start)):
                ends[kind] = m.end()
                if m.end() - start >= 20:
                    found.append((start, 1, m.end()))
            elif kind == "checked" and (m := CHECKED.match(text, start)) and has_checksum(m[1], m[2]):
                ends[kind] = m.end()
                found.append((start, 3, m.end()))
        runs = flat.translate(_HEX)
        start = runs.find(HEX_RUN)
        while start >= 0:
            end = runs.find(b".", start + HEX_LENGTH)
            end = len(runs) if end < 0 else end
            found.append((start, 2, end))
            start = runs.find(HEX_RUN, end)
        return sorted(found)


def masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """``text`` with every span, or run of overlapping spans, replaced by ``MASK``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of (kind, start, end) per row, empty where no secret is found."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder()
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in finder.spans(t)] for t in texts], dtype=object)

    return docs.withColumn("spans", find(text))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` masked; rows without one, and null texts, stay as they are."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder()
        for texts in batches:
            yield pd.Series([masked(t, finder.spans(t)) for t in texts], dtype=object)

    return docs.withColumn(text, mask(text))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts per kind, every span, and a digest of those of the three base kinds."""
    found = with_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "checked")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("checked").alias("n_checked"),
    )
