"""URL filtering with a bit-parallel wildcard automaton.

All glob rules run at once over each URL. A rule is a row of bits, one per
literal character, packed one after the other into 64-bit words. A character
moves every set bit one place on where the rule has that character, and keeps
it where a wildcard stands. A whole batch of URLs takes each step together in
numpy.

Rules are matched against a canonical URL: a dot, the host with A-Z in lower
case, and the path. ``*`` stands for any characters but a slash, ``**`` for any
characters; a rule must cover the whole URL. As a host has no slash, the rule
``*.example.net/en/**`` fits the host, its subdomains and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import textscan as ts
from larder.sources.tables import read_source

#: Site rules as (host and path prefix, verdict); the longest that fits decides.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Where no site rule fits, URLs that one of these globs fits are blocked: gambling, pills, adverts and spam.
BLOCKED = ("**casino**", "**free-bets**", "**cheap-pills**", "*.ads**", "**/ads/**", "**ads-track**", "**spam**")


class GlobSet:
    """Glob rules compiled to masks; :meth:`fits` tells which of them each text fits."""

    def __init__(self, rules: Sequence[str]) -> None:
        steps: list[tuple[int | None, int]] = []  # literal byte, wildcard after it (1: no slash, 2: any)
        self.ends = []
        for rule in rules:
            steps.append((None, 0))
            raw = rule.encode()
            at = 0
            while at < len(raw):
                if raw[at] == ord("*"):
                    wide = raw[at : at + 2] == b"**"
                    steps[-1] = (steps[-1][0], max(steps[-1][1], 1 + wide))
                    at += 1 + wide
                else:
                    steps.append((raw[at], 0))
                    at += 1
            self.ends.append(len(steps) - 1)
        self.width = len(steps) // 64 + 1
        self.start, self.move, self.stay = (np.zeros(s + (self.width,), dtype=np.uint64) for s in ((), (256,), (256,)))
        for k, (literal, wild) in enumerate(steps):
            word, bit = k // 64, np.uint64(1 << (k % 64))
            if literal is None:
                self.start[word] |= bit
            else:
                self.move[literal, word] |= bit
            if wild:
                self.stay[:, word] |= bit
            if wild == 1:
                self.stay[ord("/"), word] &= ~bit

    def fits(self, texts: pa.Array) -> np.ndarray:
        """A row per text and a column per rule."""
        out = np.zeros((len(texts), len(self.ends)), dtype=bool)
        for low, high, data, bounds in ts.slices(texts):
            sizes = np.diff(bounds)
            order = np.argsort(-sizes, kind="stable")
            begins, sizes = bounds[:-1][order], sizes[order]
            state = np.repeat(self.start[None, :], high - low, axis=0)
            for step in range(int(sizes[0]) if len(sizes) else 0):
                live = int(np.searchsorted(-sizes, -step, side="left"))
                now, letters = state[:live], data[begins[:live] + step]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:live] = (moved & self.move[letters]) | (now & self.stay[letters])
            for column, end in enumerate(self.ends):
                out[low + order, column] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) > 0
        return out


def canonical_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path; both empty for null and where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, site_rules: Sequence[tuple[str, str]] = SITE_RULES, blocked: Sequence[str] = BLOCKED, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Say for every URL whether to allow or to block it, and by which site rule.

    Returns the id, ``host``, ``path``, ``rule`` (null if no site rule fits) and
    ``verdict``, one row per input row. Null URLs and texts without ``://`` have
    an empty host and path, which no site rule fits, and are allowed.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"))
    host, path = canonical_parts(F.col("url"))
    rows = rows.select("id", host.alias("host"), path.alias("path")).withColumn("canonical", F.concat(F.lit("."), "host", "path"))
    ranked = sorted(site_rules, key=lambda r: -len(r[0]))
    globs = GlobSet([f"*.{rule}**" for rule, _ in ranked] + list(blocked))
    names = np.array([r[0] for r in ranked] + [None], dtype=object)
    verdicts = np.array([r[1] for r in ranked], dtype=object)
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = globs.fits(batch.column("canonical"))
            sites, bad = fits[:, : len(ranked)], fits[:, len(ranked) :].any(axis=1)
            rule = np.where(sites.any(axis=1), sites.argmax(axis=1) if len(ranked) else 0, len(ranked))
            verdict = np.append(verdicts, "")[rule]
            verdict = np.where(rule < len(ranked), verdict, np.where(bad, "block", "allow"))
            columns = [batch.column(c) for c in ("id", "host", "path")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[rule], pa.string()), pa.array(verdict, pa.string())], ["id", "host", "path", "rule", "verdict"])

    return rows.mapInArrow(run, f"id {id_type}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_source(spark, tables_dir, "pages"))
