"""Allow and block rules over URLs, matched by a bit-parallel automaton.

All glob patterns are packed side by side into 64-bit masks, one bit for each
position of each pattern. A step of the automaton reads one character and moves
every pattern of every URL of a batch at once (Shift-And with self-loops for
wildcards), so the cost grows with the packed length of the rules and the length
of the URLs, not with their product over single rules.

Globs: ``?`` stands for one character and ``*`` for any run of characters, both
without ``/``; ``**`` stands for any run at all. A pattern covers the whole
canonical URL, which is a dot, the host and the path: ``.www.example.org/a/b``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``label`` is what results report; rules without one are general wildcards."""
    verdict: str
    glob: str
    label: str | None = None


def host_rule(verdict: str, address: str) -> UrlRule:
    """A rule for a host with all its subdomains and a path prefix, like ``example.org/en/``."""
    return UrlRule(verdict, f"*.{address}**", address)


# Hosts that exist for link spam or advertising, whatever their domain.
GENERAL_RULES = (
    UrlRule(BLOCK, "*spam**"),
    UrlRule(BLOCK, "*.ads.**"),
    UrlRule(BLOCK, "*.adserver.**"),
)


class GlobAutomaton:
    """Tells for each text which of the patterns covers it first in the given order."""

    def __init__(self, globs: Iterable[str]):
        steps: list[str | None] = []     # the character that leads from this bit to the next
        loops: dict[int, bool] = {}      # bit: whether its wildcard also takes "/"
        self.first, self.last = [], []
        for glob in globs:
            self.first.append(len(steps))
            at = 0
            while at < len(glob):
                if glob[at] == "*":
                    wide = glob.startswith("**", at)
                    loops[len(steps)] = loops.get(len(steps), False) or wide
                    at += 1 + wide
                else:
                    steps.append(glob[at])
                    at += 1
            self.last.append(len(steps))
            steps.append(None)
        self.words = -(-len(steps) // 64)
        letters = sorted({c for c in steps if c not in (None, "?")} | {"/"})
        self.alphabet = np.array([ord(c) for c in letters], dtype=np.uint32)
        self.moves = np.zeros((len(letters) + 1, self.words), dtype=np.uint64)
        self.stays = np.zeros_like(self.moves)
        for row, letter in enumerate([*letters, None]):   # the last row is any other character
            for bit, step in enumerate(steps):
                if step is not None and (step == letter or step == "?" and letter != "/"):
                    self._set(self.moves[row], bit)
            for bit, wide in loops.items():
                if wide or letter != "/":
                    self._set(self.stays[row], bit)
        self.start = np.zeros(self.words, dtype=np.uint64)
        for bit in self.first:
            self._set(self.start, bit)

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << bit % 64)

    def first_match(self, texts: list[str]) -> np.ndarray:
        """Index of the first pattern that covers each text, or -1."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        place = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        letters = np.where(self.alphabet[place] == points, place, len(self.alphabet))
        begins = (np.cumsum(lengths) - lengths)[order]
        ordered = lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        active = len(texts)
        for step in range(int(lengths.max(initial=0))):
            while ordered[active - 1] <= step:
                active -= 1
            letter = letters[begins[:active] + step]
            now = state[:active]
            moved = now & self.moves[letter]
            shifted = moved << one
            shifted[:, 1:] |= moved[:, :-1] >> top
            state[:active] = shifted | now & self.stays[letter]
        ends = np.array(self.last)
        hits = (state[:, ends // 64] >> (ends % 64).astype(np.uint64)) & one
        found = np.full(len(texts), -1, dtype=np.int64)
        found[order] = np.where(hits.any(axis=1), hits.argmax(axis=1), -1)
        return found


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, url: str, rules: Iterable[UrlRule],
               general: Iterable[UrlRule] = GENERAL_RULES, otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``wildcard`` for each URL.

    Of the labelled rules that fit, the longest label decides (the earlier one
    among equals). URLs that none fits get the verdict of the first fitting
    general rule, whose glob is then in ``wildcard``, else ``otherwise``. A null
    URL or one without ``://`` has an empty host and path. Columns of ``df``
    with one of the five names are replaced.
    """
    ranked = [*sorted(rules, key=lambda r: -len(r.label)), *general]
    automaton = GlobAutomaton(r.glob for r in ranked)

    @F.pandas_udf(T.IntegerType())
    def first_rule(address: pd.Series) -> pd.Series:
        return pd.Series(automaton.first_match(address.tolist()), dtype="int32")

    def of_rule(values: list[str | None], missing: str | None) -> Column:
        listed = F.array(*[F.lit(v).cast("string") for v in [missing, *values]])
        return F.element_at(listed, F.col("__rule") + 2)

    parts = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    return parts.withColumn("__rule", first_rule(F.concat(F.lit("."), "host", "path"))).withColumns({
        "rule": of_rule([r.label for r in ranked], None),
        "verdict": of_rule([r.verdict for r in ranked], otherwise),
        "wildcard": of_rule([None if r.label else r.glob for r in ranked], None),
    }).drop("__rule")
