"""URL filters: a bit-parallel automaton that runs all wildcard patterns over a URL at once.

Every pattern takes a run of bits, one for each literal character and one for its start. For
each byte of the URL one shift and two masks advance all patterns together. In a pattern ``*``
stands for any characters except a slash and ``**`` for any at all; it has to cover the whole
canonical URL, which is the host in lower case and the path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.stored import prepare_workers
from carteira.llm.words import pieces

#: Host and path rules, the longest that fits decides. A host stands for its subdomains too.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Patterns that block a URL which no site rule decides.
BLOCKED = ("*pills*/**", "*casino*/**", "*porn*/**", "**/ads/**", "**.exe", "**.zip", "ads.*/**", "*.ads.*/**")


class ShiftAnd:
    """Wildcard patterns packed into 64-bit words."""

    def __init__(self, patterns: Iterable[str]):
        steps: list[dict[int, None] | int] = []
        self.first, self.last, loops = [], [], {}
        for pattern in patterns:
            self.first.append(len(steps))
            steps.append(-1)
            for token in re.findall(rb"\*\*|\*|.", pattern.encode(), re.DOTALL):
                if token in (b"*", b"**"):
                    loops[len(steps) - 1] = loops.get(len(steps) - 1, False) or token == b"**"
                else:
                    steps.append(token[0])
            self.last.append(len(steps) - 1)
        size = max(len(steps), 1)
        moves, stays = np.zeros((256, size), bool), np.zeros((256, size), bool)
        for bit, byte in enumerate(steps):
            if byte >= 0:
                moves[byte, bit] = True
        for bit, any_byte in loops.items():
            stays[:, bit] = True
            stays[ord("/"), bit] = any_byte
        start = np.zeros((1, size), bool)
        start[0, self.first] = True
        self.moves, self.stays, self.start = (self._pack(x) for x in (moves, stays, start))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def match(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which patterns cover which text: a row for every text, a column for every pattern."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = bounds[:-1][order], sizes[order]
        state = np.repeat(self.start, len(sizes), axis=0)
        for place in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -place, "left"))
            byte = data[begins[:live] + place]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.moves[byte]) | (now & self.stays[byte])
        last = np.array(self.last, np.int64)
        out = np.zeros((len(sizes), len(last)), bool)
        out[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1) == 1
        return out


def canonical(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for a null or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1)).otherwise("")
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.substring(rest, F.length(host) + 1, F.length(rest))


def judge_urls(pages: DataFrame, rules: dict[str, str] = SITE_RULES, blocked: Iterable[str] = BLOCKED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` column; columns of these names are replaced.

    The longest site rule that fits gives the verdict. Without one ``rule`` is null, and the URL
    is blocked if any pattern in ``blocked`` covers it, else allowed. A null URL is allowed.
    """
    prepare_workers(pages.sparkSession)
    names = sorted(rules, key=lambda r: (-len(r), r))
    patterns = [p for rule in names for p in (f"{rule}**", f"*.{rule}**")] + list(blocked)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ShiftAnd(patterns)
        table = np.array([*names, None], object)
        verdicts = np.array([*(rules[n] for n in names), "allow", "block"], object)
        for urls in batches:
            parts = [automaton.match(p.data, p.bounds) for p in pieces(pa.array(urls, pa.large_string()))]
            hits = np.concatenate(parts) if parts else np.zeros((0, len(patterns)), bool)
            fits = hits[:, : 2 * len(names)].reshape(len(hits), len(names), 2).any(2)
            rule = np.where(fits.any(1), fits.argmax(1), len(names)) if names else np.zeros(len(hits), np.int64)
            bad = hits[:, 2 * len(names) :].any(1)
            yield pd.DataFrame({"rule": table[rule], "verdict": verdicts[rule + ((rule == len(names)) & bad)]})

    host, path = canonical(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", judge(F.concat("host", "path")))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
