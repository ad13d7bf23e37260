"""Quality rules as a ledger: every rule is evaluated once, policies are applied afterwards.

The ledger keeps a document's measurements and one bit for each rule that it fails. A policy is
a named, versioned set of rules, hence a mask: a document passes if no masked bit is set. What
each rule alone is responsible for comes from counts per bit pattern, without reading a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.stored import prepare_workers
from carteira.llm.words import CASED_WORDS, LINES, Piece, pieces, runs, split_words

WINDOW = 8
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: A rule's condition holds where a document fails it. A rule's bit is its place in this list.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 30 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "short_words": "word_chars < 2 * n_words",
}
#: Rules of each policy version; earlier versions stay so that their decisions can be repeated.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "repeated_lines", "symbols"),
    "v2": tuple(RULES),
}


def _repeated(words, n: int) -> np.ndarray:
    """Words of each row that lie in a window found more than once in it."""
    hashes, bounds = runs(words, WINDOW)
    row = np.repeat(np.arange(n, dtype=np.uint64), np.diff(bounds))
    keys = hashes ^ (row * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n, np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    found = np.flatnonzero(twice[at] == keys)
    starts = found + (words.spans[:-1] - bounds[:-1])[row[found].astype(np.int64)]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return covered[words.spans[1:]] - covered[words.spans[:-1]]


def measure(piece: Piece) -> list[np.ndarray]:
    """The measurements of every text in a piece, in the order of their names."""
    n = len(piece.bounds) - 1
    words, lines = split_words(piece, CASED_WORDS), split_words(piece, LINES)
    per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[piece.bounds])
    characters = CASED_WORDS.inside[piece.data] & ((piece.data & 0xC0) != 0x80)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    row = np.repeat(np.arange(n), np.diff(lines.spans))[filled]
    keys = np.sort(lines.hashes[filled] ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    n_lines = np.bincount(row, minlength=n)
    n_dup = np.zeros(n, np.int64)
    if (keys[1:] == keys[:-1]).any():
        pairs = np.unique(np.column_stack([row.astype(np.uint64), lines.hashes[filled]]), axis=0)
        n_dup = n_lines - np.bincount(pairs[:, 0].astype(np.int64), minlength=n)
    return [np.diff(words.spans), per_row(characters), per_row(_SYMBOL[piece.data]), n_lines, n_dup, _repeated(words, n)]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure(piece) for piece in pieces(batch.column("text"))]
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [[]] * len(_MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", *_MEASURES])


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measure every document and note which rules it fails.

    ``documents`` needs ``doc_id`` and ``text``. Returns ``doc_id``, the measurements and
    ``failures``, a long with a bit for each failed rule. A null text has no words or lines.
    """
    prepare_workers(documents.sparkSession)
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in _MEASURES)
    measured = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure_batches, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy version."""
    names = list(RULES)
    mask = sum(1 << names.index(rule) for rule in POLICIES[policy])
    return F.col("failures").bitwiseAND(F.lit(mask)) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule rejects."""
    names = list(RULES)
    mask = sum(1 << names.index(rule) for rule in POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        patterns.select("failures", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )


def judged_documents(spark, tables_dir: str) -> DataFrame:
    """Measurements of every document, and whether the current policy keeps it."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base")).alias("base_failed"), passes("v2").alias("kept"), "failures"
    )
