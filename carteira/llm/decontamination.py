"""Benchmark decontamination with suffix arrays over the training documents.

Every shard of documents gets a suffix array: the starts of its word runs in dictionary order.
Every suffix of every benchmark item is looked up in it by binary search, which yields all
places where at least a window of the item stands verbatim. Overlapping windows join into the
longest matches. A suffix can only match if it opens with enough words that benchmarks use at
all, so the other starts are left out of the array.

Benchmarks are sent to the tasks in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.llm.stored import prepare_workers
from carteira.llm.words import LETTERS_DIGITS, Words, pieces, split_words

#: Characters of benchmark text in one block.
BLOCK_CHARS = 16_000_000
MATCH = T.StructType([T.StructField("item", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def _dictionary_keys(codes: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` word codes from each start as byte strings that sort in the same order."""
    table = codes[starts[:, None] + np.arange(depth)].astype(">u4")
    return np.ascontiguousarray(table).view(f"S{4 * depth}")[:, 0]


class Suffixes:
    """Windows of benchmark items: all suffixes of each item, cut to ``window`` words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.names = [name for name, _ in items]
        self.window = window
        found = [split_words(p, LETTERS_DIGITS) for p in pieces(pa.array([text for _, text in items], pa.large_string()))]
        words = np.concatenate([w.hashes for w in found] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([np.diff(w.spans) for w in found] or [np.zeros(0, np.int64)])
        self.vocabulary = np.unique(words)
        codes = np.concatenate([np.searchsorted(self.vocabulary, words) + 1, np.zeros(window, np.int64)])
        begins = np.cumsum(counts) - counts
        n_windows = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        items_of = np.repeat(np.arange(len(items)), n_windows)
        starts = np.arange(n_windows.sum()) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + begins[items_of]
        lengths = np.minimum(counts, window)[items_of]
        table = codes[starts[:, None] + np.arange(window)]
        table[np.arange(window)[None, :] >= lengths[:, None]] = 0
        key = np.ascontiguousarray(np.column_stack([table, items_of]).astype(">u4")).view(f"S{4 * window + 4}")[:, 0]
        _, once = np.unique(key, return_index=True)
        self.item, self.length, table = items_of[once], lengths[once], table[once]
        self.offset = (starts - begins[items_of])[once]
        self.low = np.ascontiguousarray(table.astype(">u4")).view(f"S{4 * window}")[:, 0]
        table[np.arange(window)[None, :] >= self.length[:, None]] = 0xFFFFFFFF
        self.high = np.ascontiguousarray(table.astype(">u4")).view(f"S{4 * window}")[:, 0]
        self.shortest = int(self.length.min()) if len(once) else 0

    def matches(self, words: Words) -> list[list[dict]]:
        """For every row its longest matches: item, first word and the word after the last."""
        out: list[list[dict]] = [[] for _ in range(len(words.spans) - 1)]
        n = len(words.hashes)
        if not n or not self.shortest:
            return out
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        codes = np.concatenate([np.where(known, at + 1, 0), np.zeros(self.window, np.int64)])
        row = np.repeat(np.arange(len(out)), np.diff(words.spans))
        # How many known words of the same row follow from each place on.
        stops = np.flatnonzero(~known | np.append(row[1:] != row[:-1], True))
        stop = stops[np.searchsorted(stops, np.arange(n))]
        ahead = stop - np.arange(n) + known[stop]
        starts = np.flatnonzero(ahead >= self.shortest)
        if not len(starts):
            return out
        keys = codes[starts[:, None] + np.arange(self.window)]
        keys[np.arange(self.window)[None, :] >= ahead[starts][:, None]] = 0
        keys = np.ascontiguousarray(keys.astype(">u4")).view(f"S{4 * self.window}")[:, 0]
        order = np.argsort(keys, kind="stable")
        suffixes, keys = starts[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        hits = np.flatnonzero(last > first)
        if not len(hits):
            return out
        times = (last - first)[hits]
        places = suffixes[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[hits], times)]
        item, length, offset = (np.repeat(x[hits], times) for x in (self.item, self.length, self.offset))
        order = np.lexsort((places, item, row[places]))
        places, item, length, offset = places[order], item[order], length[order], offset[order]
        # A window extends the one before it if it follows as far behind in the item as in the text.
        fresh = np.ones(len(places), bool)
        fresh[1:] = (row[places[1:]] != row[places[:-1]]) | (item[1:] != item[:-1]) | (places[1:] > places[:-1] + length[:-1])
        fresh[1:] |= np.diff(places) != np.diff(offset)
        opens = np.flatnonzero(fresh)
        closes = np.append(opens[1:], len(places)) - 1
        for o, c in zip(opens, closes, strict=True):
            r = row[places[o]]
            base = words.spans[r]
            out[r].append({"item": self.names[item[o]], "start": places[o] - base, "end": places[c] + length[c] - base})
        return out


def _match_batches(block, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = block.value
        for batch in batches:
            found, counts = [], []
            for piece in pieces(batch.column("text")):
                words = split_words(piece, LETTERS_DIGITS)
                found += suffixes.matches(words)
                counts.append(np.diff(words.spans))
            before = batch.column("matches").to_pylist()
            both = [a + b for a, b in zip(before, found, strict=True)]
            columns = [batch.column("row"), batch.column("text"), pa.array(np.concatenate(counts) if counts else [], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(both, schema.field("matches").type)], names=["row", "text", "n_words", "matches"])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in blocks of bounded size, one at a time."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(item[1] or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item[0], item[1]))
        size += len(item[1] or "")
    yield block


def verbatim_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the passages of ``window`` or more words that documents share with benchmark items.

    ``documents`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``. An item shorter
    than a window must occur as a whole; one without words matches nothing. Words are runs of
    letters and digits, A-Z lower-cased. Returns a row for every document: ``row`` (all its
    columns), ``n_words``, ``n_hit`` (words inside a match) and ``matches`` (item, first word,
    word after the last). A null text has no words. Items that share an id count as one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = documents.sparkSession
    prepare_workers(spark)
    schema = T.StructType(
        [
            T.StructField("row", documents.schema),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("matches", T.ArrayType(MATCH)),
        ]
    )
    found = documents.select(
        F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"),
        F.col("text").cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(T.ArrayType(MATCH)).alias("matches"),
    )
    for items in _blocks(benchmark):
        block = spark.sparkContext.broadcast(Suffixes(items, window))
        found = found.mapInArrow(_match_batches(block, to_arrow_schema(schema)), schema)
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda seen, m: F.struct(
            (seen["n"] + F.greatest(m["end"] - F.greatest(m["start"], seen["reach"]), F.lit(0))).alias("n"),
            F.greatest(seen["reach"], m["end"]).alias("reach"),
        ),
        lambda seen: seen["n"],
    )
    return found.select("row", "n_words", covered.alias("n_hit"), "matches")


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    found = verbatim_matches(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    items = F.array_sort(F.array_distinct(F.filter("matches.item", lambda x: x.isNotNull())))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
