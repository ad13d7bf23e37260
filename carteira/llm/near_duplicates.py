"""Near-duplicate documents from SetSketch registers of their word shingles.

A document's sketch has one register per hash function: the smallest hash of any of its
shingles, stored as a step on an exponential scale and cut off at both ends. Registers of a
union are the larger of the two, so sketches can be merged. Two documents agree in a register
about as often as their sets overlap. Documents that agree in a whole band of registers are
candidates; the likelihood of all their registers together rules out most false ones, and the
full shingle sets decide the rest.

Groups of copies may be large. Equal sets count once. First every document is compared with one
member of each bucket, which joins most of a group. Where buckets still hold several groups, their documents form families, and all pairs between different groups
of a family are compared inside tasks, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.graph import connected_components
from carteira.llm.words import BLANK_SEPARATED, mix, pieces, runs, split_words
from carteira.llm.stored import prepare_workers, shuffled, stored

#: Steps of the exponential scale: each register value stands for hashes 10% smaller.
STEP = 1.1
TOP = 255
#: Sketch pairs further below the best likelihood than this are ruled out (five deviations).
DOUBT = 12.5
#: Documents in a block of the final comparison, and shingles of all of them together.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 22


@dataclass(frozen=True)
class SketchPlan:
    """``bands`` bands of ``rows`` registers each.

    With the defaults, two documents of similarity 0.85 miss each other in every band once in
    four million pairs, those of 0.8 once in thirty thousand.
    """

    bands: int = 26
    rows: int = 5
    shingle: int = 3

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def _sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    for piece in pieces(column):
        words = split_words(piece, BLANK_SEPARATED)
        hashes, bounds = runs(words, shingle)
        for row, count in enumerate(np.diff(words.spans)):
            if count >= shingle:
                found = np.sort(hashes[bounds[row] : bounds[row + 1]])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif count:
                own = words.hashes[words.spans[row] : words.spans[row + 1]]
                order = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                yield mix(np.array([(own * order).sum() + np.uint64(count)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """SetSketch registers of non-empty sets: a row for each set."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), count), np.uint8)
    if not len(sets):
        return out
    random = np.random.default_rng(31)
    keys = random.integers(1, 1 << 63, size=(count, 2), dtype=np.uint64) | np.uint64(1)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) >> 17, prepend=-1))
    for first, last in zip(cuts, [*cuts[1:], len(sets)], strict=True):
        values = np.concatenate(sets[first:last])
        bounds = np.concatenate([[0], np.cumsum(sizes[first : last - 1])]).astype(np.int64)
        least = np.empty((count, last - first), np.uint64)
        work = np.empty_like(values)
        for i, (add, times) in enumerate(keys):
            np.bitwise_xor(values, add, out=work)
            np.multiply(work, times, out=work)
            least[i] = np.minimum.reduceat(work, bounds)
        smallest = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-12))
        out[first:last] = np.clip(np.floor(1 - np.log(smallest) / np.log(STEP)), 0, TOP).T
    return out


def _sketch_batches(plan: SketchPlan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column("text"), plan.shingle))
            full = [s for s in sets if len(s)]
            made = iter(_registers(full, plan.registers))
            marks = [int(mix(s ^ np.uint64(len(s))).sum()) - (1 << 63) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(marks, pa.int64()),
                    pa.array([next(made).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "node", "sketch"],
            )

    return run


def log_likelihood(sizes_a, sizes_b, above, below, equal, similarity):
    """Log-likelihood of a similarity, given how registers of two sets compare.

    ``above`` and ``below`` count the registers where the first sketch is larger or smaller.
    Arrays broadcast against each other.
    """
    a = sizes_a / (sizes_a + sizes_b)
    b = 1 - a
    overlap = np.minimum(similarity, np.minimum(a / b, b / a))
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    up, down = chance(a - b * overlap), chance(b - a * overlap)
    same = np.maximum(1 - up - down, 1e-12)
    return above * np.log(up) + below * np.log(down) + equal * np.log(same)


def likely_similar(sizes_a, sizes_b, above, below, total: int, similarity: float) -> np.ndarray:
    """Whether registers leave room for at least this similarity; sizes must allow it too."""
    # Registers agree at least as often as the sets overlap: most pairs fail on the count alone.
    least = similarity * total - np.sqrt(2 * DOUBT * total * similarity * (1 - similarity))
    out = (total - above - below >= least) & (np.minimum(sizes_a, sizes_b) >= similarity * np.maximum(sizes_a, sizes_b) - 1e-9)
    left = np.flatnonzero(out)
    grid = np.append(np.linspace(0, 1, 26), similarity)
    for first in range(0, len(left), 1 << 14):  # 27 likelihoods a pair: a few MB at a time
        at = left[first : first + (1 << 14)]
        a, b, up, down = (np.broadcast_to(x, out.shape)[at].astype(np.float64)[:, None] for x in (sizes_a, sizes_b, above, below))
        every = log_likelihood(a, b, up, down, total - up - down, grid[None, :])
        out[at] = every[:, grid >= similarity].max(1) >= every.max(1) - DOUBT
    return out


def _pair_filter(similarity: float):
    @F.pandas_udf("boolean")
    def likely(size_a: pd.Series, size_b: pd.Series, sketch_a: pd.Series, sketch_b: pd.Series) -> pd.Series:
        if not len(size_a):
            return pd.Series([], dtype=bool)
        a = np.frombuffer(b"".join(sketch_a), np.uint8).reshape(len(sketch_a), -1)
        b = np.frombuffer(b"".join(sketch_b), np.uint8).reshape(len(sketch_b), -1)
        above, below = (a > b).sum(1), (a < b).sum(1)
        return pd.Series(likely_similar(size_a.to_numpy(), size_b.to_numpy(), above, below, a.shape[1], similarity))

    return likely


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(shared), 8192):
        part = shared[first : first + 8192]
        has = [np.zeros((len(side), len(part)), np.float32) for side in (left, right)]
        for table, side in zip(has, (left, right), strict=True):
            for row, values in zip(table, side, strict=True):
                at = np.minimum(np.searchsorted(part, values), len(part) - 1)
                row[at[part[at] == values]] = 1
        out += has[0] @ has[1].T
    return out


def _links_between(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between different components of two blocks, enough of them to join what belongs together."""
    a, b = (np.frombuffer(b"".join(x["sketch"]), np.uint8).reshape(len(x), -1) for x in (left, right))
    total = a.shape[1]
    above, below = np.empty((len(a), len(b)), np.int64), np.empty((len(a), len(b)), np.int64)
    for i, row in enumerate(a):
        above[i], below[i] = (row > b).sum(1), (row < b).sum(1)
    size_a, size_b = left["n_shingles"].to_numpy()[:, None], right["n_shingles"].to_numpy()[None, :]
    i, j = np.nonzero(left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :])
    fits = likely_similar(size_a[i, 0], size_b[0, j], above[i, j], below[i, j], total, percent / 100)
    i, j = i[fits], j[fits]
    if not len(i):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    rows, i = np.unique(i, return_inverse=True)
    cols, j = np.unique(j, return_inverse=True)
    common = _overlaps([left["set"].iloc[x] for x in rows], [right["set"].iloc[x] for x in cols])[i, j].astype(np.int64)
    true = 100 * common >= percent * (size_a[rows[i], 0] + size_b[0, cols[j]] - common)
    links = pd.DataFrame(
        {
            "a": left["node"].to_numpy()[rows[i[true]]],
            "b": right["node"].to_numpy()[cols[j[true]]],
            "from": left["component"].to_numpy()[rows[i[true]]],
            "to": right["component"].to_numpy()[cols[j[true]]],
        }
    )
    return links.drop_duplicates(["from", "to"])[["a", "b"]]


def _links_in_families(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for _, family in rows.groupby("family"):
            found.append(_links_between(family[family["side"] != 1], family[family["side"] != 0], percent))
        return pd.concat(found)

    return run


def _full_sets(wanted: DataFrame, nodes: DataFrame, texts: DataFrame, plan: SketchPlan) -> DataFrame:
    """The whole shingle set of every wanted node, from the text of the node's first document."""

    @F.pandas_udf("array<long>")
    def shingles(text: pd.Series) -> pd.Series:
        return pd.Series([s.view(np.int64) for s in _sets(pa.array(text, pa.large_string()), plan.shingle)])

    first = nodes.join(shuffled(wanted), "node", "left_semi").select("node", "first.text_key", "first.doc_id")
    return (
        texts.join(shuffled(first), (texts["text_key"] == first["text_key"]) & texts["doc_id"].eqNullSafe(first["doc_id"]))
        .groupBy("node")
        .agg(F.min("text").alias("text"))
        .select("node", shingles("text").alias("set"))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    side = lambda name: shuffled(sets.select(F.col("node").alias(name), F.col("set").alias(f"set_{name}")))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _open_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their components so far, of the buckets that hold more than one component."""
    labelled = members.join(shuffled(labels), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return labelled.join(shuffled(mixed.where("least != most").select("bucket")), "bucket")


def _links_left(opened: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components that still meet in a bucket.

    Members of buckets that overlap form a family. Its members are compared in blocks of bounded
    size; small families share a task.
    """
    first = opened.groupBy("bucket").agg(F.min("node").alias("b"))
    families = connected_components(opened.join(shuffled(first), "bucket").select(F.col("node").alias("a"), "b"))
    families = stored(
        opened.select("node", "component")
        .distinct()
        .join(shuffled(families.withColumnRenamed("component", "family")), "node")
        .join(shuffled(nodes.select("node", "n_shingles")), "node")
    )
    n_blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = families.groupBy("family").agg(n_blocks.alias("blocks"))
    groups = F.lit(families.agg(n_blocks).first()[0] or 1)
    dealt = (
        families.join(shuffled(sizes), "family")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "family",
            "node",
            "component",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), groups)).otherwise(F.col("family")).alias("deal"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
        )
        .join(shuffled(nodes.select("node", "n_shingles", "sketch")), "node")
        .join(shuffled(sets), "node")
    )
    return dealt.groupBy("deal", "low", "high").applyInPandas(_links_in_families(percent), "a long, b long")


def text_key() -> Column:
    """Tells texts of rows that share a doc_id apart."""
    return F.xxhash64("text")


def near_duplicates(documents: DataFrame, percent: int = 85, plan: SketchPlan = SketchPlan()) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union, also by chains.

    ``documents`` needs ``doc_id`` (long) and ``text``. Returns for every row ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links, itself included),
    ``kept`` (doc_id is that id), ``cluster`` (a number shared by the group; null without words)
    and ``text_key``. Null, empty and blank texts have no shingles and link with nothing. Rows
    that repeat a doc_id are documents of their own, each with its own text. A null doc_id gets
    the smallest id of its group if there is one, and is never kept.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select("doc_id", "text").withColumn("text_key", text_key())
    sketched = stored(
        texts.mapInArrow(_sketch_batches(plan), "doc_id long, text_key long, n_shingles long, node long, sketch binary")
    )
    nodes = stored(
        sketched.where("node is not null")
        .groupBy("node")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        )
    )
    band = lambda i: F.xxhash64(F.lit(i), F.substring("sketch", i * plan.rows + 1, plan.rows))
    # Different sets of n shingles overlap by n / (n + 1) at most: smaller ones link with no other set.
    able = nodes.where(F.col("n_shingles") * (100 - percent) >= percent)
    keys = able.select("node", F.explode(F.array(*[band(i) for i in range(plan.bands)])).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(shuffled(shared), "bucket").select("bucket", "node", "members"))

    likely = _pair_filter(percent / 100)
    brief = nodes.select("node", "n_shingles", "sketch")
    side = lambda name: brief.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    sets = stored(_full_sets(members.select("node").distinct(), nodes, texts, plan))
    # Every document meets the first member of each of its buckets.
    leaders = members.groupBy("bucket").agg(F.min("node").alias("b"))
    pairs = (
        members.join(shuffled(leaders), "bucket")
        .where("node != b")
        .select(F.col("node").alias("a"), "b")
        .distinct()
        .join(shuffled(side("a")), "a")
        .join(shuffled(side("b")), "b")
        .where(likely("size_a", "size_b", "sketch_a", "sketch_b"))
        .select("a", "b")
    )
    links = stored(_confirmed(stored(pairs), sets, percent))
    labels = connected_components(links)

    opened = stored(_open_buckets(members.where("members > 2"), labels))
    if not opened.isEmpty():
        labels = connected_components(links.unionByName(_links_left(opened, nodes, sets, percent)))

    groups = sketched.drop("sketch").join(shuffled(labels), "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    smallest = groups.where("cluster is not null").groupBy("cluster").agg(F.min("doc_id").alias("component_id"))
    own_id = F.when(F.col("cluster").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return groups.join(shuffled(smallest), "cluster", "left").select(
        "doc_id",
        "n_shingles",
        own_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == own_id, F.lit(False)).alias("kept"),
        "cluster",
        "text_key",
    )


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame, percent: int = 85, plan: SketchPlan = SketchPlan()) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The smallest doc_id stays; a null one only where the group has no other. Of rows that repeat
    both id and text one stays. Documents without words are in no group and all stay.
    """
    found = near_duplicates(documents, percent, plan).where("cluster is not null").groupBy("cluster", "doc_id", "text_key").count()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    best = found.groupBy("cluster").agg(F.min(rank).alias("best"))
    # Only rows to drop and repeated rows need a mark.
    marks = stored(
        found.join(shuffled(best), "cluster").select("doc_id", "text_key", (rank != F.col("best")).alias("drop"), "count").where("drop or count > 1")
    )
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"), text_key().alias("own_key"))
    same = (F.col("own_key") == marks["text_key"]) & F.col("row.doc_id").eqNullSafe(marks["doc_id"])
    repeated = marks.where("not drop")
    kept = rows.join(shuffled(marks), same, "left_anti")
    if not repeated.isEmpty():
        once = rows.join(shuffled(repeated), same, "left_semi").withColumn("own_id", F.col("row.doc_id")).dropDuplicates(["own_id", "own_key"])
        kept = kept.unionByName(once.drop("own_id"))
    return kept.select("row.*")
