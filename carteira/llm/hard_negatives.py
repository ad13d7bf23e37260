"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Scores are exact inner products of integer vectors, computed without multiplying. For every eight
dimensions of an anchor a table holds the sums of all 256 subsets of its values. A candidate's values
are packed by binary place, so each place has one byte for eight dimensions. These bytes look up
subset sums, which are shifted by their place and added.

Anchors go out in groups of bounded size. Every group meets all rows where they lie, once to find the
positives among rows of its label and once to find the negatives among the others. Each task keeps
only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.llm.stored import prepare_workers, stored

#: Integer values of the anchors that are sent out at once.
GROUP_VALUES = 1 << 22
#: Anchors and candidates scored at once: the scores and tables of a block fit into the processor's cache.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 64, 2048
#: Larger values could overflow a score.
LARGEST = 1 << 24


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros to a multiple of eight."""
    lengths = vectors.str.len().to_numpy(np.int64)
    out = np.zeros((len(vectors), max(8, -(-lengths.max(initial=0) // 8) * 8)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([np.zeros(0, np.int64), *vectors])
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and byte: the sum of each anchor's values where the byte has ones."""
    ones = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    return np.stack([ones @ anchors[:, at : at + 8].T for at in range(0, anchors.shape[1], 8)])


def packed_places(candidates: np.ndarray) -> np.ndarray:
    """The binary places of all values, the last one with the sign; a byte holds eight dimensions of a row."""
    places = int(np.abs(candidates).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((candidates >> place & 1).astype(np.uint8), axis=1) for place in range(places)])


def scores(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    total = np.zeros((packed.shape[1], tables.shape[2]), np.int64)
    for place, own in enumerate(packed):
        here = np.zeros_like(total)
        for table, byte in zip(tables, own.T, strict=False):  # dimensions that only one side has add nothing
            here += table[byte]
        total += -(here << place) if place == len(packed) - 1 else here << place
    return total


def _best(found: pd.DataFrame, keys: list[str], count: int) -> pd.DataFrame:
    """The rows of highest score for each key, the smaller ids among equals."""
    found = found.iloc[np.lexsort([found["id"], -found["score"], *[found[k] for k in reversed(keys)]])]
    return found[found.groupby(keys).cumcount() < count]


@dataclass(frozen=True)
class Anchors:
    """A group of anchors. ``wanted`` are the score ranges to fill: of which anchor (its place in the
    group), least and largest score; ``same_label`` tells whose rows may fill them."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    wanted: pd.DataFrame
    same_label: bool
    count: int

    def search(self, ids: np.ndarray, labels: np.ndarray, packed: np.ndarray) -> Iterator[pd.DataFrame]:
        """Rows for the ranges out of a block of candidates; more than ``count`` only where scores are equal."""
        for first in range(0, len(self.ids), ANCHOR_BLOCK):
            block = slice(first, first + ANCHOR_BLOCK)
            every = scores(subset_sums(self.values[block]), packed)
            fits = (labels[:, None] == self.labels[block]) == self.same_label
            fits &= ids[:, None] != self.ids[block]
            inside = self.wanted[(self.wanted["anchor"] >= first) & (self.wanted["anchor"] < first + ANCHOR_BLOCK)]
            if not len(inside):
                continue
            at = inside["anchor"].to_numpy() - first
            mine, open_ = every[:, at], fits[:, at]
            open_ = open_ & (mine >= inside["least"].to_numpy()) & (mine <= inside["most"].to_numpy())
            if len(ids) > self.count:
                lowest = np.iinfo(np.int64).min
                cut = np.partition(np.where(open_, mine, lowest), len(ids) - self.count, axis=0)[len(ids) - self.count]
                open_ &= mine >= cut
            row, column = np.nonzero(open_)
            yield pd.DataFrame({"range": inside.index.to_numpy()[column], "id": ids[row], "score": mine[row, column]})


def _search_batches(group):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = group.value
        best = pd.DataFrame({"range": [], "id": [], "score": []}, dtype="int64")
        for batch in batches:
            for first in range(0, len(batch), CANDIDATE_BLOCK):
                rows = batch.iloc[first : first + CANDIDATE_BLOCK]
                packed = packed_places(_matrix(rows["vector"]))
                found = anchors.search(rows["id"].to_numpy(), rows["label"].to_numpy(), packed)
                best = _best(pd.concat([best, *found]), ["range"], anchors.count)
        yield best

    return run


def _found(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """The best rows of all tables for every range of a group of anchors, with their ranks."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)
    every = rows.mapInPandas(_search_batches(sent), "range long, id long, score long")
    order = Window.partitionBy("range").orderBy(F.desc("score"), "id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.count)


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that can be scored, each value times ``scale`` rounded down.

    Rows with a null id, label, vector or component are left out, as are those with a component that
    isn't finite or has more than 24 binary digits before the point once scaled. Of rows that share an
    id, the one of smallest label and vector counts.
    """
    value = lambda x: x.cast("double") * scale
    sound = F.forall("embedding", lambda x: F.abs(value(x)) < LARGEST)  # NaN counts as larger than any number
    whole = F.transform("embedding", lambda x: F.floor(value(x)))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
        .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Find rows of another label whose score comes close to that of an anchor's positives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding`` (numbers); ``is_anchor`` is a condition on
    ``id``. A row's score is its inner product with the anchor, in units of 1/256 a component (see
    ``integer_vectors`` for rows left out). Higher scores come first, and smaller ids among equals. An
    anchor's positives are its first other rows of the same label. Its negatives for a positive are the
    first rows of other labels that reach ``percent`` of the positive's score without exceeding it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive without such rows has none here, nor has one of negative score.
    Vectors may differ in length: missing components count as 0. Every row is scored once with every
    anchor, so the work grows with the product of both.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = stored(integer_vectors(vectors))
    chosen = stored(rows.where(is_anchor))
    values = chosen.agg(F.sum(F.size("vector") + 8)).first()[0] or 0
    groups = -(-values // GROUP_VALUES)
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for group in range(groups):
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toPandas()
        if not len(own):
            continue
        ids, labels, matrix = own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"])
        whole = np.iinfo(np.int64)
        anywhere = pd.DataFrame({"anchor": np.arange(len(own)), "least": whole.min + 1, "most": whole.max})
        best = _found(rows, Anchors(ids, labels, matrix, anywhere, True, positives)).toPandas()
        best = best[best["score"] >= 0].reset_index(drop=True)
        score = best["score"].to_numpy()
        near = pd.DataFrame({"anchor": best["range"], "least": -(-percent * score // 100), "most": score})
        found = _found(rows, Anchors(ids, labels, matrix, near, False, negatives))
        pairs = spark.createDataFrame(
            pd.DataFrame({"range": best.index, "anchor_id": ids[best["range"]], "positive_id": best["id"], "positive_score": score}),
            "range long, anchor_id long, positive_id long, positive_score long",
        )
        out = out.unionByName(
            stored(found.join(F.broadcast(pairs), "range").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ))
        )
    return out
