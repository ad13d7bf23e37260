"""Document quality as a Bradley-Terry strength learned from preference pairs.

Each labelled pair of a good and a poor document is one comparison that the good one won. The
strength is linear in text measures, so a comparison depends on the difference of two feature
rows alone, and a logistic loss over such differences fits it. The cut is a quantile of the
strengths of the labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.labels import held_out
from carteira.llm.words import BLANK_SEPARATED, pieces, runs, split_words
from carteira.llm.stored import prepare_workers, stored
from carteira.operators.ordered import running_totals
from carteira.operators.quantiles import add_buckets, exact_quantiles

#: Documents of the other kind that each labelled document is compared with, and pairs in all, at least.
RIVALS = 5
PAIRS = 100_000
ACCEPTED = 0.3

#: Byte classes that are counted, in order: other, upper, lower, digit, blank, line end, then signs.
_CLASSES = np.zeros(256, np.int64)
for _number, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), [32, 9], [10], b"*#$%&", b"!", b"|", b".,;:?"], 1):
    _CLASSES[list(_bytes)] = _number
N_FEATURES = 15


def text_features(column: pa.Array) -> np.ndarray:
    """Measures of every text: shares of characters, repetition, lengths. Rows of zeros without words."""
    out = [np.zeros((0, N_FEATURES))]
    for piece in pieces(column):
        words = split_words(piece, BLANK_SEPARATED)
        n, sizes, counts = len(piece.bounds) - 1, np.diff(piece.bounds), np.diff(words.spans)
        row = np.repeat(np.arange(n) * 16, sizes)
        shares = np.bincount(row + _CLASSES[piece.data], minlength=16 * n).reshape(n, 16)[:, :10] / np.maximum(sizes, 1)[:, None]
        of_word = np.repeat(np.arange(n), counts)
        same = np.zeros(len(of_word), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
        triples, bounds = runs(words, 3)
        marks = [
            _distinct(of_word, words.hashes, n) / np.maximum(counts, 1),
            _distinct(np.repeat(np.arange(n), np.diff(bounds)), triples, n) / np.maximum(np.diff(bounds), 1),
            np.bincount(of_word, same, minlength=n) / np.maximum(counts, 1),
            sizes / np.maximum(counts, 1) / 10,
            np.log1p(counts) / 10,
        ]
        found = np.column_stack([shares, *marks])
        found[counts == 0] = 0
        out.append(found)
    return np.concatenate(out)


def _distinct(row: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes in each row."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=n)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_features(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_FEATURES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "features"])


def fit_strength(labelled: DataFrame, penalty: float = 1e-4) -> np.ndarray:
    """Bradley-Terry weights of the features of ``labelled``: ``doc_id``, ``x`` and ``good``.

    A logistic regression without intercept on differences between good and poor documents.
    Every document is compared with several of the other kind. Without both kinds all weights are 0.
    """
    counts = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    if len(counts) < 2:
        return np.zeros(N_FEATURES)
    many = counts[True] >= counts[False]
    large, small = counts[many], counts[not many]
    rivals = min(small, max(RIVALS, math.ceil(PAIRS / large)))
    spread = labelled.agg(*[F.stddev_pop(F.col("x")[i]) for i in range(N_FEATURES)]).first()
    placed = running_totals(labelled.withColumn("draw", F.xxhash64("doc_id")), ["draw", "doc_id"], partition_by=["good"])
    other = placed.where(F.col("good") != many).select(F.col("position").alias("rival"), F.col("x").alias("y"))
    pairs = (
        placed.where(F.col("good") == many)
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(rivals - 1))))
        .withColumn("rival", (F.col("position") * rivals + F.col("turn")) % small)
        .join(other, "rival")
    )
    # Each comparison is told from both sides: the good document won, the poor one lost.
    sides = F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("side")
    won = pairs.select("x", "y", sides).select(
        array_to_vector(F.array(*[(F.col("x")[i] - F.col("y")[i]) * F.col("side") / (spread[i] + 1e-9) for i in range(N_FEATURES)])).alias("features"),
        ((F.col("side") > 0) == F.lit(many)).cast("double").alias("label"),
    )
    fitted = LogisticRegression(regParam=penalty, fitIntercept=False, standardization=False, tol=1e-8).fit(won)
    return fitted.coefficients.toArray() / (np.array(spread) + 1e-9)


def best_cut(strengths: DataFrame) -> float:
    """The quantile of all strengths below which documents are poor, with the fewest mistakes in both kinds.

    ``strengths`` has ``strength`` and ``good`` of every labelled document, some of each kind.
    """
    cuts = np.array(exact_quantiles(strengths, ["strength"], np.linspace(0, 1, 401).tolist())["strength"])
    steps = np.unique(cuts)
    counts = np.zeros((2, len(steps) + 1))
    for r in add_buckets(strengths, {"step": (F.col("strength"), steps.tolist())}).groupBy("good", "step").count().collect():
        counts[int(r["good"]), r["step"]] = r["count"]
    poor, good = (np.cumsum(kind)[np.searchsorted(steps, cuts)] / kind.sum() for kind in counts)
    missed = good + 1 - poor
    cut = float(cuts[np.flatnonzero(missed <= missed.min() + 1e-12).mean().astype(int)])
    # Halfway to the next lower document, so that none lies on the cut itself.
    lower = strengths.where(F.col("strength") < cut).agg(F.max("strength")).first()[0]
    return cut if lower is None else (cut + lower) / 2


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality; returns ``doc_id``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); rows with a null don't count. A
    score of 0.3 lies at the cut. Null and blank texts are scored like any other, by features
    of zero. Repeated rows are scored each. Without labels of both kinds every score is 0.3.
    """
    prepare_workers(documents.sparkSession)
    measured = stored(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_feature_batches, "doc_id long, features array<double>")
    )
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    labelled = stored(measured.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("features").alias("x"), F.first("good").alias("good")))
    factors = fit_strength(labelled)

    def strength(features: str) -> Column:
        products = F.zip_with(features, F.array(*[F.lit(float(f)) for f in factors]), lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)

    cut = best_cut(stored(labelled.select(strength("x").alias("strength"), "good"))) if factors.any() else 0.0
    shift = float(np.log(ACCEPTED / (1 - ACCEPTED)) - cut)
    score = 1 / (1 + F.exp(-(strength("features") + F.lit(shift))))
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
