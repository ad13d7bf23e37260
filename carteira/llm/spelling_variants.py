"""Spelling variants of frequent words: which words are one letter apart, and which of them is the usual form.

Every prefix of a word is a node of a trie, and every suffix a node of a trie of reversed words. A
node's number follows from its parent's number and the letter between them, so all tasks number the
same node alike without sharing a trie. A word with one position left open is then a pair of numbers,
the node before it and the node after it. Two words are one replaced letter apart if they share such
a pair; they are one inserted letter apart if the shorter one, cut at some place, gives the pair.

All words of a pair differ in a single letter, so no group holds more words than there are letters.
Words travel as numbers in code-point order, never as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.stored import prepare_workers, stored
from carteira.llm.words import mix

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: How a word takes part in a pair: cut in two, or with a letter left open. Leaving out any letter of
#: a run such as "ss" gives the same shorter word, so only the first of a run may meet it.
CUT, OPEN, OPEN_FIRST = 0, 1, 2


def word_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters in ``text``, A-Z lower-cased, as ``doc_id`` and ``word``; none for a null text."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return documents.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def _trie_nodes(letters: list[np.ndarray], seed: int) -> list[np.ndarray]:
    """The numbers of the nodes that each word passes, from the root to its end.

    All words take a step down the trie at once. They are given from the longest to the shortest.
    """
    lengths = np.array([len(x) for x in letters])
    begins = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    every = np.concatenate(letters).astype(np.uint64)
    nodes = np.full(len(every) + len(letters), seed, np.uint64)
    roots = begins + np.arange(len(letters))
    for depth in range(lengths[0]):
        on = int(np.searchsorted(-lengths, -depth, "left"))  # words longer than this depth
        parents = nodes[roots[:on] + depth]
        nodes[roots[:on] + depth + 1] = mix(mix(parents) + every[begins[:on] + depth] + np.uint64(1))
    return np.split(nodes, roots[1:])


def _pairs(words: pd.DataFrame) -> pd.DataFrame:
    """The pairs of trie nodes of every word, as one row each."""
    words = words.iloc[np.argsort(-words["word"].str.len().to_numpy(), kind="stable")]
    letters = [np.frombuffer(w.encode("utf-32-le"), np.uint32) for w in words["word"]]
    before = _trie_nodes(letters, 1)
    after = _trie_nodes([x[::-1] for x in letters], 2)
    prefixes, suffixes, roles = [], [], []
    for own, start, end in zip(letters, before, after, strict=True):
        end = end[::-1]  # end[i] is the node of the suffix from position i on
        first = np.concatenate([[True], own[1:] != own[:-1]])
        prefixes += [start, start[:-1]]
        suffixes += [end, end[1:]]
        roles += [np.full(len(start), CUT, np.int8), np.where(first, OPEN_FIRST, OPEN).astype(np.int8)]
    times = [2 * len(x) + 1 for x in letters]
    return pd.DataFrame(
        {
            "prefix": np.concatenate(prefixes).view(np.int64),
            "suffix": np.concatenate(suffixes).view(np.int64),
            "role": np.concatenate(roles),
            "number": np.repeat(words["number"].to_numpy(), times),
            "n": np.repeat(words["n"].to_numpy(), times),
        }
    )


def _pair_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 1000):
            yield _pairs(batch.iloc[first : first + 1000])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """The words of ``vocabulary`` that are exactly one letter from another.

    ``vocabulary`` has distinct ``word``, their ``n`` and ``number``, which grows in code-point order.
    Returns ``number``, ``n_near`` and ``best`` (``n`` and ``number`` of the most frequent neighbour, the
    first in code-point order among equals). Words without a neighbour are left out.
    """
    prepare_workers(vocabulary.sparkSession)
    pairs = vocabulary.mapInPandas(_pair_batches, "prefix long, suffix long, role byte, number long, n long")
    member = F.struct((-F.col("n")).alias("less"), "number", "role")
    groups = pairs.groupBy("prefix", "suffix").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    others = groups.select(F.explode("members").alias("own"), "members").withColumn(
        "near", F.filter("members", lambda x: (x["number"] != F.col("own.number")) & (x["role"] + F.col("own.role") >= 2))
    )
    return (
        others.where(F.size("near") > 0)
        .groupBy("own.number")
        .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
        .select("number", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.number").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``number`` and ``root``, the word reached by following ``form`` to its end.

    Each turn doubles the steps taken, and a form is always more frequent than its word, so a few turns do.
    """
    links = stored(forms.select("number", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), "next"))
        links = moved.select("number", "root")
        if moved.where("next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spellings of words around their usual form.

    ``words`` has a row for every occurrence of a ``word``. Words of fewer than ``min_length`` letters
    or ``min_count`` occurrences are left out. Two words are near if one inserted, deleted or replaced
    letter turns one into the other. A word's ``form`` is its most frequent near word (the first in
    code-point order among equals) if that occurs at least ``ratio`` times as often, else null.

    Returns ``word``, ``form``, ``root`` (the end of the chain of forms, or the word itself), ``n``,
    ``n_near`` and ``form_n``. Null words are left out, an empty table stays empty, and further
    columns are ignored. A word of any length takes part; it makes two rows for each of its letters.
    """
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= min_count).orderBy("word").withColumn("number", F.monotonically_increasing_id()))
    near = stored(near_words(vocabulary))
    forms = near.join(vocabulary.select("number", "n"), "number").where(F.col("best.n") >= ratio * F.col("n"))
    forms = forms.select("number", F.col("best.number").alias("form"), F.col("best.n").alias("form_n"))
    named = lambda name: vocabulary.select(F.col("number").alias(f"{name}_number"), F.col("word").alias(name))
    linked = (
        forms.join(_roots(forms), "number")
        .select("number", F.col("form").alias("form_number"), F.col("root").alias("root_number"), "form_n")
        .join(named("form"), "form_number")
        .join(named("root"), "root_number")
    )
    return (
        vocabulary.join(near.select("number", "n_near"), "number", "left")
        .join(linked, "number", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def document_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_runs(spark.read.parquet(f"{tables_dir}/documents.parquet")))
