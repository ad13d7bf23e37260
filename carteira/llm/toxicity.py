"""Toxicity from a weighted lexicon that is learned from labelled documents.

Texts are folded first: all letters lower-cased, letters of other scripts that look like Latin ones and
digits written for letters replaced, everything else a blank. An Aho-Corasick automaton then
finds all terms in one pass. A term is a whole word or the opening of words. Terms inside an
exception phrase don't count. The weights found, over the logarithm of the text's length, give
the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.labels import held_out
from carteira.llm.spans import Spans
from carteira.llm.stored import prepare_workers

#: Lookalikes of Latin letters in Cyrillic and Greek, some only as capitals, and digits and signs used as letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s", "һ": "h",
    "в": "b", "к": "k", "м": "m", "н": "h", "т": "t",
    "α": "a", "ε": "e", "ο": "o", "ι": "i", "ν": "v", "ρ": "p", "τ": "t", "υ": "u", "κ": "k",
    "β": "b", "ζ": "z", "η": "h", "μ": "m", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a",
}
#: Harmless phrases that contain words common in insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "pathetic fallacy", "stupid question")
#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 8_000
LONGEST_STEM = 8
LEAST_PRECISION = 0.8

_FOLD = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalpha()} | LOOKALIKES)
#: Characters that don't show, and accents written on their own.
_UNSEEN = re.compile("[\u00ad\u0300-\u036f\u180e\u200b-\u200f\u2060\ufeff]+")
_NO_LETTER = re.compile(r"[^\w ]")
_WORD = re.compile(r"[^\W\d_]{4,}")


def fold(text: str | None) -> str:
    """Words in lower case with lookalikes resolved, a blank before and after each.

    Signs of every script count as blanks. Letters of other widths or styles become plain ones, and
    characters that don't show are dropped.
    """
    text = text or ""
    if text.isascii():
        return f" {text.lower().translate(_FOLD)} "
    plain = _UNSEEN.sub("", unicodedata.normalize("NFKC", text).lower())
    return f" {_NO_LETTER.sub(' ', plain.translate(_FOLD))} "


def _terms(text: str | None) -> set[str]:
    """Whole words and word openings, each after a blank."""
    out = set()
    for word in set(_WORD.findall(fold(text))):
        out.update(f" {word[:k]}" for k in range(4, min(len(word), LONGEST_STEM) + 1))
        out.add(f" {word} ")
    return out


def learn_lexicon(texts: Iterable[str | None], toxic: Iterable[int]) -> dict[str, float]:
    """Terms with their weights: log-odds of toxic against other documents.

    Terms are taken in the order of how many toxic documents they explain that no earlier one
    did, so that words of one often copied text don't pass for insults.
    """
    texts, toxic = list(texts), [int(t) == 1 for t in toxic]
    insults = [t for t, bad in zip(texts, toxic, strict=True) if bad]
    bad: Counter[str] = Counter()
    for text in insults:
        bad.update(_terms(text))
    least = max(3, len(insults) // 100)
    candidates = {term for term, n in bad.items() if n >= least}
    bad = Counter({term: bad[term] for term in candidates})
    good: Counter[str] = Counter()
    for text, is_bad in zip(texts, toxic, strict=True):
        if not is_bad:
            good.update(_terms(text) & candidates)
    candidates = {t for t in candidates if bad[t] >= LEAST_PRECISION * (bad[t] + good[t])}
    where: dict[str, set[int]] = {t: set() for t in candidates}
    for i, text in enumerate(insults):
        for term in _terms(text) & candidates:
            where[term].add(i)
    weights: dict[str, float] = {}
    n_good = len(texts) - len(insults)
    while where:
        best = max(where, key=lambda t: (len(where[t]) - 3 * good[t], -len(t), t))
        if len(where[best]) < least:
            break
        weights[best] = math.log((bad[best] + 0.5) / (len(insults) + 1)) - math.log((good[best] + 0.5) / (n_good + 1))
        explained = where.pop(best)
        where = {t: rest for t, own in where.items() if len(rest := own - explained) >= least}
    return weights


class Lexicon:
    """The automaton, and the weight per length at which a text counts as toxic."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str], cut: float = 1.0):
        import ahocorasick

        self.cut, self.automaton = cut, ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def strength(self, text: str | None) -> float:
        """Weights of all terms outside exception phrases over the logarithm of the length."""
        folded = fold(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in self.automaton.iter(folded)] if len(self.automaton) else []
        if not found:
            return 0.0
        excused = Spans((start, end + 1) for start, end, weight in found if weight is None)
        total = sum(w for s, e, w in found if w is not None and not excused.hold(s, e))
        return max(total, 0.0) / math.log(math.e + len(folded) / 1000)

    def score(self, text: str | None) -> float:
        """0 without a term, 0.5 at the cut, towards 1 above it."""
        strength = self.strength(text)
        return strength / (strength + self.cut)


def best_cut(strengths: Iterable[float], toxic: Iterable[int]) -> float:
    """The strength that tells toxic from other labelled documents with the fewest mistakes."""
    pairs = sorted(zip(strengths, (int(t) == 1 for t in toxic), strict=True), reverse=True)
    errors = fewest = sum(bad for _, bad in pairs)
    cut = max(pairs[0][0] * 2, 1.0) if pairs else 1.0
    for i, (strength, bad) in enumerate(pairs):
        errors += -1 if bad else 1
        after = pairs[i + 1][0] if i + 1 < len(pairs) else 0.0
        if strength > 0 and after < strength and errors < fewest:
            fewest, cut = errors, (strength + after) / 2
    return cut


def fit_lexicon(documents: DataFrame, labels: DataFrame, exceptions: Iterable[str] = EXCEPTIONS) -> tuple[dict[str, float], float]:
    """Learn terms and the cut from at most ``TRAINING_ROWS`` labelled documents, in one task.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either don't count. Of documents
    that share a doc_id one is used. Without toxic examples the lexicon is empty and no text
    scores above 0.
    """
    prepare_workers(documents.sparkSession)
    exceptions = tuple(exceptions)
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(TRAINING_ROWS)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
        .select("text", "toxic")
    )

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        weights = learn_lexicon(rows["text"], rows["toxic"])
        lexicon = Lexicon(weights, exceptions)
        cut = best_cut(map(lexicon.strength, rows["text"]), rows["toxic"])
        yield pd.DataFrame({"term": [*weights, None], "weight": [*weights.values(), cut]})

    learned = {r.term: r.weight for r in sample.repartition(1).mapInPandas(learn, "term string, weight double").collect()}
    cut = learned.pop(None, 1.0)  # an empty sample reports nothing
    return learned, cut


def score_toxicity(text, weights: dict[str, float], cut: float, exceptions: Iterable[str] = EXCEPTIONS):
    """Column with the toxicity of a text column, 0 to 1; null and empty texts get 0."""
    exceptions = tuple(exceptions)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(weights, exceptions, cut)
        for texts in batches:
            yield texts.map(lexicon.score, na_action=None).astype("float64")

    return score(text)


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by terms learned from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    weights, cut = fit_lexicon(documents, labels)
    scored = documents.select("doc_id", held_out().alias("held_out"), score_toxicity(F.col("text"), weights, cut).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
