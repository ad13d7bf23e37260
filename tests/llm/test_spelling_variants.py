"""Spelling variants against a comparison of every word with every other. The words are invented."""

import random
from collections import Counter

from pyspark.sql import functions as F

from carteira.llm.spelling_variants import near_words, spelling_variants, word_runs


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def test_variants_equal_brute_force(spark):
    draw = random.Random(5)
    words = []
    for _ in range(300):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(5, 8)))
        words += [word] * draw.choice([1, 4, 5, 6, 25, 30, 125, 700])
    words += ["letter"] * 3000 + ["leter"] * 900 + ["lettter"] * 600 + ["letttér"] * 100 + ["lettters"] * 7
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, form int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(words), key=str)


def test_chains_end_at_their_root(spark):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb"]
    words = [w for i, w in enumerate(chain) for _ in range(5 ** (i + 1))]
    assert {r["root"] for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()} == {"abbbbb"}


def test_odd_words(spark):
    long = "x" * 5000
    words = [None, "", "short"] * 9 + [long] * 5 + [long + "x"] * 25 + [long[:-1] + "y"] * 5
    found = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted((len(r["word"]), r["n_near"], r["root"] == long + "x") for r in found) == [(5000, 1, False), (5000, 2, True), (5001, 1, True)]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    huge = spark.range(5).select(F.repeat(F.lit("xy"), 100_000).alias("word"))
    assert spelling_variants(huge).select("n", "n_near").collect() == [(5, 0)]
    assert near_words(spark.createDataFrame([("single", 5, 0)], "word string, n long, number long")).count() == 0


def test_runs_of_letters(spark):
    texts = [(1, "It's ÉTÉ, été; naïve42Ok", "x"), (1, "It's", "x"), (2, None, "x"), (3, "", "x"), (None, "ÿŸ中", "x")]
    found = word_runs(spark.createDataFrame(texts, "doc_id long, text string, word string")).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(1, "it"), (1, "s"), (1, "it"), (1, "s"), (1, "ÉtÉ"), (1, "été"), (1, "naïve"), (1, "ok"), (None, "ÿ")]
    )
