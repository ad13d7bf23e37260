"""Personal data and credentials in texts, by fixed patterns and a weakly supervised classifier.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns and always count.
Other suspicious strings are judged: long mixtures of letters and digits, whatever follows a word
for a credential, openings of known keys, and account and identity numbers in groups. Labelers for
format, known prefixes, words in front, character mixture and rules for whole values vote on each, expectation-maximisation estimates how reliable each labeler is
from how they agree, and the resulting probabilities train a logistic classifier on the
string's features. Votes and features are small bit patterns, so only their counts leave the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.llm.spans import Spans
from carteira.llm.stored import prepare_workers, stored


KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9_+/-]{12,}+")

#: Words before a credential in the languages of the corpus, and openings of well-known keys.
_CONTEXT = re.compile(r"(?:password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|passwort|contraseña|mot de passe)\W{1,5}$", re.I)
_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "AIza", "eyJ")
#: A word for a credential, a sign or verb of assignment, and the value up to a blank, quote or separator.
_CREDENTIAL = re.compile(
    r"(?:(?P<sure>pass(?:word|wd|wort)|pwd|contraseña|mot de passe|api[ _-]?key|access[ _-]?key)|secret|token)"
    r"[\"']?(?:\s{1,3}(?:is|ist|es|est)\b)?(?P<sign>\s{0,3}[:=]{1,2}>?\s{0,3}|\s{1,3})[\"'`]?(?P<value>(?:[^\s\"'`<>(){},;&]|&(?!\w+=))+)",
    re.I,
)
#: A text with none of these has no word for a credential.
_CREDENTIAL_PARTS = ("pass", "pwd", "contrase", "key", "secret", "token")
_KEY = re.compile(rf"(?<![A-Za-z0-9])(?:{'|'.join(_PREFIXES)})[A-Za-z0-9_+/-]{{8,}}+")
#: International account numbers, US social security numbers, Spanish and French identity numbers.
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]{4}){2,7}(?:[ -]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}([ -])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9-])")
_SPANISH = re.compile(r"(?<![A-Za-z0-9])([XYZ]?)-?([0-9]{7,8})-?([A-Z])(?![A-Za-z0-9])")
_FRENCH = re.compile(r"(?<![0-9])[12] ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}(?![0-9])")
LABELERS = ("format", "prefix", "context", "mixture", "rule")
FEATURES = ("long", "hexadecimal", "capitals", "assigned", "quoted", "mixed", "known_prefix", "named", "numbered")
LOOK_BACK = 24


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every span of a fixed pattern, leftmost first within a kind."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            out.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    if not _DIGIT.search(text):
        return out
    for run in _DOTTED.finditer(text) if "." in text else ():
        parts, start = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + len(".".join(parts[i : i + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                out.append((start, 1, end))
            start = end + 1
    for found in _CARD.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append((found.start(), 2, found.end()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c in "0123456789" for c in found.group()) <= 15:
            out.append((found.start(), 3, found.end()))
    return sorted(out)


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Account and identity numbers whose check digits are right; US numbers have none."""
    for found in _ACCOUNT.finditer(text):
        # Words in capitals may follow the number: the longest part with the right remainder counts.
        ends = [found.end(), *(found.start() + m.start() for m in reversed(list(re.finditer("[ -]", found.group()))))]
        for end in ends:
            number = re.sub("[ -]", "", text[found.start() : end])
            if 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
                yield found.start(), end
                break
    for found in _SOCIAL.finditer(text):
        yield found.span()
    for found in _SPANISH.finditer(text):
        first, digits, letter = found.groups()
        if len(first + digits) == 8 and "TRWAGMYFPDXBNJZSQVHLCKE"[int(f"{'XYZ'.find(first) if first else ''}{digits}") % 23] == letter:
            yield found.span()
    for found in _FRENCH.finditer(text):
        digits = found.group().replace(" ", "")
        if 97 - int(digits[:13]) % 97 == int(digits[13:]):
            yield found.span()


def _credentials(text: str) -> Iterator[tuple[int, int]]:
    """Values after words for credentials, at any length.

    Without a sign of assignment a value must mix letters and digits. "Secret" and "token" are
    everyday words too: after them a value needs a digit.
    """
    for found in _CREDENTIAL.finditer(text):
        value = found["value"].rstrip(".!?:)]")
        digit, letter = _DIGIT.search(value) is not None, any(c.isalpha() for c in value)
        signed = ":" in found["sign"] or "=" in found["sign"]
        if value and ((digit and letter) or (signed and (digit or found["sure"]))):
            yield found.start("value"), found.start("value") + len(value)


def judged_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Other strings that may be personal: start, end, votes and features, each as bits."""
    numbers = set(_numbers(text)) if _DIGIT.search(text) else set()
    lower = text.lower()
    values = set(_credentials(text)) if any(word in lower for word in _CREDENTIAL_PARTS) else set()
    keys = {m.span() for m in _KEY.finditer(text)} if any(opening in text for opening in _PREFIXES) else set()
    spans, fixed = numbers | values | keys, Spans((start, end) for start, _, end in taken)
    for found in _TOKEN.finditer(text):
        word, start, end = found.group(), found.start(), found.end()
        if _DIGIT.search(word) and not word.isdigit() and not fixed.touch(start, end):
            spans.add((start, end))
    out, done = [], 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end <= done or fixed.hold(start, end):
            continue
        done = end
        word, before = text[start:end], text[max(0, start - LOOK_BACK) : start]
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:]))
        hexadecimal = re.fullmatch("[0-9a-f]+", word) is not None
        capitals = re.fullmatch("[0-9A-Z]+", word) is not None
        named, known = (start, end) in values or _CONTEXT.search(before) is not None, word.startswith(_PREFIXES)
        number = (start, end) in numbers
        votes = [number or (len(word) >= 16 and (hexadecimal or capitals)), known, named, changes >= 4, number or (start, end) in values]
        assigned, quoted = before.rstrip(" \"'").endswith(("=", ":")), before[-1:] in ("'", '"')
        features = [len(word) >= 20, hexadecimal, capitals, assigned, quoted, changes >= 4, known, named, number]
        pack = lambda bits: sum(1 << i for i, bit in enumerate(bits) if bit)
        out.append((start, end, pack(votes), pack(features)))
    return out


def _list_of(*names: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in names]))


_FOUND = T.StructType(
    [T.StructField("fixed", _list_of("start", "kind", "end")), T.StructField("judged", _list_of("start", "end", "votes", "features"))]
)


@F.pandas_udf(_FOUND)
def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        fixed = [fixed_spans(t or "") for t in texts]
        judged = [judged_spans(t or "", f) for t, f in zip(texts, fixed, strict=True)]
        yield pd.DataFrame(
            {
                "fixed": [[{"start": s, "kind": k, "end": e} for s, k, e in f] for f in fixed],
                "judged": [[{"start": s, "end": e, "votes": v, "features": x} for s, e, v, x in j] for j in judged],
            }
        )


def _bits(codes: np.ndarray, count: int) -> np.ndarray:
    return (codes[:, None] >> np.arange(count)) & 1


def reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that strings with each vote pattern are personal, by expectation-maximisation.

    Each labeler has a rate of votes on personal and on other strings. The start is half
    certainty at one vote; a little prior weight keeps rates off 0 and 1. Ordinary words, on
    which nobody votes, outnumber the strings; they keep the other class from splitting the personal.
    """
    votes, counts = np.append(votes, 0), np.append(counts, 10 * counts.sum())
    cast = _bits(votes, len(LABELERS))
    personal = np.clip(cast.sum(1) / 2, 0.05, 0.95)
    for _ in range(steps):
        logs = 0.0
        for weight, sign in ((personal * counts, 1), ((1 - personal) * counts, -1)):
            rate = (weight @ cast + 0.5) / (weight.sum() + 1)
            share = (weight.sum() + 1) / (counts.sum() + 2)
            logs = logs + sign * (np.log(share) + cast @ np.log(rate) + (1 - cast) @ np.log(1 - rate))
        personal = 1 / (1 + np.exp(-np.clip(logs, -30, 30)))
    return personal[:-1]


def fit_span_classifier(counts: pd.DataFrame) -> np.ndarray:
    """Logistic weights of a constant and each feature, from counts of vote and feature patterns."""
    if not len(counts):
        return np.append(-1.0, np.zeros(len(FEATURES)))
    n = counts["n"].to_numpy(float)
    target = reliabilities(counts["votes"].to_numpy(), n)
    x = np.column_stack([np.ones(len(n)), _bits(counts["features"].to_numpy(), len(FEATURES))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (target - p)) - 0.1 * weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 3 / (np.abs(step).max() + 1e-9))
    return weights


def find_personal_data(documents: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Find personal data in every text.

    ``documents`` needs ``text``. Returns ``row`` (its columns, or those to ``keep``), ``fixed`` and ``spans``: lists
    of start, kind and end in code points, ordered by start and then kind, without and with the
    strings that the classifier accepts. A null or empty text has none.
    """
    prepare_workers(documents.sparkSession)
    row = F.struct(*[documents[f"`{c}`"] for c in keep or documents.columns]).alias("row")
    scanned = stored(documents.select(row, _scan(F.col("text").cast("string")).alias("found")))
    judged = scanned.select(F.explode("found.judged").alias("s"))
    counts = judged.groupBy("s.votes", "s.features").agg(F.count("*").alias("n")).toPandas()
    weights = fit_span_classifier(counts.sort_values(["votes", "features"]))

    def accepted(span: Column) -> Column:
        total = F.lit(float(weights[0]))
        for bit, weight in enumerate(weights[1:]):
            total = total + F.shiftright(span["features"], bit).bitwiseAND(F.lit(1)) * F.lit(float(weight))
        return total >= 0

    as_span = lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), s["end"].alias("end"))
    more = F.transform(F.filter("found.judged", accepted), as_span)
    return scanned.select("row", F.col("found.fixed").alias("fixed"), F.array_sort(F.concat("found.fixed", more)).alias("spans"))


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with the kind in angle brackets in place of each span; overlapping spans become one."""
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is None or not len(found):
            out.append(text)
            continue
        parts, done = [], 0
        for span in found:
            if span["start"] >= done:
                parts += [text[done : span["start"]], f"<{KINDS[span['kind']]}>"]
            done = max(done, span["end"])
        out.append("".join(parts) + text[done:])
    return pd.Series(out, dtype=object)


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def personal_data_report(spark, tables_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where it stands."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *map(count, KINDS[:4]), F.sha2(_listed("fixed"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Documents with personal data masked in ``text``, and ``n_chars`` brought up to date if there is one."""
    row = F.col("row").withField("text", masked(F.col("row.text"), F.col("spans")))
    cleaned = find_personal_data(documents).select(row.alias("row")).select("row.*")
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned
