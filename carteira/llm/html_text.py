"""Main text of web pages by containers that the pages of a host agree on.

Text in menus, notices and the like doesn't count. Each page votes for the innermost container
that holds nearly all other text, with the heading and lead above it. A container is named by its
generalised path: tags with their classes, numbers left out. A second pass takes from each page
the text inside the path with the most votes of its host, so that a host's pages outvote an odd
one. A page with more than a little text outside the winning paths keeps its own choice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.llm.url_filters import canonical
from carteira.llm.stored import prepare_workers, stored

#: A path wins with at least this share of its host's votes.
WINNING_SHARE = 0.2
#: The share of a page's text that its article's container holds at least.
NEARLY_ALL = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_CLASS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article body div main section td".split())
#: Elements and words in class names that mark what isn't part of an article.
_SIDE_TAGS = frozenset("aside button dialog footer form header menu nav select".split())
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer header "
    "menu modal nav navbar navigation newsletter notice notification popup promo related share sharing sidebar social sponsored "
    "subscribe toolbar widget".split()
)
#: Elements that an opening tag of the same kind closes.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


@dataclass(frozen=True)
class Mark:
    """An element that may stand beside the article, by its tag or by a word in its class, id or role."""

    number: int
    tag: str
    sure: bool


@dataclass(frozen=True)
class Run:
    """A piece of text with its container's path, the marked elements around it, and whether it is in a main heading."""

    path: str
    marks: tuple[Mark, ...]
    text: str
    heading: bool = False


def _mark(number: int, tag: str, attributes: list[tuple[str, str]], in_article: bool) -> Mark | None:
    if tag in _SIDE_TAGS and not (tag == "header" and in_article):
        return Mark(number, tag, tag != "form")
    if tag in ("html", "body", "main", "article"):  # their classes describe the page, as in "post category-social"
        words = {w for _, value in attributes for w in value.lower().split()} if tag == "article" else set()
    else:
        words = {w for _, value in attributes for w in re.split(r"[^a-z]+", value.lower())}
    return None if words.isdisjoint(_SIDE_WORDS) else Mark(number, tag, False)


def text_runs(html: str | None) -> Iterator[Run]:
    """Text in page order. Blocks are set apart by blanks; references are decoded."""
    html = html or ""
    stack: list[tuple[str, str, tuple[Mark, ...], bool]] = []
    top = ("", "", (), False)
    done = count = 0
    for token in _TOKEN.finditer(html):
        _, path, marks, heading = stack[-1] if stack else top
        if token.start() > done:
            yield Run(path, marks, unescape(html[done : token.start()]), heading)
        done = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            yield Run(path, marks, " ")
        if token["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if tag in _SELF_CLOSING and stack[depth][0] in _CONTAINERS:
                    break
        elif tag not in _EMPTY and not token["attributes"].endswith("/"):
            if tag in _SELF_CLOSING and stack and stack[-1][0] == tag:
                stack.pop()
                _, path, marks, heading = stack[-1] if stack else top
            names = [(k.lower(), a or b or c) for k, a, b, c in _CLASS.findall(token["attributes"])] if token["attributes"] else []
            count += 1
            mark = _mark(count, tag, names, "/article" in path or "/main" in path) if names or tag in _SIDE_TAGS else None
            if tag in _CONTAINERS:
                classes = sorted({re.sub(r"[\d_/-]+", "", c).lower() for k, value in names if k == "class" for c in value.split()} - {""})
                path = f"{path}/{'.'.join([tag, *classes])}"
            heading = tag == "h1" or (tag not in _CONTAINERS and heading)
            stack.append((tag, path, (*marks, mark) if mark else marks, heading))
    if done < len(html):
        _, path, marks, heading = stack[-1] if stack else top
        yield Run(path, marks, unescape(html[done:]), heading)


def article_runs(html: str | None) -> list[Run]:
    """The text that isn't beside the article.

    A class name such as "has-sidebar" can mark what holds the whole article, and so can a form. An
    element with more than half of the page's text is no side matter if it has the main heading, if it
    is a form, or if there is no text outside marked elements.
    """
    runs = list(text_runs(html))
    total = rest = 0
    held: Counter[Mark] = Counter()
    headed = set()
    for run in runs:
        size = len(run.text.strip())
        total += size
        rest += 0 if run.marks else size
        for mark in run.marks:
            held[mark] += size
        if run.heading and size:
            headed.update(run.marks)
    article = {m for m, size in held.items() if not m.sure and 2 * size > total and (m in headed or m.tag == "form" or not rest)}
    return [run for run in runs if article.issuperset(run.marks)]


def article_path(runs: list[Run], winners: Iterable[str] = ()) -> str:
    """The container of a page's article; an empty path stands for the whole page.

    That is the first of ``winners`` that holds nearly all text, or else the innermost such
    container. Containers around it are taken instead if they are an article, have the main heading or
    have further text; the body only if the article has no heading or element of its own.
    """
    own: dict[str, int] = {}
    headed = set()
    for run in runs:
        if size := len(run.text.strip()):
            own[run.path] = own.get(run.path, 0) + size
            if run.heading:
                headed.add(run.path)
    held = {"": own.get("", 0)}
    for path in own:
        while path not in held:
            held[path] = own.get(path, 0)
            path = path.rpartition("/")[0]
    for path in sorted(held, key=len, reverse=True)[:-1]:
        held[path.rpartition("/")[0]] += held[path]
    least = NEARLY_ALL * sum(own.values())
    full = [path for path, size in held.items() if size >= least]
    best = next((path for path in winners if path in full), max(full, key=len, default=""))
    around = best
    while around:
        around = around.rpartition("/")[0]
        tag = around.rpartition("/")[2].partition(".")[0]
        whole = re.search(r"/(article|main)\b", best) or any(f"{path}/".startswith(f"{best}/") for path in headed)
        if around in headed or tag == "article" or (held[around] > held[best] and not (whole and tag in ("", "body"))):
            best = around
    return best


def main_text(html: str | None, winners: Iterable[str] = ()) -> str:
    """Text of the article, single blanks between words."""
    runs = article_runs(html)
    best = article_path(runs, winners)
    return " ".join("".join(run.text for run in runs if f"{run.path}/".startswith(f"{best}/")).split())


@F.pandas_udf(T.StringType())
def _vote(pages: pd.Series) -> pd.Series:
    return pages.map(lambda html: article_path(article_runs(html)) or None, na_action="ignore")


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series, winners: pd.Series) -> pd.Series:
    return pd.Series([main_text(html, () if paths is None else paths) for html, paths in zip(pages, winners, strict=True)], dtype=object)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns these ids and urls with ``text``: empty
    for a page without text. Pages without a host vote together. Markup that never closes is
    taken to run to the end of the page.
    """
    prepare_workers(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", canonical(F.col("url"))[0].alias("host"))
    votes = hosted.select("host", _vote("html").alias("path")).groupBy("host", "path").agg(F.count("path").alias("votes"))
    total = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    vote = F.struct((-F.col("votes")).alias("rank"), F.length("path").alias("size"), "path")
    ranked = F.array_sort(F.collect_list(F.when(F.col("votes") > 0, vote)))
    winners = stored(
        votes.join(total, "host").where(F.col("votes") >= WINNING_SHARE * F.col("total")).groupBy("host").agg(ranked["path"].alias("paths"))
    )
    return hosted.join(winners, "host", "left").select("page_id", "url", _main_text("html", "paths").alias("text"))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Article text of every page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
