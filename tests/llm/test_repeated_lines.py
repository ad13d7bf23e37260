"""Lines shared by documents, against a plain version. All texts are invented for these tests."""

from collections import defaultdict

import pytest

from carteira.llm import repeated_lines
from carteira.llm.repeated_lines import BLANKS, drop_repeated_lines
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, row string, dropped int, hash long"
SHARED = "All rights reserved by the made-up press"


def plain(rows):
    """(doc_id, text) after removal, lines before and lines dropped, for rows with distinct ids."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        yield doc_id, None if text is None else "\n".join(left), len(lines), len(lines) - len(left)


def test_shared_lines_stay_in_one_document(spark):
    texts = [
        f"first\n{SHARED}\nlast",
        f"{SHARED.upper()} \t\n\n{SHARED}\n",
        f"{SHARED}\n{SHARED}\nkeeps both",
        "exactly 19 letters.",
        "exactly 19 letters.",
        "exactly 19 letters.",
        f"{SHARED}é",
        f"{SHARED}É",
        f"{SHARED}é\nnot shared, as the accented capital differs",
        None,
        "",
        "\n\n",
    ]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = drop_repeated_lines(spark.createDataFrame([(*r, "own", 1, 2) for r in rows], SCHEMA)).collect()
    assert sorted((r["row"]["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found) == sorted(plain(rows))
    assert {r["row"]["row"] for r in found} == {"own"}
    assert next(r for r in found if r["row"]["doc_id"] == 2)["text"] == texts[2]


def test_rows_without_or_with_the_same_id(spark):
    table = [(None, SHARED), (None, SHARED), (5, SHARED), (5, f"{SHARED}\nmore"), (4, SHARED)]
    found = drop_repeated_lines(spark.createDataFrame([(*r, None, None, None) for r in table], SCHEMA)).collect()
    assert sorted((r["row"]["doc_id"] or 0, r["text"]) for r in found) == [(0, ""), (0, ""), (4, ""), (5, SHARED), (5, f"{SHARED}\nmore")]


def test_empty_table_and_long_text(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    long = "\n".join(f"a line with the number {i}" for i in range(60_000))
    found = drop_repeated_lines(spark.createDataFrame([(i, long, None, None, None) for i in range(3)], SCHEMA)).collect()
    assert {r["row"]["doc_id"]: (len(r["text"]), r["n_dropped"]) for r in found} == {0: (0, 60_000), 1: (0, 60_000), 2: (len(long), 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, folder):
    tables_dir = f"{data_root()}/{folder}"
    got = repeated_lines.deduplicated_lines(spark, tables_dir).collect()
    assert_same_rows(got, duckdb_rows(tables_dir, ["documents"], repeated_lines.DEDUPLICATED_LINES_SQL))
