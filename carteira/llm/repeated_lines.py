"""Lines that many documents share, such as licence notices and page footers, kept in one of them.

Every line is normalised and hashed with its document. A hash found in enough documents marks its
lines for removal everywhere but in one document. Only these marks travel back to the texts, which
are then put together again from the positions left. All of it is DataFrame work.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.stored import stored

BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> tuple[Column, Column]:
    """128 bits for the line without blanks at its ends and A-Z lower-cased: no two lines share them by chance."""
    line = F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    return F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("more_hash")


def drop_repeated_lines(documents: DataFrame, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the one of largest doc_id.

    ``documents`` needs ``doc_id`` (long) and ``text``. Lines end at a line feed and are the same if
    they differ only in blanks at their ends and in the case of A-Z; shorter ones than
    ``min_length`` characters always stay. Returns a row for every document: ``row`` (all its
    columns), ``text`` (the lines left), ``n_lines`` (before) and ``n_dropped``.

    A null text is one empty line and stays null; a text whose lines all go becomes empty. The
    keeping document keeps a line as often as it has it. Rows that share a doc_id, or have none,
    count as one document, and those without an id never keep a shared line. A very long text needs
    the memory of its own lines in one task.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _lines(F.col("text")).alias("lines"))
    lines = (
        texts.select("doc_id", "text_key", F.posexplode("lines").alias("position", "line"))
        .where(F.char_length(F.btrim("line", F.lit(BLANKS))) >= min_length)
        .select("doc_id", "text_key", "position", *_line_hash(F.col("line")))
    )
    # Stored, so that the join below can split a line that very many documents have.
    shared = stored(
        lines.select("doc_id", "hash", "more_hash")
        .distinct()
        .groupBy("hash", "more_hash")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    marks = (
        lines.join(shared, ["hash", "more_hash"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("position").alias("dropped"))
        .select(F.col("doc_id").alias("marked_id"), "text_key", "dropped")
    )
    same = documents["doc_id"].eqNullSafe(marks["marked_id"]) & (F.xxhash64(documents["text"]) == marks["text_key"])
    found = documents.join(marks, same, "left").select(
        F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"),
        marks["dropped"],
        _lines(documents["text"]).alias("lines"),
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return found.select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("row.text"))
        .otherwise(F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n"))
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared lines every document loses, and a checksum of the text left."""
    found = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return found.select("row.doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, position, line, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
