"""Chat formatting of turns whose content is text or a list of typed parts.

Every part type has its own visitor, which turns the part into text: written text as it is, an
image, recording or document into a placeholder. The placeholders stay in order; what they
stand for is kept in a list of attachments with the number of tokens each takes in a model's
input. Control strings inside written text get a backslash after their first character, one
more if there are some already, so that no text can forge a turn and all texts can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.stored import prepare_workers


PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
#: Pixels at the side of an image patch, patches merged per side, and tokens per second and page.
PATCH, MERGED, AUDIO_RATE, PAGE_TOKENS = 14, 2, 25, 1024

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Openings of control strings of common chat templates: one character, backslashes, the rest.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>)"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)")
_FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _image_tokens(part: Column) -> Column:
    side = lambda pixels: F.ceil(F.coalesce(part[pixels], F.lit(PATCH * MERGED)) / (PATCH * MERGED))
    return side("width") * side("height")


#: For each part type: its text in the prompt (escaped later), and its tokens besides that text.
VISITORS = {
    "text": (lambda part: part["text"], lambda part: F.lit(0)),
    "image": (lambda part: F.lit("<|image|>"), _image_tokens),
    "audio": (lambda part: F.lit("<|audio|>"), lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_RATE)),
    "document": (lambda part: F.lit("<|document|>"), lambda part: F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS),
}


def _visit(part: Column, which: int, otherwise: Column) -> Column:
    out = otherwise
    for kind, visitor in VISITORS.items():
        out = F.when(part["type"] == kind, visitor[which](part)).otherwise(out)
    return out


def _content(parts: Column) -> Column:
    """The parts in order. Text that follows on text is escaped together, so that no control string arises between them."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(seen: Column, part: Column) -> Column:
        own = F.coalesce(_visit(part, 0, F.lit("")), F.lit(""))
        is_text = (part["type"] == "text") | (own == "")
        return F.when(F.coalesce(is_text, F.lit(True)), F.struct(seen["done"].alias("done"), F.concat(seen["open"], own).alias("open"))).otherwise(
            F.struct(F.concat(seen["done"], escape(seen["open"]), own).alias("done"), F.lit("").alias("open"))
        )

    return F.aggregate(parts, start, add, lambda seen: F.concat(seen["done"], escape(seen["open"])))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format each turn of each conversation; a conversation is its turns' texts in order.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and either ``parts`` (a list of typed parts) or
    ``text``. Returns ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_end`` (the part of
    ``formatted`` that a model is trained on: all the content of an assistant's turn; else
    empty), ``attachments`` (place in the turn, type, ref, tokens) and ``attachment_tokens``. Nulls
    count as empty; a part of unknown type is left out of the text and listed with no tokens.
    """
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))
    else:
        fields = [name.split(":") for name in PART[7:-1].split(",")]
        values = {"type": F.lit("text"), "text": F.col("text")}
        parts = F.array(F.struct(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields]))
    content = _content(parts)
    listed = F.filter(
        F.transform(
            parts,
            lambda p, i: F.struct(i.alias("place"), p["type"].alias("type"), p["ref"].alias("ref"), _visit(p, 1, F.lit(0)).cast("long").alias("tokens")),
        ),
        lambda a: ~a["type"].eqNullSafe(F.lit("text")),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    learned = F.when(F.col("role") == "assistant", F.length("content")).otherwise(0)
    return (
        turns.select("conv_id", "turn", F.col("role"), head.alias("head"), content.alias("content"), listed.alias("attachments"))
        .select(
            "conv_id",
            "turn",
            F.concat("head", "content", F.lit(f"{END}\n")).alias("formatted"),
            F.length("head").alias("loss_start"),
            (F.length("head") + learned).alias("loss_end"),
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
        )
    )


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns, which follow each other; none is held whole."""
    names = [field.split()[0] for field in _DIGESTS.split(", ")]
    state, current = None, object()

    def closed() -> list:
        n, turns, chars, loss, size = state
        return [current, n, turns.hexdigest(), chars, loss.hexdigest(), size]

    for batch in batches:
        done = []
        for conv, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if state is None or conv != current:
                if state is not None:
                    done.append(closed())
                state, current = [0, hashlib.sha256(), 0, hashlib.sha256(), 0], conv
            role, text = map(unescape, _FORMATTED.fullmatch(formatted).groups())
            learned = unescape(formatted[start:end])
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done), strict=True)))
    if state is not None:
        yield pa.RecordBatch.from_pydict({name: [value] for name, value in zip(names, closed(), strict=True)})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read every text back from the result.

    Returns per conversation ``n_turns``, ``turns_sha256`` over role and text of each turn,
    ``loss_chars`` and ``loss_sha256`` over all text under the loss mask, and ``formatted_chars``.
    Turns with the same number follow each other in the order of role and text.
    """
    prepare_workers(turns.sparkSession)
    return (
        format_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(_digest_batches, _DIGESTS)
    )
