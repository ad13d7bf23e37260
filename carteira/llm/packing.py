"""Pack tokenised documents into training sequences of a fixed length, best-two-fit.

A sequence is filled greedily with the longest document that still fits. Then its smallest
document gives way to two unpacked ones if these fill the widened gap more tightly. Documents
are dealt at random into groups of bounded size that are packed side by side; each group
leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.words import CASED_WORDS, pieces, split_words
from carteira.llm.stored import prepare_workers, stored

END_OF_DOCUMENT = 1
GROUP_ROWS = 20_000
REMEMBERED_WORDS = 250_000
#: A word of plain letters, followed by punctuation or not. Longer ones go to the tokenizer whole.
_PLAIN = re.compile("([a-zà-öø-ÿ]+)([.,!*$%&#|]*)")


class WordEncoder:
    """Token ids of texts, word by word: this vocabulary drops blanks and never joins words.

    Each distinct word is encoded once and remembered. Plain words go straight to the
    tokenizer's merge model, all others through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        letters = [*map(chr, range(0x61, 0x7B)), *map(chr, range(0xE0, 0x100))]
        as_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): "".join(part for part, _ in as_bytes(c)) for c in letters if c.isalpha()}
        self.words: dict[int, bytes] = {}
        self.endings: dict[str, list[int]] = {"": []}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(self, word: str) -> bytes:
        if plain := _PLAIN.fullmatch(word.lower()):
            letters, ending = plain.groups()
            if ending not in self.endings:
                self.endings[ending] = self._whole(ending)
            ids = [t.id for t in self.tokenizer.model.tokenize(letters.translate(self.letters))] + self.endings[ending]
        else:
            ids = self._whole(word)
        return np.array(ids, "<u4").tobytes()

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text; none for a null or a blank one."""
        for piece in pieces(column, 1 << 20):  # a word is looked up once for each piece
            words = split_words(piece, CASED_WORDS)
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            coded = pa.array(words.hashes).dictionary_encode()
            kinds, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            first = np.empty(len(kinds), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            data, ids = piece.data.tobytes(), []
            for key, start, end in zip(kinds.tolist(), words.starts[first].tolist(), words.ends[first].tolist(), strict=True):
                known = self.words.get(key)
                if known is None:
                    known = self.words[key] = self.encode_word(data[start:end].decode())
                ids.append(known)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            begins, table = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), "<u4")
            times = sizes[which]
            places = np.concatenate([[0], np.cumsum(times)])
            tokens = table[np.arange(places[-1]) + np.repeat(begins[which] - places[:-1], times)]
            for low, high in zip(places[words.spans[:-1]], places[words.spans[1:]], strict=True):
                yield tokens[low:high]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for each worker process, so that words stay known from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
IDS = pa.field("ids", pa.list_(pa.int32()))


def _token_batches(definition, capacity: int, with_ids: bool):
    schema = PIECES.append(IDS) if with_ids else PIECES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for part, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    row = (doc_id, part, start, len(own), zlib.crc32(own.tobytes()))
                    rows.append((*row, own.view("<i4")) if with_ids else row)
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

    return run


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items of the given lengths into bins; returns each item's bin and offset."""
    left: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, length in enumerate(lengths.tolist()):
        left[length].append(i)
    available = np.array([len(x) > 0 for x in left])
    available[0] = False
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(length: int) -> int:
        item = left[length].pop()
        available[length] = bool(left[length])
        return item

    def largest(limit: int) -> int:
        return limit - int(np.argmax(available[limit::-1])) if limit > 0 and available[1 : limit + 1].any() else 0

    current = 0
    while top := largest(capacity):
        placed, gap = [take(top)], capacity - top
        while gap and (fit := largest(gap)):
            placed.append(take(fit))
            gap -= fit
        if gap and len(placed) > 1:
            smallest = int(lengths[placed[-1]])
            room = gap + smallest
            fits = np.flatnonzero(available[: room + 1])
            if len(fits):
                at = np.searchsorted(fits, room - fits, "right") - 1
                second = np.where(at >= 0, fits[at], 0)
                lone = [k for k in np.flatnonzero(second == fits) if len(left[fits[k]]) < 2]
                second[lone] = np.where(at[lone] > 0, fits[at[lone] - 1], 0)
                pair = np.where(second > 0, fits + second, 0)
                best = int(np.argmax(pair))
                if pair[best] > smallest:
                    out = placed.pop()
                    left[smallest].append(out)
                    one, two = take(int(fits[best])), take(int(second[best]))
                    available[smallest] = bool(left[smallest])
                    placed += [one, two]
        sizes = lengths[placed]
        bins[placed], offsets[placed] = current, np.cumsum(sizes) - sizes
        current += 1
    return bins, offsets


def packed_sequences(documents: DataFrame, tokenizer_json: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and place them into sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer_json`` is a tokenizer file whose
    vocabulary drops blanks. Each document ends with the id 1; a null text has that id alone.
    Only a document longer than a sequence is cut. Returns for every piece ``doc_id``, ``piece``,
    ``start`` and ``length`` in tokens, ``ids_crc32``, ``sequence_id`` and ``offset``, and on request
    the token ids themselves in ``ids``. Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    parts = stored(
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_token_batches(definition, capacity, with_ids), f"{columns}, ids array<int>" if with_ids else columns)
        .withColumn("serial", F.monotonically_increasing_id())
    )
    groups = parts.count() // GROUP_ROWS + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("serial")
        bins, offsets = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=bins * groups + rows["group"], offset=offsets).drop(columns="group")

    group = F.pmod(F.xxhash64("serial"), F.lit(groups))
    placed = parts.drop("ids").withColumn("group", group).groupBy("group").applyInPandas(
        pack, f"{columns}, serial long, sequence_id long, offset long"
    )
    # Lengths are enough to find a place, so the ids themselves never enter a group.
    return (placed.join(parts.select("serial", "ids"), "serial") if with_ids else placed).drop("serial")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
