"""The whole corpus pipeline, from raw documents to token ids."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def packed(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return corpus_pipeline.run(spark, sf0001).collect()


def test_sequences_hold_whole_documents_without_gaps(packed):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.array(r["ids"], "<u4")
        assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for pieces in documents.values():
        pieces.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [4096 * i for i in range(len(pieces))]
        assert [i for r in pieces for i in r["ids"]].index(1) == sum(r["length"] for r in pieces) - 1
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in pieces]).tolist()
        assert [r["offset"] for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_ids_spell_the_documents(spark, sf0001, packed):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    pieces = defaultdict(list)
    for r in sorted(packed, key=lambda r: r["piece"]):
        pieces[r["doc_id"]] += r["ids"]
    assert set(pieces) <= set(texts) and len(pieces) > len(texts) / 2
    same = sum(ids == [*tokenizer.encode(texts[d] or "", add_special_tokens=False).ids, 1] for d, ids in pieces.items())
    assert same > 0.9 * len(pieces)  # the others had personal data masked
