"""Token files: exact round trip, order, selective reads."""

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetwise.llm import token_files, tokens

DOCS = [(7, "And the first, don't!"), (3, None), (3, "same id"), (3, "same id"), (None, "no id"), (12, "á ́b ΟΔΟΣ <|endoftext|> 12\u00a03.4"), (9, "")]


@lru_cache
def tokenizer():
    return Tokenizer.from_file(tokens.tokenizer_file())


def encoded(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_round_trip(spark, scratch, encoding):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in DOCS], "doc_id long, text string, part string, tokens int")
    path = f"{scratch}/{encoding}"
    token_files.write_token_files(docs, path, encoding=encoding)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 3, 3, 3, 7, 9, 12]
    assert sorted(map(tuple, (r.tokens for r in rows))) == sorted(tuple(encoded(t)) for _, t in DOCS)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    sums = token_files.with_token_crc32(token_files.read_token_files(spark, path)).collect()
    assert {(r.start, r.ids_crc32) for r in sums} == {(r.start, zlib.crc32(np.array(r.tokens, "<u4").tobytes())) for r in rows}


def test_files_have_page_indexes_and_the_asked_encoding(spark, scratch, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for encoding, name in (("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")):
        path = f"{scratch}/{encoding}"
        token_files.write_token_files(docs, path, encoding=encoding, row_group_bytes=1 << 16)
        part = next(f for f in sorted(os.listdir(path)) if f.endswith(".parquet"))
        meta = pq.ParquetFile(f"{path}/{part}").metadata
        ids = meta.row_group(0).column(meta.num_columns - 1)
        assert name in str(ids.encodings) and ids.has_offset_index
        # Metadata can be read without the tokens.
        plan = token_files.read_token_files(spark, path).select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
        assert "tokens:array" not in plan


def test_words_have_the_ids_of_whole_texts(sf0001):
    texts = pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()
    ids_of = tokens.WordIds(tokens.tokenizer_file())
    for text in [*texts, "I'LL x<|endoftext|>y", "a\x1c\x85z", "ΣΑΣ.", "가 ᆨ e ̀", *(f"{chr(c)}a{chr(c)} {chr(c)}." for c in range(33, 0x260)), "!!??", "word***", "x" * 10_000]:
        assert np.frombuffer(ids_of.document(text.encode()), "<u4").tolist() == encoded(text)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/none")
    assert token_files.with_token_crc32(token_files.read_token_files(spark, f"{scratch}/none")).count() == 0
