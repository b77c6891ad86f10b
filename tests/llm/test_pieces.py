import os
import random
from hashlib import sha256

import pytest
import sentencepiece

from daily_events.llm import pieces
from tests.llm.rows import CLASHING, ODD_TEXTS, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_strings_encode_and_decode_as_the_library_does(library):
    letters = " \n\t\r▁ab theing<s>0x1②é漢字\U0001f600\x00 ​﻿한ЖI.,|#"
    rng = random.Random(3)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(4000)]
    texts += ["<s>", "</s>", "<0x0A>", "<unk>", " ⁇ ", "x" * 5000, "   " * 50]
    vocabulary = pieces.MergeVocabulary(MODEL)
    for text, ids in zip(texts, library.encode(texts), strict=True):
        assert vocabulary.encode(text) == ids
        assert vocabulary.decode(ids) == library.decode(ids)


def test_whole_documents_match_the_library(spark, small_tables, library):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    check(docs.collect(), pieces.encoded_digests(docs, MODEL).collect(), library)


def test_odd_rows_and_empty_table(spark, library):
    docs = documents(spark, ODD_TEXTS, extra=CLASHING)
    check(docs.select("doc_id", "text").collect(), pieces.encoded_digests(docs, MODEL).collect(), library)
    assert pieces.encoded_digests(documents(spark, []), MODEL).count() == 0


def check(rows, got, library):
    digest = lambda s: sha256(s.encode()).hexdigest()
    expected = {}
    for doc_id, text in rows:
        ids = library.encode(text or "")
        expected[doc_id] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert {r[0]: tuple(r)[1:] for r in got} == expected
