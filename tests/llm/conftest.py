"""Small documents, odd ones included, for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, key string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source); the extra
    columns have names that operators use for their own results."""
    def make(*rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else None, None, "x", None, "y") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer():
    from perpscope.llm.tokens import tokenizer_definition
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def words(n: int, seed: int) -> list[str]:
    """Made-up words."""
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefghij", k=6)) for _ in range(n)]
