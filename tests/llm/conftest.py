"""Tables and sessions for the text operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


#: Texts with odd forms: no words, null, long runs, marker characters and mixed scripts. All made up.
ODD_TEXTS = [None, "", " ", "\n\n", "one", " lead", "trail ", "a  b", "tab\tand\x0bmore\x0c\r\nlines", "▁a b▁ c▁▁  d",
             "don't STOP, it's 2024!!", "été naïve 中文 \U0001f600 é", "no break space", "\x1c\x1d sep", "<|endoftext|> x", "<s> </s>",
             "for what it is made of", "f", "of\nf\nff\nf", "\x0cfeed at both ends\x0c", "\x0c", "same words here " * 40, "x" * 5000, "word " * 9000]


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, kept string")
