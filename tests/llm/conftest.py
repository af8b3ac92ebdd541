import os
import random

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def vocabulary_file():
    """Return a function that resolves a public vocabulary file name to its path."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame of texts with ``doc_id`` starting at 0."""
    return lambda texts: table("doc_id long, text string", enumerate(texts))


@pytest.fixture(scope="session")
def sample_texts(small_data):
    return (
        pd.read_parquet(f"{small_data}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.fixture(scope="session")
def odd_texts():
    """Return synthetic texts covering pre-tokenization and encoding edge cases."""
    letters = random.Random(1).choices("abcdefghijklmnopqrstuvwxyzé", k=700)
    return [
        None,
        "",
        " ",
        "it's  they'RE \t\n\n we'll  \r\n",
        "no break   　wide \u0085 next\x1c \x1f\x0b\x0c  end  ",
        "日本語のテキスト 😀😀 é ½ ²³ Ⅷ ١٢٣ \x00 ﻿ �",
        "new \U00031350\U0001e4d0's \U0001e4f1 letters",
        "<|endoftext|> stays text",
        "a" * 5_001 + " " * 300 + "=" * 999 + "ab" * 200,
        "".join(letters),
    ]
