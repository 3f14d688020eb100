import os
import random

import pytest

PARTS = ["the", "Ünd", "ciónñ", "don't", "it's", "we'll", " ", " ", " ", "  ", "   ", "\n", " \n", "\t", ".", ",", "...", "!!", "“", "”",
         "é", "É", "3.14", "2024", " ", "　", "日本語", "👩‍👩‍👧", "'", "\"", "<s>", "</s>", "<|endoftext|>", "▁", "<0x0A>", "a", "of",
         "\x01", "́", "x_y", "€"]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: mixed scripts, white space, special strings, empty and very long ones."""
    r = random.Random(5)
    made = ["".join(r.choice(PARTS) for _ in range(r.randint(1, 60))) for _ in range(400)]
    return ["", " ", "  ", None, "a", *made, "word " * 30_000, "x" * 20_000, "The same text.", "The same text."]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
