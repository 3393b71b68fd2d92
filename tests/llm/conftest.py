import json

import pytest

# Rows that operators must bear; the texts are made up for the tests.
ODD_TEXTS = [None, "", "   \n\t ", "word", "word", "é ñ ü 漢字", "x" * 50_000, "a b c d e f g h " * 3_000, "one\n\none\n"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, long and repeated texts, null ids and sources, and a column whose name operators use themselves."""
    rows = [(i, text, "src" if i % 2 else None, "kept") for i, text in enumerate(ODD_TEXTS)] + [(None, "without an id", "src", "kept"), (3, "word", "src", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, size string")


@pytest.fixture(scope="session")
def letter_tokenizer():
    """A small tokenizer with one token for each lower-case letter, comma and full stop."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    symbols = ["<unk>", "\x01", *"abcdefghijklmnopqrstuvwxyz.,"]
    tokenizer = Tokenizer(models.BPE({s: i + 1 for i, s in enumerate(symbols)}, [], unk_token="<unk>"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    return json.dumps(json.loads(tokenizer.to_str()))
