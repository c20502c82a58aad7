"""Token ids of texts that the fast encoder treats differently or can't take."""

import os

import pytest

from cardlife.llm import packing


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
@pytest.mark.parametrize("text", ["a <|endoftext|> b<|endoftext|>", "a" + " \n" * 600_000 + "b"], ids=["added token", "white space"])
def test_ids_equal_those_of_the_tokenizer_definition(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.token_ids(text, packing.vocabulary_path())
    assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
