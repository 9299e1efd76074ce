import os
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.tokenizer import Tokenizer
from tests.llm.corpus import edge_case_documents

TOKENIZER_FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"]
EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0 \u3000▁\uffff\x00aZé1.'s😀中"]
EDGE_CASE_CHARS += ["  ", " the", "<|endoftext|>", "</s>"]

tokenizer = cache(Tokenizer.from_file)


@cache
def library_encoder(name):
    """Return a reference function that encodes a whole text with the tokenizer's native library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def assert_matches_library_encoder(name, texts):
    token_ids = tokenizer(name).encode(pa.array(texts))
    for text, start, end in zip(texts, token_ids.offsets, token_ids.offsets[1:]):
        assert token_ids.values[start:end].tolist() == library_encoder(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(), min_size=1
    )
)
def test_edge_case_token_ids_match_library_encoder(name, texts):
    assert_matches_library_encoder(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_document_token_ids_match_library_encoder(name, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert_matches_library_encoder(
        name, texts + [text or "" for _, text in edge_case_documents()]
    )


def test_low_code_point_tokenization_matches_library_encoder():
    texts = [f"a{c}b 1{c}2 .{c}. {c}{c}  {c} x" for c in map(chr, range(0x900))]
    assert_matches_library_encoder(TOKENIZER_FILES[0], texts)


def test_version_is_derived_from_file_content():
    assert len({tokenizer(name).version for name in TOKENIZER_FILES}) == len(
        TOKENIZER_FILES
    )
    assert (
        Tokenizer.from_file(TOKENIZER_FILES[0]).version
        == tokenizer(TOKENIZER_FILES[0]).version
    )
