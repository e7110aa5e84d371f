import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwing.llm import queries
from shelfwing.llm.bpe import BytePairCodec, decode_documents, encode_documents
from shelfwing.llm.vocabularies import read_vocabulary
from tests.llm.support import make_random_text, read_table_tuples, make_table_df
from tests.support import assert_rows, rows

CODEC = BytePairCodec(queries.WORD_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_str(read_vocabulary(queries.WORD_VOCABULARY))

EDGE_CASE_FRAGMENTS = [
    *"aA' \n\x1c\x85\xa0 ̸́<|>İΣß12!",
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "ha",
]


def reference_encode(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_decode(ids):
    return REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == [
        reference_decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_encode_matches_reference_for_common_unicode_scripts():
    texts = [
        f"a{chr(code_point)}b {chr(code_point) * 3}1 .{chr(code_point)}"
        for code_point in range(0x3100)
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    encoded = [
        (doc_id, reference_encode(text))
        for doc_id, text in read_table_tuples(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference_decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(queries.token_digests(spark, sample_dir), expected)


def test_edge_case_documents_match_reference_tokenizer(spark):
    long_word = make_random_text(1, 20_000).replace(" ", "")
    documents = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "a" * 100_001),
        (4, long_word),
        (5, "Twice"),
        (5, "Twice"),
    ]
    encoded = encode_documents(make_table_df(spark, "documents", documents), CODEC)
    assert_rows(
        encoded, [(doc_id, reference_encode(text)) for doc_id, text in documents]
    )
    assert_rows(
        decode_documents(encoded, CODEC),
        [
            (doc_id, reference_decode(reference_encode(text)))
            for doc_id, text in documents
        ],
    )


def test_unknown_ids_are_skipped(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [320, None, -1, 10**6, 321])], "doc_id bigint, ids array<int>"
    )
    assert_rows(
        decode_documents(encoded, CODEC), [(1, ""), (2, reference_decode([320, 321]))]
    )


def test_empty_table(spark):
    assert (
        rows(
            decode_documents(
                encode_documents(make_table_df(spark, "documents", []), CODEC), CODEC
            )
        )
        == []
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        BytePairCodec(queries.CHAT_VOCABULARY)
