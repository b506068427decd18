import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbline.llm import jobs
from kerbline.llm.byte_bpe import encode_words, read_tokenizer
from kerbline.llm.tokenizing import decode, encode
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.default_tokenizer(spark)


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, library, tokenizer):
    rng = random.Random(1)
    fragments = [
        *"  \n\t\r\x1c\x85\xa0\u3000'aZé9²!🙂字",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|",
        "the",
    ]
    characters = [
        chr(code) for code in range(0, 0x32400, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)),
        "'s1".join(characters),
        generate_text(rng, 30_000),
        generate_text(rng, 10_000).replace(" ", ""),
        " " * 20_000 + "!" * 20_000,
    ]
    rows = [*enumerate(texts), (0, "the same id"), (3, "x"), (None, "no id")]
    encoded_df = encode(create_documents_df(spark, rows), tokenizer, block_bytes=30_000)
    decoded_df = decode(encoded_df.selectExpr("*", "ids AS kept_ids"), tokenizer)
    assert_same_rows(
        decoded_df,
        [
            (doc_id, encode_token_ids(library, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_bpe_merges_match_reference_for_short_and_long_words(library, tokenizer):
    rng = random.Random(3)
    lengths = [*range(1, 80), *rng.choices(range(1, 14), k=70_000)]
    words = ["".join(rng.choices("aaeetthnsé字", k=length)) for length in lengths]
    words += [
        "<|endoftext|>",
        *(char * length for char in "a-0" for length in range(1, 70)),
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(words, add_special_tokens=False)
    ]
    assert encode_words(pa.array(words), tokenizer).to_pylist() == expected
    assert encode_words(pa.array([], pa.string()), tokenizer).to_pylist() == []


def test_decode_matches_reference_for_arbitrary_ids(spark, library, tokenizer):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(300), 50256, 60000], k=rng.randrange(9)) for _ in range(300)
    ]
    expected = [(library.decode(ids, skip_special_tokens=False),) for ids in id_lists]
    rows = [(ids, "old") for ids in [*id_lists, None, [None, 64]]]
    decoded_df = decode(table(spark, rows, "ids array<int>, text string"), tokenizer)
    assert_same_rows(decoded_df.select("text"), [*expected, ("",), ("a",)])


def test_decode_preserves_passthrough_array_column_at_any_length(
    spark, library, tokenizer
):
    lengths = [0, 1, 8, 9, 511, 512, 513, 1024, 1_000_000]
    encoded_df = table(
        spark, [(length,) for length in lengths], "length int"
    ).selectExpr(
        "length",
        "slice(transform(sequence(0, length), x -> 64 + x % 26), 1, length) AS ids",
    )
    decoded_df = decode(encoded_df.selectExpr("*", "ids AS kept_ids"), tokenizer)
    letters = library.decode(list(range(64, 90))) * 40_000
    expected = [(length, length, letters[:length]) for length in lengths]
    assert_same_rows(
        decoded_df.selectExpr("length", "size(kept_ids)", "text"), expected
    )


def test_round_trip_job_hashes_token_ids_and_texts(spark, small_city, library):
    def build_expected_row(doc):
        ids = encode_token_ids(library, doc["text"])
        hash_inputs = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    result_df = jobs.token_round_trip(spark, small_city)
    assert_same_rows(
        result_df,
        list(map(build_expected_row, read_parquet_rows(small_city, "documents"))),
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer):
    assert (
        decode(encode(create_documents_df(spark, []), tokenizer), tokenizer).count()
        == 0
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
