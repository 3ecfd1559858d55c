"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference. All texts are synthetic."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from gatehouse.llm.bpe import decode_ids, encode_texts
from gatehouse.llm.byte_vocabulary import load_vocabulary, pretokenize_texts
from gatehouse.llm.queries import TOKENIZER_FILE, token_round_trips
from gatehouse.sources.tables import table_path
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import create_documents_df, text

FRAGMENTS = [
    *"'''   \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u200bstmdS!-.019²½éßñ中文𠮷🙂\u0301\ufffd",
    *[
        "re",
        "ve",
        "ll",
        "the",
        " the",
        "ing",
        "aaaa",
        "----",
        "0000",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return load_vocabulary(tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [value or "" for value in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("block_bytes", [2000, 1 << 24])
def test_edge_case_texts_match_reference_ids_and_round_trip(
    spark, vocabulary, library, block_bytes
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        None,
        "",
        "same",
        "same",
        "it'",
        "s",
        "end ",
        " start",
        "<|endof",
        "text|>",
        json.__doc__,
        random.__doc__,
    ]
    encoded_df = encode_texts(
        create_documents_df(spark, list(enumerate(texts)), "ids", "decoded"),
        vocabulary,
        block_bytes,
    )
    expected = zip(
        range(len(texts)),
        encode_with_reference(library, texts),
        (value or "" for value in texts),
    )
    assert collect_sorted_rows(
        decode_ids(encoded_df, vocabulary), "doc_id", "ids", "decoded"
    ) == list(expected)


def test_long_texts_and_repeated_symbols_match_reference(spark, vocabulary, library):
    texts = [
        text(1, 250_000),
        "a" * 100_001,
        "-" * 4097 + " " * 4097 + "\n" * 333,
        "ab" * 5000,
        "0" * 77,
    ]
    encoded_df = encode_texts(
        create_documents_df(spark, list(enumerate(texts))).coalesce(1), vocabulary
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == list(
        enumerate(encode_with_reference(library, texts))
    )


def test_pretokenization_matches_reference_across_unicode(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    input_text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    words, _ = pretokenize_texts(pa.array([input_text]), vocabulary)
    expected = [
        len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(input_text)
    ]
    assert list(map(len, words.to_pylist())) == expected


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    token_ids = [*range(90, 256), 50256, 60000, 262, 447]
    id_lists = [rng.choices(token_ids, k=rng.randrange(9)) for _ in range(3000)]
    edge_cases = [(-3, None), (-2, [None, 64, -5]), (-1, list(range(50257)))]
    decoded_df = decode_ids(
        create_df(spark, "id int, ids array<int>", [*edge_cases, *enumerate(id_lists)]),
        vocabulary,
    )
    expected = [
        "",
        "a",
        *library.decode_batch(
            [edge_cases[-1][1], *id_lists], skip_special_tokens=False
        ),
    ]
    assert [
        value for _, value in collect_sorted_rows(decoded_df, "id", "decoded")
    ] == expected


def test_handles_empty_input_and_invalid_utf8(spark, vocabulary, library):
    def round_trip(docs_df):
        return collect_sorted_rows(
            decode_ids(encode_texts(docs_df, vocabulary), vocabulary), "ids", "decoded"
        )

    assert round_trip(create_documents_df(spark, [])) == []
    assert (
        round_trip(create_documents_df(spark, [(None, None), (None, "")]))
        == [([], "")] * 2
    )
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("8061C3")).cast("string").alias("text")
    )
    assert round_trip(invalid_utf8_df) == [
        (*encode_with_reference(library, ["\ufffda\ufffd"]), "\ufffda\ufffd")
    ]


def test_rejects_unsupported_tokenizers(tokenizer_file, tmp_path):
    def load_modified(modify):
        config = json.loads(tokenizer_file.read_text(encoding="utf-8"))
        modify(config)
        (tmp_path / "changed.json").write_text(json.dumps(config))
        load_vocabulary(tmp_path / "changed.json")

    with pytest.raises(ValueError, match="normalizer"):
        load_modified(lambda config: config.update(normalizer={"type": "NFC"}))
    with pytest.raises(ValueError, match="ascending"):
        load_modified(lambda config: config["model"]["merges"].reverse())


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    docs = pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id")
    expected = []
    for doc_id, ids in zip(
        docs["doc_id"].to_pylist(),
        encode_with_reference(library, docs["text"].to_pylist()),
    ):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(token_round_trips(spark, sample_dir)) == expected
