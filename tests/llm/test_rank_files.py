"""Tests for rank file encoding, using ``tiktoken`` as the reference. All texts are synthetic."""

import os
import random
from base64 import b64decode, b64encode
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tiktoken import Encoding

from gatehouse.llm.__main__ import main
from gatehouse.llm.bpe import decode_ids, encode_texts
from gatehouse.llm.byte_vocabulary import load_vocabulary
from gatehouse.llm.rank_files import load_rank_file
from gatehouse.sources.tables import table_path
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_documents_df

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENS = [bytes([value]) for value in range(256)]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Encoding:
    lines = map(
        bytes.split, tokenizer_file(MULTILINGUAL_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return Encoding(
        "multilingual",
        pat_str=PATTERN,
        mergeable_ranks=ranks,
        special_tokens=SPECIAL_TOKENS,
    )


def test_rank_file_recovers_same_merges_as_json_vocabulary():
    rank_vocabulary = load_rank_file(
        tokenizer_file("byte_bpe_50k.tiktoken"), SPECIAL_TOKENS
    )
    json_vocabulary = load_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    assert rank_vocabulary.merges.tolist() == json_vocabulary.merges.tolist()
    assert rank_vocabulary.byte_ids.tolist() == json_vocabulary.byte_ids.tolist()
    assert rank_vocabulary.spellings == json_vocabulary.spellings


def test_encoding_matches_tiktoken_and_round_trips_across_full_vocabulary(
    spark, library
):
    ids = random.Random(3).sample(range(library.n_vocab), library.n_vocab)
    texts = [
        library.decode(ids[start : start + 20]) for start in range(0, len(ids), 20)
    ] + ["", "ы" * 5001]
    vocabulary = load_rank_file(tokenizer_file(MULTILINGUAL_RANK_FILE), SPECIAL_TOKENS)
    decoded_df = decode_ids(
        encode_texts(
            create_documents_df(spark, list(enumerate(texts))).coalesce(1), vocabulary
        ),
        vocabulary,
    )
    expected = [
        (doc_id, library.encode(text, allowed_special="all"), text)
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "ids", "decoded") == expected


def test_cli_accepts_rank_file(spark, sample_dir, output_dir, library):
    main(
        [
            "token_ids",
            "--input",
            sample_dir,
            "--tokenizer",
            str(tokenizer_file(MULTILINGUAL_RANK_FILE)),
            "--output",
            output_dir,
        ]
    )
    docs = (
        pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id").to_pylist()
    )
    expected = [
        (doc["doc_id"], library.encode_ordinary(doc["text"] or "")) for doc in docs
    ]
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == expected


@pytest.mark.parametrize(
    ("tokens", "special", "complaint"),
    [
        (BYTE_TOKENS[1:], {}, "bytes without a token"),
        (BYTE_TOKENS, {"<end>": 255}, "same id"),
        ([*BYTE_TOKENS, b"abc"], {}, "do not build"),
        ([*BYTE_TOKENS, b"abc", b"ab"], {}, "do not build"),
    ],
)
def test_rejects_invalid_rank_files(tmp_path, tokens, special, complaint):
    rank_file = tmp_path / "unusable.tiktoken"
    rank_file.write_bytes(
        b"".join(
            b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match=complaint):
        load_rank_file(rank_file, special)
