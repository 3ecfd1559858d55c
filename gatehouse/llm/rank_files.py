"""Load vocabularies from ``tiktoken`` rank files, which list tokens by rank but omit the BPE merges."""

import math
from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from gatehouse.llm.byte_vocabulary import Vocabulary

RANK_FILE_SUFFIX = ".tiktoken"


def load_rank_file(
    path: str | Path, special_tokens: Mapping[str, int] | None = None
) -> Vocabulary:
    """Load a vocabulary from a file with one Base64 token and its rank per line. The rank is also the token id.

    Rank files store neither ``special_tokens`` nor a pre-tokenization pattern, so the vocabulary must have been trained
    with the pattern used by ``pretokenize_texts``. Raises ``ValueError`` if a byte has no token, two tokens share an id,
    or a token cannot be built from lower-ranked merges.
    """
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    added_tokens = dict(special_tokens or {})
    byte_ids = [ranks.get(bytes([value])) for value in range(0x100)]
    if None in byte_ids:
        raise ValueError(
            "This is not plain byte-level BPE. It has bytes without a token."
        )
    id_to_token = {rank: token for token, rank in ranks.items()} | {
        token_id: text.encode() for text, token_id in added_tokens.items()
    }
    if len(id_to_token) < len(ranks) + len(added_tokens):
        raise ValueError("Two tokens have the same id.")

    merges = [
        (*_find_merge_pair(token, ranks), ranks[token])
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    token_bytes = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )
    return Vocabulary(
        np.array(byte_ids, np.int32),
        np.array(merges, np.int32).reshape(-1, 3),
        token_bytes,
        added_tokens,
    )


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the ids of the two tokens that merge into ``token``.

    A token only forms where no merge has crossed its boundaries, so running BPE on its bytes alone gives the same merges.
    """
    parts = [bytes([value]) for value in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank > ranks[token]:
            raise ValueError(
                f"Merges in ascending order of rank do not build the token {token!r}."
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]
