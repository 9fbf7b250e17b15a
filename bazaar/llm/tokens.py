"""Token ids of texts under public byte-level BPE vocabularies.

A vocabulary is a rank file ``<folder>/<name>.tiktoken`` that every machine
holds at the same path.  The end-of-text marker inside a text is one token, whose
id follows the last rank.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# Split pattern that the vocabularies were built with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"


def tokenizer_folder() -> str:
    """Folder of vocabulary files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def load_encoding(folder: str, name: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a whole text; none for NULL."""
    return np.array(encoding.encode(text or "", allowed_special="all"), dtype="<u4")
