"""Token ids and token bytes of public vocabulary files."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

#: How byte-level vocabularies split a text before they join bytes to tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_tokens(file: str) -> dict[bytes, int]:
    """The bytes and ids of a byte-level BPE vocabulary, a ``tokenizers`` JSON file, without special tokens."""
    with open(file, encoding="utf-8") as source:
        vocabulary = json.load(source)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    # Printable characters stand for their own byte, those from U+0100 on for the other bytes in rising order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)}.difference(printable)))}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}


def byte_level_encoder(tokens: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """Encodes a text with the ids that the ``tokenizers`` library gives; strings of special tokens are ordinary text."""
    import tiktoken

    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=tokens, special_tokens={})
    return lambda text: encoding.encode_to_numpy(text, disallowed_special=())
