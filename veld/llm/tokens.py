"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before merging: contractions, letters, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Encodes texts; strings that look like special tokens are ordinary text.

    ``vocabulary`` is the content of a rank file: one base64 token and its id a line.
    """

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text`` as 32-bit integers; null has none."""
        if not text:
            return np.empty(0, np.uint32)
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.uint32, copy=False)
