"""Token ids of whole texts under a given vocabulary file."""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np

#: How byte-level BPE cuts a text into words before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: UTF-8 bytes from here on belong to code points from U+0340, whose classes differ between Unicode versions.
FIRST_UNSETTLED_BYTE = 0xCD


@functools.lru_cache(maxsize=2)
def encoder(path: str):
    """A function from text to an array of ids, without begin, end or other added tokens.

    ``.json`` files are read by tokenizers and ``.model`` files by sentencepiece. If a file of
    the same vocabulary as ranks lies beside a ``.json`` (``name.tiktoken``), texts of settled
    letters go through tiktoken, which gives the same ids several times faster.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.asarray(model.encode(text, num_threads=1), dtype=np.uint32)

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def exact(text: str) -> np.ndarray:
        return np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    ranks_path = path.removesuffix(".json") + ".tiktoken"
    if not os.path.exists(ranks_path):
        return exact

    import tiktoken

    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(path, encoding="utf-8") as f:
        special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        if len(raw) and raw.max() >= FIRST_UNSETTLED_BYTE:
            return exact(text)
        return np.asarray(fast.encode(text, allowed_special="all"), dtype=np.uint32)

    return ids


def vocabulary_digest(path: str) -> str:
    """SHA-256 of the vocabulary file, which names the tokenizer's version."""
    import hashlib

    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()
