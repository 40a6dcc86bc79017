"""Token ids of whole texts."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Memory for remembered words in each Python worker, and what a word takes besides its text and ids.
WORDS_BYTES, WORD_BYTES = 250_000_000, 160
#: A comma or full stop after a letter is a token of its own, as is a special token, which starts with these bytes.
POINT, SPECIAL = re.compile(rb"(?<=[a-z])(?=[.,])"), b"<|"


def utf8(text: pa.StringScalar) -> bytes:
    """A text's bytes as Arrow holds them, without a detour through a Python string; none for null."""
    return text.as_buffer().to_pybytes() if text.is_valid else b""


class WordTokenizer:
    """Encodes with a tokenizer that splits at white space and drops it.

    Each distinct word is encoded once and remembered, which gives the same
    ids as encoding the whole text and takes a fraction of the time. The
    tokenizer has to ignore case and to separate words from punctuation.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self._ids(["A b,\n it's. "])[0] != b"".join(self._ids(["a", "b", ",", "it's", ".", " "])):
            raise ValueError(f"{path} does not encode words on their own")
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, text: str | bytes | None) -> bytes:
        """The ids of a text, or of its UTF-8 bytes, as little-endian 32-bit numbers; none for null."""
        data = text if isinstance(text, bytes) else (text or "").encode()
        words = (data if SPECIAL in data else POINT.sub(b" ", data.lower())).split()
        known = self.known
        if new := [w for w in set(words) if w not in known]:
            if self.known_bytes > WORDS_BYTES:
                known.clear()
                self.known_bytes, new = 0, list(set(words))
            ids = self._ids([w.decode() for w in new])
            known.update(zip(new, ids))
            self.known_bytes += sum(map(len, new)) + sum(map(len, ids)) + WORD_BYTES * len(new)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer file at ``path``, loaded once in each Python process."""
    return WordTokenizer(path)
