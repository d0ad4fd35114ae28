"""Token ids of whole texts, for tokenizers that drop white space, encoding every distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Entries kept per Python worker; a table starts afresh beyond it.
KNOWN = 1 << 20

# Words of ASCII and these letters alone can be cut where a run of letters begins or ends: the parts
# have the ids that they have in the word, in either case. An apostrophe stays with the letters after it.
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
_PART = re.compile(f"'?[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


class _Parts(dict[str, bytes]):
    """Ids of parts of words in lower case, found on first use."""

    def __init__(self, definition: str):
        super().__init__()
        self.whole = Tokenizer.from_str(definition)
        # Runs of letters need no normalising and no cutting.
        self._run = Tokenizer.from_str(definition)
        self._run.normalizer = None
        self._run.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, part: str) -> bytes:
        tokenizer = self._run if part.isalpha() else self.whole
        ids = self[part] = np.array(tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        return ids


class _Words(dict[bytes, bytes]):
    """Ids of UTF-8 words, found on first use."""

    def __init__(self, definition: str):
        super().__init__()
        self.parts = _Parts(definition)
        # Special tokens are found in whole words only.
        special = {t.content[0] for t in self.parts.whole.get_added_tokens_decoder().values()}
        plain = {*map(chr, range(0x21, 0x7F)), *_LETTERS, *map(chr, range(0xC0, 0xDF))} - {"\xd7"} - special
        self._plain = re.compile(f"[{re.escape(''.join(sorted(plain)))}]+")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self._plain.fullmatch(text):
            ids = b"".join([self.parts[p] for p in _PART.findall(text.lower())])
        else:
            ids = np.array(self.parts.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._words = _Words(definition)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        for known in (self._words, self._words.parts):
            if len(known) > KNOWN:
                known.clear()
        # ASCII white space separates words for every such tokenizer; any other is left to it.
        return [b"".join(map(self._words.__getitem__, text.split())) for text in texts]


@lru_cache(maxsize=1)
def encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer's JSON definition, kept by the Python worker from task to task."""
    return TextEncoder(definition)
