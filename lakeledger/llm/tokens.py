"""Token ids of whole string columns, for tokenizers that drop white space.

Such a tokenizer never joins words, so each distinct word of a batch is encoded
once and its ids are copied to every place it stands. The ids equal those of
encoding each text on its own.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
# Words and word pieces kept between batches.
CACHE_SIZE = 800_000


def tokenizer_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        lowered = self.normalize(word)
        if "<" in word and any(s in word or s in lowered for s in self.special):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        core = lowered.rstrip(".,;:!?")
        if core.isascii() and core.isalpha():  # letters and the marks after them are two pieces
            return self._piece(core) + (self._piece(lowered[len(core):]) if len(core) < len(lowered) else b"")
        return b"".join(self._piece(piece) for piece, _ in self.split(lowered))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start and end."""
        if len(self.words) > CACHE_SIZE:
            self.words.clear()
        if len(self.pieces) > CACHE_SIZE:
            self.pieces.clear()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        known = []
        for word in words.dictionary.to_pylist():
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = self._word(word)
            known.append(ids)
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        flat = np.frombuffer(b"".join(known), dtype=np.uint32)
        place = words.indices.to_numpy(zero_copy_only=False)
        lengths, starts = sizes[place], (np.cumsum(sizes) - sizes)[place]
        ends = np.append(0, np.cumsum(lengths))
        gather = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        offsets = split.offsets.to_numpy().astype(np.int64)
        return flat[gather], ends[offsets - offsets[0]]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The process's encoder, whose cache serves one task after another."""
    return WordEncoder(tokenizer)
