"""Token ids of whole texts, for tokenizers that drop case and white space and never join words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import SparkSession

#: Words whose ids a task remembers; the memory starts anew when it is full.
REMEMBERED_WORDS = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Text of a tokenizer's JSON file, a few MB; by default TOKENIZER_FILE in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


#: Where a word ends in marks that the tokenizer takes apart anyway; none of them is part of a special token.
END_MARKS = re.compile(rb"([A-Za-z])([#$%&*,.]+[\x20\x09-\x0D])")


#: Letters up to here are the same in all versions of Unicode.
LAST_LATIN = "\u024f"


def letters_only(tokenizer) -> tuple[object, np.ndarray] | None:
    """A quicker tokenizer for words of lower-case letters, and which of its ids end a word.

    Such words are not changed or split before they are encoded, so that the
    regular expressions that look for this can be left out. There is none if
    ids don't tell where words end.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    quick = Tokenizer(tokenizer.model)
    quick.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
    return quick, ends


def is_plain(word: str) -> bool:
    """Whether a word has Latin lower-case letters only."""
    return word.isalpha() and max(word) <= LAST_LATIN and word == word.lower()


class WordTokens:
    """Encodes each distinct word once, without the marks at its end."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), {}
        self.quick = letters_only(self.tokenizer)

    def _learn(self, new: list[str]) -> None:
        for start in range(0, len(new), 10_000):
            some = new[start:start + 10_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((word.encode(), np.array(ids.ids, dtype="<u4").tobytes()) for word, ids in zip(some, found))

    def _learn_plain(self, new: list[str]) -> None:
        tokenizer, ends = self.quick
        for start in range(0, len(new), 300):
            some = new[start:start + 300]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            stops = (4 * np.flatnonzero(ends[ids]) + 4).tolist()
            data = ids.tobytes()
            self.known.update((word.encode(), data[a:b]) for word, a, b in zip(some, [0, *stops], stops))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers, without special tokens."""
        lowered = (text if b"<|" in text else text.lower() for text in texts)  # special tokens keep their case
        words = [END_MARKS.sub(rb"\1 \2", text).split() for text in lowered]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = [word.decode() for word in set(chain.from_iterable(words)).difference(self.known)]
        plain = {word for word in new if is_plain(word)} if self.quick else set()
        self._learn([word for word in new if word not in plain])
        self._learn_plain(list(plain))
        known = self.known.__getitem__
        return (b"".join(map(known, text)) for text in words)
