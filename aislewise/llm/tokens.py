"""Fast exact encoding of whole texts with a ``tokenizers`` file."""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np

#: Words remembered by an encoder, and the longest word worth remembering.
MOST_WORDS, LONGEST_WORD = 800_000, 64


def tokenizer_path(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encode texts to token ids, as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space encodes each word by itself, so the ids
    of a text are those of its words, and a word met before is looked up
    instead of encoded again.  Whether a file is of that kind is tried once on
    a few strings; any other tokenizer gets each text whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer = self.tokenizer.normalizer
        self.known: dict[str, bytes] = {"": b""}
        # Whether a token ends a group, by its id.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.last[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True
        self.marks = {mark: self._encode(mark) for mark in ",."}
        self.by_word = all(self._encode(text) == b"".join(map(self._encode, text.replace(",", " ,").replace(".", " .").split(" ")))
                           for text in ("a b", " It's  so, (x) ", "end. Of", "12 3.4 \N{LATIN SMALL LETTER E WITH ACUTE}t! a  "))

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bool:
        """Whether the tokenizer sees letters alone: the small form of some
        capitals is a letter and a combining mark, which joins what follows."""
        return word.isalpha() and (word.isascii() or self.normalizer is None or self.normalizer.normalize_str(word).isalpha())

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._encode(text)
        words = text.replace("\n", " ").split(" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            got = self._encode_words({word for word, ids in zip(words, parts) if ids is None})
            parts = [got[word] if ids is None else ids for word, ids in zip(words, parts)]
        return b"".join(parts)

    def _encode_words(self, new: set[str]) -> dict[str, bytes]:
        """Encode and remember words not met before."""
        if len(self.known) > MOST_WORDS:  # the words met first are the frequent ones
            self.known = dict(itertools.islice(self.known.items(), MOST_WORDS // 4))
        got, stems, others = {}, {}, []
        for word in new:
            # A letter run before a comma or full stop is a token group of its own.
            stem = word[:-1] if word[-1] in ",." else word
            if self._letters(stem):
                stems[word] = stem
            else:
                others.append(word)
        ask = [stem for stem in set(stems.values()) if stem not in self.known]
        # Letter runs are encoded in one string, and parted where one ends.
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(ask)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.last[ids]) + 1) * 4
        if len(ends) == len(ask):
            data, ends = ids.tobytes(), ends.tolist()
            got = {stem: data[start:end] for stem, start, end in zip(ask, [0, *ends], ends)}
        else:
            others += ask
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            got[word] = np.array(encoding.ids, "<u4").tobytes()
        for word, stem in stems.items():
            if word != stem:
                got[word] = (got.get(stem) or self.known[stem]) + self.marks[word[-1]]
        self.known.update((word, ids) for word, ids in got.items() if len(word) <= LONGEST_WORD)
        return got


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a file, shared by all tasks of a worker process."""
    return TextEncoder(path)
