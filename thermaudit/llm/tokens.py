"""Token ids of whole texts, encoding each different word once.

The tokenizer drops white space and never joins what white space separates, so a text's ids are
those of its words in turn. A task keeps the ids of words it has met: common words, most of any
text, cost a table lookup instead of a run of the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from thermaudit.llm.words import SPACED, SPACED_FOLDED, find_words

#: Vocabulary file in the tokenizer folder: lower-cased BPE with word ends.
VOCABULARY = "word_bpe_49k.json"
#: Ids kept by a task at most; beyond, it starts afresh.
MOST_KEPT = 12_000_000

_SLOTS = 1 << 18
_U = np.uint64
_BYTE = np.arange(256)
_ALNUM = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
_STOP = np.isin(_BYTE, list(b".,;:!?"))
_LATIN = (_BYTE >= 0x80) & (_BYTE <= 0xBF) & (_BYTE != 0x97) & (_BYTE != 0xB7)


def tokenizer_bytes(folder: str | None = None) -> str:
    """The vocabulary file's content, to be sent to the tasks (1.7 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes the texts of a buffer. `vocabulary` is the content of a tokenizer file that drops
    white space, as VOCABULARY does."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only take memory
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, _U)  # hashes of the words met, sorted
        self.entry = np.zeros(0, np.int64)  # their numbers
        self.first = np.zeros(1, np.int64)  # where the ids of each number begin
        self.ids = np.zeros(0, np.uint16)
        self.hot = np.zeros(_SLOTS, _U)  # the last word met in each slot, and its number
        self.hot_entry = np.zeros(_SLOTS, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        new = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.array([len(x) for x in new], np.int64)
        numbers = len(self.first) - 1 + np.arange(len(new))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(length)])
        self.ids = np.concatenate([self.ids, np.array([i for x in new for i in x], np.uint16)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.entry = np.insert(self.known, at, hashes), np.insert(self.entry, at, numbers)

    def _numbers(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> _U(40)).astype(np.int64) & (_SLOTS - 1)
        out = self.hot_entry[slot]
        missed = np.flatnonzero(self.hot[slot] != hashes)
        if len(missed):
            different, example, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(self.known, different), max(0, len(self.known) - 1))
            new = self.known[at] != different if len(self.known) else np.ones(len(different), np.bool_)
            if new.any():
                raw, place = data.tobytes(), missed[example[new]]
                self._learn(different[new], [raw[a:b].decode() for a, b in zip(start[place].tolist(), end[place].tolist())])
            numbers = self.entry[np.searchsorted(self.known, different)]
            out[missed] = numbers[back]
            self.hot[slot[missed]], self.hot_entry[slot[missed]] = hashes[missed], out[missed]
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(first, ids): the ids of text i, `end_id` last, are ids[first[i]:first[i + 1]]."""
        if len(self.ids) > MOST_KEPT:
            self.forget()
        # The tokenizer splits letters and digits from punctuation, so "word" and "word," share an entry.
        stop = np.flatnonzero(_STOP[data[1:]]) + 1
        before = data[stop - 1]
        stop = stop[_ALNUM[before] | _LATIN[before] & (data[np.maximum(stop - 2, 0)] == 0xC3) & (stop > 1)]
        special = b"<|" in data.tobytes()  # special tokens are read before letters are lower-cased
        words = find_words(data, offsets, SPACED if special else SPACED_FOLDED, stop)
        number = self._numbers(data, words.start, words.end, words.hash)
        begin, length = self.first[number], self.first[number + 1] - self.first[number]
        place = np.concatenate([[0], np.cumsum(length)])
        first = place[words.first] + np.arange(len(offsets))
        out = np.full(first[-1], end_id, np.uint16)
        at = np.arange(place[-1])
        source = at + np.repeat(begin - place[:-1], length)
        out[at + np.repeat(words.text, length)] = self.ids[source]
        return first, out


@lru_cache(maxsize=1)
def task_encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker, which keeps the words met from one task to the next."""
    return Encoder(vocabulary)
