"""Token ids of many texts with a tokenizer that never joins words.

For vocabularies whose tokens lie inside white-space-separated words, a text's
ids are the ids of its words end to end.  Distinct words are therefore encoded
once and looked up afterwards, which is several times faster than encoding
every text.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from itertools import chain
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")
KNOWN_WORDS = 400_000
"""Distinct words, about, that a worker remembers.  Frequent words come early,
so the first ones are kept and later ones are encoded again when they recur."""
KNOWN_BYTES = 16 << 20
"""Bytes, about, of words that a worker remembers, for texts with long words."""


Coded = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Start and size of every word's ids, and the array that holds them."""


def gather(starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with the given starts and sizes, end to end."""
    ends = np.cumsum(sizes)
    return ids[np.arange(int(sizes.sum())) + np.repeat(starts - (ends - sizes), sizes)]


class WordEncoder:
    """Ids of texts, one array for all and the number for each.

    ``encode`` maps a list of distinct words to a list of id lists, and
    ``split`` maps texts to a list array of the words they consist of.  What
    encodes whole arrays of words overrides ``encode_new`` instead."""

    def __init__(self, encode: Callable[[list[str]], list] | None = None, split: Callable[[pa.Array], pa.ListArray] = pc.ascii_split_whitespace):
        self.encode, self.split = encode, split
        self.places = pa.array([], pa.string())
        self.known_bytes = 0
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def encode_new(self, words: pa.StringArray) -> Coded:
        return flat(self.encode(words.to_pylist()))

    def look_up(self, words: pa.StringArray) -> Coded:
        """The ids of distinct words."""
        at = pc.index_in(words, self.places)
        new = words.filter(at.is_null())
        starts, sizes, ids = self.encode_new(new)
        at = at.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.sizes) + np.arange(len(new))
        starts, sizes, ids = np.append(self.starts, len(self.ids) + starts), np.append(self.sizes, sizes), np.append(self.ids, ids)
        if len(self.places) < KNOWN_WORDS and self.known_bytes < KNOWN_BYTES:
            self.known_bytes += (pc.sum(pc.binary_length(new)).as_py() or 0) + 4 * (len(ids) - len(self.ids))
            self.places = pa.concat_arrays([self.places, new])
            self.starts, self.sizes, self.ids = starts, sizes, ids
        return starts[at], sizes[at], ids

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = self.split(texts)
        coded = words.flatten().dictionary_encode()
        starts, sizes, ids = self.look_up(coded.dictionary)
        places = coded.indices.to_numpy()
        sizes = sizes[places]
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return gather(starts[places], sizes, ids), np.diff(np.append(0, np.cumsum(sizes))[bounds])


def flat(lists: list[list[int]]) -> Coded:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.cumsum(sizes) - sizes, sizes, np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum()))


class WordTokenizer(WordEncoder):
    """Ids of texts under a ``tokenizers`` JSON file.

    For plain Latin words the tokenizer's normalizer and splitter only lower
    the case and part the closing punctuation; these go to its merge model
    directly, and each stem once.  All other words take the whole way."""

    PLAIN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?]*)$"

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.stems = WordEncoder(self.merge)
        accented = [c for c in range(0xC0, 0x100) if chr(c).isalpha()]
        splitter = self.tokenizer.pre_tokenizer
        self.letters = {c: splitter.pre_tokenize_str(chr(c))[0][0] for c in accented} if splitter else {}
        trial = ["Word", "eau,", "Über...", "niño?!", "x;"]
        self.short_cut = gather(*self.plain(pc.extract_regex(pa.array(trial), self.PLAIN))).tolist() == [i for ids in self.whole(trial) for i in ids]

    def whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def merge(self, stems: list[str]) -> list[list[int]]:
        written = "\n".join(stems).translate(self.letters).split("\n")
        return [[token.id for token in self.model.tokenize(stem)] for stem in written] if stems else []

    def plain(self, words: pa.StructArray) -> Coded:
        """Ids of words that fell apart into stem and marks."""
        halves = pa.concat_arrays([pc.utf8_lower(words.field("stem")), words.field("marks")]).dictionary_encode()
        starts, sizes, ids = self.stems.look_up(halves.dictionary)
        # Stem and marks of each word side by side.
        pairs = halves.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = gather(starts[pairs], sizes[pairs], ids)
        sizes = sizes[pairs].reshape(-1, 2).sum(axis=1)
        return np.cumsum(sizes) - sizes, sizes, ids

    def encode_new(self, words: pa.StringArray) -> Coded:
        if not self.short_cut:
            return flat(self.whole(words.to_pylist()))
        parted = pc.extract_regex(words, self.PLAIN)
        short = parted.is_valid()
        is_short = short.to_numpy(zero_copy_only=False)
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[is_short], sizes[is_short], ids = self.plain(parted.filter(short))
        others, sizes[~is_short], more = flat(self.whole(words.filter(pc.invert(short)).to_pylist()))
        starts[~is_short] = len(ids) + others
        return starts, sizes, np.append(ids, more)


def once_per_worker(name: str, make: Callable[[], T]) -> T:
    """What ``make`` returns, made once in each Python worker.

    A worker serves many tasks, but functions sent with a job are unpickled for
    every task, and their modules with them.  What they should share is
    therefore kept in a module of its own."""
    kept = sys.modules.setdefault("salescope_worker", ModuleType("salescope_worker")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def load_word_encoder(tokenizer_file: str) -> WordEncoder:
    """An encoder over a ``tokenizers`` JSON file whose splitter drops white
    space, without special tokens added."""
    return once_per_worker(f"words of {tokenizer_file}", lambda: WordTokenizer(tokenizer_file))
