"""Token ids of whole texts, from a byte-level BPE vocabulary file."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How byte-level BPE vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BatchEncoder:
    """Encodes Arrow batches of texts; each distinct word of a batch is merged once.

    A single blank between two visible characters always starts a new piece of the split,
    so texts are cut there, and the distinct cuts of a batch are encoded as one text. Tokens
    that were added to the vocabulary stand for themselves wherever a text holds them.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        added = _added_tokens(os.path.splitext(path)[0] + ".json")
        self.added = [token.encode() for token in added]
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.widths[rank] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text starts and the last one ends)."""
        raw, ends = _content(texts.cast(pa.large_binary()))
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        is_cut = np.zeros(len(raw) + 1, bool)
        is_cut[ends] = is_cut[_free_blanks(raw)] = True
        cuts = np.flatnonzero(is_cut)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)]
        ).dictionary_encode()
        vocabulary, use = words.dictionary, words.indices.to_numpy()

        # Distinct words, the freely joinable ones encoded as one text.
        joined = _joinable(vocabulary, self.added)
        text = _content(vocabulary.filter(pa.array(joined)))[0].tobytes().decode()
        ids = self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.uint32)
        widths = pc.binary_length(vocabulary).to_numpy()
        reached = np.cumsum(self.widths[ids])
        stops = np.searchsorted(reached, np.cumsum(widths[joined])) + 1
        counts = np.zeros(len(vocabulary), np.int64)
        counts[joined] = np.diff(stops, prepend=0)
        others = vocabulary.filter(pa.array(~joined)).to_pylist()
        single = [self.encoding.encode(w.decode(), allowed_special="all") for w in others]
        counts[~joined] = [len(x) for x in single]
        starts = np.zeros(len(vocabulary), np.int64)
        starts[joined] = stops - counts[joined]
        starts[~joined] = len(ids) + np.cumsum(counts[~joined]) - counts[~joined]
        ids = np.concatenate([ids, *(np.asarray(x, np.uint32) for x in single)])

        lengths = counts[use]
        stops = np.cumsum(lengths)
        places = np.arange(stops[-1]) + np.repeat(starts[use] - stops + lengths, lengths)
        return ids[places], np.concatenate([[0], stops])[np.searchsorted(cuts, ends)]


def _added_tokens(path: str) -> dict[str, int]:
    """Tokens with ids of their own that the vocabulary's description beside it lists, if there is one.

    They must hold no blank, at which texts may be cut.
    """
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file).get("added_tokens", [])}
    if any(" " in token for token in added):
        raise ValueError(f"{path} adds tokens with blanks")
    return added


def _visible_end(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether a character ending in these bytes is surely no white space (which is at most U+3000)."""
    return (last > 32) & (last < 127) | (last >= 128) & (before >= 0xC3) & (before < 0xE0)


def _visible_start(first: np.ndarray) -> np.ndarray:
    return (first > 32) & (first < 127) | (first >= 0xC3) & (first < 0xE0)


def _free_blanks(raw: np.ndarray) -> np.ndarray:
    """Places of the blanks that stand between two visible characters."""
    blanks = np.flatnonzero(raw[2:-1] == 32) + 2
    return blanks[_visible_end(raw[blanks - 1], raw[blanks - 2]) & _visible_start(raw[blanks + 1])]


def _content(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all words in a row, where each word starts and the last one ends)."""
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    data = words.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def _joinable(words: pa.Array, added: list[bytes]) -> np.ndarray:
    """Which words start with a free blank, end before a place where one may stand, and hold no added token."""
    raw, ends = _content(words)
    joinable = np.diff(ends) >= 3
    first, last = ends[:-1][joinable], ends[1:][joinable] - 1
    joinable[joinable] = (raw[first] == 32) & _visible_start(raw[first + 1]) & _visible_end(raw[last], raw[last - 1])
    for token in added:
        joinable &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
    return joinable


@lru_cache(maxsize=2)
def encoder(path: str) -> BatchEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return BatchEncoder(path)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The vocabulary file, by default in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
