"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# How this vocabulary's tokenizer cuts a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of text encoded together (about 20 bytes of memory each).
CHARS = 1 << 23

_SPACES = re.compile(r" (?=\s|$)")


def read_vocabulary(path: str) -> str:
    """The token table of a ``tokenizers`` file, as JSON text that can be sent to tasks."""
    return json.dumps(Tokenizer.from_file(path).get_vocab(with_added_tokens=False))


def _byte_names() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones for
    themselves, the rest, in order, for code points from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes texts to token ids, kept as little-endian 32-bit integers.

    No token reaches over a space that a visible character follows, so a text's ids are those
    of its words, each with the space before it. Of many texts, every distinct word is encoded
    once. Texts with other spaces are encoded in one go. The name of a special token in a text
    is ordinary text.
    """

    def __init__(self, vocabulary: str):
        byte = _byte_names()
        table = json.loads(vocabulary)
        ranks = {bytes(byte[c] for c in token): i for token, i in table.items() if all(c in byte for c in token)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.after_space = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.after_space[[i for token, i in ranks.items() if token[:1] == b" "]] = True

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def _encode_words(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of texts in which a visible character follows every space."""
        split = [text.partition(" ") for text in texts]
        later = pc.split_pattern(pa.array([rest for _, space, rest in split if space], pa.large_string()), " ")
        words = later.flatten().dictionary_encode()
        distinct = self._ids("".join(f" {word}" for word in words.dictionary.to_numpy(zero_copy_only=False)))
        starts = np.flatnonzero(self.after_space[distinct])
        places = words.indices.to_numpy()
        sizes = np.diff(starts, append=len(distinct))[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = distinct[np.arange(ends[-1]) + np.repeat(starts[places] - ends[:-1], sizes)]
        cuts = iter(ends[later.offsets.to_numpy()].tolist())
        at = next(cuts)
        for first, space, _ in split:
            start, at = at, next(cuts) if space else at
            yield self._ids(first).tobytes() + ids[start:at].tobytes()

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        whole = [bool(_SPACES.search(text)) for text in texts]
        by_words = self._encode_words([text for text, odd in zip(texts, whole) if not odd])
        for text, odd in zip(texts, whole):
            yield self._ids(text).tobytes() if odd else next(by_words)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, whole, about CHARS characters at a time."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= CHARS:
                yield from self._encode_some(held)
                held, size = [], 0
        yield from self._encode_some(held)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ByteEncoder:
    """The encoder of a vocabulary, kept by the Python worker between tasks."""
    return ByteEncoder(vocabulary)
