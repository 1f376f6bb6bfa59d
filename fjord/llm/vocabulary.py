"""Byte-level BPE encoding of texts inside tasks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer runs of white space are encoded apart: the pattern above goes back over a whole run,
# which its matcher gives up on at about a million characters.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# The vocabulary's only control string, with the id after the last rank.
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file of token ranks, to be sent to the executors (1 MB, whatever the corpus).

    path: byte_bpe_50k.tiktoken in TOKENIZER_DIR if None; it gives the same ids as
    byte_bpe_50k.json does with the tokenizers library, several times faster.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class Encoder:
    """Token ids of texts, and the number of bytes that each id stands for."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        end = max(tokens.values()) + 1
        self.encoding = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=tokens,
                                          special_tokens={END_OF_TEXT: end})
        self.unsplit = tiktoken.Encoding("run", pat_str=r"[\s\S]+", mergeable_ranks=tokens, special_tokens={})
        self.byte_lengths = np.zeros(end + 1, np.int64)
        self.byte_lengths[end] = len(END_OF_TEXT)
        for token, rank in tokens.items():
            self.byte_lengths[rank] = len(token)

    def encode(self, text: str | None, control: bool = False) -> np.ndarray:
        """Ids of a text; none for a null one. Without `control`, END_OF_TEXT is ordinary text."""
        text = text or ""
        if LONG_SPACE.search(text):
            parts = text.split(END_OF_TEXT) if control else [text]
            ids = [x for part in parts for x in (*self._by_runs(part), [len(self.byte_lengths) - 1])]
            return np.concatenate(ids[:-1]).astype(np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special={END_OF_TEXT} if control else set(),
                                             disallowed_special=())

    def _by_runs(self, text: str) -> Iterator[np.ndarray]:
        """Ids of a text without control strings, long white space apart.

        Such a run is one piece, but for its last character if something follows, which
        begins the next piece.
        """
        at = 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            yield self.encoding.encode_to_numpy(text[at:run.start()], disallowed_special=())
            yield self.unsplit.encode_to_numpy(text[run.start():end], disallowed_special=())
            at = end
        yield self.encoding.encode_to_numpy(text[at:], disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()
