"""Splits texts into pre-tokens as byte-level BPE vocabularies expect, on whole blocks at once.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out from the class of every character and its neighbours.
"""

from __future__ import annotations

import base64
import unicodedata

import numpy as np
import tiktoken

from mealpath.llm.texts import BYTE_CODES, Block, hash_runs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE, LETTER, NUMBER, OTHER = range(4)

#: White space as Unicode defines it.
SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank to a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version that tiktoken has.

    Python's own tables may be older. Where they know no character, tiktoken
    is asked whether it keeps the character together with a letter or a digit.
    """
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    unknown = []
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))
        if kind[0] == "L":
            out[c] = LETTER
        elif kind[0] == "N":
            out[c] = NUMBER
        elif kind == "Cn" and c < 0x40000:
            unknown.append(chr(c))
    pairs = [(before + c).encode() for before in "a1" for c in unknown]
    tokens = [bytes([b]) for b in range(256)] + pairs
    probe = tiktoken.Encoding("probe", pat_str=PATTERN, special_tokens={},
                              mergeable_ranks={token: i for i, token in enumerate(tokens)})
    for c in unknown:
        if len(probe.encode_ordinary("a" + c)) == 1:
            out[ord(c)] = LETTER
        elif len(probe.encode_ordinary("1" + c)) == 1:
            out[ord(c)] = NUMBER
    out[list(SPACES)] = SPACE
    return out


def split(block: Block, classes: np.ndarray) -> np.ndarray:
    """Where each pre-token starts, in bytes. Pre-tokens cover the block and end with their text."""
    if not len(block.data):
        return np.empty(0, np.int64)
    chars = np.frombuffer(block.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    lead = np.flatnonzero((block.data & 0xC0) != 0x80)
    kind, n = classes[chars], len(chars)
    first = np.zeros(n + 1, dtype=bool)
    first[np.searchsorted(lead, block.offsets)] = True
    before = np.concatenate(([OTHER], kind[:-1]))
    start = first[:-1] | (kind != before)

    # The last white space before other characters stands alone; a plain space joins them.
    ahead = np.concatenate((kind[1:] != SPACE, [False])) & ~first[1:]
    last = (kind == SPACE) & ahead
    start |= last
    joins = np.flatnonzero(last & (chars == 0x20)) + 1
    start[joins] = False

    # English contractions take one or two letters after an apostrophe that begins a pre-token.
    quotes = np.flatnonzero(start & (chars == ord("'")))
    pad = np.concatenate((np.where(first[:-1], 0, chars), [0, 0, 0]))
    one, two = pad[quotes + 1], np.where(pad[quotes + 1] > 0, pad[quotes + 2], 0)
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for pair in ("re", "ve", "ll"):
        size[(one == ord(pair[0])) & (two == ord(pair[1]))] = 2
    quotes, size = quotes[size > 0], size[size > 0]
    start[quotes + 1] = False
    after = quotes + 1 + size
    start[after[after < n]] = True
    return lead[start]


def hash_pretokens(block: Block, starts: np.ndarray) -> np.ndarray:
    return hash_runs(BYTE_CODES[block.data], starts)
