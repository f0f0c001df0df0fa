"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut without a regular expression.  Every code point gets a class.
A small automaton over these classes says where a slice starts, and the
effect of a stretch of text on the automaton is a function from state to
state.  Such functions compose associatively and there are only a few hundred of them,
so whole columns of text are scanned at once: first the function of every
block, then the state each block starts in, then the state at every character.
The slices go through a cache to byte-pair merging.  Token end offsets in
bytes are kept, which let the decoder cut any document or span.

Null and empty texts have no tokens.  Repeated rows each get their result.
A column of the input named like an output column is replaced.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetcost.llm.common import filled, text_slices

# Character classes.  Apostrophes that would start a contraction of one or two
# letters are told apart, and so is the white space right before other text.
LETTER, NUMBER, OTHER, SHORT, LONG, JOINED, SINGLE, BLANK, BREAK = range(9)
# States: nothing open; in letters, numbers, other signs; after a joined space;
# one or two contraction letters to come; in white space.
FREE, LETTERS, NUMBERS, OTHERS, GLUE, ONE, TWO, BLANKS = range(8)

# Contractions that are slices of their own: 's 't 'm 'd and 're 've 'll.
ONE_LETTER = "stmd"
TWO_LETTERS = ("re", "ve", "ll")

# Slices remembered by each Python worker, and the characters of the longest one of them.
CACHE_SIZE = 200_000
LONGEST_CACHED = 64
# Text bytes encoded at once: the scan takes some twenty times as much memory.
TEXT_BYTES = 1 << 20
BLOCK = 128


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a slice."""
    if state == TWO:
        return ONE, False
    if state == ONE:
        return FREE, False
    if kind in (SHORT, LONG):
        if state in (OTHERS, GLUE):
            return OTHERS, False
        return (ONE if kind == SHORT else TWO), True
    if kind in (LETTER, NUMBER, OTHER):
        after = (LETTERS, NUMBERS, OTHERS)[kind]
        return after, state not in (after, GLUE)
    if kind == BLANK:
        return BLANKS, state != BLANKS
    return (GLUE if kind == JOINED else FREE), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the automaton's functions: which one each class is, their compositions, their values, and the starts."""
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    of_class = np.array([number[f] for f in functions], np.uint16)
    pairs = {}
    known = list(functions)
    for i, f in enumerate(known):  # grows while new compositions turn up
        for k, g in enumerate(functions):
            h = tuple(g[s] for s in f)
            if h not in number:
                number[h] = len(known)
                known.append(h)
            pairs[i, k] = number[h]
    table = np.zeros((len(known), len(known)), np.uint16)
    for i, f in enumerate(known):
        for j, g in enumerate(known):
            h = tuple(g[s] for s in f)
            table[i, j] = number[h]
    starts = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return of_class, table, np.array(known, np.uint8), starts


def _states_before(effects: np.ndarray, state: int) -> np.ndarray:
    """The automaton's state before each element, given the function of each element and the first state."""
    _, table, values, _ = _automaton()
    n = len(effects)
    if n <= BLOCK:
        out = np.empty(n, np.uint8)
        for i, f in enumerate(effects):
            out[i] = state
            state = values[f, state]
        return out
    rows = -(-n // BLOCK)
    grid = np.zeros(rows * BLOCK, np.uint16)
    grid[:n] = effects
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T)
    upto = np.empty_like(grid)
    upto[0] = grid[0]
    flat, width = table.ravel(), table.shape[1]
    for j in range(1, BLOCK):
        upto[j] = flat[upto[j - 1].astype(np.intp) * width + grid[j]]
    first = _states_before(upto[-1], state)
    out = np.empty(grid.shape, np.uint8)
    out[0] = first
    for j in range(1, BLOCK):
        out[j] = values[upto[j - 1], first]
    return out.T.ravel()[:n]


@functools.cache
def _code_point_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other.

    Versions of Unicode differ in their letters and numbers, so the tokenizer library itself is asked:
    with single bytes as tokens, it returns the text that a pattern matches and leaves out the rest.
    """
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        out[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return out


def slice_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Where slices start in texts that lie in a row, each followed by one separator at ``ends``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _code_point_classes()[points]
    kinds[ends] = BREAK
    blank = kinds == BLANK
    last = blank.copy()  # white space right before a character that is none
    last[:-1] &= ~blank[1:] & (kinds[1:] != BREAK)
    last[-1:] = False
    kinds[last] = np.where(points[last] == 0x20, JOINED, SINGLE)
    for at in np.flatnonzero(points == 0x27):
        if kinds[at] == OTHER:
            after = text[at + 1 : at + 3]
            if after[:1] and after[0] in ONE_LETTER and kinds[at + 1] == LETTER:
                kinds[at] = SHORT
            elif after in TWO_LETTERS and kinds[at + 2] == LETTER:
                kinds[at] = LONG
    of_class, _, _, starts = _automaton()
    return np.flatnonzero(starts.ravel()[_states_before(of_class[kinds], FREE) * 9 + kinds])


class _Merged(dict):
    """The token ids of a slice, as little-endian 32-bit integers, merged when first seen."""

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        out = np.array(self.merge(piece), "<i4").tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[piece] = out
        return out


class ByteBPE:
    """Encoder and decoder for the ranks of a vocabulary file (base64 bytes and rank on each line)."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines()) if a}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        merger = tiktoken.Encoding("slices", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.merged = _Merged(merger.encode_ordinary)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token ids in a row; where the tokens of each text start and the last ends; each token's end in its text's bytes."""
        sizes = np.array([len(t) for t in texts], np.int64)
        breaks = np.cumsum(sizes + 1) - 1
        text = "\0".join(texts) + "\0"
        starts = slice_starts(text, breaks)
        of_slice = np.searchsorted(starts, breaks)  # each separator is a slice of its own
        cuts = starts.tolist()
        pieces = [text[a:b] for a, b in zip(cuts, cuts[1:] + [len(text)])]
        for i in of_slice.tolist():
            pieces[i] = ""  # which has no tokens
        found = list(map(self.merged.__getitem__, pieces))
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<i4")
        offsets = np.concatenate([[0], np.cumsum(counts)[of_slice]])
        ends = np.cumsum(self.lengths[ids])
        before = np.concatenate([[0], ends])[offsets[:-1]]
        return ids, offsets, ends - np.repeat(before, np.diff(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of each text, cut at the kept token ends."""
        data = b"".join(map(self.tokens.__getitem__, ids.tolist()))
        sizes = np.where(np.diff(offsets) > 0, ends[np.maximum(offsets[1:], 1) - 1] if len(ends) else 0, 0)
        cuts = np.concatenate([[0], np.cumsum(sizes)]).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def load(vocabulary: bytes) -> ByteBPE:
    return ByteBPE(vocabulary)


Finish = Callable[[ByteBPE, np.ndarray, np.ndarray, np.ndarray], dict[str, pa.Array]]


def token_lists(_: ByteBPE, ids: np.ndarray, offsets: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
    """Each text's token ids, and the end of each token in the text's UTF-8 bytes."""
    at = pa.array(offsets.astype(np.int32))
    return {"ids": pa.ListArray.from_arrays(at, pa.array(ids)), "ends": pa.ListArray.from_arrays(at, pa.array(ends))}


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text", finish: Finish = token_lists,
                     columns: str = "ids array<int>, ends array<bigint>") -> DataFrame:
    """``docs`` without its text, with the tokens of each row.

    ``finish`` makes the new ``columns`` from a batch of encoded texts in the
    same pass, for jobs that need a summary of the tokens rather than all of them.
    The vocabulary file is read on the driver and broadcast: it has one line per token.
    """
    with open(vocabulary_path, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    new = T.StructType.fromDDL(columns)
    kept = [f for f in docs.schema if f.name.lower() not in {text.lower(), *(c.name.lower() for c in new)}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(vocabulary.value)
        for batch in text_slices(batches, text, TEXT_BYTES):
            made = finish(coder, *coder.encode(filled(batch, text).to_pylist()))
            arrays = {f.name: batch.column(f.name) for f in kept} | made
            yield pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))

    return docs.select(*(f"`{f.name}`" for f in kept), text).mapInArrow(run, T.StructType([*kept, *new]))
