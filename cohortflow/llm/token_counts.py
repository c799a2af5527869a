"""Token counts from a transducer compiled from a byte-fallback BPE model.

The transducer reads a text character by character.  A state knows the places
where a later token may still begin, the last token before each of them, and how
many tokens each lies behind; a transition says how the number of tokens
changes.  Which token ends at a character is decided by one rule: a sequence of
tokens is the encoding of a text exactly if every pair of neighbours encodes
back to itself.  States and transitions are compiled when first needed.

Where two neighbouring characters occur in no piece of the model, no token can
cross and the transducer returns to its start.  Texts are cut into chunks at
such places (before a run of spaces).  The state map of a chunk is then constant:
one end state and one count from any state before it.  Composing maps is adding
counts, done for a whole batch by one prefix sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CHUNK = re.compile(r" +[^ ]*")
BLOCK_CHARS = 1 << 20  # characters whose chunks are held at once
CACHED_CHUNKS = 500_000
CACHED_STATES = 300_000


class Transducer:
    """Counts the tokens of chunks for one model."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = [i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)]
        normal = set(ids) - set(special)
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in normal}
        self.prefixes = {p[:n] for p in self.scores for n in range(1, len(p))}
        self.neighbours = {p[n : n + 2] for p in self.scores for n in range(len(p) - 1)}
        self.fits = lru_cache(1 << 18)(self._fits)
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state("", (("", "", 0),))

    def state(self, before: str, open_places: tuple) -> State:
        key = (before, open_places)
        if key not in self.states:
            self.states[key] = State(self, before, open_places)
        return self.states[key]

    def merge(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text: always the best pair
        of neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(self.scores[a + b], -n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, last: str, piece: str) -> bool:
        return self.merge(last + piece) == ([last, piece] if last else [piece])

    def step(self, state: State, char: str) -> tuple[State, int]:
        """The next state and the change in the number of tokens."""
        if char not in self.scores:  # spelled as bytes, which never merge
            return self.start, len(char.encode())
        if state.before and state.before + char not in self.neighbours:
            return self.start[char]
        for begun, last, behind in state.open_places:
            if begun + char in self.scores and self.fits(last, begun + char):
                change = 1 - behind
                still = tuple((b + char, t, n + change) for b, t, n in state.open_places if b + char in self.prefixes)
                return self.state(char, (*still, ("", begun + char, 0))), change
        raise ValueError(f"no piece of the model ends at {char!r}")

    def count(self, chunk: str) -> int:
        state, tokens = self.start, 0
        for char in chunk.replace(" ", SPACE):
            state, change = state[char]
            tokens += change
        if len(self.states) > CACHED_STATES:
            self._forget()
        return tokens


class State(dict):
    """Transitions by character, compiled when first taken."""

    def __init__(self, transducer: Transducer, before: str, open_places: tuple):
        self.transducer, self.before, self.open_places = transducer, before, open_places

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = self.transducer.step(self, char)
        return self[char]


class ChunkCounts(dict):
    """Counts by chunk; forgets all of them when there are too many."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        self[chunk] = self.transducer.count(chunk)
        return self[chunk]


@lru_cache(2)
def _chunk_counts(model: bytes) -> ChunkCounts:
    return ChunkCounts(Transducer(model))


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Parts of at least ``size`` characters that begin with a run of spaces."""
    start, cut = 0, re.compile(r"(?<! ) ")
    while found := cut.search(text, start + size):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def count_tokens(texts: list[str | None], model: bytes) -> np.ndarray:
    """The number of tokens of each text; none for NULL and empty texts."""
    counts = _chunk_counts(model)
    chunk_tokens, chunks = [], np.zeros(len(texts) + 1, np.int64)
    for n, text in enumerate(texts):
        for block in blocks(" " + text.replace(SPACE, " ")) if text else ():
            found = np.fromiter(map(counts.__getitem__, CHUNK.findall(block)), np.int64)
            chunk_tokens.append(found)
            chunks[n + 1] += len(found)
    before = np.concatenate([[0], np.cumsum(np.concatenate([[], *chunk_tokens]).astype(np.int64))])
    return np.diff(before[np.cumsum(chunks)])


def token_count(text: Column | str, model: bytes) -> Column:
    """Column with the number of tokens (long) that the model gives a text,
    without begin, end or other added tokens."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(count_tokens(texts.tolist(), model))

    return of(text)


def document_token_counts(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    NULL and empty texts have no bytes and no tokens; repeated rows repeat; other
    columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
