"""Conversations as token ids with a loss mask.

Every turn is assembled from segments that are encoded separately.  Reserved ids
beyond the vocabulary, one for each control string of the template, are spliced in
between.  Text never yields them, and control strings that occur in content are
escaped as well, so the formatted text is as unambiguous as the ids.  The loss mask
covers the content of assistant turns; it is the running sum of steps up where such
content begins and down where it ends.

The template marks a turn by its role::

    <<SYS>>text<</SYS>>     [INST]text[/INST]     <s>text</s>     [ROLE]name[TEXT]text[/ROLE]

A control string in content gets a backslash after its first character, and one
more if it has some there already; taking one away restores the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTROLS = ("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")
TURNS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"
ESCAPE, UNESCAPE = re.compile(r"([<\[])(\\*)" + REST), re.compile(r"([<\[])\\(\\*)" + REST)
TOKENS_TYPE = "ids array<int>, loss array<byte>"


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


class Template:
    """Formats turns with a lossless tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in content are ordinary text
        self.first = self.tokenizer.get_vocab_size()
        self.reserved = {c: self.first + n for n, c in enumerate(CONTROLS)}

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one turn and its loss mask."""
        opening, closing = TURNS.get(role, ("[ROLE]", "[/ROLE]"))
        head = [] if role in TURNS else [*self._ids(role), self.reserved["[TEXT]"]]
        content = self._ids(text)
        ids = np.array([self.reserved[opening], *head, *content, self.reserved[closing]], np.int32)
        steps = np.zeros(len(ids) + 1, np.int8)
        if role == "assistant":
            np.add.at(steps, [1, 1 + len(content)], [1, -1])
        return ids, np.cumsum(steps[:-1], dtype=np.int8)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(escape(text), add_special_tokens=False).ids

    def segments(self, ids: np.ndarray) -> list[str]:
        """The formatted text of a turn, cut at its control strings."""
        out, start = [], 0
        for at in [*np.flatnonzero(ids >= self.first).tolist(), len(ids)]:
            if at > start:
                out.append(self.tokenizer.decode(ids[start:at].tolist(), skip_special_tokens=False))
            if at < len(ids):
                out.append(CONTROLS[ids[at] - self.first])
            start = at + 1
        return out

    def decode(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of a turn."""
        rendered = "".join(self.segments(ids))
        for role, (opening, closing) in TURNS.items():
            if ids[0] == self.reserved[opening]:
                return role, unescape(rendered[len(opening) : -len(closing)])
        role, text = rendered[len("[ROLE]") : -len("[/ROLE]")].split("[TEXT]", 1)
        return unescape(role), unescape(text)


@lru_cache(2)
def template(tokenizer_json: str) -> Template:
    return Template(tokenizer_json)


def format_turns(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """``conversations(conv_id, turn, role, text)`` -> one row per turn:
    ``(conv_id, place, start, ids, loss)``.

    ``place`` numbers a conversation's turns from 1 and ``start`` is the number of
    ids before the turn.  NULL roles and texts count as empty.  Turns without a
    number come last; equal numbers are ordered by role, then text.
    """

    @F.pandas_udf(TOKENS_TYPE)
    def encoded(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        turns = template(tokenizer_json)
        return pd.DataFrame([turns.encode(r, t) for r, t in zip(roles, texts)], columns=["ids", "loss"])

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("t", encoded("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.size("t.ids")).over(before), F.lit(0))
    return turns.select("conv_id", F.row_number().over(in_order).alias("place"), start.alias("start"), "t.ids", "t.loss")


def read_conversations(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """What formatted turns say, decoded and digested per conversation:
    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.

    ``turns_sha256`` covers role, line break, text, line break of every turn in
    order; ``loss_sha256`` the text under the loss mask.  Turns stream through
    their task one batch at a time, so a conversation may have any length.  Turns
    without a conversation id form one conversation without an id.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, current, done = template(tokenizer_json), None, []
        for batch in batches:
            conversations = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
            for conv_id, ids, loss in zip(conversations, batch["ids"], batch["loss"]):
                if current is None or conv_id != current[0]:
                    done += [current] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = known.decode(ids)
                learned = ids[np.asarray(loss) == 1]
                loss_text = unescape("".join(known.segments(learned))) if len(learned) else ""
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(loss_text)
                current[4].update(loss_text.encode())
                current[5] += sum(map(len, known.segments(ids)))
            yield table(done)
            done = []
        yield table([current] if current else [])

    def table(rows: list[list]) -> pd.DataFrame:
        return pd.DataFrame([[c, n, a.hexdigest(), k, b.hexdigest(), f] for c, n, a, k, b, f in rows], columns=columns)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
