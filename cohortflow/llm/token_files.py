"""Token ids in flat binary files with 64-bit document offsets.

Documents are range-partitioned by id and sorted, so the files hold them in
ascending order.  Every task writes the ids of its documents to one flat file of
unsigned integers and the document ends and ids to two small index files; its
only result is a row that names the files and counts what they hold.  Prefix sums
over these rows give the first token of every file in the whole collection.

Readers memory-map the files, so the folder must be mounted on every machine.
A repeated task writes files of its own and only the rows of finished tasks
count, so lost executors and repeated attempts leave no trace in the result.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.sources.staging import Staging

CACHED_WORDS = 500_000  # in each of two generations
READ_ROWS = 4096
BLOCK_BYTES = 8 << 20  # of texts whose words are looked up together
CASE_MATTERS = r"[A-Z]\p{M}|<\|"  # letters that may compose with a mark, and special tokens
MARKS = ".,;:!?&%$#*"  # ASCII punctuation that often ends a word
LATIN_END = "\u0250"  # letters before it are composed and change case one by one
# Byte-level vocabularies write printable bytes as themselves, others from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
FILE_SCHEMA = "part int, path string, item_type string, n_docs long, n_tokens long"


class WordIds(dict):
    """Token ids by word, as packed integers, for tokenizers that treat words
    one by one and ignore case.  When the dictionary is full, its words become
    the old generation; those still in use move back, the others go next time."""

    def __init__(self, tokenizer: Tokenizer, item_type: str):
        self.tokenizer, self.model, self.old = tokenizer, tokenizer.model, {}
        self.code = np.dtype(item_type).char

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.old = dict(self)
            self.clear()
        if (found := self.old.get(word)) is None:
            found = self._encode(word)
        self[word] = found
        return found

    def _encode(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters
            small = word.lower()
            return self.pack([t.id for t in self.model.tokenize(word.decode())]) if small == word else self[small]
        text = word.decode()
        core = text.rstrip(MARKS)
        if core != text and core[-1:].lower().isalpha() and core[-1] < LATIN_END:  # no token spans letters and punctuation
            return self[core.encode()] + self[text[len(core) :].encode()]
        if not text.isalpha() or max(text) >= LATIN_END:
            return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if text != text.lower():
            return self[text.lower().encode()]
        # plain letters are one unit, so the model can be asked without the steps before it
        return self.pack([t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_SIGNS))])

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()


def _ignores_space_and_case(config: dict) -> bool:
    """Whether the tokenizer drops white space, lower-cases, and splits letters
    from punctuation before it looks for tokens."""
    steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
    splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    pattern = splits[0].get("pattern", {}).get("Regex", "")
    return steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("behavior") == "Removed" and "|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in pattern


class Encoder:
    """Packed token ids of UTF-8 texts, without added tokens."""

    def __init__(self, tokenizer_json: str, item_type: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = WordIds(self.tokenizer, item_type)
        self.by_word = _ignores_space_and_case(json.loads(tokenizer_json))

    def __call__(self, text: bytes) -> bytes:
        return b"".join(self.each(pa.array([text.decode()])))

    def each(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of every text.  Each distinct word of a block of texts is looked up once."""
        if not self.by_word:
            yield from (self.words.pack(self.tokenizer.encode(t.as_py(), add_special_tokens=False).ids) for t in texts)
            return
        blocks = np.cumsum(pc.binary_length(texts).to_numpy()) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            block = texts[start:stop]
            small = pc.if_else(pc.match_substring_regex(block, CASE_MATTERS), block, pc.ascii_lower(block))
            split = pc.ascii_split_whitespace(small)
            places = split.flatten().dictionary_encode()
            distinct = places.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
            ids = pa.array(map(self.words.__getitem__, distinct), pa.large_binary()).take(places.indices)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())]).astype(np.int64)
            ends = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])].tolist()
            packed = memoryview(ids.buffers()[2] or b"")
            yield from (packed[a:b] for a, b in zip(ends, ends[1:]))


@lru_cache(4)
def encoder(tokenizer_json: str, item_type: str) -> Encoder:
    """The encoder of a tokenizer, which keeps its known words between tasks."""
    return Encoder(tokenizer_json, item_type)


def mounted(folder: str) -> str:
    """The local path of a folder that all machines mount."""
    path = folder.removeprefix("file://").removeprefix("file:")
    if not path.startswith("/"):
        raise ValueError(f"memory-mapped files need a mounted folder, not {folder}")
    return path


def write_token_files(
    docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the token ids of ``docs`` in ascending id order, ``end_id`` after
    each document, and return one row per file with ``start``, the number of
    tokens in all files before it.

    Ids take two bytes if the vocabulary allows, else four.  NULL texts count as
    empty; a document without tokens is ``end_id`` alone.  Repeated rows repeat,
    NULL ids come first and are stored as the smallest long.  Other columns are
    not read.  An empty table gives no files.
    """
    staging = Staging(docs.sparkSession, "token-files")
    target = mounted(folder or f"{staging.root}/files")
    item_type = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json, item_type), np.array([end_id], item_type).tobytes()
        part = TaskContext.get().partitionId()
        path = f"{target}/part-{part:06d}-{uuid.uuid4().hex}"
        n_docs = n_bytes = 0
        os.makedirs(target, exist_ok=True)
        with open(f"{path}.ids", "wb") as ids, open(f"{path}.ends", "wb") as ends, open(f"{path}.docs", "wb") as names:
            for batch in batches:
                for found in encode.each(batch["text"]):
                    n_bytes += ids.write(found) + ids.write(end)
                    ends.write((n_bytes // len(end)).to_bytes(8, "little"))
                names.write(batch["id"].to_numpy().astype("<i8").tobytes())
                n_docs += len(batch)
        if n_docs:
            file = {"part": part, "path": path, "item_type": item_type, "n_docs": n_docs, "n_tokens": n_bytes // len(end)}
            yield pa.RecordBatch.from_pylist([file], pa.schema([("part", "int32"), ("path", "string"), ("item_type", "string"), ("n_docs", "int64"), ("n_tokens", "int64")]))

    rows = docs.select(F.coalesce(F.col(id_col), F.lit(-(2**63))).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    files = staging.write(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, FILE_SCHEMA))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_file(path: str, item_type: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-mapped token ids, document ends and document ids of one file."""
    return tuple(np.memmap(f"{path}.{kind}", dtype, "r") for kind, dtype in (("ids", item_type), ("ends", "<i8"), ("docs", "<i8")))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document in the files: ``(id_col, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                ids, ends, docs = open_file(file.path, file.item_type)
                for at in range(0, len(docs), READ_ROWS):
                    stops = ends[at : at + READ_ROWS]
                    starts = np.concatenate([ends[at - 1 : at] if at else [0], stops[:-1]]).astype(np.int64)
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, stops)]
                    yield pd.DataFrame({id_col: docs[at : at + READ_ROWS], "start": starts + file.start, "n_tokens": stops - starts, "ids_crc32": sums})

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "part")
    return spread.mapInPandas(read, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")
