"""Token counts, token files and chat turns against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from odd_rows import ODD_TEXTS, documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortflow.llm.chat import Template, format_turns, read_conversations
from cohortflow.llm.token_counts import blocks, count_tokens, document_token_counts
from cohortflow.llm.token_files import Encoder, WordIds, encoder, mounted, read_token_files, write_token_files

PARTS = "İ|K|ŉ|ª|²|Élan.|Ÿ,|…|the|ing| |  |\n|a|é|1|23|日本|▁|<s>|</s>|<0x41>|🙂|\x00|\t|...|'s|it's.|THE|Σ|x.|X,|9.|..|!|://|===|aaaa|ß|<|endoftext|>|\x85|\xa0|́".split("|")


def random_texts(count: int) -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(count)]


def test_counts_equal_the_library(vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    texts = random_texts(4000)
    assert count_tokens(texts, model).tolist() == [len(ids) for ids in library.encode(texts)]


def test_blocks_cut_before_runs_of_spaces():
    text = " a bb   ccc  d " * 20
    parts = list(blocks(text, size=7))
    assert "".join(parts) == text and len(parts) > 10
    assert all(b.startswith(" ") and not a.endswith(" ") for a, b in zip(parts, parts[1:]))


def test_counts_of_odd_documents(spark, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(documents(spark, ODD_TEXTS), model, 4096).collect()}
    counts = [len(library.encode(t or "")) for t in ODD_TEXTS]
    assert found == {n: (len((t or "").encode()), c, c > 4096) for n, (t, c) in enumerate(zip(ODD_TEXTS, counts))}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(vocabulary, name):
    text = vocabulary(name).decode()
    encode, library = encoder(text, "<u4"), Tokenizer.from_str(text)
    for t in random_texts(3000):
        assert np.frombuffer(encode(t.encode()), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, vocabulary):
    text = vocabulary("word_bpe_49k.json").decode()
    files = write_token_files(documents(spark, ODD_TEXTS).repartition(5), text, end_id=1)
    found = sorted(tuple(r) for r in read_token_files(files).collect())
    library, expected, start = Tokenizer.from_str(text), [], 0
    for n, t in [*enumerate(ODD_TEXTS), (len(ODD_TEXTS) - 1, ODD_TEXTS[-1])]:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((n, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
    assert read_token_files(write_token_files(documents(spark, ["x"]).limit(0), text, end_id=1)).count() == 0
    with pytest.raises(ValueError):
        mounted("hdfs://cluster/folder")


def test_turns_come_back_whatever_they_say(vocabulary):
    template, rng = Template(vocabulary("byte_bpe_50k.json").decode()), random.Random(7)
    parts = ["<", "[", "\\", "/s>", "s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "[TEXT]", "[ROLE]", *PARTS]
    for role in ("user", "assistant", "system", "", "tool", "[TEXT]x") * 400:
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        ids, loss = template.encode(role, text)
        assert template.decode(ids) == (role, text)
        assert loss.sum() == (len(ids) - 2 if role == "assistant" else 0)


def test_conversations_keep_order_and_missing_values(spark, vocabulary):
    # made-up turns, some without number, role, text or conversation
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, None, None, None), (2, 1, "assistant", ""), (None, 1, "assistant", "x")]
    text = vocabulary("byte_bpe_50k.json").decode()
    turns = format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), text)
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in read_conversations(turns, text).collect()}
    assert found == {1: (3, 1), 2: (1, 0), None: (1, 1)}
    assert [r.start for r in turns.where("conv_id = 1").sort("place").collect()] == [0, 3, 6]


def test_words_of_a_block_are_looked_up_once(vocabulary, monkeypatch):
    text = vocabulary("word_bpe_49k.json").decode()
    library, encode, asked = Tokenizer.from_str(text), Encoder(text, "<u4"), []
    find = WordIds.__getitem__
    monkeypatch.setattr(WordIds, "__getitem__", lambda self, word: asked.append(word) or find(self, word))
    texts = ["Big rivers, big&&& J̌", "", "<|ENDOFTEXT|> big BIG <|endoftext|>", " \n", *["big rivers,"] * 100]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encode.each(pa.array(texts))]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) < 20
