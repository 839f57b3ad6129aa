import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rankwise.llm import byte_pairs

#: Bits of text around which the split into words depends on neighbours.
PARTS = ["'", "'s", "'ll", " ", "  ", "\n", "\t", "\xa0", "　", "\x85", "%", "é", "中", "文", "1", "22", "²", "\x00",
         "<|endoftext|>", "<|", "|>", "a", "the", "Q", "xq", "\U0001f999", "▁", "-----", "ſ"]


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def test_fragments_encode_like_whole_texts(path):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(20_000)]
    tokenizer, plain = byte_pairs.ByteTokenizer(path), Tokenizer.from_file(path)
    ids, at = tokenizer.encode(pa.array(texts))
    wanted = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [ids[s:e].tolist() for s, e in zip(at, at[1:])] == wanted
    assert tokenizer.decode(ids, at) == texts


def test_memory_starts_afresh_without_changing_ids(path):
    tokenizer = byte_pairs.ByteTokenizer(path)
    column = pa.array([f"word{i} and {i} others" for i in range(500)])
    first = tokenizer.encode(column)[0].copy()
    tokenizer.memory.room = 10
    for _ in range(3):
        assert (tokenizer.encode(column)[0] == first).all()


def test_broken_characters_decode_like_the_tokenizer(path):
    tokenizer, plain = byte_pairs.ByteTokenizer(path), Tokenizer.from_file(path)
    ids = plain.encode("\U0001f999 中文", add_special_tokens=False).ids
    for i in range(len(ids)):
        part = ids[i:]
        assert tokenizer.decode(pa.array(part).to_numpy(), [0, len(part)]) == [plain.decode(part, skip_special_tokens=False)]


def test_documents_keep_their_rows_and_columns(docs, no_docs, texts, path):
    rows = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs.withColumnRenamed("size", "decoded"), path), path)
    assert set(docs.columns) - {"size"} < set(rows.columns)
    found, plain = rows.collect(), Tokenizer.from_file(path)
    assert sorted(r.doc_id for r in found) == sorted([*texts, 3, 60])
    for r in found:
        assert r.decoded == (texts[r.doc_id] or "")
        assert r.byte_ids == plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
    assert byte_pairs.encode_bytes(no_docs, path).count() == 0
