import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rankwise.llm import byte_pairs, token_alignment

#: Bits of text whose tokens split characters, join white space or can't be spelled.
PARTS = [" ", "  ", "\n", "\t", "\r", "\r\n", ";\r", "\xa0", "　", "\x1c", "\x00", "é", "中", "文字", "\U0001f999", "鿳", "▁", "'s",
         "the", "token", "</s>", "<|endoftext|>", "<0x0A>", "1234", "-----", "Q%", "naïveté", "."]


@pytest.fixture(scope="module")
def paths(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(paths):
    """Aligns one whole text token by token: its groups and its links."""
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    letters = byte_pairs.byte_letters()

    def tokens(ids, data):
        out, at = [], 0
        for i, d in zip(ids, data):
            out.append((i, at, at := at + len(d)))
        return out, b"".join(data)

    def align(text):
        if not text:
            return "", []
        found = tokenizer.encode(" " + text, add_special_tokens=False)
        a, spelled_a = tokens(found.ids, [bytes(letters[c] for c in t) for t in found.tokens])
        ids = pieces.encode(text)
        b, spelled_b = tokens(ids, [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                                    else pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        if not spelled_a == spelled_b == (" " + text).encode():
            return "", []
        groups, links, held, j = [], [], ([], []), 0
        b_ends = {e for _, _, e in b}
        for i, s, e in a:
            held[0].append(str(i))
            while j < len(b) and b[j][1] < e:
                links.append((i, b[j][0]))
                held[1].append(str(b[j][0]))
                j += 1
            if e in b_ends:
                groups.append("|".join(map(",".join, held)))
                held = ([], [])
            elif b[j - 1][2] > e:  # goes on in the next token of the first side
                j -= 1
                held[1].pop()
        return ";".join(groups), links

    return align


def test_words_align_like_whole_texts(paths, plain):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 10))) for _ in range(5000)] + [None, ""]
    aligner = token_alignment.Aligner(*paths)
    for text, words in zip(texts, aligner.words(texts)):
        groups, links = plain(text)
        assert ";".join(aligner.groups[w] for w in words) == groups, repr(text)
        found = [divmod(p, token_alignment.PAIR) for p in aligner.word_links(words).tolist()] if words else []
        assert found == links, repr(text)


@pytest.mark.parametrize("common, room", [(1 << 18, 500_000), (2000, 10), (1, 500_000)])
def test_links_are_rated_by_all_documents(docs, no_docs, texts, paths, plain, monkeypatch, common, room):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(token_alignment, "ROOM_WORDS", room)
    rows = docs.withColumnRenamed("size", "n_best").withColumnRenamed("score", "pair")
    got = token_alignment.rate_links(token_alignment.align_tokens(rows, *paths)).collect()
    assert sorted(r.doc_id for r in got) == sorted([*texts, 3, 60]) and {r.pair for r in got} == {"y"}
    aligned = {i: plain(t) for i, t in texts.items()}
    held = Counter(pair for r in got for pair in set(aligned[r.doc_id][1]))
    top = Counter()
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    for r in got:
        groups, links = aligned[r.doc_id]
        sides = [g.split("|") for g in groups.split(";")] if groups else []
        assert (r.token_groups, r.n_groups, r.n_links) == (groups, len(sides), len(links))
        assert (r.n_a, r.n_b) == tuple(sum(len(s[k].split(",")) for s in sides) for k in (0, 1))
        assert r.n_best == sum(held[p] == top[p[0]] for p in links)
        assert r.count_sum == sum(held[p] for p in links)
    assert token_alignment.rate_links(token_alignment.align_tokens(no_docs, *paths)).count() == 0


def test_new_words_are_aligned_some_at_a_time(paths, monkeypatch):
    aligner, sizes = token_alignment.Aligner(*paths), []
    learn = aligner.learn
    monkeypatch.setattr(aligner, "learn", lambda words: (sizes.append(len(words)), learn(words)))
    text = " ".join(f"w{i}" for i in range(12_000))
    (words,) = aligner.words([text])
    assert len(words) == len(aligner.groups) == 12_000 and max(sizes) <= 5000
