"""Token groups and links of two tokenizers equal a comparison token by token."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers

from llm_texts import texts
from retentio.llm import token_alignment
from retentio.sources.tables import save_table


@pytest.fixture(scope="module")
def both():
    return token_alignment.load_tokenizers()


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_common_ends_of_random_lists(piece):
    rng = random.Random(piece)
    for _ in range(200):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randint(0, 40))), dtype=np.int64) for _ in "ab")
        in_a, in_b = token_alignment.common_ends(a, b, piece)
        common = sorted(set(a.tolist()) & set(b.tolist()))
        assert a[in_a].tolist() == b[in_b].tolist() == common


def slow_groups(text, byte_bpe, pieces):
    """Groups of (A ids, B ids) found by walking through both lists of tokens."""
    a = byte_bpe.encode(" " + text, add_special_tokens=False)
    a_ends, at = [], 0
    for token in a.tokens:
        at += len(token)  # a byte-level token has one character for each byte
        a_ends.append(at)
    b_ids, b_ends, at = pieces.encode(text), [], 0
    for i in b_ids:
        at += 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())
        b_ends.append(at)
    common = set(a_ends) & set(b_ends)
    sides = []
    for ids, ends in ((a.ids, a_ends), (b_ids, b_ends)):
        cut = [[]]
        for i, end in zip(ids, ends):
            cut[-1].append(i)
            if end in common:
                cut.append([])
        sides.append(cut[:-1])
    return list(zip(*sides))


def test_report_equals_a_slow_one(spark, odd_docs, both, scratch):
    made = ["<|endoftext|> </s> <unk>", "  two  spaces ", "naïve café — 東京 🙂", "a▁b", "x" * 3000, "\r\n\t tab"]
    docs = odd_docs.unionByName(spark.createDataFrame(list(enumerate(made, 1000)), "doc_id bigint, text string"),
                                allowMissingColumns=True)
    linked = save_table(token_alignment.linked_documents(docs, both), os.path.join(scratch, "linked"))
    report = {r.doc_id: r for r in token_alignment.link_report(linked, both).collect()}
    aligned = {r.doc_id: r for r in token_alignment.align(docs, both).collect()}
    folder = os.environ["TOKENIZER_DIR"]
    byte_bpe = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_BPE_FILE))
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    groups = {i: slow_groups(t, byte_bpe, pieces) if t and "▁" not in t else [] for i, t in texts(docs).items()}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert report.keys() == groups.keys()
    for doc_id, found in groups.items():
        links = [(a[-1], b[-1]) for a, b in found]
        assert [aligned[doc_id].a_sizes, aligned[doc_id].b_sizes] == [[len(x) for x in side] for side in (
            [a for a, _ in found], [b for _, b in found])]
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert tuple(report[doc_id])[1:] == (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            sha256(spelled.encode()).hexdigest() if found else "")
    assert report[1003].n_a == 0 < report[1000].n_a


def test_no_documents(no_docs, both):
    assert token_alignment.link_report(token_alignment.linked_documents(no_docs, both), both).count() == 0


def test_bytes_decide_as_the_public_library_does(both):
    """The merge ranks that workers build give the ids of the library the file is made for."""
    byte_bpe = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_BPE_FILE))
    byte_bpe.encode_special_tokens = True
    rng = random.Random(4)
    signs = [chr(c) for c in [*range(0x250), *range(0x3040, 0x30A0), 0x2028, 0x1F642, 0x200D]] + ["the ", "ing", "  "]
    for _ in range(500):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(1, 80)))
        assert both.byte_bpe.encode_ordinary(text) == byte_bpe.encode(text, add_special_tokens=False).ids
