"""Alignment of two tokenizers against a plain comparison of whole texts, which are made up for these tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetload.llm import alignment
from fleetload.llm.alignment import align_tokenizers, common_ends
from fleetload.llm.queries import tokenizer_file
from fleetload.llm.tables import staged
from fleetload.session import read_table

TEXTS = ["The cat sat.", "The cat sat.", None, "", " ", "  two  blanks ", "a\tb\n c\r\n", "don't <s>stop</s> <|endoftext|>", "a▁b", "naïve Ünïcode 日本語 😀 x",
         "a b  c  d", "supercalifragilistic " * 300, "aaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "\x00 \x1c y", "1234567 89,5", " lead", "trail "]


def plain(texts: list) -> list[tuple]:
    """The expected row of each text, from whole texts and all pairs of tokens."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    every = []
    for text in texts:
        groups = []
        if text:
            left = [(i, bytes(spelled[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            if b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
                ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (left, right)]
                waiting = [list(zip(end, side, strict=True))[::-1] for end, side in zip(ends, (left, right), strict=True)]
                for high in sorted(set(ends[0]) & set(ends[1])):
                    inside = [], []
                    for side, own in zip(waiting, inside, strict=True):
                        while side and side[-1][0] <= high:
                            own.append(side.pop()[1][0])
                    groups.append(inside)
        every.append(groups)
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in every]
    count = Counter(pair for own in links for pair in set(own))
    top = {}
    for (x, _), n in count.items():
        top[x] = max(n, top.get(x, 0))
    rows = []
    for groups, own in zip(every, links, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(own),
                     sum(count[p] == top[p[0]] for p in own), sum(count[p] for p in own),
                     hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return rows


@pytest.mark.parametrize("chunk", [1 << 24, 500])
def test_equals_a_plain_comparison(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "extra"), (None, "The dog", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(2)
    found = align_tokenizers(table, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"), with_groups=True)
    expected = [(row[0], *own) for row, own in zip(rows, plain([x[1] for x in rows]), strict=True)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_documents(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    found = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, *own[:-1]) for r, own in zip(rows, plain([r.text for r in rows]), strict=True)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_each_pair_of_a_chunk_is_a_row(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(alignment, "staged", lambda *x: tables.append(staged(*x)) or tables[-1])
    table = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    align_tokenizers(table, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    chunks, pairs = tables
    assert chunks.count() == pairs.count() + 1 > 50


def test_without_rows_or_tokens(spark):
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    table = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, align_tokenizers(table, *files).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
    assert align_tokenizers(table.limit(0), *files).count() == 0


def test_common_ends_of_uneven_lists():
    draw = np.random.default_rng(2)
    for n, m in ((1, 1), (5, 400), (400, 5), (300, 300)):
        a, b = (np.unique(np.r_[draw.integers(1, 5000, size=k), 5000]) for k in (n, m))
        at_a, at_b = common_ends(a, b, np.array([0, len(a)]), np.array([0, len(b)]))
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a) & set(b))
