"""Token alignment against a plain computation from each tokenizer's own library."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchflow.llm import alignment

# Made up for the test: spaces, odd scripts, a piece's own space mark, control strings, repeats and a long text.
TEXTS = [None, "", " ", "a  b\t\n c ", "the house", "the house by the river.", "the houses, the rivers", "▁ x", "漢字 é ab ﬁ ①",
         "<s> </s> <|endoftext|> <0x0A>", "x" * 3000, "the house by the river. " * 3000, "don't 12345 'll \u0000 \U0001f600", "the house"]


def byte_tokens(folder: str) -> tuple[Tokenizer, dict[str, int]]:
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    others = [b for b in range(256) if b not in plain]
    return tokenizer, {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_groups(text, tokenizer, symbols, pieces):
    if not text:
        return [], 0, 0
    first = [(i, bytes(symbols[c] for c in tokenizer.id_to_token(i)))
             for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    if not b"".join(b for _, b in first) == b"".join(b for _, b in second) == f" {text}".encode():
        return [], 0, 0
    ends = [[], []]
    for side, tokens in enumerate((first, second)):
        at = 0
        for i, b in tokens:
            at += len(b)
            ends[side].append((i, at))
    groups, i, j = [], 0, 0
    for stop in sorted({e for _, e in ends[0]} & {e for _, e in ends[1]}):
        left, right = [], []
        while i < len(first) and ends[0][i][1] <= stop:
            left.append(ends[0][i][0])
            i += 1
        while j < len(second) and ends[1][j][1] <= stop:
            right.append(ends[1][j][0])
            j += 1
        groups.append((left, right))
    return groups, len(first), len(second)


@pytest.mark.parametrize("partitions", [1, 5])
def test_alignment(spark, tmp_path, partitions):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, symbols = byte_tokens(folder)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    want = [plain_groups(t, tokenizer, symbols, pieces) for t in TEXTS]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups, _, _ in want]
    counts = Counter(pair for found in links for pair in found)
    top = defaultdict(int)
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)

    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, block string, extra int").repartition(partitions)
    path = str(tmp_path / "aligned")
    alignment.align_texts(docs).write.parquet(path)
    aligned = spark.read.parquet(path)
    texts = {r["doc_id"]: r["groups"] for r in aligned.collect()}
    scored = {r["doc_id"]: r for r in alignment.score_links(aligned).collect()}
    assert len(scored) == len(TEXTS) and scored[0]["extra"] == 0
    for i, (groups, n_a, n_b) in enumerate(want):
        r = scored[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, len(groups), sum(links[i].values())), TEXTS[i]
        assert texts[i] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert r["count_sum"] == sum(n * counts[pair] for pair, n in links[i].items())
        assert r["n_best"] == sum(n for pair, n in links[i].items() if counts[pair] == top[pair[0]])


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id int, text string")
    alignment.align_texts(docs).write.parquet(str(tmp_path / "none"))
    assert alignment.score_links(spark.read.parquet(str(tmp_path / "none"))).select(F.sum("n_best")).first()[0] is None
