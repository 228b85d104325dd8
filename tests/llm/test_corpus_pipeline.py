"""The stages of the corpus pipeline on small rows."""

from __future__ import annotations

import hashlib

import numpy as np

import corpus_pipeline
from batchflow.llm import bpe


def test_token_ids_are_decoded(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(1, "a", "The house by the river"), (2, "b", None)], "doc_id bigint, source string, text string")
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    for r in corpus_pipeline.encode_documents(spark, docs, "").collect():
        text = plain.decode(np.frombuffer(r["ids"], "<u4").tolist(), skip_special_tokens=False)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_all_stages(spark, tmp_path):
    """Made-up prose, some of it copied, one text too short and one without letters."""
    rng = np.random.default_rng(1)
    usual = "the of and to in is that for it with house river morning garden winter people market window story water".split()

    def prose(n):
        return " ".join(rng.choice(usual) if rng.random() < 0.6 else "".join(rng.choice([*"aeinrst"], 6)) for _ in range(n))
    texts = [prose(n) for n in rng.integers(60, 900, 40)]
    texts += [texts[0], texts[1] + " more", "too short", "1234 5678 " * 30, None, ""]
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b"][i % 3], len(t or ""), "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names, name
        if "mixing" not in name:
            ids = sorted(r["doc_id"] for r in kept.collect())
            assert ids == [*range(40 if "Jaccard" in name else 42)], name
    mixed = kept.collect()
    words = sum(len(t.split()) for t in texts[:40])
    assert abs(sum(len(r["text"].split()) for r in mixed) - 1.5 * words) < 3 and all(r["n_chars"] == len(r["text"]) for r in mixed)
    assert all(" ".join(r["text"].split()) in " ".join(texts[r["doc_id"]].split()) or len(r["text"]) < len(texts[r["doc_id"]]) for r in mixed)
    coded = corpus_pipeline.run(spark, str(tmp_path))
    assert coded.count() == len(mixed)
    assert corpus_pipeline.run(spark, str(tmp_path)).exceptAll(coded).count() == 0  # reruns agree
