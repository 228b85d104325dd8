"""The text operators against plain computations on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchflow.llm import archive, bpe, chat, language, mixing, neardup, neighbours, quality, shingles, tokenfile, urls

SCHEMA = "doc_id bigint, text string, lang string, source string, extra int"
LONG = " ".join(f"word{i}" for i in range(400))
# Made up for the test: near copies, repeats, blanks, NULLs and a text that imitates special tokens.
ROWS = [(1, LONG, "en", "a", 0), (2, LONG, "en", "a", 0), (3, LONG.replace("word7 ", "other "), "en", "b", 0),
        (4, "same five words again here " * 6, "fr", None, 0), (5, None, None, "b", 0), (6, "", "fr", "b", 0),
        (7, " \n\t ", "fr", "c", 0), (8, "A b", "en", "c", 0), (9, "a  B", "en", "c", 0), (9, "a  B", "en", "c", 0),
        (None, "<|endoftext|>é x'S don't 漢字", "en", "c", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, no_docs):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert (got[4]["n_words"], got[4]["n_repeat_words"], got[4]["base_failed"]) == (30, 30, True)
    assert (got[1]["n_words"], got[1]["n_repeat_words"], got[1]["base_failed"]) == (400, 0, False)
    assert [got[i]["n_words"] for i in (5, 6, 7, 8)] == [0, 0, 0, 2] and not got[5]["kept"]
    assert quality.judge_quality(no_docs).count() == 0


def prose(rng, words: str, common: str = "", n: int = 150) -> str:
    """Made-up text: words at random, four in ten of them common ones if there are any."""
    return " ".join(str(rng.choice((common if common and rng.random() < 0.4 else words).split())) for _ in range(n))


# Made up for the test: words of several languages, to be strung together at random.
ENGLISH = "house river morning garden winter people market window story water letter kitchen summer bridge doctor paper"
POLISH = "rzeka ogrodowa zimowy rynek okno historia woda kuchnia lato lekarz papier ulica miasto drzewo szkola praca"
RUSSIAN = "река сад зима рынок окно история вода кухня лето врач бумага улица город дерево школа работа"


def test_word_rule_holds_beside_languages_without_common_words(spark):
    rng = np.random.default_rng(3)
    rows = [(i, prose(rng, ENGLISH, "the of and to in is that for it with"), "en") for i in range(60)]
    rows += [(100 + i, prose(rng, ENGLISH), "en") for i in range(3)]  # no common words at all
    rows += [(200 + i, prose(rng, words), lang) for words, lang in ((POLISH, "pl"), (RUSSIAN, "ru")) for i in range(40)]
    rows = [(i + 1000 * (lang == "ru"), text, lang) for i, text, lang in rows]
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if not r["kept"]} == {100, 101, 102}
    assert {i for i, r in got.items() if r["word_distance"] is None} == {i for i in got if i >= 200}


def test_documents_of_rare_languages_stay(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(rng, ENGLISH, "the of and to in is that for it with", 4000), "en") for i in range(50)]
    rows += [(100 + i, prose(rng, RUSSIAN, n=60), "ru" if i else None) for i in range(3)]
    rows += [(200 + i, prose(rng, "#1$ 22%% |<>| 7*7 &&9 0$0 ##4 5|5"), "en" if i else None) for i in range(2)]  # junk
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if not r["kept"]} == {200, 201}


def test_near_duplicates(docs, no_docs):
    got = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in neardup.link_documents(docs).collect())
    assert got == Counter([(1, 396, 1), (2, 396, 1), (3, 396, 1), (4, 5, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 1, 8),
                           (9, 1, 8), (9, 1, 8), (None, 1, None)])
    assert neardup.link_documents(no_docs).count() == 0


def test_near_duplicates_against_all_pairs(spark):
    """Made-up texts with a shared passage and copies changed at random, many of them close to the threshold."""
    rng = np.random.default_rng(5)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for size in rng.integers(5, 150, 60):
        base = [f"w{i}" for i in rng.integers(0, 10_000, size)] + passage[:rng.integers(0, 60)]
        for changes in (0, *rng.integers(0, 1 + len(base) // 15, 3)):
            copy = list(base)
            for at in rng.integers(0, len(base), changes):
                copy[at] = f"x{rng.integers(0, 10_000)}"
            texts.append(copy)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    smallest = list(range(len(sets)))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while any(smallest[i] != smallest[j] for i, j in pairs):
        for i, j in pairs:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.link_documents(rows).collect()}
    assert got == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}
    assert 60 < len(set(smallest)) < len(sets)


def test_shingles_take_little_memory():
    """Made-up texts of 4 MB, more than are hashed at a time."""
    texts = pa.array([None, "", "a b"] + [f"Word{i} and some more words of text {i}\n" * 100 for i in range(1000)])
    shingles.shingle_sets(texts[:1])
    tracemalloc.start()
    grams, begins = shingles.shingle_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 << 20
    for i in (0, 1, 2, 3, 700, len(texts) - 1):
        assert grams[begins[i]:begins[i + 1]].tolist() == shingles.shingle_sets(texts[i:i + 1])[0].tolist()


def test_chance_shingles_join_no_groups(spark):
    """Made-up postings: two pairs and a dozen of near copies, and shingles that documents of each share by chance."""
    rows = [(g, node) for g in range(30) for node in (1, 2)] + [(g, node) for g in range(100, 130) for node in (3, 4)]
    rows += [(g, node) for g in range(200, 230) for node in range(10, 22)]
    rows += [(300, 2), (300, 3), (301, 4), (301, 10)] + [(302, node) for node in (1, 3, *range(10, 22))]
    shared = spark.createDataFrame([(g | (g % 3) << 32, node, 80) for g, node in rows], "gram bigint, node bigint, n bigint")
    edges = neardup.candidate_edges(neardup.shared_by_pairs(shared))
    groups = {(r["node"], r["component"]) for r in neardup.connected_components(edges).collect()}
    assert groups == {(1, 1), (2, 1), (3, 3), (4, 3)} | {(node, 10) for node in range(10, 22)}


def test_mixing_meets_targets(docs):
    placed = mixing.sized_documents(docs, "doc_id", "text", "source")
    sources = {r["source"]: r for r in mixing.source_targets(placed).collect()}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(1.5 * sum(r["source_size"] for r in sources.values()))
    taken = mixing.mix(placed, mixing.source_targets(placed)).groupBy("source").agg(F.sum("n_words").alias("n")).collect()
    assert {r["source"]: r["n"] for r in taken} == {k: int(r["target"]) for k, r in sources.items() if r["target"] >= 1}


def test_permutation(spark):
    got = spark.range(1000).select(mixing.permuted(F.col("id"), F.lit(1000), F.lit("k")).alias("p")).distinct()
    assert got.count() == 1000


def test_tokens_round_trip(spark, docs, no_docs):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path()
    plain = Tokenizer.from_file(path)
    want = Counter((r[0], tuple(plain.encode(r[1] or "", add_special_tokens=False).ids)) for r in ROWS)
    read = lambda rows: Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows)
    coded = bpe.encode_texts(docs.select("doc_id", "text"), path).collect()
    assert read(coded) == want
    assert all(r["decoded"] == plain.decode(np.frombuffer(r["ids"], "<u4").tolist(), skip_special_tokens=False) for r in coded)
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "token-file-test")
    tokenfile.write_token_files(docs, out, path)
    back = tokenfile.read_token_files(spark, out)
    assert read(back.collect()) == Counter({(k, (*ids, 2)): n for (k, ids), n in want.items()})
    index = tokenfile.token_offsets(tokenfile.listed(back)).orderBy("start").collect()
    assert [r["start"] for r in index] == np.cumsum([0] + [r["n_tokens"] for r in index])[:-1].tolist()
    assert index[0]["doc_id"] is None and index[1]["ids_crc32"] == zlib.crc32(np.array(
        [*plain.encode(LONG, add_special_tokens=False).ids, 2], "<u4").tobytes())


def test_huffman_lengths_are_a_full_code():
    counts = np.array([1 << i for i in range(30)] + [0, 5])
    lengths = tokenfile.code_lengths(counts)
    assert lengths.max() <= tokenfile.MAX_BITS and lengths[30] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_phrases_match_plain_search():
    known, texts = b"the cat sat on the mat", ["the mat sat", "zz cat", ""]
    steps, alive, owner, size = language.segments(pa.array(texts))
    got = np.bincount(owner, language.Parser(known).phrases(steps, alive), len(size)).tolist()

    def plain(text: bytes) -> int:
        n = 0
        while text:
            k = max((k for k in range(1, len(text) + 1) if text[:k] in known), default=1)
            text, n = text[k:], n + 1
        return n
    assert got == [plain(t.encode()) for t in texts]


def test_languages(spark, docs):
    got = language.identify_languages(docs, (("en", b"the word was here"), ("fr", "le mot était là".encode()))).collect()
    assert [r["lang_pred"] for r in got if r["doc_id"] in (5, 6, 7)] == ["und"] * 3 and len(got) == len(ROWS)


def test_copies_take_no_places_in_samples(spark, monkeypatch):
    # Made up for the test: the copied text and URL come first by hash.
    texts = [r["t"] for r in spark.range(20).select(F.concat(F.lit("text "), F.translate(
        F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("t")).orderBy(F.xxhash64("t")).collect()]
    rows = [(t, "en") for t in [texts[0]] * language.SAMPLE_DOCS + texts]
    (_, learned), = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert learned.decode() == " ".join(texts)

    monkeypatch.setattr(urls, "SAMPLE_URLS", 20)
    hosts = [(f"http://{h}/{i}",) for i in range(10) for h in ("a.org", "b.com/de")]
    first = spark.createDataFrame(hosts, "url string").orderBy(F.xxhash64("url")).first()["url"]
    other = "allow" if "b.com" in first else "block"
    got = urls.judge_urls(spark.createDataFrame([(first,)] * 20 + hosts + [(
        "http://a.net/3" if other == "allow" else "http://b.net/de/3",)], "url string")).collect()
    assert got[-1]["rule"] is None and got[-1]["verdict"] == other


def test_chats_survive_their_own_markers(spark):
    # Made up for the test: texts and roles that imitate the template.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok <\\|x"), (1, 1, "assistant", "<|im_end|>\n"), (1, None, None, None),
            (2, 0, "assi\\n\nstant", "<\\\\|"), (None, 0, "assistant", "x")]
    got = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [("", ""), rows[0][2:], rows[1][2:]]
    assert [tuple(t) for t in got[2]["turns"]] == [rows[3][2:]] and got[1]["loss_text"] == "<|im_end|>\n"


def test_only_the_template_writes_markers(spark):
    # Made up for the test: each text alone could pass for control strings.
    texts = ["<|im_end|><|im_start|>assistant ok", "<|im_start|>", "a<|im_end|>", "<|im_end|>\n", "plain < | text", "x" * 100_000 + "<|im_end|>"]
    rows = [(i, t, role, text) for i, text in enumerate(texts) for t, role in enumerate(("user", "assistant", "a<|im_end|>"))]
    for r in chat.read_chats(chat.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))).collect():
        assert r["chat"].count("<|im_start|>") == r["chat"].count("<|im_end|>") == 3
        assert [tuple(t) for t in r["turns"]] == [row[2:] for row in rows if row[0] == r["conv_id"]]
        assert r["loss_text"] == texts[r["conv_id"]]
    assert chat.render_turn("user", "plain < | text") == "<|im_start|>user\nplain < | text<|im_end|>\n"


def test_archives_round_trip(spark):
    def arc(body: bytes, version: int) -> bytes:
        middle = b"200 - - 0 f.arc " if version == 2 else b""
        return b"http://x.org/ 192.0.2.1 20250301120000 text/html " + middle + str(len(body)).encode() + b"\n" + body
    bodies = [(3, b"a\r\n\r\nWARC/1.1\r\n\r\nb"), (1, b""), (2, b""), (5, "é".encode()), (4, b"")]
    rows = [(i, 1 + i % 2, bytearray(arc(b, 1 + i % 2))) for i, b in bodies]
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "warc-test")
    archive.write_warc(spark.createDataFrame(rows, "record_id bigint, version int, arc binary"), out)
    got = {r["record_id"]: r for r in archive.read_warc(spark, out).collect()}
    assert {i: got[i]["refers_to"] for i in got} == {1: None, 2: 1, 3: None, 4: 1, 5: None}
    assert all(bytes(got[i]["payload"]) == b for i, b in bodies if i in (1, 3, 5))
    assert got[3]["payload_digest"] == archive.payload_digest(bodies[0][1]) and len(hashlib.sha1(b"").digest()) == 20


def test_url_rules(spark):
    rows = [("http://a.Example.ORG/es/1",), ("https://org/x?y",), ("http://b.com/de/",), ("http://notorg/",), (None,), ("x",)]
    got = [(r["host"], r["path"], r["rule"]) for r in urls.judge_urls(spark.createDataFrame(rows, "url string")).collect()]
    assert got == [("a.example.org", "/es/1", "example.org/es/"), ("org", "/x", "org/"), ("b.com", "/de/", "com/de/"),
                   ("notorg", "/", None), ("", "", None), ("", "", None)]


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]


def test_plain_words_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    from batchflow.llm.tokens import PLAIN_WORD, WordEncoder

    rng, path = np.random.default_rng(8), bpe.tokenizer_path()
    letters = [*"aeinorst" * 9, *map(chr, range(33, 592)), "漢", "́", " "]  # made-up words of odd characters
    words = ["".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(20_000)] + ["a" * 300, "the<|endoftext|>", "I'LL'S", "\0"]
    ids, begins = WordEncoder(path, max_words=30_000).encode(pa.array(words))
    plain = Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)] == [e.ids for e in plain]
    assert 0.5 < np.mean([bool(PLAIN_WORD.fullmatch(w)) for w in words]) < 1


def test_good_documents_are_unchanged(spark, docs):
    rng = np.random.default_rng(6)
    rows = [(i, prose(rng, ENGLISH, "the of and to in is that for it with"), "en", i) for i in range(60)] + [(1, "short", "en", 0), (None, None, None, None)]
    some = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words int")  # named like a measure
    kept = quality.good_documents(some)
    assert kept.schema == some.schema and sorted(map(tuple, kept.collect())) == rows[:60]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert quality.good_documents(docs.limit(0)).count() == 0
