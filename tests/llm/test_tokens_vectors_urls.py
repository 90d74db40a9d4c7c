"""Tokens, packing, vector search, URL rules and archives against brute force or an exact round trip."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm import legacy_archives, packing, piece_vocabulary, sentence_pieces, token_counts, url_filter, vector_search

ODD = ["Hello  world\n new ▁ x", "", None, "a" * 70_000, "日本語 \x00 é", "  lead", "tail  ", "𝄞𝄞 odd ☃", " ", "Hello  world\n new ▁ x"]


def test_pieces_decode_to_the_text_and_counts_agree():
    v = piece_vocabulary.load_vocabulary(piece_vocabulary.default_model())
    ids = sentence_pieces.encode(pa.array(ODD), v)
    assert sentence_pieces.decode(ids, v).to_pylist() == [t or "" for t in ODD]
    pre = piece_vocabulary.pre_tokens(pa.array(ODD), v)
    each = token_counts.terminal_counts(pre.data, pre.bounds, v)[pre.used]
    totals = np.bincount(np.repeat(np.arange(len(ODD)), pre.per_text), each, len(ODD))
    assert totals.tolist() == [len(x) for x in ids.to_pylist()]


def test_segmentation_has_the_best_score():
    scores = {"a": -2.0, "b": -2.1, "ab": -3.0, "ba": -3.2, "aba": -5.5, "▁": -1.0, "▁a": -2.5, "bb": -3.9}
    v = piece_vocabulary.build_vocabulary({p: (i, s) for i, (p, s) in enumerate(scores.items())}, list(range(100, 356)))

    def best(text):
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(text)), n) for n in range(len(text)))
        parts = ([text[i:j] for i, j in zip((0, *c), (*c, len(text)))] for c in cuts)
        return max(sum(scores.get(p, -99.0) for p in ps) for ps in parts)

    for text in map("".join, itertools.product("ab", repeat=6)):
        ids = sentence_pieces.encode(pa.array([text]), v)[0].as_py()
        assert v.score[ids].sum() == pytest.approx(best("▁" + text))


def test_fullest_combination_is_the_best_subset():
    pick = random.Random(3)
    for _ in range(200):
        items = [pick.randint(1, 30) for _ in range(9)]
        room = pick.randint(0, 90)
        sums = {sum(c) for n in range(10) for c in itertools.combinations(items, n)}
        chosen = packing.fullest({n: items.count(n) for n in items}, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= items.count(n) for n in chosen)


def test_packing_keeps_every_token_in_place(spark):
    texts = [(i, "word and Wörter 12 " * (i * 7 % 400)) for i in range(60)] + [(100, None), (101, "<|endoftext|> x"), (None, "y")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = packing.packed_sequences(docs).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for i, text in texts:
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.length == 1024 for r in pieces[1:])
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024 and len(filled) <= -(-sum(filled.values()) // 1024) + 1


def test_packing_of_no_documents(spark):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 20))]
    vectors[10:40] = [vectors[10]] * 30
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, None), (350, [1.0, None] * 10), (400, [float("nan")] * 20)]
    quantised = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in enumerate(vectors)}
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[q] @ w), i) for i, w in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert set(map(tuple, vector_search.top_k(quantised.filter("vec_id % 50 = 0"), quantised, 5).collect())) == want


def test_url_rules(spark):
    cases = {
        "http://www.EXAMPLE.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/#y": ("a.com", "/de/", "com/de/", "block"),
        "x://a.com?u=b://c/fr/": ("a.com", "", None, None),
        "no scheme/fr/": ("", "", None, None),
        None: ("", "", None, None),
    }
    for rows in (list(cases), []):
        got = url_filter.judge_urls(spark.createDataFrame([(u, "x") for u in rows], "url string, suffix string")).collect()
        assert len(got) == len(rows)
        for r in got:
            host, path, rule, verdict = cases[r.url]
            assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})


def made_up_arc(version):
    """A short ARC file invented for the test: a blank body, a repeated body, a DNS record and one cut short."""
    about = f"{version} 0 Test\nfields\n".encode()
    extra = b"" if version == "1" else b"200 - - 0 f "
    out = f"filedesc://t.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"\n"
    for url, block in (("http://a/", b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\nbody\r\n\r\nWARC/1.1"), ("http://b/", b"HTTP/1.0 200 OK\n\nbody\r\n\r\nWARC/1.1"), ("dns:a", b"1.2.3.4"), ("http://c/", b"HTTP/1.0 200 OK\n\n")):
        out += f"{url} 1.1.1.1 20010203040507 text/html ".encode() + extra + f"{len(block)}\n".encode() + block + b"\n"
    return out + b"http://d/ 1.1.1.1 bad text/html " + extra + b"99\nHTTP/1.0 200 OK\n\ncut"


@pytest.mark.parametrize("version", ["1", "2"])
def test_archive_round_trip(spark, version):
    archives = spark.createDataFrame([("t.arc", bytearray(made_up_arc(version)))], "path string, content binary")
    back = legacy_archives.read_warc(legacy_archives.convert_archives(archives, first_by=F.col("url"))).collect()
    rows = {r.url: r for r in back}
    assert rows["http://a/"].record_type == "response" and rows["http://a/"].payload == b"body\r\n\r\nWARC/1.1"
    assert rows["http://b/"].record_type == "revisit" and rows["http://b/"].refers_to == rows["http://a/"].record_id
    assert rows["dns:a"].record_type == "resource" and rows["http://c/"].payload == b""
    assert rows["http://d/"].truncated and rows["http://d/"].date == legacy_archives.NO_DATE
    assert rows["http://a/"].date == "2001-02-03T04:05:07Z" and rows[None].record_type == "warcinfo"


def test_reading_goes_on_after_a_damaged_stretch():
    """The file is made up; one record declares too short a length, another too long a one."""
    whole = made_up_arc("1")
    damaged = whole.replace(b"text/html 7\n1.2.3.4", b"text/html 3\n1.2.3.4\nsome text ends in 5").replace(b"text/html 17\n", b"text/html 40\n")
    records = list(legacy_archives.arc_records("t.arc", damaged))
    assert [r["url"] for r in records if r["record_type"] != "metadata"] == [r["url"] for r in legacy_archives.arc_records("t.arc", whole)][:5]
    assert [r["payload"] for r in records if r["record_type"] == "metadata"][0] == b".3.4\nsome text ends in 5\n"
    assert len({r["record_id"] for r in records}) == len(records)
    assert list(legacy_archives.arc_records("t.arc", b"no archive\n\nat all"))[0]["payload"] == b"no archive\n\nat all"


def test_vector_search_of_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_k(none, none).count() == 0


def test_vector_search_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-9, 9, (400, 6))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(rows.filter("vec_id % 9 = 0"), rows, 3).collect()}
    for q in range(0, 400, 9):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:3]
        assert [got[q, n] for n in (1, 2, 3)] == [(i, -score) for score, i in best]


def test_trees_judge_unseen_hosts_by_their_likeness(spark):
    """Made-up addresses: blocked ones are long and full of digits and parameters, allowed ones are short."""
    pick = random.Random(2)

    def url(host, path, poor):
        tail = f"{pick.randrange(10**12)}-{pick.randrange(10**9)}?a={pick.randrange(10**6)}&b=1&c=2" if poor else pick.choice(["news", "about", "team"])
        return f"http://{host}{path}{tail}"

    known = [url(f"w{i % 9}.com", "/de/" if i % 2 else "/fr/", i % 2) for i in range(400)]
    unseen = {url(f"w{i % 9}.com", "/xx/", i % 2): "block" if i % 2 else "allow" for i in range(200)}
    judged = url_filter.judge_urls(spark.createDataFrame([(u,) for u in [*known, *unseen]], "url string")).filter("rule is null").collect()
    assert {r.url for r in judged} == set(unseen)
    assert sum(r.verdict == unseen[r.url] for r in judged) >= 0.95 * len(judged)


def test_piece_checksums(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).withColumn("sum", F.crc32("token_ids")).first()
    assert row["sum"] == zlib.crc32(bytes(row.token_ids)) and row.length == 3


def test_decoding_in_short_runs_gives_the_same_texts():
    v = piece_vocabulary.load_vocabulary(piece_vocabulary.default_model())
    ids = sentence_pieces.encode(pa.array(ODD), v)
    for most in (1, 7):
        assert sentence_pieces.decode(ids, v, most).to_pylist() == [t or "" for t in ODD]
        assert sentence_pieces.decode(ids.slice(4, 3), v, most).to_pylist() == ODD[4:7]
