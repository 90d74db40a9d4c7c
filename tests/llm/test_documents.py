"""Line dedup, near duplicates, quality and the order of neighbours, on small made-up documents with odd rows."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripwise.llm import fingerprints, line_dedup, near_duplicates, quality

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "su", "ta", "ve", "zo") for b in ("n", "r", "st", "ld", "m", "p", "x", "ck")]
SCHEMA = "doc_id long, text string, source string, lang string, bucket string, `lines` int"


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", "en", "kept", 7) for i, t in texts], SCHEMA)


def test_lines_match_a_plain_version(spark):
    shared = "This Line is shared by several"
    texts = [(1, f"one\n{shared}\nown line of the first"), (2, f"  {shared.upper()}\t\nshort\n"), (3, None), (4, ""), (5, "short\n" + shared + "\n" + shared)]
    texts += [(None, shared), (6, "long " * 20_000 + "\n" + shared), (7, "own \u00c9 line seen once\n\n")]
    holders = {}
    for i, t in texts:
        for line in (t or "").split("\n"):
            key = line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))
            if len(key) >= 10:
                holders.setdefault(key, set()).add(float("inf") if i is None else i)
    want = {}
    for i, t in texts:
        lines = (t or "").split("\n")
        keys = [x.strip(" \t\n\x0b\x0c\r").translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER)) for x in lines]
        me = float("inf") if i is None else i
        want[i] = "\n".join(x for x, k in zip(lines, keys) if len(holders.get(k, ())) < 2 or min(holders[k]) == me)
    docs = documents(spark, texts)
    got = line_dedup.without_shared_lines(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert {r.doc_id: r.text for r in rows} == want and {(r.bucket, r["lines"]) for r in rows} == {("kept", 7)}


def test_near_duplicates_and_their_keepers(spark):
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    far = " ".join(base.split()[:100]) + " " + prose(2, 200)
    texts = [(5, base), (3, near), (9, base), (9, base), (4, far), (6, None), (7, ""), (8, "one two"), (2, "One, two!"), (None, prose(3)), (1, "...")]
    docs = documents(spark, texts)
    classes = {}
    for r in near_duplicates.near_duplicate_classes(docs.select("doc_id", "text")).collect():
        classes.setdefault(r.class_id, set()).add(r.doc_id)
    assert classes == {3: {3, 5, 9}, 4: {4}, 6: {6, 7}, 2: {2, 8}, None: {None}, 1: {1}}
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6]


def test_large_group_of_drifting_copies_is_one_class(spark):
    words = prose(4, 200).split()
    texts = []
    for i in range(60):
        pick = random.Random(i)
        copy = list(words)
        for _ in range(3):
            copy[pick.randrange(200)] = f"edit{i}"
        texts.append((i, " ".join(copy)))
    texts.append((99, " ".join(words)))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert got.filter("class_id = 0").count() == 61


def template_family(texts, pairs, words=400):
    """Texts of one template, all a little too far apart to be near but for ``pairs`` of them, each with one near partner."""
    template = prose(7, words).split()
    family = [(i, template[:-48] + [f"own{i}x{j}" for j in range(48)]) for i in range(texts)]
    partners = [(10_000 + i, family[i][1][:-40] + [f"partner{i}x{j}" for j in range(40)]) for i in range(pairs)]
    return [(i, " ".join(t)) for i, t in family + partners]


def test_no_near_pair_is_lost(spark):
    """Classes are held against those of all pairs of texts compared one by one."""
    pick, texts = random.Random(12), []
    for group in range(12):
        words = prose(100 + group, 150).split()
        for copy in range(12):
            edited = list(words)
            for _ in range(pick.randrange(6)):
                edited[pick.randrange(150)] = f"edit{group}x{copy}"
            texts.append((group * 12 + copy, " ".join(edited)))
    shingles = {i: {tuple(t.split()[j : j + 5]) for j in range(146)} for i, t in texts}
    home = {i: i for i in shingles}
    for a in shingles:
        for b in range(a):
            if home[a] != home[b] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((home[a], home[b]))
                home = {i: low if h == high else h for i, h in home.items()}
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == home and len(set(home.values())) > 12


def near_pairs(spark, texts, **params):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(docs, near_duplicates.NearDuplicates(**params)).filter("class_size > 1").collect()
    classes = {}
    for r in got:
        classes.setdefault(r.class_id, set()).add(r.doc_id)
    return classes


def test_near_pairs_in_a_family_of_similar_texts(spark):
    assert near_pairs(spark, template_family(200, 20)) == {i: {i, 10_000 + i} for i in range(20)}


def test_near_pairs_in_buckets_of_many_blocks(spark):
    assert near_pairs(spark, template_family(600, 2), block_shingles=1 << 16) == {i: {i, 10_000 + i} for i in range(2)}


def test_quality_of_unseen_documents(spark):
    def poor(i):
        return [prose(i).upper().replace(" ", "!! "), prose(i).replace(" ", " | "), "again " * 90][i % 3]

    texts = [(i, poor(i) if i % 4 == 0 else prose(i).capitalize() + ".") for i in range(400)] + [(1000, None), (None, "")]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i in range(200, 400) if i % 4} <= ids and not ids & set(range(200, 400, 4))


def test_sparse_sites_shrink_toward_the_corpus(spark):
    rows = [("big", "p", 0.9)] * 50 + [("bad", "p", 0.1)] * 50 + [("small", "p", 0.1)] * 2
    judged = spark.createDataFrame(rows, "host string, path string, p double")
    shares = {r.host: r.path_share for r in quality.with_posterior(judged, *quality.site_shares(judged)).collect()}
    assert shares["bad"] < shares["small"] < shares["big"]


@pytest.mark.parametrize("operator", ["lines", "near", "quality", "next"])
def test_empty_table(spark, operator):
    docs = documents(spark, [])
    run = {
        "lines": lambda: line_dedup.without_shared_lines(docs),
        "near": lambda: near_duplicates.one_of_each_class(docs),
        "quality": lambda: quality.good_documents(docs, spark.createDataFrame([], "doc_id long, quality int")),
        "next": lambda: fingerprints.with_next_text(docs.select("doc_id", "text").withColumn("fingerprint", F.lit(""))),
    }
    assert run[operator]().count() == 0


def test_fingerprint_report_covers_whole_texts(spark, tmp_path):
    texts = {5: prose(21, 300), 9: "é𝄞" * 40, 2: None, 1: "odd", 30: prose(22, 90)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ids = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_report(spark, str(tmp_path)).collect()}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        marks = fingerprints.digests(pa.array([own, edited, other]))
        near = [fingerprints.likeness(marks[0], mark) for mark in marks[1:]]
        assert tuple(rows[i]) == (i, len(own), sha256(edited.encode()).hexdigest(), *marks[:2], *near)


def test_next_text_wraps_round_and_spans_ranges(spark):
    ids = sorted(random.Random(1).sample(range(-5_000, 100_000), 1_500), reverse=True)
    docs = spark.createDataFrame([(i, f"t{i}", f"f{i}") for i in ids], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert got == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_fingerprints_tell_edits_from_strangers():
    a, b = prose(10, 400), prose(11, 400)
    whole, edited, other, empty, again = fingerprints.digests(pa.array([a, a[:1500] + b[:900], b, "", a]))
    assert whole == again and fingerprints.likeness(whole, again) == 1 and fingerprints.likeness(empty, None) == 1
    assert fingerprints.likeness(whole, edited) > 0.4 > 0.1 > fingerprints.likeness(whole, other)
    assert fingerprints.likeness(whole, empty) == 0
