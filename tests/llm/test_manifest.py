"""The manifest's digests, proofs and folded roots against a plain recursive tree."""

from hashlib import sha256

import pytest

from tripwise.llm import manifest


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(*fields):
    return hashed("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


def climb(nodes):
    """The top digest of ``nodes``, and each node's siblings on the way up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            siblings[i] += [(j < place, nodes[j]) for j in range(run, min(run + 3, len(nodes))) if j != place]
            siblings[i].append(None)
            at[i] = place // 3
        nodes = [hashed(nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def fold(digest, siblings):
    left, right = [], []
    for s in siblings:
        if s is None:
            digest, left, right = hashed([*left, digest, *right]), [], []
        else:
            (left if s[0] else right).append(s[1])
    return digest


@pytest.mark.parametrize("levels", [1, 7])
def test_rows_match_a_plain_tree(spark, levels):
    rows, number = [], 0
    for source, size in ((None, 4), ("", 1), ("b", 10), ("é", 3), ("a", 28), ("B", 2)):
        for _ in range(size):
            number += 7
            text = None if number % 5 == 0 else f"Text {number}\nof ünits" * (number % 4)
            changed = text if number % 2 or text is None else text.replace("\n", "")
            rows.append((number * 37 % 1009, source, None if number % 3 else "en", number, text, changed))
    schema = "doc_id long, source string, lang string, n_chars int, text string, seen string, place int, tree string"
    found = manifest.checked_documents(spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(5), "seen", levels)
    want, tops = {}, []
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(r for r in ((r[0], *r[1:]) for r in rows if r[1] == source))
        top, siblings = climb([record(*r[:5]) for r in own])
        tops.append((top, own, siblings))
    root, above = climb([t[0] for t in tops])
    for (top, own, siblings), more in zip(tops, above):
        for r, s in zip(own, siblings):
            folded = fold(record(*r[:4], r[5]), s + more)
            want[r[0]] = (record(*r[:5]), top, root, hashed(x[1] for x in s + more if x), folded, folded == root)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found.collect()} == want
    assert {w[-1] for w in want.values()} == {True, False}


def test_one_row_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    (row,) = manifest.checked_documents(spark.createDataFrame([(None, None, None, None, None)], schema), "text").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == record(*[None] * 5) and row.proof_sha256 == hashed([]) and row.verified
    assert manifest.checked_documents(spark.createDataFrame([], schema), "text").isEmpty()


def test_repeated_rows(spark):
    rows = [(1, "a", "en", 1, "x")] * 7
    found = manifest.checked_documents(spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string"), "text")
    top, _ = climb([record(*rows[0])] * 7)
    assert [(r.root, r.verified) for r in found.collect()] == [(top, True)] * 7
