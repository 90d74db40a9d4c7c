"""Token groups, links and their counts against a plain version over all token pairs."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripwise.llm.packing import default_tokenizer
from tripwise.llm.piece_vocabulary import default_model
from tripwise.llm.token_alignment import Csr, align_tokenizers

TEXTS = [
    "The quick brown fox, over 12345 lazy dogs!",
    "the quick brown fox",
    "Straße, naïve 漢字かな 🙂🙂 \t\n  two  spaces ",
    "<|endoftext|> and </s> <s> are plain text",
    "a▁b",
    "",
    None,
    " ",
    "=" * 300 + "the quick brown fox",
    "x" * 5000 + " end",
    "the quick brown fox",
]


def plain_rows(texts):
    a, b = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=default_model())
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(shown)))}
    rows, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(None)
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b)]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip((ids_a, ids_b), ends)])
            start = end
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        counts.update(links.keys())
        rows.append((len(ids_a), len(ids_b), groups, links))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    for row in rows:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, links = row
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(n for (x, y), n in links.items() if counts[x, y] == most[x])
        yield n_a, n_b, len(groups), links.total(), best, sum(n * counts[p] for p, n in links.items()), sha256(written.encode()).hexdigest()


@pytest.mark.parametrize("partitions", [1, 4])
def test_rows_match_all_token_pairs(spark, partitions):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int").repartition(partitions)
    found = align_tokenizers(docs, default_tokenizer(), default_model())
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == dict(enumerate(plain_rows(TEXTS)))


def test_no_tokens_at_all_and_no_rows(spark):
    schema = "doc_id long, text string"
    (row,) = align_tokenizers(spark.createDataFrame([(None, None)], schema), default_tokenizer(), default_model()).collect()
    assert tuple(row) == (None, 0, 0, 0, 0, 0, 0, "")
    assert align_tokenizers(spark.createDataFrame([], schema), default_tokenizer(), default_model()).isEmpty()


def test_products_match_dense_matrices():
    pick = np.random.default_rng(3)
    for _ in range(20):
        n, m, k = pick.integers(1, 9, 3)
        a, b = pick.integers(0, 3, (n, m)), pick.integers(0, 3, (m, k))
        sparse = [Csr.of(*np.nonzero(x), x[np.nonzero(x)], len(x)) for x in (a, b)]
        product = sparse[0].times(sparse[1])
        dense = np.zeros((n, k), int)
        dense[product.rows(), product.columns] = product.values
        assert (dense == a @ b).all()
