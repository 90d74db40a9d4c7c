"""The whole way from documents to packed sequences, on made-up documents with planted faults."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tripwise.llm import packing

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "su", "ta", "ve", "zo") for b in ("n", "r", "st", "ld", "m", "p", "x", "ck")]
FOOTER = "All rights to this page are kept by its makers"


def prose(seed, words=90):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words)).capitalize() + "."


def test_faults_go_and_clean_documents_stay(spark, tmp_path):
    good = {i: prose(i) for i in range(300)}
    poor = {1000 + i: prose(i).upper().replace(" ", "!! ") for i in range(100)}
    copies = {2000 + i: good[i] for i in range(20)}
    near = {3000 + i: good[i].replace(good[i].split()[40], "changed", 1) for i in range(20, 40)}
    footed = {i: f"{prose(i)}\n{FOOTER}" for i in range(4000, 4020)}
    texts = good | poor | copies | near | footed
    docs = [(i, t, "site", "en", len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 1000)) for i in [*range(0, 300, 2), *range(1000, 1100, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = {}
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r.piece):
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    # Exact copies lose their only line, as it stands in an earlier document; one empty text stays for all of them.
    assert pieces.pop(2000) == [2]
    assert set(pieces) == set(good) | set(footed)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for i, ids in pieces.items():
        text = texts[i] if i <= 4000 else texts[i].split("\n")[0]  # the shared line stays in the first document only
        assert tokenizer.decode(ids[:-1]) == text and ids[-1] == 2
