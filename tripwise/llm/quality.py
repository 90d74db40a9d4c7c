"""Document quality by hierarchical empirical Bayes.

A classifier turns each text into evidence (log odds beyond the training
share). Hosts and paths get posterior quality shares from grouped sums of that
evidence: a path shrinks toward its host and a host toward the corpus, the
more so the fewer documents it has. A document's own evidence is left out of
the shares it is judged by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tripwise.llm.columns import carry, slices, text_bytes, unpack
from tripwise.llm.shingles import word_hashes
from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table

# Character classes counted per text, as shares of its bytes.
CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "blank": " \t\r",
    "line_end": "\n",
    "stop": ".,;:",
    "mark": "!?",
    "quote": "'\"()-",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = len(CLASSES) + 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and the two prior strengths, in documents."""

    weights: tuple[float, ...]
    intercept: float
    overall: float
    host_prior: float
    path_prior: float


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    """Square roots of the shares of each character class and of words said again within three words, and the log length."""
    rows = []
    for part in slices(texts):
        data, bounds = text_bytes(part)
        sizes = np.diff(bounds)
        filled = sizes > 0
        table = np.zeros((len(part), FEATURES))
        for i, letters in enumerate(CLASSES.values()):
            member = np.zeros(256, np.int64)
            member[[ord(c) for c in letters]] = 1
            if filled.any():
                table[filled, i] = np.sqrt(np.add.reduceat(member[data], bounds[:-1][filled]) / sizes[filled])
        hashes, words = word_hashes(part)
        again = np.zeros(len(hashes), bool)
        for back in (1, 2, 3):
            again[back:] |= hashes[back:] == hashes[:-back]
        repeated = np.bincount(np.repeat(np.arange(len(part)), words), again, minlength=len(part))
        table[:, -2] = np.sqrt(repeated / np.maximum(words, 1))
        table[:, -1] = np.log1p(sizes) / 10
        rows.append(table)
    flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
    return pa.FixedSizeListArray.from_arrays(pa.array(flat), FEATURES).cast(pa.list_(pa.float64()))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _share(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_classifier(scored: DataFrame, labels: DataFrame, most_rows: int) -> tuple[tuple[float, ...], float]:
    """Weights and intercept from at most ``most_rows`` labelled documents, chosen by a hash of their id.

    Without labels of both kinds the classifier knows nothing and gives every text even odds.
    """
    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = (
        scored.join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most_rows)
        .select("label", array_to_vector("features").alias("features"))
    )
    sample = write_table(sample, f"{run_folder(labels.sparkSession, 'quality')}/training")
    if sample.select("label").distinct().count() < 2:
        return (0.0,) * FEATURES, 0.0
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(sample)
    return tuple(map(float, model.coefficients)), float(model.intercept)


def evidence(model_weights: tuple[float, ...], intercept: float) -> Column:
    """Probability of good quality by the text alone, kept off 0 and 1."""
    terms = [F.col("features")[i] * w for i, w in enumerate(model_weights)]
    return F.least(F.greatest(_share(sum(terms, F.lit(intercept))), F.lit(1e-4)), F.lit(1 - 1e-4))


def _prior_strength(total: float, groups: int, spread: float, share: float) -> float:
    """How many documents a parent's share is worth, from how far its children lie apart.

    ``spread`` is the children's weighted variance about their parents; what chance alone would
    give is taken off, and what remains is the true variance of a beta distribution.
    """
    noise = share * (1 - share)
    true = spread / total - noise * groups / total if total else 0.0
    return float(min(max(noise / true - 1, 1.0), 1e6)) if true > 0 else 1e6


def site_shares(judged: DataFrame) -> tuple[DataFrame, float, float, float]:
    """Sums per path and host of ``judged(host, path, p)``, with the corpus share and both prior strengths."""
    folder = run_folder(judged.sparkSession, "quality")
    paths = write_table(judged.groupBy("host", "path").agg(F.count("*").alias("path_n"), F.sum("p").alias("path_sum")), f"{folder}/paths")
    hosts = write_table(
        paths.groupBy(F.col("host").alias("of_host")).agg(F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")),
        f"{folder}/hosts",
    )
    total, share, n_hosts = hosts.agg(F.sum("host_n"), F.sum("host_sum") / F.sum("host_n"), F.count("*")).first()
    if not total:
        return paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))), 0.5, 1e6, 1e6
    apart = hosts.agg(F.sum(F.col("host_n") * (F.col("host_sum") / F.col("host_n") - share) ** 2)).first()[0]
    sites = write_table(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host"), f"{folder}/sites")
    inner, n_paths = sites.agg(
        F.sum(F.col("path_n") * (F.col("path_sum") / F.col("path_n") - F.col("host_sum") / F.col("host_n")) ** 2), F.count("*")
    ).first()
    return (
        sites,
        float(min(max(share, 1e-3), 1 - 1e-3)),
        _prior_strength(total, n_hosts, apart, share),
        _prior_strength(total, n_paths - n_hosts, inner, share),
    )


def with_posterior(judged: DataFrame, sites: DataFrame, share: float, host_prior: float, path_prior: float) -> DataFrame:
    """Adds ``host_share``, ``path_share`` (both without the row itself) and ``quality``, the posterior probability.

    The site table is stored, so the planner knows its size: it is broadcast only while small, and
    joined by a shuffle that can split a large host otherwise.
    """
    s = sites.select(F.col("host").alias("s_host"), F.col("path").alias("s_path"), "path_n", "path_sum", "host_n", "host_sum")
    p = F.col("p")
    joined = judged.join(s, F.col("host").eqNullSafe(F.col("s_host")) & F.col("path").eqNullSafe(F.col("s_path")), "left")
    return (
        joined.withColumn("host_share", (F.col("host_sum") - p + host_prior * share) / (F.col("host_n") - 1 + host_prior))
        .withColumn("path_share", (F.col("path_sum") - p + path_prior * F.col("host_share")) / (F.col("path_n") - 1 + path_prior))
        .withColumn("path_share", F.least(F.greatest("path_share", F.lit(1e-3)), F.lit(1 - 1e-3)))
        .withColumn("quality", _share(_log_odds(p) - _log_odds(F.lit(share)) + _log_odds(F.col("path_share"))))
        .drop("s_host", "s_path", "path_n", "path_sum", "host_n", "host_sum")
    )


def judge_documents(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, least_quality: float = 0.5) -> DataFrame:
    """Judges ``docs(doc_id, text, host, path, ...)``, other columns passing through.

    Adds ``p`` (the text's own evidence), ``host_share``, ``path_share``, ``quality`` and ``keep``
    (``quality >= least_quality``). ``labels(doc_id, quality)`` trains the text classifier on at most
    ``most_rows`` of them; null labels are left out. Null texts count as empty, a null host or path
    is a site of its own, and repeated rows are judged alike.
    """
    scored = write_table(
        docs.select("doc_id", "host", "path", text_features("text").alias("features")), f"{run_folder(docs.sparkSession, 'quality')}/features"
    )
    weights, intercept = fit_classifier(scored, labels, most_rows)
    p = evidence(weights, intercept)
    sites, share, host_prior, path_prior = site_shares(scored.select("host", "path", p.alias("p")))
    if set(docs.columns) == {"doc_id", "text", "host", "path"}:
        judged = scored.withColumn("p", p).drop("features")
    else:
        judged = docs.withColumn("features", text_features("text")).withColumn("p", p).drop("features")
    return with_posterior(judged, sites, share, host_prior, path_prior).withColumn("keep", F.col("quality") >= least_quality)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents judged poor; a document's source is its host and its language there the path."""
    used = ("doc_id", "text", "source", "lang")
    rows = carry(docs, *used).withColumns({"host": F.col("source"), "path": F.col("lang")})
    return unpack(judge_documents(rows, labels).filter("keep"), docs.columns, used)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its own evidence, the shares of its source and language, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    judged = judge_documents(docs, read_table(spark, folder, "labels"))
    return judged.select("doc_id", F.col("host").alias("source"), F.col("path").alias("lang"), "p", "host_share", "path_share", "quality", "keep")
