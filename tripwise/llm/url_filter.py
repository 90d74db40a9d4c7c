"""Allows or blocks URLs: by host and path rules, and by gradient-boosted trees where no rule fits.

The trees see lexical features only and learn from the URLs that the rules label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.columns import carry, unpack
from tripwise.llm.line_dedup import LOWER, UPPER
from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(F.lit(None))
    after = F.coalesce(F.substring(url, F.char_length(rest) + 4, F.char_length(url)), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(after, F.char_length(host) + 1, F.char_length(after)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Name and verdict of the longest rule that fits (the first of equals), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of the characters a URL is usually made of."""
    letters = F.array(*[F.lit(c) for c in LOWER + "0123456789-./"])
    size = F.greatest(F.char_length(text), F.lit(1))
    shares = F.transform(letters, lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _count(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def lexical_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Adds the vector ``features``: lengths, depth, digits, hyphens, entropy, parameters and the suffix's commonness."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    query = F.when(F.instr(url, "?") > 0, F.substring_index(url, "?", -1)).otherwise("")
    numbers = [
        F.char_length(url),
        F.char_length("host"),
        F.char_length("path"),
        _count(F.col("path"), "/"),
        _count(F.col("host"), r"\."),
        _count(url, "[0-9]") / size,
        _count(F.col("host"), "[0-9]"),
        _count(url, "-"),
        _count(query, "="),
        F.char_length(query),
        F.startswith(url, F.lit("https")).cast("int"),
        _entropy(F.col("host")),
        _entropy(F.col("path")),
        F.col("suffix_share"),
        F.col("suffix_depth"),
    ]
    joined = urls.withColumn("suffix", _suffix(F.col("host"))).join(suffixes, "suffix")
    return joined.withColumn("features", array_to_vector(F.array(*[n.cast("double") for n in numbers]))).drop(*suffixes.columns)


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """For each last part of a host name: its share of all URLs and the mean number of slashes in their paths."""
    counted = urls.groupBy(_suffix(F.col("host")).alias("suffix")).agg(
        F.count("*").alias("n"), F.avg(_count(F.col("path"), "/")).alias("suffix_depth")
    )
    total = counted.agg(F.sum("n").alias("total")).first()["total"] or 1
    return counted.select("suffix", (F.col("n") / total).alias("suffix_share"), "suffix_depth")


def fit_trees(labelled: DataFrame, most_rows: int) -> GBTClassificationModel | None:
    """Trees fitted on at most ``most_rows`` of each verdict, chosen by a hash of the URL; None without both verdicts."""
    kinds = [
        labelled.filter(F.col("verdict") == verdict).orderBy(F.xxhash64("url"), "url").limit(most_rows).select(F.lit(label).alias("label"), "features")
        for verdict, label in (("allow", 0.0), ("block", 1.0))
    ]
    sample = write_table(kinds[0].union(kinds[1]).coalesce(1), f"{run_folder(labelled.sparkSession, 'url-filter')}/training")
    if sample.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(sample)


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES, most_rows: int = 5_000) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``urls(url, ...)``.

    The longest fitting rule decides. Where none fits, the trees do; they learn from the URLs that
    rules decide, and allow everything if those are all of one kind. Null and malformed URLs have an
    empty host and path, and are judged by the trees. Repeated URLs are judged alike, other columns
    pass through, and a column that has the name of an added one is replaced.
    """
    added = ("host", "path", "rule", "verdict")
    others = [c for c in urls.columns if c not in added]
    host, path = url_parts(F.col("url"))
    parts = carry(urls.select(*[F.col(f"`{c}`") for c in others]), "url").withColumns({"host": host, "path": path})
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumns({"rule": F.col("found.rule"), "verdict": F.col("found.verdict")}).drop("found")
    suffixes = write_table(suffix_statistics(parts), f"{run_folder(urls.sparkSession, 'url-filter')}/suffixes")
    featured = lexical_features(ruled, suffixes)
    model = fit_trees(featured, most_rows)
    if model is None:
        judged, guess = ruled, F.lit("allow")
    else:
        judged, guess = model.transform(featured), F.when(F.col("prediction") == 1.0, F.lit("block")).otherwise("allow")
    return unpack(judged.withColumn("verdict", F.coalesce("verdict", guess)), [*others, *added], ("url", *added))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with its host, path, the rule that fits and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
