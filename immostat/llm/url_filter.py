"""URL filters: host and path rules first, then boosted trees on the URL's spelling."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.boosting import TreeEnsemble, train
from immostat.llm.tables import table

#: The model is fitted on at most so many labelled URLs, chosen by a hash.
MAX_LABELLED = 20_000
#: Rules by host and path. The longest that fits a URL decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Without a rule, a URL is blocked only if the model is this sure, as if good and bad were as frequent.
SURE = 0.9
#: Last host labels seen fewer times than this count as unknown.
LEAST_SEEN = 5

FEATURES = [
    "length", "host_length", "host_labels", "depth", "digit_share", "entropy", "parameters", "hyphens",
    "has_fragment", "suffix_share", "suffix_known",
]


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's.

    Rules are a list that people write; each is one comparison in the plan.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def spelling(url: str | None, suffixes: dict[str, float]) -> list[float]:
    """Lexical features. ``suffixes`` has the share of blocked URLs by last host label; a null URL is empty."""
    url = url or ""
    host, path, query = re.match(r"(?s)(?:.*?://)?([^/?#]*)([^?#]*)(.*)", url).groups()
    suffix = host.lower().rpartition(".")[2]
    n = max(1, len(url))
    shares = np.array(list(Counter(url).values())) / n
    return [
        len(url),
        len(host),
        host.count(".") + 1,
        len([p for p in path.split("/") if p]),
        sum(c.isdigit() for c in url) / n,
        float(-(shares * np.log2(shares)).sum()) if url else 0.0,
        query.count("=") + query.count("&"),
        host.count("-"),
        "#" in query,
        suffixes.get(suffix, suffixes.get("", 0.5)),
        suffix in suffixes,
    ]


def suffix_shares(urls: list[str], blocked: list[int]) -> dict[str, float]:
    """Share of blocked URLs by last host label, smoothed towards one half, which '' holds for unknown ones."""
    overall = 0.5
    seen, bad = Counter(), Counter()
    for url, label in zip(urls, blocked, strict=True):
        suffix = re.match(r"(?s)(?:.*?://)?([^/?#]*)", url).group(1).lower().rpartition(".")[2]
        seen[suffix] += 1
        bad[suffix] += label
    return {s: (bad[s] + LEAST_SEEN * overall) / (n + LEAST_SEEN) for s, n in seen.items() if n >= LEAST_SEEN} | {
        "": overall
    }


def train_urls(labelled: DataFrame, most: int = MAX_LABELLED) -> tuple[TreeEnsemble, dict[str, float]]:
    """Fit the model to rows of url and blocked (0 or 1); nulls are left out, repeated URLs count once.

    A longer host with more hyphens never looks better for it. With no labelled URL every URL gets one half.
    """
    sample = (
        labelled.where("url is not null and blocked is not null")
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(F.xxhash64("url"), "url")
        .limit(most)
        .collect()
    )
    urls, blocked = [r.url for r in sample], [int(r.blocked) for r in sample]
    suffixes = suffix_shares(urls, blocked)
    free = [1 if name == "hyphens" else 0 for name in FEATURES]
    rows = np.array([spelling(u, suffixes) for u in urls], float).reshape(-1, len(FEATURES))
    return train(rows, np.array(blocked), free, balanced=True), suffixes


def blocked_probability(url: Column, model: TreeEnsemble, suffixes: dict[str, float]) -> Column:
    """The model's probability that a URL should be blocked."""

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        rows = np.array([spelling(u, suffixes) for u in urls], float).reshape(-1, len(FEATURES))
        return pd.Series(model.probability(rows))

    return score(url)


def rule_labels(judged: DataFrame, ruling: Column) -> DataFrame:
    """Rows of url and blocked for the URLs that rules decide, of last host labels with both verdicts.

    Where the rules know one verdict only, as when they list just the bad parts of a suffix, the suffix alone
    would tell it, and the model would pass it on to every other URL there. It stays unknown to the model.
    """
    ruled = judged.where("rule is not null").select(
        "url", F.substring_index("host", ".", -1).alias("suffix"), (ruling == "block").cast("int").alias("blocked")
    )
    # No more rows than there are rules: a rule's host ends in the suffix.
    both = ruled.groupBy("suffix").agg(F.min("blocked").alias("least"), F.max("blocked").alias("most"))
    return ruled.join(F.broadcast(both.where("least < most")), "suffix", "left_semi").select("url", "blocked")


def filter_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Judge every URL of ``pages``: page_id, host, path, rule, verdict and the model's score.

    The rule that fits decides. Where none does, the model blocks URLs that it is sure about. It learns from
    ``labelled`` (url, blocked), by default from :func:`rule_labels`.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    ruling = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruling = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruling)
    if labelled is None:
        labelled = rule_labels(judged, ruling)
    score = blocked_probability(F.col("url"), *train_urls(labelled))
    return judged.withColumn("score", score).select(
        "page_id", "host", "path", "rule",
        F.coalesce(ruling, F.when(F.col("score") >= SURE, "block").otherwise("allow")).alias("verdict"), "score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return filter_urls(table(spark, data_dir, "pages").select("page_id", "url"), RULES)
