"""URL filters: host rules, then a weighted vocabulary of unwanted terms."""

from __future__ import annotations

import csv
import re
from importlib.resources import files
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.storage import corpus_table


class HostRule(NamedTuple):
    """Allow or block a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


HOST_RULES = [
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
]

#: Weight from which on a term is strict: it rejects a url alone.  Soft terms
#: weigh less and reject it once the distinct ones found weigh as much together.
STRICT_WEIGHT = 6
_LETTER = re.compile(r"[^\W\d_]")
# A percent sign that was escaped itself, once or more often.
_ESCAPED_PERCENT = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")


def unwanted_terms() -> dict[str, int]:
    """The terms of ``url_terms.csv`` with their weights: adult content,
    gambling, doubtful medicine, loans, pirated software and advertising, in
    English, German, Spanish and French.  Everyday words weigh least."""
    with files(__package__).joinpath("url_terms.csv").open(encoding="utf-8", newline="") as table:
        return {row["term"]: int(row["weight"]) for row in csv.DictReader(table)}


def readable_url(url: str | None) -> str:
    """A url in lower case with its percent escapes decoded, also repeated ones."""
    return unquote(_ESCAPED_PERCENT.sub("%", url or "")).lower()


def url_host(url: str | Column) -> Column:
    """Host of a url, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")
    )


def url_path(url: str | Column) -> Column:
    """Path of a url up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_host_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null if none."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def count_terms(terms: dict[str, int]):
    """A UDF that finds the distinct terms in a url: the numbers of strict and
    of soft ones, and their weight.

    One Aho-Corasick pass finds all terms; a hit counts only where no letter
    touches it, so ``sussex`` holds no ``sex``, but ``casino777`` a ``casino``.
    """
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    if len(automaton):
        automaton.make_automaton()

    @F.pandas_udf("strict int, soft int, weight int")
    def count(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in map(readable_url, urls):
            hits = set()
            for end, term in automaton.iter(url) if len(automaton) else ():
                start = end - len(term) + 1
                around = url[max(start - 1, 0) : start] + url[end + 1 : end + 2]
                if not _LETTER.search(around):
                    hits.add(term)
            strict = sum(terms[term] >= STRICT_WEIGHT for term in hits)
            rows.append((strict, len(hits) - strict, sum(terms[term] for term in hits)))
        return pd.DataFrame(rows, columns=["strict", "soft", "weight"])

    return count


def judge_urls(
    pages: DataFrame,
    rules: list[HostRule] = HOST_RULES,
    terms: dict[str, int] | None = None,
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict (``allow`` or ``block``) and
    the numbers of distinct strict and soft terms in the whole url.  The
    longest fitting host rule decides; without one, a url is blocked for one
    strict term or several distinct soft ones that weigh as much together.
    ``terms`` are lower-case terms with weights, by default ``unwanted_terms``.  A url without ``://`` has
    an empty host and path, so only its terms count; a null url is allowed.
    Every row is judged alone, so repeated rows give equal results.
    """
    parts = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    judged = parts.select(
        "*",
        match_host_rule(F.col("host"), F.col("path"), rules).alias("found"),
        count_terms(unwanted_terms() if terms is None else terms)("url").alias("terms"),
    )
    unwanted = F.col("terms.weight") >= STRICT_WEIGHT
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(
            F.col("found.verdict"), F.when(unwanted, F.lit("block")).otherwise(F.lit("allow"))
        ).alias("verdict"),
        F.col("terms.strict").alias("n_strict_terms"),
        F.col("terms.soft").alias("n_soft_terms"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every crawled page."""
    return judge_urls(corpus_table(spark, tables_dir, "pages"))
