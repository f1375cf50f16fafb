"""URL allow/block filtering with hash-based matching of host and path rules."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.text import ascii_lower
from stayledger.llm.frames import broadcast_if_small, let
from stayledger.operators.joins import lookup
from stayledger.sources.scratch import scratch_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    host: str
    path: str
    action: str


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create the rules DataFrame for ``evaluate_urls`` from a small list of rules."""
    schema = pa.schema([(name, pa.string()) for name in Rule._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each page as a ``row`` struct with its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` columns and can be any size. A rule matches its
    host and all subdomains when its path is a prefix of the ``url`` path. The longest rule takes
    precedence; ties prefer block rules, then the longer host. Unmatched URLs get ``default``.

    Each URL is expanded into candidate combinations of host suffix and path prefix. Candidates are
    prefiltered on the first ``prefix_bytes`` of their SHA-256 digest, since these prefixes can be
    broadcast even for a large rule set. The few that remain join the rules on the full digest.

    A null URL, or one without ``://``, has an empty host and path. Ports and user names are part of
    the host. Rules without a host or action are ignored, a null path is treated as empty, and an
    unknown action raises ``ValueError``. Duplicate pages are preserved and rules are deduplicated.
    There is no limit on URL length, and empty input produces an empty result.
    """
    hashed_rules = _materialize_rules(rules)
    host_depths, path_lengths, invalid_action_count = hashed_rules.agg(
        F.collect_set(F.size(_host_labels())),
        F.collect_set(F.length("path")),
        F.count_if(~F.col("action").isin(ALLOW, BLOCK)),
    ).first()
    if invalid_action_count or default not in (ALLOW, BLOCK):
        raise ValueError(f"an action must be {ALLOW!r} or {BLOCK!r}")

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = pages.select(
        F.struct("*").alias("row"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    short_hash = F.substring("digest", 1, prefix_bytes).alias("short_hash")
    short_hashes = scratch_table(hashed_rules.select(short_hash).distinct())
    candidates = (
        _build_lookup_digests(parsed_pages, sorted(host_depths), sorted(path_lengths))
        .select("*", short_hash)
        .join(broadcast_if_small(short_hashes), "short_hash", "left_semi")
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.col("action") == BLOCK,
        F.length("host"),
        rule.alias("rule"),
        "action",
    )
    matches = candidates.join(
        hashed_rules.select("digest", precedence.alias("fit")), "digest"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    verdict = F.coalesce("fit.action", F.lit(default)).alias("verdict")
    evaluated_pages = lookup(parsed_pages, best_matches, ["host", "path"])
    return evaluated_pages.select("row", "host", "path", "fit.rule", verdict)


def _host_labels() -> Column:
    return F.split("host", r"\.")


def _digest(host_col: str, path_col: str) -> Column:
    # A parsed host or path never contains the separator, so the concatenation is unambiguous.
    return F.unhex(F.sha2(F.concat_ws("?", host_col, path_col), 256)).alias("digest")


def _materialize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.where("host != '' AND action IS NOT NULL")
    normalized = valid_rules.select(
        host.alias("host"), path.alias("path"), "action"
    ).distinct()
    return scratch_table(normalized.select("*", _digest("host", "path")))


def _build_lookup_digests(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Compute a ``digest`` for each combination of host suffix and path prefix.

    Only the label counts (``depths``) and path ``lengths`` found in the rules are used, which
    bounds the number of candidates even for very long URLs.
    """

    def sizes_up_to(sizes: list[int], limit: Column) -> Column:
        return F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= limit)

    def host_suffixes(labels: Column) -> Column:
        valid_depths = sizes_up_to(depths, F.size(labels))
        return F.transform(
            valid_depths, lambda n: F.concat_ws(".", F.slice(labels, -n, n))
        )

    prefixes = F.transform(
        sizes_up_to(lengths, F.length("path")), lambda n: F.left("path", n)
    )
    return (
        urls.select(
            "host",
            "path",
            F.explode(let(_host_labels(), host_suffixes)).alias("suffix"),
        )
        .withColumn("prefix", F.explode(prefixes))
        .select("host", "path", _digest("suffix", "prefix"))
    )
