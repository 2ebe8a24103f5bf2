"""Allow or block web pages by URL host and path."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillworks.llm.digest_array import ENTRY_BYTES, DigestArray
from tillworks.llm.documents import lower_ascii
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import frees_scratch, materialize

# Lists up to this size (about 30 million entries) are copied to every executor's disk. Larger lists use a join instead.
MAX_MAPPED_BYTES = 4 << 30

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Key prefix for the entry that lists the path lengths of a host's rules. A host never contains this character.
_PATH_LENGTHS_MARKER = "?"
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


@frees_scratch
def judge_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` ("allow" or "block"). A rule matches its host and all
    subdomains if its path is a prefix of the page's path. The longest matching host and path is returned as ``rule``
    and determines the verdict. If no rule matches, a page is blocked if a ``blocklist`` entry (``host``, ``path``)
    matches in the same way, and allowed otherwise; ``listed`` is the longest such entry. The pages are not shuffled.

    - The host follows the first "://" and is ASCII-lowercased; the path ends before "?" or "#". Both are empty if the
      URL is null or has no "://". URLs are not decoded and may be of any length.
    - Ties between rules of equal length go to the longer host, and "block" takes precedence among duplicate rules.
      Rules without a host or verdict are ignored, and a null path is treated as empty.
    - Null ids and duplicate pages are preserved. Any input may be empty. Extra columns are ignored.
    """
    classified = _classify_pages(pages.select("page_id", "url"), rules, blocklist)
    return classified.select("row.page_id", "host", "path", "rule", "verdict", "listed")


@frees_scratch
def drop_blocked(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``pages`` that ``judge_urls`` allows, keeping all columns."""
    return (
        _classify_pages(pages, rules, blocklist)
        .filter(col("verdict") == "allow")
        .select("row.*")
    )


def _classify_pages(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None
) -> DataFrame:
    host, path = (
        coalesce(regexp_extract("url", _HOST_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("row"), lower_ascii(host).alias("host"), path.alias("path")
    )
    matched = _with_longest_match(parsed, rules, "by_rule")
    blocklist_match = lit(None).cast("string")
    if blocklist is not None:
        matched = _with_longest_match(
            matched, blocklist.withColumn("verdict", lit("block")), "by_list"
        )
        blocklist_match = col("by_list.rule")
    verdict = coalesce(
        "by_rule.verdict", when(blocklist_match.isNull(), "allow").otherwise("block")
    )
    return matched.select(
        "row",
        "host",
        "path",
        "by_rule.rule",
        verdict.alias("verdict"),
        blocklist_match.alias("listed"),
    )


def _with_longest_match(parsed: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """Add a struct column with the longest matching ``rule`` and its ``verdict``."""
    entries = materialize(_build_rule_entries(rules))
    entry_size = octet_length("key") + octet_length("value") + ENTRY_BYTES
    n_bytes, max_labels = entries.agg(
        zeroifnull(F.sum(entry_size)), coalesce(F.max("n_labels"), lit(1))
    ).first()
    if n_bytes > MAX_MAPPED_BYTES:
        return lookup(
            parsed,
            _longest_match_by_join(parsed, entries, max_labels, name),
            ["host", "path"],
            "left",
        )
    rule_index = DigestArray.build(entries, n_bytes)

    @arrow_udf("rule string, verdict string")
    def find_longest_match(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            yield pa.array(
                _longest_match_by_probes(
                    rule_index, hosts.to_pylist(), paths.to_pylist(), max_labels
                ),
                _MATCH_TYPE,
            )

    return parsed.withColumn(name, find_longest_match("host", "path"))


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Build key-value entries mapping each rule's host and path to its verdict, and each host to its path lengths.

    Matching a page then only takes a few host lookups, plus one for each path prefix whose length those hosts list.
    """
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin("allow", "block")
    )
    deduped = (
        rules.filter(is_valid)
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("value"))
    )
    length_list = array_join(collect_set(F.length("path").cast("string")), " ")
    lengths = deduped.groupBy("host").agg(length_list.alias("value"))
    hosts = lengths.select(
        concat(lit(_PATH_LENGTHS_MARKER), "host").alias("key"),
        "value",
        _count_host_labels().alias("n_labels"),
    )
    return hosts.unionByName(
        deduped.select(concat("host", "path").alias("key"), "value"),
        allowMissingColumns=True,
    )


def _count_host_labels() -> Column:
    return size(split("host", r"\."))


def _longest_match_by_probes(
    rule_index: DigestArray, hosts: list[str], paths: list[str], max_labels: int
) -> list[tuple | None]:
    """Return the longest matching rule and its verdict for each page, using two vectorised lookups.

    ``max_labels`` is the maximum number of labels in any rule's host.
    """
    labels = {host: host.rsplit(".", max_labels)[-max_labels:] for host in set(hosts)}
    domains = [
        (host, ".".join(parts[start:]))
        for host, parts in labels.items()
        for start in range(len(parts))
    ]
    prefix_lengths: dict[str, list[tuple[str, int]]] = {host: [] for host in labels}
    for (host, domain), lengths in zip(
        domains,
        rule_index.get([_PATH_LENGTHS_MARKER + domain for _, domain in domains]),
    ):
        prefix_lengths[host] += [
            (domain, int(length)) for length in (lengths or "").split()
        ]

    candidates = sorted(
        (len(domain) + length, len(domain), row, domain + path[:length])
        for row, (host, path) in enumerate(zip(hosts, paths))
        for domain, length in prefix_lengths[host]
        if length <= len(path)
    )
    best_matches: list[tuple | None] = [None] * len(hosts)
    for (_, _, row, rule), verdict in zip(
        candidates, rule_index.get([rule for *_, rule in candidates])
    ):
        if verdict:
            best_matches[row] = rule, verdict
    return best_matches


def _longest_match_by_join(
    parsed: DataFrame, entries: DataFrame, max_labels: int, name: str
) -> DataFrame:
    """Run the same two lookups as joins, returning the longest match for each distinct host and path that has one."""
    entries = entries.select("key", "value")
    label_counts = sequence(lit(1), least(_count_host_labels(), lit(max_labels)))
    suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    domains = materialize(parsed.select("host", "path").distinct()).withColumn(
        "domain", explode(suffixes)
    )
    matched_domains = lookup(
        domains.withColumn("key", concat(lit(_PATH_LENGTHS_MARKER), "domain")),
        entries,
        "key",
    )
    prefix_lengths = matched_domains.select(
        "host",
        "path",
        "domain",
        explode(split("value", " ").cast("array<int>")).alias("length"),
    )
    candidates = materialize(
        prefix_lengths.withColumn("key", concat("domain", left("path", "length")))
    )
    match = struct(col("key").alias("rule"), col("value").alias("verdict"))
    longest_match = max_by(match, struct(F.length("key"), F.length("domain")))
    return materialize(
        lookup(candidates, entries, "key")
        .groupBy("host", "path")
        .agg(longest_match.alias(name))
    )
