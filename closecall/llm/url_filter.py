"""Allow or block URLs using a rule list that may have many millions of entries.

A rule has a host, a path and a verdict. It matches URLs on that host or any subdomain whose path
starts with the rule's path. The longest rule takes precedence, with ties going to the longer host.

Rules are stored in a `ShardedDigestMap`, so matching requires no shuffle. Each URL takes two
lookups: the first fetches the rule path lengths for its domain suffixes, and the second checks
only the path prefixes of those lengths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    when,
)

from closecall.llm.digest_array import ShardedDigestMap, build_digest_map
from closecall.llm.documents import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Delimits host and path in a lookup key; it cannot occur in either.
SEPARATOR = "?"


def url_host(url: str | Column) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path, from the host up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 2)


class UrlFilter:
    """A URL filter built from a DataFrame of rules with `host`, `path` and `verdict` columns.

    Rules without a host are ignored, and a null path matches every path. Any verdict other than
    `allow` blocks, as do duplicate rules with conflicting verdicts. `map_options` is passed to
    `build_digest_map`.
    """

    def __init__(self, rules: DataFrame, default: str = ALLOW, **map_options: int):
        rules = rules.select(
            ascii_lower(col("host")).alias("host"),
            text_or_empty("path").alias("path"),
            col("verdict").eqNullSafe(ALLOW).alias("allows"),
        ).filter(col("host") != "")
        verdicts = rules.groupBy(
            concat("host", lit(SEPARATOR), "path").alias("key")
        ).agg(when(bool_and("allows"), ALLOW).otherwise(BLOCK).alias("value"))
        path_lengths = rules.groupBy(col("host").alias("key")).agg(
            concat_ws(",", collect_set(octet_length("path").cast("string"))).alias(
                "value"
            )
        )
        self._entries = build_digest_map(verdicts.union(path_lengths), **map_options)
        self._longest_host = rules.agg(F.max(octet_length("host"))).first()[0] or 0
        self._default = default

    def judge(self, url: str | Column) -> Column:
        """Return a struct of the best-matching `rule` (host plus path) and its `verdict`.

        Null and unmatched URLs get a null rule and the default verdict.
        """

        @arrow_udf("rule string, verdict string")
        def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            urls = list(zip(hosts.to_pylist(), paths.to_pylist(), strict=True))
            matches = _match_best_rules(self._entries, urls, self._longest_host)
            return pa.array(
                [match or (None, self._default) for match in matches],
                pa.struct({"rule": pa.string(), "verdict": pa.string()}),
            )

        return match_urls(url_host(url).cast("binary"), url_path(url).cast("binary"))

    def allows(self, url: str | Column) -> Column:
        """Return a filter predicate that is true for allowed URLs."""
        return self.judge(url)["verdict"] == ALLOW


def _domain_suffixes(host: bytes, max_length: int) -> list[bytes]:
    """Return the host and its parent domains, excluding any longer than `max_length`."""
    labels = (b"." + host)[-max_length - 1 :].split(b".")
    return [b".".join(labels[start:]) for start in range(1, len(labels))]


def _match_best_rules(
    rule_map: ShardedDigestMap, urls: list[tuple[bytes, bytes]], max_host_length: int
) -> Iterator[tuple[str, str] | None]:
    """Yield the best-matching rule and its verdict, or None, for each (host, path) pair."""
    domains_by_host = {
        host: _domain_suffixes(host, max_host_length)
        for host in {host for host, _ in urls}
    }
    matched_domains = rule_map.look_up(list(set().union(*domains_by_host.values())))
    path_lengths = {
        domain: list(map(int, lengths_csv.split(",")))
        for domain, lengths_csv in matched_domains.items()
    }
    separator = SEPARATOR.encode()
    candidate_keys = [
        [
            domain + separator + path[:length]
            for domain in domains_by_host[host]
            for length in path_lengths.get(domain, ())
            if length <= len(path)
        ]
        for host, path in urls
    ]
    verdicts = rule_map.look_up(list(set().union(*candidate_keys)))
    for keys in candidate_keys:
        longest_key = max(
            (key for key in keys if key in verdicts), key=len, default=None
        )
        yield longest_key and (
            longest_key.replace(separator, b"").decode(errors="replace"),
            verdicts[longest_key],
        )
