"""Allow or block URLs using site-level rules and a page-level blocklist of any size.

Every blocklisted canonical URL, rule and rule host is a key in a blocked Bloom filter, which is
probed with each page's URL and domains. Pages with no possible match need no shuffle; the rest go
through an exact hash join that removes false positives. No Python UDFs are used.
"""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import let
from tillhouse.operators.bloom import MAX_BLOCKS, BloomFilter
from tillhouse.operators.columns import unique_column_name
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Stripped from a canonical host: user info, "www.", a trailing dot and a default port.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|gclid|fbclid|msclkid)="


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    raw_params = F.split(_extract_url_part(url, 3), "&")
    params = F.filter(
        raw_params, lambda x: (x != "") & ~x.rlike(_TRACKING_PARAM_PATTERN)
    )
    return F.concat(
        F.nullif(F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")),
        F.rtrim(url_path(url), F.lit("/")),
        F.regexp_replace(F.array_join(F.sort_array(params), "&"), "^(?=.)", "?"),
    )


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed = structs.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest matching rule wins; ties go to the longer host, then to blocking. If no rule matches, a
    page is blocked if its canonical URL equals that of a ``url`` in ``blocklist``, and allowed
    otherwise. ``max_blocks`` caps the Bloom filter size and never affects a verdict.

    A null or malformed URL has an empty host and path, and is allowed. Entries without a host or
    verdict are ignored, and a null rule path is treated as empty. Duplicate rows get the same
    verdict. The new columns overwrite any with the same names, other columns pass through, and any
    input may be empty.
    """
    entries = materialize(_build_rule_lookup(rules, blocklist))
    keys = entries.select(F.explode(F.array_compact(F.array("key", "entry.host"))))
    bloom = BloomFilter.of(keys, max_blocks)
    rule_sizes = F.array_size(F.split("entry.host", r"\.")), F.length("entry.path")
    host_depths, path_lengths = entries.agg(
        *[F.collect_set(size) for size in rule_sizes]
    ).first()

    url = F.col("url")
    best_col = unique_column_name("_best", pages)
    domains = [F.substring_index(url_host(url), ".", -depth) for depth in host_depths]
    is_candidate = reduce(
        operator.or_, map(bloom.might_contain, [*domains, canonical_url(url)])
    )
    candidates = pages.filter(is_candidate)
    lookup_keys = (
        candidates.select(url)
        .distinct()
        .withColumn("key", _explode_lookup_keys(url, domains, path_lengths))
    )
    candidate_keys = lookup_keys.filter(bloom.might_contain(F.col("key")))
    matches = join_skewed(candidate_keys, entries.hint("shuffle_hash"), "key").groupBy(
        url
    )
    resolved = join_skewed(
        candidates, matches.agg(F.max("entry").alias(best_col)), "url", "left"
    )
    all_pages = pages.filter(~is_candidate).unionByName(
        resolved, allowMissingColumns=True
    )
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.col(best_col)["rule"],
        "verdict": F.coalesce(F.col(best_col)["verdict"], F.lit(ALLOW)),
    }
    return all_pages.withColumns(output_columns).drop(best_col)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. It can't collide: no host, path or canonical URL contains ``#``."""
    return F.concat(host, F.lit("#"), path)


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Map each ``key`` to its top ``entry``. Entries sort by precedence, with blocklist lowest."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    site_rules = rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        _rule_key(host, path).alias("key"),
        host.alias("host"),
        path.alias("path"),
        "verdict",
    )
    blocked = blocklist.select(canonical_url(F.col("url")), F.lit(BLOCK)).toDF(
        "key", "verdict"
    )
    combined = site_rules.unionByName(blocked, allowMissingColumns=True).filter(
        "key IS NOT NULL"
    )
    rule = F.concat("host", "path").alias("rule")
    lengths = F.length(rule).alias("length"), F.length("host").alias("host_length")
    entry = F.struct(*lengths, "verdict", rule, "host", "path")
    return combined.groupBy("key").agg(F.max(entry).alias("entry"))


def _explode_lookup_keys(
    url: Column, domains: Sequence[Column], path_lengths: list[int]
) -> Column:
    """Explode a URL into lookup keys: its canonical form and each (domain, path prefix) pair."""
    sizes = F.lit(path_lengths).cast("array<int>")
    prefixes = let(
        url_path(url), lambda path: F.transform(sizes, lambda size: F.left(path, size))
    )

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(
            F.array_distinct(prefixes), lambda prefix: _rule_key(domain, prefix)
        )

    rule_keys = [let(domain, build_domain_keys) for domain in domains]
    return F.explode(F.concat(F.array(canonical_url(url)), *rule_keys))
