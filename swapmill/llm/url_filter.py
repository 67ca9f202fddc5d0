"""Allow or block URLs using host and path rules, for rule lists of any size.

Reversing a host's labels makes each parent domain a prefix: ``org.example.blog.`` starts with
``org.``. One range join finds the rule hosts that match a URL's host, and a second finds those
hosts' rule paths that are prefixes of the URL's path.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.llm.prefix_join import join_on_prefix
from swapmill.llm.runtime import prepare_session, checkpoint

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, URL ``host`` and ``path``, matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains, ignoring ASCII case, if its path is a prefix of the URL's path. The longest rule takes
    precedence, then the one with the longer host, then ``block``. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    The host is parsed from ``url`` between the first ``://`` and ``/``, ``?`` or ``#``, and the path
    from there to ``?`` or ``#``. A null URL or one without ``://`` has an empty host and path and
    matches no rule. Duplicate rows, null ids and URLs of any length are evaluated normally. A rule
    with a null path matches every path; rules without a host or a valid verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    prepare_session(pages.sparkSession)
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    best_rules = checkpoint(
        _select_best_rules(
            parsed_urls.select("host", "path").distinct(), _clean_rules(rules)
        )
    )
    return parsed_urls.join(best_rules, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Reverse the host's labels, ending each with a dot so that only whole labels match."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host: Column, path: Column) -> Column:
    """Join the host key and path with ``?``, which neither contains, so matches never cross hosts."""
    return F.concat(_host_key(host), F.lit("?"), path)


def _clean_rules(rules: DataFrame) -> DataFrame:
    """Drop malformed rules and deduplicate. On conflict, ``block`` is kept because it sorts last."""
    valid_rules = rules.where(
        F.col("host").rlike(r"\A[^/?#]+\z") & F.col("verdict").isin(*VERDICTS)
    )
    return valid_rules.groupBy(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).agg(F.max("verdict").alias("verdict"))


def _select_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    host, path = F.col("host"), F.col("path")
    host_matches = join_on_prefix(
        urls.select(_host_key(host).alias("key"), F.struct(host, path).alias("probe")),
        rules.select(_host_key(host).alias("key"), host.alias("value")).distinct(),
    )
    path_matches = join_on_prefix(
        checkpoint(host_matches).select(
            _path_key(F.col("value"), F.col("probe.path")).alias("key"), "probe"
        ),
        rules.select(
            _path_key(host, path).alias("key"),
            F.struct(host, path, "verdict").alias("value"),
        ),
    )
    longest_match = "max_by(value, struct(length(value.host || value.path), length(value.host))) AS winner"
    best_rules = path_matches.groupBy("probe.host", "probe.path").agg(
        F.expr(longest_match)
    )
    return best_rules.selectExpr(
        "host", "path", "winner.host || winner.path AS rule", "winner.verdict"
    )
