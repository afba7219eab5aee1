"""URL filtering with wildcard allow and block rules, using only DataFrame functions.

Testing every rule against every URL costs O(rules * URLs). Instead, each rule is indexed by one
token that any matching URL must contain, choosing the least frequent in the corpus. An equi-join
on tokens then finds a few candidate rules per URL, and only their regexes are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
    zeroifnull,
)

from rowtide.llm.frames import HotKeys, unwrap_rows, wrap_rows
from rowtide.operators.keyed import skew_safe_join
from rowtide.workspace import materialize

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Added to every URL's tokens. Serves as the index key for rules with no literal token.
_MATCH_ALL_TOKEN = ""


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first ``://`` to the next ``/``) and the path.

    Both stop at ``?`` or ``#``, and both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return _ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` follows `RULE_SCHEMA`. A rule matches its host and any subdomain when the rule's path
    is a prefix of the URL's path; ``*`` is a wildcard in both parts. The longest rule takes
    precedence, with ties resolved as "block" over "allow". Unmatched URLs get the ``default``
    verdict. Rules without a host or verdict are ignored, and a null path is treated as empty.

    All rows are preserved, and existing columns with the four output names are overwritten. The
    rows are shuffled once, so drop unneeded wide columns first.
    """
    host, path = parse_host_and_path(col(url_column))
    rows = wrap_rows(pages, host=host, path=path).withColumn(
        "address", concat("host", "path")
    )
    addresses = materialize(rows.groupBy("address").agg(count("*").alias("copies")))
    tokens = addresses.select(
        "address", _explode_tokens(col("address"), "[a-zA-Z0-9]+")
    )

    rule_index = index_rules(rules, tokens)
    candidates = skew_safe_join(
        tokens, rule_index, ["token"], spread_by=["address"], how="inner"
    )
    matches = candidates.filter(regexp_like("address", "pattern")).groupBy("address")
    priority = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    best_matches = matches.agg(F.max(priority).alias("winner"))

    hot_keys = HotKeys.of(
        addresses, "address", addresses.agg(F.sum("copies")).first()[0] or 0
    )
    return unwrap_rows(
        hot_keys.join(rows, best_matches, how="left"),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent token in ``tokens``.

    Returns ``rule``, ``verdict``, ``pattern`` and ``token``. Only complete tokens are eligible,
    which excludes those adjacent to a ``*`` or at the end of the path prefix.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    path = when(path.rlike("^[^/]"), concat(lit("/"), path)).otherwise(path)
    path_regex = when(path == "", r"(?:/|\z)").otherwise(_wildcard_to_regex(path, ".*"))
    compiled_rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        concat(host, path).alias("rule"),
        "verdict",
        concat(
            lit(r"(?s)\A(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"), path_regex
        ).alias("pattern"),
        _explode_tokens(
            concat(host, when(path == "", "/").otherwise(path), lit("*")),
            "(?<![a-zA-Z0-9*])[a-zA-Z0-9]++(?![*])",
        ),
    )
    rule_tokens = compiled_rules.select("token").distinct()
    matched_tokens = skew_safe_join(
        tokens, rule_tokens, ["token"], spread_by=["address"], how="semi"
    )
    frequencies = materialize(matched_tokens.groupBy("token").count())
    with_counts = skew_safe_join(
        compiled_rules, frequencies, ["token"], spread_by=["rule"]
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    index = with_counts.groupBy("rule", "verdict", "pattern").agg(
        F.min(sort_key).token.alias("token")
    )
    return materialize(index)


def _explode_tokens(text: Column, pattern: str) -> Column:
    tokens = array_distinct(regexp_extract_all(text, lit(pattern), 0))
    return explode(array_append(tokens, _MATCH_ALL_TOKEN)).alias("token")


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
