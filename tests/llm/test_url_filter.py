"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import re
from fnmatch import fnmatchcase
from random import Random

from rowtide.llm import plans, url_filter
from tests.llm.support import executed_plan, preserves_conflicting_columns, with_clashes
from tests.support import row_multiset, make_df, run_sql, collect_tuples


def test_indexed_lookup_matches_brute_force(spark, at_any_size):
    rng = Random(0)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["ab", "b", "c", ".", ".", "-"]
    path_parts = ["en", "e", "N", "/", "/", ".", "+", "é"]
    addresses = {
        (
            random_string(host_parts, 6),
            rng.choice(["", "/" + random_string(path_parts, 4)]),
        )
        for _ in range(1500)
    }
    rules = [
        (rng.choice(["allow", "block"]), random_string([*host_parts, "*"], 4), path)
        for path in rng.choices(
            ["", "/", *("/" + random_string([*path_parts, "*"], 3) for _ in range(9))],
            k=80,
        )
    ]

    def evaluate_rules(host, path):
        matches = [
            (
                len(host_pattern + path_prefix),
                verdict == "block",
                host_pattern + path_prefix,
                verdict,
            )
            for verdict, host_pattern, path_prefix in rules
            if fnmatchcase(f".{host}", f"*.{host_pattern}")
            and fnmatchcase(path, f"{path_prefix}*")
        ]
        return max(matches)[2:] if matches else (None, "allow")

    pages_df = make_df(
        spark,
        [(f"x://{host}{path}?ab.c/en",) for host, path in addresses],
        "url string",
    )
    verdicts_df = url_filter.apply_url_rules(
        pages_df, make_df(spark, rules, url_filter.RULE_SCHEMA)
    ).drop("url")
    assert row_multiset(verdicts_df) == row_multiset(
        (*address, *evaluate_rules(*address)) for address in addresses
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    counts = {"": 9, "example": 8, "net": 3, "en": 5, "com": 4}
    tokens = [(str(n), token) for token, count in counts.items() for n in range(count)]
    rules = [
        ("example.net", "/en/"),
        ("example.com", "/rare"),
        ("example.com", "/rare/"),
        ("a*", ""),
    ]
    index_df = url_filter.index_rules(
        make_df(spark, [("block", *rule) for rule in rules], url_filter.RULE_SCHEMA),
        make_df(spark, tokens, "address string, token string"),
    )
    assert dict(collect_tuples(index_df.select("rule", "token"))) == {
        "example.net/en/": "net",
        "example.com/rare": "com",
        "example.com/rare/": "rare",
        "a*": "",
    }


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x/" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        *[
            (
                "HTTP://É.Example.NET/en/a?b#c",
                "É.example.net",
                "/en/a",
                "example.net/en/",
                "allow",
            )
        ]
        * 2,
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://internet/http://a.net/", "internet", "/http://a.net/", None, "allow"),
        (
            f"://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    invalid_rules_df = make_df(
        spark, [("block", None, "/"), (None, "net", "/EN/")], url_filter.RULE_SCHEMA
    )
    rules_df = invalid_rules_df.union(spark.sql(plans.URL_RULES_SQL))
    pages_df = with_clashes(
        make_df(spark, [case[:1] for case in cases], "url string"), "host", "token"
    )
    verdicts_df = url_filter.apply_url_rules(pages_df, rules_df.union(rules_df))
    assert row_multiset(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(cases)
    assert (
        preserves_conflicting_columns(verdicts_df)
        and url_filter.apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    )
    unmatched_df = url_filter.apply_url_rules(
        pages_df, rules_df.limit(0), default="block"
    )
    assert row_multiset(unmatched_df.select("verdict")) == row_multiset(
        [("block",)] * len(cases)
    )


def test_dataset_verdicts_match_reference_sql(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    verdicts_df = plans.url_verdicts(spark, dataset_dir)
    assert row_multiset(verdicts_df) == row_multiset(
        run_sql(dataset_dir, plans.URL_VERDICTS_SQL)
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", executed_plan(verdicts_df)
    )
