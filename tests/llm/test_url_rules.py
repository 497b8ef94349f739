"""Test URL rule matching with the token index. All hosts and rules are synthetic."""

import random
import re

from coinloom.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from coinloom.sources.tables import literal_table
from tests.comparing import collect_rows
from tests.llm.building import with_clashing_columns


def judged(spark, urls, rules, *columns):
    pages_df = with_clashing_columns(
        literal_table(spark, enumerate(urls), "id int, url string")
    )
    result_df = apply_url_rules(pages_df, literal_table(spark, rules, RULE_SCHEMA))
    return [row[1:] for row in sorted(collect_rows(result_df.select("id", *columns)))]


def matches_url_pattern(pattern: str, url: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": r"(?:[^a-z0-9]|^|\Z)"}
    body = pattern.removeprefix("||").removesuffix("|")
    anchor = r"^(?:[^/?]*\.)?" * pattern.startswith("||")
    body_regex = "".join(wildcard_regexes.get(char, re.escape(char)) for char in body)
    return bool(
        re.search(
            anchor + body_regex + r"\Z" * pattern.endswith("|"), url, re.IGNORECASE
        )
    )


def test_host_and_path_are_split_at_first_delimiters(spark):
    long_path = "/" + "a-" * 100_000
    parts_by_url = {
        "HTTP://User@WWW.Éxample.COM:80/A/b?c=/d#e": (
            "user@www.Éxample.com:80",
            "/A/b",
        ),
        "x://one?next=y://two/p": ("one", ""),
        "x://one#/p": ("one", ""),
        "x:///only/a\npath": ("", "/only/a\npath"),
        f"x://long{long_path}": ("long", long_path),
        "example.net/no-scheme": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    expected = [(*pair, None, "allow") for pair in parts_by_url.values()]
    assert (
        judged(spark, [*parts_by_url] * 2, [], "host", "path", "rule", "verdict")
        == expected * 2
    )


def test_longest_site_rule_takes_precedence_over_other_sites_and_patterns(any_scale):
    rules = [
        *[("site", "net/", "block")] * 2,
        ("site", "Example.net/en", "allow"),
        ("site", "bare.org", "block"),
        ("site", "tied.org/", "block"),
        ("site", "tied.org/", "allow"),
        ("pattern", "^a-very-long-pattern^", "block"),
        *[
            ("pattern", "", "block"),
            ("pattern", None, "block"),
            ("other", "x", "block"),
        ],
    ]
    verdicts = {
        "x://net/": ("net/", "block"),
        "x://a.b.example.net/english/a-very-long-pattern": ("Example.net/en", "allow"),
        "x://example.net/EN": ("net/", "block"),
        "x://my-example.net/en": ("net/", "block"),
        "x://example.net": (None, "allow"),
        "x://planet/a.net/": (None, "allow"),
        "x://bare.org?q": ("bare.org", "block"),
        "x://bare.org.evil/": (None, "allow"),
        "x://tied.org/": ("tied.org/", "allow"),
        "x://other/?A-Very-Long-Pattern": ("^a-very-long-pattern^", "block"),
    }
    assert judged(any_scale, verdicts, rules, "rule", "verdict") == list(
        verdicts.values()
    )


def test_indexed_rule_lookup_matches_brute_force(any_scale):
    rng = random.Random(8)
    fragments = [
        "ad",
        "ads",
        "Bad",
        "x1",
        "shop",
        ".",
        ".",
        "/",
        "/",
        "-",
        "?",
        "(",
        "\\",
    ]
    urls = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(400)]
    bodies = [
        "".join(rng.choices([*fragments, "*", "^", "^"], k=3)) for _ in range(150)
    ]
    patterns = {
        rng.choice(["", "||"]) + body + rng.choice(["", "|"]) for body in bodies
    }
    ranked = sorted(patterns, key=lambda pattern: (-len(pattern), pattern))
    expected = [
        (next((p for p in ranked if matches_url_pattern(p, url)), None),)
        for url in urls
    ]
    assert len(set(expected)) > 30
    rules = [("pattern", pattern, "block") for pattern in patterns]
    assert judged(any_scale, [f"x://{url}" for url in urls], rules, "rule") == expected


def test_rule_is_indexed_by_its_least_frequent_complete_token(spark):
    expected = {
        "||com/rare/common^": "rare",
        "rare/common/": "common",
        "/com*rare/": "",
    }
    rules_df = literal_table(
        spark, [("pattern", rule, "block") for rule in expected], RULE_SCHEMA
    )
    tokens_df = literal_table(
        spark, zip(["com"] * 9 + ["common"] * 5 + ["rare"]), "token string"
    )
    assert (
        dict(collect_rows(index_rules(rules_df, tokens_df).select("rule", "token")))
        == expected
    )
