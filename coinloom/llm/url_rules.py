"""Allow or block URLs using an inverted index of rules.

Each rule is compiled to a regular expression and the tokens (alphanumeric runs) that any matching
URL must contain. The rule is indexed by the token that is rarest in the input URLs. An equi-join
on token then finds each URL's candidate rules, so only a few expressions are evaluated per URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.llm.carrying import unwrap_columns, wrap_columns
from coinloom.llm.expressions import ascii_lower, empty_if_null
from coinloom.operators.joins import lookup_join, skew_join, salted_lookup_join
from coinloom.sources.workspace import materialize

RULE_SCHEMA = "kind string, rule string, verdict string"
SITE, PATTERN = "site", "pattern"
ALLOW, BLOCK = "allow", "block"

# Gambling, spam, adult sites, advertising, and pages without prose.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^pills^",
    "^viagra^",
    "^spam^",
    "^porn^",
    "^xxx^",
    "||adult^",
    "||ads^",
    "||adserver^",
    "||tracker^",
    "/banner/*/click^",
    "/wp-login.php^",
    "^sessionid=",
    ".exe|",
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = "[a-z0-9]+"
# A token next to a wildcard or at an unanchored end of a pattern may be part of a longer token.
_WHOLE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Sentinel token added to every URL, so rules with no indexable token are still evaluated.
_ANY_URL = ""
_HOST_OR_SUBDOMAIN = r"^(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9]|^|\z)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule_kind``, ``rule`` and ``verdict`` columns for each ``url``.

    ``rules`` follows ``RULE_SCHEMA`` and may be of any size. Two kinds of rule are supported:

    - A ``site`` such as ``example.net/en/`` matches that host and its subdomains when the URL path
      starts with the rule's path.
    - A ``pattern`` is matched case-insensitively against the host, path and query. ``*`` matches
      any text and ``^`` a token boundary. A leading ``||`` anchors the pattern to the start of the
      host or one of its labels, and a trailing ``|`` anchors it to the end.

    Sites take precedence over patterns, then longer rules over shorter ones, then ``allow`` over
    ``block``. If no rule matches, the verdict is ``default``. A URL that is null or lacks ``://``
    has an empty host and path. Rules that are empty, contain a null or have an unknown kind are
    ignored.
    """
    host, path, query = (
        F.regexp_extract(empty_if_null("url"), _URL_PARTS, group) for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    parsed = wrap_columns(
        pages, host=host, path=path, address=F.concat(host, path, query)
    )
    token_array = F.array_union(_extract_tokens("address", _TOKEN), F.lit([_ANY_URL]))
    url_tokens = parsed.select("address", F.explode(token_array).alias("token"))

    rule_index = materialize(index_rules(rules, url_tokens))
    matches = skew_join(
        url_tokens, rule_index, ["token"], F.regexp_like("address", "expression")
    )
    precedence = F.struct(
        F.col("kind") != SITE, -F.length("rule"), "verdict", "rule", "kind"
    )
    best_matches = matches.groupBy("address").agg(F.min(precedence).alias("best"))
    best_matches = best_matches.select(
        "address", "best.kind", "best.rule", "best.verdict"
    )
    return unwrap_columns(
        salted_lookup_join(parsed, best_matches, ["address"]),
        host=F.col("host"),
        path=F.col("path"),
        rule_kind=F.col("kind"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(default)),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex ``expression`` and most selective ``token``."""
    kind, rule = F.col("kind"), F.col("rule")
    rules = rules.select("kind", "rule", "verdict").dropna()
    rules = rules.filter(kind.isin(SITE, PATTERN) & (rule != ""))
    # A site rule's host ends at a token boundary, but its path may end mid-token.
    site_pattern = F.concat(
        F.lit("||"), rule, F.when(rule.contains("/"), "").otherwise("^")
    )
    rule_tokens = _extract_tokens(
        F.when(kind == SITE, site_pattern).otherwise(rule), _WHOLE_TOKEN
    )
    candidates = rules.withColumn("token", F.explode_outer(rule_tokens)).fillna(
        {"token": _ANY_URL}
    )

    matched_tokens = lookup_join(
        url_tokens.select("token"),
        candidates.select("token").distinct(),
        "token",
        "semi",
    )
    with_counts = lookup_join(
        candidates, materialize(matched_tokens.groupBy("token").count()), "token"
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    expression = F.when(kind == SITE, _site_rule_to_regex(rule)).otherwise(
        _pattern_rule_to_regex(rule)
    )
    indexed_rules = with_counts.groupBy("kind", "rule", "verdict").agg(
        rarest_token.alias("token")
    )
    return indexed_rules.withColumn("expression", expression)


def _extract_tokens(text: Column | str, token_pattern: str) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(token_pattern), 0)


def _site_rule_to_regex(rule: Column) -> Column:
    host, path = (F.regexp_extract(rule, "(?s)([^/]*)(.*)", group) for group in (1, 2))
    host_boundary = F.lit("(?![^/?])")
    return F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(ascii_lower(host)),
        host_boundary,
        _escape_regex(path),
    )


def _pattern_rule_to_regex(rule: Column) -> Column:
    body = _escape_regex(F.regexp_replace(rule, r"^\|\||\|\z", ""))
    for wildcard, replacement in ((r"\^", _SEPARATOR), (r"\*", ".*")):
        body = F.replace(body, F.lit(wildcard), F.lit(replacement))
    prefix = F.when(rule.startswith("||"), _HOST_OR_SUBDOMAIN).otherwise("")
    return F.concat(
        F.lit("(?is)"), prefix, body, F.when(rule.endswith("|"), r"\z").otherwise("")
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
