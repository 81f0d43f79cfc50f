import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.llm import url_rules
from shopstream.llm.url_rules import Rule, RuleTrie, apply_url_rules
from tests.llm.corpora import with_conflicting_columns

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.text("ab/", max_size=4)
RULES = st.builds(
    Rule,
    st.sampled_from(["allow", "block"]),
    HOSTS,
    st.just("") | PATHS.map("/".__add__),
)


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(RULES, min_size=1, max_size=20), st.text("ab.", max_size=3), PATHS)
def test_trie_matches_brute_force_search(rules, subdomain, path_suffix):
    host = subdomain + rules[0].host
    path = rules[-1].path + path_suffix
    trie = RuleTrie()
    for rule in rules:
        trie.add(rule)
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    ranked = sorted(
        matches,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict, len(rule.host)),
    )
    assert trie.match(host, path) == (ranked[-1] if ranked else None)


@pytest.mark.parametrize("trie_nodes", [1_000, 6])
def test_verdicts_are_the_same_with_one_or_multiple_tries(
    spark, monkeypatch, trie_nodes
):
    monkeypatch.setattr(url_rules, "MAX_TRIE_NODES", trie_nodes)
    rule_lines = (
        "allow Example.com",
        "block example.com/ads",
        "allow example.com/ads/policy",
        "allow example.com/ads",
    )
    expected = {
        "https://A.EXAMPLE.com?q=/ads": ("a.example.com", "", "example.com", "allow"),
        "http://example.com/adserver#x": (
            "example.com",
            "/adserver",
            "example.com/ads",
            "block",
        ),
        "http://example.com/ads/policy/": (
            "example.com",
            "/ads/policy/",
            "example.com/ads/policy",
            "allow",
        ),
        "http://Éexample.com/\n": ("Éexample.com", "/\n", None, "block"),
        f"x://example.com{'/a' * 100_000}": (
            "example.com",
            "/a" * 100_000,
            "example.com",
            "allow",
        ),
        "example.com/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in expected], "url string"), "Verdict"
    )
    result_df = apply_url_rules(pages_df, map(Rule.parse, rule_lines), default="block")
    assert {
        row.url: row[1:]
        for row in result_df.select("url", "host", "path", "rule", "verdict").collect()
    } == expected


@pytest.mark.parametrize(
    "rule",
    [
        Rule("deny", "a"),
        Rule("block", ""),
        Rule("block", "a/b"),
        Rule("block", "a", "b"),
    ],
)
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError, match="allow or block"):
        RuleTrie().add(rule)
