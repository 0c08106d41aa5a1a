from playmart.llm.queries import URL_RULES
from playmart.llm.url_filter import UrlRule, UrlVocabulary, classify_urls
from tests.llm.support import to_sorted_tuples, table, with_conflicting_columns

# Synthetic URLs and their expected results: (url, host, path, rule, verdict).
CASES = [
    (
        "http://A.Example.NET/en/x?q=1#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://example.com/de/\n1", "example.com", "/de/\n1", "example.com/de/", "block"),
    ("x://É.org/a://b.net/", "É.org", "/a://b.net/", None, "allow"),
    ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
    ("http://CASINO7.org/en/", "casino7.org", "/en/", None, "block"),
    ("http://a.org/%63asino", "a.org", "/%63asino", None, "block"),
    (
        "http://sussex.org/alphabet-specialist",
        "sussex.org",
        "/alphabet-specialist",
        None,
        "allow",
    ),
    ("http://a.org/bets/bets/bets", "a.org", "/bets/bets/bets", None, "allow"),
    ("http://free.org/?q=bets", "free.org", "/", None, "block"),
    ("http://free.org/live", "free.org", "/live", None, "allow"),
    (
        "http://a.org/" + "a/" * 50_000 + "xxx",
        "a.org",
        "/" + "a/" * 50_000 + "xxx",
        None,
        "block",
    ),
    ("example.net/casino", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_over_term_matching(spark):
    pages = with_conflicting_columns(
        table(spark, "url STRING", [case[:1] for case in CASES])
    )
    actual = (
        classify_urls(pages, URL_RULES)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(CASES)


def test_overlapping_terms_are_each_counted(spark):
    vocabulary = UrlVocabulary(frozenset({"ab-cd"}), {"ab": 0.25, "cd": 2.0, "b": 9.0})
    actual = classify_urls(
        table(spark, "url STRING", [("ab-cd/ab",)]), vocabulary=vocabulary
    ).first()
    assert actual.terms == (["ab-cd"], ["ab", "cd"], 4, 2.25)


def test_block_rule_wins_ties_and_empty_vocabulary_blocks_nothing(spark):
    rules = [UrlRule("a.org", "/", "allow"), UrlRule("a.org", "/", "block")]
    pages = table(spark, "url STRING", [("x://a.org/",), ("x://casino/",)])
    actual = (
        classify_urls(pages, rules, UrlVocabulary(frozenset(), {}))
        .select("host", "verdict")
        .collect()
    )
    assert sorted(actual) == [("a.org", "block"), ("casino", "allow")]
