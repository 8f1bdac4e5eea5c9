"""Tests for URL rule matching against a linear scan and a SQL reference."""

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadbay.llm import queries
from loadbay.llm.url_rules import ALLOW, BLOCK, RuleTrie, UrlRule, apply_url_rules
from loadbay.session import local_frame
from tests.compare import to_row_multiset
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import with_conflicting_columns

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.text("/ab", max_size=5)


@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=30
    ),
    HOSTS,
    PATHS,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).best_rule(host, path) == max(
        matches, key=lambda rule: rule.precedence, default=None
    )


def test_block_rule_takes_precedence_on_tie():
    rules = [
        UrlRule(ALLOW, "a", "/"),
        UrlRule(BLOCK, "A", "/"),
        UrlRule(ALLOW, "a", "/"),
    ]
    assert RuleTrie(rules).best_rule("a", "/").verdict == BLOCK


def test_rejects_rule_list_too_large_to_broadcast():
    with pytest.raises(ValueError, match="broadcast"):
        RuleTrie((UrlRule(BLOCK, f"{i}.example") for i in range(100)), max_bytes=10_000)


def test_applies_rules_to_edge_case_urls(spark):
    long_path = "/en/" + "x/" * 100_000
    cases = [
        (
            1,
            "HTTP://Www.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (3, "http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        (4, "http://example.com/de", "example.com", "/de", None, ALLOW),
        (5, "http://example.net?/en/", "example.net", "", None, ALLOW),
        (6, "a/b://É.org/fr/\n://net/#x", "É.org", "/fr/\n://net/", "org/fr/", ALLOW),
        (7, "example.net/en/", "", "", None, ALLOW),
        (
            8,
            f"://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        (None, None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        local_frame(
            spark, [case[:2] for case in cases] * 2, "page_id bigint, url string"
        )
    )
    trie = RuleTrie(queries.URL_RULES)
    assert collect_rows(apply_url_rules(pages_df, trie)) == {
        (page_id, *expected): 2 for page_id, _, *expected in cases
    }
    assert (
        apply_url_rules(pages_df.where("page_id = 4"), trie, default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
    assert apply_url_rules(pages_df.limit(0), trie).collect() == []


def test_corpus_verdicts_match_sql_without_shuffle(spark, data_root):
    verdicts_df = queries.url_verdicts(spark, str(data_root / "sf0.1"))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{data_root / 'sf0.1' / 'pages.parquet'}'"
        )
        assert collect_rows(verdicts_df) == to_row_multiset(
            connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
        )
    assert "Exchange" not in get_physical_plan(verdicts_df)
