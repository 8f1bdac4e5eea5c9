"""Test main text extraction on pages with known articles, and the suffix array against brute force."""

import html
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.llm import queries
from loadbay.llm.html_blocks import html_blocks
from loadbay.llm.main_text import (
    article_blocks,
    extract_main_text,
    find_repeated_blocks,
)
from loadbay.llm.suffix_array import RepeatedSubstrings, suffix_array
from loadbay.session import local_frame
from tests.helpers import collect_rows
from tests.llm.corpus import prose, with_conflicting_columns


def extract_page_texts(pages: list[str]) -> list[str]:
    parsed = list(map(html_blocks, pages))
    articles = map(article_blocks, parsed, find_repeated_blocks(parsed, 8))
    return ["\n".join(block.text for block in blocks) for blocks in articles]


def story(seed: int) -> list[str]:
    return [prose(10 * seed + i, 30) for i in range(3)]


def make_unlabelled_page(page_no: int, paragraphs: list[str]) -> str:
    """Build a page with a rotating teaser, a numbered footer and no semantic markup identifying the article."""
    return (
        f"<div class=a>Start</div><div class=b>{prose(-1, 25)}</div><div class=c>{prose(-2 - page_no % 3, 12)}</div>"
        f"<div class=d><p>{'<p>'.join(paragraphs)}</div><div class=e>{prose(-9, 20)} {page_no}</div>"
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        local_frame(spark, rows, "page_id bigint, url string, html string")
    )


@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffixes_are_sorted(tokens):
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(-1, 3)), min_size=1, max_size=50),
    st.integers(1, 4),
)
def test_repeats_are_counted_by_distinct_pages(token_page_pairs, ngram_size):
    tokens, pages = zip(*token_page_pairs)
    starts = range(len(tokens) - ngram_size + 1)
    expected = [0] * len(tokens)
    for start in starts:
        matches = [
            other
            for other in starts
            if tokens[other : other + ngram_size] == tokens[start : start + ngram_size]
        ]
        for i in range(start, start + ngram_size * (len(matches) > 1)):
            expected[i] = max(
                expected[i], len({pages[other] for other in matches} - {-1})
            )
    assert (
        RepeatedSubstrings(np.array(tokens), ngram_size)
        .spread(np.array(pages))
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "plain &amp; simple &#233;&#x41;&nbsp;&lt;p&gt; a < b",
            "plain & simple éA <p> a < b",
        ),
        (
            "<p> one\n\t<b>tw</b>o <a href='>'>3</a><br>four<P>five</p>six",
            "one two 3\nfour\nfive\nsix",
        ),
        (
            "<title>t</title><script>'</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><p>yes<script>open",
            "yes",
        ),
        (
            "<nav>a</nav><header>b</header><p>c<span class=ad>d</span></p><aside>e</aside><footer>f",
            "c",
        ),
        (
            "<div class='page has-sidebar'><p>a</p><div id=userComments><article>b</article></div></div>",
            "a",
        ),
        (
            "<form><p>a<main><p>b<form>c</form><p hidden>d<p style='display: none'>e</main></form>",
            "b",
        ),
        (
            "<p>a</p><article><header><h1>b</h1>c</header><ul><li>d<li><a href=x>e</a></ul></article>",
            "b\nd",
        ),
        (
            "<div>a</div><div><h1>b</h1><div><p>long story<p>c</div></div><div><p>d</div>",
            "b\nlong story\nc",
        ),
        (
            "<div><h1>a</h1><p>story</div>"
            + "<div class=x><h4>Ann</h4><p>nice</div>" * 9,
            "a\nstory",
        ),
        (
            "<div class=header><h1>a</h1></div><div class=post-header><h1>b</h1></div><p>story",
            "b\nstory",
        ),
        ("<nav><a href=x>Home</a></nav>", ""),
    ],
)
def test_extracts_single_page_using_markup(page, text):
    assert extract_page_texts([page]) == [text]


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"<>/=\"' a&#;9", "<p>", "<h1>", "<b>", "</", "<article>"])
        ),
        max_size=4,
    )
)
def test_handles_malformed_html(pages):
    assert len(extract_page_texts(["".join(parts) for parts in pages])) == len(pages)


@pytest.mark.parametrize("unit", ["<div>", "<a b='", "<b>", "</b>", "<!--", "&#1", "1"])
def test_highly_repetitive_input_takes_linear_time(unit):
    assert extract_page_texts(["kept<p>&#" + unit * 100_000] * 2)[0].startswith("kept")


def test_removes_repeated_template_without_semantic_markup():
    articles = [story(seed) for seed in range(1, 13)]
    assert extract_page_texts(
        [make_unlabelled_page(*page) for page in enumerate(articles)]
    ) == list(map("\n".join, articles))


def test_duplicates_and_quoted_passages_are_not_boilerplate():
    articles = [
        story(seed) + [prose(-20, 60)] * (seed % 3 == 0) for seed in range(3, 15)
    ]
    articles += [story(3)] * 3 + [
        [*story(4)[:2], f"{story(4)[2]} v{version}"] for version in range(20)
    ]
    assert extract_page_texts(
        [make_unlabelled_page(*page) for page in enumerate(articles)]
    ) == list(map("\n".join, articles))


def test_removes_boilerplate_at_end_of_every_article():
    pages = [
        f"<article><p>{'<p>'.join(story(seed))}<p>{prose(-5, 15)}</article>"
        for seed in range(1, 11)
    ]
    assert extract_page_texts(pages) == [
        "\n".join(story(seed)) for seed in range(1, 11)
    ]


def test_handles_edge_case_rows_and_sharded_host(spark, no_broadcasts):
    long_text = prose(7, 50_000)
    rows = [
        (
            n,
            f"http://Big.example/{n}",
            make_unlabelled_page(n, story(n)),
            "\n".join(story(n)),
        )
        for n in range(1, 121)
    ]
    rows += [
        (201, None, "<p>a</p>", "a"),
        (202, "x", "<p>a</p>", "a"),
        (None, "http://a/", None, ""),
    ]
    rows += [
        (203, "http://a/", "", ""),
        *[(204, "http://b/", f"<p>{long_text}", long_text)] * 2,
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [row[:3] for row in rows]), shard_bytes=50_000
    )
    expected_df = make_pages_df(
        spark, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert collect_rows(result_df.select("page_id", "url", "text")) == collect_rows(
        expected_df.select("page_id", "url", "html")
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize("shard_bytes", [400_000, 2 << 20, 1 << 30])
def test_detects_host_wide_boilerplate_with_large_pages_and_rare_template(
    spark, shard_bytes
):
    script = f"<script>{'x' * 500_000}</script>"
    notice = prose(-5, 15)
    pages = [
        f"<article><p>{story(n)[0]}<p>{notice}<p>{'<p>'.join(story(n)[1:])}</article>"
        for n in range(1, 19)
    ]
    pages += [
        f"<div class=a>{prose(-1, 25)}</div><div class=b><p>{'<p>'.join(story(n))}</div>"
        for n in (19, 20)
    ]
    rows = [
        (n, f"http://heavy.example/{n}", script + page)
        for n, page in enumerate(pages, 1)
    ]
    result = extract_main_text(
        make_pages_df(spark, rows), shard_bytes=shard_bytes
    ).collect()
    assert {row.page_id: row.text for row in result} == {
        n: "\n".join(story(n)) for n in range(1, 21)
    }


@pytest.mark.parametrize(("min_run", "shard_bytes"), [(8, 300), (3, 2500), (1, 2500)])
def test_sharded_extraction_matches_single_suffix_array_per_host(
    spark, min_run, shard_bytes
):
    rng = random.Random(min_run)
    rows = []
    expected = {}

    def make_block() -> str:
        tag = rng.choice(["p", "p", "h1", "nav", "article", "div class=a", "b"])
        seeds = [
            rng.randrange(rng.choice([2, 6, 10**6])) for _ in range(rng.randint(1, 2))
        ]
        return f"<{tag}>{' '.join(prose(seed, rng.choice([2, 9, 20])) for seed in seeds)}</{tag.split()[0]}>"

    for host in range(40):
        header, footer = make_block(), make_block()
        pages = [
            header + "".join(make_block() for _ in range(rng.randrange(5))) + footer
            for _ in range(rng.randint(1, 25))
        ]
        pages += [
            rng.choice(pages) + rng.choice(["", f"<nav>{prose(n, 9)}</nav>"])
            for n in range(host % 9)
        ]
        pages += [""] * (host % 3)
        parsed = list(map(html_blocks, pages))
        for page, blocks, repeated in zip(
            pages, parsed, find_repeated_blocks(parsed, min_run)
        ):
            text = "\n".join(block.text for block in article_blocks(blocks, repeated))
            expected[len(rows)] = text, sum(
                len(block.text)
                for block, is_repeated in zip(blocks, repeated)
                if is_repeated
            )
            rows.append((len(rows), f"http://h{host}.example/", page))
    result = extract_main_text(
        make_pages_df(spark, rows), min_run, shard_bytes
    ).collect()
    assert sorted(
        (row.page_id, (row.text, row.repeated_chars)) for row in result
    ) == list(expected.items())


@pytest.mark.parametrize("shard_bytes", [700, 6000])
def test_sharding_preserves_results_for_nulls_duplicates_and_near_duplicates(
    spark, shard_bytes
):
    rows = [
        (n, f"http://a.example/{n}", make_unlabelled_page(n, story(n)))
        for n in range(1, 16)
    ]
    rows += [
        (n, f"http://a.example/{n}", rows[0][2] + f"<nav>{prose(n, 9)}</nav>")
        for n in range(20, 36)
    ]
    rows += [*rows[:4], (None, *rows[4][1:]), (5, None, rows[5][2]), (None, None, None)]
    rows += [
        (n, f"http://{host}.example/", page)
        for n in range(6)
        for host in "ab"
        for page in (None, "")
    ]
    rows += [(n, "http://c.example/", f"<p>{prose(n, 200)}") for n in range(6)]
    pages_df = make_pages_df(spark, rows)
    unsharded = collect_rows(extract_main_text(pages_df))
    assert (
        unsharded.total() == len(rows)
        and collect_rows(extract_main_text(pages_df, shard_bytes=shard_bytes))
        == unsharded
    )


def test_invalid_utf8_is_preserved_in_urls_and_replaced_in_text(spark):
    # The invalid bytes are synthetic test data.
    rows = [
        (1, b"http://a.example/\xff", b"<p>a\xff"),
        (2, b"http://\xfe/", b"<p>b"),
        (None, None, None),
    ]
    pages_df = local_frame(spark, rows, "page_id bigint, url binary, html binary")
    result_df = extract_main_text(pages_df).select(
        "page_id", F.col("url").cast("binary"), "text"
    )
    assert collect_rows(result_df) == {
        (*row[:2], text): 1
        for row, text in zip(rows, ["a\N{REPLACEMENT CHARACTER}", "b", ""])
    }


@pytest.fixture
def shuffled_bytes(spark, configure, monkeypatch):
    """Return a function that measures shuffle bytes written to extract one host, including pre-checkpoint exchanges."""
    configure("spark.sql.adaptive.enabled", "false")
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def sum_shuffle_bytes(plan) -> int:
        node_bytes = (
            plan.metrics().apply("shuffleBytesWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    def measure(pages: list[str], shard_bytes: int) -> int:
        checkpointed_dfs.clear()
        pages_df = make_pages_df(
            spark, [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
        )
        result_df = extract_main_text(pages_df.coalesce(2), shard_bytes=shard_bytes)
        assert len(result_df.collect()) == len(pages)
        return sum(
            sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
            for df in [*checkpointed_dfs, result_df]
        )

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return measure


def test_shared_passage_ngrams_are_not_reshuffled_in_every_stage(shuffled_bytes):
    num_words, hash_bytes = 3000, 8
    pages = [f"<p>{prose(n // 2, num_words)}<p>edition {n}" for n in range(60)]
    assert shuffled_bytes(pages, 150_000) < 3 * hash_bytes * num_words * len(pages)


def test_small_host_does_not_shuffle_scripts_or_template_per_page(shuffled_bytes):
    scripts = [prose(n, 500) for n in range(1, 61)]
    template = prose(0, 500)
    pages = [
        f"<script>{script}</script><div>{template}</div><p>{n}"
        for n, script in enumerate(scripts)
    ]
    assert shuffled_bytes(pages, 2 << 20) < 3 * len(template)


def test_sharding_unique_text_adds_under_one_shuffle_byte_per_word(shuffled_bytes):
    num_words = 10_000
    pages = [
        f"<p>{' '.join(map(str, random.Random(n).choices(range(1000), k=num_words)))}"
        for n in range(60)
    ]
    assert shuffled_bytes(pages, 700_000) - shuffled_bytes(
        pages, 1 << 30
    ) < num_words * len(pages)


def marked_article(page: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_extracts_exact_article_text_from_corpus(spark, data_root, scale):
    pages = pq.read_table(data_root / scale / "pages.parquet").to_pylist()
    rows = queries.page_main_texts(spark, str(data_root / scale)).collect()
    assert {row.page_id: row.text for row in rows} == {
        page["page_id"]: marked_article(page["html"]) for page in pages
    }
    assert all(row.n_chars == len(row.text) for row in rows)


def test_extracts_host_articles_without_semantic_markup(data_root):
    pages_by_host = defaultdict(list)
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        pages_by_host[page["url"].split("/")[2]].append(page["html"])
    pages = max(pages_by_host.values(), key=len)

    def strip_semantic_markup(page: str) -> str:
        page = re.sub(
            "<(nav|article|footer|h1)>",
            lambda tag: f"<div class=x{tag[1][::-1]}>",
            page,
        )
        return re.sub(
            "</(nav|article|footer|h1)>",
            "</div>",
            re.sub('"ad"| href="[^"]*"', " x", page),
        )

    assert extract_page_texts(list(map(strip_semantic_markup, pages))) == list(
        map(marked_article, pages)
    )
