import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import queries, wrappers
from modelyard.llm.dom import parse
from modelyard.llm.html_extraction import (
    apply_wrappers,
    extract_articles,
    induce_wrappers,
)
from modelyard.llm.main_text import extract_article_blocks
from modelyard.llm.wrappers import Slot, match_trees, merge_layouts
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_rows_equal, table


def run_extraction(spark, pages):
    return extract_articles(
        with_conflicting_columns(
            spark.createDataFrame(pages, "page_id long, url string, html string")
        )
    )


def make_page_without_markup_hints(n):
    """Return a synthetic page and its article text. No tag or class identifies the page's boilerplate."""
    blocks = [f"Title {n}", *(random_text(25, 10 * n + i) for i in range(1 + n % 3))]
    body = f"<h1>{blocks[0]}</h1><div>Printed on recycled pixels</div>" + "".join(
        f"<p>{block}" for block in blocks[1:]
    )
    banner = "<div><p>Closed on Sundays</p></div>" if n % 2 else ""
    page = f"<div>Welcome to our site</div>{banner}<div>{body}<p>Thanks for reading</div><div>{random_text(300, 999)}</div>"
    return page, " ".join(blocks)


def test_query_extracts_article_from_each_page(spark, folder):
    expected = []
    for page_id, url, page in table(folder, "pages").itertuples(index=False):
        article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
        text = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", article[1])).split())
            if article
            else ""
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_articles(spark, folder), expected)


def test_nodes_constant_within_host_are_removed_as_boilerplate(spark, either_plan):
    pages = [
        (n, f"http://Site.example/{n}", make_page_without_markup_hints(n)[0])
        for n in range(40)
    ]
    assert_rows_equal(
        run_extraction(spark, pages),
        [(n, url, make_page_without_markup_hints(n)[1]) for n, url, _ in pages],
    )
    assert "recycled pixels" in " ".join(extract_article_blocks(parse(pages[0][2])))


def test_detects_template_for_rare_layout_on_large_host(spark):
    pages = [
        (n, "//site.example/", f"<div><h1>Title {n}</h1><p>{random_text(9, n)}</div>")
        for n in range(2000)
    ]
    pages += [
        (-n, "//site.example/", f"<section><h2>Our gallery</h2><p>photo {n}</section>")
        for n in (1, 2)
    ]
    assert_rows_equal(
        run_extraction(spark, pages).filter("page_id < 0").select("text"),
        [("photo 1",), ("photo 2",)],
    )


@pytest.mark.parametrize(
    ("n_layouts", "n_boxes"), [(200, 1), (100, 30)], ids=["many siblings", "many slots"]
)
def test_detects_all_templates_on_host_with_many_layouts(spark, n_layouts, n_boxes):
    pages, expected = [], []
    for n in range(6 * n_layouts):
        class_suffix = "".join(chr(ord("k") + int(digit)) for digit in str(n // 6))
        boxes = "".join(f"<section><h2>Box {i}</h2></section>" for i in range(n_boxes))
        page, text = make_page_without_markup_hints(n)
        pages.append(
            (n, "//site.example/", f"<div class=x{class_suffix}>{page}{boxes}</div>")
        )
        expected.append((n, "//site.example/", text))
    mismatches = set(map(tuple, run_extraction(spark, pages).collect())) ^ set(expected)
    assert len({page_id for page_id, *_ in mismatches}) == 0


def test_wrappers_apply_to_later_crawl(spark):
    schema = "page_id long, url string, html string"
    earlier_crawl_df = spark.createDataFrame(
        [
            (n, "//site.example/", make_page_without_markup_hints(n)[0])
            for n in range(10)
        ],
        schema,
    )
    page, text = make_page_without_markup_hints(11)
    page = page.replace("</h1>", "</h1><pre>new</pre>")
    text = text.replace("Title 11", "Title 11 new")
    later_crawl_df = spark.createDataFrame(
        [(1, "//site.example/", page), (2, "//other.example/", "hi")], schema
    )
    assert_rows_equal(
        apply_wrappers(later_crawl_df, induce_wrappers(earlier_crawl_df)).select(
            "text"
        ),
        [(text,), ("hi",)],
    )


def test_duplicate_pages_and_shared_paragraphs_are_not_boilerplate(spark):
    articles_by_host = {
        "copies": [["T", "one"], ["T", "one"], ["T", "one"]],
        "edited": [["T", "one", "two"], ["T", "uno", "two"]],
        "quoting": [["A", "one", "quote"], ["B", "two", "quote"], ["C", "three"]],
    }
    pages, expected = [], []
    for host, articles in articles_by_host.items():
        for n, (title, *paragraphs) in enumerate(articles):
            pages.append(
                (
                    n,
                    f"//{host}/{n}",
                    f"<nav>{n}</nav><article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}",
                )
            )
            expected.append((n, f"//{host}/{n}", " ".join([title, *paragraphs])))
    assert_rows_equal(run_extraction(spark, pages), expected)


def test_pages_with_same_headline_are_duplicates_only_if_bodies_are_similar(
    spark, either_plan
):
    def make_page(blocks, extra_html="", container_tag="div"):
        return f"<{container_tag}><article><h1>Daily column</h1><p>{blocks[0]}<h2>{blocks[1]}</h2>{extra_html}</article>"

    cases = []
    notice = "<div>Printed on recycled pixels</div>"
    for n in range(6):
        unique_blocks = [random_text(30, n), f"Part {n}"]
        cases.append(("columns", make_page(unique_blocks, notice), unique_blocks))
        cases.append(
            (
                "columns",
                make_page(unique_blocks, "<pre>Printer edition</pre>", "section"),
                unique_blocks,
            )
        )
        # Synthetic edits: either one word differs, or each version drops words from the previous one and adds new ones.
        edited_blocks = [
            f"{random_text(15, 0)} edit{n} {random_text(15, 1)}",
            "Outlook",
        ]
        cases.append(
            ("edited", make_page(edited_blocks), ["Daily column", *edited_blocks])
        )
        drifted_blocks = [
            " ".join(random_text(200, 2).split()[10 * n : 40 + 11 * n]),
            "Outlook",
        ]
        cases.append(
            ("drifted", make_page(drifted_blocks), ["Daily column", *drifted_blocks])
        )
    pages = [(n, f"//{host}/", markup) for n, (host, markup, _) in enumerate(cases)]
    expected = {
        (n, f"//{host}/", " ".join(blocks)) for n, (host, _, blocks) in enumerate(cases)
    }
    mismatches = set(map(tuple, run_extraction(spark, pages).collect())) ^ expected
    assert len({page_id for page_id, *_ in mismatches}) == 0


def test_edge_cases(spark):
    paragraphs = [random_text(10, n) for n in range(5000)]
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (None, None, "plain text", "plain text"),
        (None, None, "plain text", "plain text"),
        (4, "http://a.example/deep", "<div>" * 5000 + "deep<p>down", "deep down"),
        (
            5,
            "http://a.example/wide",
            "".join(f"<section><p>{text}</p></section>" for text in paragraphs),
            " ".join(paragraphs),
        ),
        (6, "http://a.example/menu", "<nav>only a menu</nav>", ""),
    ]
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert_rows_equal(run_extraction(spark, [case[:3] for case in cases]), expected)
    assert run_extraction(spark, []).count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#233; <b>bo</b>ld\n x<br>y &lt;p&gt;",
            "a & b é bold x y <p>",
        ),
        (
            "<title>t</title><script>'<p>x</p>'</script><style>p{}</style><!-- c --><p hidden>h</p><p>kept",
            "kept",
        ),
        (
            "<header>site</header><article><header><h1>Head</h1></header><p>body<footer>tags</footer></article>",
            "Head body",
        ),
        (
            "<main><p>body</p><form><p>sign up</form><div class='cookieNotice'>ok?</div><aside>more</aside></main>",
            "body",
        ),
        (
            "<div class='has-sidebar'><p>body</p><section id=comments><article>long opinion</article></section></div>",
            "body",
        ),
        (
            "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul><p>see <a href=/c>this page</a>",
            "see this page",
        ),
        (
            "<div><div>teaser</div><div><h1>Head</h1><div><p>the first part<p>the second</div></div></div>",
            "Head the first part the second",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></article>",
            "one two a b c",
        ),
        pytest.param(
            f"<p>&#{'0' * 5000}65; &#{'9' * 5000};",
            "A \N{REPLACEMENT CHARACTER}",
            id="endless references",
        ),
        ("<p>1 < 2 at AT&T", "1 < 2 at AT&T"),
        ("<p>cut off <a href='/x", "cut off"),
        ("<p>shown<!-- never closed <p>hidden", "shown"),
        (
            "<form><nav>menu</nav><h1>Head</h1><p>all in a form</form>",
            "Head all in a form",
        ),
    ],
)
def test_extracts_article_without_wrapper(page, text):
    assert " ".join(extract_article_blocks(parse(page))) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <h1> </h2> <b> <svg> </svg> <![x <! < & x".split()
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        block == block.strip() != ""
        for block in extract_article_blocks(parse("".join(fragments)))
    )


def test_tree_matching_preserves_sibling_order():
    left = Slot("r", [Slot("a", [Slot("x"), Slot("y")]), Slot("b"), Slot("c")])
    right = Slot("r", [Slot("b"), Slot("a", [Slot("y")]), Slot("c")])
    assert sorted(slot.label for slot, _ in match_trees(left, right)) == [
        "a",
        "c",
        "r",
        "y",
    ]


FOREST_STRATEGY = st.recursive(
    st.just([]),
    lambda children: st.lists(
        st.builds(Slot, st.sampled_from("ab"), children), max_size=6
    ),
)


def max_tree_match_size(left, right):
    dp = [[0] * (len(right.children) + 1) for _ in range(len(left.children) + 1)]
    for i, a in enumerate(left.children):
        for j, b in enumerate(right.children):
            dp[i + 1][j + 1] = max(
                dp[i][j + 1], dp[i + 1][j], dp[i][j] + max_tree_match_size(a, b)
            )
    return 1 + dp[-1][-1] if left.label == right.label else 0


@given(FOREST_STRATEGY, FOREST_STRATEGY)
def test_tree_matching_is_optimal_regardless_of_memory_limits(
    left_children, right_children
):
    left = Slot("html", left_children)
    right = Slot("html", right_children)
    pairs = match_trees(left, right)
    assert len(pairs) == max_tree_match_size(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(wrappers, "_HELD_CELLS", 1)
        patch.setattr(wrappers, "_HELD_MATCHES", 1)
        assert match_trees(left, right) == pairs
    merged = Slot.from_json(merge_layouts([left.to_json(), right.to_json()]))
    assert all(
        len(match_trees(merged, layout)) == len(list(layout.walk()))
        for layout in (left, right)
    )


def test_wide_and_deep_layouts_fully_match_merged_wrapper():
    pages = [
        "<section><p>x</section>" * 3000,
        "<div>" * 500 + "x",
        "<div>" * 126 + "<p>x",
        "<div>" * 126 + "<h2>x",
    ]
    layouts = [Slot.of(parse(page)) for page in pages]
    merged = Slot.from_json(merge_layouts(layout.to_json() for layout in layouts))
    assert [len(match_trees(merged, layout)) for layout in layouts] == [
        len(list(layout.walk())) for layout in layouts
    ]
