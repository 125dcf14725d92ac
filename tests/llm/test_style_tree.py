"""Test main-text extraction on synthetic sites with known article content."""

import html
import math
import re
import time

import pytest

from orderloom.llm import queries
from orderloom.llm.html_outline import Outline
from orderloom.llm.style_tree import extract_main_text, page_features, site_style_tree
from tests.llm.corpus import generate_text, read_rows, table, with_conflicting_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def create_pages_df(spark, html_pages, hosts=None):
    hosts = hosts or ["site.test"] * len(html_pages)
    return table(
        spark,
        [(i, f"https://{hosts[i]}/{i}", markup) for i, markup in enumerate(html_pages)],
        PAGES_SCHEMA,
    )


def collect_main_texts(pages_df):
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def make_page_without_markup_hints(page_id):
    """Build a page with more boilerplate than article text and no markup that distinguishes the two."""
    return f"""<body><div class=k1><a href=/a>Home</a> <a href=/b>{generate_text(page_id + 500, 2)}</a></div>
        <div class=w><div class=left><p>{generate_text("about", 150)}<p>Visitors: {page_id * 37}</div>
        <div class=t><h1>{generate_text(page_id, 4)}</h1></div>
        <div class=x id=item-{page_id}><p>{generate_text(page_id + 100, 30)}<div class=q>{generate_text("offer", 12)}</div>
        <p>The same closing line.</p><ul><li>{generate_text(page_id + 200, 3)}<li>{generate_text(page_id + 300, 3)}</ul></div></div>
        <div class=z>{generate_text(page_id % 2 + 900, 20)}</div>"""


def test_entropy_removes_unmarked_boilerplate_per_site(spark):
    actual = collect_main_texts(
        create_pages_df(
            spark,
            [make_page_without_markup_hints(page_id) for page_id in range(21)],
            ["site.test"] * 20 + ["other.test"],
        )
    )
    for page_id, text in enumerate(actual[:20]):
        items = [generate_text(page_id + 200, 3), generate_text(page_id + 300, 3)]
        assert text.split("\n") == [
            generate_text(page_id, 4),
            generate_text(page_id + 100, 30),
            "The same closing line.",
            *items,
        ]
    assert generate_text("about", 150) in actual[20]


@pytest.mark.parametrize(
    ("template", "paragraph"),
    [
        (
            "<div>{menu}</div><div><div>{notice}</div><div>{article}</div></div><div>{notice}</div>",
            "<p>{}",
        ),
        (
            "<table><tr><td>{notice}<tr><td>{menu}<td>{article}<td>{notice}</table>",
            "{}<br><br>",
        ),
        ("<div><div>{notice}</div>{article}</div>", "<div>{}</div>"),
        ("<p>{menu}</p>{article}", "<p>{}</p>"),
    ],
    ids=["boxes", "table", "boxes_as_paragraphs", "flat"],
)
def test_blocks_without_class_or_id_are_distinguished_by_position_and_links(
    spark, template, paragraph
):
    articles = [
        [generate_text(f"{page_id} {i}", 1 + 37 * i % 50) for i in range(1 + page_id)]
        for page_id in range(10)
    ]
    boilerplate = {
        "menu": "<a href=/a>Front page</a> | <a href=/b>Archive</a>",
        "notice": generate_text("notice", 80),
    }
    html_pages = [
        template.format(article="".join(map(paragraph.format, article)), **boilerplate)
        for article in articles
    ]
    assert collect_main_texts(create_pages_df(spark, html_pages)) == list(
        map("\n".join, articles)
    )


def test_prefers_main_content_over_teaser_in_article_tag(spark):
    articles = [generate_text(page_id, 120) for page_id in range(10)]
    html_pages = [
        f"<article>{generate_text(page_id + 50, 6)}</article><div>{article}</div>"
        for page_id, article in enumerate(articles)
    ]
    assert collect_main_texts(create_pages_df(spark, html_pages)) == articles


def test_removes_unmarked_footer_after_many_similar_siblings(spark):
    articles = [
        [generate_text(f"{page_id} {i}", 30) for i in range(7 + 2 * page_id)]
        for page_id in range(10)
    ]
    html_pages = [
        "".join(map("<div>{}</div>".format, [*article, generate_text("footer", 20)]))
        for article in articles
    ]
    assert collect_main_texts(create_pages_df(spark, html_pages)) == list(
        map("\n".join, articles)
    )


def test_importance_scores_match_hand_computed_entropies(spark):
    bodies = ["<p>same<p>left", "<p>same<p>over", "<h2>next<p>text", "<h2>last<p>word"]
    tree_df = site_style_tree(
        page_features(create_pages_df(spark, [f"<div>{body}</div>" for body in bodies]))
    )
    entropy = math.log(2) / math.log(4)
    assert_rows(
        tree_df.drop("site", "node"),
        [(4, 0.0, 0.0, 0.0), (4, entropy, 1 - entropy * 8 / 32, 8.0)],
    )


def test_list_in_duplicate_pages_is_not_treated_as_boilerplate(spark):
    duplicate_pages = [
        f"<nav>{generate_text(i, 3)}</nav><div><p>Copied<ul><li>An item</ul></div>"
        for i in range(20)
    ]
    actual = collect_main_texts(
        create_pages_df(
            spark,
            duplicate_pages
            + [f"<div><p>{generate_text(i, 50)}</div>" for i in range(10)],
        )
    )
    assert actual[:20] == ["Copied\nAn item"] * 20


def test_single_page_hosts_fall_back_to_markup_hints(spark):
    cases = {
        "<header>Site</header><nav>Menu</nav><main><article><header><h1>Title</h1></header><p>One <b>two</b>three"
        "<span class=ad>Buy <span>now</span>!</span>.<div class='shareBar'>Share</div><form>Mail <input></form>"
        "<article>A nested remark</article><footer>Tags</footer></article><section id=comments><article>"
        f"{generate_text(1, 99)}</article></section></main><aside>Side</aside>": "Title\nOne twothree.",
        "<form><div class='has-sidebar'><article><p>Wrapped</article></div></form>": "Wrapped",
        "<title>T</title><script>a='<p>no'</script><style>p{}</style><p title='a>b'>x &lt; y &amp;amp; 1 < 2&#33;"
        "<!-- <p>no --> \n\t z<br>next<p hidden>no<p style='display: none'>no<P>last</P>": (
            "x < y &amp; 1 < 2! z\nnext\nlast"
        ),
        "<article><pre><span class=comment># note</span>\n  code</pre><table><tr><td>a<td>b<tr><td>c</table>": (
            "# note code\na\nb\nc"
        ),
        "<nav>Menu</nav><article></article><div>Stray</div>": "Stray",
        "<div class=c4ad21><p>A generated name</div><div id=ad2>An advert</div>": "A generated name",
        "plain text": "plain text",
    }
    assert collect_main_texts(
        create_pages_df(spark, list(cases), [f"{i}.test" for i in range(len(cases))])
    ) == list(cases.values())


def test_query_extracts_articles_from_sample_data(spark, sample_folder):
    expected = []
    for page in read_rows(sample_folder, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.main_text(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</div>", "<a ", "<a b='", "<!--", "<", "<b hidden>", "<p><i></li>", "&"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    Outline(piece * 60_000, 1)
    assert time.process_time() - start < 10


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None, ""),
        (None, "nowhere", "<p>No host 😀", "No host 😀"),
        (2, "http://a.test/", "", ""),
        (3, "http://b.test/", "<div><p>Twice</p></div>", "Twice"),
        (3, "http://b.test/", "<div><p>Twice</p></div>", "Twice"),
        (4, "http://c.test/", f"{'<div>' * 3000}{long_text}", long_text),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    result_df = extract_main_text(pages_df, keep=("page_id", "kept", "a.b"))
    assert_rows(
        result_df, [(row[0], "mine", "mine", row[3], len(row[3])) for row in rows]
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0
