import html
import random
import re
from collections import Counter

import pytest

from shelfwatch.llm.queries import page_texts
from shelfwatch.llm.templates import extract_text, find_templates
from shelfwatch.operators.joins import BROADCAST_ROWS_SETTING
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    prose,
    read_table_rows,
    with_conflicting_columns,
    with_invalid_bytes,
)
from tests.plain.markup import Page

# Synthetic (HTML, expected main text) pairs. Each page is the only one on its host.
SINGLE_PAGES = [
    (None, ""),
    ("", ""),
    ("just  text &amp; more", "just text & more"),
    ("<P>a<b>b</b> <i>c<p>d<br>e</div></p>f <  g", "ab c\nd\ne\nf < g"),
    (
        "<p title='a>b'>x&nbsp;&#65;&lt;p&gt;\n\t y</p><p> </p><!-- <p>no</p> -->",
        "x A<p> y",
    ),
    (
        "<title>t</title><style>p{}</style><script>'</p>'</script><p>kept</p><script>cut",
        "kept",
    ),
    (
        "<p>text<button>Like</button><i class='ad'>buy <i>it</i> now</i>.</p><a href='",
        "text.",
    ),
    (
        "<header><h1>Site</h1></header><nav>menu</nav><div id='cookieNotice'>we use</div><main>"
        "<article><header><h1>Title</h1></header><p>Body</p><aside>aside</aside><form>form</form>"
        "<ul><li><a href=x>source</a><li>two</ul><h2 id='comments-in-code'>Part</h2>"
        "<section class='comments'><article><p>a reader writes</p></article></section></article>"
        "<article><h3>teaser</h3></article></main><footer>footer</footer>",
        "Title\nBody\nsource\ntwo\nPart",
    ),
    (
        "<form><div class='has-sidebar'><div><a href=a>Home</a> | <a href=b>News</a></div>"
        "<div><h1>Title</h1><p>The whole story is here.</p></div><div>other</div></div></form>",
        "Title\nThe whole story is here.",
    ),
    ("<header><h1>The name of the site</h1></header><p>Short.</p>", "Short."),
    (
        "<div><p>Story</p><div><h3>2 Comments</h3><p>Agreed</p><p>Not so</p></div></div>",
        "Story",
    ),
    (
        "<div class='page with-sidebar'><p>Story</p><div class='sidebar no-gap'>links</div>",
        "Story",
    ),
    (
        "<div class='category-menu'>All</div><div class='post tag-cookies'><p>Recipe</p>",
        "Recipe",
    ),
    ("<div id='nav-layout'><nav>menu</nav><main><p>Story</p></main></div>", "Story"),
    (
        "<form><div>Search</div><article><p>The story</p><form>Vote</form></article>",
        "The story",
    ),
    ("<article><header><h2>Title</h2></header><p>Body</p></article>", "Title\nBody"),
    (
        "<pre><button>Copy</button>x = 1 <span class='comment'># one</span></pre>",
        "x = 1 # one",
    ),
    (
        "<div><a class='ad'><div>Buy</div><p>now</p></a><p>Story<b class=ad>Buy<p>End",
        "Story\nEnd",
    ),
    (
        "<div class=content-sidebar-wrap><article><h2>T</h2><p>Story</p></article></div>",
        "T\nStory",
    ),
    (
        "<div class='content-sidebar-wrap'><p>The story</p></div><div>©</div>",
        "The story\n©",
    ),
    (
        "<div class='wrap sidebar'><article><p>The story</p></article></div><p>©</p>",
        "The story",
    ),
    (
        "<h1>T</h1><p>Lead</p><div class='content-sidebar-wrap'><p>The story",
        "T\nLead\nThe story",
    ),
    (
        "<p>Story</p><div class=comments><p>A reader writes at far greater length</p>",
        "Story",
    ),
    (
        "<article><h1>T</h1><p>A long introduction</p><section id='social-impact'><p>One</section>"
        "<section id='related-work'><p>Two</section><div class='share-of-voice'>Three</div>"
        "<div id=cookies><h3>Cookies</h3><p>Four</div></article>",
        "T\nA long introduction\nOne\nTwo\nThree\nCookies\nFour",
    ),
    (
        "<main><h1>T</h1><p>A long introduction</p><div class='related-work'><h2>Past</h2>One</div>"
        "<section id='social-impact'>Two</section><div class='share-buttons'>Tell all</div></main>",
        "T\nA long introduction\nPast\nOne\nTwo",
    ),
    (
        "<p>closed at <span class=share-price>41</span> <i class=notice>today",
        "closed at 41 today",
    ),
    (
        "<table><tr class=header><td>Name<tr><td>Ann<tr class=footer><td>Sum",
        "Name\nAnn\nSum",
    ),
    ("<p>a broken � byte", "a broken � byte"),
    ("<div>" * 5000 + "deep" + "</div>" * 4000, "deep"),
    ("<p>line</p>" * 50_000, "\n".join(["line"] * 50_000)),
]


def make_pages_df(spark, rows):
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    return with_invalid_bytes(with_invalid_bytes(pages, "html"), "url")


def run_extraction(spark, rows):
    pages = make_pages_df(spark, rows)
    return extract_text(pages, find_templates(pages))


def assert_texts(spark, hosts):
    """Check the extracted text, given a list of (HTML, expected blocks) per synthetic host."""
    cases = [
        (host, *case) for host, host_cases in enumerate(hosts) for case in host_cases
    ]
    rows = [
        (i, f"http://h{host}.example/�", page)
        for i, (host, page, _) in enumerate(cases)
    ]
    expected = [(i, "\n".join(blocks)) for i, (_, _, blocks) in enumerate(cases)]
    assert collect_tuples(run_extraction(spark, rows), "page_id", "text") == expected


def filled(layout, *blocks):
    return layout.format(*blocks), blocks


def make_unmarked_page(page_id, paragraphs):
    """Build a synthetic page whose boilerplate is detectable only by repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class='x1'>Welcome to the site</div><div class='x2'>Offer number {page_id % 4}</div>"
        f"<div class='x3'>{body}<p>Thanks for reading</p>"
        f"<table><tr><td>Item {page_id}<td>Yes</table></div><div class='x4'>All rights reserved</div>"
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = page_texts(spark, sample_dir)
    assert collect_tuples(actual, "page_id", "url", "text", "n_chars") == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removes_repeated_subtrees_only_within_same_host(
    spark, setting, broadcast_rows
):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    articles = [
        [prose(i, 30), *["A much quoted passage"] * (i % 3 == 0)] for i in range(30)
    ]
    rows = [
        (i, f"https://A.example/{i}", make_unmarked_page(i, articles[i]))
        for i in range(30)
    ]
    rows.append((30, "https://b.example/", "<div class='x1'>Welcome to the site</div>"))
    expected = [
        "\n".join([*article, f"Item {i}", "Yes"]) for i, article in enumerate(articles)
    ]
    assert collect_tuples(
        run_extraction(spark, rows), "page_id", "text", "template_blocks"
    ) == [
        *((i, text, 4) for i, text in enumerate(expected)),
        (30, "Welcome to the site", 0),
    ]


def test_removes_rotating_ads_in_article_but_keeps_shared_paragraphs(spark):
    articles = [
        [prose(i, 30), *["A much quoted passage"] * (i % 3 == 0)] for i in range(30)
    ]
    rows = []
    for i, paragraphs in enumerate(articles):
        body = "".join(f"<div class=x1>{paragraph}</div>" for paragraph in paragraphs)
        rows.append(
            (
                i,
                "http://a.example/",
                f"<article>{body}<div class=x2>Offer {i % 5}</div>",
            )
        )
    expected = [(i, "\n".join(paragraphs)) for i, paragraphs in enumerate(articles)]
    assert collect_tuples(run_extraction(spark, rows), "page_id", "text") == expected


def test_duplicate_article_is_not_treated_as_template(spark):
    rows = [
        (i % 5, "http://a.example", f"<nav>{i}</nav><p>one story</p>") for i in range(9)
    ]
    assert collect_tuples(run_extraction(spark, rows), "text") == [("one story",)] * 9


def test_near_duplicate_pages_count_as_one_article(spark):
    paragraphs = [prose(-1, 40), prose(-2, 30)]
    two_div_layout = "<div class=a>{}</div><div class=b>{}</div>"

    def make_versions(layout):
        return [
            filled(layout, "Title", f"Updated at {hour}", *paragraphs)
            for hour in range(3)
        ]

    rewrite_layout = "<article><h1>{}</h1><p>{}</p><p>{}</p></article>"
    unrelated_pages = [
        filled(two_div_layout, prose(i, 40), prose(i + 500, 20)) for i in range(3, 100)
    ]
    assert_texts(
        spark,
        [
            make_versions("<article><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></article>"),
            make_versions("<h1>{}</h1><div>{}</div>" + two_div_layout)
            + unrelated_pages,
            [
                filled("<h1>{}</h1><p>{}<p>{}", f"Title {i}", *paragraphs)
                for i in range(4)
            ],
            [
                filled(rewrite_layout, "Title", paragraphs[0], prose(i, 32))
                for i in range(3, 9)
            ],
        ],
    )


def test_short_articles_in_long_template_count_as_distinct(spark):
    layout = (
        f"<div class=a><p>{prose(-1, 150)}</div><h1>{{}}</h1><div class=b><p>{{}}</div>"
    )
    assert_texts(
        spark, [[filled(layout, f"Title {i}", prose(i, 30)) for i in range(2, 8)]]
    )


def test_removes_dynamic_boilerplate_by_structure(spark):
    def make_page(i, article_layout, widget_layout):
        lengths = [300 if i == 0 else 12, 20, 8]
        widget_html = widget_layout.format(
            *(prose(100 * i + size, size) for size in lengths)
        )
        return filled(
            article_layout + widget_html, f"Title {i}", prose(i, 50), prose(i + 50, 40)
        )

    widgets = "<div id=disqus_thread>{}</div><div class=commentlist>{}</div><ins class=slot>{}</ins>"
    hosts = [
        ("<main><h1>{}</h1><p>{}</p><p>{}</p>", widgets),
        ("<h1>{}</h1><div class=text><p>{}</p><p>{}</p></div>", widgets),
        ("<h1>{}</h1><div class=first><p>{}</div><div class=second><p>{}</div>", ""),
        ("<main><h1>{}</h1><p>{}</p><div class=story-rest><p>{}</div>", widgets),
        ("<main><h1>{}</h1><p>{}</p><div class=listing><pre>{}</pre></div>", ""),
        ("<main><h1>{}</h1><p>{}</p><section id=related-work><p>{}</section>", ""),
        ("<main><h1>{}</h1><p>{}</p><section class=social-impact><p>{}</section>", ""),
        ("<article><h1>{}</h1><p>{}</p><div id=social-impact><p>{}</div>", ""),
        (
            "<main><h1>{}</h1><p>{}</p><table><td><b class=share-price>{}</b></table>",
            "",
        ),
        (
            "<main><h2>{}</h2><p>{}</p><p>{}</p>",
            "<div id=talk>{}</div><ol class=commentlist>{}",
        ),
        (
            "<article><h1>{}</h1><p>{}</p><div class=notes>{}</div>",
            "<div class=comments-area>{}",
        ),
    ]
    cases = [[make_page(i, *host) for i in range(6)] for host in hosts]
    assert_texts(spark, cases)


def test_templates_match_reference_subtree_counts_per_host(spark):
    rng = random.Random(0)
    rows = []
    counts = Counter()
    sizes = {"a": 2, "b": 12, "c": 200}
    for host, size in sizes.items():
        for _ in range(size):
            offers = "".join(
                f"<div class=x>Offer {rng.randrange(size)}</div>" for _ in range(2)
            )
            quotes = "".join(
                f"<p>Quote {i}</p>" for i in range(5) if rng.random() < i / 5
            )
            page = (
                f"<nav>{offers}</nav><main><p>{prose(len(rows), 40)}</p>{quotes}</main>"
            )
            rows += [(len(rows), f"http://{host}/", page)] * rng.randint(1, 2)
            elements = Page(page).root.descendants()
            counts.update({(host, element.tag, element.text()) for element in elements})
    expected = [
        (host, count)
        for (host, tag, _), count in counts.items()
        if count >= 3 and count > (0.6 if tag == "p" else 0.02) * sizes[host]
    ]
    assert collect_tuples(
        find_templates(make_pages_df(spark, rows)), "host", "articles"
    ) == sorted(expected)
    assert {host for host, _ in expected} == {"b", "c"}


def test_single_page_hosts_and_edge_case_pages(spark):
    rows = [
        (i, f"http://h{i}.example/", page) for i, (page, _) in enumerate(SINGLE_PAGES)
    ]
    rows_without_host = [
        (None, url, f"<p>same</p><p>{url}</p>") for url in (None, "a", "b", "c")
    ]
    actual = run_extraction(spark, rows + rows_without_host)
    assert collect_tuples(
        actual.dropna(subset="page_id"), "page_id", "text", "n_chars"
    ) == [(i, text, len(text)) for i, (_, text) in enumerate(SINGLE_PAGES)]
    assert actual.filter("page_id is null and startswith(text, 'same')").count() == 4


def test_empty_table(spark):
    assert run_extraction(spark, []).collect() == []
