"""Test that HTML extraction returns the full article without boilerplate across synthetic page layouts."""

import math

import pytest

from tests.llm.corpora import random_text
from tests.llm.layouts import SiteLayout
from tests.support import row_multiset, create_df, table_to_tuples
from tierflow.llm.html_extraction import composite_density, extract_pages
from tierflow.llm.html_tree import Node

PARAGRAPHS = [random_text(1, 70), "Short.", random_text(2, 90), random_text(3, 50)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n".join(["Title", *PARAGRAPHS])
MENU = (
    f"<ul>{''.join(f'<li><a href=/{i}>{random_text(i, 2)}</a>' for i in range(8))}</ul>"
)
COMMENTS = "".join(
    f"<div><a href=/u>reader</a> <span>today</span><p>{random_text(i, 25)}</p></div>"
    for i in range(3)
)

CASES = {
    "semantic": (
        f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <body><header><h1>Site</h1></header><nav>{MENU}</nav><div class="top-ad">{random_text(4, 300)}</div><main><article>
        <header><h1>Title</h1></header>{BODY}<aside>{random_text(5, 40)}</aside><form>Sign up <input></form>
        <section id=comments><article>{random_text(6, 500)}</article></section></article></main><footer>&copy;</footer>""",
        ARTICLE,
    ),
    "unlabelled": (
        f"""<div class=x1>{MENU}</div><div class=x2>{random_text(7, 20)} <a href=/>Accept</a></div><div class=x3>
        <div class=x4><h1>Title</h1>{BODY}<div class=x5>{MENU}</div></div><div class=x6><h3>More</h3>{MENU}</div>
        <div class=x7>{COMMENTS}</div></div><div class=x8>{random_text(8, 12)}</div>""",
        ARTICLE,
    ),
    "short article, long comments": (
        f"""<title>A title | Site</title><div>{MENU}</div><div class=x1><h2>A title</h2><div class=x2><p>{random_text(1, 30)}
        <div><a href=/>Buy now</a></div></div></div><div class=x3>{f"<div><p>{random_text(2, 25)}</div>" * 2}</div>""",
        f"A title\n{random_text(1, 30)}",
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td><h1>Title</h1>{'<br><br>'.join(PARAGRAPHS)}<tr><td>{random_text(8, 9)}</table>",
        ARTICLE,
    ),
    "split article": (
        f"""<div>{MENU}</div><div><h1>Title</h1><div class=part>{BODY}</div><div class=x><a href=/>Buy now</a></div>
        <div class=part><p>The end.</p></div></div>""",
        f"{ARTICLE}\nThe end.",
    ),
    "wrapped in a form": (
        f"<form><div class=has-sidebar><div>{MENU}</div><div><h1>Title</h1>{BODY}</div>",
        ARTICLE,
    ),
    "misleading classes": (
        f"<title>Title</title><div class=with-sidebar><div class=post-header><h2>Title</h2></div><div>{BODY}</div>",
        ARTICLE,
    ),
    "comments within the article": (
        f"<article><h1>Title</h1>{BODY}<div><h3>Replies</h3>{COMMENTS}</div>",
        ARTICLE,
    ),
    "one comment": (
        f"<article><h1>Title</h1>{BODY}<div><ol><li><b>reader</b><p>{random_text(4, 40)}</p><a href=#r>Reply</a></ol></div>",
        ARTICLE,
    ),
    "comments far longer than the article": (
        f"<div><p>{random_text(1, 30)}</div><div>{COMMENTS * 9}</div>",
        random_text(1, 30),
    ),
    "forum": (
        f"<article><h1>Title</h1><div>{COMMENTS}</div>",
        "\n".join(
            ["Title", *(f"reader today\n{random_text(i, 25)}" for i in range(3))]
        ),
    ),
    "interview": (
        f"<article><h1>Title</h1>{BODY}<div>{f'<div><b>Guest</b><p>{random_text(4, 30)}</div>' * 2}</div><p>{random_text(5, 30)}",
        "\n".join([ARTICLE, *["Guest", random_text(4, 30)] * 2, random_text(5, 30)]),
    ),
    "sections with bookmarks": (
        f"<article><h1>Title</h1>{BODY}<div>{f'<section><h2><a href=#s>Part</a></h2><p>{random_text(4, 30)}</section>' * 2}",
        "\n".join([ARTICLE, *["Part", random_text(4, 30)] * 2]),
    ),
    "closing list of terms": (
        f"<article><h1>Title</h1>{BODY}<ul>{f'<li><a href=/t>Term</a><p>{random_text(4, 30)}' * 2}</ul>",
        "\n".join([ARTICLE, *["Term", random_text(4, 30)] * 2]),
    ),
    "body with a byline, after a lead": (
        f"<article><h1>Title</h1><p>{random_text(4, 30)}<div><div><div>By <a href=/w>writer</a></div>{BODY}</div></div>",
        "\n".join(["Title", random_text(4, 30), *PARAGRAPHS]),
    ),
    "inline markup": (
        "<article><p>a<b>b</b>\n  <a href=x>c</a> &amp;&#233;&lt;p&gt;<!-- no --><em hidden>no</em><p><i>d<li>e &am",
        "ab c &é<p>\nd\ne &am",
    ),
    "broken markup": (
        "</div><![bad]><div><p>one < two</b></span><p>three <a href='cut",
        "one < two\nthree",
    ),
    "heading with an id": (
        "<article><p>a</p><h2 id=related-work>b</h2></article>",
        "a\nb",
    ),
    "impossible reference": (f"<p>a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
    "deep": ("<div>" * 5000 + "deep text", "deep text"),
    "long": (f"<div>{BODY * 3000}</div>", "\n".join(PARAGRAPHS * 3000)),
    "no markup": (" plain\ttext ", "plain text"),
    "no article": (f"<nav>{MENU}</nav><div class=ad>Buy</div><article></article>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages = create_df(
        spark, [(name, html) for name, (html, _) in CASES.items()], "name", "html"
    )
    return dict(table_to_tuples(extract_pages(pages).toArrow()))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


@pytest.mark.parametrize("labelled, share", [(True, 1.0), (False, 0.9)])
def test_exact_match_rate_on_random_layouts(spark, labelled, share):
    pages = create_df(
        spark,
        [SiteLayout(seed, labelled).page() for seed in range(300)],
        "html",
        "article",
    )
    assert extract_pages(pages).filter("text = article").count() >= share * 300


def test_composite_density_matches_manual_calculation():
    mixed_node = Node("div", chars=100, link_chars=20, tags=4, links=2)
    log_base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(mixed_node, 0.3) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, log_base)
    )
    assert (
        composite_density(Node("div", chars=100, link_chars=100, tags=4, links=4), 0.3)
        == 0
    )


def test_handles_extra_columns_nulls_duplicates_and_empty_input(spark):
    pages = create_df(
        spark,
        [(1, "old", "<p>a"), (1, "old", "<p>a"), (None, None, "<p>b")],
        "page_id",
        "text",
        "html",
    )
    assert row_multiset(extract_pages(pages)) == {(1, "a"): 2, (None, "b"): 1}
    assert not extract_pages(pages.limit(0)).collect()
