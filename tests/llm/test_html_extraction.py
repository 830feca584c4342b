"""Tests for HTML extraction. All sites, articles and reader comments are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from bursar.llm import jobs
from bursar.llm.html_outline import parse_outline
from bursar.llm.site_style import extract_main_text
from tests.llm.corpus import create_corpus_df, prose, read_rows
from tests.tables import collect_rows

SIZES = (5, 160, 6, 12, 40)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BOILERPLATE_TEXT = "We use small files to remember you. Read on to agree to all of our terms and conditions."

# Sites with semantic tags or descriptive attributes, so a single page is enough to find the main content.
MARKED_SITE_TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{advert}</aside><footer>Filed under news</footer></article><section id="comments">
        <article><p>{comment}</p></article></section></main><form><label>Mail</label><input></form>""",
    "classes": """<div class="cookie-notice">{fixed}</div><div class="page has-sidebar"><div id="topMenu">{links}</div>
        <div class="post tag-social"><h1>{title}</h1><div class="ad-slot">{advert}</div><div class="entry">{body}</div>
        <div class="comment-list"><p>{comment}</p></div></div><div class="sidebar">{advert}</div></div>""",
    "wrapped": """<form><div role="navigation">{links}</div><div class="layout-sidebar"><h1>{title}</h1>{body}
        <p class="advert">{advert}</p><div hidden>{fixed}</div></div><div id="footer">{advert}</div></form>""",
    "own_header": """<div class="site-header">{fixed}</div><div class="story"><header><h1 class="big">{title}</h1>
        </header>{body}</div><div>{advert}</div>""",
    "misleading": """<header><h1>The Site</h1></header><article class="comments-open"><h1>{title}</h1>{body}""",
    "teaser": """<main><article><p>{advert}</article><article><h1>{title}</h1>{body}</article></main>""",
    "headline_apart": """<main><h1>{title}</h1><article>{body}</article></main><aside><h2>More</h2>{advert}</aside>""",
}
# Sites without semantic markup, so extraction has to rely on the site style tree.
UNMARKED_SITE_TEMPLATES = {
    "divs": """<div><ul>{links}</ul></div><div>{fixed}</div><div><h1>{title}</h1>{body}<div>{fixed}</div></div>
        <div>Page {number} of The Site, 2024</div>""",
    "table": """<table><tr><td>{links}<td><h2>{title}</h2>{body}<td>{fixed} {fixed}<tr><td>{fixed}</table>""",
    "opaque": """<div class="k1">{advert}</div><div class="k2"><div class="k3"><h1>{title}</h1></div><div class="k4">
        {body}<p class="k5">{fixed}</p></div></div><div class="k6"><div class="k7"><p>{advert}</p></div></div>""",
    "talkative": """<div class="k1"><h1>{title}</h1>{body}</div><div class="k2"><div class="k3">{comment}</div>
        <div class="k3">Indeed. {comment}</div></div>""",
    "no_headline": """<div>{fixed} {fixed} {fixed}</div><div><p>{title}</p>{body}</div><div>{links}</div>""",
}


def make_site_pages(host: str, template: str, seeds: list[int]) -> list[dict]:
    """Build one page per seed, with the expected article text in ``content``."""
    pages = []
    for page_id, seed in enumerate(seeds):
        title, intro, item, quote, ending = (
            prose(10 * seed + n, size) for n, size in enumerate(SIZES)
        )
        body = f"""<p>{intro}<ul><li>{item}</ul><h3 class="sub">Figures</h3><table><tr><td>Total<td>{seed}
            </table><blockquote>{quote}</blockquote><p><a href=/>Source</a></p><p>{ending}</p>"""
        noise = {
            "links": LINKS,
            "fixed": BOILERPLATE_TEXT,
            "advert": prose(-page_id - 1, 9),
            "comment": prose(page_id + 999, 200),
        }
        page_html = template.format(title=title, body=body, number=page_id, **noise)
        content = " ".join(
            f"{title} {intro} {item} Figures Total {seed} {quote} Source {ending}".split()
        )
        pages.append(
            {
                "page_id": page_id,
                "url": f"https://{host}/{page_id}",
                "html": page_html,
                "content": content,
            }
        )
    return pages


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    expected = {}
    for page in read_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in jobs.html_extraction(spark, sample).collect()
    } == expected


def test_removes_boilerplate_and_keeps_duplicated_articles(spark):
    pages = []
    for name, template in (MARKED_SITE_TEMPLATES | UNMARKED_SITE_TEMPLATES).items():
        pages += make_site_pages(
            f"{name}.example", template, [*range(12), 0, 0, 0, 0, 0, 0]
        )
    for name, template in MARKED_SITE_TEMPLATES.items():
        pages += make_site_pages(
            f"single.{name}.example", template, [1]
        ) + make_site_pages(f"copies.{name}.example", template, [2] * 5)
    extracted = collect_rows(extract_main_text(create_corpus_df(spark, "pages", pages)))
    assert len(extracted) == len(pages)
    assert {
        row["url"]: row["text"] for row in extracted if row["text"] != row["content"]
    } == {}


def test_handles_edge_case_pages_and_rows(spark):
    long_text = prose(1, 100_000).replace("\n", " ")
    cases = [
        (None, ""),
        ("", ""),
        ("plain", "plain"),
        ("<nav>menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ]
    pages = [
        {"page_id": None, "url": None, "html": page, "content": text}
        for page, text in cases
    ]
    pages += [
        {
            "page_id": 1,
            "url": "not a url",
            "html": f"<article><p>{long_text}",
            "content": long_text,
        }
    ] * 2
    pages_df = create_corpus_df(spark, "pages", pages)
    extracted = collect_rows(extract_main_text(pages_df))
    assert Counter(
        (row["text"], row["content"], row["layout"]) for row in extracted
    ) == Counter((page["content"], page["content"], "extra") for page in pages)
    assert extract_main_text(pages_df.filter("false")).count() == 0


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#x1F600;&eacute; &amp;lt;</p>",
            ["a&b <i> \U0001f600é &lt;"],
        ),
        (
            "<P>one<b>word</B> and\n\t two<br/>lines<p>next</p>rest",
            ["oneword and two lines", "next", "rest"],
        ),
        (
            "<title>t</title><script>'</p><!--'</script><style>p{}</style>text<!-- <p>x -->!",
            ["text!"],
        ),
        ('<p title="a > b">1 < 2 > 0</p><p class=cut', ["1 < 2 > 0"]),
        (
            "<svg><text>x</text></svg><button>Go</button><select><option>o</select>kept",
            ["kept"],
        ),
        (
            '<p>a<span class="ad">buy</span> b<span style="display: none">c</span></p>',
            ["a b"],
        ),
        ('<pre><span class="comment"># why</span></pre>', ["# why"]),
        (
            "<b><p>one</b> two</p></div><table><tr><td>a<td>b</table>",
            ["one two", "a", "b"],
        ),
        ("a &#" + "9" * 5000 + "; b &#xD800; c", ["a � b � c"]),
    ],
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    assert [block.text for block in parse_outline(page, "")[1]] == blocks
