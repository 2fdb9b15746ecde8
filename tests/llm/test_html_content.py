import html
import math
import re
from random import Random

import numpy as np
import pytest

from ironferry.llm import jobs
from ironferry.llm.html_content import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
)
from ironferry.llm.tables import SCHEMAS
from tests.llm.support import (
    get_physical_plan,
    generate_text,
    read_sample_rows,
    table,
    words,
)
from tests.support import assert_same_rows, collect_rows

# Synthetic page layouts with semantic tags, descriptive class names, or no markup hints at all.
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1><nav>{menu}</nav></header><main><article><header><h1>{headline}
        </h1></header>{first}<aside>{advert}</aside>{second}<footer>{menu}</footer></article>
        <section><h2>3 Comments</h2>{comments}</section></main><aside>{side}</aside><footer>{notice}</footer>""",
    "named": """<form id="page"><div id="cookieBar">{notice}</div><div class="wrap has-sidebar"><div class="top-menu">
        {menu}</div><div class="post"><div class="post-header"><h1>{headline}</h1></div><div class="text">{first}</div>
        <div class="ad-slot">{advert}</div><div class="text">{second}</div></div><div id="comments">{comments}</div>
        <div id="sidebar">{side}</div></div></form>""",
    "nameless": """<div class="x1">{notice}</div><div class="x2">{menu}</div><div class="x3"><div class="x4">
        <h1>{headline}</h1>{first}<div>{menu}</div>{second}</div><div class="x5">{side}</div></div>
        <div class="x6">{comments}</div><div class="x7">{advert}</div>""",
    "wrapped": """<div>{menu}</div><div><h1>{headline}</h1>{first}<div><span>Advertisement</span><p>{advert}</div>
        {second}<div>{comments}</div></div><div>{side}</div>""",
    "split": """<div class="a">{menu}</div><div class="b"><h1>{headline}</h1><div class="c">{first}</div><div class="d">
        <a href="/go">{advert}</a></div><div class="e">{second}</div><div class="f">{side}</div></div>{notice}""",
    "discussed": """<div>{menu}</div><div><h1>{headline}</h1>{first}{second}{comments}{comments}{comments}</div>
        <div>{notice}</div>""",
    "table": """<table><tr><td colspan=3>{menu}<tr><td>{menu}<td><h1>{headline}</h1>{first}{second}<td>{side}
        <tr><td colspan=3><font size=1>{notice}</font></table>""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    rng = Random(seed)

    def gen_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.randint(min_words, max_words), rng.randrange(10**9))

    def gen_section() -> tuple[str, list[str]]:
        blocks = [("<p>{}</p>", [gen_text(15, 120)]) for _ in range(rng.randint(1, 4))]
        extras = [
            ("<h2>{}</h2>", [gen_text(2, 5)]),
            ("<p>{}", [gen_text(1, 3)]),
            ("<blockquote><p>{}</p></blockquote>", [gen_text(5, 30)]),
            ("<ul><li>{}<li>{}<li>{}</ul>", [gen_text(1, 4) for _ in range(3)]),
            ("<table><tr><td>{}<td>{}</table>", [gen_text(1, 1) for _ in range(2)]),
        ]
        blocks += rng.sample(extras, rng.randint(0, 3))
        rng.shuffle(blocks)
        lines = [line for _, block_lines in blocks for line in block_lines]
        linked_lines = (
            re.sub(r"(?<=.{40}) (\w+) ", r' <a href="/\1">\1</a>\n  ', line, count=1)
            for line in lines
        )
        return "".join(template for template, _ in blocks).format(*linked_lines), lines

    headline, (first, first_lines), (second, second_lines) = (
        gen_text(4, 9),
        gen_section(),
        gen_section(),
    )
    menu = (
        "<ul>"
        + "".join(f'<li><a href="/{word}">{word}</a>' for word in words(6, seed))
        + "</ul>"
    )
    comments = "".join(
        f'<div><div><a href="/u">{gen_text(1, 2)}</a></div><p>{gen_text(8, 60)}</p></div>'
        for _ in range(3)
    )
    boilerplate = {
        "menu": menu,
        "comments": comments,
        "side": f"<h3>About</h3><p>{gen_text(10, 50)}</p>{menu}",
    }
    body = LAYOUTS[layout].format(
        headline=headline,
        first=first,
        second=second,
        advert=gen_text(5, 25),
        notice=gen_text(10, 30),
        **boilerplate,
    )
    page = f"<!DOCTYPE html><html><head><title>{headline} | Site</title><body>{body}"
    return page, "\n".join([headline, *first_lines, *second_lines])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_generated_pages(layout):
    pages = [generate_page(layout, seed) for seed in range(200)]
    assert sum(
        extract_article_text(page) == article for page, article in pages
    ) >= 0.97 * len(pages)


def test_extracts_article_tag_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(collect_rows(jobs.extract_articles(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp;lt; text &#x1F600;&#65 &eacute", "plain &lt; text 😀A é"),
        ("<p>in<b>line</b> \t\n <i>tags</i><br>next</p>", "inline tags\nnext"),
        (
            "<p>a<script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><!-->b<button>z</button></p>",
            "ab",
        ),
        (
            "<p>shown<span hidden>no</span></p><p style='DISPLAY: none'>no</p><svg><title>no</title></svg>",
            "shown",
        ),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "x = 1 # one"),
        ("<p>1 < 2</p><![unknown[ x ]]><p>cut <a href='", "1 < 2\ncut"),
        (f"<p>&#{'9' * 5_000};&#{'0' * 5_000}66;</p>", "�B"),
        ("<nav>Home</nav><form>Name <input></form><footer>Ours</footer>", ""),
        ("<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>", ""),
        ("<article>first</article><article>other</article>", "first"),
        ("</div></p></body>stray ends", "stray ends"),
        (
            "<title>Up</title><h1><a href=/up>Up</a></h1><p>one<h2><a href=#b>Two</a></h2><p>x",
            "Up\none\nTwo\nx",
        ),
        (
            "<title>Site</title><header><h1>Site</h1></header><div><h2>News</h2><p>text</div>",
            "News\ntext",
        ),
    ],
    ids=range(13),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article_text(page) == text


# Synthetic pages and their expected text. A, B and C are paragraphs, Z is a very long one, and | is a line break.
ADVERSARIAL_PAGES = {
    "linked sentence": (
        "<article><h1>T</h1><p>{A}<p>See <a href=x>the full report of the committee</a>.<p>{B}</article>",
        "T|{A}|See the full report of the committee.|{B}",
    ),
    "teaser link": (
        "<article><p>{A}<p>More: <a href=x>the full report of the committee</a><p>{B}",
        "{A}|{B}",
    ),
    "linked cell": (
        "<article><p>{A}<table><tr><td><a href=x>France</a><td>67</table><p>{B}",
        "{A}|France|67|{B}",
    ),
    "row of links": (
        "<article><p>{A}<table><tr><td><a href=x>Back</a><td><a href=y>On</a></table><p>{B}",
        "{A}|{B}",
    ),
    "lead paragraph": (
        "<article><header><h1>T</h1><p>By Jo<p>{C}</header><p>{A}<p>{B}</article>",
        "T|{C}|{A}|{B}",
    ),
    "nested comment": (
        "<article><h1>T</h1><p>{A}<section><article><p>{Z}<p>{C}</article></section>",
        "T|{A}",
    ),
    "nested body": (
        "<article><h1>T</h1><article><p>{A}<p>{B}</article></article>",
        "T|{A}|{B}",
    ),
    "long comment": (
        "<main><article><h1>T</h1><p>{A}</article><section><div><p>{Z}<p>{C}</div></main>",
        "T|{A}",
    ),
    "section id": (
        "<article><p>{A}<section id=social-history><h2>Social history</h2><p>{B}</section><p>{C}</article>",
        "{A}|Social history|{B}|{C}",
    ),
    "furniture id": (
        "<article><p>{A}<section id=newsletter><h2>Newsletter</h2><p>{B}</section><p>{C}",
        "{A}|{C}",
    ),
    "id in heading": (
        "<p>{A}<h2><span id=Side_effects>Side effects</span></h2><p>{B}",
        "{A}|Side effects|{B}",
    ),
    "inline code": (
        "<p>{A} <code>x <span class=comment># y</span></code>",
        "{A} x # y",
    ),
    "state in class": (
        "<h1>T</h1><article class='comments-open'><p>{A}<p>{B}</article><div><p>{C}</div>",
        "T|{A}|{B}",
    ),
    "named wrapper": (
        "<div class=content-sidebar-wrap><article><h2>T</h2><p>{A}</article><div class=sidebar><p>{C}</div></div>",
        "T|{A}",
    ),
    "page in a form": (
        "<title>T</title><form><div><h2>T</h2><p>{A}<p>{B}</div></form>",
        "T|{A}|{B}",
    ),
    "marked body": (
        "<div itemprop=articleBody><p>{A}<p>{B}</div><div><p>{C}<p>{C}<p>{C}</div>",
        "{A}|{B}",
    ),
    "unclosed menu": (
        "<nav><a href=a>Home</a><article><h1>T</h1><p>{A}<p>{B}</article>",
        "T|{A}|{B}",
    ),
    "unclosed footer": ("<div><h1>T</h1><p>{A}</div><footer><p>{Z}", "T|{A}"),
    "unclosed label": (
        "<label>Search<input><article><h1>T</h1><p>{A}</article>",
        "T|{A}",
    ),
}


@pytest.mark.parametrize("case", ADVERSARIAL_PAGES)
def test_handles_misleading_names_links_and_unclosed_tags(case):
    paragraphs = {
        name: generate_text(2_000 if name == "Z" else 50, seed)
        for seed, name in enumerate("ABCZ")
    }
    page, article = (
        template.format(**paragraphs) for template in ADVERSARIAL_PAGES[case]
    )
    assert extract_article_text(page).split("\n") == article.split("|")


def test_prefers_short_article_over_long_sidebar():
    sidebar = "".join(f"<p>{generate_text(40, seed)}</p>" for seed in range(2))
    page = f"<article><h1>Closed today</h1><p>{generate_text(20, 9)}</p></article><div>{sidebar}</div>"
    assert extract_article_text(page) == f"Closed today\n{generate_text(20, 9)}"


def test_falls_back_to_text_density_without_container():
    boilerplate = "".join(f"<div><b><i>{word}</i></b></div>" for word in words(12, 1))
    article = [
        generate_text(60, 2),
        generate_text(50, 3),
        "Yes.",
        generate_text(70, 4),
        generate_text(40, 5),
    ]
    actual = extract_article_text(
        boilerplate + "".join(f"<div>{line}</div>" for line in article) + boilerplate
    )
    assert actual.split("\n") == article


def test_smoothing_and_clustering_match_their_definitions():
    values = np.random.default_rng(0).gamma(1, 2, 40)
    kernels = [
        [math.exp(-((i - j) ** 2) / 2) * (abs(i - j) <= 3) for j in range(40)]
        for i in range(40)
    ]
    assert gaussian_smooth(values) == pytest.approx(
        [np.dot(kernel, values) / sum(kernel) for kernel in kernels]
    )

    def compute_inertia(threshold: float) -> float:
        return sum(
            group.var() * len(group)
            for group in (values[values < threshold], values[values >= threshold])
        )

    assert cluster_threshold(values) == min(sorted(values)[1:], key=compute_inertia)


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(40, seed) for seed in range(8_000)]
    cases = {
        None: "",
        "": "",
        "<html></html>": "",
        "<p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
        "<div>" * 30_000 + "deep 😀": "deep 😀",
        "<p>open" + "<a " * 50_000: "open",
    }
    rows = [(page_id, None, page) for page_id, page in enumerate(cases)] + [
        (None, "u", "")
    ] * 2
    pages_df = table(spark, rows, SCHEMAS["pages"]).selectExpr(
        "*", "'other' AS text", "-1 AS n_chars"
    )
    expected = [
        (page_id, url, cases[page], len(cases[page])) for page_id, url, page in rows
    ]
    assert_same_rows(collect_rows(extract_main_text(pages_df)), expected)
    assert extract_main_text(table(spark, [], SCHEMAS["pages"])).count() == 0


def test_parses_each_page_once_without_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        extract_main_text(spark.read.parquet(f"{tiny_dir}/pages.parquet"))
    )
    assert plan.count("by_slice(") == 1 and "Exchange" not in plan
