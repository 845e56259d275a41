"""Tests for main-text extraction. The pages, malformed markup and user comments are synthetic."""

import html
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from newsflow.llm import queries
from newsflow.llm.extraction import (
    Extractor,
    find_max_subarray,
    extract_main_text,
    fit_extractor,
)
from tests.compare import assert_rows
from tests.llm.corpus import VERY_LONG_TEXT, prose, with_conflicting_columns
from tests.made_up import frame

PAGES_SCHEMA = "page_id bigint, url string, html string, text string"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(6))
    + "</ul>"
)
PAGE_LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div id="cookieBar">{note}</div>
        <main><article><header><h1>{title}</h1></header>{first}<aside><p>{note}</aside>{rest}
        <footer>{note}</footer></article><section id="comments"><article><p>{talk}</article>
        </section></main><form><label>{note}</label><input></form><footer><p>{note}</footer>""",
    "named": """<body class="has-sidebar"><div class="top-menu">{menu}</div><div id="content">
        <h1>{title}</h1><div class="post-body">{first}<div class="ad"><p>{note}</div>{rest}</div>
        </div><div class="sidebar"><p>{talk}</div><div class="comment-content"><p>{talk}</div>""",
    "unnamed": """<div class="x1">{menu}</div><div><p>{note}</div><div><h1>{title}</h1>{first}
        {menu}{rest}</div><div><h3>Said</h3><div><b>Ann</b><p>{talk}</div></div>
        <div>{note}</div>""",
    "hashed": """<div class="c1"><p>{note}</div><div class="c2"><div class="post-header">
        <h1>{title}</h1></div><div class="x9ad4">{first}{rest}</div><div id="ad2">{note}</div></div>
        <div class="c3"><p>{talk}</div>""",
    "table": """<table><tr><td colspan=3>{note}<tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{talk}
        <tr><td>{note}</table>""",
    "wrapped": """<form id="page"><div>{menu}</div><div><h1>{title}</h1><div class="part">{first}
        </div><div class="part">{rest}</div></div><p hidden>{talk}</form>""",
}
# Maps each case to (HTML template, expected main text with lines separated by `|`).
MISLEADING_HTML_CASES = {
    "link in a list": (
        "<article>{head}{first}<ul><li><a>one two</a> three<li>four</ul>{last}</article>",
        "{head}|{first}|one two three|four|{last}",
    ),
    "link in a table": (
        "<article>{head}{first}<table><tr><td><a>one</a><td>2</table>{last}</article>",
        "{head}|{first}|one|2|{last}",
    ),
    "link in a sentence": (
        "{menu}<div class=post>{head}{first}<div>see <a>the old report</a></div>{last}</div>",
        "{head}|{first}|see the old report|{last}",
    ),
    "comments known only by their heading": (
        "{menu}<div>{head}{first}{last}</div><div><h3>Comments (1)</h3><div>{talk}</div></div>",
        "{head}|{first}|{last}",
    ),
    "section of an article about comments": (
        "<article>{head}{first}<h2>Comments</h2>{last}</article>",
        "{head}|{first}|Comments|{last}",
    ),
    "comments as articles within the article": (
        "<article>{head}{first}{last}<section><article>{talk}</article></section></article>",
        "{head}|{first}|{last}",
    ),
    "body as an article within the article": (
        "<article>{head}<article>{first}{last}</article></article>",
        "{head}|{first}|{last}",
    ),
    "classes that name topics": (
        "{menu}<article class='post category-social tag-search'>{first}{last}</article>",
        "{first}|{last}",
    ),
    "wrapper outweighed by comments": (
        "<div class='has-sidebar'><div>{first}{last}</div></div><div id=comments>{talk}</div>",
        "{first}|{last}",
    ),
    "header in main": (
        "{menu}<main><header>{head}</header>{first}{last}</main><footer>{talk}</footer>",
        "{head}|{first}|{last}",
    ),
    "header in a post": (
        "{menu}<div class=post><header>{head}</header><div>{first}{last}</div></div>",
        "{head}|{first}|{last}",
    ),
    "anchor of a heading": (
        "<article>{first}<h2 id=related-work>Related work</h2>{last}</article>",
        "{first}|Related work|{last}",
    ),
    "coloured code": (
        "<article>{first}<pre>x = 1 <span class=comment># set</span></pre></article>",
        "{first}|x = 1 # set",
    ),
    "decoration and dialogs": (
        "<article>{first}<div aria-hidden=true>{talk}</div><div role=dialog>{talk}</div>{last}",
        "{first}|{last}",
    ),
    "page behind a dialog": (
        "<div aria-hidden='true'>{head}{first}{last}</div><div role=dialog>Sign in</div>",
        "{head}|{first}|{last}",
    ),
    "page within a form": (
        "<form>{menu}<div id=content>{first}{last}</div></form>",
        "{first}|{last}",
    ),
}


def generate_page(layout, seed):
    rng = random.Random(seed)
    title, *lines = (prose((seed, n), size) for n, size in enumerate([6, 50, 3, 40, 1]))
    tags = ["b", "em", "a href='/x?a>b'"]
    html_lines = [
        re.sub(r"^\w+", rf"<{(tag := rng.choice(tags))}>\g<0></{tag[:2]}>", line)
        for line in lines
    ]
    page = PAGE_LAYOUTS[layout].format(
        menu=MENU_HTML,
        note=prose(-seed, 14),
        talk=prose(f"talk {seed}", 70),
        title=title,
        first=f"<p>{html_lines[0]}</p>",
        rest="".join(f"\n<p>{line}</p>" for line in html_lines[1:]),
        lines="<br>".join(html_lines),
    )
    return page, "\n".join([title, *lines])


def run_extractor(extractor, *pages):
    return extractor.extractor()(pa.array(pages)).to_pylist()


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return fit_extractor(queries.read_table(spark, sample_dir, "pages"))


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        scores = [rng.randint(-4, 3) for _ in range(rng.randrange(12))]
        sums = [
            sum(scores[start:end])
            for start, end in combinations(range(len(scores) + 1), 2)
        ]
        assert sum(scores[find_max_subarray(scores)]) == max([0, *sums])
    assert find_max_subarray([2, -5, 2]) == slice(0, 1)


def test_words_score_positive_and_tags_negative(learned):
    assert len(learned.counts) > 10
    assert all(
        (learned.weight(feature) < 0) == (feature.kind == "tag")
        for feature in learned.counts
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_generalizes_to_unseen_layouts(learned, layout):
    pages, expected_texts = zip(*(generate_page(layout, seed) for seed in range(1, 9)))
    assert (
        run_extractor(learned, *pages)
        == run_extractor(Extractor(), *pages)
        == list(expected_texts)
    )


@pytest.mark.parametrize("case", MISLEADING_HTML_CASES)
def test_handles_misleading_markup(learned, case):
    html_template, expected_template = MISLEADING_HTML_CASES[case]
    word_counts = {"head": 3, "first": 40, "last": 30, "talk": 400}
    texts = {name: prose(name, num_words) for name, num_words in word_counts.items()}
    blocks = {name: f"<p>{text}</p>" for name, text in texts.items()}
    page = html_template.format_map(
        blocks | {"head": f"<h1>{texts['head']}</h1>", "menu": MENU_HTML}
    )
    assert run_extractor(learned, page) == [
        expected_template.format_map(texts).replace("|", "\n")
    ]


def test_training_on_labelled_pages_changes_extracted_text(spark):
    def make_page_row(page_id):
        lead, *body = (prose((page_id, part), 30) for part in range(5))
        markup = f"<div><div><p>{lead}</div></div><div><p>{'<p>'.join(body)}</div>"
        return page_id, None, markup, "\n".join([lead, *body])

    extractor = fit_extractor(
        frame(spark, PAGES_SCHEMA, [make_page_row(n) for n in range(40)]),
        known_text="text",
    )
    *_, unseen_html, expected_text = make_page_row(99)
    assert (
        run_extractor(extractor, unseen_html)
        == [expected_text]
        != run_extractor(Extractor(), unseen_html)
    )


def test_fit_uses_all_labelled_pages_despite_unlabelled_and_duplicate_pages(spark):
    article_rows = [
        (n, None, f"<ARTICLE\nid=a><p>{prose(n, 30)}</ARTICLE>", None) for n in range(5)
    ]
    known_text_rows = [
        (n, None, f"<p>{prose(n, 30)}", prose(n, 30)) for n in range(5, 10)
    ]
    unlabelled_rows = [
        (n, None, f"<article-list><p>{prose(n, 30)}", "") for n in range(10, 2000)
    ]
    baseline = fit_extractor(
        frame(spark, PAGES_SCHEMA, article_rows + known_text_rows), "text", max_pages=10
    )
    mixed_df = frame(
        spark, PAGES_SCHEMA, article_rows * 100 + known_text_rows + unlabelled_rows
    )
    assert fit_extractor(mixed_df, "text", max_pages=10) == baseline != Extractor()


def test_html_parsing_matches_browser_behavior():
    cases = {
        "<p>a &amp;lt; b&nbsp;&#233;&#x41;\n\t c<p> <p>d": "a &lt; b éA c\nd",
        "<P>un<b>bro</B>ken <i>a</i> <i>b</i>, 1 < 2": "unbroken a b, 1 < 2",
        '<title>t</title><script>x="</p><p>no"</script><p>yes<!-- <p>no --><style>p{}': "yes",
        '<p style="display: none">no</p></div></b><p>cut off <a href="': "cut off",
        "plain text": "plain text",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<div><b>" * 20_000 + "deep" + "</i>" * 20_000: "deep",
        "<nav>only a menu</nav>": "",
    }
    assert run_extractor(Extractor(), *cases) == list(cases.values())


def test_edge_case_rows_produce_non_null_text(spark):
    rows = [
        (1, None, None, ""),
        (2, "u", "", ""),
        *[(None, "u", "<article><p>twice</article>", "twice")] * 2,
        (3, "u", f"{MENU_HTML}<p>{VERY_LONG_TEXT}<p>end", f"{VERY_LONG_TEXT}\nend"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [(*row[:3], "old") for row in rows])
    )
    result_df = extract_main_text(pages_df, fit_extractor(pages_df))
    assert result_df.columns == pages_df.columns
    assert_rows(result_df.select("page_id", "url", "html", "text"), rows)


def test_empty_input_produces_default_extractor_and_no_rows(spark):
    pages_df = frame(spark, PAGES_SCHEMA, [])
    assert fit_extractor(pages_df) == Extractor()
    assert extract_main_text(pages_df, Extractor()).isEmpty()
