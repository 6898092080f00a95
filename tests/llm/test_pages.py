"""Tests for article extraction. All pages and hosts here are synthetic."""

import html
import random
import re
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfspark.llm.pages.deduction import infer_single_page_template
from shelfspark.llm.pages.extraction import extract_articles
from shelfspark.llm.pages.markup import tokenize
from shelfspark.llm.queries import page_articles, read_table
from tests.llm.corpus import generate_text
from tests.support import create_df, sort_rows, collect_sorted, get_sample_dir


def extract(spark, rows):
    pages_df = create_df(spark, rows, "page_id long, url string, html string")
    colliding_columns = dict.fromkeys(
        ("text", "host", "page", "article", "all"), F.lit("extra")
    )
    return extract_articles(pages_df.withColumns(colliding_columns))


def assert_extracts_articles(spark, cases: list[tuple[str, str, list[str]]]):
    """Check the extracted text for each (host, page HTML, expected article blocks) case."""
    rows = [
        (n, f"http://{host}.example/{n}", page)
        for n, (host, page, _) in enumerate(cases)
    ]
    expected = [(n, "\n\n".join(blocks)) for n, (_, _, blocks) in enumerate(cases)]
    assert collect_sorted(extract(spark, rows), "page_id", "text") == sort_rows(
        expected
    )


def make_page_without_semantic_hints(rng: random.Random, blocks: list[str]) -> str:
    """Build a page where no tag or class name distinguishes the article from boilerplate."""
    comments = "".join(
        f'<div class="e"><p>{generate_text(rng, 2)}</p><p>{generate_text(rng, 12)}</p></div>'
        for _ in range(rng.randint(0, 3))
    )
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    return f"""<body><div class="a">The Daily Test</div><div class="b">{generate_text(rng, 15)}</div>
        <div class="c"><h1>{blocks[0]}</h1>{paragraphs}<p>Tell your friends about us.</p>
        <ul><li><a href="/1">{generate_text(rng, 4)}</a><li><a href="/2">{generate_text(rng, 4)}</a></ul>
        </div><div class="d">{comments}</div><div class="f">{"All rights reserved. " * 200}</div>"""


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("just  text", ["just text"]),
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&euro<p>1 < 2<br>x",
            ["a <b> &amp; é&euro", "1 < 2 x"],
        ),
        ("<p>in<b>line</b> <a href='a>b'>link</a> text</p>", ["inline link text"]),
        ('<script>var p="</p>"</script><!-- <p>no --><STYLE>p{}</style>yes', ["yes"]),
        (
            "<nav>menu</nav><p>text<span hidden>x<span>y</span>z</span>!<footer>f",
            ["text!"],
        ),
        (
            "<p>a<form><p>b</form><aside>c</aside><div id='cookie-bar'>d</div><p>e",
            ["a", "e"],
        ),
        (
            "<article><header><h1>T</h1></header>a<div class=comments>b</div></article>",
            ["T", "a"],
        ),
        ("<form><main><p>a</p></main><div>much longer</div></form>", ["a"]),
        ("<h1>T</h1><div><p>first</p><p>second</p></div>", ["T", "first", "second"]),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            ["a", "b", "c", "d"],
        ),
        (
            "<div class='page has-sidebar'><p>a</p><div class='no-js sidebar'>b</div></div>",
            ["a"],
        ),
        (
            "<h2 class=section-header>T</h2><p>a<h3 class=comments-header>b</h3>",
            ["T", "a"],
        ),
        (
            "<pre>x = 1 <span class=comment># one</span><button>Copy</button></pre>",
            ["x = 1 # one"],
        ),
        ("</div></p><p>cut off <a href=", ["cut off"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 3000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:25],
)
def test_extracts_article_from_single_page(page, blocks):
    tokens = tokenize(page)
    assert infer_single_page_template(tokens).extract(tokens) == blocks


def test_host_template_succeeds_where_single_page_inference_fails(spark):
    rng = random.Random(6)
    articles = [
        [generate_text(rng, 5)] + [generate_text(rng, 40) for _ in range(n % 5)]
        for n in range(30)
    ]
    articles += [articles[3]] * 20 + [
        [*blocks, "A popular line."] for blocks in articles[:20]
    ]
    rows = [
        (
            n,
            f"https://user@{'A' if n % 2 else 'a'}.example:80/{n}",
            make_page_without_semantic_hints(rng, blocks),
        )
        for n, blocks in enumerate(articles)
    ]
    page_tokens = tokenize(rows[1][2])
    assert infer_single_page_template(page_tokens).extract(page_tokens) != articles[1]
    rows.append((99, "http://a.example/other", "<article>Another layout</article>"))
    expected = [(n, "\n\n".join(blocks), True) for n, blocks in enumerate(articles)]
    actual = collect_sorted(extract(spark, rows), "page_id", "text", "by_template")
    assert actual == [*expected, (99, "Another layout", False)]


def test_handles_edge_case_pages_duplicates_and_reordered_elements(spark):
    long_article = ["a paragraph"] * 20_000
    swapped_headings = ["<h2>one</h2><h3>two</h3>", "<h3>two</h3><h2>one</h2>"]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, None, "", ""),
        (None, "no url", "<nav>only a menu</nav>", ""),
        *[(3, "http://a.example/3", "<p>twice", "twice")] * 2,
        (4, "http://b.example", "<p>".join(long_article), "\n\n".join(long_article)),
        *(
            (n, "http://copies.example", "<h1>T</h1><p>same", "T\n\nsame")
            for n in range(10, 20)
        ),
        *(
            (n, "http://near.example", f"<p>same<p>{n}", f"same\n\n{n}")
            for n in range(20, 30)
        ),
        *(
            (
                n,
                "http://swap.example",
                f"{swapped_headings[n % 2]}<p>{n:020}",
                f"{text}\n\n{n:020}",
            )
            for n, text in enumerate(["one\n\ntwo", "two\n\none"] * 5, 30)
        ),
    ]
    actual = collect_sorted(
        extract(spark, [case[:3] for case in cases]), "page_id", "url", "text"
    )
    assert actual == sort_rows((page_id, url, text) for page_id, url, _, text in cases)


@pytest.mark.parametrize(("copies", "words"), [(20, 60), (57, 2)])
def test_preserves_duplicated_articles_with_distinct_subheading(spark, copies, words):
    rng, cases = random.Random(7), []
    layouts = {
        "inside": "<article><h1>{}</h1>{}<p>{}<p>Thanks.</article>",
        "before": "<h1>{}</h1><article>{}<p>{}<p>Thanks.</article>",
    }
    duplicated_blocks = ["T", "Intro", generate_text(rng, words)]
    for host, layout in layouts.items():
        page = layout.format(
            duplicated_blocks[0], '<h2 id="intro">Intro</h2>', duplicated_blocks[2]
        )
        cases += [(host, page, duplicated_blocks)] * copies
        for _ in range(60 - copies):
            title = generate_text(rng, 5)
            body = generate_text(rng, 90)
            cases.append((host, layout.format(title, "", body), [title, body]))
    assert_extracts_articles(spark, cases)


def test_removes_in_article_boilerplate_even_if_one_page_lacks_it(spark):
    rng = random.Random(8)
    boilerplate = "<div class=z>Tell your friends.</div>"
    texts = [generate_text(rng, 40) for _ in range(20)]
    pages = [
        f"<article><p>{text}{boilerplate * (n > 0)}</article>"
        for n, text in enumerate(texts)
    ]
    assert_extracts_articles(
        spark, [("a", page, [text]) for page, text in zip(pages, texts, strict=True)]
    )


SPLIT_LAYOUTS = [
    "<main><h1>{}</h1><div class=lead>{}</div><div class=ad>x</div><div class=body>{}</div></main>",
    "<div><h1>{}</h1><div class=lead>{}</div><div class=body>{}</div><p class=comments>x</div>",
    "<div><div class=lead><h1>{}</h1>{}</div><div class=body>{}</div><ul><li><a>x</a></ul></div>",
    "<h1>{}</h1><div class=lead>{}</div><div class=body>{}</div>",
    "<section id=one><h1>{}</h1>{}</section><section id=two>{}</section>",
    "<div class=title>{}</div><div class=lead>{}</div><div class=body>{}</div>",
]


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_single_page_extraction_keeps_all_article_regions(layout):
    blocks = ["T", "The lead.", "The longer body."]
    tokens = tokenize(f"<nav>menu</nav>{layout.format(*blocks)}<footer>end</footer>")
    assert infer_single_page_template(tokens).extract(tokens) == blocks


def test_template_keeps_all_article_regions_and_removes_boilerplate(spark):
    rng, cases = random.Random(9), []
    header = "<div class=a>The Daily Test</div>"
    footer = f"<div class=f>{'Small print. ' * 200}</div>"
    for host, layout in enumerate(SPLIT_LAYOUTS):
        for _ in range(10):
            blocks = [generate_text(rng, word_count) for word_count in (5, 30, 60)]
            cases.append((f"h{host}", header + layout.format(*blocks) + footer, blocks))
        cases.append(
            (f"h{host}", "<p>Welcome<article>Other layout</article>", ["Other layout"])
        )
    for n in range(10):
        blocks = ["One headline", "One lead on all near copies.", str(n)]
        cases.append(
            ("copies", header + SPLIT_LAYOUTS[0].format(*blocks) + footer, blocks)
        )
    assert_extracts_articles(spark, cases)


# Placeholders in these layouts: [] is article text that varies by page, [text] is article text
# shared by all pages, and <> is non-article text that varies by page.
PAGE_TEMPLATE = (
    "<nav><a href=/>Home</a></nav><div class=ad><></div>{}<footer>Small print.</footer>"
)
TRICKY_LAYOUTS = [
    PAGE_TEMPLATE.format(
        '<article class="post tag-cookies"><h2>[]</h2><p>[]<p>[]</article>'
    ),
    PAGE_TEMPLATE.format(
        "<article class=promo><header><h2>[]</h2></header><p>[]</article>"
    ),
    f"<form>{PAGE_TEMPLATE.format('<div id=content><h1>[]</h1><p>[]<p>[]</div>')}</form>",
    f"<form>{PAGE_TEMPLATE.format('<article><h2>[]</h2><p>[]</article>')}</form>",
    PAGE_TEMPLATE.format(
        '<div class="widget Blog"><h3>[]</h3><p>[]<div class=share><></div></div>'
    ),
    PAGE_TEMPLATE.format(
        '<article><h1>[]</h1><p>[]<section id="social-impact"><p>[]</section></article>'
    ),
    PAGE_TEMPLATE.format(
        "<main><h1>[]</h1><p>[]<div class=commentList>" + "<p><>" * 30 + "</div></main>"
    ),
    PAGE_TEMPLATE.format(
        "<div><h1>[]</h1><p>[]</div>" + "<article class=comment><p><></article>" * 30
    ),
    PAGE_TEMPLATE.format(
        '<article><h1>[]</h1><p>[]<h2><a href="#a">[]</a></h2><p>[]</article>'
    ),
    PAGE_TEMPLATE.format(
        "<article><h1>[]</h1><ul><li><a>[]</a></ul><p>[]<p><a>[]</a></article>"
    ),
    PAGE_TEMPLATE.format(
        "<article><h1>[]</h1><h2 id=cookies>[Cookies]</h2><p>[]</article>"
    ),
    PAGE_TEMPLATE.format(
        "<article><h1>[]</h1><h2>[Ingredients]</h2><ul><li>[]<li>[]</ul>"
        "<div><h2>[Method]</h2></div><p>[Heat the oven.]<p>[]"
        "<table><tr><td>[Serves]<td>[]</table></article>"
    ),
    PAGE_TEMPLATE.format(
        "<article><h2>[Ingredients]</h2><p>[]<h2>[Method]</h2><p>[]</article>"
    ),
    PAGE_TEMPLATE.format(
        "<div class=clock><></div><article><h1>[One story]</h1><p>[Crawled.]</article>"
    ),
    PAGE_TEMPLATE.format(
        "<article></article><div class=sidebar><h2><></h2><p><><p><></div>"
    ),
    PAGE_TEMPLATE.format("<form>Search this site</form>"),
]


def test_extraction_is_independent_of_page_count_per_host(spark):
    rng, cases = random.Random(10), []
    for (layout_index, layout), page_count in product(
        enumerate(TRICKY_LAYOUTS), (1, 2, 4, 5, 20)
    ):
        for _ in range(page_count):
            page = re.sub("<>", lambda _: generate_text(rng, 20), layout)
            page = re.sub(r"\[]", lambda _: f"[{generate_text(rng, 20)}]", page)
            blocks = re.findall(r"\[(.*?)]", page)
            cases.append(
                (
                    f"layout{layout_index}-{page_count}",
                    re.sub(r"[\[\]]", "", page),
                    blocks,
                )
            )
    assert_extracts_articles(spark, cases)


def test_detects_boilerplate_with_only_two_pages(spark):
    rng, cases = random.Random(11), []
    for _ in range(2):
        blocks = [
            generate_text(rng, 5),
            generate_text(rng, 30),
            generate_text(rng, 30),
            "A shared last line.",
        ]
        body = "<h1>{}</h1><p>{}<div class=z>Please subscribe.</div><p>{}<p>{}".format(
            *blocks
        )
        cases.append(
            ("a", f"<div class=a>The Daily Test</div>{body}<div>Imprint</div>", blocks)
        )
    assert_extracts_articles(spark, cases)


@pytest.mark.parametrize("opening", ["<div>", "<main class=ad>", "<section><h1>"])
def test_deep_nesting_takes_linear_time(opening):
    start_time = time.process_time()
    tokens = tokenize("".join(f"{opening}text {n}" for n in range(30_000)))
    assert infer_single_page_template(tokens).extract(tokens)[-1] == "text 29999"
    assert time.process_time() - start_time < 10


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []).collect() == []


def test_job_extracts_article_elements_from_sample_data(spark):
    def extract_reference_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        tokenized_blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(block) for block in tokenized_blocks if block)

    sample_dir = get_sample_dir("sf0.1")
    pages = read_table(spark, sample_dir, "pages").collect()
    texts = {
        (page.page_id, page.url): extract_reference_text(page.html) for page in pages
    }
    expected = sort_rows(
        (*page_key, text, len(text), True) for page_key, text in texts.items()
    )
    assert collect_sorted(page_articles(spark, sample_dir)) == expected
