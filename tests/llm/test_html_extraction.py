import html
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, get_executed_plan, generate_text
from tillhouse.llm import inputs, queries
from tillhouse.llm.html_extraction import (
    Weights,
    find_max_subarray,
    fit_weights,
    with_main_text,
)
from tillhouse.sources.tables import create_literal_df

# The pages are synthetic test data.
BODY = (
    f"<h1>Title</h1>\n<p>{generate_text(1)} A <a href=x>link</a>, un<b>believ</b>able.<p>{generate_text(2)}</p>"
    f'<div class="ad-slot"><a href=y>{generate_text(3, 9)}</a></div><script>let p = "<p>x</p>"</script>'
    f"<h2 id=comments>Q &amp; A</h2><p>{generate_text(4)}</p><ul><li>one<li>two</ul><p>x&lt;y<br>&#233;</p>"
)
TEXT = "\n\n".join(
    [
        "Title",
        f"{generate_text(1)} A link, unbelievable.",
        generate_text(2),
        "Q & A",
        generate_text(4),
        "one",
        "two",
    ]
    + ["x<y é"]
)
MENU = "<ul>" + "<li><a href=/>Some section</a></li>" * 6 + "</ul>"
LONG_PARAGRAPH = f"<p>{generate_text(5, 400)}</p>"
PAGES = [
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section id=comments><article>{LONG_PARAGRAPH}</article></section></main><aside>{LONG_PARAGRAPH}</aside>",
    f"<title>{generate_text(6)}</title><body class='has-sidebar'><div class=cookieNotice>{LONG_PARAGRAPH}</div>"
    f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div><div>Small print here</div></div>",
    f"<form><div class=sidebar-layout><div id=content>{BODY}</div><div>{LONG_PARAGRAPH}</div></div></form>",
    f"<table><tr><td>{MENU}</td><td>{BODY}</td></tr></table><form>{LONG_PARAGRAPH}</form><div hidden>{LONG_PARAGRAPH}",
    f"<![bad]><article>{BODY}<footer>{LONG_PARAGRAPH}</footer></article><article>{generate_text(7)}</article><a hre",
    "<header><h1>Site</h1></header><article><header><h1><i>Title</i></h1><p>By us</p></header>"
    f"{BODY.removeprefix('<h1>Title</h1>')}<aside><header><h1>More</h1></header></aside>",
]


@pytest.fixture(scope="module")
def weights(spark, medium_data):
    return fit_weights(inputs.table(spark, medium_data, "pages"))


def extract(spark, pages, weights):
    pages_df = create_literal_df(spark, [(page,) for page in pages], "html string")
    extracted_df = with_main_text(pages_df.withColumn("text", F.lit(0)), weights)
    return [row.text for row in extracted_df.collect()]


def test_max_subarray_matches_brute_force():
    rng = Random(0)
    for size in range(40):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        start, end = find_max_subarray(scores)
        subarray_sums = (
            sum(scores[i:j]) for j in range(size + 1) for i in range(j + 1)
        )
        assert sum(scores[start:end]) == max(subarray_sums)
    assert find_max_subarray([2, -5, 2]) == (0, 1)


def test_query_extracts_article_text_blocks(spark, large_data):
    result_df = queries.page_texts(spark, large_data)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("EvalPython") == 1
    )
    actual = collect_by_id(result_df, "page_id")
    for page in inputs.table(spark, large_data, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))


def test_fitted_weights_generalize_to_pages_without_article_markup(
    spark, small_data, weights
):
    pages = [row.html for row in inputs.table(spark, small_data, "pages").collect()]
    stripped = [re.sub(r"<(/?)(article|nav)>", r"<\1div>", page) for page in pages]
    assert extract(spark, stripped, weights) == extract(spark, pages, weights)
    assert all(
        (score > 0) == name.startswith("#") for (_, name), score in weights.items()
    )


def test_extracts_same_text_across_page_layouts(spark, weights):
    assert extract(spark, PAGES, weights) == [TEXT] * len(PAGES)
    assert extract(spark, PAGES, Weights()) == [TEXT] * len(PAGES)


def test_weights_fitted_on_labels_exclude_boilerplate(spark):
    pages = [
        (f"<p>{generate_text(seed)}</p><dl><dd>Filed in news</dl>", generate_text(seed))
        for seed in range(99)
    ]
    fitted_weights = fit_weights(
        create_literal_df(spark, pages[1:], "html string, gold string"), label="gold"
    )
    assert extract(spark, [pages[0][0]], Weights()) == [
        generate_text(0) + "\n\nFiled in news"
    ]
    assert extract(spark, [pages[0][0]], fitted_weights) == [generate_text(0)]


def test_handles_edge_case_pages(spark, weights):
    expected = {
        None: "",
        "": "",
        "just  text &": "just text &",
        f"<nav>{LONG_PARAGRAPH}</nav><article></article><footer>x</footer>": "",
        "</p></div><p>a &#" + "9" * 5000 + "; b<!-- open": f"a {chr(0xFFFD)} b",
        "<div>" * 30_000 + "deep": "deep",
        f"<article>{LONG_PARAGRAPH * 300}": "\n\n".join([generate_text(5, 400)] * 300),
    }
    assert extract(spark, [*expected, *expected], weights) == [*expected.values()] * 2
    assert (
        extract(spark, [], fit_weights(create_literal_df(spark, [], "html string")))
        == []
    )
