import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm import reports
from cinelake.llm.html_extraction import composite_density, extract_article
from tests.llm.support import prose, read_table_column
from tests.support import create_frame, collect_sorted

PARAGRAPHS = [" ".join(prose(seed, 60)) for seed in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = "\n\n".join(PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
BOILERPLATE_TEXT = " ".join(prose("chatter", 90))


def test_links_and_tags_reduce_density():
    baseline = composite_density(400, 2, 0, 0, 0.2)
    assert (
        baseline
        > composite_density(400, 2, 100, 1, 0.2)
        > composite_density(400, 2, 400, 1, 0.2)
    )
    assert baseline > composite_density(400, 20, 0, 0, 0.2)


@pytest.mark.parametrize(
    "page",
    [
        # No semantic tags or class names here, so extraction must rely on text density.
        f"<div><ul>{LINKS}</ul></div><div>Buy now and save</div><div>{BODY}</div>"
        f"<div><p><a href=a>Terms</a> and <a href=b>privacy</a></p><p>All rights reserved</div>",
        f"<table><tr><td><a href=a>Home</a><br><a href=b>News</a><td>{BODY}<td>Weather</table>",
        f"<header><h1>Site</h1></header><aside><p>{BOILERPLATE_TEXT}</p></aside><main>{BODY}</main>",
        f"<div>{BODY}</div><div id='userComments'>{f'<article>{BOILERPLATE_TEXT}</article>' * 9}</div>",
        f"<div class='cookie-notice'>{BOILERPLATE_TEXT}</div><article>{BODY}<form>Name <input></form>"
        f"<div class='ad'>Buy</div><ul>{LINKS}</ul><p hidden>x</p><footer>Tags</footer></article>",
        f"<form><div class='with-sidebar'><main>{BODY}</main><div class=sidebar>More</div></div>",
        f"<title>T</title><script>var p='</p><p>{BOILERPLATE_TEXT}'</script><!-- <p>old</p> -->{BODY}",
        f"<article>{BODY.replace('</p>', '')}</article><div>{BOILERPLATE_TEXT}</div></b></div><a href='cut",
        "<div>" * 5000 + BODY,
    ],
    ids=range(9),
)
def test_extracts_article_without_boilerplate(page):
    assert extract_article(page) == ARTICLE


def test_extracts_article_split_across_containers():
    first_half, second_half = (
        f"<p>{PARAGRAPHS[n]}</p><p>{PARAGRAPHS[n + 1]}</p>" for n in (0, 2)
    )
    teasers = (
        "<div><p><a href=a>One</a> more</p><p><a href=b>Two</a> more</p></div>" * 3
    )
    assert (
        extract_article(
            f"<div>{first_half}</div>{teasers}<div><div>{second_half}</div></div>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Title</h1><div><section>{BODY}</section><section>End.</section></div></div>Ads",
        f"<article><h1>Title</h1>{BODY}End.</article><div>{f'<p>{BOILERPLATE_TEXT}</p>' * 20}</div>",
    ],
    ids=range(2),
)
def test_includes_headline_and_short_sections(page):
    assert extract_article(page) == f"Title\n\n{ARTICLE}\n\nEnd."


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = (
        "<article><header><h1> Tom &amp; Jerry </h1></header><div><p>in<b>side</b>\n a"
        " <a href=x>line</a><br>&#x1F600;&nbsp;&lt;p&gt;<p>Ok.<ul><li>one<li>two</ul>loose<br> <br>"
        "text</div></article>"
    )
    blocks = [
        "Tom & Jerry",
        "inside a line 😀 <p>",
        "Ok.",
        "one",
        "two",
        "loose",
        "text",
    ]
    assert extract_article(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "digits, character",
    [("9" * 5000, "\ufffd"), ("0" * 5000, "\ufffd"), ("0" * 5000 + "128512", "😀")],
    ids=["too large", "zero", "padded"],
)
def test_decodes_numeric_character_references_of_any_length(digits, character):
    assert (
        extract_article(f"<p title='&#{digits};'>a&#{digits};b</p>") == f"a{character}b"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> <div> </div> <td> <![ <!-- <script> &# < x".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_article(" ".join(fragments))
    assert text == text.strip() and "  " not in text


def test_report_handles_pages_without_articles(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>Home</nav>"),
        (None, "u", "a & b é"),
    ]
    pages_df = create_frame(spark, "page_id bigint, url string, html string", rows)
    assert collect_sorted(reports.html_extraction(spark, {"pages": pages_df})) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        (None, "u", "a & b é", 7),
    ]


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, lake):
    def get_expected_article(page):
        blocks = re.split(
            "<p>", page.partition("<article>")[2].partition("</article>")[0]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = dict(
        zip(
            read_table_column(lake, "pages", "page_id"),
            read_table_column(lake, "pages", "html"),
        )
    )
    texts = {
        row.page_id: row.text for row in reports.html_extraction(spark, lake).collect()
    }
    assert texts == {
        page_id: get_expected_article(page) for page_id, page in pages.items()
    }

    def strip_semantic_markup(page):
        return re.sub(r"(</?)(?:article|nav|footer)", r"\1div", page).replace(
            ' class="ad"', ""
        )

    num_exact_matches = sum(
        extract_article(strip_semantic_markup(page)) == texts[page_id]
        for page_id, page in pages.items()
    )
    assert num_exact_matches >= 0.9 * len(pages)
