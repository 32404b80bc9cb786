"""Article texts of pages made up for the tests, with broken markup and names that mislead."""

import time

import pytest

from chainloom.llm import main_text

LONG = "A sentence of some length, with commas, that a reader would take for part of an article. " * 3
TEXT = " ".join(LONG.split())


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<div class="c""><p>{LONG}</p></div>', TEXT),
        (f"<div><p title=don't>{LONG}</p><p>It isn't over.</p></div>", f"{TEXT} It isn't over."),
        (f'<div title="a > b"><p data-x=a?b="c">{LONG}</p></div>', TEXT),
        (f"<div><a name=top><p>{LONG}</p><p>{LONG}</p></div>", f"{TEXT} {TEXT}"),
        # Cards that are links as a whole.
        (f"<div><div><p>{LONG}</p></div><div><a href=/x><h3>Other news</h3><p>Read all about it here</p></a></div></div>", TEXT),
        (f"<article><p>{LONG}</p><section id=related-work><h2>Related work</h2><p>{LONG}</p></section></article>", f"{TEXT} Related work {TEXT}"),
        (f"<article><p>{LONG}</p><div class=related><a href=/y>Another story</a></div><div class=comments><p>{LONG}</p></div></article>", TEXT),
        # A short end and a small table in elements of their own.
        (f"<div><div><p>{LONG}</p><p>{LONG}</p></div><div><h2>End</h2><p>Short.</p></div><div><table><tr><td>1</td></tr></table></div></div>", f"{TEXT} {TEXT} End Short. 1"),
    ],
)
def test_article_is_whole_and_alone(page, text):
    assert main_text.main_text(f"<html><body>{page}</body></html>") == text


def test_time_does_not_grow_with_the_square_of_the_depth():
    def seconds(n):
        page = f"<div class=x>{'<div class=x><p>word, word</section>' * n}"
        start = time.process_time()
        assert main_text.main_text(page).startswith("word, word")
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 30 * max(seconds(2_000), 0.01)  # eight times as deep; 64 times by the square


def test_rows_in_and_out(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (1, "u", f"<p>{LONG}</p>", "x"), (2, None, None, None), (3, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", TEXT), (1, "u", TEXT), (2, None, ""), (3, "v", "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
