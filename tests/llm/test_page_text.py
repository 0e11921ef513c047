import re

import pytest

from intake.llm.page_text import extract_text, train


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def labeller(pages):
    return train(pages.where("page_id % 5 <> 0"))


def without_types(html):
    return re.sub(r"<(/?)(article|main|nav|header|footer|aside|section)\b", r"<\1div", html)


def without_names(html):
    return re.sub(r' (class|id|role)="[^"]*"', "", html)


def test_finds_articles_that_no_markup_names(spark, pages, labeller):
    held_out = [r.html for r in pages.where("page_id % 5 = 0").collect() if r.html]
    # The article's element is all that the pages' own markup needs; its text is read without the labeller.
    plain = lambda rows: [r.main_text for r in sorted(extract_text(spark.createDataFrame(list(enumerate(rows)), "i INT, html STRING"), labeller).collect(), key=lambda r: r.i)]
    whole = plain(held_out)
    assert sum(bool(t) for t in whole) >= 0.9 * len(whole)
    for change in (without_names, without_types, lambda h: without_types(without_names(h))):
        assert sum(a == b for a, b in zip(plain(map(change, held_out)), whole)) >= 0.95 * len(whole)


# Pages written for the test, with the text a reader would take from them.
PARAGRAPHS = [
    "The river rose for three days before the bridge at the mill gave way.",
    "Nobody was hurt, but the road to the valley will stay closed until May.",
    "Engineers from the county measured the pillars on Monday and found two of them cracked.",
]
LINKS = "".join(f'<li><a href="/{n}">{n}</a></li>' for n in ("Home", "News", "Sport", "Weather", "Shop"))


@pytest.mark.parametrize("around, article, below", [("nav", "article", "footer"), ("div", "div", "div")])
def test_hand_written_page(spark, labeller, around, article, below):
    body = "".join(f"<p>{p.replace('the', '<i>the</i>', 1)}\n</p>" for p in PARAGRAPHS * 2)
    html = (
        f"<html><head><title>x</title><script>var a = '<p>no</p>';</script></head><body><{around}><ul>{LINKS}</ul></{around}>"
        f"<{article}><h1>Bridge &amp; road closed</h1>{body}</{article}><{below}>&copy; The Paper</{below}></body></html>"
    )
    found = extract_text(spark.createDataFrame([(html,)], "html STRING"), labeller).first().main_text
    assert found == "\n".join(["Bridge & road closed", *PARAGRAPHS * 2])


def test_odd_pages(spark, labeller):
    rows = [(None, "a"), ("", "b"), ("<", "c"), ("<p>", "d"), ("</div></p>", "e")]
    found = extract_text(spark.createDataFrame(rows, "html STRING, main_text STRING"), labeller)
    assert found.columns == ["html", "main_text"] and [r.main_text for r in found.where("html IS NULL OR html = ''").collect()] == ["", ""]
    assert found.count() == 5
    assert extract_text(found.limit(0), train(found.limit(0))).count() == 0
