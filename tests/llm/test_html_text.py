import numpy as np
import pytest

from clickflow.llm.html_text import content_lines, extracted, main_text

STORY = ["The ferry leaves the old pier at seven, and on most days it carries more goats than people across the bay.",
         "Its captain keeps a ledger of every passenger, weather report and lost hat since the spring of the great flood.",
         "Short one.",
         "Nobody on the island remembers who built the lighthouse, but each family has a different story about the lamp."]


def page(*blocks):
    return ("<!doctype html><html><head><title>Ferry</title><style>p {color: red}</style></head><body>"
            "<nav><ul><li><a href='/'>Home</a></li><li><a href='/all'>All stories</a></li></ul></nav>"
            f"{''.join(blocks)}"
            "<div class='comments'><p>I took that ferry once and it was a long and rather wet journey for all of us.</p></div>"
            "<footer>All rights reserved</footer><script>var p = '<p>not text</p>';</script></body></html>")


def test_article_without_its_surroundings():
    html = page("<div id='content'>", *(f"<p>{text}</p>" for text in STORY), "</div>")
    assert main_text(html) == "\n\n".join(STORY)


def test_headings_inline_marks_references_and_open_tags():
    html = page("<article><h1>Goats &amp; hats</h1><p>", STORY[0].replace("goats", "<b>go</b>ats"), "<p>\n  Two\t words&#33; ",
                STORY[1], "<div class='ad'>Buy a hat</div><ul><li>", STORY[3], "<li>caf&eacute;</ul></article>")
    assert main_text(html) == "\n\n".join(["Goats & hats", STORY[0], f"Two words! {STORY[1]}", STORY[3], "café"])


@pytest.mark.parametrize("wrapper", ["div class='layout no-sidebar'", "div class='elementor-widget-container'",
                                     "div class='widget'", "form id='page'", "div id='header'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_named_like_asides_keep_their_text(wrapper, inner):
    html = page(f"<{wrapper}><{inner}>", *(f"<p>{text}</p>" for text in STORY), f"</{inner}><div class='share'>Tell a friend</div>",
                f"</{wrapper.split()[0]}>")
    assert main_text(html) == "\n\n".join(STORY)


def unnamed_page():
    menu = "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(6))
    return (f"<html><body><div><ul>{menu}</ul></div><div>Buy a hat now</div><div><h1>The ferry</h1>"
            f"{''.join(f'<p>{text}</p>' for text in STORY)}<ul><li>goats</li><li>hats</li></ul></div>"
            "<div><a href='/more'>More</a> <a href='/top'>Top</a></div><div>© ferry.example.org, all rights reserved</div></body></html>")


def test_surroundings_without_telling_names_are_left_out():
    assert main_text(unnamed_page()) == "\n\n".join(["The ferry", *STORY, "goats", "hats"])


def test_the_clusters_decide(monkeypatch):
    from clickflow.llm import html_text
    html = unnamed_page().replace("h1>", "p>")
    right = main_text(html)
    assert right == "\n\n".join(["The ferry", *STORY, "goats", "hats"])
    for pick in (np.ones_like, np.zeros_like):
        monkeypatch.setattr(html_text, "content_lines", lambda ratios: pick(ratios, dtype=bool))
        assert main_text(html) != right


def test_line_breaks_inside_a_block_are_spaces():
    assert main_text(page(f"<article><p>{STORY[0]}<br>And<br/>so on.</p></article>")) == f"{STORY[0]} And so on."


def test_long_advert_beside_a_short_article_and_articles_of_comments():
    html = page(f"<div class='ad'>{STORY[0]}</div><article><p>{STORY[2]}</p></article>",
                f"<ol class='comments'><li class='comment'><article class='comment-body'>{STORY[1]}</article></ol>")
    assert main_text(html) == STORY[2]


@pytest.mark.parametrize("blocks", [
    ["<div><h1>", "The ferry", "</h1><div>", STORY[0], "</div></div>"],
    ["<div><div><h1>", "The ferry", "</h1></div><div><p>", STORY[0], "<p>", STORY[1], "</div></div>"],
    ["<div><p>", "How it began.", "</p><section><p>", STORY[0] * 9, "<p>", STORY[1] * 9, "</section><p>", "The end.", "</div>"],
    ["<div><p>", STORY[0], "</p><section><p>", STORY[1] * 30, "<p>", STORY[3] * 30, "</section><p>", STORY[3], "</div>"],
    ["<div><div><p>", STORY[0], "</div><section><p>", STORY[1] * 30, "<p>", STORY[3] * 30, "</section><div><p>", STORY[3], "</div></div>"],
    ["<article><p>", STORY[0] * 20, "<p>", STORY[1] * 20, "</article><article><p>", STORY[2], "</article>"],
    ["<h1>", "The ferry", "</h1><main><p>", STORY[0] * 20, "<p>", STORY[1], "</main><div><p>", STORY[3], "</div>"]])
def test_text_around_the_longest_part_stays(blocks):
    assert main_text(page(*blocks)) == "\n\n".join(blocks[1::2])


def test_head_without_end_tag():
    assert main_text(f"<html><head><title>Ferry</title><body><p>{STORY[0]}</p></body></html>") == STORY[0]


def test_clusters_of_the_smoothed_ratio():
    ratios = np.array([2.0] * 10 + [90.0] * 8 + [3.0] * 10)
    assert np.flatnonzero(content_lines(ratios)).tolist() == list(range(10, 18))
    assert content_lines(np.array([5.0])).all()


def test_odd_pages(spark):
    long = "many words " * 100_000
    pages = [None, "", "<html></html>", "<p>", "plain text only", "<div><p>" * 3000 + "deep", f"<p>{long}</p>", "<a <b>> &#xFFFFFFF; x"]
    rows = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = [r.main for r in rows.select("page_id", extracted("html").alias("main")).orderBy("page_id").collect()]
    assert got[:7] == ["", "", "", "", "plain text only", "deep", long.strip()]
    assert isinstance(got[7], str)
    assert rows.limit(0).select(extracted("html")).collect() == []
