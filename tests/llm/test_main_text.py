"""Main text: pages with known text, held-out layouts and odd pages."""

import html
import random
import re
import time

from footfall.llm.main_text import extract_main_text, known_labels, made_up_page, main_texts, page_texts, trained_trees
from footfall.llm.page_trees import read_page


def test_whole_table(spark, sf001):
    """In this table the article is an element of its own, so the text can be cut out plainly."""
    source = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(source)
    wrong = []
    for r in rows:
        article = re.search("<article>(.*)</article>", source[r.page_id], re.S)[1]
        parts = re.split(r"</?(?:h1|p)>", article)
        want = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br" in p else "", p)).split()) for p in parts]
        wrong += [r.page_id] * (r.text != "\n\n".join(filter(None, want)))
        assert r.n_chars == len(r.text)
    assert len(wrong) <= 0.01 * len(rows)


def test_held_out_layouts():
    chance, right, total = random.Random(99), 0, 0
    pages = [made_up_page(chance) for _ in range(300)]
    for page, text in zip(pages, main_texts(pages, trained_trees())):
        blocks, texts = read_page(page)
        labels = known_labels(blocks)
        right += text == "\n\n".join(t for block, t in texts if labels[block])
        total += 1
    assert right >= 0.9 * total


def test_hidden_elements():
    """Hidden elements that close themselves or never, and formulas, take no text with them."""
    page = ("<article><p>one</p><svg/><p>two <svg><text>no</text></svg>three</p><p>a <math><mi>x</mi><mo>=</mo><mn>1"
            "</mn><annotation>no</annotation></math> b</p><canvas>no<p>four</p><object data='x'/><p>five</p></article>")
    assert [text for _, text in read_page(page)[1]] == ["one", "two three", "a x=1 b", "four", "five"]
    assert [text for _, text in read_page("<script>no</script><script>no<p>yes")[1]] == ["yes"]


def test_time_of_nested_and_unclosed_tags():
    start = time.process_time()
    for part in ("<div>", "<div></p>", "<li><ul>", "<div ", "<canvas><p>", "<a '", "</b>", "<svg>", "<ul><div><li>x</li>"):
        read_page("<ul>" + part * 40_000 + "x")
        read_page(part * 40_000 + "x</article>")
    assert time.process_time() - start < 18


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<"), (4, "<!-- open"), (5, "<article><p>a &amp; b&nbsp;c<br>d <b>e</b>f<p>g &lt;"),
             (5, "<nav><a href='>'>x</a></nav><article title=\"a>b\"><h1>T</h1><script>'</p>'</script><p>" + "é " * 60000),
             (None, "<div " * 3000), (6, "<div>" * 3000 + "x")]
    df = spark.createDataFrame([(i, None, h, 0) for i, h in pages], "page_id long, url string, html string, text int")
    rows = [r.text for r in extract_main_text(df).collect()]
    assert rows[:4] == ["", "", rows[2], ""] and rows[4] == "a & b c d ef\n\ng <"
    assert rows[5] == "T\n\n" + " ".join(["é"] * 60000)
    assert extract_main_text(df.where("false")).count() == 0
