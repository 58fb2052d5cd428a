"""Main text of pages that the tests make up: marked articles, bare templates, and broken markup."""

import random

import pytest

from logmill.llm import templates
from logmill.llm.markup import parse

SCHEMA = "page_id long, url string, html string, text string, host string"


def _words(rng, n):
    return " ".join(f"w{rng.randrange(9000)}" for _ in range(n))


def _texts(spark, rows):
    pages = spark.createDataFrame([(*r, "other", "columns") for r in rows], SCHEMA)
    found = templates.extract_main_text(pages).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return sorted((r.page_id, r.url, r.text) for r in found)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>one<p>two <b>bold\n\t<br>three</b></p>tail", ["one", "two bold three", "tail"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("a &amp;lt; b &copy; &#x41;&nbsp;c < d", ["a &lt; b © A c < d"]),
        ("<script>if (a</p>b) '</scripty>'</script >x<style>p{}", ["x"]),
        ("<!-- <p>no</p> -->yes<!-- cut off <p>", ["yes"]),
        ("<p title='a>b' class=x>text</p><p title=it's>more</p><a href=\"cut", ["text", "more"]),
        ("<nav>menu</nav><div class='cookie-notice'>ok?</div><div id=comments><p>hi</div><div class='no-sidebar'>kept</div>", ["kept"]),
        ("<header>site</header><article><header><h1>Title</h1></header>x<footer>tags</footer></article>", ["Title", "x"]),
        ("</div></p></b>stray<form>a<input>b</form>", ["stray"]),
        ("", []),
    ],
)
def test_blocks(html, blocks):
    assert [text for _, text, _ in parse(html).blocks] == blocks


def test_deep_and_long_pages():
    deep = parse("<div>" * 20_000 + "x" + "</div>" * 20_000)
    assert [text for _, text, _ in deep.blocks] == ["x"]
    assert len(parse("<p>" + "word " * 400_000).blocks[0][1]) == 1_999_999


def test_articles_and_bare_templates(spark):
    """One host marks its articles, the other only has nameless boxes around them."""
    rng = random.Random(4)
    rows, expected = [], []
    for i in range(60):
        paragraphs = [_words(rng, rng.randrange(20, 60)) for _ in range(rng.randrange(1, 5))]
        title = _words(rng, 4)
        body = "".join(f"<p>{p}</p>" for p in paragraphs)
        links = "".join(f"<li><a href=/{w}>{w}</a>" for w in _words(rng, 8).split())
        if i % 2:
            url = f"https://Marked.example.com/{i}"
            html = f"<body><div>{_words(rng, 90)}</div><article><h1>{title}</h1>{body}<p>Thank you for reading.</p></article>"
        else:
            url = f"http://bare.example.com/{i}?q=1"
            boxes = f"<div class=b2><h1>{title}</h1><div class=b3>{body}<div>Read more every day.</div></div></div>"
            html = f"<body><div class=b1><ul>{links}</ul></div>{boxes}<div class=b4>{_words(rng, 5)}</div>"
        rows.append((i, url, html))
        expected.append((i, url, "\n\n".join([title, *paragraphs])))
    assert _texts(spark, rows) == expected


def test_copies_and_odd_pages(spark):
    """A few copies of one page are no template; missing pages and hosts give empty texts."""
    page = "<body><article><h1>Same</h1><p>text on every page of the host</article>"
    rows = [(i, "https://copies.example.com/", page) for i in range(5)]
    rows += [(7, "no host", "plain text"), (8, "x", ""), (9, "https://a.example.com", None), (9, "https://a.example.com", None)]
    text = "Same\n\ntext on every page of the host"
    expected = [(i, "https://copies.example.com/", text) for i in range(5)] + [(7, "no host", "plain text"), (8, "x", "")]
    assert _texts(spark, rows) == [*expected, *[(9, "https://a.example.com", "")] * 2]
    assert _texts(spark, []) == []


def test_pages_without_url_and_large_templates(spark, monkeypatch):
    monkeypatch.setattr(templates, "checked_broadcast", lambda df: (df, False))
    html = "<main>text</main>"
    pages = spark.createDataFrame([(None, None, html, None, None), (1, None, html, None, None)], SCHEMA)
    assert [r.text for r in templates.extract_main_text(pages).collect()] == ["text", "text"]
