"""Main texts of made-up pages, with and without elements that name the article."""

from __future__ import annotations

import html

from strata.llm.markup import read_page
from strata.llm.templates import main_texts
from tests.llm.samples import prose


def blocks(page: str) -> list[str]:
    return [text for element, text, _ in read_page(page).blocks if not element.beside]


def test_blocks_of_untidy_markup():
    assert blocks('<p><b>One <i>t</i>wo<br><p>three&amp;<li>a<li>b</article>c') == ["One two", "three&", "a", "b", "c"]
    assert blocks('<script>var a="</p>hidden";</script>x<style>p{}</style>y') == ["x", "y"]
    assert blocks('<a title="a > b">k</a>ept <!-- a <p> --> on') == ["kept on"]
    assert blocks("1 < 2 &am<b>p;</b> &lt;b&gt;\n\t&nbsp; end <div class='ad'>x</div>") == ["1 < 2 &amp; <b> end"]
    assert blocks(None) == blocks("") == blocks("<script>") == blocks("<!-- <p>") == []
    assert blocks("<p>" * 3000 + "flat") == ["flat"]
    assert blocks("<div>" * 100_000 + "deep" + "</div>" * 100_000 + "<p>end") == ["deep", "end"]


def page(n: int, main: str, frame: str = "article") -> str:
    """A page of a made-up site; its article has a heading and paragraphs."""
    end = frame.split()[0]
    return (f"<html><head><title>{n}</title></head><body><header>Site</header><nav><a href='/'>{prose(n, 3)}</a></nav>"
            f"<div class='ad'>{prose(n + 500, 9)}</div><div>All prices include tax.</div><{frame}>{main}</{end}>"
            f"<section id='comments'><p>{prose(n + 900, 30)}</p></section><footer>{prose(n, 5)}</footer>")


def test_article_text_with_and_without_names(spark):
    rows, want = [], {}
    for n in range(60):
        paragraphs = [prose(n * 7 + i, 20 + n % 9) for i in range(1 + n % 4)]
        main = f"<h1>Title {n} &amp; more</h1>" + "".join(f"<p>{html.escape(p)}\n</p>" for p in paragraphs)
        frame, host = ("article", "a.example") if n % 2 else ("div class='post'", "b.example")
        rows.append((n, f"http://{host}/{n}", page(n, main, frame)))
        want[n] = " ".join([f"Title {n} & more", *paragraphs])
    # Copies of one page on a host of their own keep their text.
    for n in range(100, 108):
        rows.append((n, "http://c.example/x", page(1, "<p>Same text on every page of the site, word for word.</p>")))
        want[n] = "Same text on every page of the site, word for word."
    rows += [(200, None, None), (201, "not a url", ""), (202, "http://d.example", "<article></article>left")]
    want |= {200: "", 201: "", 202: ""}
    frame = spark.createDataFrame(rows, "id long, url string, html string")
    found = main_texts(frame.repartition(7)).collect()
    assert {r["id"]: r["text"] for r in found} == want
    assert all(r["n_chars"] == len(r["text"]) for r in found) and len(found) == len(rows)
    assert main_texts(frame.limit(0)).count() == 0
