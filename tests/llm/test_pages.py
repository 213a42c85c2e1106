"""Main text of pages. All pages are made up for the tests."""

import time

import pytest

from feedrecon.llm.main_text import extract_main_text, main_text

STORY = "<p>One, two, three words of a story, told at length, with commas.</p><p>It ends, as stories do, here.</p>"
TOLD = "One, two, three words of a story, told at length, with commas.\nIt ends, as stories do, here."
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Go, there, {i}, now</a></li>' for i in range(9)) + "</ul>"
OTHER = "<p>A long, long, long, long, long text, of no, none, no concern, at all, to, the, story.</p>" * 3

PAGES = {
    "article": (f"<nav>{LINKS}</nav><article><h1>Title</h1>{STORY}</article><footer>{OTHER}</footer>", f"Title\n{TOLD}"),
    "short article": ("<div class=ad>Buy, buy, buy, buy now.</div><article><h1>T</h1><p>Short.</article>", "T\nShort."),
    "no article element": (f"<body class='has-sidebar'><div id=top>{LINKS}</div><div id=c><h1>Title</h1>{STORY}</div>"
                           f"<div class='left sidebar'>{OTHER}</div>", f"Title\n{TOLD}"),
    "sections": (f"<main><section>{STORY}</section><section>{STORY}</section></main>", f"{TOLD}\n{TOLD}"),
    "siblings": (f"<div><h2>Title</h2><div>{STORY}</div><div>{STORY}</div><div>{LINKS}</div></div>", f"Title\n{TOLD}\n{TOLD}"),
    "comments": (f"<article>{STORY}<div class='post-comments'>{OTHER}</div></article><section id=comments>"
                 f"<article class=comment>{OTHER}</article></section>", TOLD),
    "notices and forms": (f"<div role=dialog>{OTHER}</div><div class='cookieNotice'>{OTHER}</div><aside>{OTHER}</aside>"
                          f"<div><form><p>Write, to, us, at, once.</p><input></form>{STORY}</div>", TOLD),
    "page within a form": (f"<form><header>{OTHER}</header><article><header><h1>Title</h1></header>{STORY}</article></form>",
                           f"Title\n{TOLD}"),
    "menu in article": (f"<article>{LINKS}{STORY}</article>", TOLD),
    "tags within a line": ("<p>a <b>b</b>\n <script>var t='</p>'</script>&amp;&nbsp;c<br>d <button>Like</button>&eacute;<!-- <p>x --></p>",
                           "a b & c d é"),
    "open tags": ("<p><b>One, two,<br><p>three</b> four<p>five &lt; 6 <7", "One, two,\nthree four\nfive < 6 <7"),
    "no tags": ("Only a\n text.", "Only a text."), "empty": ("", ""), "nothing": ("<nav>a</nav><script>b</script>", ""),
    "open script": ("<p>a</p><script>b", "a"), "open comment": ("<p>a</p><!-- b", "a"),
    "missing head end": ("<head><title>No</title><p>Yes", "Yes"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<div>", "<b><p>x", "<", "<!--", "<a href=\"", "<ul><li>a", "<p><table><td><b>", "</", "<form><h1>"])
def test_broken_pages_take_linear_time(part):
    began = time.perf_counter()
    main_text(part * 30_000)
    assert time.perf_counter() - began < 20


def test_rows_stay(spark):
    rows = [(i, None if i % 2 else f"http://example.org/{i}", html, "own") for i, (html, _) in enumerate(PAGES.values())]
    rows += [rows[0], (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extract_main_text(pages.repartition(3)).collect()), key=str)
    due = [(r[0], r[1], main_text(r[2] or ""), len(main_text(r[2] or ""))) for r in rows]
    assert found == sorted(due, key=str)
    assert extract_main_text(pages.where("false")).count() == 0
