"""Article texts of pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from punctual.llm.main_text import article_text

A = "The first paragraph is long enough, with commas, to count as one."
B = "The second paragraph goes on about the same matter, at some length."
ARTICLE = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
TEXT = f"Title {A} {B}"
AROUND = "<nav><a href=/>Home</a></nav>{}<footer><p>All rights reserved, by the owners of this page.</p></footer>"


@pytest.mark.parametrize(
    "body",
    [
        f"<div class='site has-sidebar'>{ARTICLE}</div>",
        f"<div class='post share-enabled'>{ARTICLE}</div>",
        f"<div class='sidebar-layout'>{ARTICLE}</div>",
        f"<form action=/>{ARTICLE}</form>",
        f"<form><div class='comments-open'>{ARTICLE}<div class='ad'><p>{B} Buy now, while you can.</p></div></div></form>",
        f"<article>{ARTICLE}</article><article class='comment'><p>{B} I do not agree, not at all.</p></article>",
        f"<div>{ARTICLE}</div><div id='comments'>{f'<p>{A} says a reader</p>' * 30}</div>",
        f"<div class='cookie-notice'><p>{A * 9}</p></div><div>{ARTICLE}</div>",
        f"<article>{ARTICLE}<form><p>{A} Write to us.</p></form></article><div class=related><article><p>{B}</p></article></div>",
    ],
)
def test_names_and_forms_only_hint(body):
    assert article_text(f"<html><body>{AROUND.format(body)}</body></html>") == TEXT


def test_parts_of_an_article_stay_together():
    links = "<ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul>"
    page = f"<body><div><section><p>{A}</p><p>{A}</p></section><h4>Steps</h4><ul><li>Mix<li>Bake</ul><section><p>Short.</p></section>{links}</div>"
    assert article_text(page) == f"{A} {A} Steps Mix Bake Short."


def test_short_lines_of_an_article():
    page = "<body><p>Outside</p><article><h1>Haiku</h1><p>Old pond</p><p>Frog</p></article><p>Contact</p></body>"
    assert article_text(page) == "Haiku Old pond Frog"
    assert article_text("<body><p>Only</p><p>this</p>") == "Only this"


@pytest.mark.parametrize("tags", ["<font>", "<font><p>x", "<div class=ad><h2>x", "<b></i>", "<li><p>x", "<table><tr><td>", "<span class=ad>"])
def test_time_grows_with_length(tags):
    took = []
    for n in (4000, 16000):
        start = time.perf_counter()
        article_text(tags * n + f"<p>{A}</p>")
        took.append(time.perf_counter() - start)
    assert took[1] < 8 * took[0] + 0.2
