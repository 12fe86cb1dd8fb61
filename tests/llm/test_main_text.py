"""Pages whose articles are easily lost, and menus that are easily kept; all pages are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from quotelake.llm.main_text import main_text

FIRST, SECOND = "One paragraph, which says this and that, and then some more.", "Another one, which ends the story, as stories end."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"{FIRST}\n{SECOND}"
LINKS = "<ul><li><a href='/a'>One other page</a></li><li><a href='/b'>And another</a></li></ul>"


@pytest.mark.parametrize("name", ["right-sidebar", "page-with-menu", "main-nav", "siteHeader"])
def test_layout_names_around_the_whole_page(name):
    assert main_text(f"<div class='{name}'><div>{BODY}</div><div class='sidebar'><p>Short note.</p></div></div>") == TEXT


def test_all_articles_side_by_side():
    assert main_text(f"<div><article>{BODY}</article>{LINKS}<article><p>Last.</p></article></div><p>Out</p>") == f"{TEXT}\nLast."


def test_an_articles_own_title():
    page = f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{BODY}<footer>By me</footer></article>"
    assert main_text(page) == f"Title\n{TEXT}"


@pytest.mark.parametrize("page", ["{links}{body}", "<div>{body}</div>{links}", "<div>{links}</div><div><div>{body}</div></div>"])
@pytest.mark.parametrize("around", ["main", "div"])
def test_link_lists_beside_the_text(page, around):
    assert main_text(f"<{around}>{page.format(links=LINKS, body=BODY)}</{around}>") == TEXT


def test_link_lists_within_an_article_are_its_text():
    assert main_text(f"<article>{BODY}{LINKS}</article>") == f"{TEXT}\nOne other page\nAnd another"


def test_comments_written_as_articles():
    comments = "<article class='comment'><p>So true, really, and so well said, all of it, thanks.</p></article>" * 5
    assert main_text(f"<main><article>{BODY}</article><section id='comments'>{comments}</section></main>") == TEXT


@pytest.mark.parametrize("part", ["<div><p>", "<p><table><td><div>", "<form><label>x", "<div class='menu'>", "<section><ul><li>word"])
def test_time_is_linear_in_depth(part):
    def seconds(depth: int) -> float:
        start = time.process_time()
        main_text(part * depth + "deep text")
        return time.process_time() - start

    assert seconds(16_000) < 12 * max(seconds(4_000), 0.05)


def test_generated_pages_give_back_their_blocks():
    """Random articles between furniture come back block by block, as they were put in."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(n))
    for _ in range(200):
        blocks = [words(rng.randint(1, 60)) for _ in range(rng.randint(1, 12))]
        tags = [rng.choice(["p", "h2", "div", "blockquote", "pre"]) for _ in blocks]
        body = "".join(f"<{tag}>{text.replace(' ', rng.choice([' ', '  ', chr(10)]))}</{tag}>" for tag, text in zip(tags, blocks))
        furniture = [f"<nav>{words(9)}</nav>", f"<div class='ad'>{words(30)}</div>", f"<aside>{words(50)}</aside>", f"<div id='comments'><p>{words(80)}</p></div>"]
        rng.shuffle(furniture)
        around = rng.choice(["article", "main"])
        page = f"{furniture[0]}{furniture[1]}<{around}>{body}{furniture[2]}</{around}>{furniture[3]}<footer>{words(5)}</footer>"
        assert main_text(page) == "\n".join(blocks)
