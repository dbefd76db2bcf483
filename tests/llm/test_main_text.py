"""Main text of invented pages whose article is known."""

from __future__ import annotations

import random

import pytest

from inmoframe.llm import main_text

WORDS = "river stone walks quietly under bright morning light while every town keeps its own small market near the water".split()


def sentences(pick: random.Random, count: int) -> str:
    return " ".join(" ".join(pick.choice(WORDS) for _ in range(pick.randrange(6, 14))).capitalize() + "." for _ in range(count))


def unmarked_page(seed: int) -> tuple[str, str]:
    """A page of plain boxes without telling names, and the text of its article."""
    pick = random.Random(seed)

    def links(count):
        return "".join(f'<li><a href="/{k}">{pick.choice(WORDS)} {pick.choice(WORDS)}</a></li>' for k in range(count))

    title, paragraphs = sentences(pick, 1), [sentences(pick, pick.randrange(3, 8)) for _ in range(pick.randrange(4, 9))]
    story = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
    menu, more = f"<div><ul>{links(8)}</ul></div>", f"<div><h3>More</h3><ul>{links(6)}</ul></div>"
    layout = pick.choice(
        [
            f"{menu}<div class='x1'>{story}</div>{more}",
            f"<div><div>{menu}</div><div><div>{story}</div>{more}</div></div>",
            f"<table><tr><td>{menu}</td><td>{story}</td><td>{more}</td></tr></table>",
        ]
    )
    return f"<title>{title}</title>{layout}<div><a href='/'>Home</a> <a href='/t'>Terms</a></div>", "\n".join([title, *paragraphs])


def test_density_finds_articles_on_pages_without_marks(monkeypatch):
    pages = [unmarked_page(seed) for seed in range(60)]
    assert all(main_text.main_text(html) == text for html, text in pages)

    measure = main_text.measure_density

    def alike(root):
        elements = measure(root)
        for element in elements:
            element.density = element.child_sum = 1.0
        return elements

    # With equal densities everywhere, the menus and link lists come along.
    monkeypatch.setattr(main_text, "measure_density", alike)
    assert not any(main_text.main_text(html) == text for html, text in pages)


@pytest.mark.parametrize(
    "part",
    [
        '<p class="share-price">The price rose to nine.</p>',
        '<div id="alert-levels"><p>Level two means rain.</p></div>',
        '<section class="related-work"><p>Others measured rain before.</p></section>',
        '<ul><li><a href="/s">A source that the text cites</a></li></ul>',
    ],
)
def test_parts_of_an_article_stay_whatever_their_names_contain(part):
    pick = random.Random(1)
    first, last = sentences(pick, 5), sentences(pick, 5)
    lines = main_text.main_text(f"<body><nav>Menu</nav><article><p>{first}</p>{part}<p>{last}</p></article></body>").split("\n")
    assert lines[0] == first and lines[2] == last and len(lines) == 3 and lines[1] in part


@pytest.mark.parametrize("name", ["comment-list", "siteFooter", "cookie_notice", "ad", "newsletter signup", "post-comments", "ad-slot-3"])
def test_marked_parts_go(name):
    text = sentences(random.Random(2), 6)
    page = f'<article><p>{text}</p><div class="{name}"><p>Some made-up words that are no part of it.</p></div></article>'
    assert main_text.main_text(page) == text


def test_link_lists_beside_the_article_go_and_titles_stay_out():
    pick = random.Random(3)
    text = sentences(pick, 12)
    news = "<h3>Latest news</h3><ul>" + "".join(f"<li><a href='/{k}'>Short news {k}</a></li>" for k in range(5)) + "</ul>"
    page = f"<title>Page title</title><main><h1>The headline of it</h1><article><p>{text}</p></article><div>{news}</div></main>"
    assert main_text.main_text(page) == f"The headline of it\n{text}"
