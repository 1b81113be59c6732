"""Synthetic HTML pages in several layouts, each with its expected main text."""

from __future__ import annotations

import random

from tests.llm.corpus import generate_words

PAGE_TEMPLATES = (
    """<header><h1>{line}</h1><nav>{menu}</nav></header><div class="cookie-bar"><p>{line}</p></div>
    <main><article>{story}<div class="advert">{line}</div>{more}</article>
    <section id="comments">{comments}</section></main><aside><p>{line}</p>{menu}</aside>
    <footer><p>{line}</p></footer>""",
    """<div id="header">{menu}</div><div id="main"><div class="post">{story}{more}</div>
    <div class="{name}">{comments}</div><div class="sidebar"><p>{line}</p></div></div>
    <form><label>{line}</label><input><button>Send</button></form><div id="footer">{line}</div>""",
    """<div class="content-sidebar-wrap"><nav>{menu}</nav><article class="post comments-open">
    <header><h1>{title}</h1><p>{line}</p></header><div class="entry-content">{body}{more}</div>
    <footer>{line}</footer></article><div class="responses">{comments}</div></div>""",
    """<div class="{name}">{menu}</div><div class="{name}a"><p>{line}</p></div>
    <div class="{name}b"><div class="{name}c">{story}{more}</div><div>{comments}</div></div>
    <div class="{name}d"><h3>{line}</h3>{menu}</div><div>{line}</div>""",
    """<form id="page"><table><tr><td>{menu}<td><div id="content">{story}{more}</div>
    <td class="ads">{line}<tr><td colspan=3>{line}</table></form>""",
    """<table><tr><td>{menu}</td><td>{story}{more}</td><td><p>{line}</p></td></tr></table>
    <p>{line}</p>""",
)


def generate_page(rng: random.Random, template: str) -> tuple[str, str]:
    """Return a random HTML page and its expected main text."""

    def random_text(max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(2, max_words)))

    def render_paragraphs(texts: list[str]) -> str:
        return "".join(f"<p>{text}</p>" for text in texts)

    title = random_text(9)
    body, more = (
        [random_text(90) for _ in range(rng.randint(minimum, 6))] for minimum in (1, 0)
    )
    comments = (
        f"<div><b>{random_text(2)}</b><p>{random_text(60)}</p></div>"
        for _ in range(rng.randrange(6))
    )
    page = template.format(
        title=title,
        body=render_paragraphs(body),
        story=f"<h1>{title}</h1>{render_paragraphs(body)}",
        more=render_paragraphs(more),
        line=random_text(20),
        name=f"c{rng.randrange(10**6)}",
        menu=f"<ul>{''.join(f'<li><a href=/>{random_text(2)}</a>' for _ in range(5))}</ul>",
        comments="".join(comments),
    )
    return page, "\n\n".join([title, *body, *more])
