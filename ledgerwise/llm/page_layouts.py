"""Labelled pages to learn text extraction from: common layouts filled with made-up words.

Each layout part is markup with ``{}`` where text goes, and says whether that text belongs to
the article. Pages put parts together in many ways, so no single sign gives the article away.
"""

from __future__ import annotations

import random

#: Markup around an article.
FRAMES = [
    "<article>{}</article>", "<main><article>{}</article></main>", "<div class='content'>{}</div>",
    "<main>{}</main>", "<div id='post' class='entry-content'>{}</div>", "{}", "<div><div>{}</div></div>",
    "<section class='story'>{}</section>", "<main role='main'><div class='article-body'>{}</div></main>",
]
#: Around whole pages: words of the page's state, columns and forms, which tell nothing about the text.
PAGES = [
    "{}", "{}", "<html class='js no-cookie-notice'><body class='single has-sidebar comments-open'>{}</body></html>",
    "<body class='right-sidebar with-ads'>{}</body>", "<body><form id='form1' class='search'>{}</form></body>",
    "<body><div id='page' class='site has-footer'>{}</div></body>", "<body class='menu-open'><div class='wrapper'>{}</div></body>",
]
#: Parts of an article.
ARTICLE = [
    "<h1>{}</h1>", "<h2>{}</h2>", "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}</b></p>", "<blockquote>{}</blockquote>",
    "<ul><li>{}</li><li>{}</li></ul>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>", "<div>{}</div>", "<p>{} <a href='/x'>{}</a> {}</p>", "<ol><li>{}</li></ol>",
]
#: Parts that are no article text, wherever they stand.
REST = [
    "<nav><ul><li><a href='/a'>{}</a></li><li><a href='/b'>{}</a></li><li><a href='/c'>{}</a></li></ul></nav>",
    "<ul class='menu'><li><a href='/a'>{}</a></li><li><a href='/b'>{}</a></li></ul>",
    "<div id='navigation'><a href='/a'>{}</a> <a href='/b'>{}</a></div>", "<div class='breadcrumb'><a href='/'>{}</a> {}</div>",
    "<header><h1>{}</h1><p>{}</p></header>", "<div class='site-header'><div>{}</div></div>", "<div id='header'><p>{}</p></div>",
    "<footer><p>&copy; {}</p></footer>", "<footer>&copy; {} &middot; {}</footer>", "<div class='footer'>{}</div>", "<div id='footer'><p>{}</p></div>",
    "<aside><h3>{}</h3><p>{}</p></aside>", "<div class='sidebar'><p>{}</p></div>", "<div id='sidebar'><ul><li><a href='/r'>{}</a></li></ul></div>",
    "<div><h3>{}</h3><ul><li><a href='/r'>{}</a></li><li><a href='/s'>{}</a></li><li><a href='/t'>{}</a></li></ul></div>",
    "<div class='column secondary'><h4>{}</h4><ul><li><a href='/r'>{}</a></li><li><a href='/s'>{}</a></li></ul></div>",
    "<div class='related'><h3>{}</h3><a href='/r'>{}</a></div>", "<div class='widget'><p>{}</p></div>",
    "<div class='cookie-notice'><p>{}</p><button>{}</button></div>", "<div id='cookie-banner'>{}</div>", "<div class='notice consent'>{}</div>",
    "<div class='alert'>{}</div>", "<div role='dialog' class='modal'><p>{}</p></div>", "<div class='gdpr popup'><p>{}</p></div>",
    "<div class='ad'>{}</div>", "<div class='ads'><p>{}</p></div>", "<div class='advert'>{}</div>", "<div class='advertisement'><a href='/s'>{}</a></div>",
    "<div class='sponsored'><p>{}</p></div>", "<div class='promo banner'><p>{}</p></div>", "<ins class='adsbygoogle'>{}</ins>",
    "<form><label>{}</label><input><button>{}</button></form>", "<form class='search'><p>{}</p></form>", "<div class='newsletter subscribe'><p>{}</p></div>",
    "<section id='comments'><h2>{}</h2><div class='comment'><p>{}</p></div><div class='comment'><p>{}</p></div></section>",
    "<div class='comments'><p>{}</p></div>", "<ol class='commentlist'><li><p>{}</p></li></ol>", "<div class='comment'><b>{}</b><p>{}</p></div>",
    "<div class='share social'><a href='/s'>{}</a></div>", "<div class='pagination'><a href='/2'>{}</a></div>", "<div id='disqus_thread'><p>{}</p></div>",
]


def labelled_page(seed: int) -> list[tuple[str, bool]]:
    """One page as (markup, belongs to the article) in page order, with texts filled in.
    Frames' own tags are pieces without text."""
    rng = random.Random(seed)

    def text() -> str:
        n = rng.choice([1, 3, 8, 20, 50])
        words = ["".join(rng.choices("aeionrstlmdu", k=rng.randint(2, 9))) for _ in range(n)]
        return " ".join(words).capitalize() + rng.choice(["", ".", ".", "."])

    def part(markup: str, label: bool) -> tuple[str, bool]:
        return markup.format(*[text() for _ in range(markup.count("{}"))]), label

    def some(parts: list[str], most: int, label: bool) -> list[tuple[str, bool]]:
        return [part(rng.choice(parts), label) for _ in range(rng.randint(0, most))]

    frame = rng.choice(FRAMES)
    before, after = frame.split("{}")
    body = [part(rng.choice(ARTICLE), True) for _ in range(rng.randint(1, 9))]
    if rng.random() < 0.4:  # adverts and comments also stand inside articles
        body.insert(rng.randint(0, len(body)), part(rng.choice(REST), False))
    if frame.startswith(("<article", "<main>")) and rng.random() < 0.3:
        body.insert(0, part("<header><h1>{}</h1><p>{}</p></header>", True))
    opened, closed = rng.choice(PAGES).split("{}")
    return [(opened, False), *some(REST, 4, False), (before, True), *body, (after, True), *some(REST, 5, False), (closed, False)]
