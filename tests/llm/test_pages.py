"""Article text of hand-written pages. None of them comes from the layouts that the model learns from."""

import pytest

from ledgerwise.llm import page_text

WORDS = ["How bees find home", "Bees learn the way by sight.", "They turn around and look at the hive before they leave."]
TEXT = "".join(f"<{t}>{w}</{t}>" for t, w in zip(("h1", "p", "p"), WORDS))
MENU = "<nav><ul><li><a href='/'>Start</a></li><li><a href='/n'>News</a></li></ul></nav>"
END = "<footer><p>&copy; 2025 The Bee Paper</p></footer>"
POSTS = "<h3>Recent posts</h3><ul><li><a href='/1'>Wasps</a></li><li><a href='/2'>Hornets</a></li></ul>"
NOTES = "<div id='comments'><div class='comment'><p>Nice read!</p></div><div class='comment'><p>I disagree.</p></div></div>"
ARTICLE, ENTRY = f"<article>{TEXT}</article>", f"<div class='entry-content'>{TEXT}</div>"

PAGES = {
    "state words on body": f"<body class='single has-sidebar comments-open'>{MENU}{ARTICLE}{END}</body>",
    "column words on body": f"<body class='right-sidebar'>{MENU}{ENTRY}{END}</body>",
    "notice words on html": f"<html class='js no-cookie-notice'><body>{MENU}{ARTICLE}{END}</body></html>",
    "ad words on body": f"<html><body class='with-ads menu-closed'>{MENU}{ENTRY}{NOTES}{END}</body></html>",
    "form around the page": f"<body><form method='post' action='/'>{MENU}{ARTICLE}{END}</form></body>",
    "form around an entry": f"<body><form id='aspnetForm'>{MENU}{ENTRY}{END}</form></body>",
    "wrapper with a footer word": f"<body><div id='page' class='has-sticky-footer'>{MENU}<main>{TEXT}</main>{END}</div></body>",
    "two columns": f"<body>{MENU}<div class='row'><div class='col-8'>{ENTRY}</div><div class='col-4'>{POSTS}</div></div>{END}</body>",
    "left column first": f"<body><div class='left'>{POSTS}</div><div class='middle'>{ENTRY}</div>{END}</body>",
    "aside": f"<body>{ARTICLE}<aside>{POSTS}</aside>{END}</body>",
    "own header": f"<body>{MENU}<article><header><h1>{WORDS[0]}</h1></header><p>{WORDS[1]}</p><p>{WORDS[2]}</p></article>{END}</body>",
    "comments": f"<body>{MENU}{ARTICLE}{NOTES}{END}</body>",
    "comments that are articles": f"<body>{ARTICLE}<div id='comments'><article class='comment-body'><p>Well said.</p></article></div>{END}</body>",
    "open head": f"<html><head><title>Bees</title><meta charset=utf-8><body>{MENU}{ARTICLE}{END}",
    "script and style": f"<head><style>p > a {{}}</style></head><script>if (1 < 2) document.write('<p>no</p>')</script>{ARTICLE}",
    "brackets in an attribute": ARTICLE.replace("<p>", "<p title=\"1 < 2 > 0\" data-x='<b>'>"),
    "a quote inside a value": ARTICLE.replace("<p>", "<p title=it's class=x>"),
    "comment markup": ARTICLE.replace("<p>", "<!-- <p>no</p> --><p>"),
    "open paragraphs": ARTICLE.replace("</p>", ""),
    "spaces and references": ARTICLE.replace("by sight", "by&#32;\n\t sight"),
    "upper case": f"<BODY CLASS='HAS-SIDEBAR'>{MENU.upper()}<ARTICLE>{TEXT}</ARTICLE></BODY>",
    "cookie notice": f"<body><div class='cookie-bar consent'><p>We use cookies.</p><button>Fine</button></div>{ARTICLE}{END}",
    "no markup around": TEXT,
}


@pytest.fixture(scope="module")
def model():
    return page_text.train()


@pytest.mark.parametrize("name", PAGES)
def test_the_article_is_what_is_left(model, name):
    assert page_text.article_text(PAGES[name], model) == "\n\n".join(WORDS)


def test_pages_without_text(model):
    assert [page_text.article_text(p, model) for p in (None, "", "<p></p>", "<script>x", "<")] == ["", "", "", "", "<"]
