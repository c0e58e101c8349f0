"""Labelled pages to learn page structure from, put together from labelled building blocks.

All names and texts in them are made up.  The attribute ``data-main`` marks
what belongs to a page's main text ("yes") and what does not ("no"); it holds
for everything inside an element until the next such attribute.
"""

from __future__ import annotations

import random

WORDS = (
    "river gauge the of and water level rose slowly after a long dry season while people near its banks kept records"
    " for many years in small books that nobody read until now"
).split()

# Where the main text stands, the most common places several times.
MAIN = [
    *["<article>{}</article>"] * 8,
    '<article class="post">{}</article>',
    '<div class="row"><article>{}</article></div>',
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div role="main">{}</div>',
    '<div id="content">{}</div>',
    '<div id="main-content"><div class="inner">{}</div></div>',
    '<div class="post-content">{}</div>',
    '<div class="entry">{}</div>',
    '<div class="article-body">{}</div>',
    '<section class="story">{}</section>',
    '<div class="text">{}</div>',
    '<table><tr><td class="body">{}</td></tr></table>',
    *["<div>{}</div>"] * 4,
    "<section>{}</section>",
]

# What surrounds it; {w} is a word or two, {s} a sentence, {l} a list of links, {p} a few paragraphs.
AROUND = [
    "<nav>{l}</nav>",
    '<nav class="navbar" role="navigation">{l}</nav>',
    '<div class="menu">{l}</div>',
    '<ul id="main-menu"><li><a href="/">{w}</a></li><li><a href="/b">{w}</a></li></ul>',
    '<div class="breadcrumbs"><a href="/">{w}</a> / <a href="/b">{w}</a> / {w}</div>',
    '<header><h1>{w}</h1><p>{s}</p></header>',
    '<header class="site-header"><a href="/">{w}</a><p>{s}</p></header>',
    '<div id="header"><h2>{w}</h2>{l}</div>',
    '<div class="masthead"><p>{s}</p></div>',
    '<div class="site-head logo brand">{s} <a href="/">{w}</a></div>',
    '<div class="top-bar">{w} <a href="/">{w}</a></div>',
    "<footer>&copy; {w}.example.com &middot; {s}</footer>",
    "<footer><p>{s}</p>{l}</footer>",
    '<div id="footer"><p>&copy; 2020 {w}. {s}</p></div>',
    '<div class="copyright">&copy; {w}</div>',
    "<aside><h3>{w}</h3>{p}</aside>",
    '<aside class="widget"><p>{s}</p>{l}</aside>',
    '<div class="sidebar"><h3>{w}</h3><p>{s}</p><p>{s}</p></div>',
    '<div id="sidebar-right">{l}<p>{s}</p></div>',
    '<div class="ad">{s}</div>',
    '<div class="ads">{s}</div>',
    '<div class="advert"><p>{s}</p></div>',
    '<div id="advertisement"><a href="/buy">{s}</a></div>',
    '<div class="banner"><p>{s}</p></div>',
    '<div class="promo"><h4>{w}</h4><p>{s}</p></div>',
    '<div class="sponsored sponsor"><p>{s}</p></div>',
    '<div class="cookie-notice"><p>{s}</p><p>{s}</p></div>',
    '<div id="cookies">{s}</div>',
    '<div class="notice" role="alert">{s}</div>',
    '<div class="consent gdpr privacy"><p>{s}</p></div>',
    '<div class="alert warning">{s}</div>',
    '<div class="popup modal overlay" role="dialog"><p>{s}</p></div>',
    "<form action='/q'><label>{w}</label><input name=q><p>{s}</p></form>",
    '<form class="search">{w} <input></form>',
    '<div class="newsletter subscribe signup"><p>{s}</p><form>{w}<input></form></div>',
    '<div class="login">{s}</div>',
    '<div class="share social"><a href="/s">{w}</a> <a href="/t">{w}</a></div>',
    '<div class="related"><h3>{w}</h3>{l}</div>',
    '<section class="recommended more">{l}<p>{s}</p></section>',
    '<div class="tags">{l}</div>',
    '<div class="author-bio meta byline">{s}</div>',
    '<div class="pagination pager">{l}</div>',
    '<section class="comments"><h3>{w}</h3><div class="comment"><p>{s}</p></div><div class="comment">{p}</div></section>',
    '<section class="comments"><h2>{w}</h2>{p}</section>',
    '<section id="comments"><article class="comment">{p}</article></section>',
    '<div id="comments"><h2>{w}</h2>{p}</div>',
    '<div class="user-comments">{p}</div>',
    '<section class="related"><h2>{w}</h2><p>{s}</p></section>',
    '<section class="newsletter"><p>{s}</p></section>',
    '<section class="sidebar"><h2>{w}</h2><p>{s}</p></section>',
    '<section class="ad"><p>{s}</p></section>',
    '<ol class="comment-list"><li><b>{w}</b><p>{s}</p></li><li><p>{s}</p>{p}</li></ol>',
    '<div class="comment"><p>{s}</p></div>',
    '<article class="comment"><p>{s}</p><p>{s}</p></article>',
    '<section id="reader-comments"><article class="reply">{p}</article></section>',
    '<div id="disqus_thread" class="discussion responses replies"><p>{s}</p>{p}</div>',
    "<div hidden><p>{s}</p></div>",
    '<div style="display:none">{s}</div>',
    '<div class="xq">{l}</div>',
    '<div class="xq"><h2>{w}</h2>{l}</div>',
    "<div>{l}</div>",
    '<p><a href="/">{w}</a> | <a href="/b">{w}</a> | <a href="/c">{w}</a></p>',
    '<div><ul><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li><li><a href="/c">{w}</a></li></ul></div>',
]

# Parts of the main text itself.
INSIDE = [
    "<h1>{w} {w} {w}</h1>",
    "<h2>{w} {w}</h2>",
    "<ul><li>{w}</li><li>{s}</li><li>{s}</li></ul>",
    "<ol><li>{s}</li><li>{w} {w}</li></ol>",
    "<blockquote><p>{s}</p></blockquote>",
    "<figure><img src=x><figcaption>{s}</figcaption></figure>",
    "<table><tr><th>{w}</th><th>{w}</th></tr><tr><td>{w}</td><td>{w} {w}</td></tr></table>",
    "<pre>{w} {w}</pre>",
    "<dl><dt>{w}</dt><dd>{s}</dd></dl>",
    '<p><a href="/x">{w} {w}</a></p>',
    "<div><p>{s}</p></div>",
    "<section><h2>{w}</h2>{p}</section>",
    "<p><b>{s}<br>",
]


def sentence(pick: random.Random, least: int, most: int) -> str:
    return " ".join(pick.choices(WORDS, k=pick.randint(least, most))).capitalize() + "."


def fill(pattern: str, pick: random.Random) -> str:
    """A building block with its places filled."""
    while "{" in pattern:
        links = "".join(f'<li><a href="/{n}">{pick.choice(WORDS)}</a></li>' for n in range(pick.randint(2, 7)))
        for mark, value in {
            "{w}": pick.choice(WORDS).capitalize(),
            "{s}": sentence(pick, 2, 25),
            "{l}": f"<ul>{links}</ul>",
            "{p}": "<p>{s}</p>" * pick.randint(1, 3),
        }.items():
            pattern = pattern.replace(mark, value, 1)
    return pattern


def marked(block: str, main: str) -> str:
    """A building block with ``data-main`` on its first element."""
    end = min(at for at in (block.find(" "), block.find(">")) if at > 0)
    return f'{block[:end]} data-main="{main}"{block[end:]}'


def labelled_pages(count: int = 500, seed: int = 1) -> list[str]:
    """Pages in which every layout and every building block occurs several times."""
    pick, pages = random.Random(seed), []
    for _ in range(count):
        around = [marked(fill(pattern, pick), "no") for pattern in pick.sample(AROUND, pick.randint(2, 10))]
        cut = pick.randint(0, len(around))
        parts = [fill("<h1>{w} {w} {w}</h1>", pick)] if pick.random() < 0.7 else []
        interrupted = pick.choice((0.0, 0.1, 0.6))
        for _ in range(pick.choice((1, 1, 2, 3, 5, 12))):
            parts.append(f"<p>{sentence(pick, 1, pick.choice((3, 12, 25, 25, 25, 40, 150)))}</p>")
            if pick.random() < 0.25:
                parts.append(fill(pick.choice(INSIDE), pick))
            if pick.random() < interrupted:
                parts.append(marked(fill(pick.choice(AROUND), pick), "no"))
        main = marked(pick.choice(MAIN), "yes").replace("{}", "".join(parts))
        body = "".join([*around[:cut], main, *around[cut:]])
        wrapped = pick.choice(["{}", "{}", '<div id="page">{}</div>', '<div class="wrapper container">{}</div>'])
        pages.append(f"<html><head><title>x</title></head><body>{wrapped.replace('{}', body)}</body></html>")
    return pages
