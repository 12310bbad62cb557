"""Labelled pages to learn page structure from. Their texts are made up; only the markup matters.

Each page is built from the parts below. ``main`` holds what belongs to the
article, ``rest`` what surrounds it. ``~`` stands for a word, ``_`` for a sentence
and ``=`` for a paragraph of several sentences.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN_FRAMES = [
    "<article>{}</article>", "<main><article>{}</article></main>", '<main id="content">{}</main>',
    '<div class="content">{}</div>', '<div class="post-body">{}</div>', '<div class="article entry-content">{}</div>',
    '<div id="main"><section class="text">{}</section></div>', '<section class="story">{}</section>',
    '<div class="article-body"><div>{}</div></div>', "<div>{}</div>",
]
MAIN_PARTS = [
    "<h1>_</h1>", "<h2>~ ~ ~</h2>", "<p>=</p>", "<p>=</p>", "<p>=</p>", "<p>=</p>", "<p>_</p>", "<p>~ ~.</p>", "<p>~ ~ ~ ~ ~ ~</p>",
    "<p>~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~</p>", "<p>~ ~ ~</p>",
    "<p>_ <a href='/x'>~</a> =</p>", "<blockquote>_</blockquote>", "<ul><li>_</li><li>_</li><li>~ ~ ~</li></ul>",
    "<p><b>_</b><br><p>=</p>", "<div>=</div>", "<table><tr><td>~ ~</td><td>~</td></tr></table>", "<pre>_</pre>",
    "<ul><li><a href='/x'>~ ~ ~</a></li><li><a href='/y'>~ ~</a></li></ul>", "<ol><li><a href='/x'>~</a></li><li><a href='/y'>~ ~</a></li></ol>",
    "<figure><figcaption>_</figcaption></figure>", "<section><h3>~ ~</h3><p>=</p></section>",
]
REST_PARTS = [
    "<nav><ul><li><a href='/a'>~</a></li><li><a href='/b'>~</a></li><li><a href='/c'>~ ~</a></li></ul></nav>",
    "<nav><ul><li><a href='/a'>~.</a></li><li><a href='/b'>~ ~.</a></li><li><a href='/c'>~</a></li></ul></nav>",
    "<header><a href='/'>~</a><div class='tagline'>~ ~ ~</div></header>",
    "<header><h1>~</h1><ul><li><a href='/'>~</a></li><li><a href='/b'>~</a></li></ul></header>",
    '<header class="site-header"><h1><a href="/">~ ~</a></h1><p>~ ~ ~</p></header>',
    '<form action="/s"><label>~</label><input name="q"><p>_</p></form>', "<form><p>~ ~</p><button>~</button></form>",
    '<div class="menu"><a href="/a">~</a> <a href="/b">~</a> <a href="/c">~</a></div>',
    '<div class="ad">_</div>', '<div class="ads banner">~ ~ ~ <a href="/buy">~</a></div>',
    '<div class="advert sponsored"><p>_</p></div>', '<div class="promo"><p>_</p><p>~ ~</p></div>',
    '<aside class="sidebar"><h3>~ ~</h3><ul><li><a href="/1">~ ~ ~</a></li><li><a href="/2">_</a></li></ul></aside>',
    '<aside><p>_</p><p>=</p></aside>', '<div class="sidebar widget"><h4>~</h4><p>_</p></div>',
    '<div class="related"><h3>~</h3><a href="/1">_</a><a href="/2">_</a></div>',
    '<div class="cookie-notice"><p>_</p></div>', '<div id="cookie-banner" class="consent">_ _</div>',
    '<div class="notice">_</div>', '<div class="newsletter subscribe"><p>_</p></div>',
    '<div class="breadcrumbs"><a href="/">~</a> &gt; <a href="/a">~</a></div>',
    '<div class="share social"><a href="/f">~</a><a href="/t">~</a></div>',
    '<section class="comments"><h3>~</h3><div class="comment"><p>=</p></div><div class="comment"><p>_</p></div></section>',
    '<div id="comments"><ol><li class="comment"><b>~</b><p>=</p></li><li class="comment"><p>_</p></li></ol></div>',
    '<footer>&copy; ~ &middot; _</footer>', '<footer><p>~ ~</p><ul><li><a href="/i">~</a></li></ul></footer>',
    '<div class="footer copyright">&copy; ~ ~ _</div>', '<div role="navigation"><a href="/n">~</a></div>',
]
PAGE_FRAMES = ["{}", '<div id="page">{}</div>', '<div class="wrapper"><div class="container">{}</div></div>']
SEED = 3


def _filled(part: str, pick: random.Random) -> str:
    """The part with words, sentences and paragraphs in place of their signs."""
    def sentence() -> str:
        return " ".join("word" for _ in range(pick.randint(5, 20))) + "."

    part = "".join(" ".join(sentence() for _ in range(pick.randint(2, 8))) if c == "=" and after != "'" and after != '"'
                   else c for c, after in zip(part, part[1:] + " "))
    return "".join(sentence() if c == "_" else "word" if c == "~" else c for c in part)


def labelled_pages(count: int) -> Iterator[list[tuple[str, bool | None]]]:
    """Pages as parts of markup: True where it is article, False where not, None for what holds both."""
    pick = random.Random(SEED)
    for _ in range(count):
        rest = [(_filled(x, pick), False) for x in pick.sample(REST_PARTS, pick.randint(2, 7))]
        before, after = pick.choice(MAIN_FRAMES).split("{}")
        main = [(before, True), *((_filled(x, pick), True) for x in pick.choices(MAIN_PARTS, k=pick.randint(1, 12)))]
        for noise in pick.sample(REST_PARTS, pick.choice([0, 0, 0, 1])):
            main.insert(pick.randint(1, len(main)), (_filled(noise, pick), False))
        cut = pick.randint(0, len(rest))
        opened, closed = pick.choice(PAGE_FRAMES).split("{}")
        yield [("<body>" + opened, None), *rest[:cut], *main, (after, None), *rest[cut:], (closed + "</body>", None)]
