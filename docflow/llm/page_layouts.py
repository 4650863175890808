"""Labelled web pages to train the text extraction on: common layouts filled with made-up words."""

from __future__ import annotations

import random
from collections.abc import Iterator

#: What surrounds an article. {w}: a few words, {s}: a sentence, {p}: a paragraph, {l}: a list of links.
AROUND = (
    '<nav class="menu"><ul>{l}</ul></nav>',
    "<nav><ul>{l}</ul></nav>",
    '<div id="navigation">{l}</div>',
    '<header class="site-header"><div class="logo">{w}</div><p>{s}</p></header>',
    "<header><h2>{w}</h2><ul>{l}</ul></header>",
    '<div class="breadcrumbs"><a href="/">{w}</a> / <a href="/x">{w}</a></div>',
    '<div id="cookie-notice"><p>{s} {s}</p><button>{w}</button></div>',
    '<div class="alert notice" role="alert">{s}</div>',
    '<aside><h3>{w}</h3><p>{s}</p><ul>{l}</ul></aside>',
    '<div class="sidebar"><h4>{w}</h4><p>{p}</p>{l}</div>',
    '<div class="ad">{s}</div>',
    '<div class="sponsored"><p>{p}</p></div>',
    '<form action="/news" class="newsletter"><p>{s}</p><label>{w}</label><input name="mail"><button>{w}</button></form>',
    "<form><p>{s}</p><button>{w}</button></form>",
    '<div class="related-posts"><h3>{w}</h3><ul>{l}</ul></div>',
    '<div class="share social">{l}</div>',
)
AFTER = (
    '<section id="comments"><h3>{w}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></section>',
    '<div class="comments-area"><h2>{w}</h2><ol><li class="comment"><p>{p}</p><p>{s}</p></li><li><p>{p}</p></li></ol></div>',
    '<div id="disqus_thread"><p>{p}</p></div>',
)
LAST = ("<footer>&copy; {w} &middot; {s}\n{s}</footer>", '<div id="footer"><p>&copy; {w}</p>{l}</div>', '<footer class="site-footer"><p>{p}</p><ul>{l}</ul></footer>')
#: What holds an article; {b}: its blocks.
HOLDERS = (
    "<article>{b}</article>",
    "<main><article>{b}</article></main>",
    '<main id="main">{b}</main>',
    '<div class="post-content">{b}</div>',
    '<div id="content"><div class="entry">{b}</div></div>',
    '<section class="story">{b}</section>',
    '<table><tr><td class="body-text">{b}</td></tr></table>',
    "<div><div>{b}</div></div>",
)
#: An article's blocks; {m} marks each.
BLOCKS = (
    "<p>{m} {p}</p>", "<p>{m} {p}</p>", "<p>{m} {s}</p>", "<p>{m} {w}.</p>", "<p><b>{m} {p}<br>", "<h2>{m} {w}</h2>", "<ul><li>{m} {s}</li><li>{m} {w}</li></ul>",
    "<blockquote><p>{m} {s}</p></blockquote>", "<pre>{m} {w}</pre>", "<table><tr><td>{m} {w}</td><td>{m} {w}</td></tr></table>", "<figure><figcaption>{m} {s}</figcaption></figure>", "<div>{m} {p}</div>",
)
INSIDE = ('<div class="ad">{s}</div>', '<div class="share">{l}</div>', '<aside class="related"><p>{s}</p>{l}</aside>', '<div class="newsletter"><form><p>{s}</p></form></div>')


def labelled_pages(mark: str, count: int = 400, seed: int = 17) -> Iterator[str]:
    """Pages in which the word `mark` stands in every block of the main text, and nowhere else."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghilmnoprstuvwz", k=rng.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))
    sentence = lambda: words(5, 18).capitalize() + rng.choice("...!?")

    def fill(part: str) -> str:
        made = {
            "{w}": lambda: words(1, 4), "{s}": sentence, "{p}": lambda: " ".join(sentence() for _ in range(rng.randint(2, 6))),
            "{l}": lambda: "".join(f'<li><a href="/{word()}">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 7))), "{m}": lambda: mark,
        }
        for key, make in made.items():
            while key in part:
                part = part.replace(key, make(), 1)
        return part

    for _ in range(count):
        body = [f"<h1>{mark} {words(2, 9)}</h1>"] * (rng.random() < 0.8) + [fill(rng.choice(BLOCKS)) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.3:
            body.insert(rng.randint(1, len(body)), fill(rng.choice(INSIDE)))
        before = [fill(x) for x in rng.sample(AROUND, rng.randint(0, 4))]
        after = [fill(x) for x in rng.sample(AROUND, rng.randint(0, 3)) + rng.sample(AFTER, rng.random() < 0.4)]
        end = [fill(rng.choice(LAST))] * (rng.random() < 0.8)
        yield "<html><body>" + "".join([*before, rng.choice(HOLDERS).replace("{b}", "".join(body)), *after, *end]) + "</body></html>"
