"""Labelled example pages for the main-text model.

The pages are made up: layouts common on the web, put together at random from
the parts below. ``data-main`` says whether an element and what it holds is
main text (1) or not (0).
"""

from __future__ import annotations

import random

SENTENCES = (
    "The river rose again last night, and two roads near the bridge stay closed.",
    "Nobody expected the small team to finish in time, but they did.",
    "Prices fell for the third month in a row.",
    "She moved to the coast, opened a workshop and never looked back.",
    "Results are due in spring.",
    "Several readers asked how the new timetable works, so here is a short guide.",
)
CONTENT = ("<p>{t}</p>", "<p>{t} {t}</p>", "<h2>{s}</h2>", "<blockquote>{t}</blockquote>", "<ul><li>{s}</li><li>{s}</li></ul>",
           "<p><a href='/x'>{s}</a> {t}</p>", "<table><tr><td>{s}</td><td>{s}</td></tr></table>", "<pre>{s}</pre>",
           "<figure><figcaption>{s}</figcaption></figure>", "<ol><li>{t}</li></ol>", "<div>{t}</div>", "<h3>{s}</h3>")
MAIN = ("<article>", "<main>", "<div class='article-body'>", "<div id='content'>", "<div class='post'>", "<section class='entry'>",
        "<div class='story text'>", "<div role='main'>", "<td class='main'>", "<div class='page'><article class='post'>")
NOT_MAIN = {
    "nav": "menu navigation navbar breadcrumb breadcrumbs topbar toolbar pagination pager skip links",
    "header": "header masthead banner branding logo top",
    "footer": "footer copyright legal bottom colophon imprint",
    "aside": "sidebar side aside widget related recommended trending popular more rail complementary tags",
    "div": "ad ads advert adverts advertisement sponsored sponsor promo promotion banner outbrain teaser",
    "section": "comments comment replies reply discussion respond disqus reactions",
    "form": "form search login signup newsletter subscribe subscription contact",
    "dialog": "cookie cookies consent notice notices gdpr popup modal overlay alert paywall message",
    "ul": "social share sharing follow buttons",
}
INNER = ("<ul><li><a href='/a'>{s}</a></li><li><a href='/b'>{s}</a></li></ul>", "<p>{t}</p>", "{s}", "<a href='/c'>{s}</a>",
         "<div>{t}</div>", "<h3>{s}</h3><p>{t}</p>", "<p>{s}</p>", "<li><a href='/d'>{s}</a></li>")


def example_pages(count: int = 240, seed: int = 7) -> list[str]:
    """``count`` pages, the same ones for the same seed."""
    rng = random.Random(seed)

    def fill(pattern: str) -> str:
        while "{t}" in pattern:
            pattern = pattern.replace("{t}", " ".join(rng.choices(SENTENCES, k=rng.randint(1, 6))), 1)
        while "{s}" in pattern:
            pattern = pattern.replace("{s}", " ".join(rng.choice(SENTENCES).split()[:rng.randint(1, 6)]), 1)
        return pattern

    def other() -> str:
        tag = rng.choice(list(NOT_MAIN))
        name = rng.choice(NOT_MAIN[tag].split())
        named = rng.random()
        attrs = "" if named < 0.3 and tag != "div" and tag != "section" and tag != "ul" else f" class='{name}'" if named < 0.8 else f" id='{name}'"
        tag = tag if rng.random() < 0.6 else "div"
        attrs = attrs or (f" class='{name}'" if tag == "div" else "")
        return f"<{tag}{attrs} data-main='0'>{fill(rng.choice(INNER))}</{tag}>"

    pages = []
    for _ in range(count):
        opening = rng.choice(MAIN)
        inside = [fill(rng.choice(CONTENT)) for _ in range(rng.randint(1, 9))]
        inside.insert(0, f"<h1>{fill('{s}')}</h1>" if rng.random() < 0.7 else "")
        for _ in range(rng.choice((0, 0, 1, 2))):
            inside.insert(rng.randint(0, len(inside)), other())
        last = opening.rindex("<")
        tag = opening[last + 1:].split(" ")[0].strip(">")
        main = opening[:last] + opening[last:-1] + f" data-main='1'>{''.join(inside)}</{tag}>"
        before = "".join(other() for _ in range(rng.randint(0, 4)))
        after = "".join(other() for _ in range(rng.randint(0, 4)))
        pages.append(f"<html><body>{before}{main}{after}</body></html>")
    return pages
