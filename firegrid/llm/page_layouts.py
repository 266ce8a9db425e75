"""Pages with known main text, composed to fit the extraction model.

The layouts follow habits of real sites: semantic elements or plain ``div`` with telling class
names, menus of links, adverts within articles, comments below them. Their words are made up, as
the model looks at structure, amounts and punctuation only.
"""

from __future__ import annotations

from random import Random

from firegrid.llm.page_tree import LABEL

MAIN, REST = f'{LABEL}="main"', f'{LABEL}="rest"'


def words(random: Random, least: int, most: int) -> str:
    """Made-up words in sentences, sometimes with other separators."""
    mark = random.choice([". ", ". ", ". ", " | ", " "])
    said = ["".join(random.choices("aeionrst", k=random.randint(2, 9))) for _ in range(random.randint(least, most))]
    return "".join(w.capitalize() + (mark if random.random() < 0.15 else ", " if random.random() < 0.1 else " ") for w in said) + "."


def links(random: Random, least: int, most: int) -> str:
    items = [f'<a href="/x">{words(random, 1, 3)}</a>' for _ in range(random.randint(least, most))]
    return f"<ul><li>{'</li><li>'.join(items)}</li></ul>" if random.random() < 0.7 else " ".join(items)


def part(random: Random, tags: tuple[str, ...], names: tuple[str, ...], inner: str, label: str = REST) -> str:
    """An element of one of the tags; a ``div`` or ``section`` always has one of the names, others sometimes."""
    tag = random.choice(tags)
    named = tag in ("div", "section", "p") or random.random() < 0.4
    name = f' {random.choice(["class", "id"])}="{random.choice(["", "site-", "page-", "main-"][:1 + 3 * (label == REST)])}{random.choice(names)}"'
    return f"<{tag} {label}{name * named}>{inner}</{tag}>"


def paragraphs(random: Random, least: int, most: int) -> str:
    tag = random.choice(["p", "p", "p", "p", "div"])
    return "".join(f"<{tag}>{words(random, 1, random.choice([4, 15, 60, 200]))}</{tag}>" for _ in range(random.randint(least, most)))


def loose(random: Random) -> str:
    """Text without elements of its own, with line breaks at most."""
    return "".join(f"{words(random, 5, random.choice([15, 60, 200]))}<br><br>" for _ in range(random.randint(1, 8)))


def boilerplate(random: Random) -> str:
    """A part of a page that is not its main text."""
    lines = lambda: words(random, 2, random.choice([8, 30, 80]))
    return random.choice([
        lambda: part(random, ("nav", "nav", "div"), ("nav", "menu", "navigation", "breadcrumbs"), links(random, 2, 12)),
        lambda: part(random, ("header", "header", "div"), ("header", "masthead", "banner"), f"<h1>{words(random, 1, 4)}</h1>" * random.randint(0, 1) + lines()),
        lambda: part(random, ("footer", "footer", "div"), ("footer", "copyright"), f"&copy; {lines()}" + links(random, 1, 4) * random.randint(0, 1)),
        lambda: part(random, ("aside", "aside", "div"), ("sidebar", "widget", "related", "related-posts"), f"<h3>{words(random, 1, 3)}</h3>" + random.choice([links(random, 2, 8), f"<p>{lines()}</p>"])),
        lambda: part(random, ("div", "div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot", "banner-ad"), random.choice([lines(), f"<p>{lines()}</p>"])),
        lambda: part(random, ("div", "section", "dialog", "p"), ("cookie-notice", "cookie", "consent", "notice", "alert", "popup", "gdpr"), lines()),
        lambda: part(random, ("form", "form", "div"), ("newsletter", "subscribe", "login", "search", "contact-form"), f"<label>{lines()}</label><input name='q'><button>{words(random, 1, 2)}</button>"),
        lambda: f"<span {REST}>{random.choice([words(random, 1, 6), links(random, 1, 1)])}</span>",
        lambda: part(random, ("div", "ul"), ("share", "social", "share-buttons", "tags", "toolbar"), "".join(f"<li>{words(random, 1, 2)}</li>" for _ in range(4))),
    ])()


def comments(random: Random) -> str:
    each = [random.choice([f"<p>{words(random, 3, 60)}</p>", f'<div class="comment"><b>{words(random, 1, 2)}</b><p>{words(random, 3, 60)}</p></div>',
                           f"<li>{words(random, 3, 60)}</li>", f"<article><p>{words(random, 3, 60)}</p></article>"]) for _ in range(random.randint(1, 8))]
    return part(random, ("section", "div", "div", "ol"), ("comments", "comment-list", "responses", "discussion", "disqus_thread", "comments-area"),
                f"<h3>{words(random, 1, 3)}</h3>" * random.randint(0, 1) + "".join(each))


def labelled_page(seed: int) -> str:
    """A page whose elements tell in an attribute where main text and other parts begin."""
    random = Random(seed)
    body = [f"<h1>{words(random, 1, 14)}</h1>" * (random.random() < 0.8)]
    for _ in range(random.randint(1, 5)):
        body.append(random.choice([
            lambda: paragraphs(random, 1, 8), lambda: paragraphs(random, 1, 8), lambda: f"<h2>{words(random, 1, 6)}</h2>{paragraphs(random, 1, 4)}",
            lambda: f"<ul><li>{words(random, 2, 20)}</li><li>{words(random, 2, 20)}</li></ul>", lambda: f"<blockquote>{words(random, 4, 50)}</blockquote>",
            lambda: f"<div>{paragraphs(random, 1, 3)}</div>", lambda: f"<table><tr><td>{words(random, 1, 5)}</td><td>{words(random, 1, 5)}</td></tr></table>",
            lambda: f"<pre>{words(random, 3, 40)}</pre>", lambda: f"<section>{paragraphs(random, 1, 3)}</section>", lambda: boilerplate(random)])())
    if random.random() < 0.3:
        body.append(comments(random))
    text = "".join(body)
    main = part(random, ("article", "article", "article", "main", "div", "div"), ("content", "post", "entry", "article-body", "story", "main-text"), text, MAIN)
    plain = random.random()
    if plain < 0.2:  # nothing but plain elements around the text
        main = f"<div {MAIN}>{'<div>' * (depth := random.choice([0, 0, 1, 2, 3]))}{text}{'</div>' * depth}</div>"
    elif plain < 0.4:  # nothing at all around it
        main = text
    elif plain < 0.5:
        main = body[0] + loose(random) + random.choice(["", paragraphs(random, 1, 3)])
    below = [boilerplate(random) for _ in range(random.randint(0, 4))] + [comments(random) for _ in range(random.random() < 0.3)]
    random.shuffle(below)
    page = "".join(boilerplate(random) for _ in range(random.randint(0, 4))) + main + "".join(below)
    for _ in range(random.choice([0, 0, 1, 2])):
        page = f'<div{random.choice(["", " id=wrapper", " class=container", " class=page"])}>{page}</div>'
    return f"<html><head><title>{words(random, 1, 5)}</title></head><body>{page}</body></html>"
