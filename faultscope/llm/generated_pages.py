"""Web pages made up at random, to train the block labeller: every site has its own layout and names.

Blocks of the main text start with a word joiner (U+2060), which tells them from all others.
"""

from __future__ import annotations

import numpy as np

# Class and ID words that sites give to their parts.
NAMES = {
    "menu": ["nav", "menu", "navbar", "navigation", "topnav", "links", "breadcrumb", "tabs", "toc", "pagination"],
    "header": ["header", "masthead", "top", "logo", "branding", "site", "tagline", "hero"],
    "advert": ["ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "promotion", "adsense"],
    "notice": ["cookie", "cookies", "consent", "notice", "alert", "gdpr", "popup", "modal", "overlay", "message", "warning"],
    "sidebar": ["sidebar", "side", "widget", "related", "popular", "trending", "recommended", "more", "archive", "aside"],
    "form": ["form", "newsletter", "subscribe", "signup", "login", "search", "contact"],
    "comments": ["comments", "comment", "replies", "reply", "discussion", "responses", "thread", "disqus", "reader"],
    "footer": ["footer", "bottom", "copyright", "legal", "colophon", "credits"],
    "extras": ["share", "social", "tags", "author", "byline", "meta", "date", "bio"],
    "content": ["content", "article", "post", "entry", "story", "body", "text", "main", "page", "single"],
}
TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "advert": ["div", "aside", "section", "ins"],
        "notice": ["div", "section", "aside", "dialog"], "sidebar": ["aside", "div", "section"], "form": ["form", "div"],
        "comments": ["section", "div", "ol"], "footer": ["footer", "div"], "extras": ["div", "ul", "section"],
        "content": ["article", "main", "div", "section"]}
PHRASES = {
    "notice": ["We use cookies to improve this site.", "Accept all", "By continuing you agree to our privacy policy."],
    "form": ["Subscribe to our newsletter", "Your email address", "Send", "Log in", "Search", "Sign up for updates."],
    "footer": ["&copy; 2024", "All rights reserved.", "Privacy policy", "Terms of use", "&middot;"],
    "comments": ["Reply", "Leave a comment", "3 comments", "says:", "I agree with this."],
    "sidebar": ["Related articles", "Most read", "Read more", "See also"], "advert": ["Advertisement", "Sponsored", "Buy now"],
    "extras": ["Share this", "Posted by", "Tags:"], "header": ["Welcome"], "menu": ["Home", "About", "Contact", "News"],
}


def generated_page(random: np.random.Generator) -> str:
    pick = lambda options: options[int(random.integers(len(options)))]
    chance = lambda share: random.random() < share
    letters = list("eeeeaaaooiinnttssrrhldcumfpgwybvkéüñ")
    word = lambda: "".join(random.choice(letters, int(random.integers(1, 11))))
    noise = pick(["", "", "", "", "***", "$$$", "!!", " |"])

    def prose(least: int, most: int) -> str:
        text = " ".join(word() + (pick([".", ","]) if chance(0.12) else "") + noise for _ in range(int(random.integers(least, most))))
        return (text.upper() if noise == "!!" else text.capitalize()) + ("." if chance(0.85) else "")

    def box(kind: str, inside: str) -> str:
        tag, names = pick(TAGS[kind]), ""
        # A part of the page is known by its element, by its name or by both.
        if tag in ("div", "section", "ul", "ol", "ins", "main") or chance(0.4):
            own = pick(NAMES[kind]) + (pick(["-", "_", " "]) + pick(["box", "wrap", "inner", "list", "1", pick(NAMES[kind])]) if chance(0.4) else "")
            names = f' {pick(["class", "class", "id"])}="{own}"'
        return f"<{tag}{names}>{inside}</{tag}>"

    def part(kind: str) -> str:
        link = lambda text: f'<a href="/{word()}">{text}</a>'
        short = lambda: pick(PHRASES[kind]) if chance(0.4) else prose(1, 5)
        if kind == "menu" or (kind in ("sidebar", "extras", "footer") and chance(0.5)):
            inside = "<ul>" + "".join(f"<li>{link(word() if chance(0.6) else short())}</li>" for _ in range(random.integers(2, 9))) + "</ul>"
        elif kind == "comments":
            inside = f"<h3>{short()}</h3>" * chance(0.6) + "".join(
                f'<div class="{pick(NAMES[kind])}"><b>{word()}</b><p>{prose(4, 50)}</p></div>' if chance(0.6) else f"<p>{prose(4, 50)}</p>"
                for _ in range(random.integers(1, 7)))
        elif kind == "form":
            inside = "".join(f"<p>{short()}</p>" if chance(0.5) else f"<label>{short()}</label><input><button>{short()}</button>"
                             for _ in range(random.integers(1, 4)))
        else:
            inside = "".join(pick(["{}", "<p>{}</p>", "<h3>{}</h3>", "<div>{}</div>"]).format(prose(3, 40) if chance(0.7) else short())
                             for _ in range(random.integers(1, 3)))
            if kind == "footer" and chance(0.7):
                inside = f"&copy; {word()}.example.com &middot; {inside}"
        return box(kind, inside)

    def content() -> str:
        # Some texts are mostly short paragraphs, and some repeat a few of them.
        mark, parts, brief, refrain = "\u2060", [], pick([0.15, 0.3, 0.7]), prose(1, 6)
        if chance(0.85):
            parts.append(f"<h1>{mark}{prose(2, 14)}</h1>")
        for _ in range(int(random.integers(1, 16))):
            form = random.random()
            if form < 0.72:
                parts.append(f"<p>{mark}{(refrain if chance(0.4) else prose(1, 12)) if chance(brief) else prose(8, 90)}</p>")
            elif form < 0.8:
                parts.append(f"<p><b>{mark}{prose(5, 60)}<br>")
            elif form < 0.86:
                parts.append(f"<h2>{mark}{prose(1, 8)}</h2>")
            elif form < 0.9:
                parts.append("<ul>" + "".join(f"<li>{mark}{prose(2, 20)}</li>" for _ in range(random.integers(2, 6))) + "</ul>")
            elif form < 0.94:
                parts.append(f"{pick(['<blockquote>', '<pre>', '<div>', '<figcaption>'])}{mark}{prose(4, 40)}")
                parts[-1] += "</" + parts[-1][1 : parts[-1].index(">")] + ">"
            else:
                parts.append(part(pick(["advert", "sidebar", "extras", "form", "notice"])))
        return box("content", "".join(parts))

    before = [part(k) for k in ("notice", "header", "menu", "advert", "sidebar") if chance(0.5)]
    after = [part(k) for k in ("extras", "advert", "sidebar", "comments", "form", "footer", "notice") if chance(0.45)]
    wrap = pick(["{}", "{}", "<div>{}</div>", '<div class="container">{}</div>', '<div id="page"><div class="row">{}</div></div>'])
    return "<html><body>" + wrap.format("".join([*before, content(), *after])) + "</body></html>" * chance(0.9)
