"""Small made-up web pages with labelled text, from which the content model learns.

In the markup, ``data-main`` marks an element whose text is the page's main text,
and ``data-other`` one inside it whose text is not. Labels hold for everything below.
"""

from __future__ import annotations

from itertools import cycle

SENTENCES = (
    "The ferry leaves at dawn, and most of the village comes down to the harbour to see it off.",
    "Nobody had expected the survey to take three winters, least of all the two people who began it.",
    "In the end the committee kept both proposals and asked the engineers to compare their costs.",
    "Rain fell.",
    "Seeds from the northern slopes sprout later, but they survive a late frost better than the others do.",
    "She wrote the letter twice. The second one was shorter, kinder and a good deal less honest.",
    "Why does the old bridge still stand? Its builders used twice the stone that they needed.",
)
SHORT = ("Home", "About us", "Contact", "Prices", "Archive", "More", "Next page", "Subscribe", "Log in")
NOTES = ("Save a third on your first order today.", "We use cookies to improve this site.",
         "Copyright by the publisher. All rights reserved.", "Great piece, thank you for writing it!",
         "I do not agree with this at all. The bridge was rebuilt twice.", "Enter your address.",
         "I grew up next to that harbour, and what you write about the winter of the flood is simply not true.",
         "Our partners offer two nights by the sea, with breakfast, for less than you would pay for one at home.",
         "This site belongs to a small publisher in the north. Write to us if you want to print a text elsewhere.")

# Tag and class names that sites give to what surrounds an article.
SURROUNDINGS = (
    ("nav", ""), ("nav", "menu"), ("ul", "menu"), ("div", "navigation"), ("div", "breadcrumbs"), ("div", "navbar"),
    ("header", ""), ("header", "site-header"), ("div", "header"), ("div", "top-bar"), ("div", "masthead"),
    ("footer", ""), ("footer", "site-footer"), ("div", "footer"), ("div", "copyright"),
    ("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "widget"), ("section", "related"),
    ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("section", "promo"),
    ("div", "sponsored"), ("div", "banner"), ("div", "cookie-notice"), ("div", "cookie-banner"), ("div", "notice"),
    ("div", "consent"), ("div", "popup"), ("div", "modal"), ("div", "alert"), ("form", ""), ("form", "search"),
    ("div", "newsletter"), ("div", "subscribe"), ("div", "login"), ("div", "share"), ("div", "social"),
    ("section", "comments"), ("div", "comments"), ("div", "comment"), ("ol", "comment-list"), ("div", "replies"),
    ("div", "disqus"), ("div", "tags"), ("div", "pagination"),
)
CONTAINERS = (
    '<article data-main>{}</article>', '<main data-main>{}</main>', '<div class="content" data-main>{}</div>',
    '<main><article data-main>{}</article></main>', '<div id="main"><div class="post" data-main>{}</div></div>',
    '<div class="article-body" data-main>{}</div>', '<section class="entry-content" data-main>{}</section>',
    '<div class="page"><div class="story text" data-main>{}</div></div>', '<div><div data-main>{}</div></div>',
    '<div class="wrapper"><div class="col" data-main>{}</div></div>', '<div id="wrap" data-main>{}</div>',
)
BODIES = (
    "<h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p>", "<h1>{3}</h1><p><b>{0}</b> {1}<br>{2}</p>", "<p>{0} {2}</p>",
    "<h2>{3}</h2><p>{4}</p><ul><li>{0}</li><li>{3}</li></ul><p>{5}</p>", "<p>{3}</p>",
    "<h1>{3}</h1><blockquote><p>{1}</p></blockquote><p>{0} {4}</p><pre>{3}</pre><p>{6}</p>",
    "<h1>{6}</h1><p>{3}</p><table><tr><td>{3}</td><td>{0}</td></tr></table><figure><figcaption>{3}</figcaption></figure>",
)
# Texts whose paragraphs have no tag that tells them from other blocks.
PLAIN_BODIES = (
    "<div>{3}</div><div>{0}</div><div>{1}</div><div>{2}</div>", "{0}<br><br>{4} {2}<br><br>{5}<br>{1}",
    "<h1>{3}</h1><div><div>{4}</div><div>{5}</div></div><div>{6}</div>", "<h2>{3}</h2><p>{0}</p><p>{1}</p><p>{2} {4}</p>",
)
# Names that say nothing, as main text and surroundings have them alike.
VAGUE = ("", "", "box", "block", "row", "col", "inner", "c1", "module", "wrapper", "left", "container")
# Names that say the opposite of what the element holds.
MISLEADING_MAIN = ("sidebar", "ad", "widget", "menu", "footer", "comment", "share", "header", "related", "banner")
MISLEADING_OTHER = ("content", "article", "post", "main", "story", "text", "entry", "body")


def unnamed_pages() -> list[str]:
    """Pages on which names say nothing or mislead, so that lengths, links and the parents must tell."""
    bodies, notes, pages = cycle(PLAIN_BODIES), cycle(NOTES), []
    for place in range(120):
        texts = SENTENCES[place % 7:] + SENTENCES[:place % 7]
        main, other = VAGUE[place % 12], VAGUE[place * 5 % 12]
        if place % 6 == 0:
            main = MISLEADING_MAIN[place // 6 % 10]
        if place % 6 == 3:
            other = MISLEADING_OTHER[place // 6 % 8]
        body = "".join(next(bodies).format(*texts[n:], *texts[:n]) for n in range(1 + place % 3))
        links = "".join(f"<li><a href='/{n}'>{word}</a></li>" for n, word in enumerate(SHORT[place % 4:]))
        teasers = "".join(f"<div><a href='/{n}'>{SENTENCES[(place + n) % 7]}</a></div>" for n in range(3))
        before = f'<div class="{other}" data-other>{(f"<ul>{links}</ul>", teasers)[place % 2]}</div>'
        after = f'<div class="{other}" data-other>{(next(notes), teasers, SHORT[place % 9])[place % 3]}</div>'
        text = f'<div class="{main}" data-main>{body}</div>'
        if place % 4 > 1:
            text = f'<div class="{VAGUE[place * 7 % 12]}">{text}</div>'
        pages.append(f"<html><head><title>t</title></head><body>{before}{text}{after}</body></html>".replace(' class=""', ""))
    return pages


def labelled_pages() -> list[str]:
    """One page for every kind of surrounding, in turn before, after and inside the main text, and unnamed ones."""
    containers, bodies, notes, starts = cycle(CONTAINERS), cycle(BODIES), cycle(NOTES), cycle(range(len(SENTENCES)))
    pages = []
    for place, (tag, name) in enumerate(SURROUNDINGS * 6):
        links = "".join(f"<li><a href='/{n}'>{word}</a></li>" for n, word in enumerate(SHORT[place % 4:]))
        inner = (f"<ul>{links}</ul>", f"<h3>{SHORT[place % 9]}</h3><p>{next(notes)}</p><p>{next(notes)}</p>",
                 next(notes))[place // len(SURROUNDINGS) % 3]
        around = f'<{tag} class="{name}" data-other>{inner}</{tag}>'
        first = next(starts)
        texts = SENTENCES[first:] + SENTENCES[:first]
        body = "".join(next(bodies).format(*texts[n:], *texts[:n]) for n in range(1 + place % 4))
        where = (place + place // len(SURROUNDINGS) // 3) % 3
        inside = where == 2
        main = next(containers).format(body + around if inside else body)
        before, after = ((around, ""), ("", around), ("", ""))[where]
        pages.append(f"<html><head><title>{SHORT[place % 9]}</title></head><body>{before}{main}{after}</body></html>")
    return pages + unnamed_pages()
