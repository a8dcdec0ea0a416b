"""Made-up page templates that the content model does not learn from, labelled like its training pages."""

PARAGRAPHS = (
    "The museum reopened on Saturday after four years of repairs, and the queue reached the river before noon.",
    "Visitors came from three counties. Some had helped to carry the paintings out when the roof began to leak.",
    "The new rooms are smaller but drier, says the curator, who has worked in the building since the spring of 1998.",
    "A café on the ground floor will open later this year.",
    "Entry stays free for children, for students and for everybody who lives within the old town walls.",
)
TEXT = "<h1>Museum reopens</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
MENU = "<ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("News", "Sport", "Travel", "Jobs", "Cars")) + "</ul>"
TEASERS = "".join(f"<div><a href='/{n}'><h3>{title}</h3></a><p><a href='/{n}'>{text}</a></p></div>" for n, (title, text) in enumerate((
    ("Bridge closed until May", "Drivers have to take the long way round."),
    ("Ten walks for a wet day", "Our readers chose their favourite paths."))))


def page(menu: str, main: str, teasers: str, text: str = TEXT) -> str:
    return (f"<html><head><title>Museum</title></head><body><div {menu} data-other>{MENU}</div>"
            f"<div><div {main} data-main>{text}</div></div><div {teasers} data-other>{TEASERS}</div></body></html>")


UNSEEN = {
    "unknown names": page("class=css-1x9k", "class=css-q0z", "class=css-8hh"),
    "no names": page("", "", ""),
    "misleading name of the text": page("class=top", "class='share-box has-ads'", "class=more"),
    "misleading names around it": page("class=content-links", "class=k2", "class=article-list"),
    "paragraphs as div": page("class=zz", "class=yy", "class=xx", "".join(f"<div>{p}</div>" for p in PARAGRAPHS)),
    "line breaks only": page("class=zz", "class=yy", "class=xx", "<br><br>".join(PARAGRAPHS)),
    "list": page("class=m1", "class=m2", "class=m3", f"<ol>{''.join(f'<li>{p}</li>' for p in PARAGRAPHS)}</ol>"),
    "two paragraphs": page("", "", "", f"<p>{PARAGRAPHS[0]}</p><p>{PARAGRAPHS[1]}</p>"),
    "links in the text": page("", "", "", TEXT.replace("</p>", " <a href='/s'>Read about the roof</a> and that night.</p>")),
}
