"""One synthetic article in handwritten HTML layouts, with no tags, classes or ids that identify the main content."""

TITLE = "The ferry returns to Lower Marsh"
PARAGRAPHS = [
    "After eleven years without a crossing, the village has its ferry back. The first boat left the old stone "
    "landing at seven on Monday, carrying nine commuters, two bicycles and a very nervous goat.",
    "The council bought the vessel second-hand and spent the winter refitting it. Volunteers repainted the hull, "
    "and the school raised enough at its spring fair to pay for a new bell.",
    "Nobody expected that",
    "Boats will run every half hour until dusk. In high water the service may be suspended at short notice, so "
    "passengers are asked to look at the flag on the boathouse before walking down.",
]
ARTICLE_TEXT = "\n\n".join([TITLE, *PARAGRAPHS])

_BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
_NAV_LABELS = ("Home", "Local", "Sport", "Weather", "Contact us")
_NAV_LIST_ITEMS = "".join(
    f"<li class=k2><a href=/{name}>{name}</a></li>" for name in _NAV_LABELS
)
_NAV_INLINE_LINKS = " · ".join(f"<a href=/{name}>{name}</a>" for name in _NAV_LABELS)
_LEGAL = "All text and pictures belong to the Marsh Messenger and may not be reused without permission."
_ABOUT = "The Messenger has reported on the river villages since 1921, and is run by its readers."
_READER_COMMENTS = "".join(
    f"<div class=u7><div class=u8>{author}, 3 May</div><p>{comment}</p><div><a href=#>Answer</a></div></div>"
    for author, comment in [
        (
            "Pat",
            "I took the old one to school every day, and I am so glad that my grandchildren can do the same.",
        ),
        ("Sam", "Does anyone know whether dogs are allowed on board?"),
        (
            "Lee",
            "A waste of money if you ask me, when the road to the bridge is still full of holes.",
        ),
    ]
)
_CARDS = "".join(
    f"<div class=c1><h4><a href=#>{title}</a></h4><p>{lead}</p></div>"
    for title, lead in [
        (
            "Bakery wins county prize",
            "Its rye loaf beat forty others at the show on Saturday.",
        ),
        (
            "Library extends its hours",
            "From June the reading room stays open until eight on weekdays.",
        ),
    ]
)

LAYOUTS = {
    "two_columns": f"""<div class=a1><div class=a2>Marsh Messenger</div><ul class=a3>{_NAV_LIST_ITEMS}</ul></div>
        <div class=b1><div class=b2><h1>{TITLE}</h1>{_BODY}</div>
        <div class=b3><h3>About us</h3><p>{_ABOUT}</p><h3>Sections</h3><ul>{_NAV_LIST_ITEMS}</ul></div></div>
        <div class=z9><p>{_LEGAL}</p></div>""",
    "table": f"""<table><tr><td colspan=2><b>Marsh Messenger</b></td></tr>
        <tr><td width=120>{_NAV_INLINE_LINKS.replace(" · ", "<br>")}</td><td><h2>{TITLE}</h2>{_BODY}</td></tr>
        <tr><td colspan=2><small>{_LEGAL}</small></td></tr></table>""",
    "with_readers": f"""<div id=q><div>{_NAV_INLINE_LINKS}</div><div id=w><div id=e><h1>{TITLE}</h1><div id=r>{_BODY}</div></div>
        <div id=t><h3>3 thoughts</h3>{_READER_COMMENTS}</div></div><div id=y>{_NAV_INLINE_LINKS}<p>{_LEGAL}</p></div></div>""",
    "cards_first": f"""<div class=css-1x><ul>{_NAV_LIST_ITEMS}</ul></div><div class=css-9f>{_CARDS}</div>
        <div class=css-3k><div class=css-77><h1>{TITLE}</h1></div><div class=css-78>{_BODY}</div></div>
        <div class=css-0z>{_LEGAL}</div>""",
    "wrapped_paragraphs": f"""<div><div><ul>{_NAV_LIST_ITEMS}</ul></div><div><div><h1>{TITLE}</h1></div>
        {"".join(f"<div class=m4><div><span>{text}</span></div></div>" for text in PARAGRAPHS)}</div>
        <div><div>{_CARDS}</div></div><div><div>{_NAV_INLINE_LINKS}</div><div>{_LEGAL}</div></div></div>""",
    "links_within": f"""<div>{_NAV_INLINE_LINKS}</div><div class=p><h1>{TITLE}</h1><div class=s>{_NAV_INLINE_LINKS}</div>{_BODY}
        <ul class=t>{_NAV_LIST_ITEMS}</ul></div><div class=f>{_LEGAL}</div>""",
    "sidebar_first": f"""<div class=g><div class=h><p>{_ABOUT}</p><ul>{_NAV_LIST_ITEMS}</ul></div>
        <div class=i><h1>{TITLE}</h1>{_BODY}</div></div><center>{_LEGAL}</center>""",
    "deeply_nested": f"""<div><div><div>{_NAV_INLINE_LINKS}</div></div></div><div><div><div><div><section><h1>{TITLE}</h1>
        <div><div>{_BODY}</div></div></section></div></div><div><div>{_CARDS}</div></div></div></div>
        <div><span>{_LEGAL}</span></div>""",
    "long_thread": f"""<ul class=n>{_NAV_LIST_ITEMS}</ul><div class=o><h2>{TITLE}</h2>{_BODY}</div>
        <div class=v>{_READER_COMMENTS * 6}</div><div class=x><p>{_LEGAL}</p></div>""",
    "everything": f"""<div class=j1><p>{_ABOUT}</p></div><div class=j2><ul>{_NAV_LIST_ITEMS}</ul></div><div class=j3>
        <div class=j4><div class=j5><h1>{TITLE}</h1>{_BODY}</div><div class=j6>{_CARDS}</div>
        <div class=j7>{_READER_COMMENTS}</div></div><div class=j8><h4>Most read</h4>{_CARDS}</div></div>
        <div class=j9><ul>{_NAV_LIST_ITEMS}</ul><p>{_LEGAL}</p><p>{_ABOUT}</p></div>""",
    "old_fashioned": f"""<center><font size=5>Marsh Messenger</font><br>{_NAV_INLINE_LINKS}</center><hr>
        <blockquote><h1>{TITLE}</h1>{_BODY.replace("</p>", "")}</blockquote><hr><address>{_LEGAL}</address>""",
    "nested_tables": f"""<table><tr><td><table><tr>{_NAV_LIST_ITEMS.replace("li", "td")}</tr></table></td></tr><tr><td><table>
        <tr><td><h1>{TITLE}</h1>{_BODY}</td><td>{_CARDS}</td></tr></table></td></tr></table><p>{_LEGAL}""",
}
