"""Reading stored HTML pages inside Spark tasks.

Spark has no HTML function (``xpath`` needs well-formed XML), so each page is
parsed once with the standard library's tolerant ``html.parser`` inside a
``mapInArrow`` task.  The parse yields only the few raw fields the jobs need
(texts, hrefs, class lists); every rule applied to those fields afterwards
is a Spark column expression.

Elements are matched by tag, classes and attributes, and searched for in
document order, which is all the page layouts need.  Script and style
contents and comments are never text.  Missing closing tags are tolerated:
an end tag closes the nearest open element with that name, and a stray end
tag is ignored.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
)
NON_TEXT_TAGS = frozenset({"script", "style", "template", "noscript"})


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None = None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_elements(root: Element):
    """Descendant elements of ``root`` in document order (not ``root`` itself)."""
    stack = list(reversed([c for c in root.children if isinstance(c, Element)]))
    while stack:
        el = stack.pop()
        yield el
        stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))


def matcher(tag: str | None = None, cls: str | None = None, attr: str | None = None,
            prefix: str | None = None, value: str | None = None, ignore_case: bool = False):
    """A test for ``tag.cls[attr^=prefix]`` / ``[attr=value]``; any part may be omitted."""
    def test(el: Element) -> bool:
        if tag is not None and el.tag != tag:
            return False
        if cls is not None and cls not in el.classes():
            return False
        if attr is not None:
            v = el.attrs.get(attr)
            if v is None:
                return False
            cmp = v.lower() if ignore_case else v
            if prefix is not None and not cmp.startswith(prefix.lower() if ignore_case else prefix):
                return False
            if value is not None and cmp != (value.lower() if ignore_case else value):
                return False
        return True
    return test


def find_first(root: Element, test) -> Element | None:
    for el in iter_elements(root):
        if test(el):
            return el
    return None


def find_all(root: Element, test) -> list[Element]:
    return [el for el in iter_elements(root) if test(el)]


def text_of(el: Element | None, sep: str = "", skip: frozenset[str] = NON_TEXT_TAGS) -> str | None:
    """Descendant text with entities decoded, elements in ``skip`` left out; None for no element."""
    if el is None:
        return None
    parts: list[str] = []
    stack = list(reversed(el.children))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag not in skip:
            stack.extend(reversed(node.children))
    return sep.join(parts)


def clean_text(el: Element | None) -> str | None:
    """Trimmed text of an element; blank gives None."""
    t = text_of(el)
    if t is None:
        return None
    t = t.strip()
    return t or None


MAX_HITS = 10


def parse_page(kind: str, html: str) -> dict:
    """Raw fields of one stored page, by page kind."""
    root = parse_html(html or "")
    out: dict = {}
    if kind == "place":
        name_el = find_first(root, matcher("h1", "pname")) or find_first(root, matcher("h1"))
        phone_link = find_first(root, matcher("a", "pphone"))
        phone_any = find_first(root, matcher(cls="pphone"))
        site = find_first(root, matcher("a", "psite"))
        href = phone_link.get("href") if phone_link is not None else None
        if href is not None:
            href = (href[4:] if href.startswith("tel:") else href).strip() or None
        out["place"] = {
            "name": clean_text(name_el),
            "category": clean_text(find_first(root, matcher("button", "pcat"))),
            "phone_href": href,
            "phone_text": clean_text(phone_any),
            "site_found": site is not None,
            "site_href": site.get("href") if site is not None else None,
            "site_text": text_of(site),
            "address": clean_text(find_first(root, matcher("div", "paddr"))),
            "rating": clean_text(find_first(root, matcher("span", "pstars"))),
        }
    elif kind == "cards":
        cards = []
        for i, card in enumerate(find_all(root, matcher("div", "card"))):
            box = find_first(card, matcher("div", "cphone"))
            spans = [s.classes() for s in find_all(box, matcher("span", "mob"))] if box is not None else []
            tel = find_first(card, matcher("a", attr="href", prefix="tel:"))
            cards.append({
                "card_index": i,
                "name": clean_text(find_first(card, matcher("h2", "cname"))),
                "address": clean_text(find_first(card, matcher("div", "caddr"))),
                "rating": clean_text(find_first(card, matcher("span", "crate"))),
                "glyphs": spans,
                "tel": tel.get("href")[4:] if tel is not None else None,
                "text": text_of(card) or "",
            })
        out["cards"] = cards
    elif kind == "serp":
        hits = []
        for i, hit in enumerate(find_all(root, matcher("div", "hit"))[:MAX_HITS]):
            link = find_first(hit, matcher("a", attr="href"))
            hits.append({
                "hit_index": i,
                "title": clean_text(find_first(hit, matcher("h3"))),
                "url": link.get("href") if link is not None else None,
                "snippet": clean_text(find_first(hit, matcher("div", "snip"))),
            })
        out["hits"] = hits
    elif kind == "site":
        body = find_first(root, matcher("body")) or root
        mailtos: list[str] = []
        for a in find_all(root, matcher("a", attr="href", prefix="mailto:", ignore_case=True)):
            addr = a.get("href")[len("mailto:"):].split("?", 1)[0].lower()
            mailtos.append(addr)
        out["body_text"] = text_of(body, " ")
        out["mailtos"] = mailtos
    elif kind == "feed":
        lists = find_all(root, matcher(attr="role", value="feed"))
        links = [a.get("href") for results in lists for a in find_all(results, matcher("a", "plink", attr="href"))]
        out["place_urls"] = list(dict.fromkeys(links))
    out["card_count"] = len(find_all(root, matcher("div", "card"))) if kind == "cards" else None
    out["has_feed"] = find_first(root, matcher(attr="role", value="feed")) is not None if kind == "feed" else None
    return out
