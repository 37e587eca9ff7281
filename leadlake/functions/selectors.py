"""CSS selectors over parsed pages.

A selector is compiled once into tests of elements and then tried on every page.
Supported are type, ``*``, ``#id``, ``.class``, attribute tests with all
operators and the ``i`` flag, ``:has()``, ``:is()``, ``:not()``,
``:first-child``, ``:last-child`` and ``:nth-child(n)``, the four combinators,
and lists separated by commas.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from leadlake.functions.html import Element, find_all, find_first, iter_elements, parse_html, text_of

Test = Callable[[Element], bool]
# Kind of page -> field -> (position, selector, attribute) in the order to try them.
Layouts = dict[str, dict[str, list[tuple[int, str, str | None]]]]

# The field whose selectors find the listings of a page with several.
ITEM = "item"
NO_TEXT = frozenset({"script", "style"})

NAME = r"-?(?:[^\W\d]|[^\x00-\x7f]|\\.)(?:[\w-]|[^\x00-\x7f]|\\.)*"
SIMPLE = re.compile(
    rf"""(?P<type>\*|{NAME})
      | \#(?P<id>{NAME})
      | \.(?P<cls>{NAME})
      | \[\s*(?P<attr>{NAME})\s*(?:(?P<op>[~|^$*]?=)\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>[^\s\]]+))\s*(?P<flag>[iI])?\s*)?\]
      | :(?P<pseudo>[\w-]+)(?P<open>\()?""", re.X)
COMBINATOR = re.compile(r"\s*([>+~])\s*|\s+")
COMPARE: dict[str, Callable[[str, str], bool]] = {
    "=": lambda have, want: have == want,
    "~=": lambda have, want: want != "" and want in have.split(),
    "|=": lambda have, want: have == want or have.startswith(want + "-"),
    "^=": lambda have, want: want != "" and have.startswith(want),
    "$=": lambda have, want: want != "" and have.endswith(want),
    "*=": lambda have, want: want != "" and want in have,
}


def siblings(el: Element) -> list[Element]:
    """The element children of an element's parent; an element without a parent is alone."""
    return [c for c in el.parent.children if isinstance(c, Element)] if el.parent else [el]


def related(el: Element, combinator: str) -> list[Element]:
    """The elements that stand left of ``combinator`` when ``el`` stands right of it."""
    if combinator in "+~":
        family = siblings(el)
        before = family[:next(i for i, s in enumerate(family) if s is el)]
        return before[-1:] if combinator == "+" else before
    above, at = [], el.parent
    while at is not None and at.parent is not None:
        above.append(at)
        at = at.parent
    return above[:1] if combinator == ">" else above


def compile_selector(selector: str) -> Test:
    """A test of whether an element of a page matches ``selector``.  Raises ValueError where it isn't understood."""
    test, end = _list(selector, 0, relative=False)
    if end < len(selector):
        raise ValueError(f"selector {selector!r} is not understood from {selector[end:]!r} on")
    return lambda el: test(el, None)


def _list(text: str, at: int, relative: bool):
    """The test of a selector list and where it ends.  Relative selectors start from a given element."""
    tests = []
    while True:
        test, at = _chain(text, at, relative)
        tests.append(test)
        if text[at:at + 1] != ",":
            return (lambda el, scope: any(t(el, scope) for t in tests)), at
        at += 1


def _chain(text: str, at: int, relative: bool):
    """The test of compounds joined by combinators, matched from the last one back."""
    at += len(text) - at - len(text[at:].lstrip())
    steps = []
    combinator = " " if relative else ""
    if relative and text[at:at + 1] in (">", "+", "~"):
        combinator = text[at]
        at += 1 + len(text[at + 1:]) - len(text[at + 1:].lstrip())
    while True:
        compound, at = _compound(text, at)
        steps.append((combinator, compound))
        gap = COMBINATOR.match(text, at)
        rest = text[gap.end():] if gap else text[at:]
        if not gap or (not gap.group(1) and rest[:1] in ("", ",", ")")):
            return (lambda el, scope: _matches(el, scope, steps, len(steps) - 1)), gap.end() if gap else at
        combinator, at = gap.group(1) or " ", gap.end()


def _matches(el: Element, scope: Element | None, steps: list, last: int) -> bool:
    combinator, compound = steps[last]
    if not compound(el):
        return False
    if last == 0:
        return not combinator or any(x is scope for x in related(el, combinator))
    return any(_matches(x, scope, steps, last - 1) for x in related(el, combinator))


def _compound(text: str, at: int):
    tests: list[Test] = []
    while (m := SIMPLE.match(text, at)) and not (m["type"] and tests):
        at = m.end()
        if m["pseudo"]:
            test, at = _pseudo(text, m["pseudo"].lower(), bool(m["open"]), at)
            tests.append(test)
        else:
            tests.append(_simple(m))
    if not tests:
        raise ValueError(f"selector {text!r} is not understood from {text[at:]!r} on")
    return (lambda el: all(t(el) for t in tests)), at


def _plain(name: str) -> str:
    return re.sub(r"\\(.)", r"\1", name)


def _simple(m: re.Match) -> Test:
    if m["type"]:
        tag = _plain(m["type"]).lower()
        return lambda el: tag in ("*", el.tag)
    if m["id"]:
        wanted = _plain(m["id"])
        return lambda el: el.get("id") == wanted
    if m["cls"]:
        cls = _plain(m["cls"])
        return lambda el: cls in el.classes()
    name, op = _plain(m["attr"]).lower(), m["op"]
    if not op:
        return lambda el: name in el.attrs
    want = next(v for v in (m["dq"], m["sq"], m["bare"]) if v is not None)
    if m["flag"]:
        return lambda el: name in el.attrs and COMPARE[op](el.attrs[name].lower(), want.lower())
    return lambda el: name in el.attrs and COMPARE[op](el.attrs[name], want)


def _pseudo(text: str, name: str, opened: bool, at: int):
    if not opened and name == "first-child":
        return (lambda el: siblings(el)[0] is el), at
    if not opened and name == "last-child":
        return (lambda el: siblings(el)[-1] is el), at
    if opened and name == "nth-child" and (m := re.compile(r"\s*(\d+)\s*\)").match(text, at)):
        n = int(m.group(1))
        return (lambda el: siblings(el)[n - 1:n] == [el]), m.end()
    if not opened or name not in ("has", "is", "not"):
        raise ValueError(f"selector {text!r} uses :{name}, which isn't supported")
    inner, at = _list(text, at, relative=name == "has")
    if text[at:at + 1] != ")":
        raise ValueError(f"selector {text!r} lacks a closing bracket")
    if name == "has":
        return (lambda el: any(inner(x, el) for x in _after(el))), at + 1
    return (lambda el: inner(el, None) == (name == "is")), at + 1


def _after(el: Element):
    """Where a relative selector may find its match: below ``el``, and among the siblings behind it and below those."""
    yield from iter_elements(el)
    family = siblings(el)
    for sibling in family[next(i for i, s in enumerate(family) if s is el) + 1:]:
        yield sibling
        yield from iter_elements(sibling)


def page_reader(layouts: Layouts):
    """A function from a page's kind and text to its items: ``(position of the item selector, [fields of each item])``.

    Each item has, for every field of its kind, the field's name, the position
    of the selector whose first match gave a value, and the value; both are
    None where no selector did.
    """
    compiled = {kind: {field: [(position, compile_selector(selector), attribute) for position, selector, attribute in tries]
                       for field, tries in fields.items()} for kind, fields in layouts.items()}

    def value(item, test, attribute: str | None) -> str | None:
        found = find_first(item, test)
        if found is None:
            return None
        if attribute is not None:
            return found.get(attribute)
        return "" if found.tag in NO_TEXT else text_of(found, skip=NO_TEXT).strip()

    def read(kind: str, text: str) -> tuple[int | None, list[list[tuple]]]:
        root = parse_html(text or "")
        fields = compiled[kind]
        position, items = None, [root]
        for at, test, _ in fields.get(ITEM, []):
            items = find_all(root, test)
            if items:
                position = at
                break
        listings = []
        for item in items:
            found = []
            for field, tries in fields.items():
                if field != ITEM:
                    tried = ((at, value(item, test, attribute)) for at, test, attribute in tries)
                    found.append((field, *next(((at, v) for at, v in tried if v and v.strip()), (None, None))))
            listings.append(found)
        return position, listings

    return read
