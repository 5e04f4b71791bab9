"""Reading HTML as a tree of elements with their text, and features of those elements."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""",
    re.S)
#: The same for pages with so many quotes that never end that looking for their ends would take too long.
_UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<()()()[!?][^>]*>", re.S)
MOST_STRAYS = 200
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("head script style template noscript iframe svg textarea select title object".split())
RAW = frozenset("script style textarea title iframe noscript template".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data dfn del em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var""".split())
#: Elements that end an open element of the named kinds when they start.
CLOSES = ({t: frozenset(["p"]) for t in """address article aside blockquote details div dl fieldset figure footer form h1 h2
h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split()}
    | {"li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
       "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]),
       "option": frozenset(["option"]), "body": frozenset(["head"])})
#: Elements beyond which nothing is ended that way.
SCOPES = frozenset("html body table ul ol dl div article section main aside nav header footer blockquote form".split())

TAG_GROUPS = tuple(frozenset(g.split()) for g in (
    "nav menu", "footer", "header", "aside", "form button input fieldset", "article main", "p", "h1 h2 h3 h4 h5 h6",
    "ul ol dl", "li dt dd", "div section", "table tbody thead tr td th", "blockquote pre figure figcaption",
    "a span small label"))
#: Words in class, id and role attributes that tell what an element is for.
NAME_GROUPS = tuple(frozenset(g.split()) for g in (
    "nav navigation menu menubar breadcrumb breadcrumbs topbar navbar toc pagination pager tabs",
    "footer foot copyright colophon legal bottom contentinfo imprint",
    "header head masthead banner top logo hero brand",
    "sidebar side aside widget rail related recommended recommendations more trending popular complementary",
    "ad ads adv advert advertisement advertising sponsor sponsored promo promotion promoted teaser outbrain taboola",
    "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe signup paywall warning toast",
    "comment comments reply replies discussion respond disqus reader feedback thread",
    "share sharing social follow tags tag meta byline author toolbar tools search login form print",
    "content article post entry story text body main page single blog news prose"))


class Element:
    __slots__ = ("tag", "names", "parent", "depth", "place", "children", "pieces", "chars", "links", "size", "stops")

    def __init__(self, tag, names, parent, place):
        self.tag, self.names, self.parent, self.place = tag, names, parent, place
        self.depth = parent.depth + 1 if parent else 0
        self.children = self.pieces = self.chars = self.links = self.stops = 0
        self.size = 1


def names_of(attributes: str) -> frozenset[str]:
    found = _NAMES.findall(attributes) if "=" in attributes else ()
    return frozenset(w.lower() for value in found for w in _WORDS.findall(value))


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """The page's elements in the order in which they start, and its text in order: (element, text) pieces,
    with a text of None where a block begins or ends. Hidden elements give neither."""
    root = Element("html", frozenset(), None, 0)
    elements, text, stack, at = [root], [], [(root, 0)], 0
    position, end = 0, len(html)
    # Places in the stack of open elements by tag, and of those that are scopes, so that no tag searches the stack.
    places: dict[str, list[int]] = defaultdict(list)
    scopes: list[int] = []
    markup, strays, last_end = _MARKUP, 0, html.rfind(">")

    def close(n):
        nonlocal at
        for element, _ in stack[n:]:
            if element.tag not in INLINE:
                text.append((stack[n - 1][1], None))
            places[element.tag].pop()
            if element.tag in SCOPES:
                scopes.pop()
        del stack[n:]
        at = stack[-1][1]

    def last(tags):
        """The place of the innermost open element that is a scope or has one of the tags; 0 if there is none."""
        return max(scopes[-1] if scopes else 0, *(places[t][-1] if places[t] else 0 for t in tags))

    while position < end:
        mark = html.find("<", position)
        if mark < 0:
            mark = end
        if mark > position:
            text.append((at, html[position:mark]))
        found = markup.match(html, mark) if mark < last_end or html.startswith("<!--", mark) else None
        if not found:
            if mark < end:
                text.append((at, "<"))
            position = mark + 1
            continue
        position = found.end()
        if found[5]:  # a quote that never ends, which took a look at the whole rest of the page
            strays += 1
            if strays == MOST_STRAYS:
                markup = _UNQUOTED
        shut, tag, attributes = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
        if not tag or tag == "html":
            continue
        if shut:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, position)
            position = stop.end() if stop else end
            continue
        if tag in VOID:
            text.append((at, None if tag == "hr" else " "))
            continue
        ends = CLOSES.get(tag)
        if ends:
            while (n := last(ends)) and stack[n][0].tag in ends:
                close(n)
        if attributes.endswith("/") and tag not in INLINE and tag not in SCOPES:
            continue
        parent = stack[-1][0]
        element = Element(tag, names_of(attributes), parent, parent.children)
        parent.children += 1
        at = len(elements)
        elements.append(element)
        places[tag].append(len(stack))
        if tag in SCOPES:
            scopes.append(len(stack))
        stack.append((element, at))
        if tag not in INLINE:
            text.append((at, None))
    for n, piece in text:
        if piece and not piece.isspace():
            element = elements[n]
            element.pieces += len(piece)
            element.chars += len(piece)
            element.stops += piece.count(".") + piece.count(",")
            if element.tag == "a":
                element.links += len(piece)
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.size += element.size
        parent.chars += element.chars
        parent.stops += element.stops
        parent.links += element.chars if element.tag == "a" else element.links
    return elements, text


def features(element: Element) -> list[float]:
    """What the element is called, how dense its subtree is, and where it stands among its siblings."""
    parent, chars = element.parent, element.chars
    return ([float(element.tag in g) for g in TAG_GROUPS] + [float(bool(element.names & g)) for g in NAME_GROUPS]
            + [math.log1p(chars), element.links / (chars + 1), math.log1p(chars / element.size),
               100 * element.stops / (chars + 20), float(element.depth), float(element.place),
               element.place / max(1, parent.children - 1), float(parent.children), chars / (parent.chars + 1),
               float(parent.tag in ("body", "html")), element.pieces / (chars + 1)])


def joined_text(text: list[tuple[int, str | None]], kept: list[bool]) -> str:
    """The text of the kept elements: a line for each block, white space inside it turned to one space."""
    lines, line = [], []
    for n, piece in [*text, (0, None)]:
        if piece is not None:
            if kept[n]:
                line.append(piece)
        elif line:
            words = unescape("".join(line)).split()
            if words:
                lines.append(" ".join(words))
            line = []
    return "\n".join(lines)
