"""A small, forgiving HTML tree and the three text readings the catalog uses.

Captured pages are raw and often not well formed (unclosed ``<p>``, ``<li>`` and
``<td>``, stray end tags, markup inside scripts). The standard library's
``html.parser`` tokenises them; this module builds a tree with the implicit
closing rules a browser applies, so that selectors and text match what a reader
of the page sees. It runs inside Spark tasks, one page at a time.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose edges start a new line in visible text.
BLOCK_TAGS = frozenset("div p li h1 h2 h3 h4 h5 h6 tr ul table".split())
HIDDEN_TAGS = frozenset(("script", "style", "template"))
# A start tag of one of these closes an open <p>, as in a browser.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section "
    "table ul dd dt".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
P_SCOPE_STOP = frozenset("table td th caption button html marquee object template".split())
IGNORED_END = frozenset(("html", "body", "head"))
# Start tags that may close an open element.
CLOSING = CLOSES_P | frozenset("li td th tr tbody thead tfoot option".split())
# Tags as most pages write them: attributes, if any, in double quotes and without references.
PLAIN_START = re.compile(r"""<([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r\f]+[a-zA-Z][a-zA-Z0-9_:-]*="[^"&]*")*)[ \t\n\r\f]*>""")
PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9_:-]*)="([^"]*)\"""")
PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")


@lru_cache(maxsize=4096)
def _class_tokens(text: str | None) -> frozenset:
    return frozenset(text.split()) if text else frozenset()


class Node:
    """One element: tag, attributes, class tokens, children (Node or str)."""

    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = _class_tokens(attrs.get("class"))
        self.children: list = []
        self.parent = parent

    def elements(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Node):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def child_elements(self, tag: str | None = None):
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]


class Document(Node):
    """The root of a parsed page, with its elements indexed by tag."""

    __slots__ = ("by_tag",)

    def __init__(self):
        super().__init__("#document", {}, None)
        self.by_tag: dict = {}


_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_REFERENCE = re.compile(r"&([A-Za-z][A-Za-z0-9]*+)(?=(.?))", re.DOTALL)


def _written_href(tag_text: str, otherwise: str) -> str:
    """The href of a start tag. In attributes a character reference without its semicolon
    stays text before "=", letters and digits: "?x=1&copy=2" has a parameter "copy"."""

    def keep(m: re.Match) -> str:
        plain = m[2] != ";" and (m[2] == "=" or m[1] not in html5)
        return f"&amp;{m[1]}" if plain else m[0]

    found = _HREF.search(tag_text)
    return unescape(_REFERENCE.sub(keep, next(g for g in found.groups() if g is not None))) if found else otherwise


class _Builder(HTMLParser):
    """Builds the tree from the tokenizer's events. Plain tags, which are nearly all, are read
    by one pattern each; the tokenizer's own rules are for the others."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Document()
        self.stack = [self.root]
        self.by_tag = self.root.by_tag
        self.open_count: dict = {}
        self.cut = False

    def _pop_to(self, index: int) -> None:
        for node in self.stack[index:]:
            self.open_count[node.tag] -= 1
        del self.stack[index:]

    def _find_open(self, tag: str, stops: frozenset) -> int:
        if not self.open_count.get(tag):
            return -1
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in stops:
                return -1
        return -1

    def _implicit_close(self, tag: str) -> None:
        if tag in CLOSES_P:
            i = self._find_open("p", P_SCOPE_STOP)
            if i > 0:
                self._pop_to(i)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        if tag == "li":
            i = self._find_open("li", frozenset(("ul", "ol", "table")))
            if i > 0:
                self._pop_to(i)
        elif tag in ("dd", "dt"):
            for other in ("dd", "dt"):
                i = self._find_open(other, frozenset(("dl", "table")))
                if i > 0:
                    self._pop_to(i)
        elif tag in ("td", "th"):
            for other in ("td", "th"):
                i = self._find_open(other, frozenset(("tr", "table")))
                if i > 0:
                    self._pop_to(i)
        elif tag == "tr":
            i = self._find_open("tr", frozenset(("table",)))
            if i > 0:
                self._pop_to(i)
            else:
                for other in ("td", "th"):
                    j = self._find_open(other, frozenset(("table",)))
                    if j > 0:
                        self._pop_to(j)
        elif tag in ("tbody", "thead", "tfoot"):
            for other in ("tbody", "thead", "tfoot", "tr", "td", "th"):
                i = self._find_open(other, frozenset(("table",)))
                if i > 0:
                    self._pop_to(i)
                    break
        elif tag == "option":
            if self.stack[-1].tag == "option":
                self._pop_to(len(self.stack) - 1)

    def updatepos(self, i, j):
        # Nobody asks for line numbers.
        return j

    def parse_starttag(self, i):
        plain = PLAIN_START.match(self.rawdata, i)
        if plain is None or (tag := plain[1].lower()) in self.CDATA_CONTENT_ELEMENTS:
            return super().parse_starttag(i)
        attr_map: dict = {}
        if plain[2]:
            for name, value in PLAIN_ATTRIBUTE.findall(plain[2]):
                attr_map.setdefault(name.lower(), value)
        self._open(tag, attr_map)
        return plain.end()

    def parse_endtag(self, i):
        plain = PLAIN_END.match(self.rawdata, i)
        if plain is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1].lower())
        return plain.end()

    def handle_starttag(self, tag, attrs):
        attr_map: dict = {}
        for k, v in attrs:
            if k not in attr_map:
                attr_map[k] = "" if v is None else v
        if "href" in attr_map and "&" in (written := self.get_starttag_text() or ""):
            attr_map["href"] = _written_href(written, attr_map["href"])
        self._open(tag, attr_map)

    def _open(self, tag: str, attr_map: dict) -> None:
        if tag in CLOSING:
            self._implicit_close(tag)
        node = Node(tag, attr_map, self.stack[-1])
        self.stack[-1].children.append(node)
        self.by_tag.setdefault(tag, []).append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            self.open_count[tag] = self.open_count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash on a non-void element is ignored by browsers.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in IGNORED_END:
            return
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if not self.open_count.get(tag):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        # The tokenizer delivers one text in pieces, cut at every stray "<" or "&".
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.cut:
            children[-1] += data
        elif data:
            children.append(data)
        self.cut = False

    def handle_comment(self, data):
        self.cut = True


def parse(html: str) -> Document:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


# ---------------------------------------------------------------- selectors

def _matches(node: Node, step) -> bool:
    tag, classes = step
    return (tag is None or node.tag == tag) and classes <= node.classes


def _has_ancestors(node: Node, steps, stop: Node) -> bool:
    """Right-to-left check that ancestors of ``node`` below ``stop`` match
    ``steps`` in order; taking the nearest match for each step is exact for
    descendant combinators."""
    i = len(steps) - 1
    parent = node.parent
    while i >= 0 and parent is not None and parent is not stop:
        if _matches(parent, steps[i]):
            i -= 1
        parent = parent.parent
    return i < 0


def select(root: Node, steps, first_only: bool = False) -> list:
    """Elements matching a chain of descendant steps, in document order.

    ``steps`` is a sequence of ``(tag or None, frozenset of classes)``; each step
    must match a descendant of an element matching the previous one, as the CSS
    descendant combinator does. From a document root with a tag in the last
    step, only elements of that tag are visited.
    """
    index = root.by_tag if isinstance(root, Document) else None
    if index is not None and steps[-1][0] is not None:
        out = []
        for node in index.get(steps[-1][0], ()):
            if _matches(node, steps[-1]) and _has_ancestors(node, steps[:-1], root):
                out.append(node)
                if first_only:
                    break
        return out
    last = len(steps) - 1
    out = []
    stack = [(child, 0) for child in reversed(root.child_elements())]
    while stack:
        node, matched = stack.pop()
        if matched == last and _matches(node, steps[last]):
            out.append(node)
        inherited = matched + 1 if matched < last and _matches(node, steps[matched]) else matched
        for child in reversed(node.child_elements()):
            stack.append((child, inherited))
    return out


def select_first(root: Node, steps):
    found = select(root, steps, first_only=True)
    return found[0] if found else None


# -------------------------------------------------------------- text readings

_BREAK = object()


def _visible_tokens(node: Node, out: list, skip_headings: bool = False) -> None:
    left = node.children[::-1]
    while left:
        child = left.pop()
        if isinstance(child, str) or child is _BREAK:
            out.append(child)
            continue
        tag = child.tag
        if tag in HIDDEN_TAGS or (skip_headings and tag in HEADINGS):
            continue
        if tag == "br":
            out.append(_BREAK)
            continue
        if tag in BLOCK_TAGS:
            out.append(_BREAK)
            left.append(_BREAK)
        left += child.children[::-1]


def visible_text(node: Node, skip_headings: bool = False) -> str:
    """Rendered text: line breaks at block edges and ``<br>``, white space runs
    collapsed to one space inside a line, lines trimmed, empty lines dropped."""
    tokens: list = []
    _visible_tokens(node, tokens, skip_headings)
    lines, current = [], []
    for tok in tokens:
        if tok is _BREAK:
            lines.append("".join(current))
            current = []
        else:
            current.append(tok)
    lines.append("".join(current))
    cleaned = (" ".join(line.split()) for line in lines)
    return "\n".join(line for line in cleaned if line)


def _text_nodes(node: Node, out: list) -> None:
    left = node.children[::-1]
    while left:
        child = left.pop()
        if isinstance(child, str):
            out.append(child)
        elif child.tag not in HIDDEN_TAGS:
            left += child.children[::-1]


def stripped_text(node: Node) -> str:
    """Every descendant text node trimmed, joined with nothing."""
    parts: list = []
    _text_nodes(node, parts)
    return "".join(p.strip() for p in parts)


def own_text(node: Node, trim: bool = True) -> str:
    """Direct text nodes only, each trimmed (unless ``trim`` is false), joined."""
    parts = [c for c in node.children if isinstance(c, str)]
    return "".join(p.strip() for p in parts) if trim else "".join(parts)


def resolve(base: str | None, href: str | None) -> str | None:
    """Absolute URL of ``href`` against the page URL, encoding left as written."""
    if href is None:
        return None
    href = href.strip(" \t\n\r\f")
    try:
        return href if base is None else urljoin(base, href)
    except ValueError:  # no valid address, as "http://[bad/": browsers leave it as written
        return href
