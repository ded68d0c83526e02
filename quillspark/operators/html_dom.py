"""Lenient HTML tree and the few selectors the extraction jobs need.

This is the per-row helper that runs inside the Arrow batches of the
extraction jobs (see ``operators.extract``). Captured pages are often broken,
so the tree builder follows a forgiving rule set:

* an end tag closes the nearest open element with that name, together with
  every element opened inside it; an end tag with no open match is ignored;
* void elements (``img``, ``br``, ...) never hold children;
* ``script`` and ``style`` hold raw text that is never part of element text;
* comments are dropped, character references are decoded;
* an unfinished tag at the very end of the page is ignored.

Selectors are ``(tag, class)`` pairs; either part may be ``None``. A class
matches a whole token of the ``class`` attribute, so ``sa-art`` matches
``class="sa-art wide"`` but not ``class="sa-article"``. Searches walk the tree
iteratively, so deeply nested pages do not hit the recursion limit.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content (HTML living standard, "void elements").
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is raw text and never counts as element text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()
        self.children = []

    def matches(self, tag, cls):
        return (tag is None or self.tag == tag) and (cls is None or cls in self.classes)

    def iter_descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            kids = [c for c in node.children if isinstance(c, Element)]
            stack.extend(reversed(kids))

    def find(self, tag=None, cls=None):
        for node in self.iter_descendants():
            if node.matches(tag, cls):
                return node
        return None

    def find_all(self, tag=None, cls=None):
        return [n for n in self.iter_descendants() if n.matches(tag, cls)]

    def find_path(self, *steps):
        """``find_path(A, B)``: the first B anywhere below the first A."""
        node = self
        for tag, cls in steps:
            node = node.find(tag, cls)
            if node is None:
                return None
        return node

    def text(self):
        """Descendant text joined with no separator (raw-text elements skipped)."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(out)

    def get(self, name):
        return self.attrs.get(name)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    """Parse ``html`` into a tree; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    # Whatever the parser could not finish is left in rawdata. A leftover that
    # starts a tag was cut off mid-tag; it is dropped instead of becoming text.
    if builder.rawdata.startswith("<") and not builder.cdata_elem:
        builder.rawdata = ""
    builder.close()
    return builder.root


def has_class_element(root: Element, tag, cls) -> bool:
    return root.find(tag, cls) is not None
