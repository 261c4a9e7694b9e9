"""Parse HTML into a tree of visible elements, handling implied tags and arbitrary nesting depth."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape

from hazecast.llm.html_styles import FIRST_STEP, Cascade


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PREFORMATTED = _tag_set("pre listing xmp textarea")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
_UNRENDERED_TAGS = _tag_set(
    "script style title template iframe noembed noframes noscript datalist rp audio video canvas object desc metadata"
)
_FOREIGN_TAGS = _tag_set("svg math")
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_DEFAULT_SCOPE = CELLS | _tag_set("table caption template object button")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption")
_TABLE_SCOPE = _tag_set("table template")
_INLINE_SCOPE = _DEFAULT_SCOPE | BLOCKS
_ITEM_SCOPE = _DEFAULT_SCOPE | BLOCKS - _tag_set("address div p")

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _ITEM_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    "tr": (_tag_set("tr caption"), _TABLE_SCOPE),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"tr", "caption"}, _TABLE_SCOPE)),
    "option": (_tag_set("option"), _tag_set("select datalist")),
    "optgroup": (_tag_set("option optgroup"), _tag_set("select")),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
    "a": (_tag_set("a"), _DEFAULT_SCOPE | BLOCKS),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for name in _RAW_TEXT_TAGS
}


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element and its visible children. Hidden elements are created but never attached to the tree."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    steps: Set[int] = frozenset()
    invisible: bool = False
    is_open: bool = False
    children: list[Element | str] = field(default_factory=list)

    @property
    def is_folded(self) -> bool:
        return self.name == "details" and "open" not in self.attributes


class _TreeBuilder:
    """Build the tree using a stack of open elements, indexed by tag name and selector step to avoid linear scans."""

    def __init__(self, cascade: Cascade, roots: dict[str, dict[str, str]]) -> None:
        self.stack = [Element("", is_open=True)]
        self.sheets: list[str] = []
        self.roots, self._cascade = dict(roots), cascade
        self._depths: dict[str, list[int]] = {}
        self._steps = Counter([FIRST_STEP])
        for name, attributes in roots.items():
            self._enter(self._attach(name, attributes))

    def _innermost(self, names: Set[str]) -> int:
        return max(
            (self._depths[name][-1] for name in self._depths.keys() & names), default=0
        )

    def _find(self, names: Set[str], scope_boundaries: Set[str]) -> int:
        """Return the stack depth of the innermost open element in ``names``, or 0 if none is in scope."""
        if self.stack[-1].name in names:
            return len(self.stack) - 1
        depth = self._innermost(names)
        return depth if depth and depth >= self._innermost(scope_boundaries) else 0

    def _enter(self, element: Element) -> None:
        element.is_open = True
        self._depths.setdefault(element.name, []).append(len(self.stack))
        self.stack.append(element)
        for step in element.steps:
            self._steps[step] += 1

    def _leave(self, element: Element) -> None:
        element.is_open = False
        self._depths[element.name].pop()
        if not self._depths[element.name]:
            del self._depths[element.name]
        for step in element.steps:
            self._steps[step] -= 1
            if not self._steps[step]:
                del self._steps[step]

    def _close(self, names: Set[str], scope_boundaries: Set[str]) -> bool:
        if depth := self._find(names, scope_boundaries):
            while len(self.stack) > depth or not self.stack[-1].is_open:
                if (element := self.stack.pop()).is_open:
                    self._leave(element)
        return depth > 0

    def _attach(self, name: str, attributes: dict[str, str]) -> Element:
        parent = self.stack[-1]
        steps = self._cascade.steps(name, attributes, self._steps.keys(), parent.steps)
        style = self._cascade.style(steps, attributes)
        invisible = {"hidden": True, "collapse": True, "visible": False}.get(
            style.get("visibility"), parent.invisible
        )
        element = Element(name, attributes, style, steps, invisible)
        is_hidden = (
            name in _UNRENDERED_TAGS
            or "hidden" in attributes
            or style.get("display") == "none"
            or (name == "dialog" and "open" not in attributes)
            or (parent.is_folded and name != "summary")
        )
        if not is_hidden:
            parent.children.append(element)
        return element

    def text(self, text: str) -> None:
        parent = self.stack[-1]
        if text and not parent.invisible and not parent.is_folded:
            parent.children.append(text)

    def style_sheet(self, css: str, media: str) -> None:
        if "template" not in self._depths:
            self.sheets.append(f"@media {media} {{{css}}}")

    def start(
        self, name: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether it leaves a new element open."""
        if name in self.roots and "template" not in self._depths:
            self.roots[name] = attributes | self.roots[name]
        if (
            name in ("html", "head", "body", "colgroup")
            or name in _TABLE_PARTS
            and "table" not in self._depths
        ):
            return False
        while name in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[name]):
            pass
        if name in BLOCKS:
            self._close({"p"}, _DEFAULT_SCOPE)
        if name in HEADINGS and self.stack[-1].name in HEADINGS:
            self._close(HEADINGS, _DEFAULT_SCOPE)
        if name in CELLS and not self._find({"tr"}, _TABLE_SCOPE):
            self.start("tr", {})
        if name == "tr" and not self._find(ROW_GROUPS, _TABLE_SCOPE):
            self.start("tbody", {})

        element = self._attach(name, attributes)
        if (
            name in _VOID_TAGS
            or self_closing
            and (name in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS))
        ):
            return False
        self._enter(element)
        return True

    def end(self, name: str) -> None:
        if name in self.roots:
            return
        if name == "br" or name == "p" and not self._find({"p"}, _DEFAULT_SCOPE):
            self.start(name, {})
        if name == "template":
            self._close({name}, frozenset())
        elif name == "table" or name in _TABLE_PARTS:
            self._close({name}, _TABLE_SCOPE)
        elif name in BLOCKS or name in _DEFAULT_SCOPE or name in _UNRENDERED_TAGS:
            self._close(
                HEADINGS if name in HEADINGS else {name},
                _DEFAULT_SCOPE | LISTS if name == "li" else _DEFAULT_SCOPE,
            )
        elif (
            not self._close({name}, _INLINE_SCOPE)
            and name in _FORMATTING_TAGS
            and (depth := self._find({name}, _DEFAULT_SCOPE))
        ):
            # A formatting element closed inside a nested block leaves the block open, and is popped when it closes.
            self._leave(self.stack[depth])


def parse(html: str) -> Element:
    """Parse a string as HTML and return the document root. Malformed input never raises; a truncated tag is dropped."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder = _build_tree(html, _TreeBuilder(Cascade(), {"html": {}, "body": {}}))
    # Stylesheets and html/body attributes also apply to earlier content, so reparse if they could affect the result.
    cascade = Cascade(builder.sheets)
    if cascade or any(
        attributes.keys() & {"hidden", "style"} for attributes in builder.roots.values()
    ):
        builder = _build_tree(html, _TreeBuilder(cascade, builder.roots))
    return builder.stack[0]


def _build_tree(html: str, builder: _TreeBuilder) -> _TreeBuilder:
    pos = 0
    while markup := _MARKUP.search(html, pos):
        builder.text(_decode_entities(html[pos : markup.start()]))
        (closing_slash, name, raw_attributes), pos = markup.groups(), markup.end()
        if not name or not markup[0].endswith(">"):
            continue
        name = name.lower()
        if closing_slash:
            builder.end(name)
            continue
        attributes = {
            key.lower(): "".join(values)
            for key, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        if (
            builder.start(name, attributes, raw_attributes.endswith("/"))
            and name in _RAW_TEXT_TAGS
        ):
            end = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
            builder.text(
                _decode_entities(html[pos:end]) if name == "textarea" else html[pos:end]
            )
            if name == "style":
                builder.style_sheet(html[pos:end], attributes.get("media", ""))
            pos = end
    builder.text(_decode_entities(html[pos:]))
    return builder


def _decode_entities(text: str) -> str:
    """Decode HTML character references. Decimal references of 100 or more digits become U+FFFD without being parsed."""
    return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text)) if "&" in text else text
