"""Resolve element visibility from a page's embedded style sheets and inline ``style`` attributes.

Tag, class and id selectors, including child and descendant combinators, cascade by importance, specificity and
source order. A rule that also depends on anything else, such as siblings, state or viewport width, can show an
element but never hide it, so text is retained whenever its visibility is uncertain.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Set

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)[^;!]*+(!\s*+important)?"
)
_HIDDEN_VALUES = {"none", "hidden", "collapse"}
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:\\.|[^"\\\n])*+"?|'(?:\\.|[^'\\\n])*+'?""", re.DOTALL
)
_TEXT_BEFORE_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_ALL_SCREENS_MEDIA_QUERY = re.compile(
    r"@media\s*+(?:(?:only\s++)?(?:screen|all))?", re.IGNORECASE
)
_COMPOUND_SELECTOR = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SUPPORTED_SELECTOR = re.compile(
    rf"{_COMPOUND_SELECTOR}(?:(?:\s*+>\s*+|\s++){_COMPOUND_SELECTOR})*+"
)
_SELECTOR_STEP = re.compile(rf"(>?)\s*+({_COMPOUND_SELECTOR})|\s++")
_ATTRIBUTE_OR_PSEUDO = re.compile(r"\[[^\]]*+\]?|::?[\w-]++(?:\([^)]*+\)?)?")
_COMBINATOR = re.compile(r"[\s>+~]")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

# Cascade sort key: (is important, is inline, id count, class count, tag count, source order).
Precedence = tuple[int, ...]

# The initial step of every selector, matched by the document root.
FIRST_STEP = 0


def _parse_rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors and declarations, and whether it is nested in a conditional block."""
    stack = [("", False, False)]
    for text, brace in _TEXT_BEFORE_BRACE.findall(_COMMENT_OR_STRING.sub("", sheet)):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            is_conditional = stack[-1][2]
            stack.append(
                (
                    prelude,
                    is_conditional,
                    is_conditional or not _ALL_SCREENS_MEDIA_QUERY.fullmatch(prelude),
                )
            )
        elif len(stack) > 1:
            prelude, is_conditional, _ = stack.pop()
            if not prelude.startswith("@"):
                yield prelude, text, is_conditional


def _declared(text: str) -> dict[str, tuple[bool, str]]:
    """Parse declarations into ``{property: (important, value)}``. The last one wins, but ``!important`` ranks first."""
    declarations = sorted(
        _DECLARATION.findall(text.lower()), key=lambda declaration: bool(declaration[2])
    )
    return {name: (bool(important), value) for name, value, important in declarations}


def _compute_specificity(selector: str) -> tuple[int, int, int]:
    counts = Counter(
        name[0]
        for name in _SIMPLE_SELECTOR.findall(
            _ATTRIBUTE_OR_PSEUDO.sub(".condition", selector)
        )
    )
    return counts["#"], counts["."], counts.total() - counts["#"] - counts["."]


def _parse_selector_subject(selector: str) -> frozenset[str]:
    """Return the tag, ``.classes`` and ``#id`` that the element itself must match, plus the universal ``*``."""
    names = _SIMPLE_SELECTOR.findall(
        _COMBINATOR.split(_ATTRIBUTE_OR_PSEUDO.sub("", selector))[-1]
    )
    return frozenset(
        ["*", *(name if name[0] in ".#" else name.lower() for name in names)]
    )


class Cascade:
    """Style sheet selectors compiled into a state machine of numbered steps, indexed by their rarest simple selector.

    An element matches a step if it matches the step's compound selector and the previous step was matched by its
    parent (child combinator) or any ancestor (descendant combinator). This avoids walking up the tree.
    """

    def __init__(self, sheets: Iterable[str] = ()) -> None:
        # Maps each compound selector to its (descendant, child) transitions from previous step to next step.
        self._next: dict[frozenset[str], tuple[dict[int, int], dict[int, int]]] = (
            defaultdict(lambda: ({}, {}))
        )
        self._declared: list[dict[str, tuple[Precedence, str]]] = [{}]
        for order, (selectors, text, is_conditional) in enumerate(
            rule for sheet in sheets for rule in _parse_rules(sheet)
        ):
            for name, (important, value) in _declared(text).items():
                is_visible = name != "white-space" and value not in _HIDDEN_VALUES
                for selector in filter(None, map(str.strip, selectors.split(","))):
                    is_supported = not is_conditional and _SUPPORTED_SELECTOR.fullmatch(
                        selector
                    )
                    if is_supported or is_visible:
                        entry = (
                            important,
                            False,
                            *_compute_specificity(selector),
                            order,
                        ), (value if is_supported else "visible")
                        steps = (
                            _SELECTOR_STEP.findall(selector)
                            if is_supported
                            else [("", selector)]
                        )
                        declarations = self._declared[self._last_step(steps)]
                        declarations[name] = max(declarations.get(name, entry), entry)

        name_counts = Counter(name for subject in self._next for name in subject)
        self._filed = defaultdict(list)
        for subject in self._next:
            self._filed[
                min(subject, key=lambda name: (name_counts[name], name == "*"))
            ].append(subject)

    def _last_step(self, steps: Iterable[tuple[str, str]]) -> int:
        step_id = FIRST_STEP
        for combinator, compound in steps:
            if compound:
                step_id = self._next[_parse_selector_subject(compound)][
                    combinator == ">"
                ].setdefault(step_id, len(self._declared))
                if step_id == len(self._declared):
                    self._declared.append({})
        return step_id

    def __bool__(self) -> bool:
        return bool(self._filed)

    def steps(
        self,
        tag: str,
        attributes: Mapping[str, str],
        ancestor_steps: Set[int],
        parent_steps: Set[int],
    ) -> Set[int]:
        """Return the steps an element matches, given those matched by its ancestors and its parent."""
        if not self._filed:
            return frozenset()
        classes = (f".{name}" for name in attributes.get("class", "").split())
        names = {"*", tag, "#" + attributes.get("id", ""), *classes}
        matches = [
            self._next[subject]
            for name in names
            for subject in self._filed.get(name, ())
            if subject <= names
        ]
        candidates = [
            pair
            for tables in matches
            for pair in zip(tables, (ancestor_steps, parent_steps))
        ]
        return {
            transitions[step]
            for transitions, active_steps in candidates
            for step in transitions.keys() & active_steps
        }

    def style(self, steps: Set[int], attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded ``display``, ``visibility`` and ``white-space``, omitting unset properties."""
        if not steps and "style" not in attributes:
            return {}
        inline = _declared(attributes.get("style", ""))
        matches = [self._declared[step] for step in steps]
        matches.append(
            {
                name: ((important, True), value)
                for name, (important, value) in inline.items()
            }
        )
        by_precedence = sorted(
            (entry, name)
            for declarations in matches
            for name, entry in declarations.items()
        )
        return {name: value for (_, value), name in by_precedence}
