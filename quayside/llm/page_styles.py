"""Which elements the style sheets of a page hide on a normal screen."""

from __future__ import annotations

import re
from collections.abc import Iterator

# The screen that media queries are asked about; lengths in pixels.
SCREEN = {
    "width": 1280, "height": 800, "device-width": 1280, "device-height": 800, "orientation": "landscape", "color": 8,
    "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "prefers-color-scheme": "light",
    "prefers-reduced-motion": "no-preference", "scripting": "enabled",
}
PIXELS = {"": 1, "px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "cm": 96 / 2.54, "mm": 96 / 25.4, "in": 96}
COMPARE = {"<": float.__lt__, "<=": float.__le__, ">": float.__gt__, ">=": float.__ge__, "=": float.__eq__}
LENGTH = re.compile(r"([\d.]+)([a-z]*)")
INNERMOST = re.compile(r"\(([^()]*)\)")
# Conditions nested deeper than this do not hold.
DEEPEST_CONDITION = 20
# Comments and strings, whose braces and semicolons mean nothing.
IGNORED = re.compile(r"""/\*.*?(?:\*/|\Z)|<!--|-->|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'""", re.S)
DECLARATION = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]++)[^!]*+(!\s*important)?\s*", re.I)
HIDING = {("display", "none"), ("visibility", "hidden")}


def _pixels(value: str) -> float | None:
    match = LENGTH.fullmatch(value)
    try:
        return float(match[1]) * PIXELS[match[2]] if match else None
    except (KeyError, ValueError):
        return None


def _feature_holds(feature: str) -> bool:
    """Whether one media feature, such as ``min-width: 600px``, holds; unknown ones do not."""
    name, colon, value = (part.strip() for part in feature.partition(":"))
    if colon:
        limit, actual = _pixels(value), SCREEN.get(name.removeprefix("min-").removeprefix("max-"))
        if limit is None or not isinstance(actual, int):
            return actual is not None and actual == value
        return actual >= limit if name.startswith("min-") else actual <= limit if name.startswith("max-") else actual == limit
    parts = [part.strip() for part in re.split(r"([<>]=?|=)", feature)]
    values = [float(SCREEN[part]) if isinstance(SCREEN.get(part), int) else _pixels(part) for part in parts[::2]]
    if len(parts) == 1:
        return name in SCREEN
    return None not in values and all(COMPARE[sign](*pair) for sign, pair in zip(parts[1::2], zip(values, values[1:])))


def _condition_holds(condition: str) -> bool:
    words = condition.split()
    negated = words[:1] == ["not"]
    rest = " ".join(words[negated:]).removeprefix("only ")
    holds = any(all(word in ("true", "screen", "all") for word in part.split(" and ")) for part in rest.split(" or "))
    return holds != negated


def applies(media: str) -> bool:
    """Whether a list of media queries holds for a normal screen; an empty one does."""

    def evaluate(match: re.Match) -> str:
        inner = match[1].strip()
        holds = _condition_holds(inner) if re.match(r"(not |true\b|false\b)", inner) else _feature_holds(inner)
        return " true " if holds else " false "

    media = media.lower()
    for _ in range(DEEPEST_CONDITION):
        media, found = INNERMOST.subn(evaluate, media)
        if not found:
            break
    return not media.strip() or any(map(_condition_holds, media.split(",")))


def _declared(declarations: list[str]) -> Iterator[tuple[str, bool, bool]]:
    """Of each display or visibility declaration the property, if it is important, and if it hides."""
    for declaration in declarations:
        if match := DECLARATION.fullmatch(declaration):
            name = match[1].lower()
            yield name, bool(match[3]), (name, match[2].lower()) in HIDING


class Styles:
    """The display and visibility rules of a page for tags, classes and ids."""

    def __init__(self):
        # By property and selector: important, specificity, order, hides. The greatest decides.
        self.rules: dict[tuple[str, str], tuple[bool, int, int, bool]] = {}
        self.order = 0

    def read(self, sheet: str) -> None:
        """Take up a style sheet; its rules come after those read before."""
        # Of each open block its selectors, and whether what it holds applies.
        blocks: list[tuple[list[str], bool]] = [([], True)]
        parts = re.split(r"([{};])", IGNORED.sub(" ", sheet))
        for text, mark in zip(parts[::2], [*parts[1::2], "}"]):
            selectors, used = blocks[-1]
            if mark != "{":
                if used and selectors:
                    self._add(selectors, text)
                if mark == "}" and len(blocks) > 1:
                    blocks.pop()
                continue
            text = text.strip().lower()
            if not text.startswith("@"):
                # A rule within a rule is about elements that no single name tells.
                blocks.append(([] if selectors else [name.strip() for name in text.split(",")], used))
            elif text.startswith("@media"):
                blocks.append((selectors, used and applies(text.removeprefix("@media"))))
            else:
                blocks.append((selectors, used and text.startswith(("@supports", "@layer"))))

    def _add(self, selectors: list[str], declaration: str) -> None:
        for name, important, hides in _declared([declaration]):
            self.order += 1
            for selector in selectors:
                rule = (important, {"#": 2, ".": 1}.get(selector[:1], 0), self.order, hides)
                self.rules[name, selector] = max(rule, self.rules.get((name, selector), rule))

    def hide(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Whether an element is hidden by these rules or by its own style."""
        own = attributes.get("style")
        if not own and not self.rules:
            return False
        found: dict[str, tuple] = {}
        names = [tag, f"#{attributes.get('id')}".lower(), *(f".{c}".lower() for c in (attributes.get("class") or "").split())]
        for name in ("display", "visibility"):
            rules = [self.rules[name, selector] for selector in names if (name, selector) in self.rules]
            if rules:
                found[name] = max(rules)
        for order, (name, important, hides) in enumerate(_declared(IGNORED.sub(" ", own).split(";") if own else [])):
            rule = (important, 3, order, hides)
            found[name] = max(rule, found.get(name, rule))
        return any(rule[-1] for rule in found.values())
