"""Finding the tags of web pages in time proportional to their length, however faulty they are."""

from __future__ import annotations

import re
from collections.abc import Iterator

OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*+))")
# Quotes hold a value together only right after an equals sign; elsewhere they are letters like others.
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+>""")
ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")
# Elements whose content is no text of the page.
UNREAD = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea", "select", "title"}
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I) for tag in UNREAD}

Tag = tuple[int, int, str, bool, str]


def read_tags(page: str) -> Iterator[Tag]:
    """Start, end, name, whether it is an end tag, and attributes of each tag, in page order.

    Comments, declarations and unread elements count as one tag without a name. A ``<`` that no
    ``>`` follows is text. If a quoted value never ends, the page's further tags end at the next ``>``.
    """
    at, last, quotes = page.find("<"), page.rfind(">"), True
    while at >= 0:
        m = OPENING.match(page, at)
        end = at + 1
        if m and m[1]:
            end = page.find("-->", at + 2) + 3
            end = end if end > 2 else len(page)
            yield at, end, "", False, ""
        elif m and m.end() <= last:
            whole = ATTRIBUTES.match(page, m.end()) if quotes and m[4] else None
            quotes = quotes and (whole is not None or not m[4])
            end = whole.end() if whole else page.find(">", m.end()) + 1
            name, given = (m[4] or "").lower(), page[m.end() : end - 1]
            if name in UNREAD and not m[3] and not (name in ("svg", "math") and given.endswith("/")):
                closing = _CLOSING[name].search(page, end)
                name, end = "", closing.end() if closing else len(page)
            yield at, end, name if name not in UNREAD else "", bool(m[3]), given
        at = page.find("<", end)


def read_attributes(given: str) -> dict[str, str]:
    """A tag's attributes, names in lower case; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(given):
        found.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') and value[-1:] == value[:1] else value)
    return found
