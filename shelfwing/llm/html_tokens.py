"""Single-pass HTML tokenizer. As in a browser, an unterminated construct extends to the end of the input."""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

# Every alternative succeeds and consumes everything it scans, so there is no backtracking.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*) (?P<rest>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")

# Raw text elements in the HTML standard, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield ``START`` tags with their attributes, ``END`` tags, and ``TEXT`` with character references decoded."""
    html, position = _LONG_REFERENCE.sub(r"&#\1", html), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield TEXT, unescape(html[position : match.start()]), {}
        position = match.end()
        if not match["tag"]:
            continue
        tag, raw_attrs = match["tag"].lower(), match["rest"]
        if not match["slash"]:
            yield START, tag, {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
        if match["slash"] or raw_attrs[-2:].lstrip("\"' \t\n") == "/":
            yield END, tag, {}
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield TEXT, unescape(html[position:]), {}
