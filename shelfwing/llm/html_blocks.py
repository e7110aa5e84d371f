"""Parses an HTML page into text blocks, each with its position in the DOM tree."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from shelfwing.llm.html_tokens import END, START, tokenize_html

# Standard HTML elements, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Container-only elements. Their children are treated as siblings of the surrounding paragraphs.
WRAPPER_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Cues are markup hints about a page region's purpose. They come from a tag or role, or a keyword in a class or id.
CUE_TAGS = {
    "article": "article",
    "main": "main",
    "form": "form",
    "header": "page_header",
}
CUE_TAGS |= dict.fromkeys("aside dialog footer menu nav".split(), "furniture_tag")
CUE_TAGS |= dict.fromkeys(
    "alert alertdialog banner complementary contentinfo navigation".split(),
    "furniture_tag",
)
CUE_WORDS = {
    "content_name": frozenset("article content entry main post story".split()),
    "advert_name": frozenset(
        "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
    ),
    "comment_name": frozenset(
        "comment commentlist comments discussion disqus replies reply".split()
    ),
    "page_header": frozenset("header masthead".split()),
    "furniture_name": frozenset(
        """alert banner breadcrumb breadcrumbs consent cookie cookies copyright dialog footer gdpr login menu modal
        nav navbar navigation newsletter notice pager pagination popup recommended related search share sharing
        sidebar signup social subscribe toolbar topbar trending widget""".split()
    ),
}
_ALL_CUE_WORDS = frozenset().union(*CUE_WORDS.values())

_LAYOUT_STATE = re.compile(r"(?:has|with|no|tag|category)[-_].*|.*[-_](?:open|closed)")
_NAME_PART = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_COMMENT_HEADING = re.compile(
    r"(?:\S+ ){0,2}(?:comments?|repl(?:y|ies))[\W\d]*", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Cue(NamedTuple):
    """A hint from an enclosing element's ``name``. ``strength`` is the keyword fraction for boilerplate names, else 1."""

    strength: float
    name: str


class Block(NamedTuple):
    """A text block with its enclosing ``tag``, the strongest cue of each kind, and its parent and grandparent ids."""

    text: str
    link_chars: int
    tag: str
    cues: Mapping[str, Cue]
    parent: int
    grandparent: int

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)


class _Element(NamedTuple):
    tag: str
    cues: Mapping[str, Cue]
    hidden: bool
    in_link: bool
    block_depth: int
    ancestors: tuple[int, int]
    ancestors_of_children: tuple[int, int]


def _is_block(tag: str) -> bool:
    """Return whether a tag is a standard block element or a custom one with a cue keyword, like ``cookie-banner``."""
    return tag in BLOCK_TAGS or (
        "-" in tag and not _ALL_CUE_WORDS.isdisjoint(tag.split("-"))
    )


def _extract_element_cues(
    tag: str, attributes: Mapping[str, str], element_index: int
) -> Iterator[tuple[str, Cue]]:
    """Yield ``(kind, cue)`` pairs from an element's tag, role, classes and id.

    The id of a heading or section is usually a slug of its title, so it yields no ``furniture_name`` cue.
    """
    for name in (tag, attributes.get("role")):
        if name in CUE_TAGS:
            yield CUE_TAGS[name], Cue(1.0, f"<{name} {element_index}>")
    id_attr = attributes.get("id", "")
    for name in (
        *attributes.get("class", "").split(),
        id_attr,
        tag if "-" in tag else "",
    ):
        words = [word.lower() for word in _NAME_PART.findall(name)]
        is_title = name == id_attr and (
            tag in HEADING_TAGS or tag == "section" and "-" in name
        )
        for kind, keywords in (
            CUE_WORDS.items() if words and not _LAYOUT_STATE.fullmatch(name) else ()
        ):
            if (n_matches := sum(word in keywords for word in words)) and not (
                is_title and kind == "furniture_name"
            ):
                yield kind, Cue(
                    n_matches / len(words) if kind == "furniture_name" else 1.0, name
                )


def _merge_cues(
    inherited_cues: Mapping[str, Cue], element_cues: list[tuple[str, Cue]]
) -> Mapping[str, Cue]:
    cues = dict(inherited_cues)
    for kind, cue in element_cues:
        # Unlike a page header, an article header contains the title, so it is not boilerplate.
        is_article_header = kind == "page_header" and (
            "article" in inherited_cues or "main" in inherited_cues
        )
        if not is_article_header and cue.strength >= cues.get(kind, cue).strength:
            cues[kind] = cue
    return cues


class _BlockParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        self.blocks, self._n_elements = [], 0
        self._open = [_Element("", {}, False, False, 0, (0, 0), (0, 0))]
        self._depths = defaultdict(list)
        self._texts, self._link_chars = [], 0
        # The depth and tag of a heading such as "3 Comments". Set only while parsing that heading's section.
        self._comment_heading = None

    def end_block(self):
        if text := " ".join("".join(self._texts).split()):
            container = self._open[self._open[-1].block_depth]
            if container.tag in HEADING_TAGS and (
                not self._comment_heading or container.tag <= self._comment_heading[1]
            ):
                self._comment_heading = _COMMENT_HEADING.fullmatch(text) and (
                    container.block_depth,
                    container.tag,
                )
            cues = (
                container.cues | {"comment_name": Cue(1.0, "<heading>")}
                if self._comment_heading
                else container.cues
            )
            self.blocks.append(
                Block(text, self._link_chars, container.tag, cues, *container.ancestors)
            )
        self._texts, self._link_chars = [], 0

    def _close_from(self, depth: int):
        if self._comment_heading and depth < self._comment_heading[0]:
            self._comment_heading = None
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def start_tag(self, tag: str, attributes: Mapping[str, str]):
        is_block = _is_block(tag)
        if (is_block or tag in ("br", "hr")) and not self._open[-1].hidden:
            self.end_block()
        if tag in VOID_TAGS:
            return
        while is_block and self._open[-1].tag not in INVISIBLE_TAGS:
            container = self._open[self._open[-1].block_depth]
            if container.tag != "p" and container.tag not in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                break
            self._close_from(container.block_depth)
        parent, depth = self._open[-1], len(self._open)
        element_cues = (
            []
            if tag in ("html", "body")
            else list(_extract_element_cues(tag, attributes, self._n_elements))
        )
        is_inline_advert = not is_block and any(
            kind == "advert_name" for kind, _ in element_cues
        )
        hidden = (
            parent.hidden
            or is_inline_advert
            or tag in INVISIBLE_TAGS
            or "hidden" in attributes
        )
        hidden = hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        cues = (
            _merge_cues(parent.cues, element_cues)
            if is_block and element_cues
            else parent.cues
        )
        ancestors = child_ancestors = parent.ancestors_of_children
        if is_block and tag not in WRAPPER_TAGS:
            self._n_elements += 1
            child_ancestors = (self._n_elements, ancestors[0])
        self._open.append(
            _Element(
                tag,
                cues,
                hidden,
                in_link,
                depth if is_block else parent.block_depth,
                ancestors,
                child_ancestors,
            )
        )
        self._depths[tag].append(depth)

    def end_tag(self, tag: str):
        if not (depths := self._depths[tag]):
            return
        is_block = _is_block(tag)
        if is_block and not self._open[depths[-1]].hidden:
            self.end_block()
        if (
            is_block
            or self._open[depths[-1]].hidden
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def add_text(self, text: str):
        current = self._open[-1]
        if not current.hidden:
            self._texts.append(text)
            self._link_chars += len(text.strip()) if current.in_link else 0


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    for kind, value, attributes in tokenize_html(
        html.removeprefix("\N{BYTE ORDER MARK}")
    ):
        if kind == START:
            parser.start_tag(value, attributes)
        elif kind == END:
            parser.end_tag(value)
        else:
            parser.add_text(value)
    parser.end_block()
    return parser.blocks
