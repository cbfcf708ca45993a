"""Parse a web page into text blocks in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Features returned with each block. ``place`` is from ``_locate_article_blocks``; flags are 0 or 1.
BLOCK_FEATURES = (
    """words link_density heading_level place in_paragraph in_furniture in_header
    in_form""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?
        (?:</(?P=unseen)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))["']?)?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    optgroup option picture q rt ruby s samp select small source span strike strong sub sup svg time
    tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PARAGRAPH_TAGS = frozenset("p pre blockquote li dd dt figcaption".split())
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = (
    {name: (name,) for name in ("a", "li", "option")}
    | dict.fromkeys(["dd", "dt"], ("dd", "dt"))
    | dict.fromkeys(["td", "th"], ("td", "th"))
    | {"tr": ("td", "th", "tr")}
)

# Bit flags inherited by an element's descendants, and the tags and name parts that set them.
_LINK, _UNSEEN, _ARTICLE, _MAIN, _FURNITURE, _HEADER, _FORM = (
    1 << bit for bit in range(7)
)
_FLAG_BY_TAG = (
    {"a": _LINK, "article": _ARTICLE, "main": _MAIN, "header": _HEADER, "form": _FORM}
    | dict.fromkeys(["nav", "aside", "footer", "menu", "dialog"], _FURNITURE)
    | dict.fromkeys(
        ["button", "select", "svg", "object", "video", "audio", "canvas"], _UNSEEN
    )
)
_BOILERPLATE_NAMES = (
    """ad ads advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright
    dialog discussion disqus foot footer gdpr legal login menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply responses share
    sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
_FLAG_BY_NAME = (
    dict.fromkeys(_BOILERPLATE_NAMES, _FURNITURE)
    | dict.fromkeys(["header", "masthead"], _HEADER)
    | dict.fromkeys(["article", "entry", "post", "story"], _ARTICLE)
    | dict.fromkeys(["content", "main"], _MAIN)
)
# Names such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_NAMES = frozenset("has with without no tag category".split())


@dataclass(eq=False)
class _Element:
    name: str
    marks: int
    first_block: int
    end_block: float = float("inf")
    # The nearest block-level tag and the nearest container of blocks. Either may be this element.
    block_name: str = ""
    container: _Element | None = None


def _get_element_flags(name: str, attributes: str) -> int:
    flags = _FLAG_BY_TAG.get(name, 0)
    for key, *value_groups in (
        _ATTRIBUTE.findall(attributes) if name not in ("html", "body") else ()
    ):
        key, value = key.lower(), "".join(value_groups)
        if key == "hidden" or key == "style" and _INVISIBLE.search(value.lower()):
            flags |= _UNSEEN
        elif key in ("class", "id", "role", "itemprop") and name not in _INLINE_TAGS:
            for token in (
                value.split() if key != "id" or name not in _HEADING_LEVELS else ()
            ):
                parts = [part.lower() for part in _NAME_PART.findall(token)]
                for part in parts if _MODIFIER_NAMES.isdisjoint(parts) else ():
                    flags |= _FLAG_BY_NAME.get(part, 0)
    return flags & ~(_ARTICLE | _MAIN) if flags & _FURNITURE else flags


class _BlockParser:
    """Track the stack of open elements and end a text block at every non-inline tag."""

    def __init__(self):
        self.blocks: list[tuple[str, float, _Element]] = []
        self._open = [_Element("", 0, 0)]
        self._open_names = Counter()
        self._open[0].container = self._open[0]
        self._parts: list[str] = []
        self._linked, self._after_break = 0, False

    def text(self, raw: str) -> None:
        if raw and not self._open[-1].marks & _UNSEEN:
            self._parts.append(
                html.unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._after_break &= raw.isspace()
            if self._open[-1].marks & _LINK:
                self._linked += len("".join(self._parts[-1].split()))

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            self.blocks.append(
                (text, self._linked / (len(text) - len(words) + 1), self._open[-1])
            )
        self._parts, self._linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        is_block = name not in _INLINE_TAGS and not self._open[-1].marks & _UNSEEN
        if is_block:
            self.end_block()
        if (
            self._open[-1].block_name == "p"
            and name not in _INLINE_TAGS
            and name != "br"
        ):
            self.end("p")
        for implied_end_tag in _IMPLIED_END_TAGS.get(name, ()):
            if implied_end_tag in (self._open[-1].name, self._open[-1].block_name):
                self.end(implied_end_tag)
        if name in _VOID_TAGS or name != "a" and attributes.endswith("/"):
            return

        parent = self._open[-1]
        own_flags = _get_element_flags(name, attributes)
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        cleared_flags = _FORM if own_flags & (_ARTICLE | _MAIN) else 0
        cleared_flags |= _FURNITURE | _HEADER if name == "main" else 0
        element = _Element(
            name, parent.marks & ~cleared_flags | own_flags, len(self.blocks)
        )
        is_text_element = (
            not is_block or name in _PARAGRAPH_TAGS or name in _HEADING_LEVELS
        )
        element.block_name = name if is_block else parent.block_name
        element.container = parent.container if is_text_element else element
        self._open.append(element)
        self._open_names[name] += 1

    def end(self, name: str) -> None:
        if name not in _INLINE_TAGS and not self._open[-1].marks & _UNSEEN:
            self.end_block()
        while self._open_names[name]:
            if self._open[-1].name == self._open[-1].block_name:
                self.end_block()
            element = self._open.pop()
            element.end_block = len(self.blocks)
            self._open_names[element.name] -= 1
            if element.name == name:
                return


def _locate_article_blocks(blocks: list[tuple[str, float, _Element]]) -> list[int]:
    """Label each block as inside the likely article region (1), outside it (-1) or unknown (0).

    In order of preference, the region is the content marked as an article, the container with an
    ``h1`` that has the most text, the content marked as main, or the container that directly holds
    the most non-link text. It is unknown on flat pages, where menus and text are siblings.
    """
    length_by_container = Counter()
    prefix_sums = [0]
    h1_containers = []
    page_flags = 0
    for text, link_density, element in blocks:
        content_length = (
            0
            if element.marks & (_FURNITURE | _HEADER)
            else len(text) * (1 - link_density)
        )
        prefix_sums.append(prefix_sums[-1] + content_length)
        if content_length:
            length_by_container[element.container] += content_length
            page_flags |= element.marks
            h1_containers += [element.container] * (element.block_name == "h1")

    def get_span(container: _Element | None) -> range:
        return (
            range(container.first_block, min(container.end_block, len(blocks)))
            if container
            else range(0)
        )

    def get_content_length(container: _Element) -> float:
        return (
            prefix_sums[get_span(container).stop]
            - prefix_sums[get_span(container).start]
        )

    largest_span = get_span(
        max(length_by_container, key=length_by_container.get, default=None)
    )
    h1_span = get_span(max(h1_containers, key=get_content_length, default=None))
    content_flag = page_flags & _ARTICLE or page_flags & _MAIN
    has_menu = any(block[1] > 0.7 for block in blocks)
    has_body = (
        len(h1_span) > 2 or len(h1_span) == 2 and len(blocks[h1_span[1]][0]) > 100
    )
    if len(h1_span) < len(blocks) and content_flag != _ARTICLE and has_body:
        article_indices = set(h1_span)
    elif content_flag:
        article_indices = {
            i
            for i, (_, _, element) in enumerate(blocks)
            if element.marks & content_flag
        }
    elif has_menu and len(largest_span) in (1, len(blocks)):
        return [0] * len(blocks)
    else:
        article_indices = set(largest_span)
    article_indices.update(i for i in h1_span if blocks[i][2].block_name == "h1")
    return [1 if i in article_indices else -1 for i in range(len(blocks))]


def extract_text_blocks(page: str) -> list[tuple]:
    """Return a tuple for each visible block: its text followed by its ``BLOCK_FEATURES``.

    Character references are decoded and whitespace is collapsed to single spaces. A single ``<br>``
    becomes a space, and two in a row end the block.
    """
    parser, position = _BlockParser(), 0
    for tag in _MARKUP.finditer(page):
        parser.text(page[position : tag.start()])
        position = tag.end()
        if tag["closing"]:
            parser.end(tag["name"].lower())
        elif tag["name"]:
            parser.start(tag["name"].lower(), tag["attributes"])
    parser.text(page[position:])
    parser.end_block()

    return [
        (
            text,
            text.count(" ") + 1,
            link_density,
            _HEADING_LEVELS.get(element.block_name, 0),
            region_label,
            int(element.block_name in _PARAGRAPH_TAGS),
            *(int(element.marks & flag > 0) for flag in (_FURNITURE, _HEADER, _FORM)),
        )
        for (text, link_density, element), region_label in zip(
            parser.blocks, _locate_article_blocks(parser.blocks)
        )
    ]
