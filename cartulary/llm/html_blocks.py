"""Parse HTML, including malformed markup, into leaf text blocks."""

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import count
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section select
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Tags and class, id or role keywords that identify main content and boilerplate.
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A subheading that matches this pattern marks the rest of its section as boilerplate.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ )?((reader |user )?comments?|replies|leave a (comment|reply)|related (articles|posts|stories))\W*\d*\W*"
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Landmark bit flags. A header is boilerplate unless it belongs to the article itself.
ARTICLE = 1
CONTENT = 2
BOILERPLATE = 4
HEADER = 8
LINK = 16
HIDDEN = 32
# Number of nearest ancestors included in a block's tag path. Landmarks are inherited from all ancestors.
PATH_DEPTH = 8

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>/])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s="'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_WORDS = frozenset("category has is no tag with without".split())


class Block(NamedTuple):
    """A span of text between two block boundaries."""

    text: str
    path: tuple[tuple[str, ...], ...]
    landmarks: int
    link_share: float
    boilerplate_depth: int
    article: int

    @property
    def tag(self) -> str:
        """The tag name of the enclosing element."""
        return self.path[-1][0] if self.path else ""


class _Element(NamedTuple):
    name: str
    breaks: bool
    path: tuple[tuple[str, ...], ...]
    landmarks: int
    boilerplate_depth: int
    article: int


def extract_text_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(page)
    parser.read(parts[0])
    for closing_slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.read(text)
    parser.end_block()
    return _demote_teasers(_clear_wrapper_boilerplate(parser.blocks))


def _demote_teasers(blocks: list[Block]) -> list[Block]:
    """If any article has an h1, mark those without one as boilerplate, since they are teasers for other pages."""
    titled_ids = {
        block.article for block in blocks if block.article and block.tag == "h1"
    }
    teaser_ids = (
        {block.article for block in blocks if block.article} - titled_ids
        if titled_ids
        else ()
    )
    return [
        (
            block._replace(landmarks=block.landmarks | BOILERPLATE)
            if block.article in teaser_ids
            else block
        )
        for block in blocks
    ]


def _clear_wrapper_boilerplate(blocks: list[Block]) -> list[Block]:
    """Clear boilerplate flags from wrappers (e.g. a form or "sidebar-layout") around the title and all paragraphs."""
    title_depths = [block.boilerplate_depth for block in blocks if block.tag == "h1"]
    paragraph_depths = [block.boilerplate_depth for block in blocks if block.tag == "p"]
    wrapper_depth = (
        min(title_depths + paragraph_depths) if title_depths and paragraph_depths else 0
    )
    return [
        (
            block._replace(landmarks=block.landmarks & ~BOILERPLATE)
            if 0 < block.boilerplate_depth <= wrapper_depth
            else block
        )
        for block in blocks
    ]


class _BlockParser:
    """Tracks the stack of open elements and buffers text until a block boundary."""

    def __init__(self):
        self.blocks, self._texts, self._linked = [], [], 0
        self._stack = [_Element("", True, (), 0, 0, 0)]
        self._open = Counter()
        self._articles = count(1)

    def read(self, text: str) -> None:
        landmarks = self._stack[-1].landmarks
        if not landmarks & HIDDEN:
            self._texts.append(html.unescape(text))
            self._linked += len(self._texts[-1].strip()) if landmarks & LINK else 0

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.end_block()
            self._end_optional(name)
        elif name == "a":
            self.close("a")
        elif name == "br":
            self._texts.append(" ")
        if name not in VOID_TAGS:
            tokens, landmarks = _extract_element_features(name, attributes)
            is_boundary = name in BLOCK_TAGS or bool(landmarks & BOILERPLATE)
            parent = self._stack[-1]
            if is_boundary:
                self.end_block()
            path = (
                (*parent.path[1 - PATH_DEPTH :], tokens) if is_boundary else parent.path
            )
            depth = parent.boilerplate_depth + bool(landmarks & BOILERPLATE)
            article_id = parent.article or (
                next(self._articles) if landmarks & ARTICLE else 0
            )
            self._stack.append(
                _Element(
                    name,
                    is_boundary,
                    path,
                    parent.landmarks | landmarks,
                    depth,
                    article_id,
                )
            )
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_block()
        target_count = self._open[name] - 1
        while self._open[name] > target_count >= 0:
            if self._stack[-1].breaks:
                self.end_block()
            self._open[self._stack.pop().name] -= 1

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                if self._stack[-1].name in HEADING_TAGS - {
                    "h1"
                } and BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                    self._stack[-2:] = map(_mark_as_boilerplate, self._stack[-2:])
                _, _, path, landmarks, depth, article_id = self._stack[-1]
                self.blocks.append(
                    Block(
                        text,
                        path,
                        landmarks,
                        min(self._linked / len(text), 1.0),
                        depth,
                        article_id,
                    )
                )
            self._texts, self._linked = [], 0

    def _end_optional(self, name: str) -> None:
        while (path := self._stack[-1].path) and (
            path[-1][0] == "p" or path[-1][0] in IMPLICITLY_CLOSED_BY.get(name, ())
        ):
            self.close(path[-1][0])


def _mark_as_boilerplate(element: _Element) -> _Element:
    return element._replace(
        landmarks=element.landmarks | BOILERPLATE,
        boilerplate_depth=element.boilerplate_depth + 1,
    )


@lru_cache(maxsize=4096)
def _extract_element_features(
    name: str, attributes: str
) -> tuple[tuple[str, ...], int]:
    """Return an element's tokens (its tag plus class, id, role and itemprop words) and its landmark flags."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = []
    if name not in ("html", "body"):
        for label in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split():
            parts = [word.lower() for word in _NAME_WORD_PATTERN.findall(label)]
            words += parts if _STATE_WORDS.isdisjoint(parts) else []
    flags = {
        ARTICLE: name == "article",
        CONTENT: name in CONTENT_TAGS or not CONTENT_WORDS.isdisjoint(words),
        BOILERPLATE: name in BOILERPLATE_TAGS
        or not BOILERPLATE_WORDS.isdisjoint(words),
        HEADER: name == "header" or "header" in words,
        LINK: name == "a" and "href" in attrs,
        HIDDEN: "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower(),
    }
    return (name, *(f".{word}" for word in words)), sum(
        bit for bit, is_set in flags.items() if is_set
    )
