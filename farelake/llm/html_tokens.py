"""Parse possibly malformed HTML into a sequence of text runs and the tags between them."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np


class TokenKind(IntEnum):
    """Token categories that are assigned a weight."""

    WORD = 0
    LINK_WORD = 1
    TEXT_TAG = 2
    LAYOUT_TAG = 3
    FURNITURE = 4
    ARTICLE_TAG = 5
    INSET = 6


# Element categories, based on the HTML standard.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ELEMENTS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_ARTICLE_ELEMENTS = frozenset({"article", "main"})
_LAYOUT_ELEMENTS = frozenset(
    "body center details div fieldset head header hgroup html section".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_ELEMENTS = (
    _ARTICLE_ELEMENTS
    | _LAYOUT_ELEMENTS
    | _CLOSED_BY_SIBLING
    | _HEADING_ELEMENTS
    | frozenset(
        "address aside blockquote br caption dialog dl figcaption figure footer form hr menu nav ol p pre summary table "
        "tbody tfoot thead ul".split()
    )
)

# Elements and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_COMMENT_KEYWORDS = frozenset("comment comments disqus replies reply".split())
_HEADER_KEYWORDS = frozenset("header masthead topbar".split())
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog footer gdpr menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
# Combined with one of these, as in "content-sidebar-wrap", a boilerplate keyword may describe only part of a wrapper.
_WRAPPER_KEYWORDS = frozenset(
    "container content layout main page site wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_ELEMENTS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip names such as "has-sidebar" or "tag-social", which describe an element's context or topic, not the element.
_NAME_WORD = re.compile(
    r"\b(?:has|no|with|tag|category)[-_][\w-]+|([A-Z]?[a-z]+|[A-Z]+)"
)


class TextRun(NamedTuple):
    """Text between two tags. `article` is the id of the enclosing article or main element, or 0 if there is none."""

    text: str
    block: int
    article: int


class Page(NamedTuple):
    """A page's text runs and their token counts by kind, covering each run's words and the tags directly before it."""

    runs: list[TextRun]
    counts: np.ndarray

    def blocks(self) -> dict[int, str]:
        """Return the text of each non-empty block, with whitespace collapsed."""
        texts_by_block: dict[int, list[str]] = {}
        for run in self.runs:
            texts_by_block.setdefault(run.block, []).append(run.text)
        return {
            block: " ".join("".join(texts).split())
            for block, texts in texts_by_block.items()
        }


class _BoilerplateStatus(IntEnum):
    """Whether an element is boilerplate. A `PRESUMED` element may still turn out to wrap the article."""

    NO = 0
    PRESUMED = 1
    CERTAIN = 2


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors."""

    name: str = ""
    block_name: str = ""
    furniture: _BoilerplateStatus = _BoilerplateStatus.NO
    article: int = 0
    in_link: bool = False


def parse_page(source: str) -> Page:
    """Parse a page in one pass. Scripts and styles are dropped, and a boilerplate subtree counts as one empty tag."""
    parser = _PageParser()
    for text, name, is_end_tag, attributes in _tokenize(source):
        if text:
            parser.add_text(text)
        if name and is_end_tag:
            parser.close(name)
        elif name:
            parser.open(name, attributes)
    return Page(
        parser.runs, np.array(parser.counts, np.float64).reshape(-1, len(TokenKind))
    )


def _tokenize(source: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield `(text, tag_name, is_end_tag, attributes)` for each text span and the tag that follows it."""
    position = 0
    while markup := _MARKUP.search(source, position):
        text = source[position : markup.start()]
        position = markup.end()
        slash, name, attributes = markup.groups("")
        name = name.lower()
        if name in _RAW_TEXT_ENDS:
            if not slash and not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[name].search(source, position).end()
            name = ""
        yield text, name, bool(slash), attributes
    yield source[position:], "", False, ""


class _PageParser:
    def __init__(self):
        self.runs: list[TextRun] = []
        self.counts: list[list[int]] = []
        self._stack = [_Element()]
        self._n_open = Counter()
        self._pending = [0] * len(TokenKind)
        self._space = ""
        self._block = 0
        self._n_articles = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.furniture:
            return
        text = html.unescape(text)
        n_words = len(text.split())
        if not n_words:
            self._space = " "
            return
        self._pending[TokenKind.LINK_WORD if element.in_link else TokenKind.WORD] = (
            n_words
        )
        self.runs.append(TextRun(self._space + text, self._block, element.article))
        self.counts.append(self._pending)
        self._pending, self._space = [0] * len(TokenKind), ""

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_ELEMENTS and name != "br":
            if self._stack[-1].block_name == "p":
                self.close("p")
            if name in _CLOSED_BY_SIBLING and self._stack[-1].block_name == name:
                self.close(name)
        parent = self._stack[-1]
        element = self._child(parent, name, attributes)
        self._count_tag(element, parent)
        if name not in _VOID_ELEMENTS and not (
            attributes.endswith("/") and name != "a"
        ):
            self._stack.append(element)
            self._n_open[name] += 1

    def close(self, name: str) -> None:
        if not self._n_open[name]:
            self._block += name in _BLOCK_ELEMENTS
            return
        while True:
            element = self._stack.pop()
            self._n_open[element.name] -= 1
            if element.name == name:
                return self._count_tag(element, self._stack[-1])

    def _child(self, parent: _Element, name: str, attributes: str) -> _Element:
        # The main element counts as content even when nested in boilerplate.
        resets_status = name == "main" or (
            name == "article" and parent.furniture == _BoilerplateStatus.PRESUMED
        )
        boilerplate = _BoilerplateStatus.NO if resets_status else parent.furniture
        if boilerplate != _BoilerplateStatus.CERTAIN:
            boilerplate = max(
                boilerplate,
                _classify_boilerplate(name, attributes, bool(parent.article)),
            )
        article_id = parent.article
        if name in _ARTICLE_ELEMENTS and not boilerplate:
            article_id = self._n_articles = self._n_articles + 1
        block_name = name if name in _BLOCK_ELEMENTS else parent.block_name
        return _Element(
            name, block_name, boilerplate, article_id, parent.in_link or name == "a"
        )

    def _count_tag(self, element: _Element, parent: _Element) -> None:
        if element.furniture and parent.furniture:
            return
        self._block += element.name in _BLOCK_ELEMENTS
        if element.furniture:
            kind = TokenKind.INSET if parent.article else TokenKind.FURNITURE
        elif element.name in _LAYOUT_ELEMENTS:
            kind = TokenKind.INSET if parent.article else TokenKind.LAYOUT_TAG
        else:
            kind = (
                TokenKind.ARTICLE_TAG
                if element.name in _ARTICLE_ELEMENTS
                else TokenKind.TEXT_TAG
            )
        self._pending[kind] += 1


def _classify_boilerplate(
    name: str, attributes: str, in_article: bool
) -> _BoilerplateStatus:
    if name in _BOILERPLATE_ELEMENTS or (name == "header" and not in_article):
        # Some sites wrap a whole page in a form.
        return (
            _BoilerplateStatus.PRESUMED
            if name == "form"
            else _BoilerplateStatus.CERTAIN
        )
    if not attributes or name in ("html", "body", "main"):
        return _BoilerplateStatus.NO
    parsed_attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    if (
        "hidden" in parsed_attrs
        or "display:none" in parsed_attrs.get("style", "").replace(" ", "").lower()
    ):
        return _BoilerplateStatus.CERTAIN
    # A heading's id is a slug of its text, as in "market-share", and does not indicate its purpose.
    keys = ("class", "role") if name in _HEADING_ELEMENTS else ("class", "id", "role")
    words = {
        word.lower()
        for word in _NAME_WORD.findall(
            " ".join(parsed_attrs.get(key, "") for key in keys)
        )
    }
    if words & _COMMENT_KEYWORDS:
        return _BoilerplateStatus.CERTAIN
    if name == "article" or not (
        words & _BOILERPLATE_KEYWORDS or (words & _HEADER_KEYWORDS and not in_article)
    ):
        return _BoilerplateStatus.NO
    return (
        _BoilerplateStatus.PRESUMED
        if words & _WRAPPER_KEYWORDS and not in_article
        else _BoilerplateStatus.CERTAIN
    )
