"""Tokenize an HTML page into a sequence of tags and text runs."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that do not start a new block of text.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
# Elements that have no content and no closing tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's contents, not its role.
_MODIFIER = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S*|content[-_]sidebar"
)
# The parser rejects numeric references with thousands of digits, and no code point is that large.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{600,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BOILERPLATE = "furniture"
UNMARKED, MAIN, ARTICLE = range(3)


class Token(NamedTuple):
    """An HTML tag (`text` is None) or a text run.

    `name` is the tag name or, for text, the name of the enclosing block or link. `mark` indicates
    whether the markup places the token in an `ARTICLE` or, failing that, in the `MAIN` content.
    """

    name: str
    text: str | None
    mark: int

    @property
    def ends_block(self) -> bool:
        return self.text is None and self.name not in _INLINE_TAGS


class _Element(NamedTuple):
    name: str
    context: str
    mark: int
    unseen: bool
    furniture: frozenset[str]


def tokenize_page(html: str) -> list[Token]:
    """Return a page's tokens in document order, with character references decoded.

    Scripts, styles and hidden elements are skipped. An element marked as boilerplate, such as a
    menu or ad, yields a single `BOILERPLATE` tag. Unclosed and unmatched tags are tolerated.
    """
    parser = _PageParser()
    # The parser fails on unknown marked sections, so convert marked sections to comments.
    parser.feed(_OVERSIZED_CHAR_REF.sub("&#xFFFD;", html).replace("<![", "<!-["))
    # Flush trailing text. Closing the parser instead would emit a truncated tag as text.
    parser.feed("\n")
    return parser.tokens


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tokens: list[Token] = []
        self._open = [_Element("", "body", UNMARKED, False, frozenset())]
        self._open_names = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        in_text = self._open[-1].context == "p" or not self._open[-1].unseen
        if in_text and tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.handle_endtag("p")
            if tag in ("li", "td", "dd", "dt") and self._open[-1].context == tag:
                self.handle_endtag(tag)
        parent = self._open[-1]
        element = _classify_element(tag, dict(attrs), parent)
        if not element.unseen and not element.furniture:
            self.tokens.append(Token(tag, None, parent.mark))
        elif not element.unseen and not parent.furniture and tag not in _INLINE_TAGS:
            self.tokens.append(Token(BOILERPLATE, None, parent.mark))
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_names[tag]:
            if tag in _INLINE_TAGS and self._open[-1].name not in _INLINE_TAGS:
                return
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == tag:
                if not element.unseen and not element.furniture:
                    self.tokens.append(Token(tag, None, self._open[-1].mark))
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen and not element.furniture:
            self.tokens.append(Token(element.context, data, element.mark))


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    """Classify an element based on its tag, attributes and parent."""
    words = set()
    is_hidden = False
    # In code blocks, a class such as "comment" is only used for syntax highlighting.
    if attributes and parent.context != "pre":
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        words = {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
        style = (attributes.get("style") or "").replace(" ", "")
        is_hidden = "hidden" in attributes or "display:none" in style
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if parent.mark == ARTICLE:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_markers.discard("header")
    is_page_container = is_main or tag in ("html", "body")
    # Some sites wrap the whole page in a form.
    inherited_markers = parent.furniture - {"form"} if is_article else parent.furniture
    return _Element(
        name=tag,
        context=parent.context if tag in _INLINE_TAGS and tag != "a" else tag,
        mark=max(parent.mark, ARTICLE if is_article else MAIN if is_main else UNMARKED),
        unseen=parent.unseen
        or tag in _HIDDEN_TAGS
        or (is_hidden and not is_page_container),
        furniture=(
            frozenset()
            if is_page_container
            else inherited_markers | boilerplate_markers
        ),
    )
