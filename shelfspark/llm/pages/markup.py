"""Tokenize HTML, including malformed HTML, into a sequence of tags and text blocks.

A token's key includes its element path, so a ``<p>`` in the article and one in the footer are
different tokens. Inline markup produces no tokens; its text is merged into the enclosing block.
"""

import html
import re
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

import xxhash

TEXT, END = "#text", "#end"

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements and the top-level document structure (html, head, body).
UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements that explicitly mark their content as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav select".split())
# A class, id or role suggests boilerplate if it contains a comment or boilerplate word and all its
# other words are neutral: ``commentList`` matches, but ``social-impact`` does not.
COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar signup social sponsor
    sponsored subscribe widget""".split()
)
NEUTRAL_WORDS = frozenset(
    """area article articles author bar block body bottom box btn button buttons col column
    container content entry form global icons inline inner item items js left link links list main
    meta outer page panel post posts primary reader right secondary section site slot stories text
    thread title top unit user wrap wrapper""".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
HEADING_TAGS = SUBHEADING_TAGS | {"h1"}
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])[^>]*+(?<!/)
          .*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class BoilerplateLabel(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate."""

    NONE = 0
    HEADER = 1
    LAYOUT = 2
    REMARKS = 3
    DECLARED = 4


@dataclass(slots=True)
class Element:
    """A block element, identified by the hash of its ``path`` from the root."""

    path: int
    tag: str
    parent: "Element | None"
    label: BoilerplateLabel


class Token(NamedTuple):
    """A start tag (``kind`` is the tag name), ``END`` tag or ``TEXT`` block of ``element``."""

    key: int
    kind: str
    element: Element
    text: str = ""
    link_chars: int = 0


def tokenize(page: str) -> list[Token]:
    """Return a page's tokens in order, wrapped in a root element. Text is decoded and trimmed."""
    tokenizer = _HtmlTokenizer()
    parts = iter(_MARKUP.split(page))
    tokenizer.text(next(parts))
    for _, slash, tag, attributes, text in zip(
        *[parts] * (_MARKUP.groups + 1), strict=True
    ):
        if slash:
            tokenizer.end_tag(tag.lower())
        elif tag:
            tokenizer.start_tag(tag.lower(), attributes)
        if text:
            tokenizer.text(text)
    return tokenizer.finish()


class _HtmlTokenizer:
    def __init__(self):
        root = Element(_path_key("root", 0), "root", None, BoilerplateLabel.NONE)
        self._open, self._open_labelled = [root], []
        self._open_count = {root.tag: 1}
        self._tokens = [Token(root.path, root.tag, root)]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._inline_furniture = []

    def text(self, text: str) -> None:
        if self._inline_furniture:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text)

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in UNTRACKED_TAGS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
            return
        self._in_link |= tag == "a"
        name, label = _describe_element(
            tag, attributes, in_listing=bool(self._open_count.get("pre"))
        )
        if tag not in BLOCK_TAGS:
            if label or tag in self._inline_furniture[-1:]:
                self._inline_furniture.append(tag)
            return
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._open[-1]
        element = Element(_path_key(name, parent.path), tag, parent, label)
        self._open.append(element)
        self._open_count[tag] = self._open_count.get(tag, 0) + 1
        self._tokens.append(Token(element.path, tag, element))
        if label:
            self._open_labelled.append(element)
        if tag == "main" or tag in HEADING_TAGS:
            self._overrule_labels(tag)

    def end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._inline_furniture[-1:]:
            self._inline_furniture.pop()
        elif tag in BLOCK_TAGS and self._open_count.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> list[Token]:
        self._end_block()
        while self._open:
            self._close()
        return self._tokens

    def _overrule_labels(self, tag: str) -> None:
        """Clear boilerplate labels from a declared article's ancestors and its heading's header."""
        labelled = self._open_labelled
        is_open = self._open_count.get
        if tag == "main" or tag == "h1" and is_open("article"):
            while labelled:
                labelled.pop().label = BoilerplateLabel.NONE
        elif is_open("article") or is_open("main"):
            while labelled and labelled[-1].label == BoilerplateLabel.HEADER:
                labelled.pop().label = BoilerplateLabel.NONE
        elif tag != "h1" and self._open[-1].label == BoilerplateLabel.HEADER:
            labelled.pop().label = BoilerplateLabel.NONE

    def _close(self) -> str:
        element = self._open.pop()
        if element.label:
            self._open_labelled.pop()
        self._in_link, self._inline_furniture = False, []
        self._open_count[element.tag] -= 1
        self._tokens.append(Token(~element.path, END, element))
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        if text:
            link_chars = (
                0 if element.tag in HEADING_TAGS else min(self._link_chars, len(text))
            )
            self._tokens.append(
                Token(_path_key(text, ~element.path), TEXT, element, text, link_chars)
            )
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _describe_element(
    tag: str, attributes: str, in_listing: bool
) -> tuple[str, BoilerplateLabel]:
    """Return an element's path segment, without numbers that may vary by page, and its label.

    Names inside a code listing do not affect the label, as they only drive syntax highlighting. A
    heading's id is ignored because it is an anchor generated from the heading's text.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, element_id, role = (
        attrs.get(name, "") for name in ("class", "id", "role")
    )
    names = f"{classes} {'' if tag in HEADING_TAGS else element_id} {role}"
    labels = [
        {"header": BoilerplateLabel.HEADER, "form": BoilerplateLabel.LAYOUT}.get(
            tag, BoilerplateLabel.NONE
        )
    ]
    if not in_listing:
        labels += map(_classify_name, names.split())
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(
        attrs.get("style", "").lower()
    )
    if is_hidden or tag in BOILERPLATE_TAGS:
        labels.append(BoilerplateLabel.DECLARED)
    return ".".join(
        [tag, *re.findall("[a-z]+(?:[0-9](?![0-9]))?", names.lower())]
    ), max(labels)


def _classify_name(name: str) -> BoilerplateLabel:
    words = {word.lower() for word in _WORD.findall(name)} - NEUTRAL_WORDS
    if not words or words - BOILERPLATE_WORDS - COMMENT_WORDS:
        return BoilerplateLabel.NONE
    if words == {"header"}:
        return BoilerplateLabel.HEADER
    return (
        BoilerplateLabel.REMARKS if words & COMMENT_WORDS else BoilerplateLabel.LAYOUT
    )


def _path_key(name: str, parent_key: int) -> int:
    return xxhash.xxh3_64_intdigest(name, seed=parent_key % 2**64) >> 1
