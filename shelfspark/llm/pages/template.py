"""Per-host page templates and template-based article extraction."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from shelfspark.llm.pages.markup import END, SUBHEADING_TAGS, TEXT, Token

# Elements that act as a title for the text that follows them.
CAPTION_TAGS = SUBHEADING_TAGS | {"caption", "dt", "th"}


class Template(NamedTuple):
    """Identifies the ``article`` element and the tokens in it that are not content slots.

    A page matches if it contains ``core``, the article's top-scoring region. Labelled elements are
    boilerplate unless they are ``trusted``. ``fixed`` texts are layout. ``usual`` texts are too,
    unless they are longer than the rest of the article, which marks the page as one of many
    duplicates. ``menus`` are elements that consist mostly of links.

    Layout and menus are trimmed from both ends of the article. Between slots they are kept (a
    recipe's subheadings, for example), unless their element is ``boxed``, meaning that its
    container has no slots.
    """

    article: int
    core: int
    trusted: Collection[int]
    fixed: Collection[int]
    usual: Collection[int]
    menus: Collection[int]
    boxed: Collection[int]

    def extract(self, tokens: Sequence[Token]) -> list[str] | None:
        """Return the article's text blocks in order, or None if the page does not match."""
        blocks = self._blocks(tokens)
        if blocks is None:
            return None
        variable_blocks = [block for block in blocks if block.key not in self.fixed]
        is_duplicate = (
            sum(
                len(b.text) if b.key in self.usual else -len(b.text)
                for b in variable_blocks
            )
            > 0
        )

        def is_slot(block: Token) -> bool:
            is_layout = (
                block.key in self.fixed or block.key in self.usual and not is_duplicate
            )
            return not is_layout and block.element.path not in self.menus

        slot_indices = [index for index, block in enumerate(blocks) if is_slot(block)]
        if not slot_indices:
            return []
        start = slot_indices[0]
        has_headline = blocks[slot_indices[0]].element.tag == "h1"
        while (
            start and not has_headline and blocks[start - 1].element.tag in CAPTION_TAGS
        ):
            start -= 1
        body = blocks[start : slot_indices[-1] + 1]
        return [b.text for b in body if is_slot(b) or b.element.path not in self.boxed]

    def _blocks(self, tokens: Sequence[Token]) -> list[Token] | None:
        """Return the article's non-boilerplate text blocks, plus a headline just before it."""
        blocks = []
        headline = []
        boilerplate_root = None
        in_article = False
        found_core = False
        for token in tokens:
            key, kind, element, _, _ = token
            if kind == END:
                in_article &= element.path != self.article
                boilerplate_root = (
                    None if element is boilerplate_root else boilerplate_root
                )
            elif kind != TEXT:
                in_article |= element.path == self.article
                found_core |= element.path == self.core
                if element.label and element.path not in self.trusted:
                    boilerplate_root = boilerplate_root or element
            elif in_article and not boilerplate_root:
                blocks.append(token)
            elif element.tag == "h1" and not (
                boilerplate_root or found_core or key in self.fixed
            ):
                headline = [token]
        if any(
            block.element.tag == "h1" and block.key not in self.fixed
            for block in blocks
        ):
            headline = []
        return headline + blocks if found_core else None
