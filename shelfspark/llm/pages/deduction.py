"""Infer a host's template from its token equivalence classes and locate the article within it."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping

from shelfspark.llm.pages.markup import (
    END,
    HEADING_TAGS,
    SUBHEADING_TAGS,
    TEXT,
    BoilerplateLabel,
    Token,
)
from shelfspark.llm.pages.roles import RoleTree, TokenRole, page_roles
from shelfspark.llm.pages.template import Template

# Container elements that divide a page into regions, as opposed to paragraphs, headings and lists.
REGION_TAGS = frozenset(
    {"article", "center", "div", "form", "main", "root", "section", "td"}
)
MENU_TAGS = REGION_TAGS | {"li"}
MENU_LINK_SHARE = 0.8
HEADLINE_BONUS = 3
# Boilerplate labels down-weight text during article selection instead of filtering it out up front.
LABEL_WEIGHTS = {
    BoilerplateLabel.NONE: 1,
    BoilerplateLabel.HEADER: 1 / 8,
    BoilerplateLabel.LAYOUT: 1 / 8,
    BoilerplateLabel.REMARKS: 1 / 256,
    BoilerplateLabel.DECLARED: 0,
}
# Minimum length for a single labelled block without a heading to count as an article.
STANDALONE_BLOCK_CHARS = 300
# Minimum fraction of article pages that must contain an in-article text for it to count as layout.
LAYOUT_SHARE = 0.9
# Below this page count, pages may share a paragraph by chance or be duplicates of each other.
MIN_CONFIDENT_PAGES = 5


def infer_template(roles: Mapping[int, TokenRole]) -> Template | None:
    """Infer a template from a host's frequent tokens. Return None if its slots hold no article."""
    layout = _find_valid_class_tokens(roles)
    fixed = {token for token in layout if roles[token].kind == TEXT}
    return _TemplateInference(roles, layout, fixed).template()


def infer_single_page_template(tokens: Iterable[Token]) -> Template | None:
    """Infer a template from one page, treating all elements as layout and all text as slots."""
    roles = page_roles(tokens)
    return _TemplateInference(roles, roles.keys(), fixed=set()).template()


def _find_valid_class_tokens(roles: Mapping[int, TokenRole]) -> set[int]:
    """Return the tokens of all valid equivalence classes, traversing top-down from the root.

    A class is valid if its tokens appear in the same order on every page, and each element's parent
    belongs to the same class or to one that is already part of the template. It must also contain
    markup: a text-only class is an article duplicated across several pages.
    """
    classes = defaultdict(set)
    pending_parents = defaultdict(set)
    dependents = defaultdict(list)
    for role in roles.values():
        if role.ordered:
            classes[role.vector].add(role.token)
            if role.kind != TEXT:
                pending_parents[role.vector].add(role.parent)
    for vector, parents in pending_parents.items():
        parents -= classes[vector] | {None}
        for parent in parents:
            dependents[parent].append(vector)
    layout = set()
    ready = [vector for vector, parents in pending_parents.items() if not parents]
    while ready:
        for token in classes[ready.pop()]:
            layout.add(token)
            for vector in dependents[token]:
                pending_parents[vector].remove(token)
                if not pending_parents[vector]:
                    ready.append(vector)
    return layout


class _TemplateInference:
    """Locates the article among the slots not covered by the ``layout`` and its ``fixed`` texts.

    A *region* is a layout element that occurs at most once per page. Each slot is assigned to its
    innermost enclosing region, or to its enclosing ``article`` element.
    """

    def __init__(
        self, roles: Mapping[int, TokenRole], layout: Collection[int], fixed: set[int]
    ):
        def resolve_region(
            role: TokenRole, outer: TokenRole | None
        ) -> TokenRole | None:
            if role.kind not in REGION_TAGS or role.token not in layout:
                return outer
            is_region = role.occurrences == role.pages and not (
                outer and outer.kind == "article"
            )
            return role if is_region or role.kind == "article" else outer

        self._roles = roles
        self._fixed = fixed
        self._outline = RoleTree(roles)
        self._region = self._outline.inherit(resolve_region, None)
        self._in_main = self._outline.inherit(
            lambda role, outer: outer or role.kind == "main", False
        )
        self._elements = [
            r for r in roles.values() if r.kind not in (TEXT, END) and r.chars
        ]

    def template(self) -> Template | None:
        """Build the template: score all text to pick labels to override, then score only slots."""
        roles, tree = self._roles, self._outline
        label_weights = tree.inherit(
            lambda role, outer: outer * LABEL_WEIGHTS[role.label], 1.0
        )
        text_weights = self._text_by_element(label_weights, with_fixed=True)
        if not text_weights:
            return None
        candidate = self._best_region(text_weights, label_weights)
        trusted = self._overruled(candidate, text_weights, label_weights)

        def is_content(role: TokenRole, parent_is_content: bool) -> bool:
            return parent_is_content and (not role.label or role.token in trusted)

        content_mask = tree.inherit(is_content, True)
        slots = self._text_by_element(content_mask, with_fixed=False)
        if not slots:
            return None
        core = self._best_region(slots, content_mask)
        boilerplate = {
            role.token for role in self._elements if not content_mask[role.token]
        }
        article = self._widen(core, slots, self._fixed | boilerplate)
        if not tree.holds(article, candidate) and self._are_copies(
            candidate, text_weights, slots
        ):
            return None

        menus = {
            role.token
            for role in self._elements
            if role.kind in MENU_TAGS and role.link_chars > MENU_LINK_SHARE * role.chars
        }
        boxed = self._boxed(slots.keys() - menus, boilerplate)
        fixed, usual = self._layout_texts(article, core, slots, content_mask)
        if roles[core].pages < MIN_CONFIDENT_PAGES:
            fixed -= {
                t for t in tree.within(article, fixed) if roles[t].parent not in boxed
            }
        return Template(article, core, trusted, fixed, usual, menus, boxed)

    def _text_by_element(
        self, factors: Mapping[int, float], with_fixed: bool
    ) -> dict[int, float]:
        """Return each element's weighted non-link text length.

        Fixed text is down-weighted if ``with_fixed`` is set, and excluded otherwise.
        """
        chars = {role.token: role.chars - role.link_chars for role in self._elements}
        for text in map(self._roles.get, self._fixed):
            share = (
                max(1 / text.pages, LABEL_WEIGHTS[BoilerplateLabel.LAYOUT])
                if with_fixed
                else 0
            )
            chars[text.parent] -= (1 - share) * (text.chars - text.link_chars)
        weights = {
            element: factors[element] * length for element, length in chars.items()
        }
        return {
            e: weight for e, weight in weights.items() if weight > 0 and self._region[e]
        }

    def _best_region(
        self, weights: Mapping[int, float], factors: Mapping[int, float]
    ) -> int:
        """Return the top-scoring region, boosting headlines and preferring ``article``/``main``."""
        totals = Counter()
        headline_regions = self._titled(weights)
        for element, weight in weights.items():
            totals[self._region[element].token] += weight

        def rank_key(region: int) -> tuple:
            tag_priority = self._roles[region].kind == "article", self._in_main[region]
            weight = totals[region] * (
                HEADLINE_BONUS if region in headline_regions else 1
            )
            return (
                tag_priority if factors[region] == 1 else (False, False),
                weight,
                region,
            )

        return max(totals, key=rank_key)

    def _titled(self, elements: Iterable[int]) -> set[int]:
        """Return the regions of the ``h1`` headlines among ``elements``."""
        return {self._region[e].token for e in elements if self._roles[e].kind == "h1"}

    def _overruled(
        self,
        region: int,
        weights: Mapping[int, float],
        label_weights: Mapping[int, float],
    ) -> set[int]:
        """Return the labelled ancestors of the region's top slot if it looks like an article.

        A slot does not qualify if it is a single short block, or lies outside the page's declared
        content (its ``article`` and ``main`` elements).
        """
        roles = self._roles
        members = [
            roles[element]
            for element in weights
            if self._region[element].token == region
        ]
        slot = max(members, key=lambda role: (weights[role.token], role.token))
        ancestors = self._outline.lineage(slot.token)
        labelled = [token for token in ancestors if roles[token].label]
        declared = {
            t
            for t in roles
            if roles[t].kind in ("article", "main") and label_weights[t] == 1
        }
        if not labelled or declared and declared.isdisjoint(ancestors):
            return set()
        kinds = {
            roles[element].kind
            for element in self._outline.within(labelled[-1], weights)
        }
        has_heading = kinds & HEADING_TAGS and kinds - HEADING_TAGS
        is_long = (
            slot.occurrences > slot.pages
            or slot.chars >= STANDALONE_BLOCK_CHARS * slot.pages
        )
        return (
            set(labelled)
            if has_heading or is_long or roles[region].kind == "article"
            else set()
        )

    def _are_copies(
        self, region: int, text_elements: Iterable[int], slots: Iterable[int]
    ) -> bool:
        """Return whether a fixed region is a duplicated article, with slots varying around it."""

        def find_article_regions(elements: Iterable[int]) -> set[int]:
            regions = map(self._region.get, elements)
            return self._titled(elements) | {
                r.token for r in regions if r.kind == "article"
            }

        is_plausible = (
            region in find_article_regions(text_elements)
            or self._roles[region].pages < MIN_CONFIDENT_PAGES
        )
        return is_plausible and not find_article_regions(slots)

    def _widen(
        self, core: int, slots: Collection[int], boilerplate: Collection[int]
    ) -> int:
        """Return the element that encloses the ``core`` region and the rest of its article.

        This is an ``article`` or ``main`` element if there is one. Otherwise it spans from the core
        to the nearest headline (or to every slot if there is no headline) and includes sibling
        sections. ``boilerplate`` holds the fixed texts and boilerplate elements, which indicate
        where the page layout begins.
        """
        ancestors = self._outline.lineage(core)
        kinds = [self._roles[token].kind for token in ancestors]
        if kinds[0] == "article":
            return core
        if "main" in kinds:
            return ancestors[kinds.index("main")]
        # For each token, the number of levels from the core up to their lowest common ancestor.
        levels = {token: level for level, token in enumerate(ancestors)}
        root_level = len(ancestors) - 1
        lca_levels = self._outline.inherit(
            lambda role, outer: levels.get(role.token, outer), root_level
        )

        headline_levels = [
            lca_levels[slot] for slot in slots if self._roles[slot].kind == "h1"
        ]
        body_levels = [
            lca_levels[slot] for slot in slots if self._roles[slot].kind != "h1"
        ]
        level = (
            max(min(headline_levels), min(body_levels, default=root_level))
            if headline_levels
            else max(body_levels)
        )
        layout_level = (
            max(*headline_levels, *body_levels, *map(lca_levels.get, boilerplate))
            if boilerplate
            else root_level
        )
        if level == 0 and layout_level > 1:
            # The headline may be in a lead section, with the body continuing in its siblings.
            level = 1
        section_parent_levels = (
            index + 1 for index, kind in enumerate(kinds) if kind == "section"
        )
        return ancestors[max([level, *section_parent_levels])]

    def _boxed(self, slots: Collection[int], boilerplate: Collection[int]) -> set[int]:
        """Return the elements whose container has no slots and is not just a subheading wrapper."""

        def nearest_container(role: TokenRole, outer: int) -> int:
            return (
                role.token if role.kind in REGION_TAGS and role.kind != "td" else outer
            )

        containers = self._outline.inherit(nearest_container, 0)
        elements = [role for role in self._elements if role.token not in boilerplate]
        slotless = {
            containers[role.token]
            for role in elements
            if role.kind not in SUBHEADING_TAGS
        }
        slotless -= {containers[slot] for slot in slots}
        return {role.token for role in elements if containers[role.token] in slotless}

    def _layout_texts(
        self,
        article: int,
        core: int,
        slots: Mapping[int, float],
        content_mask: Mapping[int, bool],
    ) -> tuple[set[int], set[int]]:
        """Return the ``fixed`` and ``usual`` texts, excluding those shared by duplicate pages."""
        roles = self._roles
        tree = self._outline
        page_count = self._roles[core].pages

        def count_chars(texts: Iterable[int]) -> int:
            return sum(roles[text].chars for text in texts if content_mask[text])

        repeated, article_slots = tree.within(article, self._fixed), tree.within(
            article, slots
        )
        # A class missing from some articles may come from a group of duplicate pages, whose
        # headline can be outside the article element.
        optional_classes = {
            roles[text].vector for text in repeated if roles[text].pages < page_count
        }
        shared = {
            text for text in self._fixed if roles[text].vector in optional_classes
        }
        usual = {
            text for text in shared if roles[text].pages >= LAYOUT_SHARE * page_count
        }
        fixed = self._fixed - shared

        headlines = (
            text for text in repeated if roles[roles[text].parent].kind == "h1"
        )
        if self._titled(article_slots) or not count_chars(headlines):
            # Unless all pages share one headline, a slotless region next to the core is layout.
            slot_regions = {self._region[slot].token for slot in article_slots}
            slot_regions -= set(tree.lineage(core)[1:])
            in_slot_region = tree.inherit(
                lambda role, outer: outer or role.token in slot_regions, False
            )
            repeated = set(filter(in_slot_region.get, repeated))
        variable_chars = sum(map(slots.get, article_slots)) + count_chars(
            tree.within(article, shared - usual)
        )
        if count_chars(repeated & fixed) > variable_chars:
            # Pages that share most of their article are duplicates, so that text is not layout.
            return fixed - repeated, set()
        return fixed, usual
