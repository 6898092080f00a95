"""Per-token statistics for a set of pages, and the tree formed by the distinct tokens."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from shelfspark.llm.pages.markup import END, TEXT, BoilerplateLabel, Token

Value = TypeVar("Value")


@dataclass(slots=True)
class TokenRole:
    """Statistics for one token, aggregated over one or more pages.

    ``parent`` is the key of the enclosing element. ``chars`` is the token's total text length or,
    for a start tag, the length of the text directly inside it. Tokens with the same ``vector``
    occur equally often on every page and form an equivalence class.
    """

    token: int
    kind: str
    parent: int | None
    label: BoilerplateLabel
    first: int = 0
    occurrences: int = 0
    chars: int = 0
    link_chars: int = 0
    pages: int = 1
    vector: int | None = None
    ordered: bool = False


def page_roles(tokens: Iterable[Token]) -> dict[int, TokenRole]:
    """Aggregate one page's tokens into roles, indexed by token key."""
    roles = {}
    for position, (key, kind, element, text, link_chars) in enumerate(tokens):
        role = roles.get(key)
        if role is None and kind in (TEXT, END):
            role = roles[key] = TokenRole(
                key, kind, element.path, BoilerplateLabel.NONE, position
            )
        elif role is None:
            parent = element.parent and element.parent.path
            role = roles[key] = TokenRole(key, kind, parent, element.label, position)
        role.occurrences += 1
        if kind == TEXT:
            for target in (role, roles[element.path]):
                target.chars += len(text)
                target.link_chars += link_chars
    return roles


class RoleTree:
    """A tree of roles, indexed in preorder so that whole-tree queries take at most one pass."""

    def __init__(self, roles: Mapping[int, TokenRole]):
        children = defaultdict(list)
        for role in roles.values():
            children[role.parent if role.parent in roles else None].append(role)
        self._roles = roles
        self._downwards = []
        stack = children[None]
        while stack:
            self._downwards.append(role := stack.pop())
            stack += children[role.token]
        self._place = {role.token: index for index, role in enumerate(self._downwards)}
        self._size = defaultdict(lambda: 1)
        for role in reversed(self._downwards):
            self._size[role.parent] += self._size[role.token]

    def holds(self, element: int, token: int) -> bool:
        """Return whether ``token`` is ``element`` or one of its descendants."""
        return 0 <= self._place[token] - self._place[element] < self._size[element]

    def within(self, element: int, tokens: Iterable[int]) -> set[int]:
        """Return the subset of ``tokens`` in the subtree rooted at ``element``."""
        return {token for token in tokens if self.holds(element, token)}

    def inherit(
        self, func: Callable[[TokenRole, Value], Value], initial: Value
    ) -> dict[int, Value]:
        """Compute a value for every token, top-down, as ``func(role, parent_value)``."""
        values = {}
        for role in self._downwards:
            values[role.token] = func(role, values.get(role.parent, initial))
        return values

    def lineage(self, token: int | None) -> list[int]:
        """Return a token followed by its ancestors, innermost first."""
        ancestors = []
        while token in self._roles:
            ancestors.append(token)
            token = self._roles[token].parent
        return ancestors
