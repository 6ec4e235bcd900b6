"""Fuzzy matching against a term list, using a Levenshtein automaton over a trie."""

from collections.abc import Iterable
from dataclasses import dataclass, field

MAX_EDITS = 2
# The automaton's state cache is reset when it exceeds this size.
MAX_STATES = 50_000


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, which is lower for short terms to avoid false matches."""
    return min(len(term) // 4, MAX_EDITS)


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``budget`` is the largest edit distance allowed by any term with this prefix."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None


@dataclass(eq=False, slots=True)
class _State:
    """A DFA state: the trie nodes within budget for the input so far, and their edit distances."""

    nodes: tuple[_Node, ...]
    edits: bytes
    match: tuple[int, str] | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class FuzzyMatcher:
    """A lazily built DFA for the product of a trie and the Levenshtein automaton.

    Terms with a common prefix share work, and branches that exceed their edit budget are pruned.
    With a warm cache, each character costs one dictionary lookup. Most words are rejected early.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return the closest match as (edit distance, term), or None. Ties break by term order."""
        if len(self._states) > MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.nodes:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on ``char`` as an insertion, substitution or match."""
        frontier = []
        for node, edits in zip(state.nodes, state.edits):
            if edits < node.budget:
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
            if char in node.children:
                frontier.append((node.children[char], edits))
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Add the nodes reachable by deletions (epsilon closure), then get or create their state."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        nodes = tuple(sorted(min_edits, key=id))
        key = (nodes, bytes(min_edits[node] for node in nodes))
        if key not in self._states:
            candidates = [
                (min_edits[node], node.term) for node in nodes if node.term is not None
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(term)
            ]
            self._states[key] = _State(*key, min(matches, default=None))
        return self._states[key]
