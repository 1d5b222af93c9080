"""Infer a probabilistic automaton from example strings by merging prefix-tree states.

This is ALERGIA (Carrasco and Oncina, 1994), adapted to strings that are mostly random. A character
gets its own edge only where it is too frequent to be random, as in a fixed prefix. All others share
a wildcard edge that emits character classes, so the tree preserves the length of the format.
"""

import math
import string
from collections import Counter, deque
from collections.abc import Sequence
from dataclasses import dataclass, field

_END, _ANY = "end", "any"
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# A random character is at most as likely as a random digit. A character is treated as fixed when
# its likelihood ratio against that baseline exceeds the minimum odds.
_MAX_RANDOM_CHAR_PROBABILITY = 0.1
_FIXED_CHAR_MIN_ODDS = 1e6


@dataclass(eq=False)
class _State:
    """A state with transition counts per (edge, character class) and a target state per edge."""

    counts: Counter = field(default_factory=Counter)
    edges: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A per-state transition table of symbol to (log2 probability, next state), starting at 0."""

    moves: Sequence[dict[str, tuple[float, int]]]

    @classmethod
    def infer(cls, examples: Sequence[str], significance: float = 0.05) -> "Automaton":
        """Infer an automaton, merging each state into the first Hoeffding-compatible one."""
        states = [_build_prefix_tree(examples, 0)]
        frontier = deque((states[0], edge) for edge in sorted(states[0].edges))
        while frontier:
            parent, edge = frontier.popleft()
            candidate = parent.edges[edge]
            merge_target = next(
                (
                    state
                    for state in states
                    if _are_states_compatible(state, candidate, significance)
                ),
                None,
            )
            if merge_target is None:
                states.append(candidate)
                frontier.extend(
                    (candidate, next_edge) for next_edge in sorted(candidate.edges)
                )
            else:
                parent.edges[edge] = merge_target
                frontier.extend(
                    new_edge
                    for new_edge in _merge_subtree(merge_target, candidate)
                    if new_edge[0] in states
                )
        return cls(_estimate_transitions(states))

    def log_likelihood(self, candidate: str) -> float:
        """Return the log2 probability of generating a string, or ``-inf`` if it is impossible."""
        state, log_prob = 0, 0.0
        for symbol in (*candidate, _END):
            transition = self.moves[state].get(symbol)
            if transition is None:
                return -math.inf
            log_prob += transition[0]
            state = transition[1]
        return log_prob


def _build_prefix_tree(examples: Sequence[str], depth: int) -> _State:
    state, examples_by_edge = _State(), {}
    symbol_counts = Counter(
        example[depth] for example in examples if len(example) > depth
    )
    fixed_symbols = {
        symbol
        for symbol, count in symbol_counts.items()
        if _is_fixed_char(count, len(examples))
    }
    for example in examples:
        if len(example) == depth:
            state.counts[_END, _END] += 1
            continue
        symbol = example[depth]
        edge = symbol if symbol in fixed_symbols else _ANY
        char_class = (
            symbol if symbol in fixed_symbols else _CHAR_TO_CLASS.get(symbol, symbol)
        )
        state.counts[edge, char_class] += 1
        examples_by_edge.setdefault(edge, []).append(example)
    state.edges = {
        edge: _build_prefix_tree(subset, depth + 1)
        for edge, subset in examples_by_edge.items()
    }
    return state


def _is_fixed_char(count: int, total: int) -> bool:
    """Check whether a character is too frequent to be random, using the Chernoff bound."""
    frequency = count / total
    outcomes = (
        (frequency, _MAX_RANDOM_CHAR_PROBABILITY),
        (1 - frequency, 1 - _MAX_RANDOM_CHAR_PROBABILITY),
    )
    kl_divergence = sum(
        observed * math.log(observed / expected)
        for observed, expected in outcomes
        if observed
    )
    return (
        frequency > _MAX_RANDOM_CHAR_PROBABILITY
        and total * kl_divergence > math.log(_FIXED_CHAR_MIN_ODDS)
    )


def _are_states_compatible(
    target: _State, subtree: _State, significance: float
) -> bool:
    """Recursively check that two states' transition frequencies are within the Hoeffding bound."""
    n_target = target.counts.total()
    n_subtree = subtree.counts.total()
    bound = math.sqrt(math.log(2 / significance) / 2) * (
        n_target**-0.5 + n_subtree**-0.5
    )
    for event in target.counts.keys() | subtree.counts.keys():
        if (
            abs(target.counts[event] / n_target - subtree.counts[event] / n_subtree)
            > bound
        ):
            return False
    for edge in target.edges.keys() & subtree.edges.keys():
        if not _are_states_compatible(
            target.edges[edge], subtree.edges[edge], significance
        ):
            return False
    return True


def _merge_subtree(target: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Merge a subtree's counts into ``target`` and return the newly added (state, edge) pairs."""
    target.counts += subtree.counts
    new_edges = []
    for edge, child in sorted(subtree.edges.items()):
        if edge in target.edges:
            new_edges += _merge_subtree(target.edges[edge], child)
        else:
            target.edges[edge] = child
            new_edges.append((target, edge))
    return new_edges


def _estimate_transitions(states: list[_State]) -> list[dict[str, tuple[float, int]]]:
    """Estimate probabilities, smoothed with one pseudo-count from the global class distribution."""

    def get_class_counts(state: _State) -> Counter:
        return Counter(
            {
                char_class: n
                for (edge, char_class), n in state.counts.items()
                if edge == _ANY
            }
        )

    global_counts = sum(map(get_class_counts, states), Counter())
    table = []
    for state in states:
        transitions = {}
        visits = state.counts.total()
        class_counts = get_class_counts(state)
        targets = {edge: states.index(target) for edge, target in state.edges.items()}
        for char_class, count in global_counts.items() if class_counts else ():
            class_prob = (class_counts[char_class] + count / global_counts.total()) / (
                class_counts.total() + 1
            )
            char_prob = class_counts.total() / visits * class_prob / len(char_class)
            transitions |= dict.fromkeys(
                char_class, (math.log2(char_prob), targets[_ANY])
            )
        for (edge, _), count in state.counts.items():
            if edge != _ANY:
                transitions[edge] = (math.log2(count / visits), targets.get(edge, 0))
        table.append(transitions)
    return table
