"""Deterministic weighted finite-state transducers whose weights multiply along a path."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed as `arcs[state][symbol]`, with 0 as the start state."""

    arcs: Sequence[Sequence[Arc]]

    @classmethod
    def from_rule(
        cls,
        start_state: Hashable,
        transition: Callable[[Hashable, int], Arc],
        num_symbols: int,
    ) -> "Transducer":
        """Build the transition table for all states reachable from `start_state`."""
        states, arcs = [start_state], []
        for state in states:
            outgoing = [transition(state, symbol) for symbol in range(num_symbols)]
            states += dict.fromkeys(
                arc.target for arc in outgoing if arc.target not in states
            )
            arcs.append(
                [arc._replace(target=states.index(arc.target)) for arc in outgoing]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer equivalent to feeding this one's output into `other`."""

        def composed_transition(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.target, second.target),
                second.output,
                first.weight * second.weight,
            )

        return self.from_rule((0, 0), composed_transition, len(self.arcs[0]))
