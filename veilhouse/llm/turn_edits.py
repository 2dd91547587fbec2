"""Find the minimum-cost edits that make a conversation alternate between user and assistant turns.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. A four-state
machine tracks progress through this pattern. A *cost vector* holds the minimum remaining cost from each state.
Only relative costs matter, so vectors are normalized to a minimum of 0.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, product
from math import inf, isqrt
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Indexed by state: the expected role, the state after that turn, and the turns missing if the conversation ends here.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
MISSING_TURNS = (0, 2, 1, 0)

# Symbol for a row that must be deleted. Other rows use their role's initial (s, u, a or x), uppercased if truncated.
UNUSABLE = "-"

type Vector = tuple[float, ...]


class EditCosts(NamedTuple):
    """Edit costs and the penalty for keeping a truncated row. Keeping is otherwise free; ``insert`` must be positive."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @property
    def at_the_end(self) -> Vector:
        """The terminal cost vector, after a conversation's last row."""
        return tuple(self.insert * turns for turns in MISSING_TURNS)


class Move(NamedTuple):
    """A state transition: single-letter edit codes, their total cost, and the resulting state."""

    edits: str
    cost: int
    state: int


def find_min_cost_moves(
    costs: EditCosts, symbols: str, state: int, after: Vector
) -> Iterator[Move]:
    """Yield one move per row along the minimum-cost path from ``state``, given the terminal cost vector ``after``.

    Ties are broken by ASCII order of the edit codes. The backward pass checkpoints one vector per block of about
    sqrt(n) rows. The forward pass recomputes the vectors from these checkpoints, one block at a time.
    """

    def run_backward_pass(block: str, end_vector: Vector) -> list[Vector]:
        return list(
            accumulate(
                reversed(block),
                lambda vector, symbol: _backward_step(costs, symbol, vector)[0],
                initial=end_vector,
            )
        )

    block_size = isqrt(len(symbols)) + 1
    checkpoints = []
    for start in reversed(range(0, len(symbols), block_size)):
        checkpoints.append((start, after))
        after = run_backward_pass(symbols[start : start + block_size], after)[-1]
    for start, checkpoint in reversed(checkpoints):
        block = symbols[start : start + block_size]
        for symbol, vector in zip(
            block, reversed(run_backward_pass(block[1:], checkpoint))
        ):
            move = _backward_step(costs, symbol, vector)[1][state]
            state = move.state
            yield move


def crossings(costs: EditCosts, symbols: str) -> list[tuple[int, int, int]]:
    """Return a section's feasible transitions as (source state, target state, minimum cost), sorted by edit codes."""
    transitions = []
    for source, target in product(STATES, STATES):
        moves = list(
            find_min_cost_moves(
                costs,
                symbols,
                source,
                tuple(0 if state == target else inf for state in STATES),
            )
        )
        if moves[-1].state == target:
            transitions.append(
                (
                    "".join(move.edits for move in moves),
                    source,
                    target,
                    sum(move.cost for move in moves),
                )
            )
    return [transition[1:] for transition in sorted(transitions)]


def compute_section_boundaries(
    costs: EditCosts, sections: Sequence[Sequence[Sequence[int]]]
) -> Iterator[tuple[int, Vector]]:
    """Yield each section's start state and terminal cost vector, given the ``crossings`` of every section."""

    def propagate_costs(after: Vector, transitions: Sequence[Sequence[int]]) -> Vector:
        return tuple(
            min(
                cost + after[target]
                for source, target, cost in transitions
                if source == state
            )
            for state in STATES
        )

    checkpoints, state = (
        list(
            accumulate(
                reversed(sections[1:]), propagate_costs, initial=costs.at_the_end
            )
        ),
        START,
    )
    for transitions, after in zip(sections, reversed(checkpoints)):
        yield state, _normalize_costs(after)
        totals = {
            target: cost + after[target]
            for source, target, cost in transitions
            if source == state
        }
        state = min(totals, key=totals.get)


@lru_cache(maxsize=1 << 16)
def _backward_step(
    costs: EditCosts, symbol: str, after: Vector
) -> tuple[Vector, list[Move]]:
    """Return the cost vector before a row and the best move from each state, breaking ties by ASCII order."""

    def total_cost(move: Move) -> float:
        return move.cost + after[move.state]

    best_moves = [
        min(sorted(_iter_candidate_moves(costs, symbol, state)), key=total_cost)
        for state in STATES
    ]
    return _normalize_costs(tuple(map(total_cost, best_moves))), best_moves


def _iter_candidate_moves(costs: EditCosts, symbol: str, state: int) -> Iterator[Move]:
    """Yield all moves for a row, with up to two insertions. A third would reach the same state as the first."""
    for inserts in ("", "I", "II"):
        base_cost = len(inserts) * costs.insert
        yield Move(inserts + "D", base_cost + costs.delete, state)
        if symbol != UNUSABLE:
            base_cost += costs.truncated * symbol.isupper()
            if state == START and symbol.lower() == "s":
                yield Move("K", base_cost, AFTER_SYSTEM)
            if symbol.lower() == EXPECTED_ROLE[state][0]:
                yield Move(inserts + "K", base_cost, NEXT_STATE[state])
            else:
                yield Move(inserts + "R", base_cost + costs.rerole, NEXT_STATE[state])
        state = NEXT_STATE[state]


def _normalize_costs(vector: Vector) -> Vector:
    min_cost = min(vector)
    return tuple(cost - min_cost for cost in vector)
