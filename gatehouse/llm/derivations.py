"""Find the minimum-cost repair of a role sequence using Knuth's lightest-derivation algorithm.

There are two item types. An ``EditStep`` is an edit to one part of a conversation (a turn or a whole piece) that moves
the role grammar from one state to another. A ``PrefixItem`` records that a state is reachable after a given number of
parts. Each deduction is a hyperedge from a prefix and a step to a longer prefix::

    PrefixItem(i, p) : (c1, a1)      EditStep(part i, p, q) : (c2, a2)
    ------------------------------------------------------------------
                 PrefixItem(i + 1, q) : (c1 + c2, a1 a2)

Weights are ordered by cost, then by audit string. A conclusion never weighs less than the prefix it extends. The rule
is also monotone, because two audits of the same item differ in length only by insertions, which have a positive cost.
An item's weight is therefore final the first time it is popped from the agenda.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from heapq import heappop, heappush
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"

# A shape encodes each turn as one letter: its role initial or OTHER (uppercase if truncated), or UNUSABLE.
OTHER, UNUSABLE, END = "ox$"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)

# Finite automaton for (s?(ua)+)? followed by the end-of-conversation marker.
STATE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (START, END): DONE,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
    (AFTER_ASSISTANT, END): DONE,
}
INSERTED_ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a turn is free, and ``truncated`` is a penalty per retained truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


class EditStep(NamedTuple):
    source: int
    target: int
    cost: int
    audit: str


class PrefixItem(NamedTuple):
    parts: int
    state: int


class Derivation(NamedTuple):
    """A weighted conclusion and its two premises, which are ``None`` for an axiom."""

    cost: int
    audit: str
    conclusion: PrefixItem
    prefix: PrefixItem | None = None
    step: EditStep | None = None


def build_edit_steps(costs: EditCosts) -> dict[str, list[EditStep]]:
    """Map each shape letter to the possible edits of that turn, including insertions before it."""
    role_transitions = [
        (source, target)
        for (source, _), target in STATE_TRANSITIONS.items()
        if target in INSERTED_ROLES
    ]
    insertions = [
        EditStep(source, target, costs.insert, INSERT)
        for source, target in role_transitions
    ]
    deletions = [EditStep(state, state, costs.delete, DELETE) for state in range(DONE)]

    def build_matching_steps(initial: str, cost: int, audit: str) -> list[EditStep]:
        return [
            EditStep(source, target, cost, audit)
            for (source, symbol), target in STATE_TRANSITIONS.items()
            if symbol == initial
        ]

    steps = {
        UNUSABLE: deletions + insertions,
        END: build_matching_steps(END, 0, "") + insertions,
    }
    for initial in "sua" + OTHER:
        for letter, penalty in ((initial, 0), (initial.upper(), costs.truncated)):
            role_changes = [
                EditStep(source, target, costs.rerole + penalty, REROLE)
                for source, target in role_transitions
            ]
            steps[letter] = (
                build_matching_steps(initial, penalty, KEEP)
                + role_changes
                + deletions
                + insertions
            )
    return steps


def find_min_cost_derivations(
    parts: Sequence[Sequence[EditStep]], entry: int, goal: PrefixItem | None = None
) -> dict[PrefixItem, Derivation]:
    """Finalise items in ascending weight order until ``goal`` is reached or the agenda is empty."""
    chart: dict[PrefixItem, Derivation] = {}
    agenda = [Derivation(0, "", PrefixItem(0, entry))]
    while agenda and goal not in chart:
        best = heappop(agenda)
        cost, audit, item = best[:3]
        if chart.setdefault(item, best) is not best or item.parts == len(parts):
            continue
        for step in parts[item.parts]:
            if step.source == item.state:
                next_item = PrefixItem(item.parts + (step.audit != INSERT), step.target)
                if next_item not in chart:
                    heappush(
                        agenda,
                        Derivation(
                            cost + step.cost, audit + step.audit, next_item, item, step
                        ),
                    )
    return chart


def lightest_steps(
    parts: Sequence[Sequence[EditStep]], entry: int, outlet: int
) -> list[tuple[int, EditStep]]:
    """Return the minimum-cost derivation from state ``entry`` to state ``outlet`` as (part index, step) pairs."""
    goal = PrefixItem(len(parts), outlet)
    chart = find_min_cost_derivations(parts, entry, goal)
    steps, derivation = [], chart[goal]
    while derivation.prefix is not None:
        steps.append((derivation.prefix.parts, derivation.step))
        derivation = chart[derivation.prefix]
    return steps[::-1]


def as_one_part(parts: Sequence[Sequence[EditStep]]) -> list[EditStep]:
    """Collapse ``parts`` into one part for the next level, with a minimum-cost step for each reachable state pair.

    The audits of paths from the same state are prefix-free, so each can be replaced by its single-digit sort rank.
    """
    steps = []
    for entry in range(DONE):
        complete_paths = (
            derivation
            for item, derivation in find_min_cost_derivations(parts, entry).items()
            if item.parts == len(parts)
        )
        ranked = enumerate(
            sorted(complete_paths, key=lambda derivation: derivation.audit)
        )
        steps += [
            EditStep(entry, path.conclusion.state, path.cost, str(rank))
            for rank, path in ranked
        ]
    return steps
