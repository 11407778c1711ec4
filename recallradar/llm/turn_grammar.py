"""The cheapest edits that give a conversation its order of roles, by Hirschberg's divide and conquer.

A conversation is an optional system turn, then pairs of a user turn and an assistant turn; or it is empty. Its
state is the role of the last turn kept: none, system, user or assistant. From each state only one of user and
assistant may follow, so the edits alone decide every new role. They are written as letters in the order of the
turns: K keep, R give the other role, D delete, I insert an empty turn before the next one.

``forward`` carries, for each of the four states, the least cost to reach it and how its edits compare with
those of the other states as text. ``backward`` carries the least cost to finish. Where both meet half-way,
their sum shows through which states a cheapest way leads, and of those the one whose edits come first as text
is taken. Both halves are then solved alone, so that no table of all turns and states is ever held.
"""

from __future__ import annotations

from functools import lru_cache

NONE, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FAR = 1 << 60
KEEP, DELETE, GIVE_ROLE, INSERT = "K", "D", "R", "I"
COST = {KEEP: 0, GIVE_ROLE: 2, DELETE: 3, INSERT: 2}
#: The state after a user or assistant turn is added to each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns inserted at the end, for each state.
ENDING = ("", INSERT * 2, INSERT, "")
ENDING_COSTS = tuple(COST[INSERT] * len(edits) for edits in ENDING)

#: Ways through a turn: edits by which each state leads to another, and their cost.
Ways = tuple[tuple[str, int, int], ...]
Vector = tuple[int, ...]


def symbol(initial: str, must_go: bool, cut_short: bool) -> str:
    """What the edits need to know of a turn, as one character; ``initial`` is the first letter of its role."""
    if must_go:
        return "-"
    kept = initial if initial in ("s", "u", "a") else "x"
    return kept.upper() if cut_short else kept


def _kept(state: int, turn: str) -> int | None:
    if turn == "s":
        return SYSTEM if state == NONE else None
    return NEXT[state] if ROLES[NEXT[state]][0] == turn else None


@lru_cache(maxsize=None)
def ways(turn: str, state: int) -> Ways:
    """(edits, next state, cost) for a turn met in ``state``, the edits in alphabetical order.

    More than one insertion before a turn leads nowhere new, and one before a deletion may as well follow it.
    """
    found = [(DELETE, state)]
    if turn != "-":
        for edits, at in (("", state), (INSERT, NEXT[state])):
            found.append((edits + GIVE_ROLE, NEXT[at]))
            if (kept := _kept(at, turn.lower())) is not None:
                found.append((edits + KEEP, kept))
    extra = int(turn.isupper())
    return tuple(sorted((edits, to, sum(COST[e] for e in edits) + (extra if edits != DELETE else 0)) for edits, to in found))


@lru_cache(maxsize=1 << 16)
def _forward(turn: str, costs: Vector, ranks: Vector) -> tuple[Vector, Vector, int]:
    best: dict[int, tuple[int, int, str]] = {}
    for state in STATES:
        if costs[state] < FAR:
            for edits, to, cost in ways(turn, state):
                best[to] = min(best.get(to, (FAR, 0, "")), (costs[state] + cost, ranks[state], edits))
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda to: best[to][1:])
    return (tuple(best[to][0] - least if to in best else FAR for to in STATES),
            tuple(order.index(to) if to in best else 0 for to in STATES), least)


@lru_cache(maxsize=1 << 16)
def _backward(turn: str, costs: Vector) -> tuple[Vector, int]:
    best = [min(cost + costs[to] if costs[to] < FAR else FAR for _, to, cost in ways(turn, state)) for state in STATES]
    least = min(best)
    return tuple(cost - least if cost < FAR else FAR for cost in best), least


def forward(turns: str, state: int) -> tuple[Vector, Vector]:
    """Least cost from ``state`` to each state over ``turns``, and the places of their edits in alphabetical order."""
    costs, ranks, total = tuple(0 if s == state else FAR for s in STATES), (0,) * 4, 0
    for turn in turns:
        costs, ranks, least = _forward(turn, costs, ranks)
        total += least
    return tuple(cost + total if cost < FAR else FAR for cost in costs), ranks


def backward(turns: str, after: Vector) -> Vector:
    """Least cost from each state over ``turns`` to the end, where ``after`` is what it costs from there."""
    total = 0
    for turn in reversed(turns):
        after, least = _backward(turn, after)
        total += least
    return tuple(cost + total if cost < FAR else FAR for cost in after)


def crossing(costs: Vector, ranks: Vector, after: Vector) -> int:
    """The state in which the cheapest way, or of several the alphabetically first, passes from one part to the next."""
    return min(STATES, key=lambda s: (costs[s] + after[s], ranks[s]))


def cheapest_edits(turns: str, start: int, end: int) -> list[str]:
    """The edits of each turn on the alphabetically first of the cheapest ways from ``start`` to ``end``."""
    edits: list[str] = []
    parts = [(0, len(turns), start, end)]
    while parts:
        low, high, start, end = parts.pop()
        if high - low == 1:
            edits.append(min((cost, way) for way, to, cost in ways(turns[low], start) if to == end)[1])
        elif high > low:
            middle = (low + high) // 2
            after = backward(turns[middle:high], tuple(0 if s == end else FAR for s in STATES))
            meeting = crossing(*forward(turns[low:middle], start), after)
            parts += [(middle, high, meeting, end), (low, middle, start, meeting)]
    return edits


def turns_left(edits: str, state: int, turn: str) -> tuple[list[tuple[str | None, bool]], int]:
    """What the edits of one turn leave: for each turn its new role (None: its own) and whether it has the old text;
    and the state after them."""
    out = []
    for letter in edits:
        if letter == DELETE:
            continue
        keeps_role = letter == KEEP
        state = SYSTEM if keeps_role and turn.lower() == "s" else NEXT[state]
        out.append((None if keeps_role else ROLES[state], letter != INSERT))
    return out, state
