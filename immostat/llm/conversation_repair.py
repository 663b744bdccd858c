"""Conversation repair: the cheapest edits that make a conversation alternate between user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Its edits form a path through a lattice: a node is the number of turns dealt with and who spoke last, an arc is
one edit with a whole-number cost. An auction finds the cheapest path: every node has a price, a path grows from
its origin to the neighbour that is cheapest to go on from, and where that costs more than the node's price, the
price rises and the path draws back. Once all prices have settled, an arc belongs to a cheapest path exactly if
its cost is the difference of its ends' prices. Of these tight arcs the one with the least letter is followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Faults of a turn; a turn with one of the first two must go.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
#: Who spoke last: nobody, system, user, assistant. A conversation may end with nobody or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = (NOBODY, ASSISTANT)
#: Who speaks after each when a turn is given a new role or put in.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\v\f\r"


def _keeps(state: int, initial: str) -> int | None:
    """Who has spoken last after a turn of this role as it stands; None where it is out of place."""
    if state == NOBODY and initial == "s":
        return SYSTEM
    speaker = {"u": USER, "a": ASSISTANT}.get(initial)
    return speaker if speaker == NEXT[state] else None


@lru_cache(maxsize=10_000)
def _turn_arcs(state: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """Edits of one turn after ``state``: letter, cost, who has spoken last then. Sorted by letter."""
    arcs = [(DELETE, DELETE_COST, state)]
    if fault in (BLANK, DUPLICATE):
        return arcs
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if (kept := _keeps(state, initial)) is not None:
        arcs.append((KEEP, extra, kept))
    return [*arcs, (REROLE, REROLE_COST + extra, NEXT[state])]


def _arcs(node: int, turns: str) -> list[tuple[str, int, int]]:
    """Arcs that leave a node, sorted by letter. Node 4 i + s: i turns dealt with, s spoke last."""
    at, state = divmod(node, 4)
    put_in = (INSERT, INSERT_COST, 4 * at + NEXT[state])
    if 2 * at == len(turns):
        return [("", 0, node - state + 4), put_in] if state in MAY_END else [put_in]
    own = [(letter, cost, 4 * at + 4 + to) for letter, cost, to in _turn_arcs(state, *turns[2 * at : 2 * at + 2])]
    return sorted([*own, put_in])


def settled_prices(turns: str) -> list[int]:
    """Least cost from every node to the end, by auction.

    Nodes are origins in turn, the last ones first, so a path is complete as soon as it meets a node that an
    earlier path has settled. Starting prices are the least that any way through the node's turn can cost. They
    never exceed an arc's cost plus the price behind it, which is all that the auction asks of them.
    """
    n = len(turns) // 2
    end = 4 * n + 4
    prices, settled = [0] * (end + 1), [False] * end + [True]
    for at in range(n, -1, -1):
        arcs = {node: _arcs(node, turns) for node in range(4 * at, 4 * at + 4)}
        onward = [cost + prices[to] for each in arcs.values() for _, cost, to in each if to >= 4 * at + 4]
        prices[4 * at : 4 * at + 4] = [min(onward)] * 4
        for origin in arcs:
            path = [origin]
            while not settled[path[-1]]:
                node = path[-1]
                least, to = min((cost + prices[to], to) for _, cost, to in arcs[node])
                if prices[node] < least:
                    prices[node] = least
                    if node != origin:
                        path.pop()
                else:
                    path.append(to)
            for node in path:
                settled[node] = True
    return prices


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the least letters in ASCII order.

    ``turns`` has two characters per turn: the role's initial and the fault.
    """
    prices, node, letters = settled_prices(turns), 0, []
    end = len(prices) - 1
    while node != end:
        letter, node = next((letter, to) for letter, cost, to in _arcs(node, turns) if cost + prices[to] == prices[node])
        letters.append(letter)
    return prices[0], "".join(letters)


def faults(roles: list[str], texts: list[str]) -> str:
    """The first fault of each turn: no text, said before by the same role, or no full stop at the end."""
    seen, found = set(), []
    for turn in zip(roles, texts, strict=True):
        last = turn[1].rstrip(WHITE_SPACE)[-1:]
        found.append(BLANK if not last else DUPLICATE if turn in seen else SOUND if last in ".!?" else TRUNCATED)
        seen.add(turn)
    return "".join(found)


def repair(numbers: list[int | None], roles: list[str | None], texts: list[str | None]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given in order."""
    roles, texts = [r or "" for r in roles], [t or "" for t in texts]
    found, initials = faults(roles, texts), [r[:1] or " " for r in roles]
    cost, audit = cheapest_edits("".join(a + b for a, b in zip(initials, found, strict=True)))
    repaired, state, at = [], NOBODY, 0
    for letter in audit:
        if letter == KEEP:
            repaired.append({"role": roles[at], "text": texts[at]})
            state = _keeps(state, initials[at])
        elif letter in (REROLE, INSERT):
            state = NEXT[state]
            repaired.append({"role": ROLES[state], "text": texts[at] if letter == REROLE else ""})
        at += letter != INSERT
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": found.count(BLANK),
        "duplicate": found.count(DUPLICATE),
        "truncated": found.count(TRUNCATED),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIRED = pa.schema(
    [(c, pa.int64()) for c in COUNTS]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Repair every conversation of ``turns`` (an id, turn, role, text): one row each.

    Turns are taken by number, null numbers first, then by role and text. id; gaps: numbers missing between the
    least and the greatest; blank, duplicate, truncated: turns by their first fault; illegal: neighbours that may
    not follow each other; cost and audit of the edits (K keep, R new role, D delete, I insert); repaired: the
    turns after them. Null roles and texts count as empty, rows without an id are one conversation. A
    conversation is one row of the result, so a task holds it whole.
    """
    held = F.array_sort(F.collect_list(F.struct(turns["turn"].cast("long"), "role", "text")))
    whole = turns.groupBy(turns[id_col].alias("id")).agg(held.alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                piece = batch.slice(at, 64)
                rows = []
                for own in piece.column("turns"):
                    rows.append(repair(*(own.values.field(k).to_pylist() for k in range(3))))
                columns = pa.RecordBatch.from_pylist(rows, _REPAIRED).columns
                yield pa.RecordBatch.from_arrays([piece.column("id"), *columns], ["id", *_REPAIRED.names])

    return whole.mapInArrow(
        repaired,
        f"id {whole.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", audit string, repaired array<struct<role:string,text:string>>",
    )
