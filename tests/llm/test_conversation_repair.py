from __future__ import annotations

import heapq
import itertools
import random
import time

from immostat.llm.conversation_repair import cheapest_edits, repair, repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, id string, audit string"


def _search(turns):
    """Cheapest edits by trying them all in order of cost, then letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, at, spoken = heapq.heappop(heap)
        last = spoken[-1:]
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        following = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, spoken + following))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, spoken))
            if fault in "-t":
                cost += fault == "t"
                heapq.heappush(heap, (cost + 2, letters + "R", at + 1, spoken + following))
                if initial == following or (initial == "s" and not spoken):
                    heapq.heappush(heap, (cost, letters + "K", at + 1, spoken + initial))
    raise AssertionError


def test_edits_equal_exhaustive_search():
    kinds = [a + b for a in "sua " for b in "-tbd"]
    rng = random.Random(3)
    some = [[rng.choice(kinds) for _ in range(n)] for n in (3, 4, 5, 6) for _ in range(150)]
    for turns in [[], *map(list, itertools.product(kinds, repeat=2)), *some]:
        assert cheapest_edits("".join(turns)) == _search(turns), turns


def test_long_conversation_takes_time_in_step_with_its_length():
    rng = random.Random(1)
    turns = "".join(rng.choice("sua ") + rng.choice("--tbd") for _ in range(20_000))
    start = time.perf_counter()
    cost, audit = cheapest_edits(turns)
    assert time.perf_counter() - start < 20
    assert cost > 20_000 and len(audit.replace("I", "")) == 20_000


def test_faults_and_repaired_turns():
    # Made-up turns.
    roles = ["system", "user", "user", "assistant", "assistant", None]
    texts = ["Be brief.", "Hello?", "Hello?", "Hi", " \n", "What now? "]
    found = repair([None, 1, 1, 3, 6, 7], roles, texts)
    assert {k: found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3,
    }
    # Dropping the last turn and giving it a new role with an answer put in cost 3 and 4.
    assert (found["cost"], found["audit"]) == (10, "KKDKDD")
    assert found["repaired"] == [
        {"role": "system", "text": "Be brief."}, {"role": "user", "text": "Hello?"}, {"role": "assistant", "text": "Hi"}
    ]


def test_odd_rows(spark):
    # Made-up turns: out of order, repeated, without number, role, text or conversation.
    rows = [
        (1, 2, "assistant", "Yes.", "", ""), (1, None, "system", "Rules.", "", ""), (1, 1, "user", "Is it?", "", ""),
        (2, None, None, None, None, None), (2, None, None, None, None, None),
        (None, 1, "user", "Lost.", "", ""), (3, 1, "user", "x" * 100_000, "", ""),
    ]
    found = {r.id: r for r in repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert (found[1].audit, found[1].gaps, found[1].illegal) == ("KKK", 0, 0)
    assert [t.role for t in found[1].repaired] == ["system", "user", "assistant"]
    assert (found[2].audit, found[2].blank, found[2].repaired) == ("DD", 2, [])
    assert (found[3].audit, found[3].cost) == ("D", 3)
    assert (found[None].audit, found[None].cost) == ("KI", 2)
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
