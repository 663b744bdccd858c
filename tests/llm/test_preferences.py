from __future__ import annotations

from immostat.llm.preferences import format_preferences

# Made-up chat turns.
ASK, REPLY, MORE = ("user", "Why is it blue?"), ("assistant", "Light scatters."), ("user", "And at night?")
PAIRS = [
    (1, [ASK, REPLY, MORE, ("assistant", "Stars.")], [ASK, REPLY, MORE, ("assistant", "No idea é.")]),
    (2, [ASK, REPLY], [ASK, REPLY]),
    (3, [ASK, REPLY, MORE], [ASK]),
    (4, None, [ASK, REPLY]),
    (5, [], []),
    (6, [(None, None), ("assistant", "")], [(None, None), ("assistant", "x" * 50_000)]),
    (7, [None, ASK, REPLY], [ASK, ("assistant", "Because.")]),
    (7, [None, ASK, REPLY], [ASK, ("assistant", "Because.")]),
    (None, [ASK, REPLY], [MORE, REPLY, ASK, REPLY]),
]
SCHEMA = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt int"


def _written(turns):
    return "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns)


def _learned(turns):
    return [f"{text or ''}<|im_end|>\n" for role, text in turns if role == "assistant"]


def test_prompt_is_the_longest_common_prefix(spark):
    rows = format_preferences(spark.createDataFrame([(*p, 0) for p in PAIRS], SCHEMA).coalesce(1)).collect()
    assert len(rows) == len(PAIRS)
    for row, (pair, *sides) in zip(rows, PAIRS, strict=True):
        chosen, rejected = ([t for t in side or [] if t] for side in sides)
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        assert (row.pair_id, row.prompt_turns, row.prompt) == (pair, n, _written(chosen[:n]))
        for text, spans, turns in ((row.chosen, row.chosen_spans, chosen), (row.rejected, row.rejected_spans, rejected)):
            assert text == _written(turns[n:])
            assert [text[s.start : s.stop] for s in spans] == _learned(turns[n:])
        assert row.usable == bool(_learned(chosen[n:]) and _learned(rejected[n:]))


def test_no_pairs(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_python_in_the_plan(spark, capsys):
    format_preferences(spark.createDataFrame([], SCHEMA)).explain()
    assert "Python" not in capsys.readouterr().out
