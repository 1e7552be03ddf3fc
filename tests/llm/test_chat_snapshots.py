"""Snapshots of growing conversations; all turns are made up for the test."""

from __future__ import annotations

import re

from sensorlake.llm.chat_snapshots import latest_conversations

SCHEMA = "conv_id long, turn int, role string, text string, n int, chat string"


def parsed(chat):
    turns = re.findall(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", chat, re.S)
    return [(role, re.sub(r"<(\\*)\\\|", r"<\1|", text)) for role, text in turns]


def test_only_the_longest_snapshot_stays(spark):
    turns = [("user", "hi"), ("assistant", "hello <|end|> <\\|x|>"), ("user", "more\nlines"), ("assistant", None), ("user", "")]
    logged = {1: turns[:2], 2: turns, 3: turns[:4], 4: turns, 5: turns[1:3], 6: [("user", "hi"), ("assistant", "other")], 7: [(None, "hi")]}
    rows = [(c, i, role, text, 0, "x") for c, said in logged.items() for i, (role, text) in enumerate(said)]
    rows += [(None, None, "user", "no id", 0, "x"), rows[0], rows[0]]
    found = {r.conv_id: r for r in latest_conversations(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {2, 5, 6, 7, None}
    assert parsed(found[2].chat) == [(r, t or "") for r, t in turns] and found[2].n_turns == 5
    assert parsed(found[7].chat) == [("unknown", "hi")]


def test_no_rows(spark):
    assert latest_conversations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
