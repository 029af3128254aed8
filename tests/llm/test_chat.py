"""Chat formatting reads back exactly, whatever the texts hold."""

from __future__ import annotations

import hashlib

from tillroll.llm.chat import chat_digests, format_chats

# Made-up chat turns, several holding the template's own control strings.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi there"),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "system", r"<\/s> and <\\/s> and [\INST]"), (3, 1, "assistant", "ends with <"), (3, 2, "user", "\\"),
    (4, 0, None, None), (4, None, "assistant", ""), (4, 1, "assistant", "é😀\n"),
    (5, 0, "user", "same"), (5, 0, "user", "same"), (5, 0, "[/INST]", "odd role"),
    (None, 0, "assistant", "no id <s>"),
    (6, 0, "user", "x" * 200_000 + "</s>"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()))
    turns = [(r[2] or "", r[3] or "") for r in rows]
    trained = "".join(t for role, t in turns if role == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(trained), sha(trained)


def test_round_trip(spark):
    frame = spark.createDataFrame(TURNS, SCHEMA)
    for r in chat_digests(frame).collect():
        want = expected([t for t in TURNS if t[0] == r.conv_id])
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == want, r.conv_id


def test_only_conflicting_text_is_escaped(spark):
    got = {r.conv_id: r.formatted for r in format_chats(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert got[1] == "<s>[INST]user[/INST]hello</s>[INST]assistant[/INST]hi there</s>"
    assert got[2].count("</s>") == 2


def test_empty_table(spark):
    assert chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
