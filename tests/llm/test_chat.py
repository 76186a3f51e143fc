"""Chat formatting and loss masks; all turns are made up for the test."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tidecount.llm import chat

TEXTS = st.lists(st.sampled_from(["<", "[", "\\", "s>", "/s>", "INST]", "/INST]", "[INST] ", "</s>", "ROLE ", " [/ROLE]", "x", "y", "\n", " "]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[ROLE ", "a\n\"b\\"]), TEXTS), max_size=6))
def test_round_trip_and_loss(turns):
    done = chat.render(chat.instruction_template, turns)
    assert chat.read_turns(done.text) == turns
    assert done.rewritten_at is None
    assert "".join(done.text[a:b] for a, b in done.spans) == done.text
    assert [chat.unescape(done.text[a:b]) for a, b in done.texts] == [text for _, text in turns]


def test_templates_that_rewrite_history_are_found():
    only_last = lambda turns: "".join(f"{r}:" for r, _ in turns[:-1]) + f"{turns[-1][0]}:{turns[-1][1]};"
    assert chat.render(only_last, [("user", "hi"), ("assistant", "hello")]).rewritten_at == 1
    trims = lambda turns: "".join(f"{r}:{t.strip()};" for r, t in turns)
    assert chat.render(trims, [("user", "hi"), ("assistant", " yo ")]).rewritten_at is None
    closes = lambda turns: "".join(f"{r}:{t};" for r, t in turns) + "END"
    assert chat.render(closes, [("user", "hi"), ("user", "yo")]).rewritten_at == 1


def test_formats_a_table(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi"), (2, 0, "user", None), (2, None, None, "first"), (2, 3, "assistant", "a"), (2, 3, "assistant", "a"), (None, 0, "user", "x")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert got[1].turns_sha256 == sha("user\nhi\nassistant\n</s>[INST] ok [/INST]\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (21, sha("</s>[INST] ok [/INST]"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_sha256) == (4, sha("\nfirst\nuser\n\nassistant\na\nassistant\na\n"), sha("aa"))
    assert chat.conversation_digests(table.where("false")).collect() == []
