"""Conversations as training text, with the place of every turn found from outside the template.

A template is any function from turns to text. It is called on each successive prefix of the turns: what a further turn
adds to the output is that turn's span. If the output for a longer prefix does not begin with the one before, the template
rewrites history, and no span or loss mask can be trusted; such conversations are marked.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A role and what it says.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: Characters of formatted text after which a task passes on what it has.
BATCH_CHARS = 1 << 24

#: Strings that mark turns, without their first character; in a text, a backslash is put before this rest.
_CONTROL = r"s>|/s>|INST\]|/INST\]|ROLE |/ROLE\]"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\]|<s>\[ROLE (.*?)\n(.*?) \[/ROLE\]| (.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Make sure that no control string is left in a text."""
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """``<s>[INST] user [/INST] assistant</s>``; other roles as ``<s>[ROLE "name"``, a new line, the text and `` [/ROLE]``."""
    form = {"user": "<s>[INST] {1} [/INST]", "assistant": " {1}</s>"}
    return "".join(form.get(role, "<s>[ROLE {0}\n{1} [/ROLE]").format(escape(json.dumps(role, ensure_ascii=False)), escape(text)) for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text made by ``instruction_template``."""
    out = []
    for m in _TURN.finditer(formatted):
        role, text = ("user", m[1]) if m[1] is not None else (json.loads(unescape(m[2])), m[3]) if m[2] is not None else ("assistant", m[4])
        out.append((role, unescape(text)))
    return out


@dataclass
class Rendered:
    """A formatted conversation: ``spans`` has each turn's place, ``texts`` the place of what the turn says."""

    text: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)
    texts: list[tuple[int, int]] = field(default_factory=list)
    rewritten_at: int | None = None


def render(template: Template, turns: Sequence[Turn]) -> Rendered:
    """Render successive prefixes of ``turns`` and locate each turn.

    Two probes that differ in one character tell where a turn's own text begins and how much follows it.
    ``rewritten_at`` is the first turn (from 0) whose arrival changed earlier output or whose text can't be located.
    """
    out = Rendered()
    for i, (role, _) in enumerate(turns):
        before, now = out.text, template(turns[: i + 1])
        one, other = (template([*turns[:i], (role, probe)]) for probe in "xy")
        same = len(before) if one.startswith(before) and other.startswith(before) else 0
        start = same + len(commonprefix([one[same:], other[same:]]))
        after = one[start + 1 :]
        known = now.startswith(before) and start >= len(before) and now.startswith(one[:start]) and now.endswith(after) and len(now) >= start + len(after)
        if out.rewritten_at is None and not known:
            out.rewritten_at = i
        out.text = now
        out.spans.append((len(before), len(now)))
        out.texts.append((start, len(now) - len(after)))
    return out


def format_conversations(rows: DataFrame, template: Template = instruction_template, learn: str = "assistant", key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: (key, formatted, spans, loss, rewritten_at).

    Turns are ordered by number, then role and text; those without a number come first, and repeated rows are repeated
    turns. A null role or text counts as empty, and rows with a null key are one conversation. ``spans`` are the turns' and
    ``loss`` the learnt texts' places in ``formatted``, in characters; both are empty if the template rewrites history.
    Other columns are not read. A conversation is held whole by one task, as the template needs it.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).cast("long").alias("n"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))))
    places = pa.list_(pa.list_(pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size, first = [], 0, 0
            for i, own in enumerate(batch.column(1), 1):
                said = [(x["role"], x["text"]) for x in own.as_py()]
                done = render(template, said)
                sure = done.rewritten_at is None
                loss = [place for (who, _), place in zip(said, done.texts, strict=True) if sure and who == learn]
                out.append((done.text, done.spans if sure else [], loss, done.rewritten_at))
                size += len(done.text)
                if size > BATCH_CHARS or i == batch.num_rows:
                    columns = [pa.array(list(x), kind) for x, kind in zip(zip(*out, strict=True), (pa.string(), places, places, pa.int32()), strict=True)]
                    yield pa.record_batch([batch.column(0).slice(first, len(out)), *columns], ["key", "formatted", "spans", "loss", "rewritten_at"])
                    out, size, first = [], 0, i

    grouped = rows.groupBy(F.col(key).alias("key")).agg(turns.alias("turns"))
    kind = rows.schema[key].dataType.simpleString()
    return grouped.mapInArrow(run, f"key {kind}, formatted string, spans array<array<int>>, loss array<array<int>>, rewritten_at int").withColumnRenamed("key", key)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the formatted text and its loss mask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for formatted, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_turns(formatted)
                learnt = "".join(unescape(formatted[a:b]) for a, b in loss)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(formatted)))
            columns = [pa.array(list(x), kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)] if out else []
            if columns:
                yield pa.record_batch([batch.column(0), *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    done = format_conversations(rows).select("conv_id", "formatted", "loss")
    return done.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
