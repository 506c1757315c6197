"""Chat formatting: records of many layouts to canonical turns to marked text.

A record's layout is recognised by its fingerprint, a hash of its nested
field paths, which selects a declarative mapping to turns.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Layouts as (field paths, mapping). A mapping lists turns as (role, field),
#: or names a list of messages (none: the record is one itself), its role and
#: text fields, and canonical names for roles.
LAYOUTS = [
    (["role", "text"], {"messages": None, "role": "role", "text": "text"}),
    (["messages[].role", "messages[].content"], {"messages": "messages", "role": "role", "text": "content"}),
    (["conversations[].from", "conversations[].value"], {"messages": "conversations", "role": "from", "text": "value", "roles": {"human": "user", "gpt": "assistant"}}),
    (["prompt", "response"], {"turns": [("user", ["prompt"]), ("assistant", ["response"])]}),
    (["prompt", "completion"], {"turns": [("user", ["prompt"]), ("assistant", ["completion"])]}),
    (["question", "answer"], {"turns": [("user", ["question"]), ("assistant", ["answer"])]}),
    (["instruction", "output"], {"turns": [("user", ["instruction"]), ("assistant", ["output"])]}),
    (["instruction", "input", "output"], {"turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]}),
    (["system", "prompt", "response"], {"turns": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]}),
]


def paths(value: object, prefix: str = "") -> set[str]:
    """The field paths of a nested record; list elements share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in paths(v, f"{prefix}.{k}" if prefix else k)}
    if isinstance(value, list):
        return {p for v in value for p in paths(v, f"{prefix}[]")} or {f"{prefix}[]"}
    return {prefix}


def fingerprint(names: set[str] | list[str]) -> str:
    return sha256("\n".join(sorted(names)).encode()).hexdigest()[:16]


_MAPPINGS = {fingerprint(names): mapping for names, mapping in LAYOUTS}
_FIELDS = {name for names, _ in LAYOUTS for name in names}


def layout(record: dict) -> str:
    """The fingerprint of a record by the fields that layouts use; others, such as ids, don't count."""
    return fingerprint(paths(record) & _FIELDS)


def plain(value: object) -> str:
    """A field as text: nothing for null, JSON notation for numbers; half a surrogate pair becomes U+FFFD."""
    if isinstance(value, (dict, list)):
        raise ValueError("a nested value is no text")
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value)
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def turns(record: dict) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a record, None where its layout is unknown or a message is no object with plain fields."""
    mapping = _MAPPINGS.get(layout(record))
    if mapping is None:
        return None
    try:
        if "turns" in mapping:
            return [(role, "\n\n".join(filter(None, (plain(record[f]) for f in fields)))) for role, fields in mapping["turns"]]
        messages = [record] if mapping["messages"] is None else record[mapping["messages"]]
        found = [(plain(m.get(mapping["role"])), plain(m.get(mapping["text"]))) for m in messages]
    except (AttributeError, ValueError):
        return None
    return [(mapping.get("roles", {}).get(role, role), text) for role, text in found]


def escape(text: str) -> str:
    """Break up every control string with a backslash; a backslash itself is doubled."""
    return re.sub(r"\\|#(?=##)|<(?=/turn>)", lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"(\\\\)|\\", lambda m: "\\" if m[1] else "", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and the start and length in it of what the loss covers."""
    head = "### " + escape(role).replace(":", "\\:") + ": "
    body = escape(text)
    return f"{head}{body}</turn>\n", len(head), len(body) if role == "assistant" else 0


_TURN = re.compile(r"### ((?:[^:\\]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Read the turns back from formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame, key: str, record: str, order: str | None = None) -> DataFrame:
    """Turn JSON records of any known layout into marked text, a row for each record.

    Returns key, ``order`` if named, layout (the fingerprint), formatted, and
    loss: the (start, length) in it of each assistant text. A record that is
    no JSON object or of no known layout keeps its row with a null formatted.
    Fields that no layout uses are passed over. Null or missing roles and texts
    are empty, numbers are taken as text. Rows are independent of each other.
    """
    columns = [F.col(f"`{c}`") for c in [key, *([order] if order else [])]]
    source = records.select(*columns, F.col(f"`{record}`").alias("one record"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts, texts, losses = [], [], []
            for line in batch.column(batch.num_columns - 1).to_pylist():
                try:
                    value = json.loads(line or "")
                    known = layout(value) if isinstance(value, dict) else None
                except (ValueError, RecursionError):
                    value = known = None
                found = turns(value) if known else None
                layouts.append(known)
                if found is None:
                    texts.append(None)
                    losses.append(None)
                    continue
                text, loss = "", []
                for role, said in found:
                    piece, start, length = format_turn(role, said)
                    if role == "assistant":
                        loss.append({"start": len(text) + start, "length": length})
                    text += piece
                texts.append(text)
                losses.append(loss)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(layouts, pa.string()), pa.array(texts, pa.string()), pa.array(losses, kind)],
                [*batch.schema.names[:-1], "layout", "formatted", "loss"])

    return source.mapInArrow(run, f"{schema}, layout string, formatted string, loss array<struct<start: long, length: long>>")


def read_back(formatted: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Digest each conversation as its formatted pieces say, in the given order.

    Returns key, n_turns, turns_sha256 (role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (the unescaped text under the loss)
    and formatted_chars. Pieces are sorted by Spark and digested as they pass,
    so a very long conversation takes no more memory than its longest piece.
    """
    source = formatted.where("formatted IS NOT NULL").select(
        F.col(f"`{key}`").alias("key"), "formatted", "loss", *[F.col(f"`{c}`").alias(f"order {i}") for i, c in enumerate(order)])
    dealt = source.repartition("key").sortWithinPartitions("key", *[f"order {i}" for i in range(len(order))]).select("key", "formatted", "loss")
    kind = source.schema["key"].dataType.simpleString()
    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done, key_type = object(), None, [], None

        def rows() -> pa.RecordBatch:
            columns = list(zip(*[(k, n, t.hexdigest(), c, s.hexdigest(), f) for k, n, t, c, s, f in done]))
            done.clear()
            kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            key_type = batch.column(0).type
            for name, text, loss in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or name != now:
                    now, state = name, [name, 0, sha256(), 0, sha256(), 0]
                    done.append(state)
                for role, said in parse_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescape(text[span["start"]:span["start"] + span["length"]])
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            last = done.pop() if done else None
            if done:
                yield rows()
            done += [last] if last else []
        if done:
            yield rows()

    return dealt.mapInArrow(run, f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
