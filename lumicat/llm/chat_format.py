"""Format conversations with a template, and read them back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lumicat.llm.chat_template import compile_template, many_lines, unescape

CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | one_line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
_KEY = ["no_id", "id"]


def _keyed(rows: DataFrame, id_col: str, order: list[str], *columns) -> DataFrame:
    """Each id's rows together and in order; ids pass through Python as text."""
    own = F.col(id_col)
    return rows.select(own.isNull().alias("no_id"), F.coalesce(own.cast("string"), F.lit("")).alias("id"),
                       *columns).repartition(*_KEY).sortWithinPartitions(*_KEY, *order)


def _restored(rows: DataFrame, id_col: str, id_type: str) -> DataFrame:
    return rows.select(F.when(~F.col("no_id"), F.col("id").cast(id_type)).alias(id_col),
                       *[c for c in rows.columns if c not in _KEY])


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         part_chars: int = 1 << 20) -> DataFrame:
    """Render each conversation, its turns in order, as ``messages`` of ``role``
    and ``text``.

    Returns ``conv_id``, ``part``, ``text`` and ``generated``: the spans of ``text``
    (``start``, ``end``) inside generation blocks. Turns are read one by one, and a
    conversation of more than ``part_chars`` characters goes on in further
    parts, so its length is not bounded by memory. Null role and text are
    empty; a null id is a conversation of its own. Equal turn numbers are
    ordered by role, then text. Other input columns play no part.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = compile_template(template)
        rows = (row for b in batches for row in zip(b["no_id"], b["id"], b["role"], b["text"]))
        for (no_id, own), group in groupby(rows, key=lambda r: r[:2]):
            text, spans, size, part, last = [], [], 0, 0, 0
            for piece, mark in write(messages=({"role": r, "text": t} for _, _, r, t in group)):
                if size >= part_chars and mark != last:
                    yield _part(no_id, own, part, text, spans)
                    text, spans, size, part = [], [], 0, part + 1
                if mark and mark == last and spans:
                    spans[-1]["end"] += len(piece)
                elif mark:
                    spans.append({"start": size, "end": size + len(piece)})
                text.append(piece)
                size, last = size + len(piece), mark
            yield _part(no_id, own, part, text, spans)

    kept = _keyed(turns, id_col, ["turn", "role", "text"], F.col(turn_col).alias("turn"),
                  F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    made = kept.mapInPandas(render, "no_id boolean, id string, part int, text string, "
                                    "generated array<struct<start: int, end: int>>")
    return _restored(made, "conv_id", turns.schema[id_col].dataType.simpleString())


def _part(no_id: bool, own: str, part: int, text: list[str], spans: list[dict]) -> pd.DataFrame:
    return pd.DataFrame({"no_id": [no_id], "id": [own], "part": [part], "text": ["".join(text)], "generated": [spans]})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What conversations formatted with ``CHAT_TEMPLATE`` hold, read back from
    their text: ``n_turns``, ``turns_sha256`` over role, line end, text and line end
    of each turn, ``loss_chars`` and ``loss_sha256`` of the unescaped generated
    text, and ``formatted_chars``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["no_id"], b["id"], b["text"], b["generated"]))
        for (no_id, own), group in groupby(rows, key=lambda r: r[:2]):
            turns, loss, n, loss_chars, chars, rest = sha256(), sha256(), 0, 0, 0, ""
            for _, _, text, spans in group:
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars, rest, end = chars + len(text), rest + text, 0
                for turn in _TURN.finditer(rest):
                    turns.update(f"{many_lines(unescape(turn[1]))}\n{unescape(turn[2])}\n".encode())
                    n, end = n + 1, turn.end()
                rest = rest[end:]
            yield pd.DataFrame([(no_id, own, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], columns=[
                *_KEY, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    made = _keyed(formatted, "conv_id", ["part"], "part", "text", "generated").mapInPandas(
        read, "no_id boolean, id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    return _restored(made, "conv_id", formatted.schema["conv_id"].dataType.simpleString())
