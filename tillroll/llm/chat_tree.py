"""Conversations as token-efficient training sequences: shared first turns are written once.

Conversations that begin with the same turns share a path in a prefix
tree.  Sorted by their paths they come in depth-first order, so a task
writes each turn when it first meets it and never holds the tree.  The
sort spreads over all tasks by (path, conversation), also when one
opening, or one whole conversation, is very common; a task that starts
in the middle of a branch writes the branch's opening again.

Turns are collected into packs of bounded length.  A pack is a text with
its turns ("segments") in depth-first order.  A segment has

* ``start`` and ``end``: its place in the pack's text,
* ``position``: the position id of its first character, that is, its
  distance from the beginning of its conversation, which is the same for
  siblings,
* ``attends``: the intervals of the pack that hold its ancestors; with
  what precedes it in its own segment they are all that it may see,
* ``loss_start`` and ``loss_end``: the assistant's words, which are learned.

Template: ``<|im_start|>role<|im_sep|>text<|im_end|>``.  A ``<`` before
``|`` in a role or text is escaped by a backslash (``<|`` becomes ``<\\|``,
``<\\|`` becomes ``<\\\\|`` and so on), which can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PACK_CHARS = 32_768
LEARNED_ROLE = "assistant"

INTERVALS = "array<struct<start: int, end: int>>"
PACK_SCHEMA = (f"text string, segments array<struct<start: int, end: int, position: int, attends: {INTERVALS}, "
               "loss_start: int, loss_end: int>>, conversations array<struct<conv_id: {id}, segments: array<int>>>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Pack:
    """One growing training sequence."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.segments: list[dict] = []
        self.conversations: list[dict] = []

    def add_turn(self, role: str, text: str, parent: int | None) -> int:
        """Write a turn below the segment ``parent`` and return its number."""
        head, body = START + escape(role) + SEPARATOR, escape(text)
        start = self.length
        attends, position = [], 0
        if parent is not None:
            above = self.segments[parent]
            attends, joined = list(above["attends"]), {"start": above["start"], "end": above["end"]}
            if attends and attends[-1]["end"] == above["start"]:
                joined["start"] = attends.pop()["start"]
            attends.append(joined)
            position = above["position"] + above["end"] - above["start"]
        self.parts.append(head + body + END)
        self.length += len(self.parts[-1])
        learned = start + len(head)
        self.segments.append({
            "start": start, "end": self.length, "position": position, "attends": attends,
            "loss_start": learned, "loss_end": learned + len(body) if role == LEARNED_ROLE else learned})
        return len(self.segments) - 1

    def row(self) -> dict:
        return {"text": "".join(self.parts), "segments": self.segments, "conversations": self.conversations}


def pack_conversations(turns: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``; rows that tie, repeated ones
    included, all count, ordered by role and text.  Null roles and texts
    are empty; rows without conv_id form one conversation.  Other columns
    are ignored.  A pack ends with the conversation that takes it over
    ``pack_chars`` characters, so only a single long conversation makes a
    much longer one.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    gathered = turns.select("conv_id", "turn", role, text).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    path = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    ordered = (gathered.select("conv_id", "turns", path.alias("path"))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, open_path, open_segments = Pack(), [], []
        for batch in batches:
            full = []
            for conv_id, turns_, hashes in zip(batch["conv_id"], batch["turns"], batch["path"]):
                if current.length >= pack_chars:
                    full.append(current.row())
                    current, open_path, open_segments = Pack(), [], []
                shared = 0
                while shared < min(len(open_path), len(hashes)) and open_path[shared] == hashes[shared]:
                    shared += 1
                open_path, open_segments = list(hashes), open_segments[:shared]
                for turn in turns_[shared:]:
                    open_segments.append(current.add_turn(turn["role"], turn["text"], open_segments[-1] if open_segments else None))
                current.conversations.append({"conv_id": None if pd.isna(conv_id) else conv_id, "segments": open_segments})
            if full:
                yield pd.DataFrame(full)
        if current.conversations:
            yield pd.DataFrame([current.row()])

    return ordered.mapInPandas(pack, PACK_SCHEMA.replace("{id}", id_type))


TURN_PATTERN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)


def read_conversation(text: str, segments: list[dict], chosen: list[int]) -> tuple[str, list[tuple[str, str]], str]:
    """Formatted text, turns and learned text of a conversation, read from a pack by its last segment.

    The last segment's attention intervals and the segment itself are the
    whole conversation; the loss mask is that of the chosen segments.
    """
    last = segments[chosen[-1]]
    formatted = "".join(text[i["start"]:i["end"]] for i in last["attends"]) + text[last["start"]:last["end"]]
    learned = "".join(unescape(text[segments[s]["loss_start"]:segments[s]["loss_end"]]) for s in chosen)
    return formatted, [(unescape(role), unescape(body)) for role, body in TURN_PATTERN.findall(formatted)], learned


def conversation_digests(packs: DataFrame) -> DataFrame:
    """Per conversation of ``packs``: what the packs say about it, as counts and hashes."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = packs.schema["conversations"].dataType.elementType["conv_id"].dataType
    schema = T.StructType([T.StructField(name, id_type if name == "conv_id" else
                                         T.StringType() if name.endswith("256") else T.LongType()) for name in names])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, segments, conversations in zip(batch["text"], batch["segments"], batch["conversations"]):
                for conversation in conversations:
                    formatted, turns, learned = read_conversation(text, segments, conversation["segments"])
                    said = "".join(f"{role}\n{body}\n" for role, body in turns)
                    rows.append((conversation["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                                 hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=names)

    return packs.mapInPandas(read, schema)
