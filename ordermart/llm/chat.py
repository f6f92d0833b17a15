"""Format conversations for training: marked turns, escaped texts, and a loss mask.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break.  Whole batches are assembled at once: the
lengths of all segments give their places by running sums, and every segment is
copied into one buffer that becomes the output column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import portions

START, END = "<|im_start|>", "<|im_end|>"
# A control string inside a text gets one more backslash behind its "<|", and
# reading takes one away; a string that had some before stays distinct.
ESCAPE = (r"<\|(\\*)im_(start|end)\|>", r"<|\\\1im_\2|>")
UNESCAPE = re.compile(r"<\|\\(\\*)im_(start|end)\|>")
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"
# A block of a conversation ends with the turn that brings its texts to so many bytes.
BLOCK_BYTES = 4_000_000


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), pattern=ESCAPE[0], replacement=ESCAPE[1])


def escape_roles(roles: pa.Array) -> pa.Array:
    """As texts; a role ends at its line's end, so its own line breaks are written as a backslash and n."""
    return pc.replace_substring(pc.replace_substring(escape(roles), "\\", "\\\\"), "\n", "\\n")


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"<|\1im_\2|>", text)


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values' bytes, and the offset of each value and of the end."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def assemble(segments: list[pa.Array | str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate segments turn by turn: (all bytes, start of each segment by turn, and the end).

    A segment is a column with one string per turn, or a string that every turn has.
    """
    turns = next(len(s) for s in segments if not isinstance(s, str))
    sources = []
    for s in segments:
        if isinstance(s, str):
            data = np.frombuffer(s.encode(), np.uint8)
            sources.append((data, np.zeros(turns, np.int64), np.full(turns, len(data))))
        else:
            data, offsets = _bytes(s)
            sources.append((data, offsets[:-1], np.diff(offsets)))
    lengths = np.stack([n for _, _, n in sources], axis=1)
    places = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(places[-1], np.uint8)
    starts = places[:-1].reshape(lengths.shape)
    for i, (data, first, n) in enumerate(sources):
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[within + np.repeat(starts[:, i], n)] = data[within + np.repeat(first, n)]
    return out, places


def _format(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted blocks and their loss spans, from lists of (role, text)."""
    flat = turns.flatten()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False))]).astype(np.int64)
    roles, texts = flat.field("role"), flat.field("text")
    segments = [START, escape_roles(roles), "\n", escape(texts), END + "\n"]
    data, places = assemble(segments)
    by_turn = places[:-1].reshape(-1, len(segments))
    offsets = places[ends * len(segments)]
    formatted = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(offsets), pa.py_buffer(data))

    learned = pc.fill_null(pc.equal(roles, LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
    conversation = np.repeat(np.arange(len(turns)), np.diff(ends))[learned]
    spans = by_turn[learned][:, 3:5] - offsets[conversation][:, None]  # from the text to the end mark
    counts = np.concatenate([[0], np.cumsum(np.bincount(conversation, minlength=len(turns)))]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(counts, values)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``block``, ``formatted`` and ``loss_spans``: conversations in blocks of whole turns.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  A
    null role or text counts as empty.  Rows that share a turn stay, ordered by
    role and text; null turns come first.  The spans are byte ranges of the
    assistant's texts within the block.  Most conversations are one block, 0; a
    longer one goes on in blocks 1, 2, ..., which follow each other in one
    partition, so no conversation has to fit in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names, last, block, size = [], [], None, 0, 0  # the block that is not complete yet

        def formatted(parts: list, starts: list, names: list) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks()
            said = [rows.column(c).combine_chunks() for c in ("role", "text")]
            lists = pa.ListArray.from_arrays(
                pa.array([*starts, len(rows)], pa.int32()), pa.StructArray.from_arrays(said, ["role", "text"])
            )
            ids, numbers = pa.array([n[0] for n in names], rows.schema.field("conv_id").type), pa.array([n[1] for n in names])
            return pa.RecordBatch.from_arrays([ids, numbers, *_format(lists)], ["conv_id", "block", "formatted", "loss_spans"])

        for part in (p for b in batches for p in portions(b, 2)):
            before, starts = sum(map(len, held)), [0] if held else []
            for i, (conv, n) in enumerate(zip(part.column(0).to_pylist(), pc.binary_length(part.column(2)).to_pylist())):
                if not names or conv != last or size >= BLOCK_BYTES:
                    block = block + 1 if names and conv == last else 0
                    names.append((conv, block))
                    starts.append(before + i)
                    size = 0
                last, size = conv, size + (n or 0)
            if len(names) > 1:
                cut = starts[-1] - before
                yield formatted([*held, part.slice(0, cut)], starts[:-1], names[:-1])
                held, names, part = [], names[-1:], part.slice(cut)
            held.append(part)
        if names:
            yield formatted(held, [0], names)

    rows = turns.select("conv_id", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"), "turn")
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return in_order.drop("turn").mapInArrow(
        run, f"conv_id {kind}, block long, formatted string, loss_spans array<struct<start:long,end:long>>"
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation or block was made from."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations and their loss spans hold.

    ``turns_sha256`` is over role, line break, text and line break of every
    turn, ``loss_sha256`` over the texts under the loss spans.  Blocks are read
    one by one, in the order in which ``format_conversations`` returns them; any
    other order is an error.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        told = loss = row = None
        expected = 0

        def finished() -> list:
            return [] if row is None else [(row[0], row[1], told.hexdigest(), row[2], loss.hexdigest(), row[3])]

        for batch in batches:
            rows = []
            for conv_id, block, text, spans in zip(*(batch[c] for c in ("conv_id", "block", "formatted", "loss_spans"))):
                if block == 0:
                    rows += finished()
                    told, loss, row, expected = hashlib.sha256(), hashlib.sha256(), [conv_id, 0, 0, 0], 0
                if block != expected or conv_id != row[0] and not (pd.isna(conv_id) and pd.isna(row[0])):
                    raise ValueError(f"block {block} of conversation {conv_id} does not follow the one before it")
                expected += 1
                turns, data = read_turns(text), text.encode()
                learned = "".join(unescape(data[s["start"] : s["end"]].decode()) for s in spans)
                told.update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                loss.update(learned.encode())
                row[1:] = row[1] + len(turns), row[2] + len(learned), row[3] + len(text)
            yield pd.DataFrame(rows, columns=names)
        yield pd.DataFrame(finished(), columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [formatted.schema["conv_id"].dataType.simpleString(), "long", "string", "long", "string", "long"]
    return formatted.mapInPandas(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
