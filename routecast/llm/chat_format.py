"""Chat conversations as training text with a loss mask.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line
break. Control strings inside a text get a backslash behind their first character, so that no text
can open or close a turn; ``parse_turns`` takes it off again. The bytes are assembled column by
column: numpy computes the length and place of every header, text and footer, and scatters them
into one preallocated buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.piece_codec import slices

START, END = "<|im_start|>", "<|im_end|>"
# What common chat templates use to mark turns, without the first character.
CONTROLS = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"
ESCAPE = (rf"([<\[])(\\*)({CONTROLS})", r"\1\\\2\3")
ESCAPED = re.compile(rf"([<\[])\\(\\*)({CONTROLS})")
TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.S)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _header(role: str | None) -> bytes:
    """Roles lose their line breaks to the sequence backslash, n; null is an empty role."""
    plain = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{re.sub(ESCAPE[0], ESCAPE[1], plain)}\n".encode()


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column without nulls."""
    column = pa.concat_arrays([column.cast(pa.large_string())])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def assemble(roles: pa.Array, texts: pa.Array, loss_role: str = "assistant") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted turns, and the byte range of each turn's text that the loss covers (empty for others)."""
    roles = pc.fill_null(roles, "").dictionary_encode()
    names = roles.dictionary.to_pylist()
    which = roles.indices.to_numpy(zero_copy_only=False)
    headers = [_header(n) for n in names]
    head_data = np.frombuffer(b"".join(headers), np.uint8)
    head_sizes = np.array([len(h) for h in headers], np.int64)[which]
    head_starts = np.concatenate([[0], np.cumsum([len(h) for h in headers])[:-1]]).astype(np.int64)[which]
    text_data, offsets = _buffers(pc.replace_substring_regex(pc.fill_null(texts, ""), *ESCAPE))
    text_sizes = np.diff(offsets)
    footer = np.frombuffer(f"{END}\n".encode(), np.uint8)

    ends = np.cumsum(head_sizes + text_sizes + len(footer))
    starts = ends - head_sizes - text_sizes - len(footer)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)

    def scatter(data: np.ndarray, sources: np.ndarray, targets: np.ndarray, sizes: np.ndarray) -> None:
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(targets, sizes) + within] = data[np.repeat(sources, sizes) + within]

    scatter(head_data, head_starts, starts, head_sizes)
    scatter(text_data, offsets[:-1], starts + head_sizes, text_sizes)
    scatter(footer, np.zeros_like(starts), starts + head_sizes + text_sizes, np.full_like(starts, len(footer)))
    bounds = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
    formatted = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(out)])
    learned = np.isin(which, [i for i, n in enumerate(names) if n == loss_role])
    return formatted, np.where(learned, head_sizes, 0), np.where(learned, head_sizes + text_sizes, 0)


def format_turns(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Each turn of (conv_id, turn, role, text) as training text: conv_id, turn, formatted, loss_start, loss_end.

    The loss covers the characters from ``loss_start`` to ``loss_end`` of ``formatted``. Texts of one
    conversation joined in order of (turn, formatted) are its training text, so a conversation of any length is
    formatted by many tasks. Null texts count as empty, null roles as an empty name; null turns come first.
    """

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in slices(batch, 3):
                formatted, start, end = assemble(small.column(2), small.column(3), loss_role)
                # Headers may hold characters of several bytes; the mask counts characters.
                heads = [len(t.encode()[:s].decode()) for t, s in zip(formatted.to_pylist(), start)]
                bodies = [len(t.encode()[s:e].decode()) for t, s, e in zip(formatted.to_pylist(), start, end)]
                heads = np.array(heads, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [small.column(0), small.column(1), formatted.cast(pa.string()),
                     pa.array(heads), pa.array(heads + np.array(bodies, np.int64))],
                    ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    ).mapInArrow(assemble_batches, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted text."""
    return [(_role(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Reads formatted turns back and digests each conversation, to compare it with its source.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break per turn), loss_chars,
    loss_sha256 (all text under the loss mask), formatted_chars. The turns of a conversation stream
    through one task in order; only running digests are kept.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, done, state = object(), [], None

        def close() -> None:
            if state:
                done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], pa.schema(
                [(n, pa.string() if "sha" in n else pa.int64()) for n in names]))

        for batch in batches:
            for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if conv != current:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield rows()
                done.clear()
        close()
        if done:
            yield rows()

    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
