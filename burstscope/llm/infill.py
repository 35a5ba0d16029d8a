"""Fill-in-the-middle examples: each text cut into prefix, middle and suffix, and laid out anew.

A whole Arrow batch is rearranged at once. Within a part of a text every byte moves by the
same distance, so a difference array that is zero except where parts begin adds up to the
displacement of every byte. One scatter writes all outputs; the same displacements, read the
other way, gather the original texts back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = 3
#: Prefix, suffix, middle; suffix, prefix, middle; or the text as it was.
FORMS = ("psm", "spm", "plain")
PSM, SPM, PLAIN = range(3)
#: Bytes that are moved at once; their displacements take eight times as much memory.
_BLOCK = 1 << 20


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text begins (and the last ends)."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset :]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def _string_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def _displacements(starts: np.ndarray, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where parts begin in the texts, by how much their displacement differs from the part before, and where outputs begin.

    ``first`` and ``second`` are the two cuts of each text, in bytes from its start.
    """
    size = np.diff(starts)
    outputs = np.concatenate([[0], np.cumsum(size + np.where(form == PLAIN, 0, 3 * _MARK))])
    tail = size - second
    # The place of prefix, middle and suffix in an output of each form.
    prefix = np.choose(form, [_MARK, 2 * _MARK + tail, 0])
    middle = np.choose(form, [3 * _MARK + first + tail, 3 * _MARK + first + tail, first])
    suffix = np.choose(form, [2 * _MARK + first, _MARK, second])
    parts = starts[:-1, None] + np.stack([np.zeros_like(first), first, second], 1)
    places = outputs[:-1, None] + np.stack([prefix, middle, suffix], 1)
    return parts.ravel(), np.diff((places - parts).ravel(), prepend=0), outputs


def _moves(parts: np.ndarray, changes: np.ndarray, total: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of text bytes with the place of each in the output."""
    shift = 0
    for begin in range(0, total, _BLOCK):
        end = min(begin + _BLOCK, total)
        here = slice(*np.searchsorted(parts, [begin, end]))
        difference = np.zeros(end - begin, np.int64)
        np.add.at(difference, parts[here] - begin, changes[here])
        difference[0] += shift
        moved = np.cumsum(difference)
        shift = moved[-1]
        yield slice(begin, end), moved + np.arange(begin, end)


def _cut(data: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of lines of each text, and the bytes before the smaller and the larger drawn line boundary."""
    size = np.diff(starts)
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, starts)
    ended = np.diff(before)
    closed = np.zeros(len(size), bool)
    closed[size > 0] = data[starts[1:][size > 0] - 1] == 10
    lines = ended + ((size > 0) & ~closed)
    ends = np.append(breaks, 0)
    units = np.sort(draws % (lines[:, None] + 1), axis=1)
    at = ends[np.minimum(before[:-1, None] + units - 1, len(breaks))] + 1 - starts[:-1, None]
    cuts = np.where(units == 0, 0, np.where(units > ended[:, None], size[:, None], at))
    return lines, cuts[:, 0], cuts[:, 1]


def _characters(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Code points between two byte places, for each pair of them."""
    if not len(data):
        return np.zeros(len(begin), np.int64)
    leads = np.append((data & 0xC0) != 0x80, False)
    counts = np.add.reduceat(leads, np.stack([begin, end], 1).ravel(), dtype=np.int64)[::2]
    return np.where(begin < end, counts, 0)


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = _text_bytes(batch.column("text"))
        draws = np.stack([batch.column(name).to_numpy() for name in ("first", "second")], 1)
        lines, first, second = _cut(data, starts, draws)
        form = batch.column("form").to_numpy().astype(np.int64)
        parts, changes, outputs = _displacements(starts, first, second, form)
        out = np.zeros(outputs[-1], np.uint8)
        for here, places in _moves(parts, changes, len(data)):
            out[places] = data[here]
        tail = np.diff(starts) - second
        marks = [
            (PREFIX, np.choose(form, [0, _MARK + tail, 0])),
            (SUFFIX, np.choose(form, [_MARK + first, 0, 0])),
            (MIDDLE, 2 * _MARK + first + tail),
        ]
        cut = form != PLAIN
        for mark, place in marks:
            for i, byte in enumerate(mark.encode()):
                out[(outputs[:-1] + place)[cut] + i] = byte
        characters = [_characters(data, starts[:-1], starts[:-1] + first), _characters(data, starts[:-1] + first, starts[:-1] + second)]
        columns = [
            batch.column("id"), pa.array(lines), pa.array(FORMS).take(pa.array(form)),
            *[pa.array(c, mask=~cut) for c in characters], _string_array(out, outputs),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "lines", "form", "prefix_chars", "middle_chars", "output"])


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, outputs = _text_bytes(batch.column("output"))
        form = pc.index_in(batch.column("form"), pa.array(FORMS)).to_numpy().astype(np.int64)
        size = np.diff(outputs) - np.where(form == PLAIN, 0, 3 * _MARK)
        first, second = np.zeros_like(size), np.zeros_like(size)
        whole = data.tobytes()
        for row in np.flatnonzero(form != PLAIN):
            begin, end = outputs[row], outputs[row + 1]
            inner = whole.find((SUFFIX, PREFIX)[form[row]].encode(), begin + _MARK, end)
            middle = whole.find(MIDDLE.encode(), inner + _MARK, end)
            lengths = inner - begin - _MARK, middle - inner - _MARK
            first[row] = lengths[form[row]]
            second[row] = size[row] - lengths[1 - form[row]]
        starts = np.concatenate([[0], np.cumsum(size)])
        parts, changes, _ = _displacements(starts, first, second, form)
        text = np.zeros(starts[-1], np.uint8)
        for here, places in _moves(parts, changes, len(text)):
            text[here] = data[places]
        yield batch.append_column("text", _string_array(text, starts))


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 100, spm_share: int = 50, seed: int = 7
) -> DataFrame:
    """``(id, lines, form, prefix_chars, middle_chars, output)`` for every document.

    A text is cut at two line boundaries, drawn from a hash of the seed and the id, so
    repeated ids are cut alike and a rerun gives the same examples. ``share`` percent of the
    texts are rearranged, of these ``spm_share`` percent with the suffix first. The others,
    empty and null texts and those that hold a marker already stay plain, with null lengths.
    A null id draws as the empty string does.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), digest.alias("digest"))
    marked = (F.col("text") == "") | F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when(marked | (_draw(3) % 100 >= share), PLAIN).when(_draw(4) % 100 < spm_share, SPM).otherwise(PSM)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text", _draw(1).alias("first"), _draw(2).alias("second"), form.alias("form")).mapInArrow(
        _rearrange, f"id {kind}, lines long, form string, prefix_chars long, middle_chars long, output string"
    )


def _draw(number: int) -> Column:
    """One of the 32-bit integers in the row's digest."""
    return F.conv(F.substring("digest", 8 * number - 7, 8), 16, 10).cast("long")


def restore_texts(examples: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with the original ``text``, rebuilt from output and form alone."""
    ship_package(examples.sparkSession)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema.fields)
    return examples.mapInArrow(_restore, f"{kinds}, text string")
