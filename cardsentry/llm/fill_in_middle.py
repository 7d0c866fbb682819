"""Fill-in-the-middle: texts cut in three and put in another order, so that a model learns to fill gaps."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: A whole text as units: a word with the white space before it, or white space at the end. Units give nothing back.
_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
_SCHEMA = "id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _rearranged(doc_id: int | None, text: str, seed: int, percent: int, suffix_first_percent: int) -> tuple:
    # Every repetition of the group is retained, so one match gives the number of units and all their ends.
    ends = _UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if doc_id is None or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    one, other, chosen, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()[:16])
    if chosen % 100 >= percent:
        return n, PLAIN, None, None, text
    first, second = sorted((one % (n + 1), other % (n + 1)))
    a, b = (ends[cut - 1] if cut else 0 for cut in (first, second))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, PREFIX_FIRST, a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Move the middle of ``percent`` % of the texts to their end.

    Returns per row the id, ``n`` (units of the text: words with the white space
    before them), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. Cuts,
    choice and order follow from the seed and the id, so a rerun gives the same
    texts and rows that repeat an id and text are treated alike. ``form`` is
    ``spm`` (suffix, prefix, middle), ``psm`` (prefix, suffix, middle) or ``plain``.
    Plain texts stay as they are: those not chosen, empty ones (null counts as
    empty), those that hold a mark, and those without an id.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            rows = [_rearranged(doc_id.as_py(), text.as_py() or "", seed, percent, suffix_first_percent)
                    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)]
            made = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)] \
                if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *made], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(rearrange, _SCHEMA).withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output and form.

    Exact, since a rearranged text holds each mark once.
    """
    first = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    body = F.substring(first, len(PREFIX) + 1, 1 << 30)
    in_order = F.concat(F.substring_index(body, SUFFIX, 1), middle, F.substring_index(body, SUFFIX, -1))
    turned = F.concat(F.substring_index(body, PREFIX, -1), middle, F.substring_index(body, PREFIX, 1))
    return F.when(form == PREFIX_FIRST, in_order).when(form == SUFFIX_FIRST, turned).otherwise(output)
