"""Fill-in-the-middle training examples: each text is cut twice, and its middle moves to the end.

Cuts fall between tokens, which are runs of ASCII letters or single other
characters. To turn the number of a cut into a place in the text, line segments
are fitted to the offsets of all boundaries so that none is further than a byte
can say from its line. The distances are kept, which makes every prediction
exact while a boundary costs one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.words import text_chunks

SEGMENT_TOKENS = 1024
BLOCK_BYTES = 1 << 20
MOST_RESIDUAL = 127

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class BoundaryIndex:
    """Byte offsets of all token boundaries of some text, found by their number.

    ``first`` holds the number of each segment's first boundary, ``base`` its
    offset, and ``slope`` the mean token length that the segment assumes.
    """

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        parts = [self._fit(offsets) for offsets in self._boundaries(data, edges)]
        counts = np.cumsum([0, *(len(p[3]) for p in parts)])
        self.first = np.concatenate([p[0] + n for p, n in zip(parts, counts)])
        self.base, self.slope, self.residual = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))

    @staticmethod
    def _boundaries(data: np.ndarray, edges: np.ndarray) -> Iterator[np.ndarray]:
        """Offsets of the boundaries of texts that lie end to end, the start included, block by block.

        Boundaries are between two characters unless both are letters, and at the ``edges`` of texts.
        """
        yield np.zeros(1, np.int64)
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[at:at + BLOCK_BYTES + 1]
            letter = _LETTER[block]
            ends = np.ones(min(BLOCK_BYTES, len(data) - at), bool)
            later = block[1:]
            ends[:len(later)] = ~(letter[:-1] & letter[1:]) & ((later & 0xC0) != 0x80)
            ends[edges[np.searchsorted(edges, at, "right"):np.searchsorted(edges, at + len(ends), "right")] - at - 1] = True
            yield np.flatnonzero(ends) + at + 1

    @staticmethod
    def _line(number: np.ndarray, first: np.ndarray, base: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return base + ((number - first) * slope).astype(np.int64)

    def _fit(self, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Halve segments until every offset is close enough to the line through its segment's ends."""
        number = np.arange(len(offsets))
        first = number[::SEGMENT_TOKENS]
        while True:
            after = np.append(first[1:], len(offsets))
            slope = (offsets[after - 1] - offsets[first]) / np.maximum(after - first - 1, 1)
            lines = (np.repeat(x, after - first) for x in (first, offsets[first], slope))
            residual = offsets - self._line(number, *lines)
            far = np.maximum.reduceat(np.abs(residual), first) > MOST_RESIDUAL if len(first) else np.zeros(0, bool)
            if not far.any():
                return first, offsets[first], slope, residual.astype(np.int8)
            first = np.sort(np.concatenate((first, (first[far] + after[far]) // 2)))

    def offset(self, number: np.ndarray) -> np.ndarray:
        """Where the boundaries with these numbers are."""
        segment = np.searchsorted(self.first, number, "right") - 1
        return self._line(number, self.first[segment], self.base[segment], self.slope[segment]) + self.residual[number]

    def number(self, offset: np.ndarray) -> np.ndarray:
        """The numbers of the boundaries at these offsets."""
        low = np.searchsorted(self.base, offset, "right") - 1
        left, right = self.first[low], np.append(self.first[1:], len(self.residual))[low] - 1
        while (left < right).any():
            middle = (left + right) // 2
            before = self.offset(middle) < offset
            left, right = np.where(before, middle + 1, left), np.where(before, right, middle)
        return left


def draws(key: Column, count: int) -> Column:
    """Up to eight unsigned 32-bit numbers that depend on a string column only."""
    digest = F.sha2(key, 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)))


def fill_in_middle(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", transformed_percent: int = 90,
                   spm_percent: int = 20, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Rearrange texts for infilling.

    Returns per row the id column, ``n`` (its tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Both cuts are equally likely at each of the
    n + 1 boundaries. The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) for ``spm_percent`` of the transformed texts, or
    ``plain``: ``output`` is then the text, and both lengths are null. Plain are
    empty texts, texts that contain one of the ``marks``, and all but
    ``transformed_percent`` of the rest.

    Everything random follows from ``seed`` and the id, so rows that repeat an id
    are cut alike. A null text counts as empty and a null id as an empty one.
    """
    before, after, middle = (m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, edges in text_chunks(batch.column(2)):
                part = batch.slice(row, len(edges) - 1)
                draw = np.stack(part.column(1).flatten().to_numpy().reshape(-1, 4), axis=1)
                index = BoundaryIndex(data, edges[1:][edges[1:] > edges[:-1]])
                first = index.number(edges)
                n = np.diff(first)
                low, high = np.sort(draw[:2] % (n + 1), axis=0)
                cuts = zip(edges[:-1].tolist(), index.offset(first[:-1] + low).tolist(), index.offset(first[:-1] + high).tolist(), edges[1:].tolist())
                rows = []
                for (a, b, c, d), whole, spm in zip(cuts, draw[2] % 100 >= transformed_percent, draw[3] % 100 < spm_percent):
                    text = data[a:d].tobytes()
                    if whole or not text or any(m in text for m in (before, after, middle)):
                        rows.append(("plain", None, None, text))
                        continue
                    head, body, tail = text[:b - a], text[b - a:c - a], text[c - a:]
                    parts = (after, tail, before, head) if spm else (before, head, after, tail)
                    rows.append(("spm" if spm else "psm", len(head.decode()), len(body.decode()), b"".join((*parts, middle, body))))
                form, heads, bodies, outputs = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(heads, pa.int64()), pa.array(bodies, pa.int64()),
                    pa.array(outputs, pa.string())], names)

    names = [id_col, "n", "form", "prefix_chars", "middle_chars", "output"]
    kind = texts.schema[id_col].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    return texts.select(id_col, draws(key, 4), text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    before, after, middle = map(F.lit, marks)

    def outer_and_inner(first: str, second: Column) -> tuple[Column, Column]:
        outer = F.substr(F.split_part(output, second, F.lit(1)), F.lit(len(first) + 1))
        return outer, F.split_part(F.split_part(output, second, F.lit(2)), middle, F.lit(1))

    body = F.split_part(output, middle, F.lit(2))
    head, tail = outer_and_inner(marks[0], after)
    last, start = outer_and_inner(marks[1], before)
    return F.when(form == "psm", F.concat(head, body, tail)).when(form == "spm", F.concat(start, body, last)).otherwise(output)
