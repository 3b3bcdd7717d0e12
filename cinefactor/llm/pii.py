"""Personal data in texts: known forms, and identifiers found by the words around them.

Addresses, card and phone numbers have forms of their own. Other identifiers,
such as account or case numbers, are found by bootstrapping. What stands around
the known ones ("reach me at ...") gives lexical patterns. A pattern is worth as
much as the identifiers it points at, and an unknown identifier as much as its
best pattern; Spark computes both in turns over the graph of patterns and
identifiers of the whole corpus. Patterns that stay reliable mark further spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "id")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"\S+")
_EDGE = "\"'.,;:!?()[]{}<>*#%&$|="


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of e-mail and IP addresses, card and phone numbers, in order."""
    found, last = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                last = match.end()
                found.append((start, 0, last))
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _context(text: str, start: int, end: int) -> tuple[str, str]:
    """Two patterns for a place in a text: the two words before it, and the words before and after it."""
    before = [w.strip(_EDGE).lower() for w in text[max(0, start - 60):start].split()[-2:]]
    after = _WORD.search(text, end, end + 40)
    return "< " + " ".join(before), "<> " + " _ ".join((*before[-1:], after[0].strip(_EDGE).lower() if after else ""))


def mentions(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int, bool]]:
    """``(start, end, pattern, identifier, known)`` of everything that looks like an identifier, once per pattern.

    Identifiers are words with a digit, and the known spans. They are kept as hashes only.
    """
    spans = [(a, b, True) for a, _, b in known]
    at = 0
    for match in _NUMBERED.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][0] < start and known[at][2] <= start:
            at += 1
        start += len(match[0]) - len(match[0].lstrip(_EDGE))
        end -= len(match[0]) - len(match[0].rstrip(_EDGE))
        near = known[max(0, at - 2):at + 4]
        if end - start >= 6 and not any(a < end and start < b for a, _, b in near):
            spans.append((start, end, False))
    out = []
    for start, end, seed in spans:
        name = int.from_bytes(hashlib.blake2b(text[start:end].encode(), digest_size=8).digest(), "little", signed=True)
        out += [(start, end, pattern, name, seed) for pattern in _context(text, start, end)]
    return out


def _scan(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("name", pa.int64()), ("seed", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, places = [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                known = known_spans(text)
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in known])
                places.append([dict(zip(("start", "end", "pattern", "name", "seed"), m)) for m in mentions(text, known)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)),
                                              pa.array(places, pa.list_(mention))], ["row", "id", "base", "mentions"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_col).mapInArrow(
        run, f"row bigint, id {kind}, base array<struct<start:int,kind:int,end:int>>, "
             "mentions array<struct<start:int,end:int,pattern:string,name:bigint,seed:boolean>>")


def reliable_patterns(places: DataFrame, turns: int = 3, min_names: int = 5, min_score: float = 0.8) -> DataFrame:
    """``pattern`` whose identifiers are personal data, by turns of scoring patterns and identifiers.

    ``places`` has ``pattern, name, seed``. A pattern needs ``min_names``
    different identifiers, and scores their mean. A known identifier scores 1,
    another as the best pattern it stood in did in the turn before. Patterns count
    from a share of ``min_score`` that rises to the whole with the last turn. All
    patterns take part in every turn, so identifiers found in one turn can make a
    pattern reliable that no known identifier stands in.
    """
    graph = places.groupBy("pattern", "name").agg(F.max("seed").alias("seed"))
    wide = graph.groupBy("pattern").agg(F.count("*").alias("names")).where(F.col("names") >= min_names)
    graph = stored(graph.join(wide.select("pattern"), "pattern"), "pattern-graph")
    names = graph.groupBy("name").agg(F.max(F.col("seed").cast("double")).alias("value"))
    for turn in range(turns):
        patterns = graph.join(names, "name").groupBy("pattern").agg(F.avg("value").alias("score")).where(F.col("score") >= min_score / (turns - turn))
        patterns = stored(patterns, "patterns")
        names = graph.join(patterns, "pattern", "left").groupBy("name").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("score"), F.lit(0.0))).alias("value"))
    return patterns.where(F.col("score") >= min_score).select("pattern")


def find_personal_data(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text, as positions of characters, ends exclusive.

    Returns per row: the id column; ``n_email, n_ip, n_card, n_phone``;
    ``base array<struct<start, kind, end>>``, the spans of these forms; and
    ``spans``, of the same type, with the identifiers found by context added.
    ``kind`` is a position in ``KINDS``. A null text counts as empty. Repeated
    rows give a row each.
    """
    found = stored(_scan(texts, id_col, text_col), "personal-data")
    places = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = stored(reliable_patterns(places), "reliable-patterns")
    span = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    more = places.where("not seed").join(patterns, "pattern").groupBy("row").agg(F.collect_set(span).alias("more"))
    rows = found.drop("mentions").join(stored(more, "found-by-context"), "row", "left")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return rows.select(F.col("id").alias(id_col), *map(count, range(4)), "base", F.array_sort(
        F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("spans"))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
