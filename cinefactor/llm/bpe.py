"""Byte-pair encoding and decoding of text columns with a word-end vocabulary.

The merges of a word are speculated and then verified. Greedy longest match
proposes tokens. A proposal is the true encoding exactly when no merge rule could
ever have joined two neighbouring tokens across their boundary, and that test is
a table lookup, done with numpy for all pairs of all new words at once. Only
words that fail it are merged rule by rule. Each Python worker remembers recent
words over all its tasks, so a frequent word is encoded once.

The vocabulary file is a ``tokenizers`` JSON file with a BPE model whose tokens
end words with a suffix, lower-casing, and white space that separates words.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Collection, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cinefactor.llm.words import once_per_process

REMEMBERED_BYTES = 256 << 20
ENTRY_BYTES = 400
LETTER_BYTES = 5
MAX_DEPTH = 24
_NEVER = np.int64(1 << 60)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in plain}
    for b in range(256):
        if b not in table:
            table[b] = chr(256 + len(table) - len(plain))
    return [table[b] for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and boundary tables of one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: t for t, i in (self.ids | self.specials).items()}
        self.decimals = {i: str(i) for i in self.strings}
        self.symbols = str.maketrans(dict(enumerate(_byte_symbols())))
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.reach: dict[str, int] = {}
        for token in self.ids:
            token = token.removesuffix(self.suffix)
            if len(token) > 3:
                self.reach[token[:4]] = max(self.reach.get(token[:4], 4), len(token))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        for rank, (a, b) in enumerate(pairs):
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self._boundary_tables()

    def _boundary_tables(self) -> None:
        """For each token, the parts that touched its left and right edge while it was built, and until when."""
        size = max(self.strings) + 1
        halves = {new: (a, b, rank) for (a, b), (rank, new) in reversed(self.merges.items())}
        self.edge = {side: np.full((size, MAX_DEPTH), -1, np.int64) for side in (0, 1)}
        self.until = {side: np.full((size, MAX_DEPTH), _NEVER, np.int64) for side in (0, 1)}
        for token in self.ids.values():
            for side in (0, 1):
                part, until = token, _NEVER
                for depth in range(MAX_DEPTH):
                    self.edge[side][token, depth], self.until[side][token, depth] = part, until
                    if part not in halves:
                        break
                    until = halves[part][2]
                    part = halves[part][side]
                else:
                    raise ValueError(f"token {token} is built in more than {MAX_DEPTH} steps")
        keys = np.array([(a << 32) | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.merge_keys = keys[order]
        self.merge_ranks, self.merge_results = np.array([*self.merges.values()], np.int64)[order].T.copy()
        self.letter, self.last_letter = (np.array([self.ids.get(chr(c) + end, -1) for c in range(512)], np.int64) for end in ("", self.suffix))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring tokens could stand side by side in an encoding.

        A pair cannot if some rule joins a part at the right edge of the left
        token with a part at the left edge of the right token before either part
        was merged away. Equal ranks are applied from left to right.
        """
        pairs, back = np.unique((left << 32) | right, return_inverse=True)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        good = np.ones(len(pairs), bool)
        for i in range(MAX_DEPTH):
            a, a_until = self.edge[1][left, i], self.until[1][left, i]
            if (a < 0).all():
                break
            for j in range(MAX_DEPTH):
                b, b_until = self.edge[0][right, j], self.until[0][right, j]
                there = (a >= 0) & (b >= 0)
                if not there.any():
                    break
                key = (a << 32) | b
                at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
                rank = self.merge_ranks[at]
                good &= ~(there & (self.merge_keys[at] == key) & (rank < a_until) & (rank <= b_until))
        return good[back]

    def propose(self, word: str) -> list[int]:
        """Tokens of a word by greedy longest match from the left."""
        out, at, end, ids, reach = [], 0, len(word), self.ids, self.reach
        while at < end:
            longest = reach.get(word[at:at + 4], 3)
            if end - at <= longest and (token := ids.get(word[at:] + self.suffix)) is not None:
                out.append(token)
                break
            stop = min(end - 1, at + longest)
            while stop > at + 1 and word[at:stop] not in ids:
                stop -= 1
            if stop <= at:
                out.append(ids[word[at] + self.suffix])
                break
            out.append(ids[word[at:stop]])
            at = stop
        return out

    def merge(self, word: str) -> list[int]:
        """Tokens of a word by applying merge rules in order of rank, leftmost first."""
        tokens = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]]
        return self._merge_many(tokens)

    def _merge_together(self, words: list[str]) -> list[list[int]]:
        """:meth:`merge` of many short words at once: each round applies one rule in every word that has one left."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), counts)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        tokens = np.where(np.append(owner[1:] != owner[:-1], True), self.last_letter[letters], self.letter[letters])
        rank, new = self._rules(tokens[:-1], tokens[1:], owner[1:] == owner[:-1])
        done = []
        while len(tokens):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            ended = best == _NEVER
            if ended.any():
                done.append((owner[ended], tokens[ended]))
                owner, tokens, rank, new, best = (x[~ended] for x in (owner, tokens, rank, new, best))
                if not len(tokens):
                    break
            at = np.flatnonzero(rank == best)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])]
            tokens[at] = new[at]
            left = np.ones(len(tokens), bool)
            left[at + 1] = False
            owner, tokens, rank, new = (x[left] for x in (owner, tokens, rank, new))
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            right = np.minimum(changed + 1, len(tokens) - 1)
            together = (right > changed) & (owner[right] == owner[changed])
            rank[changed], new[changed] = (x[:-1] for x in self._rules(tokens[changed], tokens[right], together))
        owner, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        tokens = tokens[order].tolist()
        return [tokens[start:end] for start, end in zip([0, *ends], ends)]

    def _rules(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the rule for each pair, or no rank; and a last entry without one."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        known = together & (self.merge_keys[at] == key)
        return np.append(np.where(known, self.merge_ranks[at], _NEVER), _NEVER), np.append(self.merge_results[at], -1)

    def _merge_many(self, tokens: list[int]) -> list[int]:
        """Take the lowest rank from a heap, so that a long run of letters costs n log n."""
        after = [*range(1, len(tokens)), -1]
        before = list(range(-1, len(tokens) - 1))

        def offer(i: int) -> list[tuple]:
            rule = self.merges.get((tokens[i], tokens[after[i]])) if i >= 0 and after[i] >= 0 else None
            return [(rule[0], i, tokens[i], tokens[after[i]], rule[1])] if rule else []

        queue = [item for i in range(len(tokens)) for item in offer(i)]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, new = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = new, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for item in offer(before[i]) + offer(i):
                heapq.heappush(queue, item)
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words in byte symbols: propose, test all neighbours, merge where a test fails."""
        proposed = [self.propose(w) for w in words]
        counts = [len(tokens) for tokens in proposed]
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, sum(counts))
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        if len(inner):
            wrong = np.unique(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]).tolist()
            short = [i for i in wrong if len(words[i]) <= 64]
            for i, tokens in zip(short, self._merge_together([words[i] for i in short]) if short else ()):
                proposed[i] = tokens
            for i in wrong:
                if len(words[i]) > 64:
                    proposed[i] = self.merge(words[i])
        return proposed

    def split(self, chunk: str) -> list[str]:
        """Lower-cased words and special tokens of a run of text without white space."""
        if chunk.isascii() and (self.special is None or "<" not in chunk):
            return self.pieces.findall(chunk.lower())
        out: list[str] = []
        for part in self.special.split(chunk) if self.special else [chunk]:
            if part in self.specials:
                out.append(part)
            else:
                normal = unicodedata.normalize("NFC", part)
                lower = "".join([c.lower() for c in normal]) if "Σ" in normal else normal.lower()
                out += self.pieces.findall(lower)
        return out

    def spell(self, word: str) -> str:
        """A word as one printable character per UTF-8 byte."""
        return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.symbols)


_GAPS = regex.compile(r"\p{White_Space}+")


def _bytes(texts: Collection[str]) -> int:
    """About what it takes to remember these words, and their tokens as text."""
    return ENTRY_BYTES * len(texts) + LETTER_BYTES * sum(map(len, texts))


class Encoder:
    """Encodes texts and keeps what recent words, and runs of text between white space, gave.

    What is kept is a pair: the token ids joined by spaces, and the token strings joined by spaces.
    Once that takes about ``REMEMBERED_BYTES``, the older half is forgotten.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, tuple[str, str]] = {}
        self.chunks: dict[str, tuple[str, str]] = {}
        self.size = 0

    def _forget(self) -> None:
        self.words, self.chunks = (dict(islice(kept.items(), len(kept) // 2, None)) for kept in (self.words, self.chunks))
        self.size = _bytes(self.words) + _bytes(self.chunks)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Per text, its token ids and its token strings, as above; the latter is the decoded text."""
        for at in range(0, len(texts), 256):
            split = [self._chunks(t) for t in texts[at:at + 256]]
            if self.size > REMEMBERED_BYTES:
                self._forget()
            self._learn(set().union(*split).difference(self.chunks))
            known = self.chunks.__getitem__
            for chunks in split:
                ids, decoded = zip(*map(known, chunks)) if chunks else ((), ())
                yield " ".join(ids), " ".join(decoded)

    def _learn(self, chunks: set[str]) -> None:
        vocabulary, known = self.vocabulary, self.words
        plain = {c for c in chunks if c.islower() and c.isalpha() and c.isascii()}
        parts = {c: vocabulary.split(c) for c in chunks - plain}
        new = list(plain.union(*parts.values()).difference(known))
        special = vocabulary.specials
        tokens = vocabulary.encode_words([vocabulary.spell(w) for w in new if w not in special])
        decimal, string, tokens = vocabulary.decimals.__getitem__, vocabulary.strings.__getitem__, iter(tokens)
        for word in new:
            ids = [special[word]] if word in special else next(tokens)
            known[word] = " ".join(map(decimal, ids)), " ".join(map(string, ids))
        self.chunks.update({c: known[c] for c in plain})
        for chunk, words in parts.items():
            if len(words) == 1:
                self.chunks[chunk] = known[words[0]]
            else:
                self.chunks[chunk] = " ".join([known[w][0] for w in words]), " ".join([known[w][1] for w in words])
        self.size += _bytes(new) + _bytes(chunks)

    @staticmethod
    def _chunks(text: str) -> list[str]:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [c for c in _GAPS.split(text) if c]
        return text.split()


def encode_and_decode(texts: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                      keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns per row: the id column, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by spaces), ``decoded_sha256``, and with ``keep_ids`` also the
    ids as ``token_ids array<int>``. A null text counts
    as empty and has no tokens. Repeated rows and ids give a row each. Special
    tokens written out in a text become those tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        spec = file.read()
    key = "bpe " + hashlib.sha256(spec.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_process(key, lambda: Encoder(Vocabulary(spec)))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                counts, digests, backs, ids = [], [], [], []
                for joined, back in rows:
                    counts.append(joined.count(" ") + 1 if joined else 0)
                    digests.append(hashlib.sha256(joined.encode()).hexdigest())
                    backs.append(hashlib.sha256(back.encode()).hexdigest())
                    if keep_ids:
                        ids.append(np.fromstring(joined, np.int32, sep=" "))
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                           pa.array(backs, pa.string())]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids
    kind = texts.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return texts.select(id_col, text_col).mapInArrow(run, schema + ", token_ids array<int>" * keep_ids)
