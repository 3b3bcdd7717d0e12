"""Quality scores for texts from how well zstandard compresses them with good and with bad examples.

Two dictionaries are filled with excerpts of texts labelled good and bad. A text
is cut into pieces of about half a kilobyte, and each piece is compressed with
both. The difference of the two sizes, divided by their sum, says which examples
the piece resembles. The same is done with every letter replaced by its kind, so
that layout and shouting count whatever the words are. A logistic model, fitted
on labelled texts that are not in the dictionaries, turns the mean and the worst
piece into a probability that the text is good.
"""

from __future__ import annotations

import json
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.words import once_per_process

PIECE_BYTES = 512
DICTIONARY_BYTES = 110_000
EXCERPT_CHARS = 1500
LEVEL = 3

_KINDS = bytes(
    ord("x") if b >= 128 or chr(b).islower() else ord("X") if chr(b).isupper() else ord("9") if chr(b).isdigit() else b
    for b in range(256))


class QualityModel:
    """Dictionaries of good and bad text, as they are and as letter kinds, with the weights of the score."""

    def __init__(self, bad: bytes, good: bytes, weights: list[list[float]] | None = None):
        self.texts = bad, good
        self.weights = weights
        self.coders = [self._coder(text) for text in (bad, good, bad.translate(_KINDS), good.translate(_KINDS))]

    @staticmethod
    def _coder(text: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(text.ljust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)

    def features(self, text: str) -> np.ndarray:
        """Mean and least, over the pieces, of both size differences and of the compression ratio."""
        data = text.encode()
        step = -(-len(data) // max(1, round(len(data) / PIECE_BYTES))) or 1
        rows = []
        for at in range(0, max(1, len(data)), step):
            piece = data[at:at + step]
            kinds = piece.translate(_KINDS)
            bad, good, bad_kinds, good_kinds = (len(c.compress(p)) for c, p in zip(self.coders, (piece, piece, kinds, kinds)))
            rows.append(((bad - good) / (bad + good), (bad_kinds - good_kinds) / (bad_kinds + good_kinds),
                         min(bad, good) / (len(piece) + 20)))
        values = np.clip(np.array(rows), -0.3, 0.8)
        return np.concatenate((values.mean(axis=0), values.min(axis=0)))

    def fit(self, features: np.ndarray, good: np.ndarray) -> None:
        """Logistic regression by Newton steps with a small ridge."""
        mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = np.column_stack(((features - mean) / spread, np.ones(len(features))))
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
            w -= np.linalg.solve(curve, x.T @ (p - good) + 0.1 * w)
        self.weights = [mean.tolist(), spread.tolist(), w.tolist()]

    def score(self, text: str) -> float:
        mean, spread, w = map(np.array, self.weights)
        x = float((self.features(text) - mean) / spread @ w[:-1] + w[-1])
        return 1 / (1 + np.exp(-min(max(x, -30.0), 30.0)))

    def to_json(self) -> str:
        return json.dumps({"texts": [b64encode(t).decode() for t in self.texts], "weights": self.weights})

    @staticmethod
    def from_json(text: str) -> QualityModel:
        spec = json.loads(text)
        return QualityModel(*map(b64decode, spec["texts"]), spec["weights"])


def _excerpt(text: str, order: int) -> str:
    start = order % (max(0, len(text) - EXCERPT_CHARS) + 1)
    return text[start:start + EXCERPT_CHARS]


def _fit(sample: pd.DataFrame, dictionary_bytes: int) -> QualityModel:
    """Fill the dictionaries from every other text of each class, as far as whole excerpts fit, and calibrate on all others."""
    sample = sample.sort_values(["quality", "order", "text"]).reset_index(drop=True)
    halves = sample.groupby("quality").cumcount() % 2
    seen = Counter(line for text in sample["text"] for line in set(text.split("\n")))
    content, taught = [], []
    for quality in (0, 1):
        parts, size = [], 0
        for i, text, order in sample.loc[(halves == 0) & (sample["quality"] == quality), ["text", "order"]].itertuples():
            part = "\n".join(line for line in _excerpt(text, order).split("\n") if seen[line] <= 1).encode()
            if size + len(part) + 1 <= dictionary_bytes:
                parts.append(part)
                size += len(part) + 1
                taught.append(i)
        content.append(b"\n".join(parts))
    model = QualityModel(*content)
    held = sample.drop(index=taught)
    held = held if held["quality"].nunique() == 2 else sample
    features = np.array([model.features(t) for t in held["text"]]).reshape(-1, 6)
    if not len(features):
        features = np.zeros((1, 6))
    model.fit(features, held["quality"].to_numpy(float) if len(held) else np.ones(1))
    return model


def train_quality_model(texts: DataFrame, labels: DataFrame, per_class: int = 1500, id_col: str = "doc_id",
                        text_col: str = "text", dictionary_bytes: int = DICTIONARY_BYTES) -> QualityModel:
    """Fit a model on texts and their labels, joined by ``id_col``; ``quality`` is 1 for good and 0 for bad.

    At most ``per_class`` different texts of either class are used, those with the
    smallest hash, so the sample is random, repeatable and fits one task at any
    corpus size. It is drawn from the hashes, and only the texts drawn are moved.
    Up to half of them teach the dictionaries, as many excerpts of up to
    ``EXCERPT_CHARS`` characters as fit whole in ``dictionary_bytes`` a class; the
    other texts calibrate the score.
    Null texts and other labels are ignored. Without any labelled text every text
    scores the same.
    """
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    texts = texts.withColumn("order", F.expr("xxhash64(text) & 9223372036854775807"))
    labels = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    labelled = texts.select("id", "order").join(labels, "id").groupBy("quality", "order").agg(F.min("id").alias("id"))
    parts = [labelled.where(F.col("quality") == q).orderBy("order").limit(per_class) for q in (0, 1)]
    sample = texts.join(F.broadcast(parts[0].unionByName(parts[1])), ["id", "order"]).dropDuplicates(["quality", "order"])
    fitted = sample.select("quality", "order", "text", F.lit(1).alias("one")).groupBy("one").applyInPandas(
        lambda rows: pd.DataFrame({"model": [_fit(rows, dictionary_bytes).to_json()]}), "model string").first()
    return QualityModel.from_json(fitted[0]) if fitted else _fit(pd.DataFrame({"quality": [], "order": [], "text": []}), dictionary_bytes)


def score_quality(texts: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is good; a null text scores as an empty one.

    All columns are kept; one already named like the score is replaced.
    """
    spec = model.to_json()
    key = f"quality {hash(spec)}"

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = once_per_process(key, lambda: QualityModel.from_json(spec))
        for batch in batches:
            yield pd.Series([known.score(t or "") for t in batch], dtype=float)

    return texts.withColumn(score_col, score(F.col(text_col)))
