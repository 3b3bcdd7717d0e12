"""A small filter for 64-bit keys that tasks can consult before anything is shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64
LEAST_BITS, MOST_BITS = 16, 28


class Bitmap:
    """Says which keys may be in a set; keys in it always pass, some others do too.

    It has about 16 bits a key and at most 2^28 bits (32 MB), whatever the size of
    the set. A larger set only lets more other keys pass.
    """

    def __init__(self, bits: int, data: bytes):
        self.shift = np.uint64(64 - bits)
        self.data = np.frombuffer(data, np.uint8)

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> Bitmap:
        """The filter for a bigint column. Keys should be hashes; their leading bits are used."""
        bits = min(max((16 * keys.count()).bit_length(), LEAST_BITS), MOST_BITS)
        size = (1 << bits) // PARTS

        def mark(group: pd.DataFrame) -> pd.DataFrame:
            flags = np.zeros(size, bool)
            flags[group["place"].to_numpy() % size] = True
            return pd.DataFrame({"part": [group["place"].iloc[0] // size], "data": [np.packbits(flags, bitorder="little").tobytes()]})

        places = keys.select(F.shiftrightunsigned(column, 64 - bits).alias("place")).distinct()
        found = places.groupBy(F.floor(F.col("place") / size).alias("part")).applyInPandas(mark, "part bigint, data binary").collect()
        data = {row.part: bytes(row.data) for row in found}
        return cls(bits, b"".join(data.get(part, bytes(size // 8)) for part in range(PARTS)))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.uint64) >> self.shift
        return (self.data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def passes(self, key: Column) -> Column:
        """Whether each key of a bigint column without nulls may be in the set."""
        return F.pandas_udf(lambda keys: pd.Series(self.may_hold(keys.to_numpy())), "boolean")(key)


def drop_matching(rows: DataFrame, key: Column, unwanted: DataFrame, column: str) -> DataFrame:
    """The rows whose key is not in a column of ``unwanted``; rows with a null key stay.

    A filter clears most of the rows, so only those that probably match are
    shuffled, however wide they are and however long the list is.
    """
    unwanted = unwanted.select(F.col(column).alias("unwanted_key"))
    suspect = Bitmap.of(unwanted.select(F.xxhash64("unwanted_key").alias("key")), "key").passes(F.xxhash64(key))
    kept = rows.where(suspect).join(unwanted, key == unwanted["unwanted_key"], "left_anti")
    return rows.where(~suspect).unionByName(kept)
