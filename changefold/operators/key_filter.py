"""A distributed Bloom filter, stored as a table so that it can be built and probed at any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union

# Six bits per key and an average of four keys per 64-bit word give about 0.4% false positives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
# Maximum key capacity of a broadcast filter, equivalent to a million words.
BROADCAST_CAPACITY = 4_000_000


def _with_word_and_mask(rows: DataFrame, keys: Sequence[str], words: int) -> DataFrame:
    """Add each key's word index (``_word``) and its bitmask within that word (``_mask``)."""
    key_sql = ", ".join(keys)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return project(
        project(rows, "*", _hash=f"xxhash64('bits', {key_sql})"),
        "* EXCEPT (_hash)",
        _word=f"pmod(xxhash64({key_sql}), {words}L)",
        _mask=" | ".join(bit_exprs),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over ``keys``, stored as a ``table`` of at most ``words`` rows.

    All bits of a key fall in one word, so building is an aggregation and probing is a join. The
    filter never has to be collected on a single node.
    """

    table: DataFrame
    keys: Sequence[str]
    words: int

    @classmethod
    def build(cls, rows: DataFrame, keys: Sequence[str], capacity: int) -> BloomFilter:
        """Build a filter from ``rows``. False positives grow frequent beyond ``capacity`` keys."""
        words = capacity // _KEYS_PER_WORD + 1
        table = aggregate(
            _with_word_and_mask(rows, keys, words), ["_word"], _bits="bit_or(_mask)"
        )
        return cls(table, keys, words)

    @classmethod
    def broadcast(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        keep: Callable[[DataFrame], DataFrame],
    ) -> BloomFilter:
        """Build a size-capped broadcast filter, materialised by ``keep``, for shuffle-free probes.

        It contains every key of ``rows``. Exceeding the cap only raises the false positive rate.
        """
        bloom_filter = cls.build(rows, keys, min(rows.count(), BROADCAST_CAPACITY))
        return replace(bloom_filter, table=keep(bloom_filter.table).hint("broadcast"))

    def add(self, rows: DataFrame) -> BloomFilter:
        """Return a new filter that also contains the keys of ``rows``."""
        new_bits = project(
            _with_word_and_mask(rows, self.keys, self.words), "_word", _bits="_mask"
        )
        table = aggregate(union(self.table, new_bits), ["_word"], _bits="bit_or(_bits)")
        return replace(self, table=table)

    def screen(self, rows: DataFrame) -> DataFrame:
        """Add ``maybe_seen``, which is true for every key in the filter and for false positives."""
        probed = _with_word_and_mask(rows, self.keys, self.words).join(
            self.table, "_word", "left"
        )
        return project(probed, *rows.columns, maybe_seen="(_bits & _mask) <=> _mask")
