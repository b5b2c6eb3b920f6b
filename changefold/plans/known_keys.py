"""Persist a Bloom filter of known keys in a ``Store`` for later batches to probe."""

from changefold.operators.key_filter import BloomFilter
from changefold.sources.store import Store


def save_filter(store: Store, bloom_filter: BloomFilter) -> None:
    """Commit a Bloom filter along with the layout metadata required to probe it."""
    with store.draft() as draft:
        draft.replace("key_filter", bloom_filter.table)
        draft.notes["key_filter"] = {
            "keys": list(bloom_filter.keys),
            "words": bloom_filter.words,
        }


def load_filter(store: Store) -> BloomFilter:
    """Load the most recently saved Bloom filter."""
    head = store.head()
    return BloomFilter(head.table("key_filter"), **head.notes["key_filter"])
