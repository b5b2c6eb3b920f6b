"""Per-partition routines for splitting text into super-k-mers and counting their windows.

Words are losslessly encoded, using dictionary codes of one to three bytes. Only the last byte of a
code has its high bit set, so windows can be compared byte for byte without decoding.
"""

from binascii import b2a_base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUPER_KMER_SCHEMA = "bucket INT, doc_id LONG, start INT, packed BINARY"
FINDING_SCHEMA = "doc_id LONG, start INT, end INT, window BINARY"

_STEP_WORDS = 20_000
_MAX_WINDOWS = 64
_LAST_BYTE = 0x80
_LITERAL_MARKER = b"\xff"
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def build_word_codes(words: Iterable[bytes]) -> dict[bytes, bytes]:
    """Assign each word a variable-length code, giving the shortest codes to the earliest words."""
    codes = {}
    for rank, word in enumerate(words):
        quotient, last_digit = divmod(rank, 127)
        code = [_LAST_BYTE + last_digit]
        while quotient:
            quotient, digit = divmod(quotient - 1, 128)
            code.insert(0, digit)
        codes[word] = bytes(code)
    return codes


class _WordEncoder(dict):
    """A word-to-code mapping that falls back to base64 literals for out-of-vocabulary words."""

    def __missing__(self, word: bytes) -> bytes:
        return b2a_base64(word, newline=False).rstrip(b"=") + _LITERAL_MARKER


class _PackedWords:
    """A buffer of concatenated packed strings, addressed by word index."""

    def __init__(self, packed: list[bytes]):
        self._joined = b"".join(packed)
        self._bytes = np.frombuffer(self._joined, np.uint8)
        self._edges = np.append(0, np.flatnonzero(self._bytes >= _LAST_BYTE) + 1)
        self._firsts = np.searchsorted(self._edges, np.cumsum([0, *map(len, packed)]))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's string index, word offset in that string, and first word index.

        Windows never cross string boundaries.
        """
        counts = np.diff(self._firsts) - length + 1
        string_idx = np.repeat(np.arange(len(counts)), counts)
        offset = _concat_ranges(counts)
        return string_idx, offset, self._firsts[string_idx] + offset

    def hashes(self, length: int) -> np.ndarray:
        """Hash each sliding window of ``length`` words, using up to eight bytes per word."""
        uint64_view = np.ndarray(
            len(self._bytes), ">u8", self._joined + bytes(7), strides=1
        )
        surplus_bits = 64 - 8 * np.minimum(np.diff(self._edges), 8).view(np.uint64)
        prefixes = uint64_view[self._edges[:-1]] >> surplus_bits
        return _sliding_reduce(_mix_bits(prefixes), length, _combine_hashes)

    def strings(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        spans = zip(
            self._edges[starts].tolist(), self._edges[starts + lengths].tolist()
        )
        return pa.array([self._joined[start:end] for start, end in spans], pa.binary())


class SuperKmerSplitter(NamedTuple):
    """Splits (doc_id, text bytes) rows into super-k-mers.

    A window's minimiser is the minimum hash over its n-grams of ``minimiser_words`` words, and
    determines its bucket. ``lanes`` maps hot buckets to the number of salted buckets to spread them
    across. Salted buckets have negative ids.
    """

    window_words: int
    minimiser_words: int
    lanes: Mapping[int, int]

    def cut(
        self, batches: Iterator[pa.RecordBatch], codes: Mapping[bytes, bytes]
    ) -> Iterator[pa.RecordBatch]:
        encode_word = _WordEncoder(codes).__getitem__
        buffer, n_words = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = text.as_py().split()
                for start in range(0, len(words) - self.window_words + 1, _STEP_WORDS):
                    chunk = words[start : start + _STEP_WORDS + self.window_words - 1]
                    buffer.append((doc_id, start, b"".join(map(encode_word, chunk))))
                    n_words += len(chunk)
                    if n_words >= _STEP_WORDS:
                        yield self._super_kmers(*zip(*buffer))
                        buffer, n_words = [], 0
        if buffer:
            yield self._super_kmers(*zip(*buffer))

    def _super_kmers(self, doc_ids, starts, packed) -> pa.RecordBatch:
        words = _PackedWords(packed)
        string_idx, offset, word_idx = words.windows(self.window_words)
        n_ngrams = self.window_words - self.minimiser_words + 1
        minimiser = _sliding_reduce(
            words.hashes(self.minimiser_words), n_ngrams, np.minimum
        )[word_idx]
        run_starts = np.flatnonzero((offset == 0) | _differs_from_previous(minimiser))
        run_starts = np.flatnonzero(
            _concat_ranges(np.diff(run_starts, append=len(word_idx))) % _MAX_WINDOWS
            == 0
        )
        lengths = np.diff(run_starts, append=len(word_idx)) + self.window_words - 1
        doc_id = np.array(doc_ids, np.int64)[string_idx[run_starts]]
        start = np.array(starts)[string_idx[run_starts]] + offset[run_starts]
        return pa.record_batch(
            {
                "bucket": self._buckets(minimiser[run_starts], doc_id, start),
                "doc_id": doc_id,
                "start": start.astype(np.int32),
                "packed": words.strings(word_idx[run_starts], lengths),
            }
        )

    def _buckets(
        self, minimiser: np.ndarray, doc_id: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        bucket = (_mix_bits(minimiser) >> 33).astype(np.int64)
        n_salts = np.array(
            [self.lanes.get(bucket_id, 0) for bucket_id in bucket.tolist()]
        )
        salt = _mix_bits(_mix_bits(doc_id.view(np.uint64)) + start.view(np.uint64)) >> 1
        salted = ~((bucket + salt.view(np.int64) % np.maximum(n_salts, 1)) % 2**31)
        return np.where(n_salts > 0, salted, bucket).astype(np.int32)


def count_windows(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in super-k-mers sorted by bucket, one bounded batch at a time.

    A finding with a null ``window`` is a word span whose windows all have an earlier occurrence. A
    non-null ``window`` is a first occurrence within the batch, from a bucket that may be incomplete
    (a salted bucket, or the batch's first or last). These must still be compared across batches.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        words = _PackedWords(batch["packed"].to_pylist())
        string_idx, offset, word_idx = words.windows(window_words)
        doc_id = batch["doc_id"].to_numpy()[string_idx]
        start = (batch["start"].to_numpy()[string_idx] + offset).astype(np.int32)
        is_repeat = _find_repeated_windows(words, word_idx, window_words, doc_id, start)

        is_boundary = (offset == 0) | _differs_from_previous(is_repeat)
        is_start = is_repeat & is_boundary
        is_end = is_repeat & np.append(is_boundary[1:], True)
        null_windows = pa.nulls(is_start.sum(), pa.binary())
        yield _to_findings_batch(
            doc_id[is_start],
            start[is_start],
            start[is_end] + window_words,
            null_windows,
        )

        bucket = batch["bucket"].to_numpy()
        is_partial = (bucket < 0) | (bucket == bucket[0]) | (bucket == bucket[-1])
        unresolved = is_partial[string_idx] & ~is_repeat
        windows = words.strings(word_idx[unresolved], window_words)
        yield _to_findings_batch(
            doc_id[unresolved],
            start[unresolved],
            start[unresolved] + window_words,
            windows,
        )


def _to_findings_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=["doc_id", "start", "end", "window"])


def _find_repeated_windows(
    words: _PackedWords,
    word_idx: np.ndarray,
    length: int,
    doc_id: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Return a mask of the windows that duplicate a window at an earlier (doc_id, start).

    Sort by hash to rule out windows with a unique hash, then sort the remaining candidates by their
    bytes for an exact comparison.
    """
    bits = len(word_idx).bit_length()
    indices = np.arange(len(word_idx), dtype=np.uint64)
    sort_keys = np.sort(words.hashes(length)[word_idx] >> bits << bits | indices)
    is_new = _differs_from_previous(sort_keys >> bits)
    candidates = (sort_keys[~(is_new & np.append(is_new[1:], True))] % 2**bits).view(
        np.int64
    )
    is_repeat = np.zeros(len(word_idx), bool)
    if len(candidates):
        rank = pc.rank(
            words.strings(word_idx[candidates], length), tiebreaker="dense"
        ).to_numpy()
        order = np.lexsort((start[candidates], doc_id[candidates], rank))
        candidates = candidates[order]
        rank = rank[order].astype(np.int64)
        earliest = candidates[_differs_from_previous(rank)][rank - 1]
        is_later = (doc_id[candidates] != doc_id[earliest]) | (
            start[candidates] != start[earliest]
        )
        is_repeat[candidates[is_later]] = True
    return is_repeat


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * np.uint64(_ODD_MULTIPLIER)
    return values


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ left >> 29) + right) * np.uint64(_ODD_MULTIPLIER)


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
