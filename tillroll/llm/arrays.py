"""NumPy helpers with which a task handles the words of many texts at once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translations that turn every separator of words into a space.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
NORMALIZING_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_CHUNK_BYTES = 2**20
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """The words of some texts, numbered through. Null is an empty text.

    ``AS_WRITTEN`` splits at ASCII white space. ``FOLDED`` lower-cases A-Z and splits at all ASCII
    characters but letters and digits.
    """

    def __init__(self, texts: Sequence[bytes | None], spelling: bytes):
        texts = [text or b"" for text in texts]
        # The final padding lets ``hashes`` read eight bytes from any position.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(spelling)
        in_word = np.frombuffer(self.data, np.uint8) != 32
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each of these words is in."""
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def stretch(self, start: int, stop: int) -> bytes:
        """The words from ``start`` up to ``stop``, with spaces between them."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]] if stop > start else b""
        )

    def window_starts(self, length: int) -> np.ndarray:
        """The words that begin ``length`` consecutive words of one text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self, first_bytes: int = 2**31) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = np.minimum(self.ends - self.starts, first_bytes)
        hashes = splitmix64_finalize(sizes.astype(np.uint64))
        unfinished = np.arange(len(sizes))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            left = sizes[unfinished] - offset
            octet = (
                octets[self.starts[unfinished] + offset]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[unfinished] = splitmix64_finalize(hashes[unfinished] ^ octet)
            unfinished = unfinished[left > 8]
        for word in unfinished:
            hashes[word] = xxhash.xxh64_intdigest(self.stretch(word, word + 1))
        return hashes

    def rough_hashes(self) -> np.ndarray:
        """A cheaper hash of each word, which sees only its size and eight bytes at either end."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        hashes = octets[self.starts]
        hashes &= _LOW_BYTE_MASKS.take(sizes, mode="clip")
        long = np.flatnonzero(sizes > 8)
        hashes[long] += splitmix64_finalize(octets[self.ends[long] - 8]) + sizes[
            long
        ].astype(np.uint64)
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes ^= hashes >> np.uint64(32)
        return hashes


def window_hashes(word_hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of the ``length`` words from each position on. Seeds give independent hashes."""
    hashes, covered = word_hashes, 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            splitmix64_finalize(hashes[:-step] + np.uint64((seed << 32) + covered))
            + hashes[step:]
        )
        covered += step
    return splitmix64_finalize(hashes + np.uint64(seed))


def fast_window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Cheaper ``window_hashes``, for uses that bear chance matches. Their high bits are the best."""
    hashes, covered = word_hashes, 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return hashes


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, end to end."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[is_run_start(values)]


def is_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each value is one of ``others``."""
    return pc.is_in(values, pa.array(others)).to_numpy(zero_copy_only=False)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """A batch's texts as UTF-8, in lists of about a megabyte that keep working arrays small."""
    chunk, size = [], 0
    for text in texts.cast(pa.large_binary()):
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
    yield chunk
