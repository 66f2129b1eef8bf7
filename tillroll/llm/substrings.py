"""Substring deduplication by iteratively doubling the window length.

A window of words can only repeat if all shorter windows inside it do. The first level therefore
scans every short window and keeps the passages made of repeated ones. Each later level searches
only those passages with twice the window length, until no candidates remain. Among identical
passages only the earliest goes through the expensive levels; its duplicates are resolved directly.

Each level takes three Spark stages. Passages are hash-partitioned into *blocks* of a few megabytes.
Each block sends packed hashes of its distinct windows to *buckets*; each bucket returns the hashes
it received from multiple blocks; and each block trims its passages using those matches. This limits
skew: a window in a third of all documents is sent once per block, not once per occurrence.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    is_in,
    is_run_start,
    distinct,
    fast_window_hashes,
    window_hashes,
)
from tillroll.llm.documents import (
    KEY_COLUMNS,
    select_key_and_text,
    deduplicate_by_key,
    join_findings,
    word_count,
)
from tillroll.scratch import Workspace, materialize

# Shorter windows repeat by chance so often that they would prune few candidates.
_MIN_WINDOW = 4

# Rows with ``words`` are candidates for the next search. Rows with ``length`` record a repeat of that
# many words in the document; if ``stop`` is also set, the words in [start, stop) are removed.
_PASSAGES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "length": pa.int64(),
        "words": pa.binary(),
    }
)
_PASSAGES_DDL = (
    "doc_id long, text_key long, start long, stop long, length long, words binary"
)
_HASH_BATCH_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "bucket": pa.int64(),
        "hashes": pa.binary(),
        "notes": pa.binary(),
    }
)
_HASH_BATCH_DDL = "sender long, bucket long, hashes binary, notes binary"
_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4")])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    measure_longest: bool = True,
    block_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start offset, and matched against the original input.
    Words are split on ASCII whitespace and compared verbatim. Returns one row per input row:

    - ``document``: the input row as a struct, regardless of its column names.
    - ``text``: the remaining text with its original whitespace. Unchanged if nothing is removed,
      as with null, empty and short texts.
    - ``removed_spans``, ``n_removed``: the removed word ranges [start, stop) and their word count.
    - ``longest_repeat``: the largest length ``window * 2**k`` at which some window of the text
      occurs at another position; 0 if none does. If ``measure_longest`` is false it is null and
      doubling stops at ``window``, since longer repeats remove no additional words.

    Rows with the same id and text count as one document and get the same result. Null ids sort
    last. Empty input returns no rows. Windows are compared by hash, with a collision probability
    of about 2**-44 per candidate at any corpus size. Memory per task is about thirty times
    ``block_bytes``, or thirty times the longest text.
    """
    with Workspace() as workspace:
        findings = _find_repeated_spans(
            workspace, _initial_passages(docs), window, measure_longest, block_bytes
        )
        findings = materialize(findings, "repeats")
    spans = F.coalesce("spans", F.array())
    text = F.col("document.text")
    cleaned_text = F.arrow_udf(_cut_texts, "binary")(
        F.when(F.size(spans) > 0, text).cast("binary"), spans
    )
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return join_findings(docs, findings).select(
        "document",
        F.coalesce(cleaned_text.cast("string"), text).alias("text"),
        spans.alias("removed_spans"),
        n_removed.alias("n_removed"),
        F.when(F.lit(measure_longest), F.zeroifnull("length")).alias("longest_repeat"),
    )


def cut_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Apply ``remove_repeated_passages`` to the ``text`` column, keeping all input columns.

    Documents that lose all their words are dropped. ``n_chars``, if present, is updated for changed texts.
    """
    cleaned = remove_repeated_passages(docs, window, measure_longest=False)
    is_changed = F.col("n_removed") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    retained_docs = cleaned.filter(
        ~is_changed | (F.col("n_removed") < word_count("document.text"))
    )
    return retained_docs.select(document.alias("document")).select("document.*")


def _initial_passages(docs: DataFrame) -> DataFrame:
    """Return one passage per distinct document as input to the first level."""
    return select_key_and_text(
        deduplicate_by_key(docs.select("doc_id", "text"))
    ).select(
        *KEY_COLUMNS,
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("words"),
    )


def _iter_window_lengths(window: int) -> Iterator[tuple[int, int]]:
    """Yield (current, next) window lengths per level: 5, 10, 20, 40, ... for a window of 20."""
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= _MIN_WINDOW:
        lengths.insert(0, half)
    while True:
        lengths.append(2 * lengths[-1])
        yield lengths.pop(0), lengths[0]


def _iter_searches(
    window: int, measure_longest: bool
) -> Iterator[tuple[type["_Search"], int, int]]:
    """Yield (search class, window length, next window length) in execution order."""
    for length, next_length in _iter_window_lengths(window):
        if length < window:
            yield _ShortWindowSearch, length, next_length
        elif length == window:
            yield _ExactDuplicateSearch, length, next_length
            yield _DuplicateWindowSearch, length, next_length
        elif measure_longest:
            yield _LongWindowSearch, length, next_length
        else:
            return


def _find_repeated_spans(
    workspace: Workspace,
    passages: DataFrame,
    window: int,
    measure_longest: bool,
    block_bytes: int,
) -> DataFrame:
    """Return the ``spans`` to remove and the longest repeat ``length`` per document with a repeat."""
    findings = (
        passages.sparkSession.createDataFrame([], _PASSAGES_DDL).drop("words").limit(0)
    )
    for search_cls, length, next_length in _iter_searches(window, measure_longest):
        candidates = passages.filter(F.col("words").isNotNull()).drop("stop", "length")
        total_bytes = candidates.agg(F.sum(F.octet_length("words"))).first()[0]
        if not total_bytes:
            break
        # Use the largest blocks allowed: halving their size would quadruple the number of hash batches.
        results = search_cls(
            length, next_length, width=1 + total_bytes // block_bytes
        ).run(candidates)
        if search_cls is _DuplicateWindowSearch and not measure_longest:
            results = results.filter(F.col("stop").isNotNull())
        passages = workspace.replace(passages, results, "passages")
        if length >= window:
            level_findings = passages.filter(F.col("length").isNotNull()).drop("words")
            findings = findings.unionByName(
                workspace.materialize(level_findings, "level")
            )
    span = F.when(F.col("stop").isNotNull(), F.struct("start", "stop"))
    return (
        findings.groupBy(*KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.max("length").alias("length"),
        )
        .withColumn("spans", _merge_spans(F.col("spans")))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes they are sorted and none contains another."""
    first_spans = F.filter(
        spans, lambda s, i: (i == 0) | (F.get(spans, i - 1).stop < s.start)
    )
    last_spans = F.filter(
        spans, lambda s, i: F.ifnull(s.stop < F.get(spans, i + 1).start, F.lit(True))
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a.start.alias("start"), b.stop.alias("stop")),
    )


class _Search(ABC):
    """A duplicate search at one window ``length``, using ``width`` blocks and ``width`` buckets."""

    def __init__(self, length: int, next_length: int, width: int):
        self.length = length
        self.following = next_length
        self.width = width

    def run(self, passages: DataFrame) -> DataFrame:
        """Return this search's findings and the candidate passages for the next search."""
        block_id = F.pmod(F.xxhash64(*KEY_COLUMNS, "start"), F.lit(self.width))
        senders = passages.withColumn("block", block_id).groupBy("block")
        hash_batches = senders.applyInArrow(
            lambda table: self._send(table), _HASH_BATCH_DDL
        ).groupBy("bucket")
        matches = hash_batches.applyInArrow(
            lambda table: self._answer(table), _HASH_BATCH_DDL
        )
        blocks = passages.withColumn("block", block_id).groupBy("block")
        return blocks.cogroup(matches.groupBy("sender")).applyInArrow(
            lambda block, block_matches: self._conclude(block, block_matches),
            _PASSAGES_DDL,
        )

    @abstractmethod
    def _send(self, block: pa.Table) -> pa.Table:
        """Pack a block's distinct hashes into one batch per bucket."""

    @abstractmethod
    def _answer(self, hash_batches: pa.Table) -> pa.Table:
        """Return the entries in a bucket whose hash came from more than one block."""

    @abstractmethod
    def _conclude(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Compute a block's results from its passages and cross-block matches."""

    def _short_names(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a fingerprint per window: the bucket id in the high bits, a hash in the low 32."""
        hashes = fast_window_hashes(word_hashes, self.length)[starts]
        return hashes // np.uint64(2**32 // self.width + 1)

    def _buckets(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._short_names(word_hashes, starts) >> np.uint64(32)

    def _windows(
        self, block: pa.Table
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokenized words, word hashes, window starts and 64-bit window hashes."""
        words = TokenizedTexts(block["words"].to_pylist(), WHITESPACE_TRANSLATION)
        word_hashes = words.hashes()
        starts = words.window_starts(self.length)
        return (
            words,
            word_hashes,
            starts,
            window_hashes(word_hashes, self.length, seed=2)[starts],
        )

    def _parcels(
        self, block: pa.Table, buckets: np.ndarray, *payloads: np.ndarray
    ) -> pa.Table:
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        return _pack_hash_batches(
            block["block"][0].as_py(), *(array[order] for array in (buckets, *payloads))
        )

    def _runs(
        self, block: pa.Table, words: TokenizedTexts, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, document offset, first word index and word count per run of consecutive ``starts``."""
        rows = words.text_of(starts)
        run_starts = np.flatnonzero(
            is_run_start(starts - np.arange(len(starts)) + rows)
        )
        sizes = np.diff(run_starts, append=len(starts)) + self.length - 1
        rows = rows[run_starts]
        starts = starts[run_starts]
        return (
            rows,
            starts - words.firsts[rows] + block["start"].to_numpy()[rows],
            starts,
            sizes,
        )

    def _passed_on(
        self, block: pa.Table, words: TokenizedTexts, starts: np.ndarray
    ) -> pa.Table:
        """Return candidate passages: the runs of these windows long enough for the next level."""
        runs = self._runs(block, words, starts)
        rows, doc_offsets, word_starts, sizes = (
            array[runs[-1] >= self.following] for array in runs
        )
        passage_texts = list(
            map(words.stretch, word_starts.tolist(), (word_starts + sizes).tolist())
        )
        return _build_passages_table(
            block, rows, start=doc_offsets, words=passage_texts
        )

    def _reached(
        self, block: pa.Table, words: TokenizedTexts, starts: np.ndarray
    ) -> pa.Table:
        """Record the repeat length for these windows and emit candidates for the next level."""
        rows = np.flatnonzero(np.diff(np.searchsorted(starts, words.firsts)))
        lengths = _build_passages_table(
            block, rows, length=np.full(len(rows), self.length)
        )
        return pa.concat_tables([lengths, self._passed_on(block, words, starts)])


class _ShortWindowSearch(_Search):
    """Prunes candidates. Short fingerprints suffice because a collision only costs a later check."""

    def _send(self, block: pa.Table) -> pa.Table:
        fingerprints = distinct(self._names(block)[2])
        return _pack_hash_batches(
            block["block"][0].as_py(),
            fingerprints >> np.uint64(32),
            fingerprints.astype(np.uint32),
        )

    def _answer(self, hash_batches: pa.Table) -> pa.Table:
        return _filter_shared_hashes(hash_batches, np.uint32)

    def _conclude(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        words, starts, fingerprints = self._names(block)
        return self._passed_on(
            block,
            words,
            starts[_is_global_duplicate(fingerprints.astype(np.uint32), matches)],
        )

    def _names(self, block: pa.Table) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        words = TokenizedTexts(block["words"].to_pylist(), WHITESPACE_TRANSLATION)
        starts = words.window_starts(self.length)
        return words, starts, self._short_names(words.rough_hashes(), starts)


class _PositionalSearch(_Search):
    """Blocks send each hash's earliest position; buckets flag whether another block has an earlier one."""

    def _answer(self, hash_batches: pa.Table) -> pa.Table:
        senders, buckets, hashes, positions = _unpack_hash_batches(
            hash_batches, np.uint64, _POSITION_DTYPE
        )
        is_shared, has_earlier = _flag_duplicate_occurrences(hashes, positions)
        return _pack_hash_batches(
            senders[is_shared],
            buckets[is_shared],
            hashes[is_shared],
            has_earlier[is_shared],
        )

    def _judged(
        self, hashes: np.ndarray, positions: np.ndarray, matches: pa.Table
    ) -> tuple:
        """Return masks for entries that occur elsewhere in the corpus and for those that occur earlier."""
        _, _, shared_hashes, earlier_in_other_block = _unpack_hash_batches(
            matches, np.uint64
        )
        is_repeated, has_earlier = _flag_duplicate_occurrences(hashes, positions)
        has_earlier |= is_in(hashes, shared_hashes[earlier_in_other_block])
        return (
            is_repeated
            | has_earlier
            | is_in(hashes, shared_hashes[~earlier_in_other_block]),
            has_earlier,
        )


class _ExactDuplicateSearch(_PositionalSearch):
    """Deduplicates identical passages: all repeat at full length, and later copies are removed.

    Only the earliest copy remains a candidate, since it has each of their windows at an earlier position.
    """

    def _send(self, block: pa.Table) -> pa.Table:
        buckets, hashes, positions = self._names(block)
        first_indices = _first_index_per_hash(hashes, positions)
        return self._parcels(
            block,
            buckets[first_indices],
            hashes[first_indices],
            positions[first_indices],
        )

    def _conclude(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        is_repeated, has_earlier = self._judged(*self._names(block)[1:], matches)
        starts = block["start"].to_numpy()
        sizes = np.zeros(len(block), np.int64)
        sizes[is_repeated] = TokenizedTexts(
            block["words"].filter(is_repeated).to_pylist(), WHITESPACE_TRANSLATION
        ).counts
        rows = np.flatnonzero(sizes >= self.length)
        earliest_rows = np.flatnonzero(~has_earlier)
        stops = pa.array((starts + sizes)[rows], mask=~has_earlier[rows])
        lengths = self.length << np.log2(sizes[rows] // self.length).astype(np.int64)
        findings = _build_passages_table(
            block, rows, start=starts[rows], stop=stops, length=lengths
        )
        candidates = _build_passages_table(
            block,
            earliest_rows,
            start=starts[earliest_rows],
            words=block["words"].take(earliest_rows),
        )
        return pa.concat_tables([findings, candidates])

    def _names(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the bucket, an independent 64-bit hash and the corpus position of each passage."""
        digests = b"".join(map(xxhash.xxh3_128_digest, block["words"].to_pylist()))
        bucket_hashes, hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        return (
            bucket_hashes % np.uint64(self.width),
            hashes,
            _corpus_positions(block, np.arange(len(block)), 0),
        )


class _DuplicateWindowSearch(_PositionalSearch):
    """Finds repeated windows and, in the same exchange, flags those with an earlier occurrence."""

    def _send(self, block: pa.Table) -> pa.Table:
        words, word_hashes, starts, hashes = self._windows(block)
        positions = self._window_places(block, words, starts)
        first_indices = _first_index_per_hash(hashes, positions)
        buckets = self._buckets(word_hashes, starts[first_indices])
        return self._parcels(
            block, buckets, hashes[first_indices], positions[first_indices]
        )

    def _conclude(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        words, _, starts, hashes = self._windows(block)
        is_repeated, has_earlier = self._judged(
            hashes, self._window_places(block, words, starts), matches
        )
        rows, doc_offsets, _, sizes = self._runs(block, words, starts[has_earlier])
        lengths = np.full(len(rows), self.length)
        removed_spans = _build_passages_table(
            block, rows, start=doc_offsets, stop=doc_offsets + sizes, length=lengths
        )
        return pa.concat_tables(
            [removed_spans, self._reached(block, words, starts[is_repeated])]
        )

    def _window_places(
        self, block: pa.Table, words: TokenizedTexts, starts: np.ndarray
    ) -> np.ndarray:
        rows = words.text_of(starts)
        return _corpus_positions(block, rows, starts - words.firsts[rows])


class _LongWindowSearch(_Search):
    """Finds longer repeated windows. They remove no additional words, so positions are not shuffled."""

    def _send(self, block: pa.Table) -> pa.Table:
        _, word_hashes, starts, hashes = self._windows(block)
        order = np.argsort(hashes)
        unique_indices = order[is_run_start(hashes[order])]
        return self._parcels(
            block,
            self._buckets(word_hashes, starts[unique_indices]),
            hashes[unique_indices],
        )

    def _answer(self, hash_batches: pa.Table) -> pa.Table:
        return _filter_shared_hashes(hash_batches, np.uint64)

    def _conclude(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        words, _, starts, hashes = self._windows(block)
        return self._reached(
            block, words, starts[_is_global_duplicate(hashes, matches)]
        )


def _build_passages_table(block: pa.Table, rows: np.ndarray, **columns) -> pa.Table:
    """Build a passages table with the keys of the given ``rows``. Omitted columns are null."""
    nulls = {field.name: pa.nulls(len(rows), field.type) for field in _PASSAGES_SCHEMA}
    keys = {name: block[name].take(rows) for name in KEY_COLUMNS}
    return pa.table(nulls | keys | columns, schema=_PASSAGES_SCHEMA)


def _corpus_positions(
    block: pa.Table, rows: np.ndarray, offsets: np.ndarray | int
) -> np.ndarray:
    """Convert word ``offsets`` within the given ``rows`` to (doc_id, start) corpus positions."""
    positions = np.empty(len(rows), _POSITION_DTYPE)
    positions["doc_id"] = block["doc_id"].fill_null(2**63 - 1).to_numpy()[rows]
    positions["start"] = block["start"].to_numpy()[rows] + offsets
    return positions


def _pack_hash_batches(
    senders: np.ndarray | int,
    buckets: np.ndarray,
    hashes: np.ndarray,
    metadata: np.ndarray = None,
) -> pa.Table:
    """Pack each run of entries with the same sender and bucket into one batch row."""
    senders = np.broadcast_to(senders, buckets.shape)
    run_starts = np.flatnonzero(is_run_start(senders) | is_run_start(buckets))

    def to_binary_array(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.repeat(b"", len(run_starts))
        offsets = (np.append(run_starts, len(values)) * values.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)

    columns = [
        senders[run_starts],
        buckets[run_starts].astype(np.int64),
        to_binary_array(hashes),
        to_binary_array(metadata),
    ]
    return pa.table(columns, schema=_HASH_BATCH_SCHEMA)


def _unpack_hash_batches(
    hash_batches: pa.Table, hash_type: type, metadata_type: np.dtype | type = bool
) -> tuple[np.ndarray, ...]:
    """Unpack hash batches into per-entry sender, bucket, hash and metadata arrays."""
    hashes = hash_batches["hashes"].to_pylist()
    metadata = hash_batches["notes"].to_pylist()
    counts = np.fromiter(map(len, hashes), np.int64) // np.dtype(hash_type).itemsize
    return (
        np.repeat(hash_batches["sender"].to_numpy(), counts),
        np.repeat(hash_batches["bucket"].to_numpy(), counts),
        np.frombuffer(b"".join(hashes), hash_type),
        np.frombuffer(b"".join(metadata), metadata_type),
    )


def _filter_shared_hashes(hash_batches: pa.Table, hash_type: type) -> pa.Table:
    """Keep only the hashes that appear in more than one batch."""
    senders, buckets, hashes, _ = _unpack_hash_batches(hash_batches, hash_type)
    shared_indices = np.flatnonzero(_is_duplicate(hashes))
    return _pack_hash_batches(
        senders[shared_indices], buckets[shared_indices], hashes[shared_indices]
    )


def _is_global_duplicate(hashes: np.ndarray, matches: pa.Table) -> np.ndarray:
    """Return a mask of the hashes that are duplicated within this block or in another block."""
    shared_hashes = _unpack_hash_batches(matches, hashes.dtype.type)[2]
    return _is_duplicate(np.concatenate([hashes, shared_hashes]))[: len(hashes)]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    if values.dtype == np.uint32:
        # Sorting the values with their indices packed into the low bits is much faster than ``argsort``.
        pairs = np.empty((len(values), 2), "<u4")
        order, sorted_values = pairs.T
        order[:], sorted_values[:] = np.arange(len(values), dtype=np.uint32), values
        pairs.ravel().view("<u8").sort()
    else:
        order = np.argsort(values)
        sorted_values = values[order]
    repeat_indices = np.flatnonzero(~is_run_start(sorted_values))
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[repeat_indices]] = is_repeated[order[repeat_indices - 1]] = True
    return is_repeated


def _find_earliest_occurrences(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each hash's earliest entries, in hash order, and whether the hash repeats."""
    order = np.argsort(hashes)
    is_group_start = is_run_start(hashes[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = np.ones(len(hashes), bool)
    for field in positions.dtype.names:
        values = np.where(
            is_earliest, positions[field][order], np.iinfo(positions.dtype[field]).max
        )
        is_earliest &= values == np.minimum.reduceat(values, group_starts)[group_ids]
    return (
        order[is_earliest],
        (np.diff(group_starts, append=len(hashes)) > 1)[group_ids[is_earliest]],
    )


def _first_index_per_hash(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return one index per distinct hash, pointing to its earliest occurrence."""
    earliest, _ = _find_earliest_occurrences(hashes, positions)
    return earliest[is_run_start(hashes[earliest])]


def _flag_duplicate_occurrences(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for entries whose hash is repeated and for those with an earlier occurrence."""
    earliest, is_shared = _find_earliest_occurrences(hashes, positions)
    is_repeated, has_earlier = np.ones((2, len(hashes)), bool)
    is_repeated[earliest], has_earlier[earliest] = is_shared, False
    return is_repeated, has_earlier


def _cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(_cut_spans, texts.to_pylist(), spans.to_pylist()), pa.binary())


def _cut_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    """Remove each span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    if not spans:
        return None
    words = TokenizedTexts([text], WHITESPACE_TRANSLATION)
    offsets = np.append(words.starts - words.text_starts[0], len(text))
    boundaries = [
        0,
        *(offsets[span[field]] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[0::2], boundaries[1::2])
    )
    return cleaned_text.rstrip() if boundaries[-2] == len(text) else cleaned_text
