"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Totals are additive, so changes never require a corpus scan: an insert adds a document's counts, a
delete subtracts them, and an update does both. Each batch of deltas is aggregated and stored under
its batch id, so the cost of a commit is proportional to the size of the batch.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.sources.tables import AppendTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_ROLLUP_SCHEMA = StructType(
    [StructField(name, StringType()) for name in GROUP_COLUMNS]
    + [StructField(name, LongType()) for name in METRIC_COLUMNS]
)

# Pre-tokenization pattern that GPT-2-style byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, defined by a version name and the contents of a rank file."""

    version: str
    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, version: str, directory: str | None = None) -> "Tokenizer":
        """Load ``<version>.tiktoken`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken")
        return cls(version, path.read_bytes())

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text; 0 for null. Special tokens are treated as plain text."""

        def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lines = map(bytes.split, self.rank_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encode = tiktoken.Encoding(
                self.version,
                pat_str=self.pattern,
                mergeable_ranks=ranks,
                special_tokens={},
            ).encode_ordinary
            for texts in batches:
                yield pa.array(
                    (len(encode(text.as_py() or "")) for text in texts), pa.int64()
                )

        return F.arrow_udf(count_batch_tokens, "long")(F.make_valid_utf8(text))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes`` per row.

    Null and empty texts count as 0, other nulls are preserved, and extra columns are ignored.
    """
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        tokenizer.count("text").alias("n_tokens"),
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents from ``count_tokens`` output."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from their last committed counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new ones. A document may also change groups."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


class TokenCountStore:
    """A single-writer store of token totals that applies each numbered delta batch exactly once."""

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 16):
        self._deltas = AppendTable(spark, f"{path}/deltas", _ROLLUP_SCHEMA)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", _ROLLUP_SCHEMA)
        self._snapshot_every = snapshot_every

    def commit(self, batch_id: int, deltas: DataFrame) -> bool:
        """Commit insert, delete and update deltas as one batch; return whether the batch was new.

        Commits are atomic and idempotent, so they can be retried after any failure. Reusing a batch
        id with different deltas, or passing a new id below the latest, raises ``ValueError``. Rows
        are not deduplicated, null counts are treated as 0, and an empty batch only records its id.
        """
        committed_ids = self._deltas.batches()
        if batch_id in committed_ids:
            self._require_same(batch_id, deltas)
            return False
        if batch_id <= max(committed_ids, default=-1):
            raise ValueError(
                f"batch {batch_id} is out of order: numbers start at 0 or more and rise"
            )
        self._deltas.append(_aggregate_deltas(deltas), batch_id)
        if (
            len(self._deltas.batches(after=self._snapshots.last_batch()))
            >= self._snapshot_every
        ):
            self._snapshots.append(self.totals(), batch_id)
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per group at batch ``as_of`` (default: latest).

        A null source or language forms its own group. Groups whose totals are all zero are omitted.
        """
        as_of = self._deltas.last_batch() if as_of is None else as_of
        snapshot_ids = [
            batch_id for batch_id in self._snapshots.batches() if batch_id <= as_of
        ][-1:]
        delta_ids = [
            batch_id
            for batch_id in self._deltas.batches(*snapshot_ids)
            if batch_id <= as_of
        ]
        stored = self._snapshots.read_batches(snapshot_ids).unionByName(
            self._deltas.read_batches(delta_ids)
        )
        return _aggregate_deltas(stored)

    def _require_same(self, batch_id: int, deltas: DataFrame) -> None:
        stored = self._deltas.read_batches([batch_id])
        negated = stored.select(
            *GROUP_COLUMNS, *((-F.col(name)).alias(name) for name in METRIC_COLUMNS)
        )
        if not _aggregate_deltas(
            negated.unionByName(deltas.select(negated.columns))
        ).isEmpty():
            raise ValueError(f"batch {batch_id} was committed with other changes")


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    signed_metrics = [
        (sign * F.zeroifnull(name)).cast("long").alias(name)
        for name in METRIC_COLUMNS[1:]
    ]
    return counts.select(
        *GROUP_COLUMNS, F.lit(sign).cast("long").alias("n_docs"), *signed_metrics
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
    return totals.filter(" or ".join(f"{name} != 0" for name in METRIC_COLUMNS))
