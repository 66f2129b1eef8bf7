"""Toxicity scoring with a factorization machine over hashed terms.

A linear model has one weight per term, so it cannot learn that an insult is harmless in one context
but abusive alongside an identity term. A factorization machine also models pairwise interactions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    NORMALIZING_TRANSLATION,
    TokenizedTexts,
    is_run_start,
    distinct,
    splitmix64_finalize,
    iter_text_chunks,
)
from tillroll.llm.documents import KEY_COLUMNS, select_key_and_text, only
from tillroll.llm.factorization import (
    FactorizationMachine,
    TermSets,
    TrainingConfig,
    fit,
)
from tillroll.operators.joins import join_lookup
from tillroll.scratch import materialize

# Size of the feature space. Feature hashing avoids building a corpus vocabulary.
N_TERMS = 2**22

# Prefix stems let the inflections of a word, including unseen ones, share learned weights.
_STEM_BYTES = range(4, 8)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_text_bytes: int = 2**25,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a factorization machine on the documents with a ``toxic`` label (0 or 1) in ``labels``.

    Uses a hash-based sample of at most ``max_documents`` full texts totaling at most
    ``max_text_bytes``, or a single text if the first exceeds that limit. Hashed terms are collected
    to the driver, never raw text. Null labels, null ids and extra columns are ignored. Duplicate texts
    count once, with their mean label. With no labeled documents, the model classifies nothing as toxic.
    """
    targets = labels.groupBy("doc_id").agg(F.avg("toxic").alias("label")).dropna()
    text_sizes = select_key_and_text(docs).select(
        *KEY_COLUMNS, F.zeroifnull(F.octet_length("text")).alias("n_bytes")
    )
    candidates = (
        join_lookup(text_sizes, targets, "doc_id", how="inner")
        .groupBy("text_key", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
        .orderBy("text_key")
        .limit(max_documents)
        .toArrow()
    )
    n_within_budget = np.searchsorted(
        np.cumsum(candidates["n_bytes"].to_numpy()), max_text_bytes, side="right"
    )
    sample = materialize(
        docs.sparkSession.createDataFrame(candidates[: max(n_within_budget, 1)]),
        "sample",
    )
    features = only(select_key_and_text(docs), sample).select(
        *KEY_COLUMNS, hashed_terms("text").alias("terms")
    )
    examples = (
        features.distinct()
        .join(sample, list(KEY_COLUMNS))
        .toArrow()
        .sort_by("text_key")
    )
    terms = examples["terms"].combine_chunks()
    term_sets = TermSets(terms.flatten().to_numpy(), terms.value_lengths().to_numpy())
    return fit(term_sets, examples["label"].to_numpy(), training)


def predict_toxicity(text: Column | str, model: FactorizationMachine) -> Column:
    """Predict the probability that the full text is toxic. Null and empty texts use only the bias."""

    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores = (
            model.probabilities(_build_term_sets(chunk))
            for chunk in iter_text_chunks(texts)
        )
        return pa.array(np.concatenate(list(chunk_scores)))

    return F.arrow_udf(score_batch, "double")(text)


def hashed_terms(text: Column | str) -> Column:
    """Return the distinct feature ids of a text's ASCII-lowercased words, stems and shared stems."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        feature_ids, sizes = map(
            np.concatenate, zip(*map(_build_term_sets, iter_text_chunks(texts)))
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *sizes], dtype=np.int32), feature_ids
        )

    return F.arrow_udf(hash_batch, "array<int>")(text)


def _build_term_sets(texts: list[bytes]) -> TermSets:
    words = TokenizedTexts(texts, NORMALIZING_TRANSLATION)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    word_hashes = words.hashes()
    unique_indices = np.unique(
        word_hashes ^ splitmix64_finalize(rows.astype(np.uint64)), return_index=True
    )[1]
    term_rows = [rows[unique_indices]]
    term_hashes = [word_hashes[unique_indices]]
    for stem_bytes in _STEM_BYTES:
        stemmable_indices = unique_indices[
            words.ends[unique_indices] - words.starts[unique_indices] > stem_bytes
        ]
        term_rows.append(rows[stemmable_indices])
        term_hashes.append(
            splitmix64_finalize(words.hashes(first_bytes=stem_bytes)[stemmable_indices])
        )
    feature_ids = (np.concatenate(term_hashes) % np.uint64(N_TERMS)).astype(np.int64)
    row_term_keys = np.sort(np.concatenate(term_rows) * N_TERMS + feature_ids)
    # A single word may match a stem by chance, so a stem shared by several words gets its own feature.
    shared_stem_keys = row_term_keys[~is_run_start(row_term_keys)] ^ (N_TERMS // 2)
    row_term_keys = distinct(np.concatenate([row_term_keys, shared_stem_keys]))
    sizes = np.bincount(row_term_keys // N_TERMS, minlength=len(texts))
    return TermSets((row_term_keys % N_TERMS).astype(np.int32), sizes)
