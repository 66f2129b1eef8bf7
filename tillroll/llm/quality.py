"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule votes *good* or *poor* when its metric is conclusive and abstains otherwise. No labels are
needed: expectation-maximisation estimates each rule's accuracy on good and poor documents from the
agreement between rules (Dawid and Skene, 1979). Documents are filtered on their posterior
probability rather than on passing every rule, so one unreliable rule cannot reject a document.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import KEY_COLUMNS, WORD_PATTERN, select_key_and_text, words
from tillroll.scratch import materialize

GOOD, ABSTAIN, POOR = 1, 0, -1

MIN_WORDS = 50

# The model is fitted on counts of distinct vote patterns, of which there are at most 3**rules.
_MAX_RULES = 12

# Priors and their weight as a pseudo-count of documents. They assume that rules rarely reject a
# good document and that each rule detects only some kinds of poor documents.
_PRIOR_ACCURACY = {GOOD: 0.98, POOR: 0.5}
_PRIOR_GOOD_RATE = 0.8
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on document metrics. Abstains if neither holds."""

    name: str
    good: str
    poor: str

    def vote(self) -> Column:
        """Return the rule's vote. Every rule abstains on a text with no words."""
        return (
            F.when(F.col("n_words") == 0, ABSTAIN)
            .when(F.expr(self.poor), POOR)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


def _make_rule(
    name: str, metric: str, good_condition: str, poor_condition: str
) -> Rule:
    return Rule(name, f"{metric} {good_condition}", f"{metric} {poor_condition}")


# Heuristics for web text of the kind described by Raffel et al. (2020) and Rae et al. (2021).
RULES = (
    _make_rule("length", "n_words", "between 100 and 100000", f"< {MIN_WORDS}"),
    _make_rule(
        "word_length",
        "word_chars / n_words",
        "between 3.5 and 7",
        "not between 3 and 10",
    ),
    _make_rule("symbols", "n_symbols / n_words", "<= 0.02", "> 0.1"),
    _make_rule("letters", "n_non_letters / word_chars", "<= 0.1", "> 0.3"),
    _make_rule("letterless_words", "n_letterless_words / n_words", "<= 0.1", "> 0.2"),
    _make_rule("capitals", "n_capitals / word_chars", "<= 0.1", "> 0.3"),
    _make_rule("repeated_lines", "n_dup_lines / n_lines", "<= 0.1", "> 0.3"),
    _make_rule("repeated_phrases", "n_repeat_words / n_words", "<= 0.2", "> 0.5"),
    _make_rule("line_ends", "n_closed_lines / n_lines", ">= 0.95", "< 0.3"),
    _make_rule(
        "sentences",
        "n_sentences / n_words",
        "between 0.025 and 0.2",
        "not between 0.01 and 0.4",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracies: Mapping[int, Sequence[float]]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's contribution to the log odds that a document is good."""
        good_acc = self.accuracies[GOOD][rule_index]
        poor_acc = self.accuracies[POOR][rule_index]
        # Ignore a rule that is no better than chance rather than inverting its votes.
        if vote == ABSTAIN or good_acc + poor_acc <= 1:
            return 0.0
        return math.log(
            good_acc / (1 - poor_acc) if vote == GOOD else (1 - good_acc) / poor_acc
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        evidence = sum(
            self.evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-evidence))

    def posterior_of(self, votes: Column) -> Column:
        """Compute ``posterior`` for a column of vote arrays."""
        evidence = sum(
            F.get(
                F.lit(
                    [self.evidence(rule_index, vote) for vote in (POOR, ABSTAIN, GOOD)]
                ),
                vote + 1,
            )
            for rule_index, vote in enumerate(
                votes[i] for i in range(len(self.accuracies[GOOD]))
            )
        )
        return 1 / (1 + (1 / self.good_share - 1) * F.exp(-evidence))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each input row's key, quality metrics, rule ``votes`` and filter decision.

    - ``p_good``: the posterior probability of good quality. The model is fitted on all rows except
      ``base_failed`` ones, which would bias it towards equating poor with short.
    - ``base_failed``: fewer than 50 words, or more than half of the words in repeated trigrams.
    - ``kept``: not ``base_failed``, and ``p_good`` is at least ``min_probability``.

    Null or blank text has all-zero metrics, gets no votes and fails. Rows are scored individually,
    so ids may be null, and duplicate rows get identical results and each count once in the fit.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"between 1 and {_MAX_RULES} rules can vote, not {len(rules)}")
    votes_df = materialize(
        compute_quality_metrics(docs), "quality-measures"
    ).withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    count_rows = votes_df.filter(~base_failed).groupBy("votes").count().collect()
    pattern_counts = {tuple(votes): count for votes, count in count_rows}
    p_good = fit_label_model(pattern_counts, len(rules)).posterior_of(F.col("votes"))
    is_kept = ~base_failed & (p_good >= min_probability)
    return votes_df.withColumns(
        {"p_good": p_good, "base_failed": base_failed, "kept": is_kept}
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 200
) -> LabelModel:
    """Fit a label model by expectation-maximisation on document counts per vote pattern."""
    patterns = sorted(pattern_counts)
    prior_accuracies = {
        label: [accuracy] * n_rules for label, accuracy in _PRIOR_ACCURACY.items()
    }
    model, prev_posteriors = LabelModel(_PRIOR_GOOD_RATE, prior_accuracies), None
    for _ in range(max_steps):
        posteriors = [model.posterior(votes) for votes in patterns]
        if (
            prev_posteriors is not None
            and math.dist(posteriors, prev_posteriors) < 1e-9
        ):
            break
        good_counts = {
            votes: pattern_counts[votes] * p for votes, p in zip(patterns, posteriors)
        }
        poor_counts = {
            votes: pattern_counts[votes] - good_counts[votes] for votes in patterns
        }
        good_rate = _smoothed_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), _PRIOR_GOOD_RATE
        )
        accuracies = {
            label: [
                _estimate_accuracy(expected_counts, i, label) for i in range(n_rules)
            ]
            for label, expected_counts in ((GOOD, good_counts), (POOR, poor_counts))
        }
        model, prev_posteriors = LabelModel(good_rate, accuracies), posteriors
    return model


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's key and the metrics available to rules, computed over the full text.

    - Characters: ``word_chars`` (code points in words), which includes ``n_symbols``,
      ``n_non_letters`` and ``n_capitals``.
    - Words: ``n_words``, ``n_letterless_words`` and ``n_repeat_words`` (in repeated trigrams).
    - Sentences: ``n_sentences``.
    - Lines: ``n_lines`` (containing a word), which includes ``n_dup_lines`` (duplicating an earlier
      line) and ``n_closed_lines`` (ending in terminal punctuation).
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("outline", F.lit(pattern))

    sentence_end = r"""[.!?…。！？]["'”’»)]*+"""
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("phrases")),
        "n_lines": F.size("lines"),
        "n_closed_lines": count_matches(rf"{sentence_end}[^\S\n]*+(?![^\n])"),
        "n_sentences": count_matches(rf"{sentence_end}(?!\S)"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
        "n_letterless_words": count_matches(r"(?<!\S)[^\p{L}\s]++(?!\S)"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Collapse lower-case word runs to one letter: match counts are the same with far less to scan.
    collapsed_text = F.regexp_replace("text", r"\p{Ll}[\p{Ll} ]*\p{Ll}", "a")
    return (
        select_key_and_text(docs)
        .fillna({"text": ""})
        .withColumns(
            {"words": words("text"), "lines": lines, "outline": collapsed_text}
        )
        .withColumn("tags", _packed_trigram_hashes(F.col("words")))
        .withColumn(
            "phrases", _candidate_duplicate_trigrams(F.col("words"), F.col("tags"))
        )
        .select(
            *KEY_COLUMNS,
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
    )


def _trigram_at(words: Column, pos: Column) -> list[Column]:
    """Return the three words starting at ``pos``. Out-of-range words are null and never match."""
    return [F.get(words, pos), F.get(words, pos + 1), F.get(words, pos + 2)]


def _packed_trigram_hashes(words: Column) -> Column:
    """Return sorted longs packing each trigram's hash (high bits) and position (low bits).

    Longs sort faster than strings.
    """
    packed_hashes = F.transform(
        words,
        lambda _, pos: F.shiftleft(F.xxhash64(*_trigram_at(words, pos)), 32) + pos,
    )
    return F.sort_array(packed_hashes)


def _candidate_duplicate_trigrams(words: Column, packed_hashes: Column) -> Column:
    """Return trigrams with a non-unique hash as structs of words and position, sorted by words."""

    def has_same_hash(packed: Column, index: Column) -> Column:
        return F.shiftright(packed.bitwiseXOR(F.get(packed_hashes, index)), 32) == 0

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        word_fields = (
            word.alias(name) for word, name in zip(_trigram_at(words, pos), "abc")
        )
        return F.struct(*word_fields, pos.alias("at"))

    candidates = F.filter(
        packed_hashes, lambda x, i: has_same_hash(x, i - 1) | has_same_hash(x, i + 1)
    )
    return F.sort_array(F.transform(candidates, unpack_trigram))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    """Count the word positions covered by exact duplicates in a sorted array of trigrams."""

    def matches_at(trigram: Column, index: Column) -> Column:
        other = F.get(trigrams, index)
        return (trigram.c == other.c) & (trigram.b == other.b) & (trigram.a == other.a)

    repeated = F.filter(
        trigrams, lambda t, i: matches_at(t, i - 1) | matches_at(t, i + 1)
    )
    positions = F.flatten(
        F.transform(repeated, lambda t: F.array(t.at, t.at + 1, t.at + 2))
    )
    return F.size(F.array_distinct(positions))


def _estimate_accuracy(
    pattern_counts: Mapping[tuple[int, ...], float], rule_index: int, label: int
) -> float:
    correct = sum(
        count for votes, count in pattern_counts.items() if votes[rule_index] == label
    )
    incorrect = sum(
        count for votes, count in pattern_counts.items() if votes[rule_index] == -label
    )
    return _smoothed_rate(correct, correct + incorrect, _PRIOR_ACCURACY[label])


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)
