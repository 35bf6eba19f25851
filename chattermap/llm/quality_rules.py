"""Weakly supervised quality scoring with heuristic rules, using only built-in Spark functions.

Each rule votes that a document is good or bad, or abstains. Expectation-maximisation estimates
each rule's accuracy on good and bad documents from the agreement between votes, without labels
(Dawid and Skene, 1979). A document is then scored by its posterior probability of being good, so
failing a single unreliable rule does not filter it out.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.llm.columns import WHITE_SPACE, WORD_PATTERN, let, null_to_empty
from chattermap.plans.checkpoints import checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Limits the vote patterns collected to the driver, of which there are at most 3 ** n_rules.
MAX_RULES = 12
_PLAIN_WORD = r"""["(]?+\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[")]?+[.,;:!?…]?+"""
_TERMINAL_PUNCTUATION = '.!?…。"”»'
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9
# Priors and their weight as a pseudo-count of documents. They tell EM which class is the good one
# and keep it stable on a corpus that is small or has no bad documents.
_PRIOR_GOOD = 0.85
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class Rule:
    """Good and bad SQL predicates on ``text_statistics`` columns; abstains if neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """The rule's vote. It abstains on a text without words."""
        return (
            F.when(F.col("n_words") == 0, ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


def _make_ratio_rule(
    name: str, count: str, total: str, good_max: float, bad_above: float
) -> Rule:
    return Rule(
        name, f"{count} <= {good_max} * {total}", f"{count} > {bad_above} * {total}"
    )


RULES = (
    _make_ratio_rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    _make_ratio_rule("non_letters", "word_chars - n_letters", "word_chars", 0.15, 0.25),
    _make_ratio_rule("capitals", "n_capitals", "n_letters", 0.15, 0.5),
    _make_ratio_rule("letterless_words", "n_letterless_words", "n_words", 0.1, 0.2),
    _make_ratio_rule("odd_words", "n_odd_words", "n_words", 0.15, 0.35),
    _make_ratio_rule("punctuation_runs", "n_punctuation_runs", "n_words", 0.02, 0.1),
    _make_ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    _make_ratio_rule(
        "unfinished_lines", "n_lines - n_finished_lines", "n_lines", 0.2, 0.5
    ),
    _make_ratio_rule("repeated_words", "n_repeat_words", "n_words", 0.05, 0.3),
    Rule(
        "word_length",
        good="word_chars BETWEEN 3 * n_words AND 8 * n_words",
        bad="word_chars NOT BETWEEN 2 * n_words AND 10 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def weights(self) -> list[dict[int, float]]:
        """Per-rule mapping from vote to its contribution to the log odds of being good."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.on_good, self.on_bad)
        ]


def score_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``text_statistics`` plus ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with fewer than 20 words or over 30% of their words in repeated
    windows. These are never kept. Other texts are kept if ``quality``, the posterior probability of
    being good, is at least ``min_probability``. Rule accuracies are estimated from all rows.

    A null text is treated as empty: all counts are 0, all rules abstain and it is not kept. Long
    texts are not truncated. Every row is counted and returned, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    stats = checkpoint(text_statistics(docs))
    with_votes = stats.withColumn("votes", F.array(*(rule.vote for rule in rules)))
    pattern_counts = {
        tuple(votes): n for votes, n in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    log_odds = F.lit(model.prior_log_odds)
    for i, weights in enumerate(model.weights):
        log_odds += F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
            F.col("votes")[i] - BAD
        ]
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    quality = 1 / (1 + F.exp(-log_odds))
    scored = with_votes.withColumns(
        {"quality": quality, "base_failed": F.expr(failed_sql)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation on document counts per vote pattern."""
    model = LabelModel(
        _PRIOR_GOOD, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_ITERATIONS):
        weights, good, bad = model.weights, {}, {}
        for votes, n in sorted(pattern_counts.items()):
            log_odds = model.prior_log_odds + sum(
                w[vote] for w, vote in zip(weights, votes)
            )
            good[votes] = n / (1 + math.exp(-log_odds))
            bad[votes] = n - good[votes]
        prev_params = (model.good_share, *model.on_good, *model.on_bad)
        model = LabelModel(
            _smoothed_ratio(
                sum(good.values()), sum(pattern_counts.values()), _PRIOR_GOOD
            ),
            tuple(
                _estimate_accuracy(good, rule, GOOD, _PRIOR_ON_GOOD)
                for rule in range(n_rules)
            ),
            tuple(
                _estimate_accuracy(bad, rule, BAD, _PRIOR_ON_BAD)
                for rule in range(n_rules)
            ),
        )
        if (
            math.dist(prev_params, (model.good_share, *model.on_good, *model.on_bad))
            < _TOLERANCE
        ):
            break
    return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts used by the rules.

    Words are separated by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines equal to an earlier one, and ``n_repeat_words`` counts words in any eight-word window that
    occurs more than once in the text. An "odd" word is anything but a plain word: letters with no
    capital after the first, plus optional light punctuation. Most counts only need to scan the odd
    words, which are rare.
    """
    text, words, lines, odd_words = map(F.col, ("text", "words", "lines", "odd"))
    tokenized = docs.select("doc_id", null_to_empty("text").alias("text")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: _last_char(line) != ""),
            "odd": F.regexp_replace(
                text, rf"(?<!\S)(?:{_PLAIN_WORD}(?:\s++|\z))++", ""
            ),
        }
    )

    def count_chars_excluding(pattern: str, column: Column) -> Column:
        return F.length(F.regexp_replace(column, f"{pattern}+", ""))

    finished_lines = F.filter(
        lines, lambda line: _last_char(line).isin(*_TERMINAL_PUNCTUATION)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars_excluding("[^#*$%&|<>]", odd_words),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(finished_lines),
        "n_odd_words": F.regexp_count(odd_words, F.lit(WORD_PATTERN)),
        "n_letters": count_chars_excluding(r"\P{L}", text),
        "n_capitals": count_chars_excluding(r"\P{Lu}", text),
        "n_letterless_words": F.regexp_count(
            odd_words, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
        ),
        "n_punctuation_runs": F.regexp_count(odd_words, F.lit(r"(\p{Punct})\1++")),
    }
    return tokenized.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _last_char(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no repeats, so windows are compared only when their hashes contain duplicates.
    """

    def make_window(start: Column) -> Column:
        joined = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(joined.alias("words"), start.alias("start"))

    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    ordered = F.sort_array(F.transform(F.sequence(F.lit(1), n_windows), make_window))
    n_covered = let(
        F.sort_array(let(ordered, _repeated_window_starts)), _count_covered_words
    )
    all_distinct = F.size(F.array_distinct(_window_hashes(words))) == F.size(words)
    return F.when((n_windows < 2) | all_distinct, 0).otherwise(n_covered)


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by repeatedly doubling the hashed span."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        def combine(values: Column) -> Column:
            return F.transform(
                values, lambda x, i: F.xxhash64(x, F.get(values, i + step))
            )

        return let(hashes, combine)

    hashes, width = words, 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        hashes, width = extend_hashes(hashes, step), width + step
    return hashes


def _repeated_window_starts(ordered: Column) -> Column:
    def matches_adjacent(window: Column, i: Column) -> Column:
        return window["words"].isin(
            F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
        )

    return F.filter(ordered, matches_adjacent)["start"]


def _count_covered_words(starts: Column) -> Column:
    sizes = F.transform(
        starts, lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(WINDOW_WORDS))
    )
    return F.aggregate(sizes, F.lit(0), lambda acc, x: acc + x)


def _estimate_accuracy(
    counts: Mapping[tuple, float], rule: int, label: int, prior: float
) -> float:
    n_votes = sum(n for votes, n in counts.items() if votes[rule] != ABSTAIN)
    return _smoothed_ratio(
        sum(n for votes, n in counts.items() if votes[rule] == label), n_votes, prior
    )


def _smoothed_ratio(count: float, total: float, prior: float) -> float:
    return (count + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)
