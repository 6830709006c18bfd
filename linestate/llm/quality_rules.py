"""Weakly supervised quality filtering using only Spark built-in functions.

Each rule votes good, votes bad, or abstains. Expectation-maximisation estimates each rule's
accuracy from the agreement between rules, without labels (Dawid and Skene, 1979). Documents are
filtered on their probability of being good, so a single unreliable rule cannot reject one.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.llm.texts import sanitize_text
from linestate.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule has three possible votes, so this caps the vote pattern table at 177,147 rows.
MAX_RULES = 11

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Common English, German, French and Spanish stop words.
STOP_WORDS = (
    "the be to of and that have with a in is "
    "der die das und den von zu mit ist "
    "le la les de des et un une est "
    "el los las y en que por con"
).split()


class Rule(NamedTuple):
    """A pair of SQL predicates over ``text_statistics``. The rule abstains if neither matches."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        vote = F.when(F.expr(self.bad_if), BAD).when(F.expr(self.good_if), GOOD)
        return vote.otherwise(ABSTAIN).alias(self.name)


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "duplicate_lines",
        "n_lines >= 5 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repetition", "n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.4 * n_words"
    ),
    Rule(
        "variety",
        "n_distinct_words > 0.4 * n_words",
        "n_distinct_words < 0.15 * n_words",
    ),
    Rule(
        "shouting", "n_capital_runs < 0.05 * n_words", "n_capital_runs > 0.3 * n_words"
    ),
    Rule(
        "stop_words",
        "n_stop_words > 0.1 * n_words",
        "n_stop_words + 1 < 0.04 * n_words",
    ),
    Rule(
        "plain_words", "n_plain_words > 0.8 * n_words", "n_plain_words < 0.6 * n_words"
    ),
    Rule(
        "word_length",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _filter_repeated_keys(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def is_repeated(item: Column, index: Column) -> Column:
        prev_item = F.get(sorted_items, index - 1)
        next_item = F.get(sorted_items, index + 1)
        return (key(item) == key(prev_item)) | (key(item) == key(next_item))

    return F.filter(sorted_items, is_repeated)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is encoded as a long (hash in the high bits, position in the low bits) and sorted
    to find candidate duplicates. Only those are then sorted and compared as text, so hash
    collisions do not affect the result.
    """
    position_mask = 2**31 - 1

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def encode_key(_: Column, start: Column) -> Column:
        return (
            F.xxhash64(*get_trigram(start)).bitwiseAND(~position_mask).bitwiseOR(start)
        )

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    candidates = _let(
        F.sort_array(F.transform(words, encode_key)),
        lambda keys: _filter_repeated_keys(keys, lambda key: F.shiftright(key, 31)),
    )
    repeated = _let(
        F.sort_array(F.transform(candidates, decode_key)),
        lambda trigrams: _filter_repeated_keys(trigrams, lambda item: item["text"]),
    )
    positions = F.transform(
        repeated, lambda item: F.array(*[item["start"] + i for i in range(3)])
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules, all 0 for null or empty ``text``.

    Words are delimited by ASCII whitespace, and blank lines are not counted. Each count is
    computed per row in O(n log n) time, so no shuffle is needed.
    """
    text = F.col("text")
    tokenized = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        text,
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    words, lines = F.col("words"), F.col("lines")
    non_plain_word_pattern = r"(?<!\S)(?![\p{L}\p{M}'’-]++[.,;:!?]?(?!\S))\S++"
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capital_runs": F.regexp_count(text, F.lit("[A-Z]{2,}")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_plain_words": F.size(words)
        - F.regexp_count(text, F.lit(non_plain_word_pattern)),
    }
    return tokenized.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


class LabelModel(NamedTuple):
    """Prior probability of a good document, and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> list[dict[int, float]]:
        """Return each vote's contribution to the log odds of a good document, per rule."""
        return [
            {
                GOOD: math.log(tpr / (1 - tnr)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - tpr) / tnr),
            }
            for tpr, tnr in zip(self.right_on_good, self.right_on_bad)
        ]


def _estimate_accuracies(
    pattern_counts: Mapping[tuple[int, ...], float], label: int, rules: int
) -> list[float]:
    """Estimate each rule's accuracy on class ``label``, with a prior of 4 correct votes in 5."""
    correct_votes = [4.0] * rules
    total_votes = [5.0] * rules
    for votes, count in pattern_counts.items():
        for rule_idx, vote in enumerate(votes):
            correct_votes[rule_idx] += count * (vote == label)
            total_votes[rule_idx] += count * (vote != ABSTAIN)
    return [correct / total for correct, total in zip(correct_votes, total_votes)]


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rules: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    model = LabelModel(0.8, _estimate_accuracies({}, GOOD, rules), [0.5] * rules)
    for _ in range(max_iter):
        prior, weights, good_counts = model.prior_log_odds(), model.vote_weights(), {}
        for votes, count in pattern_counts.items():
            log_odds = prior + sum(weight[vote] for weight, vote in zip(weights, votes))
            good_counts[votes] = count / (1 + math.exp(-log_odds))
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        good_share = (sum(good_counts.values()) + 4) / (
            sum(pattern_counts.values()) + 5
        )
        prev_params = [model.good_share, *model.right_on_good, *model.right_on_bad]
        model = LabelModel(
            good_share,
            _estimate_accuracies(good_counts, GOOD, rules),
            _estimate_accuracies(bad_counts, BAD, rules),
        )
        if (
            math.dist(
                prev_params, [good_share, *model.right_on_good, *model.right_on_bad]
            )
            < 1e-7
        ):
            break
    return model


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``text_statistics``, rule ``votes`` and filtering decision.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    more than half their words in repeated trigrams. Other rows are marked ``kept`` if their
    ``quality_probability`` is at least ``min_probability``. The label model is fitted on the votes
    from all rows. Every row gets a result, including duplicates and null IDs. Other columns are
    ignored. Empty input returns no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    statistics = materialize(text_statistics(docs), "text-statistics")
    with_votes = statistics.withColumn(
        "votes", F.struct(*[rule.vote() for rule in rules])
    )
    pattern_counts = sorted(
        (tuple(votes), n) for votes, n in with_votes.groupBy("votes").count().collect()
    )
    model = fit_label_model(dict(pattern_counts), len(rules))

    log_odds = F.lit(model.prior_log_odds())
    for rule, weight in zip(rules, model.vote_weights()):
        vote = F.col("votes")[rule.name]
        log_odds += (
            F.when(vote == GOOD, weight[GOOD])
            .when(vote == BAD, weight[BAD])
            .otherwise(0.0)
        )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return with_votes.withColumns(
        {
            "quality_probability": 1 / (1 + F.exp(-log_odds)),
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        }
    ).withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )
