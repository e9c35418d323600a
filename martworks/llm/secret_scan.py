"""Detect secrets in text using only Spark built-in functions.

Regex rules match well-known formats. Any other long token is scored by two character-level Markov
models, one for random strings and one for ordinary identifiers, and is reported if its
log-likelihood ratio reaches a threshold. A scan is a single pass over the texts with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.corpus import evaluate_once, coalesce_empty

TOKEN_ALPHABET = string.ascii_letters + string.digits + "+/_-"
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
RANDOM_KIND = "random"
MIN_LOG_RATIO = 8.0
# Fraction of the transition probability mass that is spread uniformly over the alphabet.
SMOOTHING = 0.01
# Characters are indexed by ASCII code, with code 0 as the start-of-token state.
_NUM_ASCII_CODES = 128


@dataclass(frozen=True)
class Rule:
    """Detection rule for leftmost, non-overlapping matches of `pattern`.

    Matches whose capture `group` is shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Character bigram model that stores a log-likelihood ratio for each transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model by counting character transitions in `token` per `is_random` label.

        Rows with nulls or characters outside the alphabet are ignored. A model with no samples is
        uniform. Only the counts, at most two per character pair, are collected to the driver.
        """
        transitions = (
            samples.filter(F.col("token").rlike(f"\\A[{TOKEN_ALPHABET}]+\\z"))
            .select(
                "is_random",
                F.explode(_transition_ids(F.col("token"))).alias("transition"),
            )
            .groupBy("is_random", "transition")
            .count()
        )
        counts, totals = Counter(), Counter()
        for is_random, transition, count in transitions.collect():
            counts[is_random, transition] = count
            totals[is_random, transition // _NUM_ASCII_CODES] += count

        def estimate_prob(is_random: bool, transition: int) -> float:
            prior = 1 / len(TOKEN_ALPHABET)
            total = totals[is_random, transition // _NUM_ASCII_CODES]
            posterior = (counts[is_random, transition] + prior) / (total + 1)
            return (1 - SMOOTHING) * posterior + SMOOTHING * prior

        ratios = (
            estimate_prob(True, i) / estimate_prob(False, i)
            for i in range(_NUM_ASCII_CODES**2)
        )
        return cls(tuple(round(math.log(ratio), 4) for ratio in ratios))

    def log_ratio(self, token: Column) -> Column:
        """Score a token of `TOKEN_ALPHABET` characters; positive means more likely random."""
        # One constant-folded literal is much cheaper for Spark to plan than a literal per entry.
        ratios_csv = F.lit(",".join(f"{ratio:g}" for ratio in self.log_ratios))
        lookup = F.split(ratios_csv, ",").cast("array<double>")
        return F.aggregate(
            _transition_ids(token), F.lit(0.0), lambda acc, i: acc + lookup[i]
        )


def find_secret_spans(
    text: Column | str,
    model: RandomnessModel,
    rules: tuple[Rule, ...] = RULES,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> Column:
    """Return all findings in a text as an array of (`kind`, `start`, `end`) structs.

    Offsets are zero-based code point positions, and `end` is exclusive. Findings are sorted by
    start, then by rule order, with model findings last. Findings of different kinds may overlap.
    Null or empty text has no findings. Runtime is roughly linear in the text length.
    """
    text = coalesce_empty(text)

    def find_rule_spans(rule: Rule, order: int) -> Column:
        def is_long_enough(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, rule.pattern, rule.group))
                >= rule.min_length
            )

        return _find_match_spans(text, rule.pattern, is_long_enough, order)

    rule_spans = [find_rule_spans(rule, order) for order, rule in enumerate(rules)]
    model_spans = _find_match_spans(
        text,
        CANDIDATE_PATTERN,
        lambda t: model.log_ratio(t) >= min_log_ratio,
        len(rules),
    )
    kinds = F.lit([*(rule.kind for rule in rules), RANDOM_KIND])
    return F.transform(
        F.sort_array(F.concat(*rule_spans, model_spans)),
        lambda span: F.struct(
            kinds[span.order].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], order: int
) -> Column:
    """Locate matches that satisfy `predicate`, using prefix sums of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            start = (end - F.length(match)).alias("start")
            span = F.struct(start, F.lit(order).alias("order"), end.alias("end"))
            return F.when(predicate(match), span)

        spans = F.array_compact(F.zip_with(matches, _prefix_sums(lengths), build_span))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _transition_ids(token: Column) -> Column:
    """Return the transition id of each (previous, current) character pair in the token."""

    def encode_transitions(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.zeroifnull(F.get(codes, i - 1)) * _NUM_ASCII_CODES + code,
        )

    return evaluate_once(
        F.transform(F.split(token, ""), lambda char: F.ascii(char)), encode_transitions
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, as appending copies the array every time."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - stride))
        )

    def scan(items: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(items))))
        return F.aggregate(powers, items, add_shifted)

    return evaluate_once(values, scan)
