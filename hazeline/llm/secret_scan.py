"""Secret detection and redaction using only built-in Spark functions.

Three regexes match well-known credential formats. Any other long token is scored by two first-order
character-level Markov models, one for random strings and one for ordinary identifiers.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    initcap,
    instr,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from hazeline.llm.frames import bounded_sample

# Finding kinds, in tie-breaking order for equal start offsets, and their patterns.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"

SAMPLE_DOCS = 200
REDACTED = "[SECRET]"

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
# Interpolation weight of the character-class model. It avoids false positives on unseen languages.
_CLASS_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character transition.

    A token is flagged if its ratios sum to at least `min_total` and average at least `min_mean`.
    """

    log_ratios: tuple[float, ...]
    min_total: float = 10.0
    min_mean: float = 0.4

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token matching `LONG_TOKEN_PATTERN`."""
        ratio_strings = split(lit(",".join(f"{x:.3f}" for x in self.log_ratios)), ",")
        ratios = ratio_strings.cast("array<double>")
        return aggregate(
            _steps(token), lit(0.0), lambda acc, index: acc + ratios[index]
        )

    def is_random(self, token: Column) -> Column:
        """Return whether a token's score meets both thresholds."""
        threshold = greatest(lit(self.min_total), self.min_mean * (length(token) - 1))
        return self.score(token) >= threshold


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on rows of `token` and boolean `is_random`.

    Rows with nulls and characters outside `LONG_TOKEN_PATTERN` are ignored. If either label is
    missing, the model flags nothing. Only one count per label and character bigram is collected.
    """
    bigrams = samples.select("is_random", explode(_steps(col("token"))).alias("step"))
    counts = {True: Counter(), False: Counter()}
    for label, bigram, count in (
        bigrams.dropna().groupBy("is_random", "step").count().collect()
    ):
        first, second = divmod(bigram, len(_ALPHABET))
        counts[label][_ALPHABET[first], _ALPHABET[second]] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(_ALPHABET) ** 2)
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in probs)
    )


def build_training_samples(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS
) -> DataFrame:
    """Generate synthetic training samples for a corpus without labelled secrets.

    Each three-word phrase from up to `sample_docs` documents yields an ordinary identifier in a
    common naming style and a random string, which is the phrase's hash in a common encoding.
    """
    texts = docs.select("doc_id", "text")
    sample = bounded_sample(
        texts, sample_docs, xxhash64("doc_id", "text"), texts.count()
    )
    phrase_pattern = r"\b[A-Za-z]{1,20}+ [A-Za-z]{1,20}+ [A-Za-z]{1,20}+\b"
    matches = regexp_extract_all("text", lit(phrase_pattern), 0)
    phrases = sample.select(explode(matches).alias("phrase")).repartition("phrase")

    lowercase = lower("phrase")
    phrase_hash = pmod(xxhash64("phrase"), lit(1 << 30))
    pascal_case = translate(initcap("phrase"), " ", "")
    digest = sha2("phrase", 256)
    base64 = F.base64(unhex(digest))
    identifiers = [
        *[translate(lowercase, " ", separator) for separator in ("_", "-", "/", "")],
        *[translate(upper("phrase"), " ", separator) for separator in ("_", "")],
        pascal_case,
        concat(pascal_case, phrase_hash % 101),
        concat_ws(
            "-", translate(lowercase, " ", "_"), phrase_hash % 2099, phrase_hash % 31
        ),
    ]
    encodings = [digest, upper(digest), base64, translate(base64, "+/", "-_")]
    encodings += [translate(case_fn(base64), "+/", "") for case_fn in (upper, lower)]
    negative, positive = (
        array(*variants)[phrase_hash % len(variants)]
        for variants in (identifiers, encodings)
    )
    return phrases.select(
        stack(lit(2), negative, lit(False), positive.substr(1, 20), lit(True))
    ).toDF("token", "is_random")


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add a `secrets` column with each text's findings, ordered by start offset and then by kind.

    A finding has a `kind`, the `start` and exclusive `end` of its match in code points, and
    `value_start`, the offset of the secret value. Matches of the same kind never overlap. The model
    adds only tokens not covered by a regex finding. Rows are scanned independently, and an empty or
    null text has no findings.
    """
    return docs.withColumn(
        "secrets", _find_secrets(coalesce("text", lit("")), model, length)
    )


def redact(
    docs: DataFrame, model: RandomnessModel, marker: str = REDACTED
) -> DataFrame:
    """Replace each secret value with `marker`, merging overlapping findings.

    Texts without secrets, including nulls, are unchanged. In redacted texts, invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    # Slice by byte offset: slicing by character would rescan from the start for every secret.
    text = make_valid_utf8("text")

    def replace_spans(data: Column, spans: Column, max_ends: Column) -> Column:
        def get_preceding_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = substring(data, prev_end + 1, span.value_start - prev_end)
            return when((index == 0) | (span.value_start > prev_end), segment)

        suffix = substr(data, array_max(max_ends) + 1)
        segments = concat(transform(spans, get_preceding_segment), array(suffix))
        return concat_ws(marker, segments.cast("array<string>"))

    def redact_text(spans: Column) -> Column:
        max_ends = _prefix_scan(spans.end, greatest)
        redacted = _evaluate_once(
            text.cast("binary"),
            lambda data: _evaluate_once(max_ends, partial(replace_spans, data, spans)),
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    value_spans = transform(
        _find_secrets(text, model, octet_length),
        lambda finding: struct(
            finding.value_start.alias("value_start"), finding.end.alias("end")
        ),
    )
    return docs.withColumn("text", _evaluate_once(sort_array(value_spans), redact_text))


def _find_secrets(
    text: Column, model: RandomnessModel, measure: Callable[[Column], Column]
) -> Column:
    """Return the findings described in `scan_secrets`, with offsets in the units of `measure`."""
    find_matches = partial(_find_matches, text, measure)

    def extract_assigned_value(match: Column) -> Column:
        return regexp_extract(match, ASSIGNMENT_PATTERN, 2)

    def meets_min_length(finding: Column) -> Column:
        return finding.end - finding.value_start >= MIN_ASSIGNED_CHARS

    def drop_covered_tokens(findings: Column, max_ends: Column) -> Column:
        def should_keep(finding: Column, index: Column) -> Column:
            is_uncovered = finding.end > coalesce(get(max_ends, index - 1), lit(0))
            return (finding.kind != "random") | is_uncovered

        return F.filter(findings, should_keep)

    candidates = concat(
        F.filter(
            find_matches(ASSIGNMENT_PATTERN, "assign", extract_assigned_value),
            meets_min_length,
        ),
        find_matches(ACCESS_KEY_PATTERN, "access"),
        find_matches(HEX_PATTERN, "hex"),
        F.filter(
            find_matches(LONG_TOKEN_PATTERN, "random"),
            lambda finding: model.is_random(finding.match),
        ),
    )
    deduplicated = _evaluate_once(
        sort_array(candidates),
        lambda findings: _evaluate_once(
            _prefix_scan(findings.end, greatest),
            lambda max_ends: drop_covered_tokens(findings, max_ends),
        ),
    )
    fields = ("kind", "start", "end", "value_start")
    return transform(
        deduplicated,
        lambda finding: struct(*[finding[name].alias(name) for name in fields]),
    )


def _find_matches(
    text: Column,
    measure: Callable[[Column], Column],
    pattern: str,
    kind: str,
    value: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Return leftmost regex matches, with offsets computed from match and gap lengths."""

    def build_finding(match: Column, end: Column) -> Column:
        return struct(
            (end - measure(match)).alias("start"),
            lit(KINDS.index(kind)).alias("precedence"),
            lit(kind).alias("kind"),
            end.alias("end"),
            (end - measure(value(match))).alias("value_start"),
            match.alias("match"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        lengths = zip_with(
            gaps.otherwise(matches), matches, lambda a, b: measure(a) + measure(b)
        )
        return zip_with(
            matches, _prefix_scan(lengths, lambda a, b: a + b), build_finding
        )

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _steps(token: Column) -> Column:
    """Return the transition table index of each bigram whose characters are in the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            codes, lambda code, i: get(codes, i - 1) * len(_ALPHABET) + code
        )

    def encode_char(char: Column) -> Column:
        position = instr(lit(_ALPHABET), char)
        return when(position > 0, position - 1)

    bigrams = _evaluate_once(transform(split(token, ""), encode_char), encode_bigrams)
    return F.filter(bigrams, lambda bigram: bigram.isNotNull())


def _transition_probabilities(counts: Mapping[tuple[str, str], int]) -> list[float]:
    """Return character transition probabilities, interpolated with the character-class model."""
    char_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        char_counts[first] += count
        class_counts[_CLASS_BY_CHAR[first]] += count
        class_pair_counts[_CLASS_BY_CHAR[first], _CLASS_BY_CHAR[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CLASS_BY_CHAR[first]
        target = _CLASS_BY_CHAR[second]
        class_prob = (class_pair_counts[source, target] + 1) / (
            class_counts[source] + len(_CHAR_CLASSES)
        )
        prior_prob = class_prob / len(target)
        char_prob = (counts[first, second] + prior_prob) / (char_counts[first] + 1)
        return _CLASS_WEIGHT * prior_prob + (1 - _CLASS_WEIGHT) * char_prob

    return [
        estimate_probability(first, second)
        for first, second in product(_ALPHABET, repeat=2)
    ]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would recompute it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers in log(n) passes instead of n."""

    def scan_array(initial: Column) -> Column:
        def scan_level(acc: Column, level: Column) -> Column:
            stride = F.pow(2, level).cast("int")
            return transform(
                acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
            )

        levels = sequence(lit(0), floor(log2(greatest(size(initial), lit(1)))))
        return aggregate(levels, initial, scan_level)

    return _evaluate_once(values, scan_array)
