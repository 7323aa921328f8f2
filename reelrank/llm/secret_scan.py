"""Detect credentials in text with three regexes, plus two character-level Markov models for unknown secret formats.

One model is trained on random strings and the other on ordinary identifiers. A long token is flagged if its bigrams
are significantly more likely under the first model. Training and scanning use only built-in Spark functions.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    array_remove,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    explode,
    get,
    greatest,
    initcap,
    instr,
    isnotnull,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from reelrank.functions.once import let
from reelrank.llm.corpus import (
    bounded_sample,
    uniform,
    text_or_empty,
    with_struct_fields,
)
from reelrank.runtime import materialize

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
KINDS = ("assign", "access", "hex", "random")

MIN_LOG_RATIO = 8.0
SAMPLE_DOCUMENTS = 400
SAMPLE_PHRASES = 8_000
PLACEHOLDER = "[REDACTED]"

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_BACKOFF = 0.25
_CHUNK_CHARS = 1024
# Common words in variable names, file names and URLs, regardless of the corpus language.
_CODE_WORDS = (
    "account action add address amount application array auth backup base buffer build button cache callback change "
    "check class client column command config connection content context controller count create current custom data "
    "database default delete display document download element error event exception execute export factory field file "
    "filter format function get global group handler header helper http image import index input instance item job "
    "json key label layout length library list load lock log manager mapping max message method model module name "
    "network next node number object offset option output package page parse path payload policy process project "
    "query queue read record request response result review row schema search server service session set settings "
    "size source start state status stream string system table task template test text thread time type update url "
    "user value version view window worker write xml zone"
).split()


@dataclass(frozen=True)
class MarkovModels:
    """Per-bigram log ratios of the transition probabilities under the secret and identifier models."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Sum the log ratios of a token's bigrams, skipping characters outside the alphabet, such as '=' padding."""
        lookup = split(
            lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        codes = transform(
            split(token, ""), lambda char: instr(lit(_ALPHABET), char) - 1
        )

        def sum_log_ratios(codes: Column) -> Column:
            ratios = transform(
                codes,
                lambda code, i: get(lookup, get(codes, i - 1) * len(_ALPHABET) + code),
            )
            return aggregate(ratios, lit(0.0), lambda acc, x: acc + zeroifnull(x))

        return let(array_remove(codes, -1), sum_log_ratios)


def train(samples: DataFrame) -> MarkovModels:
    """Fit both models to all rows of `sample string, is_secret boolean`. Rows with a null are ignored.

    Only the counts of pairs are collected, at most two for each of 66 * 66. Each model backs off to classes of
    characters, so an unseen pair of letters is less of a surprise than a change from letter to digit. Without
    samples the two models are equal and find nothing.
    """
    bigrams = regexp_extract_all("sample", lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)
    counts = (
        samples.select("is_secret", explode(bigrams).alias("pair"))
        .groupBy("is_secret", "pair")
        .count()
        .collect()
    )
    secret_probs, identifier_probs = (
        _transition_probabilities(
            {bigram: n for is_secret, bigram, n in counts if is_secret is label}
        )
        for label in (True, False)
    )
    return MarkovModels(
        tuple(math.log(p / q) for p, q in zip(secret_probs, identifier_probs))
    )


def generate_training_samples(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_phrases: int = SAMPLE_PHRASES,
    seed: int = 0,
) -> DataFrame:
    """Generate labelled samples from at most `max_phrases` three-word phrases of an unlabelled corpus.

    Negative samples format each phrase, and code words picked by its hash, in common identifier styles. Positive
    samples encode the phrase's hash in common key encodings.
    """
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"),
        docs.count(),
        max_documents,
        uniform(seed, "doc_id", "text"),
    )
    trigrams = regexp_extract_all(
        lower("text"), lit(r"(?<!\S)[a-z]{1,40} [a-z]{1,40} [a-z]{1,40}(?![a-z0-9])"), 0
    )
    phrases = materialize(
        sampled_docs.select(explode(trigrams).alias("phrase")).distinct()
    )
    phrases = bounded_sample(
        phrases, phrases.count(), max_phrases, uniform(seed, "phrase")
    )

    vocabulary = split(lit(" ".join(_CODE_WORDS)), " ")
    words = split("phrase", " ")
    code_words = array(
        *(
            vocabulary[(uniform(salt, "phrase") * len(_CODE_WORDS)).cast("int")]
            for salt in (1, 2, 3)
        )
    )
    number = F.pow(10, 9 * uniform(4, "phrase")).cast("bigint").cast("string")
    identifiers = array(
        *_generate_identifiers(words, number),
        *_generate_identifiers(code_words, number),
    )
    digest = sha2("phrase", 256)
    secrets = array(digest, upper(digest), *_encode_digest(digest))
    by_label = explode(create_map(lit(False), identifiers, lit(True), secrets)).alias(
        "is_secret", "samples"
    )
    return phrases.select(by_label).select(
        explode("samples").alias("sample"), "is_secret"
    )


def scan(
    docs: DataFrame, models: MarkovModels, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add a `secrets` column: an array of `kind, start, end` spans, sorted by start and then in `KINDS` order.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans of the same kind never overlap, but
    spans of different kinds may. Null or empty text has no spans. Does not shuffle.
    """
    return with_struct_fields(
        docs, struct(find(text_or_empty(), models, min_log_ratio).alias("secrets"))
    )


def redact(
    docs: DataFrame, models: MarkovModels, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Replace each contiguous run of secrets in `text` with `PLACEHOLDER`. Null or secret-free text is unchanged."""

    def redact_text(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(col("text"), spans)).otherwise(
            col("text")
        )

    return with_struct_fields(
        docs,
        struct(
            let(find(text_or_empty(), models, min_log_ratio), redact_text).alias("text")
        ),
    )


def find(
    text: Column, models: MarkovModels, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return the secret spans in `text`, in the format described in `scan`."""

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
        )

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            models.log_likelihood_ratio(token) >= min_log_ratio
        )

    rules = (
        (ASSIGNMENT_PATTERN, has_min_value_length),
        (ACCESS_KEY_PATTERN, isnotnull),
        (HEX_PATTERN, isnotnull),
        (LONG_TOKEN_PATTERN, is_random),
    )
    spans = sort_array(
        concat(
            *(_find_match_spans(text, kind, *rule) for kind, rule in enumerate(rules))
        )
    )
    kind_names = array(*map(lit, KINDS))
    return transform(
        spans,
        lambda span: struct(
            kind_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_match_spans(
    text: Column, kind: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that satisfy `predicate`. Offsets are prefix sums of the match and gap lengths."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + match.size),
            operator.add,
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: when(
                match.accepted, _make_span(end - match.size, kind, end)
            ),
        )
        return when(
            array_contains(matches.accepted, True), array_compact(spans)
        ).otherwise(array())

    def evaluate_match(match: Column) -> Column:
        return struct(F.length(match).alias("size"), predicate(match).alias("accepted"))

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match), to_spans
    )


def _make_span(start: Column, kind: int, end: Column) -> Column:
    return struct(start.alias("start"), lit(kind).alias("kind"), end.alias("end"))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative values. Each pass doubles the stride; appending is quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - stride)))
        )

    def run_scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, values.cast("array<int>"), scan_step)

    return let(values, run_scan)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Join the text between sorted spans with `PLACEHOLDER`. Uses chunks because indexing a long string is slow."""
    max_ends = array_prepend(_prefix_scan(spans.end, greatest), 0)
    gaps = zip_with(
        max_ends,
        array_append(spans.start, F.length(text)),
        lambda start, end: _make_span(start, 0, end),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == size(spans))
    )

    def extract_gap(chunks: Column, gap: Column) -> Column:
        first_chunk = (gap.start / _CHUNK_CHARS).cast("int")
        length = gap.end - gap.start
        chunk_text = array_join(
            F.slice(chunks, first_chunk + 1, (length / _CHUNK_CHARS).cast("int") + 2),
            "",
        )
        return substring(chunk_text, gap.start % _CHUNK_CHARS + 1, length)

    chunked = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return let(
        chunked,
        lambda chunks: array_join(
            transform(gaps, lambda gap: extract_gap(chunks, gap)), PLACEHOLDER
        ),
    )


def _transition_probabilities(bigram_counts: dict[str, int]) -> list[float]:
    """Return the smoothed character transition matrix, flattened in row-major order."""
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), n in bigram_counts.items():
        char_totals[first] += n
        class_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += n
        class_totals[_CHAR_TO_CLASS[first]] += n

    def estimate_probability(first: str, second: str) -> float:
        source = _CHAR_TO_CLASS[first]
        target = _CHAR_TO_CLASS[second]
        pseudocount = 1 + class_totals[source] / 200
        class_prob = (
            (class_counts[source, target] + pseudocount)
            / (class_totals[source] + pseudocount * len(_CHAR_CLASSES))
            / len(target)
        )
        bigram_prob = (bigram_counts.get(first + second, 0) + class_prob) / (
            char_totals[first] + 1
        )
        return _BACKOFF * class_prob + (1 - _BACKOFF) * bigram_prob

    return [
        estimate_probability(first, second)
        for first in _ALPHABET
        for second in _ALPHABET
    ]


def _generate_identifiers(words: Column, number: Column) -> list[Column]:
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    joined = [array_join(words, separator) for separator in ("", "_", "-", "/")]
    numbered = [
        concat(pascal_case, number),
        concat_ws("/", words[0], number, concat_ws("-", words[1], number)),
    ]
    date_like = concat_ws(
        "_", words[2], concat_ws("-", number, reverse(number)), words[0]
    )
    return [pascal_case, *joined, *map(upper, joined[:2]), *numbered, date_like]


def _encode_digest(digest: Column) -> list[Column]:
    base64 = F.base64(unhex(digest))
    base36 = concat(
        *(
            conv(substring(digest, start, 15), 16, 36).substr(2, 12)
            for start in (1, 16, 31)
        )
    )
    return [base64, translate(reverse(base64), "+/", "-_"), base36, lower(base36)]
