"""Detect and mask PII using only built-in Spark functions.

A regex finds candidate spans, a validator checks them, and context words adjust their scores.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
_SUM_CHUNK_SIZE = 256
_TEXT_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class PiiDetector:
    """Detector for one PII type. Texts that do not match the `trigger` character class are skipped."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    trigger: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _make_luhn_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(match: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(_extract_digits(match)), ""), weight_digit
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(
            _make_digit_count_validator(min_digits, max_digits)(match),
            checksum % 10 == 0,
        )

    return is_valid


def _is_valid_iban(match: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


# The lookbehinds and possessive quantifiers do not change what these patterns match. They keep
# matching linear and prevent stack overflows on long runs of letters or digits. These four
# detectors stay above the default score threshold even with the negative context penalty.
BASE_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        ("contact", "email", "mail"),
        trigger="@",
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.75,
        ("address", "host", "ip"),
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_luhn_validator(16, 19),
        0.8,
        ("card", "mastercard", "visa"),
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
        0.75,
        ("call", "phone", "tel"),
    ),
)

# Country codes by IBAN length. The length determines where an IBAN containing spaces ends.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_PATTERNS = (
    *(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# Detectors with a base score below the default threshold need a supporting word nearby.
EXTRA_DETECTORS = (
    PiiDetector(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(_IBAN_PATTERNS)})\b",
        _is_valid_iban,
        0.8,
        ("account", "bank", "iban"),
    ),
    # Catch 16-digit card numbers followed by more digits (e.g. an expiry date), where the full
    # digit sequence fails validation.
    PiiDetector(
        "card_number",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ -]?[0-9]{4}){3}(?=[ -][0-9])",
        _make_luhn_validator(16, 16),
        0.6,
        ("card", "mastercard", "visa"),
    ),
    PiiDetector(
        "secret",
        r"""(?i)[:=](?<=(?:key|passwd|password|secret|token)["']? ?.) ?["']?[\w+/=~-]{12,}+["']?""",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        0.8,
        ("access", "api", "auth"),
        trigger="[:=]",
    ),
    PiiDetector(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_luhn_validator(13, 15),
        0.3,
        ("amex", "card", "visa"),
    ),
    PiiDetector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.3,
        ("social security", "ssn"),
    ),
    PiiDetector(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _make_digit_count_validator(10, 10),
        0.3,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
)
DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS


def detect_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `score` of each PII match in `text`.

    Offsets are zero-based code points with an exclusive end. Spans are ordered by detector and then
    by start; spans of different kinds may overlap. A match that fails validation is not retried on
    a shorter substring. Null or empty texts yield no spans. Rows are processed independently, and
    an existing `spans` column is overwritten. Empty input gives empty output. A task needs memory
    of a few times the size of its longest text.
    """
    return docs.withColumn("spans", _detect_spans(F.col("text"), detectors, min_score))


def mask_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII match in `text` with a label for its kind, such as `[EMAIL]`.

    Overlapping matches share one label. All rows, other columns and null texts are preserved.
    """
    text = F.col("text")
    masked = _let(
        _detect_spans(text, detectors, min_score),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", masked)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it in a loop."""
    return F.transform(F.array(value), body)[0]


def _detect_spans(
    text: Column, detectors: Sequence[PiiDetector], min_score: float
) -> Column:
    triggers = sorted({detector.trigger for detector in detectors})

    def run_detectors(has_trigger: Column) -> Column:
        detector_spans = (
            F.when(
                has_trigger[triggers.index(detector.trigger)], _spans(text, detector)
            )
            for detector in detectors
        )
        spans = F.flatten(F.array_compact(F.array(*detector_spans)))
        return F.filter(spans, lambda span: span["score"] >= min_score)

    return _let(F.array(*(text.rlike(trigger) for trigger in triggers)), run_detectors)


def _spans(text: Column, detector: PiiDetector) -> Column:
    """Return one detector's spans, deriving offsets from cumulative match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, ends: Column) -> Column:
            width = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], width), F.left(gaps[i + 1], width)
            )
            score = F.when(detector.is_valid(match), _score_match(detector, context))
            return F.struct(
                F.lit(detector.kind), ends[i] - F.length(match), ends[i], score
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return _let(
            _cumulative_sums(lengths),
            lambda ends: F.transform(matches, lambda m, i: build_span(m, i, ends)),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = _let(
            F.split(text, detector.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_TYPE))

    return _let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), build_spans_if_matched
    )


def _score_match(detector: PiiDetector, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

    bonus = CONTEXT_BONUS * contains_any(detector.supporting_words)
    penalty = NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(detector.score + bonus - penalty, F.lit(1.0)), 2)


def _cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, computed in chunks because each append copies it."""

    def prefix_sums(terms: Column) -> Column:
        return F.aggregate(
            terms,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def sum_chunks(terms: Column) -> Column:
        chunk_starts = F.sequence(F.lit(1), F.size(terms), F.lit(_SUM_CHUNK_SIZE))
        return F.transform(
            chunk_starts,
            lambda start: prefix_sums(F.slice(terms, start, _SUM_CHUNK_SIZE)),
        )

    def merge_chunks(chunks: Column) -> Column:
        def add_offsets(offsets: Column) -> Column:
            return F.transform(
                chunks,
                lambda chunk, i: F.transform(
                    F.slice(chunk, 2, _SUM_CHUNK_SIZE), lambda x: x + offsets[i]
                ),
            )

        totals = F.transform(chunks, lambda chunk: F.element_at(chunk, -1))
        return F.flatten(_let(prefix_sums(totals), add_offsets))

    return _let(_let(values, sum_chunks), merge_chunks)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with labels, merging any that overlap.

    Starts and ends are sorted independently, so text is kept only between an end and the next start.
    """

    def build_masked_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = F.floor(start / _TEXT_CHUNK_SIZE).cast("int")
            num_chunks = F.ceil(end / _TEXT_CHUNK_SIZE).cast("int") - first_chunk
            chunk_text = F.array_join(
                F.slice(inputs["parts"], first_chunk + 1, num_chunks), ""
            )
            return chunk_text.substr(
                start - first_chunk * _TEXT_CHUNK_SIZE + 1, end - start
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = inputs["ends"][i]
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                prev_end <= span["start"],
                F.concat(slice_text(prev_end, span["start"]), label),
            )

        tail = slice_text(F.element_at(inputs["ends"], -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(inputs["openings"], build_segment), ""), tail
        )

    # Chunk the text first, because Spark scans a string from the start to find a position.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_CHUNK_SIZE}}}+"), 0)
    span_starts = F.transform(
        spans,
        lambda span: F.struct(span["start"].alias("start"), span["kind"].alias("kind")),
    )
    inputs = F.struct(
        chunks.alias("parts"),
        F.sort_array(span_starts).alias("openings"),
        F.sort_array(F.array_append(spans["end"], 0)).alias("ends"),
    )
    return _let(inputs, build_masked_text)
