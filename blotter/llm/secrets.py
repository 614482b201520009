"""Secret detection and redaction with proximity matching of credential components.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches are
always reported. *Weak* matches, such as a username, an address or a random-looking string, are
reported only near a complementary component. Each weak candidate gets a search interval, clipped to
its scope (a paragraph or configuration section), which is range-joined with the spans of those
components.

Scopes never cross documents, so the join runs on sorted arrays within each row. It uses only
built-in functions, needs no shuffle, and takes O(n log n) time for n candidates in a text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import text_or_empty, with_text
from blotter.llm.expressions import bisect_count, let, prefix_sums

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class CredentialKind:
    """A detection rule for a credential component: a regex ``pattern`` and an optional ``check``."""

    name: str
    role: str
    pattern: str
    weak: bool = False
    check: Callable[[Column], Column] | None = None


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


def _has_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _SECRET_ASSIGNMENT_PATTERN, 1)) >= 12


def _looks_random(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAME_PATTERN = (
    "user(?:_?name|_?id)?|login|client_?id|account_?(?:id|name)|key_?id"
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_SECRET_ASSIGNMENT_PATTERN = _assignment_pattern(
    _SECRET_NAME_PATTERN, f"{_VALUE_CHAR_PATTERN}+"
)
_SHORT_ASSIGNMENT_PATTERN = _assignment_pattern(
    _SECRET_NAME_PATTERN, f"{_VALUE_CHAR_PATTERN}{{4,11}}(?!{_VALUE_CHAR_PATTERN})"
)
# "pwd" can also mean the working directory, so it is a weak match regardless of value length.
_PWD_ASSIGNMENT_PATTERN = _assignment_pattern("pwd", f"{_VALUE_CHAR_PATTERN}{{4,}}")
_URL_PATTERN = (
    r"""(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+"""
)
_IP_ADDRESS_PATTERN = r"\d(?<![\d.]\d)\d{0,2}(?:\.\d{1,3}){3}(?::\d{1,5})?(?!\.?\d)"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_KINDS = (
    CredentialKind(
        "assign", "secret", _SECRET_ASSIGNMENT_PATTERN, check=_has_long_value
    ),
    CredentialKind("access", "identifier", "AKIA[A-Z0-9]{14,}"),
    CredentialKind("hex", "secret", "[0-9a-f]{16,}"),
    CredentialKind(
        "password",
        "secret",
        f"{_SHORT_ASSIGNMENT_PATTERN}|{_PWD_ASSIGNMENT_PATTERN}",
        weak=True,
    ),
    CredentialKind(
        "key",
        "secret",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}",
        True,
        _looks_random,
    ),
    CredentialKind(
        "account",
        "identifier",
        _assignment_pattern(_ACCOUNT_NAME_PATTERN, "[A-Za-z0-9_.@-]{3,}"),
        weak=True,
    ),
    CredentialKind("url", "endpoint", _URL_PATTERN, weak=True),
    CredentialKind("address", "endpoint", _IP_ADDRESS_PATTERN, weak=True),
)

# Every pair must include a secret; an identifier near an endpoint is not a credential.
COMPLEMENTARY_ROLES = {
    "secret": ("identifier", "endpoint"),
    "identifier": ("secret",),
    "endpoint": ("secret",),
}

# A scope ends at a blank line or before a section header such as "[production]".
_SCOPE_BREAK = CredentialKind(
    "scope_break", "", r"\n(?=[\x20\t\r]*+(?:\n|\[[^\]\n]++\][\x20\t\r]*+\n))"
)

# Every match contains one of its kind's substrings, so a cheap search lets most texts skip the regex.
_PREFILTER_SUBSTRINGS = {
    "assign": ":=",
    "password": ":=",
    "account": ":=",
    "url": ["://"],
    "access": ["AKIA"],
}

_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, first_byte: int, value: string>>"
)


def find_secrets(docs: DataFrame, proximity_chars: int = 300) -> DataFrame:
    """Add a ``secrets`` column with the credential spans in ``text``, sorted by start offset.

    Each span has a ``kind``, a zero-based ``start`` and exclusive ``end`` in code points, a UTF-8
    offset ``first_byte`` and a ``value``. Matches of one kind are leftmost and non-overlapping.
    A weak match requires a complementary component in the same scope, fewer than
    ``proximity_chars`` characters away.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently of their ids. An existing ``secrets`` column is replaced; others are preserved.
    """
    return docs.withColumn("secrets", _secret_spans(text_or_empty(), proximity_chars))


def redact_secrets(docs: DataFrame, proximity_chars: int = 300) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with a placeholder.

    Overlapping or adjacent spans are merged. All rows and columns are kept, and null text stays null.
    """
    text = F.col("text")
    redacted = let(
        _secret_spans(text_or_empty(), proximity_chars),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return with_text(docs.withColumn("text", redacted), text)


def _secret_spans(text: Column, proximity_chars: int) -> Column:
    def filter_matches(matches: Column, kind: CredentialKind) -> Column:
        if not kind.weak:
            return matches[kind.name]
        return F.filter(
            matches[kind.name],
            lambda span: _overlaps_complement(span, kind, matches, proximity_chars),
        )

    def filter_and_sort(matches: Column) -> Column:
        spans = F.concat(*(filter_matches(matches, kind) for kind in CREDENTIAL_KINDS))
        return F.array_sort(spans, lambda a, b: a["start"] - b["start"])

    candidates = [
        _match_spans(text, kind).alias(kind.name)
        for kind in (*CREDENTIAL_KINDS, _SCOPE_BREAK)
    ]
    return let(F.struct(*candidates), filter_and_sort)


def _match_spans(text: Column, kind: CredentialKind) -> Column:
    """Return the spans matching ``kind``, deriving offsets from cumulative match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            )
            return prefix_sums(lengths)

        return F.transform(
            F.zip_with(
                end_offsets(F.length),
                end_offsets(F.octet_length),
                lambda a, b: F.array(a, b),
            ),
            lambda end, i: F.struct(
                F.lit(kind.name),
                end[0] - F.length(values[i]),
                end[0],
                end[1] - F.octet_length(values[i]),
                values[i],
            ),
        ).cast(_SPANS_TYPE)

    def locate_matches(values: Column) -> Column:
        spans = let(F.split(text, kind.pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans)

    spans = let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_matches)
    if kind.check:
        spans = F.filter(spans, lambda span: kind.check(span["value"]))
    if substrings := _PREFILTER_SUBSTRINGS.get(kind.name):
        spans = F.when(reduce(or_, map(text.contains, substrings)), spans)
    return F.coalesce(spans, F.array().cast(_SPANS_TYPE))


def _overlaps_complement(
    span: Column, kind: CredentialKind, matches: Column, proximity_chars: int
) -> Column:
    """Check whether a candidate's search interval overlaps a complementary component."""
    breaks = matches[_SCOPE_BREAK.name]

    def build_interval(scope_index: Column) -> Column:
        return F.struct(
            F.greatest(
                span["start"] - proximity_chars, F.get(breaks, scope_index - 1)["end"]
            ).alias("start"),
            F.least(
                span["end"] + proximity_chars, F.get(breaks, scope_index)["start"]
            ).alias("end"),
        )

    def overlaps(spans: Column, interval: Column) -> Column:
        first = F.get(spans, _count_spans_ended_by(spans, interval["start"]))
        return F.coalesce(first["start"] < interval["end"], F.lit(False))

    complements = [
        matches[other.name]
        for other in CREDENTIAL_KINDS
        if other.role in COMPLEMENTARY_ROLES[kind.role]
    ]
    return let(
        let(_count_spans_ended_by(breaks, span["start"]), build_interval),
        lambda interval: reduce(
            or_, (overlaps(spans, interval) for spans in complements)
        ),
    )


def _count_spans_ended_by(spans: Column, position: Column) -> Column:
    return bisect_count(
        F.size(spans), lambda count: spans[count - 1]["end"] <= position
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact the spans, keeping the text between each sorted end offset and the next start.

    Slicing by byte offset avoids scanning the string for character positions.
    """

    def redact(layout: Column) -> Column:
        def segment_after(end: Column, i: Column) -> Column:
            start = F.coalesce(
                F.get(layout["starts"], i + 1), F.length(layout["bytes"]) + 1
            )
            return F.when(
                start > end, F.substring(layout["bytes"], end + 1, start - end)
            )

        prefix = F.substring(layout["bytes"], 1, layout["starts"][0])
        segments = F.concat(F.array(prefix), F.transform(layout["ends"], segment_after))
        return F.array_join(segments.cast("array<string>"), REDACTED)

    ends = F.transform(
        spans, lambda span: span["first_byte"] + F.octet_length(span["value"])
    )
    layout = F.struct(
        text.cast("binary").alias("bytes"),
        spans["first_byte"].alias("starts"),
        F.sort_array(ends).alias("ends"),
    )
    return let(layout, redact)
