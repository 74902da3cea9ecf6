"""Detect credentials in text and pair their components, using only column expressions and joins.

Strong matches are always reported. Weak matches, such as a short password, a username or an address, are reported
only when a secret and an identifier or endpoint occur near each other in the same paragraph.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from orderwake.llm.tables import materialize, stored_result

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"


@dataclass(frozen=True)
class Detector:
    """A detection rule that accepts matches of `pattern` whose capture `group` is `least` to `most` characters long."""

    name: str
    role: str
    pattern: str
    weak: bool = True
    group: int = 0
    least: int = 1
    most: int = 2**31 - 1


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"

# Matches with the same start offset are reported in this order.
DETECTORS = (
    Detector("assign", SECRET, _ASSIGNMENT_PATTERN, weak=False, group=2, least=12),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", weak=False),
    Detector("hex", SECRET, r"[0-9a-f]{16,}", weak=False),
    Detector("short_assign", SECRET, _ASSIGNMENT_PATTERN, group=2, least=4, most=11),
    Detector(
        "bare_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])(?<![0-9a-f]{40})",
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|client_?id|account){_ASSIGNMENT_OPERATOR_PATTERN}[\w.@-]{{3,}}",
    ),
    Detector(
        "url",
        ENDPOINT,
        r"(?:https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[\w.:@%-]*\w",
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}[\w.-]++(?!://)(?::\d+)?",
    ),
    Detector("blank_line", SCOPE_END, r"\n[\x20\t\r]*\n"),
)
STRONG_DETECTOR_NAMES = tuple(
    detector.name for detector in DETECTORS if not detector.weak
)


@stored_result
def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Scan `text` for credentials and return `doc_id` and `spans`, an array of (kind, start, end) sorted by start.

    Offsets are zero-based code points, with exclusive ends. Each pattern's matches are leftmost and non-overlapping.
    A weak match requires a complementary match within `reach` characters, with no blank line in between.

    Returns one row per input row, including duplicates and null ids. Null or empty text has no spans, and long
    text is never truncated. Other columns are ignored. Empty input produces an empty result.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    scanned = docs.select(
        "doc_id", _find_candidates(coalesce("text", lit(""))).alias("parts")
    )
    scanned = materialize(scanned.withColumn("row_id", monotonically_increasing_id()))
    candidates = _explode_scoped_candidates(scanned)
    findings = candidates.filter(~col("weak")).unionByName(
        _find_paired_weak_candidates(candidates, reach)
    )

    def to_named_span(finding: Column) -> Column:
        detector_name = _detector_attribute("name", finding["kind"])
        return struct(
            detector_name.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    sorted_spans = transform(
        sort_array(collect_set(struct("start", "kind", "end"))), to_named_span
    )
    spans = findings.groupBy("row_id").agg(sorted_spans.alias("spans"))
    return scanned.join(spans, "row_id", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _find_candidates(text: Column) -> Column:
    """Return all candidates in `text` as sorted (start, kind, end) structs, where `kind` indexes `DETECTORS`."""
    patterns = dict.fromkeys(
        (detector.pattern, detector.group) for detector in DETECTORS
    )
    return sort_array(
        concat(*[_find_matches(text, pattern, group) for pattern, group in patterns])
    )


def _find_matches(text: Column, pattern: str, group: int) -> Column:
    """Return the candidates for one pattern. A match's offset is the total length of preceding gaps and matches."""

    def get_detector_index(value: Column) -> Column:
        detectors = [
            (index, detector)
            for index, detector in enumerate(DETECTORS)
            if detector.pattern == pattern
        ]
        return coalesce(
            *[
                when(length(value).between(detector.least, detector.most), index)
                for index, detector in detectors
            ]
        )

    def build_candidates(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = regexp_extract_all(text, lit(pattern), group)
        spans = zip_with(
            matches, ends, lambda match, end: array(end - length(match), end)
        )
        candidates = zip_with(
            spans,
            values,
            lambda span, value: struct(
                span[0].alias("start"),
                get_detector_index(value).alias("kind"),
                span[1].alias("end"),
            ),
        )
        return F.filter(candidates, lambda candidate: candidate["kind"].isNotNull())

    # Only rescan texts that have at least one match.
    nonempty_matches = F.filter(
        array(regexp_extract_all(text, lit(pattern), 0)),
        lambda matches: size(matches) > 0,
    )
    return flatten(transform(nonempty_matches, build_candidates))


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(n log n) by doubling the stride on each pass."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
    )


def _detector_attribute(name: str, detector_index: Column) -> Column:
    return get(lit([getattr(detector, name) for detector in DETECTORS]), detector_index)


def _explode_scoped_candidates(scanned: DataFrame) -> DataFrame:
    """Explode to one row per candidate, adding its role and `scope` (the number of preceding blank lines)."""
    break_flags = transform(
        "parts",
        lambda candidate: (
            _detector_attribute("role", candidate["kind"]) == SCOPE_END
        ).cast("int"),
    )
    scoped = zip_with(
        "parts",
        _prefix_sums(break_flags),
        lambda candidate, scope: candidate.withField("scope", scope),
    )
    candidates = scanned.select("row_id", inline(scoped))
    enriched = candidates.withColumns(
        {name: _detector_attribute(name, col("kind")) for name in ("role", "weak")}
    )
    return enriched.filter(col("role") != SCOPE_END)


def _find_paired_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary candidate nearby.

    The range join uses bins of `reach` characters. Each bin can hold only a few candidates, so the cost stays
    linear even for text with many matches.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = floor((col("start") - margin) / reach)
        last_bin = floor((col("end") + margin) / reach)
        return explode(sequence(first_bin, last_bin))

    weak_candidates = (
        candidates.filter("weak")
        .withColumn("stretch", explode_bins(reach))
        .alias("part")
    )
    all_candidates = candidates.withColumn("stretch", explode_bins(0)).alias("other")
    key_conditions = [
        col(f"part.{name}") == col(f"other.{name}")
        for name in ("row_id", "scope", "stretch")
    ]
    is_nearby = (col("other.start") <= col("part.end") + reach) & (
        col("part.start") <= col("other.end") + reach
    )
    is_complementary = (col("part.role") == SECRET) != (col("other.role") == SECRET)
    return weak_candidates.join(
        all_candidates, [*key_conditions, is_nearby, is_complementary], "left_semi"
    ).drop("stretch")
