"""Detect credentials by pattern matching and proximity, using only built-in DataFrame functions.

Strong patterns identify a credential on their own. Weak patterns, such as a user name, a host or a
base64 string, are common in harmless text. Weak candidates are reported only if a complementary
candidate is nearby in the same scope: a paragraph or a ``[section]`` of a config file. Two
candidates are complementary if their roles differ and at least one is a secret or a strong match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillscope.llm import corpus
from tillscope.storage.scratch import Checkpoints, materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

FINDINGS_SCHEMA = (
    "array<struct<start long, end long, match_start long, kind string, role string, "
    "start_byte long, end_byte long, partners array<string>>>"
)

# Maximum number of characters between two linked candidates.
MAX_LINK_DISTANCE = 200

_PART_FIELDS = (
    "start",
    "order",
    "end",
    "match_start",
    "kind",
    "role",
    "start_byte",
    "end_byte",
)

# A predicate on the text that is much cheaper than the full regex search.
Prefilter = Callable[[Column], Column]


def contains_any(*substrings: str) -> Prefilter:
    return lambda text: _any(text.contains(substring) for substring in substrings)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential component.

    ``pattern`` must end with its only capturing group, which defines the span. Matches are leftmost
    and non-overlapping; those with a span shorter than ``min_length`` are then dropped. Only texts
    that pass the ``clue`` prefilter are searched, so it must have no false negatives.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    min_length: int = 1
    clue: Prefilter = isnotnull

    @property
    def vouches(self) -> bool:
        """Whether a match of this rule complements nearby candidates of any other role."""
        return self.role == SECRET or not self.weak


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_URL_USER = r"[^\s:/@]{1,64}"
_URL_PASSWORD = r"[^\s/@]{1,128}"
_has_sign = contains_any(":", "=")
_has_url = contains_any("://")


def _has_base64_run(text: Column) -> Column:
    """Check for 24 consecutive base64 characters. The regex is anchored to scan the text once."""
    return text.rlike(rf"\A(?:{_BASE64}{{0,23}}+[^A-Za-z0-9+/])*+{_BASE64}{{24}}")


RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        clue=_has_sign,
    ),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", clue=contains_any("AKIA")),
    Rule("hex", SECRET, r"([0-9a-f]{24,})", clue=_has_base64_run),
    Rule(
        "login",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name|[_ ]?id)?|login|uid|client_?id|account_?name){_ASSIGNMENT_PATTERN}"
        rf"(?!{_BASE64}{{32}})([\w.@-]{{2,}})",
        weak=True,
        clue=_has_sign,
    ),
    Rule(
        "passphrase",
        SECRET,
        rf"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|(?:secret|account|private)_?key){_ASSIGNMENT_PATTERN}"
        r"""(?![\[<{$*%])([^\s"',;]{3,})""",
        weak=True,
        clue=_has_sign,
    ),
    Rule(
        "opaque",
        SECRET,
        rf"(?<![\w+/.-])(?={_BASE64}{{32}})(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])"
        rf"(?={_BASE64}*[0-9])({_BASE64}+={{0,2}})",
        weak=True,
        clue=_has_base64_run,
    ),
    Rule(
        "url_user",
        IDENTIFIER,
        rf"://({_URL_USER})(?=:{_URL_PASSWORD}@)",
        True,
        clue=_has_url,
    ),
    Rule(
        "url_password",
        SECRET,
        rf"://{_URL_USER}:({_URL_PASSWORD})(?=@)",
        True,
        clue=_has_url,
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"(?:://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?"
        rf"|(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![\w+:]{{1,32}}://))"
        r"([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
        weak=True,
        clue=_has_sign,
    ),
)

_SCOPE_END = Rule(
    "scope_end", "scope", r"(\n)(?=[ \t\r]*+(?:\n|\[[\w .-]++\][ \t\r]*+\n))"
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Add a ``findings`` array to every row, sorted by start offset and then by rule order.

    A finding has ``start`` and exclusive ``end`` offsets in code points, the same offsets in bytes,
    and a ``match_start`` that includes any prefix, such as ``token =``. It also has its rule's
    ``kind`` and ``role``, and ``partners``, the roles of complementary candidates within ``reach``
    characters. Null and empty texts have no findings, and duplicate rows each get their own. Texts
    with nothing to report are not shuffled. Offsets refer to the text after invalid UTF-8 has been
    replaced with U+FFFD.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    rows = docs.select(corpus.pack_row())
    text = coalesce(col(f"{corpus.ROW_COLUMN}.text"), lit(""))
    has_match = _matches_any([rule for rule in rules if rule.vouches], text)
    matched_docs = materialize(
        rows.where(has_match).withColumn("doc", monotonically_increasing_id())
    )
    with Checkpoints() as checkpoints:
        texts = matched_docs.select("doc", make_valid_utf8(text).alias("text"))
        candidates = checkpoints.keep(_find_candidates(texts, rules))
        findings = materialize(_link_candidates(candidates, reach))
    scanned = matched_docs.join(findings, "doc", "left").unionByName(
        rows.where(~has_match), allowMissingColumns=True
    )
    return corpus.unpack_row(
        scanned, findings=coalesce("findings", array().cast(FINDINGS_SCHEMA))
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    rules: Sequence[Rule] = RULES,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each span covered by findings with one ``mask``, preserving all rows and columns.

    Texts without findings, including nulls, are unchanged. In redacted texts, invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    scanned = scan_secrets(docs.select(corpus.pack_row(), "text"), rules, reach)
    text = col("text")

    def apply_masks(content: Column) -> Column:
        # Once as many findings have ended as have started, text is unmasked until the next start.
        ends = array_prepend(sort_array("findings.end_byte"), 0)
        starts = array_append("findings.start_byte", length(content))
        unmasked = zip_with(
            ends, starts, lambda a, b: when(a <= b, content.substr(a + 1, b - a))
        )
        return array_join(unmasked.cast("array<string>"), mask)

    # Pass the text as a lambda argument so that it is copied once rather than once per finding.
    redacted = transform(array(corpus.valid_utf8_text().cast("binary")), apply_masks)[0]
    return corpus.unpack_row(
        scanned, text=when(size("findings") > 0, redacted).otherwise(text)
    )


def _find_candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per candidate, with its span and scope index."""
    match_arrays = [
        _rule_matches(rule, order) for order, rule in enumerate([*rules, _SCOPE_END])
    ]
    matches = texts.select("doc", posexplode(concat(*match_arrays)))
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    rule_window = (
        Window.partitionBy("doc", "order").orderBy("pos").rowsBetween(*running_frame)
    )
    doc_window = (
        Window.partitionBy("doc").orderBy("start", "order").rowsBetween(*running_frame)
    )
    span_window = Window.partitionBy("doc", "start", "end", "role")
    is_scope_end = col("role") == _SCOPE_END.role
    return (
        matches.select("doc", "pos", "col.*")
        .repartition("doc")
        .withColumn("end", F.sum("advance").over(rule_window))
        .withColumn("end_byte", F.sum("advance_bytes").over(rule_window))
        .where(col("length") >= col("min_length"))
        .withColumn("start_byte", col("end_byte") - col("length_bytes"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .withColumn(
            "restates", col("weak") & (col("order") > F.min("order").over(span_window))
        )
        .where(~is_scope_end & ~col("restates"))
        .withColumn("match_start", col("end") - col("match_length"))
        .select("doc", "scope", "weak", "vouches", *_PART_FIELDS)
    )


def _rule_matches(rule: Rule, order: int) -> Column:
    """Return a rule's matches in ``text``, each with its end offset relative to the previous end.

    Spark returns matched strings but not their offsets. Each match is therefore extended back to
    the end of the previous one, so that a running sum of the lengths gives the offsets.
    """
    text = col("text")
    extended_matches = regexp_extract_all(
        text, lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0
    )
    matches = arrays_zip(
        extended_matches.alias("advance"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("match_length"),
        regexp_extract_all(text, lit(rule.pattern), 1).alias("length"),
    )

    def to_struct(match: Column) -> Column:
        return struct(
            *(
                length(match[name]).alias(name)
                for name in ("advance", "match_length", "length")
            ),
            *(
                octet_length(match[name]).alias(f"{name}_bytes")
                for name in ("advance", "length")
            ),
            lit(order).alias("order"),
            *(
                lit(getattr(rule, name)).alias(name)
                for name in ("kind", "role", "weak", "vouches", "min_length")
            ),
        )

    return when(_matches_any([rule], text), transform(matches, to_struct)).otherwise(
        array()
    )


def _link_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Build each document's findings with a range join of its candidates within each scope.

    Texts are split into bins of ``reach`` characters, and candidates of one role that overlap a bin
    are first merged into a bounding interval. Each candidate then joins to a few intervals instead
    of all its neighbours. The result is exact, because any gap within an interval is too narrow to
    contain a candidate extended by ``reach``.
    """

    def explode_bins(first: Column, last: Column) -> Column:
        return explode(sequence(floor(first / reach), floor(last / reach)))

    start, end = col("start"), col("end")
    intervals = (
        candidates.withColumn("cell", explode_bins(start, end - 1))
        .groupBy("doc", "scope", "cell", "role", "vouches")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .select(struct("*").alias("hull"))
    )
    interval = col("hull")
    join_conditions = [
        *(col(name) == interval[name] for name in ("doc", "scope", "cell")),
        interval.start <= end + reach,
        interval.end >= start - reach,
        interval.role != col("role"),
        interval.vouches | col("vouches"),
    ]
    reported = (
        candidates.withColumn("cell", explode_bins(start - reach - 1, end + reach))
        .join(intervals, join_conditions, "left")
        .groupBy(*candidates.columns)
        .agg(sort_array(collect_set(interval.role)).alias("partners"))
        .where(~col("weak") | (size("partners") > 0))
    )
    finding = struct(*_PART_FIELDS, "partners")
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda f: f.dropFields("order")
    )
    return reported.groupBy("doc").agg(
        sorted_findings.cast(FINDINGS_SCHEMA).alias("findings")
    )


def _matches_any(rules: Sequence[Rule], text: Column) -> Column:
    return _any(
        prefilter(text)
        & _any(text.rlike(rule.pattern) for rule in rules if rule.clue is prefilter)
        for prefilter in dict.fromkeys(rule.clue for rule in rules)
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
