"""Extract a ticket's topic from the agent's closing note."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.text import unescape_line_feeds
from queuelens.policy import NoteRule

# Enable Unicode character classes and treat only line feeds as line terminators.
_REGEX_FLAGS = "(?Ud)"
_STRIPPED_LINE = r"\S(?:.*\S)?"

# Agent note format: an explicit "issue:" clause, the segment separators, and the number of segments to match against.
_ISSUE_CLAUSE = r"issue:\s*([^|\n>]*?)(?:\s*(?:\||->|\.\s|\n|//)|$)"
_SEPARATOR = r"\||->|\.\s|\n|//| - "
_LEADING_SEGMENTS = 3


def note_segments(note: Column | str) -> Column:
    """Return the note's first three lower-cased segments, starting with its "issue:" clause if present.

    Agents write the problem before the fix, so later segments would cause false matches.
    """
    text = unescape_line_feeds(F.lower(note))
    issue = F.slice(
        F.regexp_extract_all(text, F.lit(_REGEX_FLAGS + _ISSUE_CLAUSE), 1), 1, 1
    )
    one_segment_per_line = F.regexp_replace(text, _REGEX_FLAGS + _SEPARATOR, "\n")
    segments = F.regexp_extract_all(
        one_segment_per_line, F.lit(_REGEX_FLAGS + _STRIPPED_LINE), 0
    )
    return F.slice(F.concat(issue, segments), 1, _LEADING_SEGMENTS)


def match_note(note: Column | str, rules: Sequence[NoteRule]) -> Column:
    """Return a struct of ``note_label``, ``rule_order`` and ``segment_no``, or null if no rule matches.

    The earliest matching segment takes precedence, with ties broken by the lowest ``rule_order``.
    """
    no_match = F.lit(None).cast(
        "struct<note_label:string,rule_order:bigint,segment_no:int>"
    )

    def match_rule(rule: NoteRule, segment: Column) -> Column:
        match = F.struct(
            F.lit(rule.label).alias("note_label"),
            F.lit(rule.rule_order).cast("bigint").alias("rule_order"),
            segment["place"].alias("segment_no"),
        )
        return F.when(segment["text"].rlike(_REGEX_FLAGS + rule.note_pattern), match)

    def match_segment(acc: Column, segment: Column) -> Column:
        return F.coalesce(acc, *(match_rule(rule, segment) for rule in sorted(rules)))

    segments = F.transform(
        note_segments(note),
        lambda text, index: F.struct(text.alias("text"), (index + 1).alias("place")),
    )
    return F.aggregate(segments, no_match, match_segment)
