"""Validation and compaction of JSON lines as column expressions.

A log line is *valid* when, ignoring surrounding Unicode white space, it is
exactly one RFC 8259 JSON value, with two allowances that collectors' JSON
writers need: NaN, Infinity and -Infinity pass as values, and an object may
repeat a key, whose last value then counts. A byte-order mark or anything
after the value makes the line invalid.

``from_json`` stops reading after the first complete value. Wrapping the line
two ways closes that gap: ``[line]`` fails when a second value follows after a
comma-free gap (``{"a":1} x``, ``{"a":1}{"a":2}``, ``{"a":1}}``) and
``{"v":line}`` fails when the line ends in ``]`` junk or lists values separated
by commas (``{"a":1}]``, ``1,2``). A line passes only when both wrappings
parse, which equals "exactly one value".
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regex: a line with no character but Unicode white space (White_Space
# property: space, tab, CR, LF, no-break space, U+2000..U+200A, ...).
_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Java regex: one JSON string literal, quotes included.
_STRING = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
# Java regex: found in every JSON text with white space between its tokens, and
# in some whose strings hold the like.
_MAYBE_SPACED = r'[{}\[\]:,"][ \t\r\n]|[ \t\r\n][:,}\]]'
_PARSE = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text) -> Column:
    """True for an empty line or one holding only Unicode white space. The
    regex runs only for lines that don't start like an object."""
    t = _col(text)
    return ~t.startswith("{") & t.rlike(_BLANK)


def strip_space(text) -> Column:
    """The line without leading and trailing Unicode white space. The regex
    runs only for lines whose first or last character is white space, and these
    are only looked up in lines that don't begin and end like an object."""
    t = _col(text)
    edge = F.concat(F.substring(t, 1, 1), F.substring(t, -1, 1))
    return (F.when(t.startswith("{") & t.endswith("}"), t)
            .when(edge.rlike(r"(?U)\s"), F.regexp_replace(t, _EDGE_SPACE, "")).otherwise(t))


def allow_repeated_keys(lines: DataFrame) -> DataFrame:
    """``lines``, with the session set to read the last value of a repeated
    key. Everything that parses lines passes through here, as Spark takes this
    rule from a session setting only."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines


def wrapped_value(stripped) -> Column:
    """Variant ``{"v": <line>}`` of a stripped line, or NULL when it is not
    exactly one JSON value. Field access goes through ``$.v``."""
    s = _col(stripped)
    in_array = F.concat(F.lit("["), s, F.lit("]"))
    # Counting the values only reads the text, but doesn't know NaN and its like.
    # Both ways share one wrapped copy of the line.
    parses = F.exists(F.array(in_array), lambda t: F.json_array_length(t).isNotNull() | F.from_json(t, "variant", _PARSE).isNotNull())
    in_object = F.from_json(F.concat(F.lit('{"v":'), s, F.lit("}")), "variant", _PARSE)
    return F.when(parses & ~_odd_infinity(s), in_object)


def _odd_infinity(s: Column) -> Column:
    """Whether a value is spelled INF, -INF, +INF or +Infinity, which Spark
    reads but JSON writers don't produce. Only lines that hold such letters
    have their strings blanked out for the search."""
    outside = F.regexp_replace(s, _STRING, '""')
    return (s.contains("INF") | s.contains("+Infinity")) & outside.rlike(r"INF|\+Infinity")


def is_object_text(stripped) -> Column:
    """For a valid stripped line: whether its value is a JSON object."""
    return F.substring(_col(stripped), 1, 1) == F.lit("{")


def compact_json(stripped, value) -> Column:
    """Compact text of a valid stripped line and its ``wrapped_value``: no
    white space outside strings, keys in their original order, numbers as
    written, non-ASCII unescaped, and of a repeated key the last value at the
    first one's place."""
    text = _col(stripped)
    tidy = F.when(text.rlike(_MAYBE_SPACED), F.regexp_replace(text, _STRING + r"|[ \t\r\n]+", "$1")).otherwise(text)
    tokens = F.regexp_extract_all(text, F.lit(_STRING + r'|[^"\s]+'), F.lit(0))
    plain = F.array_join(F.transform(tokens, lambda t: F.when(t.contains("\\u"), _unescaped(t)).otherwise(t)), "")
    merged = merge_repeated_keys(F.when(_col(value).isNotNull(), F.make_valid_utf8(text)))
    return F.coalesce(merged, F.when(text.contains("\\u"), plain).otherwise(tidy))


def merge_repeated_keys(texts: Column) -> Column:
    """Compact text of each JSON text in which an object, at any depth,
    repeats a key. NULL for the others, whose text needs no such change."""
    @F.pandas_udf("string")
    def merged(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: _merged(text) if _repeats_keys(text) else None, na_action="ignore")

    return merged(texts)


def _repeats_keys(text: str) -> bool:
    repeats = []

    def note(pairs: list[tuple]) -> None:
        if len({key for key, _ in pairs}) < len(pairs):
            repeats.append(True)

    json.loads(text, object_pairs_hook=note, parse_int=len, parse_float=len)
    return bool(repeats)


def _merged(text: str) -> str:
    compact = json.dumps(json.loads(text), ensure_ascii=False, separators=(",", ":"))
    return compact.encode("utf-8", "replace").decode()


def _unescaped(literal: Column) -> Column:
    """A JSON string literal with its non-ASCII characters unescaped."""
    whole = F.get_json_object(F.concat(F.lit("["), literal, F.lit("]")), "$")
    return whole.substr(F.lit(2), F.length(whole) - F.lit(2))
