"""Shared DuckDB SQL fragments for the reference queries in each package's ``sql`` module."""

from deskmill.functions.text import STOP_WORDS

STOP_LIST = "(" + ", ".join(f"'{word}'" for word in STOP_WORDS) + ")"
_WORD_RUN = r"(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}]|_)+"
WORD_PATTERN = rf"{_WORD_RUN}(?:[''.]{_WORD_RUN})*"

COMPLETE_POINTS = """(
    SELECT * FROM labelled_points
    WHERE len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12)"""


def try_cast_integer(text: str, data_type: str = "BIGINT") -> str:
    """Build SQL that parses ``text`` as an integer, or returns null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def number(text: str) -> str:
    """Build SQL that parses ``text`` as a finite double, or returns null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"
    )


def json_object(text: str) -> str:
    """Build SQL that casts ``text`` to JSON, or returns null if it is not a complete object."""
    return rf"try_cast(CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{') THEN {text} END AS JSON)"


def topic_records(topic: str) -> str:
    """Build a subquery for a topic's deduplicated records, with the parsed body as ``doc``."""
    distinct_records = f"(SELECT DISTINCT * FROM queue_records WHERE topic = '{topic}')"
    return f"(SELECT *, {json_object('body')} AS doc FROM {distinct_records})"


def words(line: str) -> str:
    """Build SQL that splits a line on single spaces and drops trailing empty strings."""
    return f"CASE WHEN regexp_full_match({line}, ' +') THEN [] ELSE string_split(rtrim({line}, ' '), ' ') END"


def standard_tokens(text: str) -> str:
    """Build SQL that tokenizes text into lowercase words and individual Han characters."""
    return rf"regexp_extract_all(lower({text}), '\p{{Han}}|{WORD_PATTERN}')"
