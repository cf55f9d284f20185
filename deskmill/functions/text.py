"""Tokenization helpers that split text into arrays of lines, words or search terms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column, bind, indices

# Standard English stop words for full-text search.
STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)

HAN = r"\p{IsHan}"
# ASCII comes first so that most characters match without a Unicode script lookup.
_WORD_RUN = r"[a-z0-9_[\p{L}\p{N}&&[^\p{IsHan}]]]++"
# Letters, digits and underscores; a single inner dot or apostrophe does not end the word.
WORD_PATTERN = rf"{_WORD_RUN}(?:['.]{_WORD_RUN})*+"


def split_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def split_words(line: ColumnOrName) -> Column:
    """Split a line on single spaces, dropping trailing empty strings.

    An empty line returns one empty string, and a line of only spaces returns an empty array.
    """
    line = as_column(line)
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )


def extract_tokens(text: ColumnOrName, pattern: str) -> Column:
    """Lowercase the text and extract all matches of a regular expression."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def split_tokens(text: ColumnOrName, separator: str = r"\s+") -> Column:
    """Lowercase the text and split it on a regular expression, dropping empty tokens."""
    return F.array_remove(F.split(F.lower(text), separator), "")


def standard_tokens(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words and individual Han characters, keeping stop words."""
    return extract_tokens(text, f"{WORD_PATTERN}|{HAN}")


def extract_words_and_han_runs(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words and runs of consecutive Han characters."""
    return extract_tokens(text, f"{WORD_PATTERN}|{HAN}++")


def is_han_run(token: ColumnOrName) -> Column:
    """Check whether a token from `extract_words_and_han_runs` is a run of two or more Han characters."""
    return as_column(token).rlike(rf"\A{HAN}{HAN}")


def remove_stop_words(
    tokens: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Remove stop words from an array of lowercase tokens. ``stop_words`` may use any case."""
    return F.filter(tokens, lambda token: ~_is_stop_word(token, stop_words))


def ngrams(tokens: ColumnOrName, n: int = 2, separator: str = " ") -> Column:
    """Build n-grams by joining each sequence of ``n`` consecutive tokens with the separator."""

    def build_ngrams(items: Column) -> Column:
        starts = indices(F.size(items) - n + 1)
        return F.transform(
            starts,
            lambda start: F.concat_ws(separator, *(items[start + i] for i in range(n))),
        )

    return bind(as_column(tokens), build_ngrams)


def token_counts(tokens: ColumnOrName) -> Column:
    """Return a (term, tf) struct per distinct token. Counting within the row avoids shuffling all tokens."""

    def count_terms(terms: Column) -> Column:
        return _map_runs(
            terms,
            lambda start, length: F.struct(
                terms[start].alias("term"), length.alias("tf")
            ),
        )

    return bind(F.sort_array(tokens), count_terms)


def token_positions(
    tokens: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a (term, tf, positions) struct per distinct token. Stop words are removed but leave position gaps."""
    indexed = F.transform(
        tokens,
        lambda token, position: F.struct(
            token.alias("term"), position.alias("position")
        ),
    )
    filtered = F.filter(indexed, lambda item: ~_is_stop_word(item["term"], stop_words))

    def group_by_term(sorted_tokens: Column) -> Column:
        def build_posting(start: Column, length: Column) -> Column:
            positions = F.slice(sorted_tokens, start + 1, length)["position"]
            return F.struct(
                sorted_tokens[start]["term"].alias("term"),
                length.alias("tf"),
                positions.alias("positions"),
            )

        return bind(
            sorted_tokens["term"], lambda terms: _map_runs(terms, build_posting)
        )

    return bind(F.sort_array(filtered), group_by_term)


def _is_stop_word(token: Column, stop_words: Sequence[str]) -> Column:
    return token.isin([word.lower() for word in stop_words])


def _map_runs(
    sorted_values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each run of equal values in a sorted array already bound with `bind`."""
    run_starts = F.filter(
        indices(F.size(sorted_values)),
        lambda i: ~sorted_values[i].eqNullSafe(F.get(sorted_values, i - 1)),
    )

    def transform_runs(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: func(
                start, F.coalesce(F.get(starts, i + 1), F.size(sorted_values)) - start
            ),
        )

    return bind(run_starts, transform_runs)
