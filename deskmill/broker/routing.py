"""Route records to queues using fanout, direct and topic bindings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import first_match, translate_values
from deskmill.operators.joins import lookup
from deskmill.operators.relational import group_count

# Regex for each topic binding wildcard. Assumes every word of the routing key is prefixed with a dot.
WILDCARDS = {"*": r"\.[^.]*+", "#": r"(?:\..*)?"}
# Join key (``cue``) prefixes: a catch-all for every routing key, then prefixes for the full key and for a single word.
ANY_KEY, WHOLE_KEY, WORD = "any", "key:", "word:"


def route_records(records: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return one row per record and destination queue, with the number of matching ``bindings``.

    Each binding is indexed by one join key (``cue``) shared by all routing keys it matches, and each distinct routing
    key is expanded to a few join keys for an equi-join. Cost therefore scales with keys plus bindings, and a key is
    only regex-tested against wildcard bindings that share a join key. Routes are then joined back to the records.
    """
    route_cols = ["exchange_name", "routing_key"]
    routable = records.filter(F.col("exchange_name").isNotNull()).select(
        "record_id",
        "exchange_name",
        F.coalesce("routing_key", F.lit("")).alias("routing_key"),
    )
    key = F.col("routing_key")
    word_join_keys = F.transform(
        F.array_distinct(F.split(key, r"\.")), lambda word: F.concat(F.lit(WORD), word)
    )
    join_keys = F.concat(
        F.array(F.lit(ANY_KEY), F.concat(F.lit(WHOLE_KEY), key)), word_join_keys
    )
    exploded_keys = (
        routable.select(*route_cols).distinct().withColumn("cue", F.explode(join_keys))
    )
    candidates = lookup(
        exploded_keys, _index_bindings(bindings), ["exchange_name", "cue"], "inner"
    )
    matched = candidates.filter(
        F.col("pattern").isNull() | F.regexp_like(_with_leading_dot(key), "pattern")
    )
    routes = group_count(matched, *route_cols, "queue_name", name="bindings")
    routed = lookup(routable.distinct(), routes, route_cols, "inner")
    return routed.select(
        "record_id", "queue_name", "exchange_name", F.col("bindings").cast("int")
    )


def _index_bindings(bindings: DataFrame) -> DataFrame:
    """Index bindings by join key (``cue``). Wildcard bindings use their rarest literal word and get a regex ``pattern``."""
    exchange_type = F.col("exchange_type")
    key = F.col("binding_key")
    words = F.split(key, r"\.")
    wildcards = F.lit(list(WILDCARDS))
    has_wildcard = (exchange_type == "topic") & F.arrays_overlap(words, wildcards)
    join_key = first_match(
        [
            (exchange_type == "fanout", ANY_KEY),
            (exchange_type.isin("direct", "topic"), F.concat(F.lit(WHOLE_KEY), key)),
        ]
    )
    plain_index = bindings.filter(~has_wildcard).select(
        "exchange_name", "queue_name", join_key.alias("cue")
    )

    literals = bindings.filter(has_wildcard).withColumn(
        "word", F.explode_outer(F.array_except(words, wildcards))
    )
    with_counts = lookup(
        literals,
        group_count(literals, "exchange_name", "word"),
        ["exchange_name", "word"],
    )
    rarest_word_key = F.coalesce(
        F.concat(F.lit(WORD), F.min(F.struct("n", "word"))["word"]), F.lit(ANY_KEY)
    )
    wildcard_index = with_counts.groupBy(
        "exchange_name", "queue_name", "binding_key"
    ).agg(rarest_word_key.alias("cue"))
    return plain_index.unionByName(
        wildcard_index.withColumn("pattern", _topic_pattern(key)).drop(key),
        allowMissingColumns=True,
    )


def _with_leading_dot(key: Column) -> Column:
    """Prepend a dot so that every word is dot-prefixed. An empty key has no words and stays empty."""
    return F.when(key == "", "").otherwise(F.concat(F.lit("."), key))


def _topic_pattern(key: Column) -> Column:
    def word_to_regex(word: Column) -> Column:
        escaped = F.regexp_replace(word, r"\p{Punct}", r"\\$0")
        return translate_values(word, WILDCARDS, F.concat(F.lit(r"\."), escaped))

    pattern = F.when(key == "", "").otherwise(
        F.array_join(F.transform(F.split(key, r"\."), word_to_regex), "")
    )
    return F.concat(F.lit(r"(?s)\A"), pattern, F.lit(r"\z"))
