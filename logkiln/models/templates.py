"""Mine templates from log messages without predefined patterns for variable fields.

Each distinct line starts as its own template. In each pass, a template's anchors are the half of
its words that occur most often at the same position in templates of the same length. Templates are
grouped by anchors, and positions with enough distinct words in a group become wildcards, which
merges the templates. Grouping by anchors avoids pairwise comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.operators.skew import lookup
from logkiln.storage.scratch import Stored, store

WILDCARD = "<*>"

_POSITION_KEYS = ("length", "position")


def mine_templates(events: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return each `template` with its `lines` and `variants` counts, `example` and time range.

    Every non-blank line of every message counts towards exactly one template, including stack
    trace frames. A position needs at least `min_variants` distinct words to become a wildcard;
    with the default, "login failed" and "login succeeded" remain separate templates.
    """
    normalized_line = F.trim(F.regexp_replace("line", r"\s+", " "))
    lines = (
        events.select("event_time", F.explode(F.split("message", "\n")).alias("line"))
        .groupBy(normalized_line.alias("template"))
        .agg(
            F.count("*").alias("lines"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter(F.col("template") != "")
        .withColumns(
            {"variants": F.lit(1).cast("bigint"), "example": F.col("template")}
        )
    )
    templates = store(lines, "templates")
    while True:
        merged = _merge_similar_templates(templates.rows, min_variants)
        if merged.row_count == templates.row_count:
            break
        templates = merged
    return merged.rows.select(
        "template", "lines", "variants", "example", "first_seen", "last_seen"
    )


def _merge_similar_templates(templates: DataFrame, min_variants: int) -> Stored:
    templates = templates.withColumn("id", F.unhex(F.md5("template")))
    words = store(_explode_words_with_anchors(templates), "words").rows
    wildcard_positions = (
        words.filter(~F.col("is_anchor"))
        .groupBy("anchors", *_POSITION_KEYS)
        .agg(
            F.count_distinct("word").alias("variants"),
            F.max(_is_wildcard()).alias("is_open"),
        )
        .filter((F.col("variants") >= min_variants) | F.col("is_open"))
        .select("anchors", *_POSITION_KEYS, F.lit(WILDCARD).alias("mark"))
    )
    masked_word = F.struct("position", F.coalesce("mark", "word").alias("word"))
    rewritten = (
        lookup(words, wildcard_positions, ["anchors", *_POSITION_KEYS])
        .groupBy("id")
        .agg(
            F.array_join(F.sort_array(F.collect_list(masked_word))["word"], " ").alias(
                "template"
            )
        )
    )
    merged = (
        templates.drop("template")
        .join(rewritten, "id")
        .groupBy("template")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("variants").alias("variants"),
            F.min("example").alias("example"),
        )
    )
    return store(merged, "templates")


def _explode_words_with_anchors(templates: DataFrame) -> DataFrame:
    """Return one row per word, with an `is_anchor` flag and a hash of its template's `anchors`."""
    word_array = F.split("template", " ")
    words = templates.select(
        "id",
        F.size(word_array).alias("length"),
        F.posexplode(word_array).alias("position", "word"),
    )
    frequent_words = (
        words.filter(~_is_wildcard())
        .groupBy(*_POSITION_KEYS, "word")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") > 1)
    )
    support = F.when(_is_wildcard(), 0).otherwise(F.coalesce("support", F.lit(1)))
    template_window = Window.partitionBy("id")
    # Ties share a rank, so words with equal support are either all anchors or all non-anchors.
    in_top_half = F.rank().over(template_window.orderBy(F.desc("support"))) <= F.ceil(
        F.col("length") / 2
    )
    anchor_hash = F.when(F.col("is_anchor"), F.xxhash64("position", "word"))
    return (
        lookup(words, frequent_words, [*_POSITION_KEYS, "word"])
        .withColumn("support", support)
        .withColumn("is_anchor", in_top_half)
        .withColumn("anchors", F.bit_xor(anchor_hash).over(template_window))
        .drop("support")
    )


def _is_wildcard() -> Column:
    return F.col("word") == WILDCARD
