"""Recover records from malformed JSON lines without imputing any values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions import times
from logkiln.functions.fields import is_single_json_object
from logkiln.schemas import LOG_FIELDS, to_ddl

# Matches an escape sequence, an opening brace plus its first key's opening quote, a quote or JSON
# structural character, or a run of any other text.
_TOKEN = r'(?s)\\.?|\{\s*+"|["\[\]{},]|[^"\[\]{},\\]++'

# An object's `start` offset in the line, its members' end offsets (`ends`), and whether it is closed.
_SPAN_SCHEMA = "struct<start: int, ends: array<int>, is_closed: boolean>"
_PARSER_STATE_SCHEMA = f"struct<at: int, depth: int, in_text: boolean, open: {_SPAN_SCHEMA}, spans: array<{_SPAN_SCHEMA}>>"


def salvage_records(malformed_lines: DataFrame) -> DataFrame:
    """Recover records from each `line` and label each with the `repair` applied.

    - `cut_off`: the object was truncated. Complete fields are kept and the rest are null.
    - `unwrapped`: the object was inside an array or embedded in other text.
    - `retyped`: a number was quoted, fractional or out of range. Values that fail to cast are null.

    Records without a parseable timestamp or a non-empty service are unusable and are dropped.
    """
    passthrough_cols = [
        name for name in malformed_lines.columns if name not in ("line", "reason")
    ]
    is_wrapped = ~F.col("line").rlike(r"\A\s*\{") | (F.size("objects") > 1)
    repair = (
        F.when(F.col("is_cut_off"), "cut_off")
        .when(F.col("is_wrapped"), "unwrapped")
        .otherwise("retyped")
    )
    string_fields = F.from_json("object", to_ddl(dict.fromkeys(LOG_FIELDS, "string")))
    records = (
        malformed_lines.withColumn("objects", _extract_objects(F.col("line")))
        .select(*passthrough_cols, is_wrapped.alias("is_wrapped"), F.inline("objects"))
        .select(
            *passthrough_cols, repair.alias("repair"), F.inline(F.array(string_fields))
        )
    )
    status = _try_cast_decimal("status")
    has_valid_timestamp = times.epoch_seconds_to_timestamp(
        times.parse_epoch_seconds(F.col("timestamp"))
    ).isNotNull()
    return records.filter(has_valid_timestamp & (F.col("service") != "")).withColumns(
        {
            "status": F.when(status % 1 == 0, status).try_cast("int"),
            "latency_ms": F.round(_try_cast_decimal("latency_ms")).try_cast("bigint"),
        }
    )


def _extract_objects(line: Column) -> Column:
    """Extract each JSON `object` in a line, closing truncated ones and flagging them `is_cut_off`."""

    def make_object(text: Column, is_truncated: Column) -> Column:
        return F.struct(text.alias("object"), is_truncated.alias("is_cut_off"))

    def make_complete_object(text: Column) -> Column:
        return make_object(text, F.lit(False))

    def find_longest_valid_prefix(span: Column) -> Column:
        def keep_first_valid(acc: Column, end: Column) -> Column:
            text = F.concat(
                F.substr(line, span.start + 1, end - span.start), F.lit("}")
            )
            is_truncated = ~span.is_closed | (end < F.array_max(span.ends))
            return F.coalesce(
                acc,
                F.when(is_single_json_object(text), make_object(text, is_truncated)),
            )

        null_object = F.lit(None).cast("struct<object: string, is_cut_off: boolean>")
        return F.aggregate(F.reverse(span.ends), null_object, keep_first_valid)

    is_single_value = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    elements = F.from_json(line, "array<string>")
    is_flat_array = F.forall(
        elements, lambda text: ~text.startswith("[").eqNullSafe(True)
    )
    return (
        F.when(is_single_json_object(line), F.array(make_complete_object(line)))
        .when(
            is_single_value & is_flat_array, F.transform(elements, make_complete_object)
        )
        .otherwise(
            F.array_compact(
                F.transform(_find_object_spans(line), find_longest_valid_prefix)
            )
        )
    )


def _find_object_spans(line: Column) -> Column:
    """Locate top-level JSON objects in arbitrary text by tracking bracket nesting to any depth."""

    def make_span(
        start: Column, ends: Column, is_closed: Column | bool = False
    ) -> Column:
        return F.struct(start, ends, F.lit(is_closed)).cast(_SPAN_SCHEMA)

    def append_member_end(state: Column, is_closed: Column | bool = False) -> Column:
        return make_span(
            state.open.start, F.array_append(state.open.ends, state.at), is_closed
        )

    def consume_token(state: Column, token: Column) -> Column:
        has_quote = token.endswith('"') & ~token.startswith("\\")
        starts_object = (state.depth == 0) & has_quote & token.startswith("{")
        in_structure = starts_object | (state.depth > 0) & ~state.in_text
        is_opening = in_structure & F.left(token, F.lit(1)).isin("{", "[")
        is_closing = in_structure & token.isin("}", "]")
        is_top_level = in_structure & (state.depth == 1)
        finished_span = F.when(token == "}", append_member_end(state, True)).otherwise(
            state.open
        )
        return F.struct(
            state.at + F.length(token),
            state.depth + is_opening.cast("int") - is_closing.cast("int"),
            state.in_text != (has_quote & (starts_object | (state.depth > 0))),
            F.when(starts_object, make_span(state.at, F.array()))
            .when(is_top_level & (token == ","), append_member_end(state))
            .otherwise(state.open),
            F.when(
                is_top_level & is_closing, F.array_append(state.spans, finished_span)
            ).otherwise(state.spans),
        ).cast(_PARSER_STATE_SCHEMA)

    def finalize_spans(state: Column) -> Column:
        # Ignore a trailing unquoted value, since it may be a truncated number.
        last_span = F.when(
            line.rlike(r'["\]}]\s*+\z'), append_member_end(state)
        ).otherwise(state.open)
        return F.when(
            state.depth > 0, F.array_append(state.spans, last_span)
        ).otherwise(state.spans)

    initial_state = F.struct(
        F.lit(0), F.lit(0), F.lit(False), F.lit(None), F.array()
    ).cast(_PARSER_STATE_SCHEMA)
    return F.aggregate(
        F.regexp_extract_all(line, F.lit(_TOKEN), 0),
        initial_state,
        consume_token,
        finalize_spans,
    )


def _try_cast_decimal(col_name: str) -> Column:
    return F.col(col_name).try_cast("decimal(30, 6)")
