"""Render canonical turns as a single training text with a loss mask, and parse it back to turns.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST][ANSWER]Hi</s>[ROLE]tool[/ROLE]42[/TURN]

Text is escaped to prevent turn injection. The first character of each control string is replaced
with an entity, as is the `&` of any literal escape entity. All other characters are unchanged.
"""

import codecs
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.support.columns import let, running_totals

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Any other role name is written between ROLE and ROLE_END.
ROLE = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
TRAINED_ROLE = "assistant"
_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values())
CONTROL_STRINGS = (BOS_TOKEN, *_OPENERS, *_CLOSERS, ROLE, ROLE_END, TURN_END)
ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Apply the chat template to `turns`, adding the `formatted` and `loss_spans` columns.

    Each span covers one assistant text, with zero-based `start` and exclusive `end` offsets in code
    points. A null role or text is treated as empty. Empty `turns` yield only the BOS token, and
    null `turns` yield nulls. Other columns and duplicate rows are passed through.
    """

    def build_result(written: Column) -> Column:
        text = concat(
            lit(BOS_TOKEN), array_join(transform(written, _concat_turn_parts), "")
        )
        return struct(text.alias("formatted"), _loss_spans(written).alias("loss_spans"))

    results = array(let(transform("turns", _render_turn), build_result))
    return conversations.drop("formatted", "loss_spans").select("*", inline(results))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns."""
    opener = (
        f"{_alternation_pattern(_OPENERS)}|{re.escape(ROLE)}.*?{re.escape(ROLE_END)}"
    )
    closer = _alternation_pattern([*_CLOSERS, TURN_END])
    pattern = lit(rf"(?s)({opener})((?:[^<\[]++|(?!{closer}).)*+)(?:{closer})")

    def parse_turn(opening: Column, text: Column) -> Column:
        role_cases = [
            when(opening == marker, role) for role, (marker, _) in ROLE_MARKERS.items()
        ]
        custom_role = substring(
            opening, len(ROLE) + 1, length(opening) - len(ROLE + ROLE_END)
        )
        role = coalesce(*role_cases, unescape(custom_role))
        return struct(role.alias("role"), unescape(text).alias("text"))

    return zip_with(
        *[regexp_extract_all(formatted, pattern, group) for group in (1, 2)], parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans without a separator."""

    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            span_bytes = substr(
                utf32_bytes, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return unescape(
                decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return array_join(transform(loss_spans, extract_span_text), "")

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
    return let(encode(formatted, "UTF-32"), concat_spans)


def escape(text: Column) -> Column:
    """Escape all control strings in the text. `unescape` restores the original."""
    for char, entity in ESCAPE_ENTITIES.items():
        suffixes = [
            token[1:]
            for token in (*CONTROL_STRINGS, *ESCAPE_ENTITIES.values())
            if token[0] == char
        ]
        text = regexp_replace(
            text, f"{re.escape(char)}(?={_alternation_pattern(suffixes)})", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    for char, entity in reversed(ESCAPE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(char))
    return text


def _render_turn(turn: Column) -> Column:
    role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))

    def get_marker(index: int, default: Column) -> Column:
        marker_cases = [
            when(role == name, markers[index]) for name, markers in ROLE_MARKERS.items()
        ]
        return coalesce(*marker_cases, default)

    return struct(
        get_marker(0, concat(lit(ROLE), escape(role), lit(ROLE_END))).alias("opening"),
        escape(text).alias("text"),
        get_marker(1, lit(TURN_END)).alias("closing"),
        (role == TRAINED_ROLE).alias("trained"),
    )


def _concat_turn_parts(written: Column) -> Column:
    return concat(written["opening"], written["text"], written["closing"])


def _loss_spans(written: Column) -> Column:
    def build_spans(turn_offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = len(BOS_TOKEN) + turn_offsets[index] + length(turn["opening"])
            end = start + length(turn["text"])
            return when(turn["trained"], struct(start.alias("start"), end.alias("end")))

        return array_compact(transform(written, build_span))

    return let(
        running_totals(
            transform(written, lambda turn: length(_concat_turn_parts(turn)))
        ),
        build_spans,
    )


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
