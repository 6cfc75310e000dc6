"""Normalize chat records with different layouts to canonical turns, using only built-in functions.

A record's schema fingerprint is the hash of its nested field paths. Each distinct fingerprint is
matched to a declared layout once, and records are then joined to their layout by fingerprint. To
support a new record format, declare another `Layout`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    isnull,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

TURNS_TYPE = "array<struct<role:string,text:string>>"
PATH_DEPTH = 4


class Turn(NamedTuple):
    """Maps a field to a single turn. Non-empty `appended` fields are added after a blank line.

    An optional turn is omitted if its field is missing or empty. Fields are dotted paths.
    """

    role: str
    field: str
    appended: Sequence[str] = ()
    optional: bool = False

    def paths(self) -> list[str]:
        """Return the required field paths."""
        return [] if self.optional else [self.field]

    def turns(self, record: Column) -> Column:
        """Extract an array of at most one turn from a record."""
        appended_texts = [
            nullif(_get_text_field(record, field), lit("")) for field in self.appended
        ]
        text = concat_ws("\n\n", _get_text_field(record, self.field), *appended_texts)
        turns = array(_build_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


class Messages(NamedTuple):
    """Maps each element of a message array to a turn, applying the role aliases in `renamed`.

    If `part` is set, the text may also be an array of objects whose `part` fields are concatenated.
    """

    field: str
    role: str
    text: str
    renamed: Mapping[str, str] = {}
    part: str | None = None

    def paths(self) -> list[str]:
        """Return the required field paths."""
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return [f"{self.field}[].{self.role}", f"{self.field}[].{text_path}"]

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a record, one per message."""

        def parse_message(message: Column) -> Column:
            role = _get_text_field(message, self.role)
            text = _get_text_field(message, self.text)
            role_cases = [when(role == old, new) for old, new in self.renamed.items()]
            if self.part:
                parts = transform(
                    _get_array_field(message, self.text),
                    lambda part: _get_text_field(part, self.part),
                )
                text = coalesce(array_join(parts, ""), text)
            return _build_turn(coalesce(*role_cases, role), text)

        return transform(_get_array_field(record, self.field), parse_message)


class Layout(NamedTuple):
    """A named record format and the ordered mappings that produce its turns."""

    name: str
    parts: Sequence[Turn | Messages]

    def paths(self) -> list[str]:
        """Return the required field paths."""
        return [path for part in self.parts for path in part.paths()]


_SYSTEM = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

# Order matters: a record matches the first layout whose required paths are all present.
LAYOUTS = (
    Layout(
        "message_parts", [_SYSTEM, Messages("messages", "role", "content", part="text")]
    ),
    Layout("messages", [_SYSTEM, Messages("messages", "role", "content")]),
    Layout(
        "speakers", [_SYSTEM, Messages("conversations", "from", "value", _ROLE_ALIASES)]
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            Turn("user", "instruction", appended=["input"]),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            _SYSTEM,
            Turn("user", "instruction", appended=["context"]),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")]
    ),
    Layout(
        "response", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")]
    ),
    Layout(
        "question", [_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")]
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each row's JSON `record` and return `conv_id`, `fingerprint`, `layout` and `turns`.

    Each turn has a `role` and `text`, with nulls replaced by empty strings. Extra fields and field
    order are ignored. Records that are null, are invalid JSON or match no layout are kept with
    null layout and turns. Null ids and duplicate rows are passed through.
    """
    layout_lookup = materialize(
        profile_schemas(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = _with_paths(records).withColumn("fingerprint", xxhash64("paths"))
    record = col("record")
    mappings = [
        when(col("layout") == name, concat(*[part.turns(record) for part in parts]))
        for name, parts in layouts
    ]
    return lookup_join(
        fingerprinted, layout_lookup, ["fingerprint"], "left", spread_by="conv_id"
    ).select("conv_id", "fingerprint", "layout", coalesce(*mappings).alias("turns"))


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each schema's `fingerprint`, `paths`, `n_records` and `layout` (null if unmatched)."""
    layout_cases = [
        when(size(array_except(lit(layout.paths()), "paths")) == 0, layout.name)
        for layout in layouts
    ]
    return (
        _with_paths(records)
        .groupBy(xxhash64("paths").alias("fingerprint"), "paths")
        .agg(count("*").alias("n_records"))
        .withColumn("layout", coalesce(*layout_cases))
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of `turn`, `role` and `text` into an ordered `turns` array per `conv_id`.

    Rows with a null `turn` sort last, ties are broken by role and text, and duplicates are kept.
    Rows with a null id form one conversation.
    """
    message = _build_turn(sanitize_text("role"), sanitize_text()).alias("said")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", message)))
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def _with_paths(records: DataFrame) -> DataFrame:
    parsed = records.select("conv_id", try_parse_json("record").alias("record"))
    return parsed.withColumn(
        "paths", sort_array(_leaf_paths(col("record"), None, PATH_DEPTH))
    )


def _leaf_paths(value: Column, path: Column | None, depth: int) -> Column:
    """Return the distinct leaf field paths of a value, such as `messages[].role`."""
    if depth == 0:
        return array(path)
    elements = value.try_cast("array<variant>")
    prefix = when(elements.isNull(), path).otherwise(
        concat_ws("", lit(path), lit("[]"))
    )

    def get_element_paths(element: Column) -> Column:
        def get_field_paths(field: Column) -> Column:
            return _leaf_paths(
                field["value"], concat_ws(".", prefix, field["key"]), depth - 1
            )

        fields = map_entries(element.try_cast("map<string,variant>"))
        return coalesce(
            flatten(transform(fields, get_field_paths)), array_compact(array(prefix))
        )

    element_paths = transform(coalesce(elements, array(value)), get_element_paths)
    return array_distinct(flatten(element_paths))


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _get_text_field(value: Column, field: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{field}", "string"), lit(""))


def _get_array_field(value: Column, field: str) -> Column:
    return try_variant_get(value, f"$.{field}", "array<variant>")
