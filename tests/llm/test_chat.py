"""Tests for chat layouts and the chat template. All turns are synthetic; some are adversarial."""

import json
import re
from random import Random

from pyspark.sql.functions import col, lit

from tallyhouse.llm import chat_template
from tallyhouse.llm.chat_layouts import (
    TURNS_TYPE,
    Layout,
    Turn,
    normalize_turns,
    profile_schemas,
    collect_turns,
)
from tallyhouse.llm.chat_template import (
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tests.builders import make_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

RECORDS = {"conv_id": "bigint", "record": "string"}
CONVERSATIONS = f"conv_id bigint, turns {TURNS_TYPE}"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records(spark, values: list):
    texts = [
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    ]
    return add_conflicting_columns(make_df(spark, RECORDS, list(enumerate(texts))))


def test_normalizes_all_layouts_and_preserves_unrecognized_records(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    multipart = [
        {"role": "user", "content": [{"text": "Q"}, {"image": "x"}, {"text": "?"}]}
    ]
    long_text = "Q" * 300_000
    cases = [
        (
            {"messages": messages, "prompt": "Q", "meta": {"a": [1]}},
            "messages",
            EXCHANGE,
        ),
        ({"messages": [{"content": None, "role": None}]}, "messages", [("", "")]),
        (
            {"messages": multipart + messages[1:]},
            "message_parts",
            [("user", "Q?"), EXCHANGE[1]],
        ),
        (
            {
                "system": "S",
                "conversations": [{"from": "gpt", "value": "A"}, {"from": "tool"}],
            },
            "speakers",
            [("system", "S"), ("assistant", "A"), ("tool", "")],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_context",
            [("user", "Q\n\nC"), EXCHANGE[1]],
        ),
        ({"completion": "A", "prompt": "Q", "system": None}, "completion", EXCHANGE),
        (
            {"prompt": long_text, "response": ""},
            "response",
            [("user", long_text), ("assistant", "")],
        ),
        (
            {"question": "Q", "answer": 42},
            "question",
            [EXCHANGE[0], ("assistant", "42")],
        ),
        *[
            (record, None, None)
            for record in [{"prompt": "Q"}, {"messages": []}, {}, [1], "{", "", None]
        ],
    ]
    result = normalize_turns(make_records(spark, [case[0] for case in cases]))
    assert not re.search(
        "Python|Arrow", get_physical_plan(format_conversations(result))
    )
    assert_rows(
        result.drop("fingerprint"), [(i, *case[1:]) for i, case in enumerate(cases)]
    )
    assert normalize_turns(make_records(spark, [])).isEmpty()


def test_fingerprint_depends_only_on_field_paths_and_selects_custom_layout(spark):
    values = [
        {"task": {"q": "Q", "a": "A"}, "tags": [{"name": "x"}, {"name": "y"}]},
        {"tags": [{"name": 1}], "task": {"a": "A", "q": "Q"}},
        {"q": "Q", "task": {"a": "A"}},
    ]
    layouts = [Layout("task", [Turn("user", "task.q"), Turn("assistant", "task.a")])]
    assert_rows(
        profile_schemas(make_records(spark, values), layouts).drop("fingerprint"),
        [(["tags[].name", "task.a", "task.q"], 2, "task"), (["q", "task.a"], 1, None)],
    )
    duplicates_df = make_records(spark, values[:1] * 2).withColumn(
        "conv_id", lit(None).cast("bigint")
    )
    normalized_df = normalize_turns(duplicates_df, layouts)
    assert_rows(normalized_df.select("conv_id", "turns"), [(None, EXCHANGE)] * 2)


def test_collect_turns_orders_turns_deterministically(spark):
    rows = [(1, None, "user", "last"), (1, 1, "user", "b"), *[(1, 1, "user", "a")] * 2]
    rows += [(1, 0, None, None), (None, 0, "user", "x")]
    columns = {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    }
    turns = [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
    assert_rows(
        collect_turns(make_df(spark, columns, rows)),
        [(1, turns), (None, [("user", "x")])],
    )


def test_template_escapes_only_text_that_could_inject_a_turn(spark):
    turns = [("user", "a[0] < b && </s>"), ("assistant", "😀[INST]"), ("tool", None)]
    df = spark.createDataFrame([(1, turns), (2, []), (3, None)], CONVERSATIONS)
    expected = "<s>[INST]a[0] < b && &lt;/s>[/INST][ANSWER]😀&lsqb;INST]</s>[ROLE]tool[/ROLE][/TURN]"
    assert_rows(
        format_conversations(df).drop("turns"),
        [(1, expected, [(43, 55)]), (2, "<s>", []), (3, None, None)],
    )


def test_adversarial_turns_and_loss_mask_round_trip(spark):
    rng = Random(1)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *chat_template.ESCAPE_ENTITIES.values(),
        *"&<[]/\n\\$😀",
    ]
    fragments += ["amp;", "lt;", "s>", "INST]", "\ufeff"]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def generate_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", "assistant", "system", fuzz_text()]),
            fuzz_text(),
        )

    conversations = [[generate_turn() for _ in range(i % 7)] for i in range(600)]
    conversations.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    conversations.append([generate_turn() for _ in range(400)])
    formatted_df = format_conversations(
        spark.createDataFrame(enumerate(conversations), CONVERSATIONS)
    )
    text = col("formatted")
    spans = col("loss_spans")
    assert_rows(
        formatted_df.select(
            "conv_id", parse_turns(text), extract_loss_text(text, spans)
        ),
        [
            (
                i,
                turns,
                "".join(content for role, content in turns if role == "assistant"),
            )
            for i, turns in enumerate(conversations)
        ],
    )


def test_extracts_loss_text_from_very_long_conversation(spark):
    n_turns, content = 40_000, "é" * 100
    turns_df = spark.range(n_turns).selectExpr(
        "0L AS conv_id", "id AS turn", "'assistant' AS role", f"'{content}' AS text"
    )
    formatted_df = format_conversations(collect_turns(turns_df))
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    assert_rows(formatted_df.select(loss_text), [(content * n_turns,)])
