"""Tests for normalizing chat records into turns and round-tripping them through templates, using synthetic data."""

import json
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import array_join, col, lit

from gangway.llm import chat_layouts
from gangway.llm.chat_layouts import (
    TURNS_SCHEMA,
    Turn,
    normalize_turns,
    build_schema_catalog,
)
from gangway.llm.chat_template import ChatTemplate, collect_turns
from gangway.llm.queries import chat_report, read_corpus_table
from tests.support import assert_rows, physical_plan

CHAT_TURNS = [("user", "q"), ("assistant", "a")]
MESSAGES = [{"role": role, "content": text} for role, text in CHAT_TURNS]
RECORDS = [
    ({"messages": MESSAGES, "meta": {"tags": [1]}}, "messages", CHAT_TURNS),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "q"}, {"image": 1}, {"text": "!"}],
                }
            ]
        },
        "messages",
        [("user", "q!")],
    ),
    (
        {"messages": [{"role": None, "content": None}, None]},
        "messages",
        [("", ""), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        CHAT_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}]}]},
        "contents",
        CHAT_TURNS[1:],
    ),
    (
        {"prompt": MESSAGES[:1], "completion": MESSAGES[1:]},
        "prompt_messages",
        CHAT_TURNS,
    ),
    (
        {"prompt": '[{"role": 1}]', "completion": 42},
        "prompt_completion",
        [("user", '[{"role": 1}]'), ("assistant", "42")],
    ),
    (
        {"instruction": "q", "input": "", "output": "a", "system": None},
        "instruction_output",
        CHAT_TURNS,
    ),
    (
        {"instruction": "q", "context": "c", "response": "a"},
        "instruction_response",
        [("user", "q\n\nc"), CHAT_TURNS[1]],
    ),
    (
        {"answer": "a", "question": "q", "system": "s"},
        "question_answer",
        [("system", "s"), *CHAT_TURNS],
    ),
    (
        {"prompt": "q", "completion": "a", "response": "later"},
        "prompt_completion",
        CHAT_TURNS,
    ),
    (
        {"prompt": "q" * 10**6, "response": "a"},
        "prompt_response",
        [("user", "q" * 10**6), CHAT_TURNS[1]],
    ),
    ({"prompt": "q"}, None, None),
    ([1, 2], None, None),
]


def test_selects_layout_by_schema_fingerprint(frame):
    cases = [
        *((json.dumps(record), *rest) for record, *rest in RECORDS),
        *((invalid, None, None) for invalid in (None, "", "{oops")),
    ] * 2
    records_df = frame(
        "key int, record string", [(key, case[0]) for key, case in enumerate(cases)]
    )
    rows = normalize_turns(
        records_df.withColumns(dict.fromkeys(["layout", "turns", "paths"], lit("mine")))
    ).collect()
    actual = {
        row.key: (row.layout, row.turns and list(map(tuple, row.turns)), row.paths)
        for row in rows
    }
    assert actual == {
        key: (layout, turns, "mine") for key, (_, layout, turns) in enumerate(cases)
    }


def test_schema_catalog_ignores_values_and_key_order_and_accepts_custom_layouts(frame):
    texts = [
        '{"data": {"in": "q", "out": "a"}}',
        '{"data": {"out": 1, "in": null}}',
        '{"list": [{"a": 1}, {"b": 2}]}',
    ]
    records_df = frame("record string", texts)
    layouts = {"nested": [Turn("user", "data.in"), Turn("assistant", "data.out")]}
    assert_rows(
        build_schema_catalog(records_df, layouts).select(
            "n_records", "layout", array_join("paths", " ")
        ),
        [
            (2, "nested", "$ $.data $.data.in $.data.out"),
            (1, None, "$ $.list $.list[] $.list[].a $.list[].b"),
        ],
    )
    assert (
        list(
            map(
                tuple,
                normalize_turns(records_df, layouts)
                .where(col("record") == texts[0])
                .first()
                .turns,
            )
        )
        == CHAT_TURNS
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "«end»")]
)
def test_adversarial_text_round_trips_and_loss_spans_cover_only_assistant_turns(
    frame, template
):
    markers = [template.opening, template.separator, template.closing]
    rng = random.Random(0)
    fragments = [
        *markers,
        *template.reserved,
        "\\",
        "<",
        "/s>",
        "\n",
        "$1",
        "é",
        "😀",
        "\0",
        " ",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    sizes = [*range(40), 5000]
    conversations = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(size)
        ]
        for size in sizes
    ]
    formatted_df = template.format(frame(f"turns {TURNS_SCHEMA}", conversations))
    parsed_cols = template.parse(col("formatted")), template.trained_texts(
        col("formatted"), col("loss_spans")
    )
    rows = formatted_df.select("formatted", *parsed_cols).collect()
    for turns, (text, parsed_turns, loss_texts) in zip(
        conversations, rows, strict=True
    ):
        assert list(map(tuple, parsed_turns)) == turns
        assert loss_texts == [content for role, content in turns if role == "assistant"]
        assert [text.count(marker) for marker in markers] == [len(turns)] * 3
        assert not any(token in text for token in template.reserved)


def test_format_handles_null_empty_and_escaped_turns(frame):
    conversations_df = frame(
        f"turns {TURNS_SCHEMA}", [None, [], [(None, None), ("assistant", "é</s>")]]
    ).withColumn("formatted", lit(1))
    assert ChatTemplate().format(conversations_df).drop("turns").collect() == [
        (None, None),
        ("", []),
        ("<s><|text|></s><s>assistant<|text|>é<\\/s></s>", [(35, 42)]),
    ]


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="could complete"):
        ChatTemplate(closing="###")


def test_collect_turns_orders_turns_within_each_conversation(frame):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "b", None),
        (1, 2, "a", "x"),
        (1, 2, "a", "x"),
        (1, 0, None, "y"),
        (None, 0, "c", "z"),
    ]
    conversations_df = collect_turns(
        frame("conv_id int, turn int, role string, text string", rows)
    )
    assert dict(conversations_df.collect()) == {
        1: [("", "y"), ("a", "x"), ("a", "x"), ("b", ""), ("user", "last")],
        None: [("c", "z")],
    }


@pytest.mark.parametrize("count", [0, 2])
def test_report_avoids_python_udfs_and_handles_empty_input(frame, count):
    report_df = chat_report(
        frame(
            "conv_id int, record string",
            [(None, json.dumps({"messages": MESSAGES}))] * count,
        )
    )
    assert_rows(
        report_df.select("conv_id", "n_turns", "loss_chars", "formatted_chars"),
        [(None, 2, 1, 45)] * count,
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))


def digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_report_matches_brute_force_on_generated_conversations(spark, medium_tables):
    turns_df = read_corpus_table(spark, medium_tables, "conversations")
    messages_expr = (
        "transform(turns, turn -> struct(turn.role AS role, turn.text AS content))"
    )
    report_df = chat_report(
        collect_turns(turns_df).selectExpr(
            "conv_id", f"to_json(struct({messages_expr} AS messages)) AS record"
        )
    )
    conversations = (
        turns_df.toPandas().fillna({"text": ""}).sort_values("turn").groupby("conv_id")
    )
    expected = [
        (conv_id, *digests(list(zip(turns.role, turns.text))))
        for conv_id, turns in conversations
    ]
    assert_rows(report_df.select(report_df.columns[:5]), expected)


def test_formats_25_million_character_turn_without_truncation(frame):
    long_text = ("plain words " * 300 + '"é😀\\u0041\n</s>' * 70) * 5500
    record = json.dumps(
        {"messages": [MESSAGES[0], {"role": "assistant", "content": long_text}]}
    )
    report_df = chat_report(
        frame("conv_id int, record string", [(1, record)]).checkpoint()
    )
    assert len(long_text) > 25_000_000
    assert_rows(
        report_df.drop("formatted_chars"),
        [(1, *digests([CHAT_TURNS[0], ("assistant", long_text)]), "messages", None)],
    )


def test_chunking_long_strings_preserves_fingerprints_and_turns_in_all_layouts(
    frame, monkeypatch
):
    long_records = (
        json.dumps(record).replace('"q"', '"a question that is long"')
        for record, *_ in RECORDS
    )
    records_df = frame(
        "record string",
        [text.replace('"a"', '"an answer that is long"') for text in long_records],
    )
    expected = normalize_turns(records_df).collect()
    monkeypatch.setattr(chat_layouts, "LONGEST_STRING", 20)
    assert normalize_turns(records_df).collect() == expected


def test_reports_failure_reason_for_invalid_records(frame):
    expected_problems = {
        None: "no record",
        "{oops": "not JSON, or over 128 MiB",
        "{}": "no layout fits",
    }
    expected_problems[json.dumps({"messages": MESSAGES})] = None
    turns_df = normalize_turns(frame("record string", list(expected_problems)))
    assert dict(turns_df.select("record", "problem").collect()) == expected_problems
