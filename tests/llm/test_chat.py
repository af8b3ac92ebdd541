"""Chat layouts and the template. All conversations here are made up for the test."""

import hashlib
import json
import random

from tablewright.llm import chat_layouts, chat_template, jobs
from tablewright.llm.chat_layouts import Layout, Turn, TurnList
from tests.support import assert_same_rows, collect_by_key, collect_rows

RECORD_SCHEMA = "conv_id long, record string"
CHAT_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def as_dicts(turns, role="role", text="text"):
    return [{role: speaker, text: content} for speaker, content in turns]


def test_all_layouts_normalize_to_same_turns(table, either_size):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}]
    turns_with_nulls = as_dicts([("user", parts), (None, None)], text="content")
    multipart_turns = as_dicts(
        [("user", parts), ("model", [{"text": "A"}])], text="parts"
    )
    cases = [
        (
            {
                "messages": as_dicts(EXCHANGE, text="content"),
                "prompt": "p",
                "response": 1,
            },
            EXCHANGE,
        ),
        ({"messages": turns_with_nulls}, [EXCHANGE[0], ("", "")]),
        (
            {
                "conversations": as_dicts(
                    [("human", "Q"), ("gpt", "A")], "from", "value"
                )
            },
            EXCHANGE,
        ),
        ({"contents": multipart_turns}, EXCHANGE),
        ({"turns": as_dicts(EXCHANGE), "system": "S"}, [("system", "S"), *EXCHANGE]),
        (
            {"output": "A", "input": "", "instruction": "Q", "meta": {"a": [{"b": 1}]}},
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            [("user", "Q\n\nC"), EXCHANGE[1]],
        ),
        ({"prompt": "[1]", "completion": ""}, [("user", "[1]"), ("assistant", "")]),
        ({"question": "Q", "answer": 42}, [EXCHANGE[0], ("assistant", "42")]),
    ]
    records_df = table(
        RECORD_SCHEMA, [(i, json.dumps(record)) for i, (record, _) in enumerate(cases)]
    )
    actual = collect_by_key(
        chat_layouts.normalize_turns(records_df.selectExpr("*", "1 AS layout")),
        "conv_id",
    )
    assert [actual[i].turns for i in range(len(cases))] == [turns for _, turns in cases]


def test_unknown_and_malformed_records_are_kept_with_null_turns(table):
    rows = [
        (1, None),
        (2, ""),
        (3, "{broken"),
        (4, "[1]"),
        (None, '{"title": "x"}'),
    ] * 2
    normalized_df = chat_layouts.normalize_turns(table(RECORD_SCHEMA, rows)).drop(
        "fingerprint"
    )
    assert_same_rows(normalized_df, [(conv_id, None, None) for conv_id, _ in rows])


def test_fingerprint_depends_only_on_field_paths(table):
    records = [
        '{"a": 1, "b": [{"c": 2}]}',
        '{"b": [{"c": "x"}, {"c": null}], "a": null}',
    ]
    records.append('{"a": 1, "b": {"c": 2}}')
    catalog_df = chat_layouts.build_schema_catalog(
        table(RECORD_SCHEMA, enumerate(records))
    )
    assert_same_rows(
        catalog_df.select("paths", "n_records"),
        [(["a", "b", "b[].c"], 2), (["a", "b", "b.c"], 1)],
    )


def test_supports_declarative_custom_layouts(table):
    turn_list = TurnList("log.lines", "by.name", "said", {"bot": "assistant"})
    layout = Layout(
        "log", ("log.lines[].by.name",), (Turn("system", ("setup.rules",)), turn_list)
    )
    record = {
        "setup": {"rules": "S"},
        "log": {"lines": [{"by": {"name": "bot"}, "said": "A"}]},
    }
    normalized_df = chat_layouts.normalize_turns(
        table(RECORD_SCHEMA, [(1, json.dumps(record))]), [layout]
    )
    assert normalized_df.first().turns == [("system", "S"), ("assistant", "A")]


def test_aggregates_turns_in_deterministic_order(table):
    rows = [
        (1, 2, "b", "x"),
        (1, 2, "a", None),
        (1, None, None, "first"),
        (1, 2, "b", "x"),
    ]
    turns_df = table(
        "conv_id long, turn int, role string, text string", [*rows, (None, 0, "c", "y")]
    )
    assert dict(chat_layouts.aggregate_turns(turns_df).drop("part").collect()) == {
        1: [("", "first"), ("a", ""), ("b", "x"), ("b", "x")],
        None: [("c", "y")],
    }


def test_splitting_long_conversations_preserves_digests(table, either_size, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [(1, i // 3, EXCHANGE[i % 2][0], f"<|{i}") for i in range(200)]
    rows += [(None, None, "assistant", "again")] * 50 + [
        (2, i, "user", None) for i in range(17)
    ]
    rows += [(3, i, "assistant", "fits") for i in range(16)]
    turns_df = table("conv_id long, turn int, role string, text string", rows)
    unsplit_df = chat_layouts.aggregate_turns(turns_df)
    split_df = chat_layouts.aggregate_turns(turns_df, 16)

    parts = split_df.collect()
    assert max(len(row.turns) for row in parts) == 16
    assert [row.conv_id for row in parts if row.part is None] == [3]
    assert len({row.part for row in parts}) == len(parts)

    def compute_digests(df):
        return jobs.chat_digests(
            df.selectExpr("*", "to_json(struct(turns)) AS record"), "part"
        )

    assert_same_rows(
        compute_digests(split_df), collect_rows(compute_digests(unsplit_df))
    )


def test_format_chats_renders_template_and_loss_mask(table):
    rows = [
        (1, as_dicts([("user", "😀"), ("assistant", "<|x")])),
        (2, []),
        (None, None),
    ]
    text = "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    assert_same_rows(
        chat_template.format_chats(
            table(CHAT_SCHEMA, rows).selectExpr("*", "1 AS text", "2 AS parts")
        ),
        [(1, text, [{"start": 51, "end": 55}]), (2, "", []), (None, "", [])],
    )


def test_adversarial_and_very_long_conversations_round_trip(table):
    rng = random.Random(4)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<|\\\n\r %+$😀\0"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def make_turns(n):
        return [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(n)
        ]

    chats = [make_turns(5) for _ in range(300)] + [
        make_turns(20_000),
        [("assistant", "<" + "\\" * 10**6)],
    ]
    formatted_df = chat_template.format_chats(
        table(CHAT_SCHEMA, enumerate(map(as_dicts, chats)))
    )
    loss_texts_col = chat_template.extract_loss_texts("text", "loss_spans")
    parsed_df = formatted_df.select(
        "conv_id", "text", chat_template.parse_turns("text"), loss_texts_col
    )
    for conv_id, text, parsed_turns, loss_texts in parsed_df.collect():
        assert parsed_turns == chats[conv_id] and text.count("<|") == 2 * len(
            parsed_turns
        )
        assert loss_texts == [
            content for role, content in chats[conv_id] if role == "assistant"
        ]


def test_digests_match_parsed_turns_and_loss_text(table):
    digests_df = jobs.chat_digests(
        table(RECORD_SCHEMA, [(7, '{"prompt": "Q", "completion": "<|é"}')])
    )
    texts = "user\nQ\nassistant\n<|é\n", "<|é"
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    )
    assert collect_rows(digests_df) == [(7, 2, turns_digest, 3, loss_digest, 66)]
