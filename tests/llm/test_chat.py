"""Test chat layout detection and template round trips. All conversations are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from pulseward.llm import chat
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns

pytestmark = pytest.mark.side_by_side
QA_TURNS = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    ({"role": "tool", "text": None}, "turn", [("tool", "")]),
    ({"completion": "A", "prompt": "Q", "meta": {"role": 1}}, "prompt", QA_TURNS),
    (
        {"system": "S", "prompt": "Q", "completion": 42},
        "prompt",
        [("system", "S"), ("user", "Q"), ("assistant", "42")],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        QA_TURNS,
    ),
    (
        {"instruction": "Q", "input": "I", "output": "A"},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "A")],
    ),
    (
        {"question": {"text": "Q"}, "answer": {"text": "A", "votes": 3}},
        "question",
        QA_TURNS,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "speakers",
        QA_TURNS,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"url": "u"}]},
                {"content": "[1]"},
            ]
        },
        "messages",
        [QA_TURNS[0], ("", "[1]")],
    ),
    ({"prompt": "Q", "completion": "A", "instruction": "Q", "output": "A"}, None, None),
    ({"question": "Q", "answer": "A"}, None, None),
    ({"messages": []}, None, None),
    ([1], None, None),
]


def create_turns_df(spark, rows):
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def parse_formatted_chats(formatted_df, template=chat.HEADINGS_TEMPLATE):
    text_col = col("formatted")
    spans_col = col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns(text_col, template),
        chat.extract_loss_text(text_col, spans_col, template),
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }


def test_detects_layouts_from_schema_fingerprints(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [None, "", '{"prompt": ']
    records_df = with_clashing_columns(
        spark.createDataFrame(pa.table({"number": range(len(texts)), "record": texts}))
    )
    detected_df = chat.detect_layouts(records_df)
    rows = detected_df.orderBy("number").collect()
    actual = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    )
    assert rows[0]["_parsed"] == "_parsed"

    with pytest.raises(PySparkException, match='no layout fits the record {"number":9'):
        chat.normalize_turns(detected_df.where("number = 9"), "number").collect()
    valid_df = detected_df.where("layout IS NOT NULL OR ifnull(record, '') = ''")
    formatted_df = chat.format_turns(
        chat.normalize_turns(valid_df, "number"), keys=["number"], order=["position"]
    )
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()
    row = formatted_df.where("number = 1").first()
    assert (row.formatted, list(map(tuple, row.loss_spans))) == (
        "### user:\nQ</turn>\n### assistant:\nA</turn>\n",
        [(34, 35)],
    )


@pytest.mark.parametrize(
    "template",
    [chat.HEADINGS_TEMPLATE, chat.CHATML_TEMPLATE],
    ids=["headings", "chatml"],
)
def test_round_trip_preserves_control_strings(spark, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "0",
        "1",
        "3",
        "#",
        "### ",
        ":",
        "\n",
        "</turn>",
        "</turn",
        ">",
        "<|im_end|>",
        "<|im_start|>",
        "\ufeff",
        *EDGE_CASE_TEXTS,
    ]
    expected, rows = {}, []
    for conv_id in range(300):
        random_texts = [
            "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(10)
        ]
        turns = [
            (rng.choice(["user", "assistant", random_texts.pop()]), random_texts.pop())
            for _ in range(rng.randint(1, 5))
        ]
        expected[conv_id] = (
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )
        rows += [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    assert (
        parse_formatted_chats(
            chat.format_turns(
                create_turns_df(spark, rng.sample(rows, len(rows))), template
            ),
            template,
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_and_clashing_columns(spark):
    rows = [
        (None, 0, None, None),
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 5, "assistant", "x")] * 2,
    ]
    assert parse_formatted_chats(
        chat.format_turns(with_clashing_columns(create_turns_df(spark, rows)))
    ) == {
        None: ([("", "")], ""),
        1: (
            [
                ("user", "a"),
                ("user", "b"),
                ("assistant", "x"),
                ("assistant", "x"),
                ("user", "last"),
            ],
            "xx",
        ),
    }


def test_handles_very_long_conversation(spark):
    rows = [
        (1, turn, "assistant", f"é{turn} " * (200_000 if turn == 7 else 20))
        for turn in range(30_000)
    ]
    turns, loss_text = parse_formatted_chats(
        chat.format_turns(create_turns_df(spark, rows))
    )[1]
    assert turns == [row[2:] for row in rows] and loss_text == "".join(
        row[3] for row in rows
    )


def test_handles_empty_input(spark):
    assert chat.format_turns(create_turns_df(spark, [])).collect() == []
    assert chat.detect_layouts(spark.sql("SELECT '' AS record LIMIT 0")).collect() == []


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="closing"):
        chat.ChatTemplate(closing="\n\n")
