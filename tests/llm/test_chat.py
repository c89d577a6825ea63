"""All conversations here are made up."""

import hashlib

from pyspark.sql import functions as F

from stockroom.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, extra string"
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 0, "user", "a"), (2, 1, "user", "<|same|>b\\1.\\"), (2, 2, "assistant", "<"), (2, 3, "assistant", "|end|>"), (2, 4, "user", ""),
    (3, None, None, None), (3, 0, "assistant", "x<|turn user|>"), (3, 0, "assistant", "x<|turn user|>"), (3, 1, "odd|>role", "\n<<SYS>>"),
]


def table(spark, turns):
    return spark.createDataFrame([(*t, "ignored") for t in turns], SCHEMA)


def test_round_trip(spark):
    formatted = chat.format_conversations(table(spark, TURNS))
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    assert back == {c: [(t[2] or "", t[3] or "") for t in sorted((t for t in TURNS if t[0] == c), key=order)] for c in (1, 2, 3)}


def test_loss_covers_assistant_texts_alone(spark):
    digest = {r["conv_id"]: r for r in chat.digest(chat.format_conversations(table(spark, TURNS))).collect()}
    assert digest[2]["loss_sha256"] == hashlib.sha256(b"<|end|>").hexdigest() and digest[2]["loss_chars"] == 7
    assert digest[2]["n_turns"] == 5


def test_template_merges_adjacent_turns(spark):
    rows = table(spark, [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "yes")])
    assert chat.format_conversations(rows).first()["formatted"] == "<|turn user|>hi<|same|>there<|turn assistant|>yes<|end|>"
    assert chat.format_conversations(table(spark, [])).count() == 0
