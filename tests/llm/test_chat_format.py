"""Formatted conversations read back, and templates taken as black boxes."""

import hashlib
import random
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from stationwise.llm import chat_format

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, block int"
# Made-up texts that hold the template's marks and escapes, or parts of them.
ODD = ["", " ", "<", "<|", "<\\|", "a<", "|im_end|>", "<|im_end|>\n", "<|im_start|>user\nhi", "<\\\\|x", "</s>[INST] ok [/INST]", "é😀\n\n", "%0A%25", "0", "1", "01"]


def turns():
    rng = random.Random(3)
    rows = []
    for conversation in range(30):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conversation, turn, rng.choice(["user", "assistant", "a\nb%0A<|"]), "".join(rng.choice(ODD) for _ in range(rng.randrange(4)))))
    rows += [(50, turn, "assistant" if turn % 2 else "user", f"{turn} {rng.choice(ODD)}") for turn in range(0, 1400, 2)]
    rows += [(51, None, None, None), (51, 0, "user", "x"), (51, 0, "user", "x"), (51, 0, "assistant", "y"), (None, 3, "assistant", "z")]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


def test_what_is_read_back_equals_the_input(spark):
    rows = turns()
    shuffled = rows.copy()
    random.Random(1).shuffle(shuffled)
    read = chat_format.read_back(chat_format.format_conversations(frame(spark, shuffled).repartition(5)))
    found = {r.conv_id: r for r in read.collect()}
    conversations = {}
    for conversation, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conversation, []).append((role or "", text or ""))
    assert found.keys() == conversations.keys()
    for conversation, said in conversations.items():
        loss = "".join(text for role, text in said if role == "assistant")
        row = found[conversation]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars == len(chat_format.mark_turns(said))


def test_empty_table(spark):
    assert chat_format.read_back(chat_format.format_conversations(frame(spark, []))).count() == 0


def with_start(turns):
    return "<s>" + "".join(f"[{role}]{text}[/{role}]" for role, text in turns)


def without_old_thoughts(turns):
    return "".join(f"[{role}]{text if i == len(turns) - 1 else text.split('!')[-1]}[/{role}]" for i, (role, text) in enumerate(turns))


@pytest.mark.parametrize("numbers", [range(6), range(0, 3000, 20)])
def test_a_template_with_a_start_mark(spark, numbers):
    said = [("assistant" if i % 2 else "user", f"{'[/user]' * (i % 3)}text {i}") for i in range(len(numbers))]
    rows = frame(spark, [(1, number, *turn) for number, turn in zip(numbers, said)])
    parts = chat_format.format_conversations(rows, with_start).orderBy("block", "part").collect()
    assert "".join(part.formatted for part in parts) == with_start(said)
    texts = [(part.formatted[t.start : t.end], t.trained) for part in parts for t in part.turns]
    assert texts == [(text, role == "assistant") for role, text in said]
    assert all(part.rewrites == 0 for part in parts)


def test_a_template_that_rewrites_history_is_found_out(spark):
    said = [("user", "a"), ("assistant", "hm!b"), ("user", "c"), ("assistant", "d")]
    formatted = chat_format.format_conversations(frame(spark, [(1, i, *turn) for i, turn in enumerate(said)]), without_old_thoughts)
    row = formatted.select("formatted", "rewrites", F.transform("turns", lambda t: t["trained"]).alias("trained")).first()
    assert row.formatted == without_old_thoughts(said)
    assert (row.rewrites, row.trained) == (1, [False, False, False, True])
