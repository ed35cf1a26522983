"""Formatted conversations read back exactly."""

import hashlib
import random

from pyspark.sql import functions as F

from tessera.llm.chat import format_conversations, parse_conversation, read_back


def test_round_trip_with_control_strings(spark):
    # Turns made up for this test, full of control strings of several templates.
    rng = random.Random(5)
    pieces = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|im_next|>", "</s>", "[INST]", "[/INST]", "\\", "<", "|", "[", "\n", "ok", " ", "é", "<\\|", "<\\\\|im_end|>", "$1"]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 7)):
            text = rng.choice([None, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", None, "<|im_sep|>"]), text, 1))
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int").repartition(5))
    turns = {r.conv_id: [tuple(t) for t in r.t] for r in done.select("conv_id", parse_conversation(F.col("formatted")).alias("t")).collect()}
    digests = {r.conv_id: r for r in read_back(done).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in range(150):
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert turns[conv] == want
        loss = "".join(t for role, t in want if role == "assistant")
        got = digests[conv]
        assert (got.n_turns, got.turns_sha256) == (len(want), sha("".join(f"{a}\n{b}\n" for a, b in want)))
        assert (got.loss_chars, got.loss_sha256) == (len(loss), sha(loss))


def test_neighbours_of_one_role_share_a_block(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "assistant", "a"), (1, 0, "user", "hi")]
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert done.first().formatted == "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>a<|im_next|>b<|im_end|>"
    assert read_back(done.limit(0)).count() == 0
