"""Chat formatting: paths through reply trees and exact round trips."""

from __future__ import annotations

import hashlib

from loanscope.llm.chat import CONTROL, conversation_digests, format_conversations, format_paths, read_back, reply_paths

# Made-up turns; some say control strings on purpose.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "</s>[INST] hi [/INST] <|end|><\\|end|> a\\b \\[INST]"),
    (1, 2, "assistant", "<|turn|>user<|says|>é\n\n"),
    (1, 3, "assistant", ""),
    (2, 5, "user", None),
    (2, 5, "user", None),
    (2, None, None, "<"),
    (None, 1, "assistant", "[\\\\/INST]"),
    (3, 0, "assistant", "".join(CONTROL) * 2 + "<"),
]


def test_round_trip_and_loss_mask(spark):
    rows = spark.createDataFrame(TURNS, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(rows)).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        turns = sorted(
            ((r or "", t or "") for c, n, r, t in TURNS if c == conv), key=lambda x: TURNS.index(next(y for y in TURNS if y[0] == conv and (y[2] or "", y[3] or "") == x))
        )
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_chars == len(learned)
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_long_thread(spark):
    rows = spark.range(300).selectExpr("7 AS conv_id", "id AS turn", "'user' AS role", "concat('m', id) AS text")
    row = read_back(format_conversations(rows)).first()
    assert [t.text for t in row.turns] == [f"m{i}" for i in range(300)]


def test_best_branches_of_a_tree(spark):
    tree = [(1, 1, None, 0.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 3, 9.0), (1, 5, 2, None), (2, 9, 77, 1.0)]
    messages = spark.createDataFrame(tree, "tree int, node int, parent int, score double").selectExpr(
        "*", "'user' AS role", "string(node) AS text"
    )
    for per_tree, want in ((1, {(1, "134"), (2, "9")}), (2, {(1, "134"), (1, "125"), (2, "9")})):
        rows = read_back(format_paths(reply_paths(messages, per_tree), messages)).collect()
        assert {(r.tree, "".join(t.text for t in r.turns)) for r in rows} == want


def test_replies_in_a_circle_have_no_path(spark):
    tree = [(1, 1, None), (1, 2, 1), (1, 3, 2), (2, 10, 12), (2, 11, 10), (2, 12, 11), (2, 13, 12), (3, 20, 20), (3, 21, None)]
    messages = spark.createDataFrame(tree, "tree int, node int, parent int").selectExpr("*", "1D AS score")
    got = {(r.tree, r.node, r.height) for r in reply_paths(messages, 9).collect()}
    assert got == {(1, 1, 2), (1, 2, 1), (1, 3, 0), (3, 21, 0)}


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert conversation_digests(format_conversations(rows)).count() == 0
