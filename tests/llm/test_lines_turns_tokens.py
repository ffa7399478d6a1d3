"""Shared lines, conversation repair and token alignment against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from panelscope.llm import alignment, conversations, jobs


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest repair of ``initial, fault`` pairs, tried one by one."""
    best = None
    most = 3 * len(turns) + 4

    def go(at: int, cost: int, edits: str, roles: str) -> None:
        nonlocal best
        if not re.fullmatch("s?(ua)*u?", roles) or cost > (best[0] if best else most):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits, roles), (cost, edits, roles))
        for role in "ua":
            go(at, cost + 2, edits + "I", roles + role)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, cost + 3, edits + "D", roles)
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                go(at + 1, cost + cut, edits + "K", roles + (initial if initial in "sua" else "?"))
                for role in "ua":
                    go(at + 1, cost + 2 + cut, edits + "R", roles + role)

    go(0, 0, "", "")
    return best


def test_cheapest_edits():
    draw = random.Random(2)
    for _ in range(150):
        turns = [(draw.choice("suuaat"), draw.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(draw.randint(1, 6))]
        plan = conversations.Plan()
        for turn in turns:
            plan.add(*turn)
        edits = [e for group in plan.edits() for e in group]
        roles, given = "", [t[0] for t in turns]
        for edit, role in edits:
            initial = None if edit == "I" else given.pop(0)
            roles += "" if edit == "D" else role[:1] or initial
        cost = sum({"D": 3, "I": 2, "K": 0, "R": 2}[e] for e, _ in edits) + sum(
            f == "truncated" and e != "D" for (_, f), e in zip(turns, [e for e, _ in edits if e != "I"]))
        assert (cost, "".join(e for e, _ in edits), roles) == cheapest(turns)


def test_long_runs_cost_what_single_turns_cost():
    plan = conversations.Plan()
    for n in range(3000):
        plan.add("u", "")
    edits = "".join(e for group in plan.edits() for e, _ in group)
    assert edits == "KR" * 1500 and len(plan.turns) == 1


def test_repaired_conversations(spark):
    """The chats are made up for the test."""
    turns = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Hello."), (1, 5, "user", "Bye"),
        (2, None, "tool", None), (2, 3, "assistant", "Yes."), (3, 0, "system", "Be brief."), (None, 7, None, "What?"), (None, 8, "assistant", "Well."),
    ]
    table = spark.createDataFrame([(*t, 5) for t in turns], "conv_id long, turn long, role string, text string, place int")
    repaired = conversations.repaired_turns(table)
    got = defaultdict(list)
    for r in repaired.collect():
        got[r.conv_id].append((r.edit, r.fault, r.role, r.text))
    assert got[1] == [("K", "", "user", "Hello."), ("K", "", "assistant", "Hi!"), ("D", "duplicate", None, None), ("D", "truncated", None, None)]
    assert got[2] == [("D", "blank", None, None), ("I", "", "user", ""), ("K", "", "assistant", "Yes.")]
    assert got[3] == [("D", "", None, None)]
    assert got[None] == [("R", "", "user", "What?"), ("K", "", "assistant", "Well.")]
    reports = {r.conv_id: r for r in conversations.repair_reports(repaired).collect()}
    assert reports[1][1:8] == (2, 0, 1, 1, 1, 6, "KKDD")
    assert reports[2][1:8] == (0, 1, 0, 0, 1, 5, "DIK")
    assert conversations.repair_reports(conversations.repaired_turns(table.limit(0))).count() == 0


@pytest.mark.parametrize("sizes", [(1, 1), (3, 400), (400, 3), (300, 310)])
def test_galloping_overlaps(sizes):
    draw = np.random.default_rng(sum(sizes))
    ends = [np.unique(np.r_[draw.integers(1, 1000, n), 1000]) for n in sizes]
    in_a, in_b, left, right = alignment.overlaps(*ends)
    common = np.intersect1d(*ends)
    assert (ends[0][in_a] == common).all() and (ends[1][in_b] == common).all()
    spans = [list(zip(np.r_[0, e[:-1]].tolist(), e.tolist())) for e in ends]
    want = {(i, j) for i, (a, b) in enumerate(spans[0]) for j, (c, d) in enumerate(spans[1]) if a < d and c < b}
    assert set(zip(left.tolist(), right.tolist())) == want and len(left) == len(want)


def test_alignment_columns(spark, data_dir):
    got = jobs.token_alignment(spark, os.path.join(data_dir, "sf0.001"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert got.filter((F.col("n_a") > 0) & (F.length("groups_sha256") != 64)).isEmpty()
