"""Conversation repair, against every possible list of edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from leadflow.llm import turn_repair
from leadflow.llm.turn_repair import cheapest_edits

SOUND = re.compile("(s?(ua)+)?")
FAULTS = {0: "sound", 1: "cut", 2: "gone"}


def brute_force(turns):
    """(cost, edits) by trying every edit of every turn with up to two inserted turns in each place."""
    fillings = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    best = None
    choices = []
    for initial, fault in turns:
        extra = 5 if fault == "cut" else 0
        options = [("D", "", 2)]
        if fault != "gone":
            options += [("K", initial, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        choices.append(options)
    for edits in itertools.product(*choices):
        for inserts in itertools.product(fillings, repeat=len(turns) + 1):
            roles, letters, cost = "", "", 0
            for k, inserted in enumerate(inserts):
                roles += "".join(inserted)
                letters += "I" * len(inserted)
                cost += 5 * len(inserted)
                if k < len(turns):
                    letter, role, price = edits[k]
                    roles, letters, cost = roles + role, letters + letter, cost + price
            if SOUND.fullmatch(roles) and (best is None or (cost, letters) < best):
                best = (cost, letters)
    return best


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice("suaux"), rng.choice(["sound"] * 4 + ["cut", "gone"])) for _ in range(rng.randint(0, 4))]
        codes = bytes(3 * "?sua".find(i) + list(FAULTS.values()).index(f) if i in "sua" else list(FAULTS.values()).index(f) for i, f in turns)
        assert cheapest_edits(codes) == brute_force(turns), turns


def test_blocks_make_no_difference():
    """A long conversation costs what two halves cost when each is sound by itself."""
    half = [("u", 0), ("a", 0)] * 500 + [("u", 2), ("x", 0), ("a", 0)]
    codes = bytes(3 * "?sua".find(i) + f if i in "sua" else f for i, f in half)
    cost, edits = cheapest_edits(codes)
    assert (cost, edits) == (2 + 1, "K" * 1000 + "DRK")
    assert cheapest_edits(codes * 3) == (3 * cost, edits * 3)


TURNS = "conv_id long, turn int, role string, text string, audit string, place int"


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi!"),
        (1, 2, "assistant", "Hi!"),
        (1, 5, "user", "Bye"),
        (2, None, "user", "First."),
        (2, 0, None, "Second. \t"),
        (2, 1, "assistant", None),
        (3, 7, "tool", "\x0b "),
        (None, 1, "user", "Why."),
        (None, 2, "assistant", "So.\nBecause."),
    ]
    return spark.createDataFrame([(*r, "x", 9) for r in rows], TURNS)


def test_reports_and_repaired_turns(spark, turns):
    reports = turn_repair.repair_reports(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKKDD"),
        2: (0, 1, 0, 0, 2, 3, "KRD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = turn_repair.repaired_turns(turns, reports)
    texts = {}
    for conv, place, role, text in sorted(repaired.collect(), key=lambda r: (r["conv_id"] or 0, r["place"])):
        assert place == len(texts.setdefault(conv, []))
        texts[conv].append(f"{role}:{text}")
    assert texts == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Hi!"],
        2: ["user:First.", "assistant:Second. \t"],
        None: ["user:Why.", "assistant:So.\nBecause."],
    }
    digests = dict(map(tuple, turn_repair.conversation_digests(repaired).collect()))
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_missing_turns_are_inserted(spark):
    # Renaming one of two sound user turns makes a pair; the cheapest repair never needs new text here.
    rows = [(1, 0, "user", "One."), (1, 1, "user", "Two."), (1, 2, "user", "Three."), (1, 3, "user", "Four.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert turn_repair.repair_reports(turns).first()["audit"] == "KRKR"


def test_inserted_turns_have_an_empty_text(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "One.")], "conv_id long, turn int, role string, text string")
    reports = spark.createDataFrame([(1, "IK")], "conv_id long, audit string")
    assert [tuple(r) for r in turn_repair.repaired_turns(turns, reports).collect()] == [(1, 0, "user", ""), (1, 1, "assistant", "One.")]


def test_no_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    reports = turn_repair.repair_reports(turns)
    assert reports.collect() == []
    assert turn_repair.conversation_digests(turn_repair.repaired_turns(turns, reports)).collect() == []
