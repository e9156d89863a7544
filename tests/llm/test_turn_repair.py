"""The conversations below are made up, with faults on purpose."""

import hashlib
import random
from functools import cache

from quire.llm import turn_repair

SCHEMA = "conv_id bigint, turn int, role string, text string, pos string, audit string, fault string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(codes):
    """Least (cost, edits) by trying everything from every place."""
    @cache
    def rest(i, last, inserts):
        done = [(0, "")] if i == len(codes) and last in ("", "a") else []
        need = "a" if last == "u" else "u"
        if inserts < 3:
            done.append(step(5, "I", rest(i, need, inserts + 1)))
        if i < len(codes):
            code, extra = codes[i], 5 * codes[i].isupper()
            done.append(step(2, "D", rest(i + 1, last, 0)))
            if code != "d":
                done.append(step(1 + extra, "R", rest(i + 1, need, 0)))
                if (last, code.lower()) in AFTER:
                    done.append(step(extra, "K", rest(i + 1, AFTER[last, code.lower()], 0)))
        return min(done, default=(10 ** 9, ""))

    def step(cost, letter, tail):
        return cost + tail[0], letter + tail[1]

    return rest(0, "", 0)


def test_search_finds_the_first_of_the_cheapest_repairs():
    r = random.Random(5)
    for _ in range(3000):
        codes = "".join(r.choice("suaUAdxSX" if r.random() < .5 else "ua") for _ in range(r.randint(0, 12)))
        assert turn_repair.cheapest_edits(codes, r.choice([1, 2, 5, 64])) == cheapest(codes), codes


def test_report_of_a_faulty_conversation(spark):
    rows = [(1, 4, "assistant", "Fine."), (1, 1, "user", "How are you?"), (1, 2, "assistant", " \n"), (1, 7, "user", "How are you?"),
            (1, None, "system", "Be brief."), (1, 9, "user", "And then"), (2, 0, None, None), (3, 0, "user", "Hello!")]
    turns = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    everyone = turns.select("conv_id").unionByName(spark.createDataFrame([(4,), (None,)], "conv_id bigint"))
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_report(everyone, turns).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    # The blank turn, the repeated question and the cut-off one go.
    assert got[1] == (4, 1, 1, 1, 2, 6, "KKDKDD", sha("system:Be brief.\nuser:How are you?\nassistant:Fine."))
    assert got[2] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert got[3] == (0, 0, 0, 0, 0, 2, "D", sha(""))
    assert got[4] == got[None] == (0, 0, 0, 0, 0, 0, "", sha(""))


def test_long_conversations_and_texts(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"{i} " + "word " * (20000 if i == 5 else 2) + ".") for i in range(3000)]
    rows[10] = (7, 10, "assistant", "10.")
    rows[2999] = (7, 2999, "robot", "end.")
    turns = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    plans, repaired = turn_repair.repair(turns)
    plan = plans.first()
    assert (plan["cost"], plan["audit"]) == (2, "K" * 10 + "R" + "K" * 2988 + "R")
    left = [(r["role"], r["text"]) for r in repaired.orderBy("place").collect()]
    assert left == [(("user", "assistant")[i % 2], r[3]) for i, r in enumerate(rows)]


def test_no_turns_give_no_rows(spark):
    plans, repaired = turn_repair.repair(spark.createDataFrame([], SCHEMA))
    assert plans.count() == repaired.count() == 0
