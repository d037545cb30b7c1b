"""Repairing and formatting conversations that are made up for these tests."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from carelens.llm import chat_format, conversation_repair as repair, jobs

SCHEMA = "conv_id long, turn long, role string, text string, place string, parts string, mark string"
#: Texts with control strings, escapes and nothing at all.
TEXTS = ["Fine.", "</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>No!", r"<\|end|> <\\|x \\ [\INST]", "", None, " \n", "<<<|<</SYS>>", "é 漢 𝒳?", "no end", "x. " * 3000]


def random_turns(seed: int, n: int, longest: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, longest)):
            number = rng.choice([None, turn, turn, turn, turn + 1, turn + 3])
            rows.append((conv or None, number, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(TEXTS), "p", "q", "m"))
    return rows + rows[:3]


def cheapest_by_search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits by trying every edit at every turn, with up to three insertions before it."""
    follow, seen = {"": "su", "s": "u", "u": "a", "a": "u"}, set()

    def better(states, before, role, cell):
        """Only the last role matters for what may follow."""
        if role in follow[before] and (role not in states or cell < states[role]):
            states[role] = cell

    def with_insertions(states):
        for _ in range(3):
            for last, (cost, audit) in list(states.items()):
                for role in "ua":
                    better(states, last, role, (cost + 5, audit + "I"))
        return states

    found = with_insertions({"": (0, "")})
    for role, text in turns:
        after = {}
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        more = 5 if stripped and stripped[-1] not in ".!?" else 0
        for last, (cost, audit) in found.items():
            after[last] = min(after.get(last, (10**9, "")), (cost + 2, audit + "D"))
        if stripped and (role, text) not in seen:
            for last, (cost, audit) in found.items():
                if role[:1] in ("s", "u", "a"):
                    better(after, last, role[:1], (cost + more, audit + "K"))
                for to in "ua":
                    better(after, last, to, (cost + more + 1, audit + "R"))
        seen.add((role, text))
        found = with_insertions(after)
    return min(found[last] for last in ("", "a") if last in found)


@pytest.mark.parametrize("kinds", ["", "s", "u", "a", "x", "-", "U", "sS", "aua", "uu", "xaXu-s"])
def test_every_audit_gives_a_sound_conversation(kinds):
    cost, audit = repair.RepairChart().cheapest_edits(kinds)
    turns = [({"s": "system", "u": "user", "a": "assistant"}.get(k.lower(), "tool"), "t") for k in kinds]
    initials = "".join(role[0] for _, role, _ in repair.apply_edits(audit, turns))
    assert re.fullmatch("(s?(ua)+)?", initials)
    assert len(audit.replace("I", "")) == len(kinds)


def test_cheapest_edits_among_all():
    """Every sequence of edits, for short conversations."""
    def all_edits(kinds):
        for edits in product(["K", "R", "D"], repeat=len(kinds)):
            for inserted in product(range(3), repeat=len(kinds) + 1):
                yield "I" * inserted[0] + "".join(e + "I" * n for e, n in zip(edits, inserted[1:]))

    def cost(kinds, audit):
        """None if the edits don't fit; roles of changed and inserted turns are whatever the next stage needs."""
        total, initials, rest = 0, "", iter(kinds)
        for edit in audit:
            kind = "" if edit == "I" else next(rest)
            if kind == "-" and edit != "D":
                return None
            total += {"K": 0, "R": 1, "D": 2, "I": 5}[edit] + (5 if kind.isupper() and edit != "D" else 0)
            if edit != "D":
                initials += kind.lower() if edit == "K" else "a" if initials[-1:] == "u" else "u"
        return total if re.fullmatch("(s?(ua)+)?", initials) else None

    chart = repair.RepairChart()
    for n in range(1, 4):
        for kinds in map("".join, product("suaxSUX-", repeat=n)):
            want = min((c, audit) for audit in all_edits(kinds) if (c := cost(kinds, audit)) is not None)
            assert chart.cheapest_edits(kinds) == want, kinds


def by_order(rows):
    """The turns of each conversation in the operator's order."""
    def mark(r):
        return hashlib.md5(f"{len(r[2] or '')}:{r[2] or ''}{r[3] or ''}".encode()).hexdigest()

    found = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, mark(r))):
        found.setdefault(r[0], []).append((r[1], r[2] or "", r[3] or ""))
    return found


def test_repairs_match_a_plain_search(spark):
    rows = random_turns(3, 60) + [(777, i, "user", f"Turn {i}.", "", "", "") for i in range(500)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = repair.find_repairs(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    repaired = {}
    for r in repair.repair_turns(turns, repairs).orderBy("place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    wanted = by_order(rows)
    assert found.keys() == wanted.keys()
    for conv, turns_in in wanted.items():
        r, pairs = found[conv], [t[1:] for t in turns_in]
        assert (r.cost, r.audit) == cheapest_by_search(pairs)
        numbers = [t[0] for t in turns_in if t[0] is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        blank = [not re.sub(r"[\x20\x09-\x0D]", "", text) for _, text in pairs]
        assert r.blank == sum(blank)
        assert r.duplicate == sum(p in pairs[:i] and not blank[i] for i, p in enumerate(pairs))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
        want = [turn[1:] for turn in repair.apply_edits(r.audit, pairs)]
        assert repaired.get(conv, []) == want


def test_report_has_a_row_for_lost_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (3, 0, "user", " ")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    rows = {r.conv_id: r for r in jobs.repair_report(ids, turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert rows.keys() == {1, 2, 3, None}
    assert rows[1].audit == "KK" and rows[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert (rows[3].audit, rows[3].cost, rows[3].repaired_sha256) == ("D", 2, empty)
    assert (rows[2].audit, rows[2].cost, rows[2].repaired_sha256) == ("", 0, empty)
    assert jobs.repair_report(ids.limit(0), turns.limit(0)).count() == 0


def test_formatted_texts_read_back(spark):
    rows = random_turns(5, 40)
    report = {r.conv_id: r for r in jobs.format_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    found = {}
    for r in rows:
        found.setdefault(r[0], []).append((r[1], r[2] or "", r[3] or ""))
    assert report.keys() == found.keys()
    for conv, turns in found.items():
        assert report[conv].n_turns == len(turns)
        numbers = [t[0] for t in turns]
        if len(set(numbers)) == len(numbers):
            turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
            learned = "".join(text for _, role, text in turns if role == "assistant")
            assert report[conv].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
            assert (report[conv].loss_chars, report[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_no_text_holds_a_control_string(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS if t], "text string").select("text", chat_format.escape(F.col("text")).alias("escaped"))
    for r in texts.select("text", "escaped", chat_format.unescape(F.col("escaped")).alias("back")).collect():
        assert r.back == r.text
        assert not any(control in r.escaped for control in chat_format.CONTROLS)


def test_parts_leave_placeholders_and_attachments(spark):
    parts = [("text", "See <|image|>: ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
             ("document", None, None, None, None, None, 3), (None, "end", "x", None, None, None, None)]
    turns = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_conversations(turns).first()
    assert row.formatted == r"<|turn|>user<|text|>See <\|image|>: <|image|><|audio|><|document|>end<|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", None, 3072)]
    assert [t.loss_start for t in row.turns] == [None, len(row.formatted) - len("<|end|>")]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
