import hashlib
import heapq
import random
import re

from riskloom.llm import turn_repair

VALID = re.compile(r"(s?(ua)+)?")


def plain_edits(initials, faults):
    """Best-first search over whole edit strings: cheapest, then alphabetically first."""
    open_, done = [(0, "", 0, "")], set()
    while open_:
        cost, edits, i, roles = heapq.heappop(open_)
        if i == len(initials) and VALID.fullmatch(roles):
            return cost, edits
        # Only the first role and the last two matter for what may follow.
        key = (i, roles[:1] if len(roles) == 1 else bool(roles), roles[-1:])
        if key in done:
            continue
        done.add(key)
        extend = lambda role: VALID.fullmatch(roles + role) or VALID.fullmatch(roles + role + "a") or VALID.fullmatch(roles + role + "ua")
        for role in "ua":
            if extend(role):
                heapq.heappush(open_, (cost + 5, edits + "I", i, roles + role))
        if i < len(initials):
            heapq.heappush(open_, (cost + 2, edits + "D", i + 1, roles))
            if faults[i] in "-t":
                more = 5 * (faults[i] == "t")
                if initials[i] in "sua" and extend(initials[i]):
                    heapq.heappush(open_, (cost + more, edits + "K", i + 1, roles + initials[i]))
                for role in "ua":
                    if extend(role):
                        heapq.heappush(open_, (cost + 1 + more, edits + "R", i + 1, roles + role))


def test_edits_are_the_cheapest_and_alphabetically_first(monkeypatch):
    rng = random.Random(5)
    cases = [("".join(rng.choices("sua-", (1, 5, 5, 1), k=n)), "".join(rng.choices("-bdt", (8, 1, 1, 2), k=n)))
             for n in list(range(9)) * 40]
    expected = [plain_edits(*c) for c in cases]
    assert [turn_repair.cheapest_edits(*c) for c in cases] == expected
    monkeypatch.setattr(turn_repair, "PIECE", 3)
    assert [turn_repair.cheapest_edits(*c) for c in cases] == expected


def test_turns_are_repaired_and_reported(spark):
    # Made-up chats: fine, out of turn, with faults, without numbers, and one very long one.
    rows = [(1, 0, "system", "Hi."), (1, 1, "user", "A?"), (1, 2, "assistant", "B. \n"),
            (2, 5, "user", "A?"), (2, 5, "user", "A?"), (2, 9, "user", "C!"),
            (3, None, None, None), (3, None, "assistant", "x."), (None, 1, "user", "\t"), (None, 2, "", "z.")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(30_000)]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "conv_id long, turn int, role string, text string, place int, report string")
    repaired = turn_repair.repaired_turns(turns)
    got = repaired.where("conv_id is null or conv_id < 4").collect()
    report = {r.conv_id: tuple(r.report) for r in got if r.position == 0}
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 0, 2, 3, "KDR"), 3: (0, 1, 0, 0, 1, 4, "DD"),
                      None: (0, 1, 0, 0, 1, 4, "DD")}
    assert [(r.position, r.edit, r.role, r.text) for r in got if r.conv_id == 2 and r.position] == [
        (1, "K", "user", "A?"), (2, "R", "assistant", "C!")]
    summary = {r.conv_id: r for r in turn_repair.repair_reports(turns).collect()}
    assert len(summary) == 5 and summary[4].audit == "K" * 30_000 and summary[4].cost == 0
    assert summary[1].repaired_sha256 == hashlib.sha256(b"system:Hi.\nuser:A?\nassistant:B. \n").hexdigest()
    assert summary[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert turn_repair.repair_reports(turns.limit(0)).collect() == []
