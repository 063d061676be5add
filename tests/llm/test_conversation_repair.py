"""Repairs against a search through all lists of edits. All turns are made up for the tests."""

import functools
import hashlib
import random

from logweave.llm import conversation_repair
from logweave.llm.conversation_repair import EditLists, edits_of, repair, repair_reports, with_faults


def cheapest(turns):
    """Cost and letters of the best edits, chosen from the end towards the beginning."""
    faulty = list(with_faults(turns))

    @functools.cache
    def rest(i, last, inserted):
        ways = []
        role = "a" if last == "u" else "u"
        if i == len(faulty) and last in ("", "a"):
            ways.append((0, ""))
        if inserted < 3:
            cost, letters = rest(i, role, inserted + 1)
            ways.append((cost + 3, "I" + letters))
        if i < len(faulty):
            turn = faulty[i]
            cut = 3 * (turn.fault == "truncated")
            steps = [(4, "D", last)]
            if turn.fault not in ("blank", "duplicate"):
                steps.append((3 + cut, "R", role))
                if turn.role[:1] == role or turn.role[:1] == "s" and last == "":
                    steps.append((cut, "K", turn.role[:1]))
            for cost, letter, state in steps:
                more, letters = rest(i + 1, state, 0)
                ways.append((cost + more, letter + letters))
        return min(ways, default=(10 ** 9, ""))

    return rest(0, "", 0)


def random_turns(length):
    roles = random.choice([["user", "assistant"], ["user", "assistant", "system"], ["system", "tool"], ["user"]])
    texts = ["Yes.", "No!", "Well", "", " \n", "Why? ", "So it is.", "and", *(f"Turn {i}." for i in range(30))]
    return [(i, random.choice(roles), random.choice(texts)) for i in range(length)]


def test_edits_are_the_cheapest_and_least():
    random.seed(8)
    for _ in range(1500):
        turns = random_turns(random.randint(0, 14))
        edits = list(edits_of(with_faults(turns), together=random.choice([1, 3, 256])))
        cost, letters = cheapest(turns)
        assert "".join(e.edit for e in edits) == letters
        assert sum({"K": 0, "R": 3, "D": 4, "I": 3}[e.edit] + 3 * (e.edit != "D" and e.fault == "truncated")
                   for e in edits) == cost
        roles = "".join(e.role[0] for e in edits if e.edit != "D")
        body = roles.removeprefix("s")
        assert roles == "" or body == "ua" * (len(body) // 2) != ""


def test_equal_hashes_do_not_mislead(monkeypatch):
    random.seed(3)
    monkeypatch.setattr(conversation_repair, "PRIME", 3)
    lists = EditLists()
    nodes, texts = [0], {0: ""}
    for _ in range(400):
        parent, letter = random.choice(nodes[-8:]), random.choice("DIKR")
        if texts[parent] + letter not in texts.values():
            nodes.append(lists.add(parent, letter))
            texts[nodes[-1]] = texts[parent] + letter
    for _ in range(3000):
        a, b = random.choices(nodes, k=2)
        if not texts[a].startswith(texts[b]) and not texts[b].startswith(texts[a]):
            assert lists.before(a, b) == (texts[a] < texts[b])


def test_long_conversations_stream():
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(60_000)]
    del turns[1000], turns[30_000:30_003]
    conversation = conversation_repair.Repair()
    most = given = 0
    for turn in with_faults(turns):
        given += sum(1 for _ in conversation.add(turn))
        most = max(most, len(conversation.lists.letter))
    assert given > 59_000 and most < 5_000


def test_tables_of_conversations(spark):
    random.seed(6)
    rows = [(c, *turn, "x") for c in range(200) for turn in random_turns(random.randint(1, 9))]
    rows += [(300, None, None, None, "x"), (300, 2, "user", None, "x"), (301, 5, "user", "Very long. " * 100_000, "x"),
             (None, 1, "assistant", "Alone.", "x"), (302, None, "user", "Hello.", "x"), (302, 7, "assistant", "Hi.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string").repartition(6)
    reports = {r.conv_id: r for r in repair_reports(table).collect()}
    assert reports.keys() == {r[0] for r in rows}
    edits = {}
    for e in repair(table).orderBy("conv_id", "step").collect():
        edits.setdefault(e.conv_id, []).append(e)
    for conv_id, report in reports.items():
        mine = edits[conv_id]
        assert [e.step for e in mine] == list(range(len(mine)))
        assert report.audit == "".join(e.edit for e in mine)
        text = "\n".join(f"{e.role}:{e.text}" for e in mine if e.edit != "D")
        assert report.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(reports[300])[1:8] == (0, 2, 0, 0, 1, 8, "DD")
    assert tuple(reports[None])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert tuple(reports[302])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert repair_reports(table.limit(0)).count() == repair(table.limit(0)).count() == 0
