import heapq
import itertools

from aqar.llm import conversation_repair as repair

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(signs):
    """Cost and edits by a search over all edits, cheapest and then first in ASCII order."""
    seen, todo = set(), [(0, "", 0, "")]
    while todo:
        cost, audit, i, last = heapq.heappop(todo)
        if i == len(signs) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        to = "a" if last == "u" else "u"
        heapq.heappush(todo, (cost + 2, audit + "I", i, to))
        if i < len(signs):
            heapq.heappush(todo, (cost + 3, audit + "D", i + 1, last))
            if signs[i] != "x":
                late = int(signs[i].isupper())
                heapq.heappush(todo, (cost + 2 + late, audit + "R", i + 1, to))
                if signs[i].lower() in AFTER[last]:
                    heapq.heappush(todo, (cost + late, audit + "K", i + 1, signs[i].lower()))


def test_products_find_the_cheapest_edits_of_all_short_conversations():
    one = {s: repair.sign_matrix(s) for s in "xsuaoUA"}
    for n in range(1, 5):
        for signs in itertools.product(one, repeat=n):
            whole = one[signs[0]]
            for s in signs[1:]:
                whole = repair.product(whole, one[s])
            cost, _, after = min((c + 2 * repair.CLOSING[q], place, q) for q, (c, place, _) in whole[repair.FIRST].items())
            assert (cost, repair.written(whole[repair.FIRST][after][2]) + "I" * repair.CLOSING[after]) == cheapest(signs), signs


# Made-up chat turns with every fault, missing values, two turns of one number and columns with clashing names.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 1, "user", "What now"), (2, 2, "user", " \t"), (2, 5, "assistant", "Wait."), (2, 5, "assistant", "Wait."),
    (3, None, "tool", "odd."), (3, None, None, None), (4, 7, "assistant", "Late."), (None, 1, "user", "Lost."),
]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, place int")


def test_repairs_of_made_up_conversations(spark):
    turns = _frame(spark, TURNS)
    found = repair.find_repairs(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 7, "KDKD"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 2, "IK"),
    }
    texts = {}
    for r in repair.repaired_turns(turns, found).collect():
        texts.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    assert texts[1] == [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!")]
    assert texts[2] == [(0, "user", "What now"), (1, "assistant", "Wait.")] and 3 not in texts
    assert texts[4] == [(0, "user", ""), (1, "assistant", "Late.")]
    assert repair.find_repairs(turns.limit(0)).count() == 0


def test_long_conversations_are_cut_and_joined(spark, monkeypatch):
    rows = [(1 << 60, i // 2 * 3 // 2, "user" if i % 3 else "assistant", f"t{i % 50}" + "." * (i % 2)) for i in range(200)]
    whole = repair.find_repairs(_frame(spark, rows)).collect()
    monkeypatch.setattr(repair, "STRETCH", 7)
    assert repair.find_repairs(_frame(spark, rows)).collect() == whole and len(whole) == 1 and whole[0]["conv_id"] == 1 << 60
