"""Cheapest repairs against an exhaustive search, and streamed rows against plain Python."""

import hashlib
import heapq
import random
import re

from twinrows.llm import conversation_repair as repair


def search(rows):
    """Cost and edits of the cheapest repair by trying all edits, cheapest first, ties in alphabetical order."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if len(roles) < len(rows) + 3:
            for role in "ua":
                heapq.heappush(waiting, (cost + 5, edits + "I", at, roles + role))
        if at < len(rows):
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, roles))
            if rows[at] != "-":
                more = cost + 5 * rows[at].isupper()
                heapq.heappush(waiting, (more, edits + "K", at + 1, roles + rows[at].lower()))
                for role in "ua":
                    heapq.heappush(waiting, (more + 1, edits + "R", at + 1, roles + role))


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(250):
        rows = "".join(rng.choice("suauauaxSUA-") for _ in range(rng.randint(0, 6)))
        assert repair.cheapest_edits(rows) == search(rows), rows


def test_cost_of_a_long_conversation_adds_up():
    # Each pair of assistant turns in a row has one of them deleted or an empty user turn between them; deleting is cheaper.
    cost, edits = repair.cheapest_edits("ua" * 5000 + "a" + "ua" * 5000 + "-")
    assert (cost, len(edits), edits.count("D")) == (4, 20002, 2)


def test_rows_are_judged_and_repaired(spark):
    # Made-up turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello"), (1, 5, "assistant", "Hello? \n"),
        (2, None, "user", None), (2, None, None, "What?"), (2, 4, "tool", " \t"), (3, 7, "assistant", "Yes."), (None, 1, "user", "Why?"), (None, 2, "assistant", "So."),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    found = repair.audits(table).cache()
    result = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert result == {
        1: (2, 0, 1, 1, 2, 4, "KKDDK"),
        2: (0, 2, 0, 0, 2, 6, "DDD"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = repair.repaired(table, found)
    texts = {}
    for row in turns.orderBy("conv_id", "position").collect():
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert texts[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello? \n"] and texts[None] == ["user:Why?", "assistant:So."]
    digests = {r.conv_id: r.repaired_sha256 for r in repair.digests(turns).collect()}
    assert digests == {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}
    assert repair.audits(table.limit(0)).count() == 0
