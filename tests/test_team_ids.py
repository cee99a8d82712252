"""Doubles equal those found by comparing all names with each other; the names are invented."""

import random

from scoreline.plans.team_ids import doubles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_doubles_equal_all_names_compared(spark):
    draw = random.Random(4)
    names = ["Ayr", "AYR ", "Ay", "Ayrs", "Añr", "B", "C", "", " ", None, "Old Town", "Oldtown", "Old Twn", "Oldd Town", "Far East"]
    names += ["".join(draw.choice("abc") for _ in range(draw.randint(3, 7))) for _ in range(30)]
    carried = {k: draw.sample(names, draw.choice([1, 1, 2])) for k in range(60)} | {60 + k: ["To be decided"] for k in range(9)}
    team = lambda: (lambda k: (k, draw.choice(carried[k])))(draw.choice(list(carried)))
    matches = [(f"m{k}", *team(), *team()) for k in range(400)] + [("x", None, "Ayr", 3, "Ayr")]
    plain, played, met = {}, {}, {}
    for key, a, name_a, b, name_b in matches:
        for team_id, name in ((a, name_a), (b, name_b)):
            plain.setdefault(team_id, set()).add("".join((name or "").lower().split()))
            played.setdefault(team_id, set()).add(key)
        met[frozenset((a, b))] = met.get(frozenset((a, b)), 0) + 1
    expected = {}
    for a in plain.keys() - {None}:
        near = [(min(distance(x, y) for x in plain[a] - {""} for y in plain[b] - {""}), -len(played[b]), b)
                for b in plain.keys() - {None, a} if plain[a] - {""} and plain[b] - {""}]
        if near and min(near)[0] <= 1:
            far, _, b = min(near)
            expected[a] = (b, far, met.get(frozenset((a, b)), 0))
    table = spark.createDataFrame(matches, "unique_id string, team_1_id long, team_1_name string, team_2_id long, team_2_name string")
    assert {r.team_id: (r.double_id, r.distance, r.meetings) for r in doubles(table).collect()} == expected
