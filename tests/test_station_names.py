"""Matches of station names against a comparison of all pairs."""

import random
import re

from attainment.operators.names import station_matches


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_all_pairs(rows):
    names = {}
    for station, name in rows:
        clean = re.sub(r"\s+", " ", (name or "").strip()).lower()
        if station is not None and clean:
            names.setdefault(station, set()).add(clean)
    found = {}
    for a, own in names.items():
        near = []
        for b, others in names.items():
            fits = [edits(x, y) for x in own for y in others if re.sub("[^0-9]", "", x) == re.sub("[^0-9]", "", y)
                    and edits(x, y) <= min(2, min(len(x), len(y)) // 10)] if a != b else []
            if fits:
                near.append((min(fits), b))
        if near:
            found[a] = (len(near), min(near)[1], min(near)[0])
    return found


def test_like_all_pairs(spark):
    pick = random.Random(8)
    base = ["Clear Creek at Highway 255", "Owl Run é", "Bear River near Ford 36", "Mill Pond", "Muddy Fork", "x" * 60 + " 7"]
    rows = [(f"S{n:03}", pick.choice(base)) for n in range(40)]
    for n in range(40, 160):
        name = list(pick.choice(base))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(name))
            name[at: at + pick.randrange(2)] = pick.choice(["", "a", "é", "7", "zz"])
        rows.append((f"S{n:03}", "  ".join("".join(name).upper().split(" ")) + "\t"))
    rows += [("S001", "Mill Pond"), ("S002", rows[60][1]), ("S003", None), (None, "Mill Pond"), ("S900", " "), ("S901", "")]
    frame = spark.createDataFrame(rows, "StationID string, StationName string")
    found = {r.StationID: (r.n_matches, r.nearest_station, r.n_edits) for r in station_matches(frame).collect()}
    assert found == by_all_pairs(rows) and len(found) > 100
