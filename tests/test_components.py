"""Connected units match a brute-force search on small made-up graphs."""

from attainment.operators.components import linked_units

EDGES = [("S1", "A"), ("S1", "B"), ("S2", "B"), ("S2", "C"), ("S3", "D"), ("S4", "E"), ("S4", "E"),
         ("S5", "F"), ("S5", "G"), ("S6", "G"), ("S6", "H"), ("S7", "H"), ("S7", "C"), ("S8", "Z")]


def brute_force(edges):
    units = sorted({u for _, u in edges})
    by_station = {}
    for s, u in edges:
        by_station.setdefault(s, set()).add(u)
    group = {}
    for unit in units:
        seen, todo = {unit}, [unit]
        while todo:
            current = todo.pop()
            for members in by_station.values():
                if current in members:
                    for other in members - seen:
                        seen.add(other)
                        todo.append(other)
        group[unit] = (min(seen), len(seen))
    return group


def test_matches_brute_force(spark):
    units = spark.createDataFrame(EDGES, "StationID string, AU string")
    got = {r.AU: (r.group_id, r.group_size) for r in linked_units(units).collect()}
    assert got == brute_force(EDGES)
