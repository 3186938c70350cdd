"""License statements against a plain search over words, and the resolution of overlaps against all pairs."""

import random
import re

from pyspark.sql import functions as F

from attainment.llm import licenses
from attainment.llm.license_rules import parse_rules


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_plain_names_at_every_place(spark, table, odd):
    pick = random.Random(2)
    parts = ["GNU General", "Public", "License", "gnu general public-license,", "Apache\nLicense", "CC BY", "cc", "by", "MIT", "license.", "é", "K"]
    docs = table([(i, " ".join(pick.choices(parts, k=pick.randrange(60)))) for i in range(80)])
    for frame in (docs, odd):
        expected = []
        for row in frame.collect():
            words, places, labels = words_of(row.text), [], set()
            for name, label in licenses.NAMES.items():
                hits = [s for s in range(len(words)) if words[s: s + len(name.split())] == name.split()]
                places += hits
                labels |= {label} if hits else set()
            expected.append((row.doc_id, len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels)))
        found = licenses.scan_licenses(frame)
        assert sorted(map(str, [tuple(r)[:6] for r in found.collect()])) == sorted(map(str, expected))
        assert found.filter(F.size(F.array_except("name_labels", "labels")) > 0).count() == 0


def test_statements(table):
    # Statements made up for the test, as they stand in files and on pages.
    said = {
        "Licensed under the GNU General Public License, version 3 or any later version.": ["gpl", "gpl-3.0-or-later"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Text: CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0"],
        "The driver's license was issued by the MIT office.": [],
    }
    docs = table(enumerate(said))
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(len(said))] == list(said.values())
    assert found[1].score == 1.0 and found[5].score == 0.0


def test_overlaps_like_all_pairs(spark):
    pick = random.Random(6)
    spans = [(row, rule, pick.randrange(1, 6), start, start + pick.randrange(1, 9)) for row in range(30)
             for rule, start in enumerate(pick.randrange(20) for _ in range(12))]

    def inside(a, b):
        """Whether a is dropped because of b."""
        same = (a[3], a[4]) == (b[3], b[4])
        return (a[0] == b[0] and a is not b and b[3] <= a[3] and a[4] <= b[4]
                and (b[2] < a[2] or b[2] == a[2] and (not same or b[1] < a[1])))

    expected = sorted(a for a in spans if not any(inside(a, b) for b in spans))
    frame = spark.createDataFrame(spans, "_row long, rule int, tier int, start int, end int")
    assert sorted(map(tuple, licenses.resolve_overlaps(frame).collect())) == expected


def test_rules_name_a_word_that_they_need():
    rules = parse_rules()
    assert len(rules) > 200 and all(re.search(rf"\b{r.keyword}\b", r.pattern.replace("{v}", " ")) or r.keyword in r.pattern for r in rules)


def test_no_documents(odd):
    assert licenses.scan_licenses(odd.limit(0)).count() == 0
