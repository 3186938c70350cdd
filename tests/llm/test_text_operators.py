"""Text operators against brute force, exact round trips and held-out labels, on rows made up here."""

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from attainment.llm import (contamination, credentials, mixing, ordinal, passages, pseudonyms, quality_rules, simhash,
                            suffix_sort, token_files, wavelet, wrappers)
from attainment.sources.workspace import run_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(table):
    """Prose with shared passages, exact copies and near copies."""
    shared, rows = prose(1, 30), []
    for i in range(60):
        text = prose(100 + i, 80)
        rows.append((i, f"{text} {shared} {prose(300 + i, 20)}" if i % 4 == 0 else text))
    rows += [(60, rows[5][1]), (61, rows[7][1] + " end"), (62, rows[0][1])]
    return table(rows)


def texts(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


@pytest.mark.parametrize("rows_at_once", [20, 250_000])
def test_suffixes_sort_like_their_bytes(monkeypatch, rows_at_once):
    monkeypatch.setattr(suffix_sort, "TRIE_ROWS", rows_at_once)
    pick = random.Random(3)
    base = bytes(pick.choices(b"ab", k=150))
    data = b"".join(pick.choice([base, b"a" * 60, bytes(pick.choices(b"\x00\xffab", k=30))]) for _ in range(15)) + bytes(50)
    starts = np.random.default_rng(1).permutation(len(data) - 50)
    order, group = suffix_sort.sort_suffixes(np.frombuffer(data, np.uint8), starts, 50)
    found = [data[s: s + 50] for s in starts[order]]
    assert found == sorted(found)
    assert [a == b for a, b in zip(found, found[1:])] == (group[1:] == group[:-1]).tolist()


def removed_by_brute_force(rows):
    least = {}
    data = [(i, t.encode()) for i, t in rows if i is not None]
    for i, t in data:
        for s in range(len(t) - 49):
            least[t[s: s + 50]] = min(i, least.get(t[s: s + 50], i))
    out = Counter()
    for i, t in data:
        gone = {b for s in range(len(t) - 49) if least[t[s: s + 50]] < i for b in range(s, s + 50)}
        runs = sum(b - 1 not in gone for b in gone)
        out[i, len(t), len(gone), runs, bytes(c for k, c in enumerate(t) if k not in gone)] += 1
    return out


@pytest.fixture(scope="module")
def phrases(table):
    """Texts that mostly share a phrase of 30 bytes in different surroundings, and sometimes more."""
    phrase, opening = prose(5, 9)[:30], prose(6, 15)
    return table([(i, f"{opening if i % 7 == 0 else prose(500 + i, 12)} {phrase} {prose(700 + i % 40, 12)}") for i in range(120)])


@pytest.mark.parametrize("sizes", [{}, {"piece_bytes": 1500}, {"piece_bytes": 1500, "range_bytes": 700, "crowd": 2},
                                   {"range_bytes": 3000, "crowd": 20, "bitmap_bits": 4096}])
def test_repeated_passages(corpus, odd, phrases, sizes):
    for docs in (corpus, phrases, odd.filter("doc_id IS NOT NULL AND length(text) < 1000 OR text IS NULL")):
        found = passages.remove_repeats(docs, **sizes)
        assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found.collect()) == removed_by_brute_force(texts(docs))


def test_a_common_phrase_is_spread_over_ranges(table):
    phrase, ranges = prose(8, 12)[:45], 40
    docs = passages._documents(table([(i, f"{prose(900 + i, 12)} {phrase} {prose(1200 + i, 12)}") for i in range(120)]))

    def fullest(crowd):
        sender = passages._segment_sender(docs, 50, ranges, 1 << 20, 4000, crowd)
        sent = docs.mapInArrow(sender, passages.SEGMENT_SCHEMA).filter("range >= 0")
        sizes = [r.n for r in sent.groupBy("range").agg(F.sum(F.octet_length("lengths")).alias("n")).collect()]
        return max(sizes) / sum(sizes)

    assert fullest(crowd=1000) > 0.4 and fullest(crowd=20) < 0.1


def test_texts_without_id_keep_every_byte(odd):
    kept = passages.remove_repeats(odd).filter("doc_id IS NULL").first()
    assert (kept.n_removed, bytes(kept.kept)) == (0, b"no id here")


def test_benchmark_matches_in_one_and_many_blocks(spark, corpus, odd):
    text = dict(texts(corpus))
    items = [(1, " ".join(text[4].upper().split()[80:95])), (2, text[9].split()[5]), (3, ""), (None, None), (2, text[9].split()[5])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    folded = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, t in items:
        w = folded(t)
        for s in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[s: s + 10]), set()).add(str(item))
    for docs in (corpus, odd):
        expected = []
        for i, t in texts(docs):
            w, hit, owners = folded(t), set(), set()
            for window, names in windows.items():
                for s in range(len(w) - len(window) + 1):
                    if tuple(w[s: s + len(window)]) == window:
                        hit |= set(range(s, s + len(window)))
                        owners |= names
            expected.append((i, len(w), sorted(hit), sorted(owners)))
        for block_bytes in (10, 1 << 20):
            found = contamination.find_matches(docs, bench, block_bytes=block_bytes).collect()
            assert Counter(map(str, [tuple(r)[:4] for r in found])) == Counter(map(str, expected))
        clean = contamination.without_matches(docs, bench)
        assert clean.columns == docs.columns and clean.count() == sum(not e[2] for e in expected)
    best = contamination.find_matches(corpus, bench).filter("doc_id = 4").first()
    assert best.longest_match == 15


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(w[i: i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, first):
    """Smallest `first` reachable over links of up to three bits."""
    label = dict(first)
    while True:
        new = {v: min(label[u] for u in values if (u ^ v).bit_count() <= 3) for v in values}
        if new == label:
            return label
        label = new


def test_near_duplicates(corpus, odd):
    for docs in (corpus, odd):
        rows = [(i, plain_fingerprint(t)) for i, t in texts(docs)]
        first = {}
        for i, v in rows:
            first[v] = min(first.get(v, 1 << 60), 1 << 60 if i is None else i)
        label = components(set(first), first)
        expected = Counter((i, f"{v:016x}", label[v] if label[v] < 1 << 60 else None) for i, v in rows)
        assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = [r.doc_id for r in simhash.without_near_duplicates(corpus).collect()]
    assert len(kept) == len(set(kept)) and {60, 62}.isdisjoint(kept) and {0, 5, 7} <= set(kept)


@pytest.mark.parametrize("block", [8, 4096])
def test_links_of_a_crowded_list_stay_whole(spark, block):
    """A thousand fingerprints a few bits around one value, compared in small blocks or at once."""
    pick, values = random.Random(5), {0}
    while len(values) < 300:
        values.add(random.Random(len(values)).choice(sorted(values)) ^ 1 << pick.randrange(63))
    values |= {pick.getrandbits(63) for _ in range(50)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.linked_fingerprints(frame, block=block).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: root(v) for v in values} == components(values, {v: v for v in values})


def test_mix_reaches_targets(corpus, odd):
    rows = mixing.mix(corpus, block_words=8).join(corpus.select("doc_id", F.col("source").alias("s")), "doc_id").collect()
    assert len(rows) == corpus.count()
    for source in {r.s for r in rows}:
        own = [r for r in rows if r.s == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32
        assert all(r.taken <= 3 * r.size for r in own) and own[0].source_size == sum(r.size for r in own)
    assert sorted(rows) == sorted(mixing.mix(corpus, block_words=8).join(corpus.select("doc_id", F.col("source").alias("s")), "doc_id").collect())
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.mixed_documents(odd).columns == odd.columns


def test_targets_stop_at_three_times_a_source(table):
    docs = table([(0, "a b"), (1, "w " * 600), (2, "w " * 600)], source=lambda i: ["c", "a", "b"][i])
    targets = {r.doc_id: r.target for r in mixing.mix(docs).collect()}
    assert targets == {0: 6.0, 1: pytest.approx(1196 / 3), 2: pytest.approx(2 * 1196 / 3)}


def test_small_sources_reach_their_targets(table):
    sizes = [60_000, 10, 20, 200, *[7] * 90]
    docs = table([(i, "w " * n) for i, n in enumerate(sizes)], source=lambda i: f"s{i:03}")
    rows = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert all(abs(rows[i].taken - rows[i].target) <= 2 for i in range(1, len(sizes)))
    assert [rows[i].copies for i in (1, 2, 3)] == [3, 3, 3]
    even = table([(i, "w " * 7) for i in range(300)], source=lambda i: f"s{i:03}")
    # A weight of 1 among 1, 2 and 3 wants half of a source: half of the documents that are sources of their own.
    assert abs(sum(r.copies for r in mixing.mix(even).collect() if r.doc_id % 3 == 0) - 50) <= 10


def test_mix_like_a_schedule_played_slot_by_slot(table):
    """Every slot in turn: its point, the source there, and that source's next block, word by word."""
    pick = random.Random(11)
    sizes = [pick.choice([0, 1, 3, 40, 130]) for _ in range(50)]
    docs = table([(i, "w " * n) for i, n in enumerate(sizes)], source=lambda i: f"s{i % 7}")
    placed = {r.doc_id: r for r in mixing.place_documents(mixing.document_sizes(docs)).collect()}
    plans = sorted(mixing.planned_plays(mixing.source_targets(mixing.document_sizes(docs)), 8).collect(), key=lambda r: r._number)
    total = sum(p._plays for p in plans)
    bits, taken, played = (total - 1).bit_length(), Counter(), Counter()
    for slot in range(1 << bits):
        point = int(f"{slot:0{bits}b}"[::-1], 2)
        plan = next((p for p in plans if p._first <= point < p._first + p._plays), None)
        if plan:
            block = (plan._lead + played[plan._source]) % plan._blocks
            played[plan._source] += 1
            short, longer = divmod(plan.source_size, plan._blocks)
            begin = block * short + min(block, longer)
            for word in range(begin, begin + short + (block < longer)):
                taken[next(i for i, r in placed.items() if r._source == plan._source and r._start <= word < r._start + r.size)] += 1
    assert {r.doc_id: r.taken for r in mixing.mix(docs, block_words=8).collect()} == {i: taken[i] for i in range(50)}
    assert all(played[p._source] == p._plays for p in plans)


def test_wavelet_matrix():
    ids = np.random.default_rng(2).integers(0, 300, 3000)
    matrix = wavelet.WaveletMatrix(wavelet.build(ids, 9))
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 7, 299):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places) and matrix.rank(token, 1000) == sum(p < 1000 for p in places)
        assert [matrix.select(token, k) for k in range(len(places) + 1)] == [*places, -1]
    assert len(wavelet.WaveletMatrix(wavelet.build(ids[:0], 9)).decode()) == 0


def test_token_files_hold_what_the_tokenizer_says(spark, corpus, odd, table):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    marks = table([(0, "It's A—b. «é», x_1! naïve—. I'LL é. <|endoftext|> a<|endoftext|>. b c 12,5 ß?! ÷. KK.")])
    for docs in (corpus, odd, marks):
        folder = run_dir(spark, "tokens")
        token_files.write_token_files(docs, VOCABULARY, 2, folder, shard_tokens=500)
        start, expected = 0, []
        for i, t in sorted(texts(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
            ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
            expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert sorted(map(tuple, token_files.read_token_files(spark, folder).collect()), key=lambda r: r[1]) == expected


def test_remembered_words_take_little_memory():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    letters = np.random.default_rng(5).integers(97, 123, (100_000, 8), np.uint8)
    made_up = pa.array([" ".join(word.tobytes().decode() for word in letters)])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        assert len(encoder.encode(made_up)) == 1
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow < 10_000_000
    finally:
        tracemalloc.stop()


def test_token_ids_do_not_depend_on_pieces_and_remembered_words(corpus, odd, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "PIECE_BYTES", 300)
    monkeypatch.setattr(token_files, "CACHED_WORDS", 40)
    monkeypatch.setattr(token_files, "JOINED_WORDS", 7)
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    given = [None, "", *(t for docs in (corpus, odd) for _, t in texts(docs)), "It's", None]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(given, pa.string())})
    pieces = list(token_files._pieces(iter([batch, batch.slice(0, 0)])))
    assert len(pieces) > 3 and sum(map(len, pieces)) == len(given)
    found = [np.frombuffer(ids, encoder.kind).tolist() for piece in pieces for ids in encoder.encode(piece["text"])]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in given]


def test_vocabularies_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_files.WordEncoder(file.read())


def test_statistics(corpus, odd):
    for docs in (corpus, odd):
        expected = Counter()
        for i, t in texts(docs):
            w = WORDS.findall(t)
            windows = [tuple(w[k: k + 3]) for k in range(len(w) - 2)]
            often = Counter(windows)
            hit = {k + d for k, g in enumerate(windows) if often[g] > 1 for d in range(3)}
            lines = [line for line in t.split("\n") if WORDS.search(line)]
            expected[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(hit)] += 1
        found = quality_rules.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert Counter(map(tuple, found.collect())) == expected


def test_rules_and_grades_hold_on_unseen_labels(spark, table):
    # Made-up ratings: texts with marks are poor, texts with one rude word are toxic.
    rows = [(i, prose(i, 60).replace(" ", "### ") if i % 5 == 0 else prose(i, 60) + (" nasty" if i % 7 == 0 else "")) for i in range(600)]
    docs = table(rows)
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 7 == 0 and i % 5 > 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    statistics = quality_rules.text_statistics(docs)
    rules = quality_rules.learn_rules(statistics, labels)
    kept = {r.doc_id for r in statistics.filter(quality_rules.verdict(rules)).collect()}
    assert rules and kept == {i for i in range(600) if i % 5}
    model = ordinal.learn_grades(docs, labels.select("doc_id", ordinal.grade(F.col("quality"), F.col("toxic")).alias("grade")))
    good = {r.doc_id for r in ordinal.keep_top_grade(docs, model).collect() if r.doc_id >= 400}
    assert len(good ^ {i for i in range(400, 600) if i % 5 and i % 7}) <= 6
    assert (np.diff(model.thresholds) >= 0).all()
    assert quality_rules.learn_rules(statistics, labels.filter("quality = 1")) == []


def test_credentials(spark, table, odd):
    # Credentials made up for the test.
    key, run = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    docs = table([(0, f'é password = "abc" token: x9y8z7w6 {key} and {run}'), (1, "login: maria99 then k3y5mat3rial77zz99"),
                  (2, "k3y5mat3rial77zz99 alone"), (3, "login: maria99" + " far" * 100 + " k3y5mat3rial77zz99"), (4, "see 10.1.2.3")])
    found = {r.doc_id: r for r in credentials.find_credentials(docs).collect()}
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (1, 1, 1)
    assert found[0].base_spans == "assign:19:34,access:35:55,hex:60:92"
    assert found[1].spans == "login:0:14,word:20:38" and found[1].base_spans == ""
    assert [found[i].spans for i in (2, 3, 4)] == ["", "", ""]
    assert credentials.find_credentials(odd).count() == odd.count()


def test_harmless_text_gives_no_span(table):
    # Links and words made up for the test, and one split credential between links.
    link = "https://docs.example/guides/{}/setup-2021-a1b2c3d4e5f6a7b8"
    docs = table([(0, f"{link.format(1)} {link.format(2)}"), (1, f"the state-of-the-art-2020 report, see {link.format(3)}"),
                  (2, f"{link.format(4)} user: maria99 and k3y5mat3rial77zz99"), (3, "login: maria99 for the year-end-report-2020-final")])
    found = {r.doc_id: r.spans for r in credentials.find_credentials(docs).collect()}
    assert [found[i] for i in (0, 1, 3)] == ["", "", ""]
    assert [span.split(":")[0] for span in found[2].split(",")] == ["endpoint", "login", "word"]


def test_base_spans_like_a_plain_search(table):
    """Strong secrets in random texts, searched kind by kind."""
    # Pieces made up for the test.
    pick, rows = random.Random(12), []
    parts = ["password", "PassWD", "api_key", "apikey", "token", "secret", '"', "'", " ", " ", ":", "=", "é", "\n", "AKIA", "Q7" * 8, "Q7" * 9,
             "0123456789abcdef", "deadbeef", "hunter2", "abc", "x-y", "https://a.example/"]
    for i in range(200):
        rows.append((i, "".join(pick.choices(parts, k=pick.randrange(40)))))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = {}
    for i, text in rows:
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected[i] = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans))
    found = {r.doc_id: r.base_spans for r in credentials.find_credentials(table(rows)).collect()}
    assert found == expected and sum(map(bool, expected.values())) > 60


def test_long_keys_count_wherever_their_digit_is(table):
    # Credentials made up for the test.
    late, plain = "Qx" * 30 + "7z", "Qx" * 31
    docs = table([(0, f"login: maria99 then {late}"), (1, f"login: maria99 then {plain}"), (2, f"login: maria99 then {'12+/' * 15}K")])
    found = {r.doc_id: r.spans for r in credentials.find_credentials(docs).collect()}
    assert found == {0: "login:0:14,word:20:82", 1: "", 2: "login:0:14,word:20:81"}


def test_pseudonyms_keep_format_and_turn_back(table, odd):
    # Personal data made up for the test.
    text = "ann.7@example.org +1 (017) 555-7713 4111 1111 1111 1111 123-45-6789 2024-02-29 31/12/1999 12/31/1999 10.1.2.3 999.1.1.1"
    docs = table([(0, text), (1, "again 10.1.2.3 and 4111 1111 1111 1111")])
    hidden = pseudonyms.pseudonymize(docs, b"key")
    first, second = (r.text for r in hidden.orderBy("doc_id").collect())
    shape = lambda t: re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub(r"\d+\.\d+\.\d+\.\d+", "ip", t)))
    assert shape(first) == shape(text) and not set(text.split()[3:-1]) & set(first.split()) - {"1111"}
    assert second.split()[1] == first.split()[-2] and second.split()[3:] == first.split()[4:8]
    assert pseudonyms.luhn_sum("".join(second.split()[3:])) == 0
    assert pseudonyms.pseudonymize(hidden, b"key", reveal=True).filter("doc_id = 0").first().text == text
    assert pseudonyms.pseudonymize(odd, b"key").count() == odd.count()
    permute = pseudonyms.Permutation(b"key", "x")
    for size in (2, 3, 10, 1000):
        images = [permute(x, size) for x in range(size)]
        assert sorted(images) == list(range(size)) and all(x != y for x, y in enumerate(images))


def test_one_value_has_one_pseudonym_in_all_its_formats(table):
    # Dates and numbers made up for the test.
    days = [(y, m, d) for y in (1999, 2020) for m in range(1, 13) for d in (1, 9, 10, 12, 13, 28)]
    forms = lambda y, m, d: [f"{y}-{m:02}-{d:02}", f"{d:02}/{m:02}/{y}", f"{d}.{m}.{y}", *([f"{m}/{d}/{y}"] if d > 12 else [])]
    docs = table([(i, " ".join(forms(*day))) for i, day in enumerate(days)])
    hidden = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, b"key").collect()}
    for i, day in enumerate(days):
        y, m, d = map(int, hidden[i].split()[0].split("-"))
        assert hidden[i] == " ".join(forms(y, m, d)) and (y, m, d) != day and len(hidden[i]) == len(" ".join(forms(*day)))
    phones = "+1 017 555 7713 +10175557713 (017) 555-7713".replace(" +", "\n+").replace(" (", "\n(")
    others = "1700000000123 9783161484100 4111111111111112"  # a time stamp, a book number, a wrong check digit
    docs = table([(0, phones), (1, others), (2, hidden[5])])
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, b"key").collect()}
    own = [re.sub("[^0-9]", "", line)[-10:] for line in found[0].split("\n")]
    assert len(set(own)) == 1 and own[0] != "0175557713" and found[0].startswith("+1 ") and found[1] == others
    back = pseudonyms.pseudonymize(table([(2, hidden[5])]), b"key", reveal=True).first().text
    assert back == " ".join(forms(*days[5]))


def test_wrappers(spark):
    # Pages made up for the test: one host marks its article, the other does not.
    marked = ('<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>Title {0}</h1><p>One &amp; <b>tw</b>o<br>three'
              '<div class="ad">Buy</div><p>Four  {0}</article><div class="comments"><p>Nice</div></body>')
    plain = ('<body><div class="x">Our site</div><div class="y"><p>Story {0} starts here and goes on</p>{1}<ul><li>point {0}</ul></div>'
             '<div class="z">Call us</div><form><p>Name</form>')
    pages = [(i, "https://a.example/1", marked.format(i)) for i in range(4)]
    pages += [(i, "https://b.example/1", plain.format(i, f"<p>More {i}</p>" * (i % 3))) for i in range(4, 10)]
    pages += [(10, None, None), (11, "x", "")]
    found = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title 2 One & two three Four 2"
    assert found[8] == "Story 8 starts here and goes on More 8 More 8 point 8"
    assert found[10] == found[11] == ""
    tree = wrappers.infer([plain.format(i, "<p>More</p>" * i) for i in range(3)])
    assert "(<p>#</>)+" in wrappers.expression(tree)


def test_wrappers_choose_the_main_region_on_every_page(spark):
    # Pages made up for the test: a host with and without article elements, and one whose only article is a short teaser.
    menu, end = "<body><div class='x'>Our site</div>", "<div class='z'>Call us</div>"
    pages = [(i, "https://a.example/", f"{menu}<article><p>Story {i} is told here</p></article>{end}") for i in range(9)]
    pages += [(i, "https://a.example/", f"{menu}<div class='y'><p>Note {i} is written here</p></div>{end}") for i in range(9, 12)]
    pages += [(i, "https://b.example/", f"{menu}<article>Tip {i}</article><div class='y'><p>{f'Report {i} goes on. ' * 9}</p></div>{end}")
              for i in range(12, 16)]
    found = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 is told here"
    assert found[10] == "Note 10 is written here"
    assert found[13] == " ".join(["Report 13 goes on."] * 9)


def test_template_texts_are_counted_over_different_pages(spark):
    # Pages made up for the test: copies of one page, and a host where few pages follow a second template.
    menu, end = "<body><div class='x'>Our site</div>", "<div class='z'>Call us</div>"
    pages = [(i, "https://a.example/", f"{menu}<div class='y'><p>The only story</p></div>{end}<script>{i}</script>") for i in range(5)]
    pages += [(i, "https://b.example/", f"{menu}<article><p>Story {i} is told here</p><p>Read on</p></article>{end}") for i in range(10, 70)]
    pages += [(i, "https://b.example/", f"{menu}<div class='y'><p>Note {i} is written here</p></div>{end}") for i in range(70, 72)]
    found = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert "The only story" in found[3]
    assert found[20] == "Story 20 is told here Read on"  # nothing inside an article is dropped
    assert found[70] == "Note 70 is written here" and found[71] == "Note 71 is written here"


def extracted(spark, pages):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.text for r in wrappers.extract_pages(frame).collect()}


def test_repeated_headings_and_harmless_names_stay(spark):
    # Recipes made up for the test, on a host that marks articles and one that does not.
    recipe = "<h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>{0} leeks</ul><h2>Method</h2><section class='social-history'><p>Cook {0} hours</p></section><math><mi>x</mi>=<mn>{0}</mn></math>"
    menu = "<div class='x'><div>Our site</div><div>Every recipe since long ago</div></div>"
    pages = [(i, "https://a.example/", f"<body>{menu}<article>{recipe.format(i)}</article>") for i in range(20)]
    pages += [(i, "https://b.example/", f"<body>{menu}<div class='navy'>{recipe.format(i)}</div>") for i in range(20, 40)]
    found = extracted(spark, pages)
    assert all(text == f"Soup {i} Ingredients {i} leeks Method Cook {i} hours x={i}" for i, text in found.items()) and len(found) == 40


def test_the_wrapper_finds_what_one_page_does_not_tell(spark):
    # Pages made up for the test: a long menu without a name, and a short note of the page's own.
    menu = "<div class='x'>" + "<p>All about our very long list of services</p>" * 5 + "</div>"
    pages = [(i, "https://a.example/", f"<body>{menu}<div class='y'><p>Note {i} is here</p></div>") for i in range(12)]
    assert extracted(spark, pages) == {i: f"Note {i} is here" for i in range(12)}
    assert "services" in wrappers.extract(pages[0][2], set(), set())


def test_broken_and_deep_pages_take_little_time(spark):
    start = time.monotonic()
    deep = "<div>" * 10_000 + "deep text" + "</div>" * 10_000
    pages = [deep, "<a " * 350_000, "<script " * 120_000, "<a '" * 200_000, "<!x " * 250_000, "<h2>a</h2><p>b</p>" * 4000]
    found = extracted(spark, [(i, "https://a.example/", html) for i, html in enumerate(pages)])
    assert found[0] == "deep text" and found[1] == "" and found[5].startswith("a b a b") and time.monotonic() - start < 90


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    bench, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder = run_dir(spark, "tokens")
    token_files.write_token_files(none, VOCABULARY, 2, folder)
    statistics = quality_rules.text_statistics(none)
    assert quality_rules.learn_rules(statistics, labels) == []
    model = ordinal.learn_grades(none, labels.select("doc_id", F.col("quality").alias("grade")))
    for result in (passages.remove_repeats(none), contamination.find_matches(none, bench), simhash.near_duplicates(none), mixing.mix(none),
                   token_files.read_token_files(spark, folder), statistics, credentials.find_credentials(none), ordinal.score_grades(none, model),
                   pseudonyms.pseudonymize(none, b"k"), mixing.mixed_documents(none), simhash.without_near_duplicates(none),
                   wrappers.extract_pages(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert result.count() == 0
