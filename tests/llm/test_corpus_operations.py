"""Corpus operations on small invented texts, against plain Python versions of what they compute."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retail_lake.llm import (decontamination, language, near_duplicates, packing, personal_data, quality,
                             repeated_passages, sharding, toxicity, url_trust)
from retail_lake.llm.capacity import CapacityTree

WORDS = "the of and to in shoe sole lace heel boot wear walk rain snow leather rubber".split()


def some_words(rng, n):
    return [rng.choice(WORDS) + rng.choice(["", "s", "er", "ing"]) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with near copies, repeated passages and lines, and every odd case the operations define."""
    rng = random.Random(5)
    texts = [" ".join(some_words(rng, rng.randrange(1, 300))) for _ in range(60)]
    for i in range(0, 60, 3):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[i + 1] + "\n" + texts[i])
    texts += [None, None, "", " \n\t ", "one", "One", "a b\na b\na b", "é" * 50, "x " * 90, "12 345 #$%", texts[0], texts[0]]
    rows = [(i, t, "en", f"clash {i}") for i, t in enumerate(texts)]
    rows.append(rows[-1])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def smallest_reachable(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, width):
    texts = {r.doc_id: words_of((r.text or "").encode().lower().decode()) for r in docs.collect()}
    sets = {i: {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set() for i, w in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = near_duplicates.near_duplicates(docs, width).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(links, sets)
    assert len(found) == docs.count() and all(r.n_shingles == len(sets[r.doc_id]) for r in found)
    kept = near_duplicates.drop_near_duplicates(docs, width)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})


def test_rows_without_an_id_pass_links_on(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [(None, words), (4, [*words, *"abcdefghij"]), (5, ["z", *words])]  # 4 and 5 are alike only through the first
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 2, 85).collect()}
    assert found[4] == found[5] == 4


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    first, second, third = (" ".join(f"{k}{i}" for i in range(50)) for k in "abc")
    rows = [(1, first), (7, first + " more"), (7, second), (7, third), (7, third + " more"), (7, ""), (7, None), (8, second), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id, (r.text or "")[:2]) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert kept == [(1, "a0"), (7, ""), (7, "b0"), (7, "c0"), (9, "")]


def test_copies_near_the_threshold_equal_all_pairs(spark):
    """A large group with many more or less edited copies takes several rounds to settle."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(60), i % 9):
            words[at] = rng.choice(["new", f"own{i}", f"few{i % 7}"])
        texts.append(words)
    sets = [{*zip(w, w[1:])} for w in texts]
    links = [(a, b) for b in range(150) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(links, range(150))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert len(set(expected.values())) > 10
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 2).collect()} == expected


def test_quality_counts_equal_plain_counts(docs):
    for r in quality.measure(docs).select("row.text", *quality.MEASURES).collect():
        words = words_of(r.text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (r.text or "").split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_cutoffs_spare_good_documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(f"{n}###" if i % 4 == 0 else str(n) for n in rng.sample(range(10**6), 60)), "en") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    assert {r.doc_id % 4 for r in quality.keep_good(docs, labels).collect()} == {1, 2, 3}
    assert quality.keep_good(docs, labels.where("false")).count() == 2400


def test_binomial_tail_is_exact(spark):
    row = spark.createDataFrame([(2, 30)], "k long, n long").select(quality.binomial_tail(F.col("k"), F.col("n"), 0.2)).first()
    assert row[0] == pytest.approx(0.8**30 + 30 * 0.2 * 0.8**29 + 435 * 0.04 * 0.8**28)


@pytest.mark.parametrize("most", [repeated_passages.MOST, 3, 0])
def test_repeated_passages_equal_plain_windows(docs, most):
    seen, left = set(), {}
    for doc_id, text in sorted({(r.doc_id, r.text or "") for r in docs.collect()}):
        words = words_of(text)
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            covered |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        left[doc_id] = " ".join(w for i, w in enumerate(words) if i not in covered)
    assert {r.doc_id: r.text for r in repeated_passages.remove_repeated(docs, most).collect()} == left


def test_no_automaton_reads_a_frequent_phrase_everywhere(spark):
    phrase = "a phrase that everybody uses"
    texts = [" ".join([*(f"l{i}x{k}" for k in range(20)), phrase, *(f"r{i}x{k}" for k in range(20))]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = repeated_passages.surroundings(docs, docs.select("doc_id"), most=50).groupBy("anchor").agg(
        F.count("*").alias("n"), F.count_if(F.size("words") > 0).alias("matched")).collect()
    assert max(r.n for r in parts) >= 300 and max(r.matched for r in parts) <= 50


def test_copies_with_other_white_space_lose_every_word(spark):
    words = [f"w{i}" for i in range(45)]
    texts = [" ".join(words), " ".join(words) + "\n", "\r\n".join(words), "  " + " \t".join(words), " ".join(words[:19]), "\n".join(words[:19])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text.split() for r in repeated_passages.remove_repeated(docs).collect()}
    assert kept == {0: words, 1: [], 2: [], 3: [], 4: words[:19], 5: words[:19]}


def test_suffix_automaton_tells_what_was_seen():
    rng = random.Random(3)
    automaton, before = repeated_passages.SuffixAutomaton(), []
    for _ in range(20):
        text = [rng.randrange(3) for _ in range(30)]
        expected = []
        for end in range(1, 31):
            earlier = [*before, text[:end - 1]]
            runs = {tuple(t[i:j]) for t in earlier for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
            expected.append(max((n for n in range(1, end + 1) if tuple(text[end - n:end]) in runs), default=0))
        assert automaton.seen_before(text) == expected
        before.append(text)


def test_decontamination_finds_every_phrase_and_only_those(spark, docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    items = [(1, " ".join(texts[3].split()[5:17]) if len(texts[3].split()) > 17 else texts[3]), (2, "never seen words"), (3, None), (4, "ONE"), (4, "ONE")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    phrases = {(i, tuple(w[k:k + 10])) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))}
    expected = set()
    for doc_id, text in texts.items():
        words, hit, found = split(text), set(), set()
        for item, phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k:k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found.add(str(item))
        expected.add((doc_id, len(words), len(hit), tuple(sorted(found))))
    index = decontamination.build_index(docs).checkpoint()
    result = decontamination.contamination(index, decontamination.search(index, benchmark)).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in result} == expected
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {e[0] for e in expected if not e[2]} and clean.columns == docs.columns


def test_benchmark_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "a leaked answer here"), (2, "nothing"), (3, "leaked answer and known question")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "leaked answer"), (5, "known question")], "item_id long, text string")
    index = decontamination.build_index(docs).checkpoint()
    found = decontamination.contamination(index, decontamination.search(index, benchmark)).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == {1: (2, []), 2: (0, []), 3: (4, ["5"])}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [2]


def test_stored_index_is_read_a_few_blocks_at_a_time(spark, tmp_path):
    # Each made-up text is large enough for a block of its own; one task writes all of them.
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 850_000).alias("text")).coalesce(1)
    index = decontamination.store_index(decontamination.build_index(docs), str(tmp_path / "index"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    sizes = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert index.count() == sum(sizes) == 10 and max(sizes) <= decontamination.BLOCKS_AT_ONCE


def test_proximity_needs_all_words_nearby(spark):
    docs = spark.createDataFrame([(1, "red big shoe box"), (2, "red a b c d e f shoe"), (3, "shoe red")], "doc_id long, text string")
    index = decontamination.build_index(docs.coalesce(1)).checkpoint()
    near = decontamination.search(index, spark.createDataFrame([(1, "shoe red")], "item_id long, text string"), within=3)
    assert {r.row for r in near.collect()} == {0, 2}


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers.
    text = "ü a@b.example_c@d.example 1.2.3.4 999.1.1.1 x 4539 1488 0343 6467 y +49 (30) 1234-5678 z " + "9" * 5000
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    sure = personal_data.extract(docs).select(personal_data.listed(F.col("sure"))).collect()
    assert [r[0] for r in sure] == ["email:2:13,email:13:25,ip:26:33,card:46:65,phone:68:86", "", ""]
    clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert clean[0].startswith("ü [EMAIL][EMAIL] [IP] 999.1.1.1 x [CARD] y [PHONE] z 9") and clean[1:] == [None, ""]


def test_loose_numbers_are_found_before_any_character(spark):
    # Invented numbers.
    numbers = ["555-123-4567", "(030) / 1234 567", "+1 555.123.4567", "5551234567"]
    after = ["", " today", ". Bye", ", bye", "- x", "/x", ") x", "   "]
    expected = {f"{lead}{n}{end}": [n] for n in numbers for lead in ("", "on ", "tel.") for end in after}
    expected |= {"12 3      x": [], "1" + " " * 50000 + "x": [], "1 " * 20000: ["1 " * 19999 + "1"]}
    found = personal_data.extract(spark.createDataFrame([(t,) for t in expected], "text string"))
    assert {r.text: [r.text[c.start:c.end] for c in r.candidates] for r in found.collect()} == expected


def test_personal_data_without_its_mark_is_found_by_layout(spark):
    # Invented addresses and numbers.
    rng = random.Random(6)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = []
    for i in range(400):
        day = f"2024-0{rng.randrange(1, 9)}-{rng.randrange(10, 28)}"
        rows += [(f"ask +1 {number()} or ann{i}@mail.example on {day}", None), (f"paid {i} [at] 3.{i} on {day} for {rng.randrange(10**7, 10**8)}", None)]
        name, phone = f"bob{i} (at) mail.example", number()
        rows.append((f"ask {phone} or {name} on {day} 12, item {rng.randrange(10**9, 10**10)}", f"ask [PHONE] or [EMAIL] on {day} 12, item "))
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, expected string")
    for r in personal_data.redact(docs).where("expected IS NOT NULL").collect():
        assert re.sub("[0-9]{10}$", "", r.text) == r.expected


def test_language_and_toxicity_hold_on_unseen_texts(spark):
    rng = random.Random(2)
    make = lambda stems: " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(60))
    kinds = {"aa": ["tha", "ing", "wor"], "bb": ["sch", "ung", "kei"], "cc": ["при", "вет", "мир"]}
    rows = [(i, make(kinds[k]) + (" vile" if i % 5 == 0 else ""), k) for i in range(300) for k in [list(kinds)[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 150"))
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows) and {found[900].lang_pred, found[901].lang_pred} == {"und"}
    mixed = spark.createDataFrame([(1, make(kinds["aa"]) + " " + make(kinds["cc"]))], "doc_id long, text string")
    assert [s.lang for s in language.predict(mixed, model).first().spans] == ["aa", "cc"]
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).where("doc_id % 5 <> 0 OR doc_id % 10 = 0")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs.where("doc_id < 150"), labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i, _, _ in rows) and scores[900] < 0.7


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    many = docs.select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("k"), "*").select(
        (F.col("doc_id") * 10 + F.col("k")).alias("doc_id"), F.when(F.col("doc_id") % 7 > 0, F.concat("text", "doc_id")).otherwise("hot").alias("text"))
    rows = sharding.shard_by_size(many, 4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == many.count() and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_size(docs.where("false"), 4).count() == 0


def test_tree_finds_the_tightest_bin():
    rng, tree, bins = random.Random(4), CapacityTree(50), []
    for i in range(500):
        tree.put(i, room := rng.randrange(51))
        bins.append(room)
        if rng.random() < 0.7:
            size = rng.randrange(51)
            found = tree.take_tightest(size)
            fitting = [r for r in bins if r >= size]
            assert (found[1] if found else None) == min(fitting, default=None)
            if found:
                bins.remove(found[1])


def test_packed_pieces_restore_every_text(spark, docs):
    long = spark.createDataFrame([(1000, "äö" * 5000, "en", "")], docs.schema)
    rows = packing.pack_documents(docs.union(long), lengths=(64, 512, 2048)).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.content
    plain = {r.doc_id: (r.text or "").encode() for r in docs.union(long).collect()}
    assert {i: t for i, t in texts.items() if i != docs.count() - 2} == {i: t for i, t in plain.items() if i != docs.count() - 2}
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault((r.sequence, r.length), []).append((r.offset, r["size"]))
    for (_, length), parts in by_sequence.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= length


def test_page_rules_and_trust(spark):
    link = '<a href="https://bad.net/x">x</a>'
    pages = spark.createDataFrame([
        (1, "http://A.example.net/en/1?q#f", None), (2, "http://bad.net/", ""), (3, "https://friend.com/p", link), (4, None, link),
        (5, "no scheme", ""), (6, "http://x.example.com/de/2", ""), (7, "http://notnet/", "")], "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(pages).collect()}
    assert rows == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("bad.net", "/", "net/", "block"),
                    3: ("friend.com", "/p", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                    6: ("x.example.com", "/de/2", "example.com/de/", "block"), 7: ("notnet", "/", None, "allow")}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert language.predict(none, language.fit(none)).count() == 0
    assert {r.lang_pred for r in language.predict(docs, language.fit(none)).collect()} == {"und"}
    assert personal_data.redact(none).count() == 0


def test_trust_equals_a_plain_page_rank(spark):
    rng = random.Random(8)
    hosts = [f"h{i}" for i in range(12)]
    links = {(a, b): rng.randrange(1, 5) for a in hosts[:10] for b in rng.sample(hosts, 3) if a != b}
    seeds = {"trust": {"h0": 3.0, "h1": 1.0}, "distrust": {"h5": 2.0}}
    found = url_trust.propagate(
        spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "src string, dst string, n long"),
        spark.createDataFrame([(k, h, s) for k, of in seeds.items() for h, s in of.items()], "kind string, host string, seed double"), steps=9)
    expected = {}
    for kind, of in seeds.items():
        ways = links if kind == "trust" else {(b, a): n for (a, b), n in links.items()}
        start = {h: s / sum(of.values()) for h, s in of.items()}
        score = dict(start)
        for _ in range(9):
            moved = {h: 0.15 * s for h, s in start.items()}
            for (a, b), n in ways.items():
                total = sum(m for (c, _), m in ways.items() if c == a)
                if a in score:
                    moved[b] = moved.get(b, 0) + 0.85 * score[a] * n / total
            score = moved
        expected |= {(kind, h): s for h, s in score.items()}
    assert {(r.kind, r.host): r.score for r in found.collect()} == pytest.approx(expected)


def test_word_languages_equal_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 5, 5, 6, 12])
    scores, penalty = rng.normal(size=(12, 3)) * 4, 3.0
    labels = language.label_words(scores, offsets, penalty)

    def worth(path, of_text):
        return sum(row[i] for row, i in zip(of_text, path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))

    for start, end in zip(offsets, offsets[1:]):
        best = max(worth(path, scores[start:end]) for path in product(range(3), repeat=end - start))
        assert worth(labels[start:end], scores[start:end]) == pytest.approx(best)


@pytest.mark.parametrize("capacity", [30, 100, 1000])
def test_best_fit_decreasing_equals_a_plain_search(capacity):
    rng = random.Random(capacity)
    sizes = [rng.randrange(1, 31) for _ in range(200)]
    rooms, place = [], {}
    for i in sorted(range(200), key=lambda i: (-sizes[i], i)):
        fitting = [(room, number) for number, room in enumerate(rooms) if room >= sizes[i]]
        number = min(fitting)[1] if fitting else len(rooms)
        if not fitting:
            rooms.append(capacity)
        rooms[number] -= sizes[i]
        place[i] = number
    found, n = sharding.best_fit_decreasing(sizes, capacity)
    filled = Counter()
    for size, number in zip(sizes, found):
        filled[number] += size
    assert n == len(rooms) and sorted(capacity - f for f in filled.values()) == sorted(rooms)


def test_split_groups_are_marked(spark):
    texts = ["the same text " * 20] * 600 + [f"text {i} " * 20 for i in range(600)]
    rows = sharding.shard_by_size(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    assert {r.doc_id for r in rows if r.split} == set(range(600)) and len({r.shard for r in rows if r.split}) > 1
