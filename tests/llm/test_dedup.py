"""Exact, near, passage and line deduplication against brute force."""

import hashlib
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from ridelake.llm import exact_dedup, line_dedup, near_dedup, repeat_removal
from ridelake.llm.tables import stored
from tests.llm.texts import documents, lowered, prose, words_of


def test_equal_texts_share_a_group(spark):
    long = prose(1, 3000)
    texts = {1: long, 2: long.upper(), 3: long + "x", 4: "", 5: None, 6: "Éa", 7: "éa", 8: "ÉA", 9: long[:1024], 10: "x" + long}
    rows = exact_dedup.exact_groups(documents(spark, texts)).collect()
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[lowered(t)].append(d)
    assert len(rows) == len(texts)
    for r in rows:
        text = lowered(texts[r.doc_id])
        same = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), max(same) == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups_of_repeated_rows_and_missing_ids(spark):
    docs = documents(spark, [(1, "same"), (1, "same"), (None, "same"), (None, "alone"), (None, None)])
    rows = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()), key=str)
    assert rows == sorted(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 1, True), (None, None, 1, True)], key=str
    )
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def _near_expected(texts):
    sets = {}
    for d, t in texts.items():
        words = words_of(lowered(t))
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in texts}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One  two", 5: "one two three"}
    for base in range(12):
        words = prose(base, rng.choice((30, 150, 600))).split()
        for _ in range(rng.randint(1, 14)):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    rows = near_dedup.near_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == _near_expected(texts)


def test_near_copies_within_a_family_of_versions(spark):
    # versions of one text that agree to 80% with each other, each with a copy at 97%
    words = prose(1, 200).split()
    texts = {}
    for i in range(400):
        version = words[:90] + prose(1000 + i, 18).split() + words[108:]
        texts[2 * i] = " ".join(version)
        texts[2 * i + 1] = " ".join([*version[:2], "changed", *version[3:]])
    rows = near_dedup.near_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {d: d - d % 2 for d in texts}


def test_corpus_keeps_one_of_two_documents_at_82_percent(spark):
    words = prose(1, 200).split()
    texts = {1: " ".join(words), 2: " ".join([*words[:90], *prose(2, 15).split(), *words[105:]])}
    docs = documents(spark, texts)
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()] == [1]
    assert near_dedup.near_groups(docs).filter("kept").count() == 2
    assert near_dedup.half_keys(80) > near_dedup.half_keys(85)


def test_near_duplicates_of_odd_tables(spark):
    text = prose(5, 40)
    docs = documents(spark, [(None, text), (7, text), (7, text), (None, None)])
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_dedup.near_groups(docs).collect()), key=str)
    assert found == sorted([(None, 7, False), (7, 7, True), (7, 7, True), (None, None, True)], key=str)
    stay = [(r.doc_id, r.text) for r in near_dedup.without_near_duplicates(docs).collect()]
    assert sorted(stay, key=str) == sorted([(7, text), (7, text), (None, None)], key=str)
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def _passages_expected(texts):
    seen, found = set(), {}
    for d in sorted(texts):
        data = (texts[d] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[d] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return found


def test_repeated_passages_match_all_strings(spark):
    rng = random.Random(9)
    passages = [prose(100 + i, 40)[: rng.choice((99, 100, 101, 150, 230))] for i in range(6)]
    texts = {0: None, 1: "", 2: "x" * 400, 3: "x" * 150, 4: "abcde" * 80, 5: "é" * 130}
    for i in range(6, 60):
        parts = [prose(rng.randrange(10**6), rng.randint(0, 30)) for _ in range(4)]
        texts[i] = "".join(p + rng.choice([*passages, ""]) for p in parts)
    for i in range(60, 66):
        texts[i] = texts[i - 30]
    rows = repeat_removal.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == _passages_expected(texts)


def test_passages_in_thousands_of_surroundings_are_divided_and_merged(spark):
    # one passage of 60 bytes between text of its own; some longer stretches around it come again far away
    passage, rng = prose(1, 40)[:60], random.Random(2)
    sides = [(prose(3000 + i, 14)[:70], prose(6000 + i, 14)[:70]) for i in range(1500)]
    texts = {i: before + passage + after for i, (before, after) in enumerate(sides)}
    for i in range(1500, 2000):
        (before, _), (_, after) = rng.choice(sides), rng.choice(sides)
        texts[i] = before + passage + after
    expected = _passages_expected(texts)
    assert sum(n > 0 for _, n, _, _ in expected.values()) == 500
    rows = repeat_removal.without_repeats(documents(spark, texts), shard_rows=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


@pytest.mark.parametrize(("length", "merged"), [(50, False), (95, True)])
def test_only_surroundings_that_share_most_of_a_string_are_merged(spark, monkeypatch, length, merged):
    kept, passage, rng = {}, prose(1, 40)[:length], random.Random(5)
    monkeypatch.setattr(repeat_removal, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    sides = [tuple("".join(rng.choices("abcdefgh ", k=70)) for _ in range(2)) for _ in range(600)]
    texts = {i: before + passage + after for i, (before, after) in enumerate(sides)}
    texts |= {600 + i: sides[i][0] + passage + sides[i + 1][1] for i in range(100)}
    rows = repeat_removal.without_repeats(documents(spark, texts), shard_rows=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == _passages_expected(texts)
    assert kept["repeat-frequent"].count() > 0
    assert (kept["repeat-arrays"].filter("string is not null").count() > 0) == merged


def test_passages_of_rows_without_id_stay(spark):
    text = prose(4, 50)
    docs = documents(spark, [(None, text), (3, text), (4, text), (4, text)])
    rows = [(r.doc_id, r.n_removed > 0) for r in repeat_removal.without_repeats(docs).collect()]
    assert sorted(rows, key=str) == [(3, False), (4, True), (4, True), (None, False)]
    assert repeat_removal.without_repeats(docs.limit(0)).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _edited(rng, line, edits):
    chars = list(line)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        kind = rng.randrange(3)
        if kind == 0:
            chars.insert(at, rng.choice("xyz"))
        elif kind == 1:
            chars.pop(at)
        else:
            chars[at] = rng.choice("xyz")
    return "".join(chars)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_edit_distance_in_a_band(most):
    rng = random.Random(most)
    for _ in range(2000):
        a = "".join(rng.choice("ab c") for _ in range(rng.randint(1, 9)))
        b = _edited(rng, a + "aaaa", rng.randint(0, 4)) if rng.random() < 0.7 else ""
        assert line_dedup.within_edits(a, b, most) == (_distance(a, b) <= most)


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(2)
    bases = [prose(i, 30)[: rng.choice((15, 30, 45, 79, 81, 130))] for i in range(25)]
    pool = [_edited(rng, b, rng.randint(0, 2)) for b in bases for _ in range(5)]
    texts = {i: "\n".join([*rng.sample(pool, 3), *(prose(1000 + 9 * i + k, 12) for k in range(4)), ""]) for i in range(60)}
    texts |= {60: None, 61: "", 62: texts[5]}
    lines = [(d, i, x) for d in sorted(texts) for i, x in enumerate((texts[d] or "").split("\n")) if len(x) >= line_dedup.SHORTEST]
    distinct = sorted({x for _, _, x in lines})
    group = {x: x for x in distinct}
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            edits = line_dedup.allowed_edits(min(len(a), len(b)))
            if edits and abs(len(a) - len(b)) <= edits and group[a] != group[b] and _distance(a, b) <= edits:
                old, new = group[b], group[a]
                group = {x: new if g == old else g for x, g in group.items()}
    seen, again = set(), defaultdict(list)
    for d, i, x in lines:
        if group[x] in seen:
            again[d].append(i)
        seen.add(group[x])
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.n_repeated for r in rows} == {d: len(again[d]) for d in texts}
    copy = next(r for r in rows if r.doc_id == 62)
    assert copy.n_repeated >= 7 and copy.n_removed == 0
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    for r in rows:
        kept = [x for i, x in enumerate((texts[r.doc_id] or "").split("\n")) if i not in r.removed]
        assert (cleaned[r.doc_id] or "") == "\n".join(kept)
        assert r.n_removed in (0, r.n_repeated)


def test_only_copies_of_one_document_keep_repeated_lines(spark):
    notes = [prose(i, 12) for i in range(4)]
    own = [prose(10 + i, 12) for i in range(8)]
    texts = {i: "\n".join([notes[i], own[i]]) for i in range(4)}
    # mostly lines of several others, mostly its own line, and a copy that also repeats itself
    texts |= {4: "\n".join([*notes, own[4]]), 5: "\n".join([own[5]] * 5), 6: "\n".join([notes[0], own[0], notes[0]])}
    texts |= {7: texts[1]}
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    removed = {r.doc_id: r.removed for r in rows}
    assert removed == {0: [], 1: [], 2: [], 3: [], 4: [0, 1, 2, 3], 5: [1, 2, 3, 4], 6: [2], 7: []}


def test_lines_of_rows_without_id_are_removed_from_their_own_text(spark):
    line, one, two, three = (prose(i, 12) for i in range(4))
    docs = documents(spark, [(None, f"{one}\n{one}\n{two}"), (None, f"{three}\n{line}\n{line}"), (5, line * 2), (5, line * 2)])
    found = sorted(r.text for r in line_dedup.without_repeated_lines(docs).collect())
    assert found == sorted([f"{one}\n{two}", f"{three}\n{line}", line * 2, line * 2])


def test_every_pair_of_a_bucket_of_three_is_compared(spark):
    rows = [(3 * key + i, 10, key, 3) for key in range(300) for i in range(3)]
    shared = spark.createDataFrame(rows, "node long, n_shingles long, key long, size long")
    found = {(r.a, r.b) for r in near_dedup._candidates(shared, 85).collect()}
    assert found == {(3 * key + i, 3 * key + j) for key in range(300) for i, j in ((0, 1), (0, 2), (1, 2))}
