"""Quality rules, secrets, languages, tokens, packing and mixing on small tables."""

import base64
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridelake.llm import language_id, mixing, packing, quality_rules, secret_scan, token_files
from ridelake.llm.tables import stored
from ridelake.llm.tokens import Encoder, tokenizer_file
from tests.llm.texts import documents, prose, words_of


def _measured(text):
    words = words_of(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_and_verdicts(spark):
    text = prose(1, 60)
    texts = {
        1: text, 2: None, 3: "", 4: "a b c d e f g h " * 5, 5: text + " é\xa0\x85x " + text, 6: "one\n\n \none\nTWO\none",
        7: " ".join(w + "%%%" for w in text.split()), 8: text.upper() + "!!", 9: "a b c d e f g h i a b c d e f g h",
    }
    ledger = quality_rules.rule_ledger(documents(spark, texts))
    rows = {r.doc_id: r for r in ledger.withColumn("kept", quality_rules.passes(quality_rules.STRICT)).collect()}
    assert {d: tuple(r[1:6]) for d, r in rows.items()} == {d: _measured(t) for d, t in texts.items()}
    assert [d for d, r in rows.items() if r.kept] == [1]
    for r in quality_rules.ablation(ledger, quality_rules.STRICT).collect():
        bit = 1 << [name for name, _ in quality_rules.RULES].index(r.rule)
        assert r.fails == sum(bool(x.failed_bits & bit) for x in rows.values())
        assert r.fails_alone == sum(x.failed_bits == bit for x in rows.values())
    assert quality_rules.rule_ledger(documents(spark, texts).limit(0)).count() == 0


def _der(tag, content):
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + content


def test_secrets_are_found_and_confirmed():
    # all credentials here are made up for the test
    key = _der(0x30, b"".join(_der(2, bytes([i + 1]) * 20) for i in range(9)))
    wrapped = _der(0x30, _der(2, b"\0") + _der(0x30, _der(6, b"\x2a\x86\x48")) + _der(4, key))
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    kinds = lambda text: [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
    assert kinds('é API_KEY = "abcdefghijkl" and password=short') == [("assign", 'API_KEY = "abcdefghijkl')]
    assert kinds("xAKIA1234567890ABCD AKIA123") == [("access", "AKIA1234567890ABCD")]
    assert kinds("x0123456789abcdef0g") == [("hex", "0123456789abcdef0")]
    assert kinds(f"see {header}.e30.c2ln now") == [("signed_token", f"{header}.e30.c2ln")]
    assert kinds("see eyJub25lIjoxfQ.e30.c2ln now") == []
    for data in (key, wrapped):
        assert [k for k, _ in kinds(base64.b64encode(data).decode())] == ["encoded_key"]
        assert kinds(base64.b64encode(data[:-1]).decode()) == []
        assert "encoded_key" in [k for k, _ in kinds(data.hex())]
    block = f"-----BEGIN PRIVATE KEY-----\n{base64.encodebytes(wrapped).decode()}-----END PRIVATE KEY-----"
    assert kinds(f"a {block} b") == [("key_block", block)]


def test_secrets_of_odd_rows(spark):
    rows = secret_scan.scan_secrets(documents(spark, [(None, None), (2, ""), (2, "token: 0123456789abcdef")])).collect()
    assert [(r.doc_id, r.spans) for r in rows] == [(None, ""), (2, ""), (2, "assign:0:23,hex:7:23")]


def test_languages_are_learned_and_told_apart(spark):
    # made-up words from a few syllables for each language
    syllables = {"en": ("the", "ing", "th"), "de": ("sch", "ung", "en"), "fr": ("eau", "que", "é"), "es": ("ción", "os", "ñ")}
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        lang = list(syllables)[i % 4]
        rows.append((i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(20)), lang))
    rows += [(1000, None, "en"), (1001, "12 %", "en"), (1002, "", None), (None, "thething", None)]
    docs = documents(spark, rows)
    model = language_id.learn_languages(docs.filter(~language_id.held_out()))
    found = {r.doc_id: r for r in language_id.predict_languages(docs, model).collect()}
    assert np.mean([found[i].lang_pred == rows[i][2] for i in range(400)]) > 0.98
    assert {found[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.learn_languages(docs.limit(0)) is None
    assert language_id.predict_languages(docs.limit(5), None).filter("lang_pred = 'und'").count() == 5


def test_one_language_and_families_of_one(spark, tmp_path):
    french, finnish = "le chat noir est sur la table et il dort", "kissa nukkuu pöydällä koko yön ja herää aamulla"
    for labels in ({"fr": french}, {"fr": french, "fi": finnish}):
        docs = documents(spark, [(i, text, lang) for i in range(40) for lang, text in labels.items()])
        found = language_id.predict_languages(docs, language_id.learn_languages(docs)).collect()
        assert {r.lang_pred for r in found} == set(labels) and all(r.score > 0.5 for r in found)


def test_texts_in_no_known_language_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rng = np.random.default_rng(3)
    noise = {-1 - i: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz   "), 300)) for i in range(30)}
    noise |= {-50: "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", -51: None, -52: "123 456"}
    clean = spark.read.parquet(f"{folder}/documents.parquet").filter(language_id.held_out()).filter("lang is not null")
    kept = language_id.in_known_language(spark, documents(spark, noise).unionByName(clean.select("doc_id", "text", "lang", "source", "n_chars")), folder)
    ids = [r.doc_id for r in kept.collect()]
    assert min(ids) >= 0 and len(ids) >= 0.98 * clean.count()


ODD_TEXTS = [
    "Plain words, don't they?", "", "two  spaces\tand\n\nlines ", " lead", "é ñ ß 12 345 ½", "<|endoftext|> is text",
    "it's\nfine", "x" * 3000, "a\xa0b c\x1cd", "a\x85b\u2028c \u3000d", "́ mark", prose(8, 400),
]


def _ids(tokenizer, texts, end_id):
    return [b.as_py() for part in Encoder(tokenizer).encode(pa.array(texts, pa.string()), end_id) for b in part]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    found = [np.frombuffer(b, "<u4").tolist() for b in _ids(tokenizer_file(name), [*ODD_TEXTS, None], 7)]
    assert found == [[*e.ids, 7] for e in whole.encode_batch([*ODD_TEXTS, ""], add_special_tokens=False)]


def test_token_files_round_trip(spark, tmp_path):
    texts = dict(enumerate([*ODD_TEXTS, None]))
    path, tokenizer = str(tmp_path / "ids"), tokenizer_file(token_files.TOKENIZER)
    token_files.write_token_files(documents(spark, texts).repartition(3), path, tokenizer)
    start = 0
    index = {r.doc_id: tuple(r[1:]) for r in token_files.token_index(spark, path).collect()}
    for d, ids in enumerate(_ids(tokenizer, list(texts.values()), token_files.END_ID)):
        assert index[d] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert [r.doc_id for r in token_files.read_token_files(spark, path, [3, 99]).collect()] == [3]


def test_packing_covers_every_id_once(spark):
    texts = [(i, prose(i, 13 * i)) for i in range(70)] + [(70, None), (71, prose(71, 9000)), (None, "no id"), (5, "again")]
    tokenizer = tokenizer_file(packing.TOKENIZER)
    rows = packing.pack_documents(documents(spark, texts), tokenizer, length=256, group=50_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for (doc, text), ids in zip(texts, _ids(tokenizer, [t for _, t in texts], packing.END_ID), strict=True):
        assert b"".join(b for _, b in sorted(pieces[doc, len(ids) // 4])) == ids, text
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_packing_of_an_empty_table(spark):
    assert packing.pack_documents(documents(spark, [(1, "x")]).limit(0), tokenizer_file(packing.TOKENIZER)).count() == 0


def _targets(sizes):
    """Share 150% by weight again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6:
        total, given, left = sum(weight[s] for s in free), left, 0.0
        for s in sorted(free, key=names.index):
            target[s] += given * weight[s] / total
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


def test_sources_reach_their_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(i, int(rng.integers(0, 300))), None, "abcde"[int(rng.integers(5)) % (1 + i % 5)]) for i in range(200)]
    rows += [(300 + i, "none of a source", None, None) for i in range(5)] + [(1, None, None, "z"), (None, "x y", None, "a")]
    docs = documents(spark, rows)
    found = mixing.document_shares(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    by_row = Counter((r[0], len(words_of(r[1]))) for r in rows)
    assert Counter((r.doc_id, r.size) for r in found) == by_row
    for r in rows:
        sizes[r[3]] += len(words_of(r[1]))
    source = {r[0]: r[3] for r in rows if r[0] not in (1, None)}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        if r.doc_id in source:
            target[source[r.doc_id]] = r.target
            assert r.source_size == sizes[source[r.doc_id]]
        taken[source.get(r.doc_id, "a")] += r.taken
    expected = _targets(sizes)
    assert all(target[s] == pytest.approx(expected[s]) for s in target)
    assert all(abs(taken[s] - expected[s]) <= 1 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mixing.document_shares(docs).collect()))
    assert mixing.document_shares(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.withColumn("row", docs["doc_id"])).columns == [*docs.columns, "row"]


def test_the_mix_follows_its_schedule(spark, monkeypatch):
    docs = documents(spark, [(i, prose(i, 40), None, "abc"[i % 3]) for i in range(600)])
    monkeypatch.setattr(mixing.mixed_blocks, "__defaults__", (64,))
    mixed = [r.source for r in mixing.mixed_documents(docs).collect()]
    whole = Counter(mixed)
    for start in range(0, len(mixed) - 100, 100):
        part = Counter(mixed[start : start + 100])
        assert all(abs(part[s] / 100 - whole[s] / len(mixed)) < 0.08 for s in "abc")
    slots = {r.doc_id: r.first_slot for r in mixing.document_shares(docs).collect()}
    monkeypatch.setattr(mixing, "_GOLDEN", 0.41421356237)
    assert slots != {r.doc_id: r.first_slot for r in mixing.document_shares(docs).collect()}


def test_mixing_keeps_no_copy_of_the_texts(spark, monkeypatch):
    rows = [(i, prose(i, 30 + i % 9), None, "ab"[i % 2]) for i in range(60)]
    docs = documents(spark, [*rows, *rows[:20], (None, "no id", None, None), (None, "no id", None, None), (7, None, None, "a")])
    columns = set()
    monkeypatch.setattr(mixing, "stored", lambda df, name: columns.update(df.columns) or stored(df, name))
    mixed = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(docs).collect())
    assert not columns & {"document", "text"}
    # all that the mix takes of a source but for the texts it cuts, also of rows that are there twice
    times = Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(n <= 2 * times[d] for d, n in mixed.items())
    taken = Counter()
    for r in mixing.document_shares(docs).collect():
        taken[r.doc_id] += r.taken
    for (doc, text), n in mixed.items():
        assert abs(n * len(words_of(text)) - taken[doc]) <= len(words_of(text))
    assert sum(n * len(words_of(text)) for (_, text), n in mixed.items()) == pytest.approx(sum(taken.values()), abs=120)


def test_any_stretch_of_the_schedule_follows_the_targets(spark):
    targets = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0)], "source string, target double")
    rows = sorted((r.slot, r.source, r.turn) for r in mixing.schedule(spark, targets, 4000).collect())[:]
    assert [r[0] for r in rows] == list(range(4000))
    counts = Counter()
    for slot, source, turn in rows:
        assert turn == counts[source]
        counts[source] += 1
    for start in range(0, 3900, 333):
        part = Counter(r[1] for r in rows[start : start + 80])
        assert abs(part["a"] - 50) <= 3 and abs(part["b"] - 20) <= 3


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("x.json", "/shared") == os.path.join("/shared", "x.json")
