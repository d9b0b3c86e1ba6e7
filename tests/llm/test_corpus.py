"""Corpus operators on small tables with odd rows, against brute force and round trips.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import (exact_dedup, host_rules, jaccard_join, language_id, mixing, packing, pseudonyms, secrets,
                            sharding, warc)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, _cell int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    near = [re.sub(r"^\S+", "Edited", text) for text in base[:15]]
    return [*base, *near, *[t.replace(" ", "\t\n", 3) for t in base[:9]], None, None, "", " ", "\x1c", "x" * 70_000,
            "Same line\nother\nSame line\n\n", "a a a a a"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", None if k % 7 == 0 else f"s{k % 3}", "odd", k) for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_slots_gapless(docs, empty):
    shards = collections.defaultdict(list)
    for row in sharding.assign_shards(docs.unionByName(docs.limit(3)), 5).collect():
        shards[row.shard].append(row.slot)
        body = (_texts()[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(body) + 8, zlib.crc32(body))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sharding.assign_shards(empty, 5).count() == 0


def test_another_shard_moves_few_rows(spark):
    many = spark.range(20_000).selectExpr("id doc_id", "'x' text")
    old = {r.doc_id: r.shard for r in sharding.assign_shards(many, 10).collect()}
    new = {r.doc_id: r.shard for r in sharding.assign_shards(many, 11).collect()}
    assert sum(old[k] != new[k] for k in old) < 0.35 * len(old)


@pytest.mark.parametrize("memory", [1, 64 << 20])
def test_exact_copies_match_brute_force(docs, memory):
    groups = collections.defaultdict(list)
    for k, text in enumerate(_texts()):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    want = {k: (min(g), len(g), k == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_dedup.mark_copies(docs, memory_bytes=memory).collect()}
    assert got == want


def test_exact_copies_of_nothing(empty):
    assert exact_dedup.mark_copies(empty).count() == 0


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_texts_match_brute_force(docs, size, percent):
    sets = []
    for text in _texts():
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    # Tiny parts also cover the comparison of a group in several pieces.
    for part_items in (2_000_000, 50):
        got = jaccard_join.similar_texts(docs, size=size, percent=percent, part_items=part_items).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
            k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_packing_is_whole_and_tight(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, windows = collections.defaultdict(list), collections.defaultdict(list)
    for row in packing.pack(docs.repartition(2), path, size=64).collect():
        assert zlib.crc32(row.ids) == row.ids_crc32
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        windows[row.sequence_id].append((row.offset, row.length))
    for k, text in enumerate(_texts()):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [i for _, ids in sorted(pieces[k]) for i in ids] == want
    lengths = []
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= 2
    assert packing.pack(empty, path).count() == 0


def test_pieces_go_where_squared_counts_stay_least():
    rng = np.random.default_rng(8)
    packer = packing.Packer(30, 0, most_open=200)
    for _ in range(4000):
        length = int(rng.integers(1, 30))
        sums = {}
        for level in [0, *np.flatnonzero(packer.counts[:31 - length]).tolist()]:
            after = packer.counts.copy()
            after[level] -= level > 0
            if level + length < 30:
                after[level + length] += 1
            sums[level] = int((after[1:] ** 2).sum())
        assert sums[packer.best_level(length)] == min(sums.values())
        packer.add((0, 0, np.zeros(length, "<u4")))


def test_a_piece_that_completes_a_window_does():
    packer = packing.Packer(100, 0)
    for size in (60, 50):
        packer.add((0, 0, np.zeros(size, "<u4")))
    assert packer.best_level(40) == 60


def test_tokenizers_that_keep_white_space_are_refused():
    from tokenizers import Tokenizer, models

    with pytest.raises(ValueError, match="white space"):
        packing.WordTokenizer(Tokenizer(models.BPE({c: k for k, c in enumerate("one Tw,\n")}, [])).to_str())


def test_pseudonyms_keep_format_links_and_other_text(spark):
    card = "4539148803436467"
    texts = [f"pay {card}, mail Jo.Doe7@mail.example.com", f"again {card}.", "call +1 (988) 555-2485 from 42.144.35.254",
             "on 2024-02-29 and 31/12/1999, never 2024-02-31", "no data: 12 items, v1.2", None, "", "1234567890123456"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymise(rows, "made up").orderBy("doc_id").collect()]
    new = re.search(r"\d{16}", got[0])[0]
    assert new != card and new in got[1] and new[0] == "4"
    digits = [int(d) for d in new[::-1]]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"pay \d{16}, mail [A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.[a-z]{3}", got[0])
    assert re.fullmatch(r"call \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4} from (\d{1,3}\.){3}\d{1,3}", got[2]) and got[2] != texts[2]
    assert got[3].endswith("never 2024-02-31") and "2024-02-29" not in got[3]
    assert got[4:] == texts[4:]


def test_cards_next_to_other_digits_get_their_pseudonym(spark):
    card = "4539 1488 0343 6467"
    texts = ["{}", "{} 12/27", "{} 123", "item 2 {}", "{} 123 12/27", "{} {}", "{} 2024-02-31", "1 {} 12.50"]
    rows = spark.createDataFrame([(k, t.replace("{}", card)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = pseudonyms.pseudonymise(rows, "made up").orderBy("doc_id").collect()
    assert got[0].text != card
    assert [r.text for r in got] == [t.replace("{}", got[0].text) for t in texts]
    assert [r.n_replaced for r in got] == [t.count("{}") for t in texts]


def test_one_value_has_one_pseudonym_in_every_spelling(spark):
    spellings = [["4539148803436467", "4539 1488 0343 6467", "4539-1488-0343-6467"],
                 ["(988) 555-2485", "988-555-2485", "+1 988 555 2485".replace("988 555 ", "988-555-")],
                 ["Jo.Doe7@Mail.example.com", "jo.doe7@mail.example.com", "JO.DOE7@MAIL.EXAMPLE.COM"]]
    rows = spark.createDataFrame([(k, text, "a", "b") for k, text in enumerate(sum(spellings, []))],
                                 "doc_id long, text string, _found string, n_replaced string")
    got = pseudonyms.pseudonymise(rows, "made up").orderBy("doc_id").collect()
    assert all(r._found == "a" and r.n_replaced == 1 for r in got)
    plain = [re.sub(r"^\+1 |[^a-z0-9@.]", "", r.text.lower()) for r in got]
    layout = lambda text: re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "0", text)))
    assert [len(set(plain[k:k + 3])) for k in (0, 3, 6)] == [1, 1, 1] and len(set(plain)) == 3
    assert [layout(r.text) for r in got] == [layout(text) for text in sum(spellings, [])]


def test_very_long_values_are_no_trouble(spark):
    texts = ["a@b" + ".c" * 20_000, "1234 " * 20_000, "4539148803436467 " * 3_000, "1" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.time()
    got = pseudonyms.pseudonymise(rows, "made up").orderBy("doc_id").collect()
    assert time.time() - start < 60
    assert [len(r.text) for r in got] == [len(text) for text in texts]
    assert got[0].text != texts[0] and got[2].n_replaced == 3_000 and got[3].text == texts[3]


def test_rule_spans_of_secrets():
    text = "é password = 'abcdefgh12' token=short AKIAABCDEFGHIJKL12 " + "0a" * 20
    spans = secrets.rule_spans(np.frombuffer(text.encode(), np.uint8))
    assert [(kind, text[a:b]) for kind, a, b in spans] == [
        ("assign", "password = 'abcdefgh12"), ("access", "AKIAABCDEFGHIJKL12"), ("hex", "0a" * 20)]


def test_network_finds_secrets_without_a_name(spark):
    rng = random.Random(5)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=30))
    word = lambda: "".join(rng.choices(["tion", "ing", "and", "er", "st", "on", "le"], k=8))
    rows = [(k, f"the {word()} and password={secret()} of {word()}") for k in range(300)]
    schema = "doc_id long, text string"
    findings = secrets.scan(spark.createDataFrame(rows, schema)).selectExpr("inline(candidates)")
    rows += [(300, f"just {secret()} here"), (301, f"just {word()} here"), (302, None)]
    got = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, schema), findings).collect()}
    assert [s.kind for s in got[300]] == ["learned"] and got[301] == [] and got[302] == []
    assert all("assign" in [s.kind for s in got[k]] for k in range(300))


def test_secret_counts_match_brute_force(docs, empty, spark):
    texts = [*_texts(), "api-key: 'abcdefgh' Secret=ab token:\"x/y+z_1.=-\" AKIA" + "A1" * 6, "0123456789abcdef" * 2 + "g" + "ab" * 15]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        text, want = text or "", []
        for kind, pattern, least in (("assign", secrets.ASSIGN, 8), ("access", secrets.ACCESS, 16), ("hex", secrets.HEX, 32)):
            want += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[2] if kind == "assign" else m[0]) >= least]
        want.sort(key=lambda span: (span[1], secrets.KINDS.index(span[0])))
        assert [tuple(s) for s in found[k].spans if s.kind != "learned"] == want
    assert secrets.find_secrets(empty).count() == 0


def test_network_finds_secrets_whose_names_are_hidden(spark, sf001):
    # Texts with known secrets are copied without the names in front of them; only the rules label anything.
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    named = [(r.doc_id, r.text) for r in docs.where("text RLIKE '(?i)(password|secret|token|api_?key)'").collect()]
    hidden, values = [], {}
    for k, text in named:
        matches = [m for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 12 and re.search(r"\d", m[2])]
        if matches:
            m = matches[0]
            values[10_000_000 + k] = m[2]
            hidden.append((10_000_000 + k, text[max(0, m.start() - 300):m.start()] + " " + m[2] + " " + text[m.end():m.end() + 300]))
    both = docs.unionByName(spark.createDataFrame(hidden, "doc_id long, text string"))
    got = {r.doc_id: r.spans for r in secrets.find_secrets(both).collect()}
    texts = dict(hidden)
    hits = [any(value in texts[k][s.start:s.end] for s in got[k]) for k, value in values.items()]
    assert len(hits) >= 10 and np.mean(hits) >= 0.9
    clean = [got[r.doc_id] for r in docs.collect()]
    assert np.mean([any(s.kind == "learned" for s in spans) for spans in clean]) < 0.05


def test_threshold_keeps_the_recall_when_secrets_look_like_other_text():
    rng = np.random.default_rng(1)
    codes, labels = rng.integers(97, 123, (500, 80)).astype(np.uint8), (np.arange(500) % 4 == 0).astype(float)
    net = secrets.CharacterNet.new(rng)
    net.calibrate(codes, labels, 0.95)
    assert 0.95 <= np.mean(net.chances(codes[labels == 1]) >= net.threshold) < 0.97


def test_network_finds_short_secrets_and_those_at_the_end_of_a_path(spark):
    rng = random.Random(6)
    secret = lambda size: "".join(rng.choices("0123456789abcdef", k=size))
    word = lambda size=8: "".join(rng.choices(["tion", "ing", "and", "er", "st", "on", "le"], k=size))
    rows = [(k, f"the {word()} and {word(4)} password={secret(rng.randint(8, 31))} of {word()}") for k in range(600)]
    schema = "doc_id long, text string"
    findings = secrets.scan(spark.createDataFrame(rows, schema)).selectExpr("inline(candidates)")
    path = "//" + "/".join(word(3) for _ in range(12)) + "/"
    texts = [f"see {path}{secret(31)} now", f"see {path} now", f"just {secret(12)} here"]
    assert len(path) > 70
    got = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in secrets.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), schema), findings).collect()}
    assert got == {0: [("learned", 4)], 1: [], 2: [("learned", 5)]}


def test_mix_stays_within_a_block_of_the_weights(spark, empty):
    rows = spark.range(6000).selectExpr("id doc_id", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 7 = 0 THEN NULL ELSE 'b' END source")
    weights = {"a": 5.0, "b": 3.0, None: 2.0}
    mixed = mixing.mix_sources(rows, weights, block_rows=10, cycle=100).orderBy("mix_order").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(6000))
    assert len({r.mix_order for r in mixed}) == 6000
    # The smallest source lasts for more than 2500 rows of the mix.
    seen = collections.Counter()
    for at, row in enumerate(mixed[:2500], 1):
        seen[row.source] += 1
        assert all(abs(seen[name] - at * weight / 10) <= 20 for name, weight in weights.items())
        if at % 10 == 0:
            assert all(abs(seen[name] - at * weight / 10) < 10 for name, weight in weights.items())
    assert mixing.mix_sources(empty).count() == 0


def test_a_long_mix_does_not_drift(spark):
    rows = spark.range(999_999).selectExpr("id doc_id", "id % 3 source")
    mixed = mixing.mix_sources(rows).select("mix_slot", "source").distinct().orderBy("mix_slot").collect()
    seen = collections.Counter()
    # The last blocks are not full, so the end is left out.
    for at, row in enumerate(mixed[:-9], 1):
        seen[row.source] += 1
        assert row.mix_slot == at - 1 and all(abs(seen[k] - at / 3) < 1 for k in range(3))


def test_uneven_weights_stay_close_at_every_block(spark):
    weights = {k: (k + 1) ** 1.7 for k in range(12)}
    total = sum(weights.values())
    rows = spark.range(120_000).selectExpr("id doc_id", "id % 12 source", "'x' _name", "'y' mix_row")
    mixed = mixing.mix_sources(rows, weights, block_rows=2, cycle=500).orderBy("mix_order").collect()
    assert len({r.doc_id for r in mixed}) == 120_000 and {r._name for r in mixed} == {"x"}
    seen, worst = collections.Counter(), 0.0
    for at, row in enumerate(mixed[::2][:20_000], 1):
        seen[row.source] += 1
        worst = max(worst, *(abs(seen[k] - at * weight / total) for k, weight in weights.items()))
    assert worst < 1.5


@pytest.mark.parametrize("sizes", [[2000, *[60] * 20, *[2] * 400], [500] * 10 + [1] * 150, [3000] + [1] * 3000])
def test_mix_keeps_every_row_of_many_small_sources(spark, sizes):
    rows = spark.createDataFrame([(k, n) for k, n in enumerate(sizes)], "source int, n int").selectExpr(
        "source", "explode(sequence(1, n)) k").selectExpr("source * 10000L + k doc_id", "source")
    mixed = mixing.mix_sources(rows, block_rows=4).orderBy("mix_order").collect()
    assert collections.Counter(r.source for r in mixed) == dict(enumerate(sizes))
    assert len({r.mix_order for r in mixed}) == sum(sizes)
    # The first rows hold the largest source and the small ones by their weights.
    weights = [n ** 0.7 for n in sizes]
    first = [r.source for r in mixed[:200]]
    assert abs(first.count(0) / 200 - weights[0] / sum(weights)) < 0.05
    assert len({r.source for r in mixed[:200]}) > 10


def test_language_accuracy_on_held_out_documents(spark, sf001):
    found = language_id.run_language_id(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_text_without_letters_has_no_language(docs, empty):
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert all((got[k] == "und") == (not re.search(r"[^\W\d_]", text or "")) for k, text in enumerate(_texts()))
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_rule_counts_match_brute_force(docs, empty):
    for row in host_rules.judge_by_host(docs).collect():
        text = _texts()[row.doc_id] or ""
        words, runs = WORD.findall(text), collections.defaultdict(list)
        for k in range(len(words) - 2):
            runs[tuple(words[k:k + 3])].append(k)
        repeated = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert host_rules.judge_by_host(empty).count() == 0


def test_a_bad_host_takes_its_good_pages_along(spark):
    # Host b fails in 45 of 50 pages, a in 5 of 200, and c has a single page, which fails.
    good, bad = " ".join(f"word{k}" for k in range(60)), "too short"
    rows = [("a", good)] * 195 + [("a", bad)] * 5 + [("b", good)] * 5 + [("b", bad)] * 45 + [("c", bad)] + [(None, good)]
    docs = spark.createDataFrame([(k, host, text) for k, (host, text) in enumerate(rows)], "doc_id long, source string, text string")
    got = {r.doc_id: r for r in host_rules.judge_by_host(docs).collect()}
    kept = collections.Counter((host, got[k].kept) for k, (host, text) in enumerate(rows) if text == good)
    assert kept == {("a", True): 195, ("b", False): 5, (None, True): 1}
    rates = {host: got[k].host_rate for k, (host, _) in enumerate(rows)}
    # Drawn towards the mean of the hosts: c most, as it has a single page.
    assert 0.025 < rates["a"] < 0.1 and 0.8 < rates["b"] < 0.9 and rates["c"] < 0.99 and rates[None] is None


def test_every_language_is_learned_and_others_can_be_rejected(spark):
    # Each made-up language writes with three letters of its own.
    letters = [chr(0x4E00 + k) for k in range(900)]
    rng = random.Random(1)
    text = lambda k: " ".join("".join(rng.choices(letters[3 * k:3 * k + 3], k=5)) for _ in range(12))
    rows = [(n * 300 + k, text(k), f"l{k}", "x") for k in range(290) for n in range(4 if k else 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _text string")
    model = language_id.train(docs, per_language=30)
    assert len(model.languages) == 290
    new = spark.createDataFrame([(k, text(k), "x") for k in range(290)], "doc_id long, text string, _text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(new, model).collect()}
    assert np.mean([found[k] == f"l{k}" for k in found]) > 0.95
    other = spark.createDataFrame([(k, text(k)) for k in range(290, 300)] + [(1, text(1))], "doc_id long, text string")
    named = {r.doc_id: r.lang_pred for r in language_id.identify(other, model, reject=True).collect()}
    assert {k for k, lang in named.items() if lang != "und"} == {1}


def test_operators_give_nothing_for_nothing_and_keep_other_columns(spark, empty, scratch):
    assert jaccard_join.similar_texts(empty).count() == 0
    assert pseudonyms.pseudonymise(empty, "made up").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"file://{scratch}/none")).count() == 0
    names = ["size", "size_", "_size", "_name", "_cell", "_text", "letters"]
    odd = spark.createDataFrame([(k, f"some text {k % 2}", "en", "s", *names) for k in range(4)],
                                f"doc_id long, text string, lang string, source string, {', '.join(f'{n} string' for n in names)}")
    for result in (exact_dedup.mark_copies(odd), mixing.mix_sources(odd), language_id.identify(odd, language_id.train(odd)),
                   pseudonyms.pseudonymise(odd, "made up")):
        assert [tuple(r) for r in result.select(*names).collect()] == [tuple(names)] * 4


def test_join_keys_leave_in_small_batches():
    texts = [" ".join(f"w{row}x{k}" for k in range(300)) for row in range(40)]
    batch = pa.record_batch([pa.array(range(40)), pa.array(texts)], names=["id", "text"])
    whole, small = (list(jaccard_join._keyed(iter([batch, batch]), 5, 80, most=most)) for most in (10**9, 1000))
    one = whole[0].num_rows // 40
    assert len(whole) == 1 and max(part.num_rows for part in small) <= 1000 + 2 * one
    assert pa.Table.from_batches(small).equals(pa.Table.from_batches(whole))


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a.example/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example", None), (9, "u", ""),
             (5, "u", "line\r\n\r\nWARC/1.1\r\n"), (7, "u", "z" * 300_000)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}/w")
    got = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(pages)
    for key, _, html in pages:
        row, payload = got[f"<urn:page:{key}>"], (html or "").encode()
        first = min(k for k, _, other in pages if (other or "") == (html or ""))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == key else ("revisit", f"<urn:page:{first}>"))
        assert row.payload == (payload if first == key else b"")
