"""The corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import byte_bpe, line_dedup, mixing, packed_ids, privacy, quality, simhash, toxicity, vector_search, warc, word_bpe
from sensorwatch.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = "river stone lamp paper green violin market window seven cloud harbour letter".split()


def prose(seed: int, words: int = 60) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice("abcdefgh") for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids, texts and sources, empty and blank texts, repeated rows, and a column named like a result."""
    texts = [prose(n) for n in range(8)] + [prose(1), None, "", " \n\t ", "one two", prose(3) + "\n" + prose(4)]
    rows = [(n, text, "en", f"s{n % 3}" if n % 5 else None, None, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[2], (None, prose(50), None, None, None, None)], SCHEMA)


def test_ledger_policies_and_ablation(spark, docs):
    assert quality.measure("a b c d e a b c d e\nx #\nx #")[:6] == (14, 14, 2, 3, 1, 10)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(9), 13, None}
    effects = {r.rule: (r.failing, r.kept_without_rule) for r in quality.ablation(quality.rule_ledger(docs), quality.PROSE).collect()}
    assert effects["too_short"] == (4, 4) and effects["symbols"] == (0, 0)
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_toxicity_grammar(spark):
    score = toxicity.scorer({"idiot": 0.95, "zork*": 0.9})
    assert score("the weather is fine") == score("") == 0
    assert score("you are an idiot") > score("an idiot") > score("wrote some idiot") > 0
    assert score("you are not an idiot") < score("you are an idiot")
    assert score("zorkington") > 0.3 and score("I will kill you, and then I kill time") < 1
    rows = [(("idiot " if n % 4 == 0 else "") + prose(n), int(n % 4 == 0)) for n in range(200)]
    assert "idiot" in toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))


def test_threats_are_aimed_at_those_named_after_them():
    score = toxicity.scorer({})
    assert score("I will kill you") >= 0.3 and score("we shall hurt every one of them") >= 0.3
    assert score("I kill time") < 0.3 and score("I will never kill you") < 0.3 and score("I kill time. You wait") < 0.3


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {n: rng.integers(-3, 4, 6).astype(float).tolist() for n in range(300)}
    odd = [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (None, [1.0] * 6), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = vector_search.nearest(vector_search.whole_vectors(table), F.col("vec_id") % 50 == 0)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    for query in range(0, 300, 50):
        scores = sorted((-int(65536 * np.dot(vectors[query], v)), n) for n, v in vectors.items() if n != query)
        assert [got[query, rank + 1] for rank in range(5)] == [(n, -score) for score, n in scores[:5]]
    assert vector_search.nearest(vector_search.whole_vectors(table.limit(0)), F.lit(True)).count() == 0


def test_personal_data_and_revealing_words(spark):
    text = "mail a.b@c.de or 10.0.0.1, 999.1.1.1; card 4111 1111 1111 1111, call +1 (222) 555-1234"
    assert [text[s.start : s.end] for s in privacy.personal_data(text)] == ["a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+1 (222) 555-1234"]
    rows = [(n, f"{prose(n, 9)} zanzibar owner@secret.org {prose(n + 900, 9)}") for n in range(8)]
    rows += [(n, prose(n, 30)) for n in range(10, 4000)] + [(5000, None), (5001, "")]
    clean = privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "<NAME> <EMAIL>" in texts[3] and texts[10] == rows[8][1] and texts[5000] is None and texts[5001] == ""


def test_a_signature_reveals_its_address_but_copies_of_one_text_do_not(spark):
    # Names and addresses are made up for the test.
    rows = [(n, f"{prose(n, 40)} Regards, Marta Kowalska m.k@x.org") for n in range(8)]
    rows += [(n, f"{prose(99, 40)} Regards, Jorge Quintana j.q@x.org") for n in range(10, 18)]
    rows += [(n, prose(n, 30)) for n in range(20, 4000)]
    texts = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[3].endswith("<NAME> <NAME> <EMAIL>") and texts[12].endswith("Jorge Quintana <EMAIL>")


def test_only_words_cut_by_the_reach_are_left_out():
    # Names and addresses are made up for the test.
    assert privacy.words_beside("Kowalska: k@x.org", 10, 17) == {"kowalska"}
    text = "a" * 30 + " " + "b" * 40 + " k@x.org " + "c" * 70
    assert privacy.words_beside(text, 72, 79) == {"b" * 40}


def test_near_duplicate_groups(spark, docs):
    groups = {r.doc_id: r.component for r in simhash.near_duplicates(docs).collect()}
    assert groups[8] == 1 and groups[9] == groups[10] == groups[11] == 9 and groups[0] == 0
    kept = [r.doc_id for r in simhash.one_of_each(docs).collect()]
    assert len(kept) == len(set(kept)) and {8, 10, 11}.isdisjoint(kept) and None in kept
    chain = spark.createDataFrame([(n, n + 1) for n in range(1, 40)] + [(90, 91), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in components(chain).collect()} == {**dict.fromkeys(range(2, 41), 1), 91: 90}


def test_fingerprint_links_equal_brute_force(spark):
    chosen = random.Random(2)
    base = [chosen.getrandbits(64) for _ in range(20)]
    prints = {b ^ (1 << chosen.randrange(64)) ^ (1 << chosen.randrange(64)) for b in base for _ in range(12)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    found = simhash.links(spark.createDataFrame(list(enumerate(signed)), "id long, print long"))
    pairs = {tuple(sorted((r.a, r.b))) for r in found.collect()}
    near = {(a, b) for b in range(len(signed)) for a in range(b) if ((signed[a] ^ signed[b]) & (2**64 - 1)).bit_count() <= 2}
    assert pairs == near


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    """Fingerprints that only probe for a crowded key are linked to those that hold it."""
    monkeypatch.setattr(simhash, "CROWDED", 3)
    monkeypatch.setattr(simhash, "plan_parts", lambda *_: [simhash.Part(tuple(range(32)), 1), simhash.Part(tuple(range(32, 64)), 0)])
    chosen = random.Random(4)
    expected, rows = {}, []
    for group in range(12):
        base = chosen.getrandbits(63)
        # One bit apart above, and the last one another bit below as well.
        for member, bits in enumerate([0, *(1 << bit for bit in range(40, 40 + group)), 1 | 1 << 62]):
            rows.append((100 * group + member, base ^ bits))
            expected[rows[-1][0]] = 100 * group
    found = components(simhash.links(spark.createDataFrame(rows, "id long, print long"))).collect()
    assert {node: first for node, first in expected.items() if node != first} == {r.node: r.component for r in found if r.node != r.component}


def test_chunks_encode_like_whole_texts(spark):
    texts = ["It's  a\n\n\ntest   of  1234 things -- don't!  " * 9, "x" * 500, " " * 300, "é日本 " * 80, None, "", "short"]
    ranks = byte_bpe.read_ranks(spark, byte_bpe.ranks_path())
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = byte_bpe.encode_documents(table, ranks, chunk=64, overlap=24)
    rows = encoded.select("doc_id", "ids", byte_bpe.decode(ranks, F.col("ids")).alias("raw")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == byte_bpe.encoding(ranks).encode_ordinary(text) and bytes(row.raw).decode() == text


def test_mix_reaches_targets(spark, docs):
    rows = [(n, prose(n, 5 + n % 40), None, "abc"[min(n % 7, 2)], None, None) for n in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    sums = mixing.mix(table).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) < 100 for r in sums)
    assert mixing.mixed(table).columns == table.columns
    odd = mixing.mix(docs).collect()
    assert len(odd) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in odd)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sources_alternate_all_through_the_mix(spark):
    rows = [(n, prose(n, 5 + n % 40), None, "abc"[n // 400], None, None) for n in range(1200)]
    table = spark.createDataFrame(rows, SCHEMA)
    sources = [row.source for row in mixing.mixed(table).collect()]
    taken = mixing.mix(table).agg(F.sum(F.expr("if(size > 0, taken / size, 0)"))).first()[0]
    assert len(sources) == taken
    half = sources[: len(sources) // 2]
    assert all(abs(2 * half.count(s) - sources.count(s)) < 0.2 * sources.count(s) for s in "abc")


def test_archive_audit_finds_damage(spark, tmp_path):
    pages = [(n, f"http://site/{n}", prose(n, 400)) for n in range(60)] + [(60, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    damaged = table.withColumn("html", F.when(F.col("page_id") == 17, F.translate("html", "a", "b")).otherwise(F.col("html")))
    paths = [str(tmp_path / name) for name in ("original", "copy", "damaged")]
    for rows, path in zip((table, table, damaged), paths):
        warc.write_warc(rows, path, 3)
    assert warc.audit(spark, paths[0], paths[1]).count() == 0
    assert len(warc.audit(spark, paths[0], paths[2]).collect()) == 1


def test_records_of_both_versions_are_audited_one_by_one(spark, tmp_path):
    """Made-up records of WARC 1.0 and 1.1 in one file; a letter of the second is changed."""
    records = [f"WARC/1.{n % 2}\r\nWARC-Type: resource\r\nContent-Length: 6\r\n\r\npage {n}\r\n\r\n" for n in range(4)]
    for name, damaged in (("a", records[1]), ("b", records[1].replace("page", "pave"))):
        folder = tmp_path / name / "file=0"
        folder.mkdir(parents=True)
        (folder / "part.warc").write_bytes("".join([records[0], damaged, *records[2:]]).encode())
    found = warc.audit(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()
    begins = {r.begin for r in warc.record_hashes(spark, str(tmp_path / "a")).collect()}
    assert begins == {sum(map(len, records[:n])) for n in range(4)}
    assert [r.begin for r in found] == [len(records[0])]


def test_audit_reports_a_lost_file_beside_one_that_grew(spark):
    schema = "file int, begin long, digest string"
    original = spark.createDataFrame([(0, 0, "a"), (1, 0, "b")], schema)
    replica = spark.createDataFrame([(0, 0, "a"), (0, 70_000, "c")], schema)
    found = warc.damaged_records(warc.hash_tree(original), warc.hash_tree(replica)).collect()
    assert {tuple(row) for row in found} == {(1, 0, "b", None), (0, 70_000, None, "c")}


def test_packed_ids_round_trip(spark, tmp_path):
    rng = np.random.default_rng(1)
    for bits in (1, 8, 16, 40, 63):
        ids = rng.integers(0, 2**bits, 500, dtype=np.uint64) * np.uint64(2)
        ids[::97] = 2**64 - 1
        assert np.array_equal(packed_ids.unpack(packed_ids.pack(ids)), ids)
    texts = {3: "Hello, WORLD. don't", 1: None, 2: "", 9: "İstanbul a b x...,", 4: prose(4)}
    tokenizer = word_bpe.tokenizer_json(spark, os.environ["TOKENIZER_DIR"])
    packed_ids.write_packed(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tokenizer, str(tmp_path / "ids"))
    rows = packed_ids.read_packed(spark, str(tmp_path / "ids"), lambda ids: ids.tolist(), "array<long>").orderBy("doc_id").collect()
    encode, start = word_bpe.encoder(tokenizer).tokenizer.encode, 0
    for row in rows:
        assert (row.start, row.value) == (start, encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1])
        start += row.n_tokens
    assert [row.doc_id for row in rows] == sorted(texts)


@pytest.mark.parametrize("edits, crowded", [(1, 64), (1, 1), (2, 64), (2, 1)])
def test_lines_equal_brute_force(spark, monkeypatch, edits, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    chosen = random.Random(edits)
    lines = [prose(n, 5) for n in range(12)]

    def edited(line: str) -> str:
        for _ in range(chosen.randrange(4)):
            at = chosen.randrange(len(line))
            line = line[:at] + chosen.choice(["", "z", "zz"]) + line[at + chosen.randrange(2) :]
        return line

    texts = ["\n".join(["ok", *(edited(chosen.choice(lines)) for _ in range(5))]) for _ in range(12)] + [None, ""]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), edits)
    found, seen = {r.doc_id: r.text for r in got.collect()}, []

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for number, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            allowed = edits if len(line) >= line_dedup.MIN_CHARS else 0
            others = [other for other in seen if len(other) >= line_dedup.MIN_CHARS or other == line]
            if not line or all(distance(line, other) > allowed for other in others):
                kept.append(line)
            seen.append(line)
        assert found[number] == (None if text is None else "\n".join(kept))


def test_edits_grow_with_the_length_of_a_line(spark, monkeypatch):
    """A changed word makes no new line of a long one, wherever it stands and however many lines share the rest."""
    long, short = prose(1, 40), prose(2, 4)
    words = long.split()
    changed = [" ".join([*words[:n], "quay", *words[n + 1 :]]) for n in range(40) if len(words[n]) < 6]
    texts = [long, *changed, short, short[:9] + "quay" + short[13:], prose(3, 40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for crowded in (64, 2):
        monkeypatch.setattr(line_dedup, "CROWDED", crowded)
        removed = {r.doc_id for r in line_dedup.without_repeated_lines(table).where("n_removed = 1").collect()}
        assert removed == set(range(1, len(changed) + 1))


def test_short_lines_that_repeat_are_removed(spark):
    table = spark.createDataFrame([(1, "Share this\n\nnew"), (2, "Share this\n\n \t\nold"), (3, "Share thin")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()} == {1: "Share this\n\nnew", 2: "\n \t\nold", 3: "Share thin"}


def test_crowds_of_lines_are_compared_in_many_tasks(spark):
    """Few rows can mean many comparisons, so they must not end up in one task. Each edit changes two letter counts at most."""
    made = [(n, n, f"{prose(1, 12)}{'abe'[: n % 4]}", n % 40) for n in range(400)]
    lines = spark.createDataFrame(made, "first long, key long, line string, segment long").withColumn("length", F.length("line"))
    for name, letters in line_dedup.LETTERS.items():
        lines = lines.withColumn(name, line_dedup.letter_counts(F.col("line"), letters))
    met = line_dedup._meeting(lines, lines, line_dedup.length_bands(3, 20))
    assert met.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert met.count() == 40 * 10 * 9 / 2


def test_lines_of_one_template_meet_once(spark, monkeypatch):
    """However many pieces they share, and in however many tasks they are compared."""
    base = prose(5, 24)[:108]
    turned = [base[:at] + base[at : at + 14][::-1] + base[at + 14 :] for at in range(0, 90, 3)]
    texts = [base, *turned, *(line[:50] + line[51:] for line in turned[::4])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    meet, repeats = line_dedup._meeting, []

    def counted(*args, **options):
        met = meet(*args, **options)
        repeats.append((met.count(), met.distinct().count()))
        return met

    def removed() -> set[int]:
        return {r.doc_id for r in line_dedup.without_repeated_lines(table).where("n_removed = 1").collect()}

    expected = removed()
    assert expected >= set(range(len(turned) + 1, len(texts)))
    monkeypatch.setattr(line_dedup, "CROWDED", 4)
    monkeypatch.setattr(line_dedup, "BLOCK", 5, raising=False)
    monkeypatch.setattr(line_dedup, "_meeting", counted)
    assert removed() == expected
    rows, pairs = repeats[-1]
    assert rows == pairs > len(texts)


def test_a_crowded_line_is_near_a_longer_one_with_more_edits(spark, monkeypatch):
    longer = prose(7, 12)[:40].replace(" ", "-")
    other = longer[:20] + prose(8, 12)[:19]
    table = spark.createDataFrame(list(enumerate([other, other, longer, longer[:33] + longer[34:]])), "doc_id long, text string")
    monkeypatch.setattr(line_dedup, "CROWDED", 1)
    assert {r.doc_id for r in line_dedup.without_repeated_lines(table).where("n_removed = 1").collect()} == {1, 3}
