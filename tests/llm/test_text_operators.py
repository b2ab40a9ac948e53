"""Text operators against brute-force versions. All texts, pages and identifiers are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwise.llm import (
    decontamination, language_id, line_dedup, packing, page_text, personal_data, simhash, token_files, tokenizing,
    vector_search, warc,
)
from ledgerwise.llm.page_layouts import labelled_page
from ledgerwise.llm.tables import prepare
from ledgerwise.session import scratch_dir

LOWER = {c: c + 32 for c in range(65, 91)}
NOTICE = "Released under the Example Licence, all rights kept."
TEXTS = [
    (1, f"one\n{NOTICE}\nend"), (2, f"  {NOTICE.upper()}\t\nshort"), (3, NOTICE), (4, f"{NOTICE}\n{NOTICE}\nlast\n"),
    (5, None), (6, ""), (7, "\n\n"), (8, "short\nshort"), (9, "Émile's naïve café; 12.5 % “so”"), (10, "long word " * 3000),
    (11, "x" * 30_000), (12, None), (13, "12 34 !?"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    prepare(spark)
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns(
        {"pos": F.lit("kept"), "line": F.lit(1), "part": F.lit(2), "lang": F.lit(None).cast("string")}
    )


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Tokens ---------------------------------------------------------------------------------


def test_batch_ids_equal_the_librarys(vocabulary):
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(9, 14), *range(32, 127), *range(0xA0, 0x250), 0x2019, 0x4E2D]] + list("''tsrevmld") * 5
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)] + [None, "", "<|endoftext|>", "hello <|endoftext|> world"]
    one = tokenizing.BatchTokenizer(vocabulary)
    ids, ends = one.encode(pa.array(texts))
    want = [one.library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want


def test_packed_pieces_make_up_each_document(docs, none, vocabulary):
    library = tokenizing.tokenizer(vocabulary).library
    found = defaultdict(list)
    rows = packing.pack(docs, vocabulary).collect()
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        found[r.doc_id].append((r.start, bytes(r.ids)))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in TEXTS:
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = sorted(found[i])
        assert b"".join(p for _, p in pieces) == want
        assert all(start * 4 == sum(len(p) for s, p in pieces if s < start) for start, _ in pieces)
    assert packing.pack(none, vocabulary).count() == 0


def test_token_files_round_trip(spark, docs, vocabulary):
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(docs, path, vocabulary)
    read = token_files.read_token_files(spark, path)
    library, start, want = tokenizing.tokenizer(vocabulary).library, 0, []
    for i, text in TEXTS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.with_checksum(read).collect())) == want
    scan = read.select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "tokens#" not in scan.split("ReadSchema")[-1].replace("n_tokens#", "")


# Duplicates -----------------------------------------------------------------------------


def test_repeated_lines_stay_in_the_last_document_only(docs, none):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in TEXTS:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    want = {}
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    result = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in result.collect()} == want
    assert {r.pos for r in result.select("pos").collect()} == {"kept"}
    assert line_dedup.drop_repeated_lines(none).count() == 0


def fingerprint(text):
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("long_list", [5, 200])
def test_near_fingerprints_are_linked(spark, long_list):
    rng = random.Random(4)
    base, values = rng.getrandbits(64), {0, (1 << 64) - 1}
    for _ in range(200):  # a dense group of near copies
        value = base
        for b in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << b
        values.add(value)
    values |= {rng.getrandbits(64) for _ in range(50)}
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 4:
                parent[max(top(a), top(b))] = min(top(a), top(b))
    fps = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp long")
    links = simhash.near_links(fps, 4, long_list).collect()
    joined = {v: v for v in values}

    def root(v):
        while joined[v] != v:
            v = joined[v]
        return v

    for a, b in links:
        a, b = a % (1 << 64), b % (1 << 64)
        assert (a ^ b).bit_count() <= 4
        joined[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: root(v) for v in values} == {v: top(v) for v in values}


def test_wordless_texts_are_one_group(docs, none):
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert {i: fp for i, (fp, _) in got.items()} == {i: fingerprint(t) for i, t in TEXTS}
    assert [got[i][1] for i in (5, 6, 7, 12)] == [5] * 4
    assert simhash.near_duplicate_groups(none).count() == 0


# Benchmark passages -----------------------------------------------------------------------


def test_passages_are_found_word_by_word(spark, none):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    docs = [(1, "the the the"), (2, "A b-C d e f g h i j k l m"), (3, None), (4, ""), (5, "x\x00the y"),
            (6, "b c d e f g h i j k l b c d e f g h i j k l"), (7, "unique; Wörd"), (7, "the"), (None, "the")]
    items = [(1, "the"), (2, "a b c d e f g h i j k l m n"), (None, "unique wörd"), (4, "..."), (5, None), (1, "the"), (10, "the the")]
    phrases = defaultdict(set)
    for i, text in items:
        for k in range(max(1, len(words(text)) - 9) if words(text) else 0):
            phrases[tuple(words(text)[k:k + 10])].add(i)
    want = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for phrase, ids in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if i is not None and tuple(own[k:k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found |= ids - {None}
        want.append((i or 0, len(own), len(hit), sorted(map(str, found))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in result.collect()) == sorted(want)
    assert decontamination.find_passages(none, benchmark).count() == 0


def test_proximity_lookup_allows_drift(spark):
    docs = spark.createDataFrame([(1, "rare1 w rare2"), (2, "rare1 w w rare2"), (3, "rare1 w w w rare2")], "doc_id long, text string")
    phrases = decontamination.benchmark_phrases(spark.createDataFrame([(1, "rare1 w rare2")], "item_id long, text string"))
    index = decontamination.build_index(docs, phrases.select(F.explode("words").alias("word")).distinct())
    assert {r.doc_id for r in decontamination.lookup(index, phrases).collect()} == {1}
    assert {r.doc_id for r in decontamination.lookup(index, phrases, drift=1).collect()} == {1, 2}


def test_passages_with_a_word_more_are_found_nearly(spark):
    item = [f"w{i}" for i in range(18)]
    texts = {1: item, 2: [*item[:9], "more", *item[9:]], 3: ["x", *item[:9], "more", "and", "more", *item[9:]],
             4: item[::-1], 5: item[:9], 6: None}
    docs = spark.createDataFrame([(i, x and " ".join(x)) for i, x in texts.items()], "doc_id long, text string")
    folder = scratch_dir(spark, "passages-test")
    spark.createDataFrame([(7, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in decontamination.contaminated_documents(spark, folder).collect()}
    assert {i: (r.n_hit, r.near_items) for i, r in found.items()} == {
        1: (18, ""), 2: (0, "7"), 3: (0, ""), 4: (0, ""), 5: (0, ""), 6: (0, "")}
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()} == {3, 4, 5, 6}


# Languages, personal data, pages ------------------------------------------------------------


def test_languages_of_held_out_texts(spark, docs):
    rng = random.Random(1)
    sounds = {"aa": "the and ing tion er of", "bb": "ein der sch ung ich und", "cc": "que les eau oir ment des"}
    rows = [(i, " ".join("".join(rng.choices(sounds[x].split(), k=2)) for _ in range(30)), x)
            for i, x in enumerate(rng.choices(list(sounds), k=300))]
    model = language_id.train(spark.createDataFrame(rows[:200], "doc_id long, text string, lang string"))
    test = spark.createDataFrame(rows[200:], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict(test, model).collect()}
    assert sum(got[i] == x for i, _, x in rows[200:]) >= 98
    odd = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {5, 6, 7, 12, 13}
    assert all(0 <= r.score <= 1 for r in odd.values())
    unknown = language_id.predict(docs, language_id.train(docs))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark, docs):
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in TEXTS} - {5, 6, 7, 12, 13}


def test_plain_identifiers_follow_their_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        if kind == 1:
            return all(int(p) <= 255 for p in text.split("."))
        if kind == 2:
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1124.@@+-- ()x0.", k=rng.randint(0, 40)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0]))
        assert personal_data.plain_identifiers(text) == want


DISGUISED = [
    ("write to jane (at) example (dot) com now", "email", "jane (at) example (dot) com"),
    ("so jаne@example.com", "email", "jаne@example.com"),
    ("call plus four nine one seven zero one two three four five", "phone", "plus four nine one seven zero one two three four five"),
    ("host １９２.168.1.1 up", "ip", "１９２.168.1.1"),
    ("write to john at example.com", "email", "john at example.com"),
    ("write to john\u2003AT\u2003example.com", "email", "john\u2003AT\u2003example.com"),
    ("ping one nine two dot one six eight dot one dot one now", "ip", "one nine two dot one six eight dot one dot one"),
    ("ping one.one.one.one now", "ip", "one.one.one.one"),
    ("call +49 one five one 2345678 today", "phone", "+49 one five one 2345678"),
    ("call +49 151 23456 seven eight", "phone", "+49 151 23456 seven eight"),
    ("card 4111 1111 1111 one one one 1 expired", "card", "4111 1111 1111 one one one 1"),
]


@pytest.mark.parametrize("text, kind, source", DISGUISED)
def test_disguised_identifiers_map_back_to_the_source(text, kind, source):
    assert (kind, source) in [(s["kind"], text[s["start"]:s["end"]]) for s in personal_data.identifiers(text)]


def test_number_words_beside_identifiers_stay_words():
    for text in ("call +49 151 2345678 one day", "card ４111 1111 1111 1111 one day"):
        (span,) = personal_data.identifiers(text)
        assert text[span["end"]:] == " one day"


def test_disguises_are_found_in_tables(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(DISGUISED)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, DISGUISED[r.doc_id][0][s.start:s.end]) for s in r.spans]
             for r in personal_data.find_personal_data(rows).collect()}
    assert all((kind, source) in found[i] for i, (_, kind, source) in enumerate(DISGUISED))


def test_texts_passed_over_have_no_disguised_identifiers():
    rng = random.Random(5)
    parts = "jo at AT dot . @ ( ) [ ] one two six plus + - 49 192 4111 a.com b \u00a0 \u2003 é".split(" ") + [" "] * 12
    texts = ["".join(rng.choices(parts, k=rng.randint(3, 24))) for _ in range(30_000)]
    suspect = pc.match_substring_regex(pa.array(texts), personal_data._SUSPECT).to_pylist()
    assert 1000 < sum(suspect) < 29_000
    assert not [t for t, s in zip(texts, suspect) if not s and personal_data.identifiers(t) != personal_data.identifiers(t, False)]


def test_texts_without_personal_data_have_no_spans(docs, none):
    assert all(r.spans == [] for r in personal_data.find_personal_data(docs).collect())
    assert personal_data.find_personal_data(none).count() == 0


def test_article_text_of_unseen_layouts(spark):
    model = page_text.train()
    right = 0
    for seed in range(10**6, 10**6 + 200):
        parts = labelled_page(seed)
        want = [text for markup, label in parts if label for _, text, _ in page_text.blocks(markup)]
        right += page_text.article_text("".join(markup for markup, _ in parts), model) == "\n\n".join(want)
    assert right >= 190
    cut = "<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One<br> two.<p>Three <!-- x --><b>four"
    pages = [(1, cut), (2, None), (3, ""), (4, "<script>let a = '<p>no</p>'</script>")]
    rows = spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(rows, model).collect()} == {
        1: "A & B\n\nOne two.\n\nThree four", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("page, want", [
    ("<head><title>x</title><meta name=a><body><article><p>One", ["One"]),
    ("<head><style>p {}</style><p>One</p>", ["One"]),
    ("<p>One <svg class='i' viewBox='0 0 1 1' /> two</p><p>Three</p><svg><text>no</text></svg><p>Four", ["One two", "Three", "Four"]),
    ("<div><svg><path d='M0'><p>One</p></div><p>Two", ["One", "Two"]),
    ("<div>One<svg><path d='M0'></div>Two", ["One", "Two"]),
    ("<svg><svg></svg><foreignObject><p>no</p></foreignObject><text>no</text></svg><p>One", ["One"]),
])
def test_open_heads_and_drawings_end_where_html_ends_them(page, want):
    assert [text for _, text, _ in page_text.blocks(page)] == want


# Archives and vectors -----------------------------------------------------------------------


def test_archives_keep_payloads_that_hold_records(spark):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [None, "", "a" * 99, "a" * 99, "b" * 100, "b" * 100, "é" * 300, record, record * 3, "WARC/1. " * 40, "end\r\n\r\n"]
    pages += [f"page {i} " * 100 + record * (i % 3 == 0) for i in range(60)]
    first = {}
    want = []
    for i, html in enumerate(pages):
        data = (html or "").encode()
        source = first.setdefault(data, i) if len(data) >= 100 else i
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if source < i else "response", source if source < i else None))
    rows = spark.createDataFrame(
        [(i, None if i % 5 == 0 else f"http://example.com/{i}\r\nX: 1", h) for i, h in enumerate(pages)],
        "page_id long, url string, html string",
    )
    path = scratch_dir(spark, "archives")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # so that splits end inside records
    try:
        warc.write_archives(rows.coalesce(2), path)
        assert sorted(map(tuple, warc.record_digest(warc.read_archives(spark, path)).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:700] = vectors[200]  # a third of the rows is one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_vectors=100).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact * exact).sum(1))
    hits = 0
    for q in range(0, 1500, 50):
        score = (exact[q] * exact).sum(1) / (norms[q] * norms)
        order = [int(i) for i in np.lexsort((np.arange(1500), -score)) if i != q][:5]
        found = sorted(got.pop(q))
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5]
        assert all(abs(s - score[i]) < 1e-12 for _, i, s in found)
        if 200 <= q < 700:
            assert [i for _, i, _ in found] == order
        hits += len({i for _, i, _ in found} & set(order))
    assert not got and hits >= 0.9 * 150
    assert vector_search.nearest_neighbours(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_many_lists_lose_no_neighbours(spark):
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(6000, 32))
    tight = np.repeat(rng.normal(size=(100, 32)), 3, axis=0) + rng.normal(size=(300, 32)) * 1e-4
    for vectors, size, least in ((spread, 10, 0.9), (tight, 3, 0.4)):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = defaultdict(set)
        for r in vector_search.nearest_neighbours(rows, F.col("vec_id") % 50 == 0, list_vectors=size).collect():
            got[r.query_id].add(r.vec_id)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        order = np.argsort(-(unit[::50] @ unit.T), axis=1)[:, 1:6]
        assert all(len(got[q]) == 5 for q in range(0, len(vectors), 50))
        assert sum(len(got[50 * q] & set(near.tolist())) for q, near in enumerate(order)) >= least * order.size
