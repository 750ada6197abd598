"""Corpus jobs against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurelab.llm import bpe, components, fingerprints, mixing, near_copies, quality, search, secrets, tokens, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, size long, target string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Texts made up for the test: null, empty, blank, short, very long, repeated rows and ids; columns named like the jobs' own."""
    draw = random.Random(4)
    words = [a + b for a in "bdfglm" for b in ("an", "el", "ori", "u", "ast")]
    base = [draw.choice(words) for _ in range(300)]
    changed = [*base[:150], "other", *base[151:]]
    texts = {
        1: None, 2: "", 3: " \n ", 4: "one two", 5: "One  two", 6: " ".join(base), 7: " ".join(changed), 8: " ".join(base).upper(),
        9: " ".join(draw.choice(words) for _ in range(30_000)), 10: "línea única.\nOtra línea 漢字 😀", 11: "a b c d e", 12: "a b c d e",
    }
    rows = [(i, t, "en" if i % 2 else None, "s" if i < 8 else None, 7, "x") for i, t in texts.items()]
    rows += [rows[5], (4, "another text under a known id here", "en", "s", 7, "x"), (None, "no id at all", "en", "t", 7, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs):
    rows = odd_docs.where("doc_id is not null").select("doc_id", "text").collect()
    sets = [_shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r.doc_id for r, h in zip(rows, group) if h == g) for g in group}
    want = sorted((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))
    got = near_copies.near_copies(odd_docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert near_copies.near_copies(no_docs).count() == 0
    left = near_copies.without_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [1, 2, 3, 4, 4, 6, 9, 10, 11]
    texts = ["one text without an id", "quite another one without an id", "one text without an id", None]
    unnamed = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert {r.text for r in near_copies.without_near_copies(unnamed).collect()} == set(texts)
    assert near_copies.without_near_copies(unnamed).count() == 3


def test_near_copies_at_either_threshold(spark):
    """Two changed words far apart leave 82 % of the shingles in common."""
    words = [f"w{i}" for i in range(104)]
    changed = [w + "x" if i in (20, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words)))], "doc_id long, text string")
    groups = {at: {r.doc_id: r.component_id for r in near_copies.near_copies(docs, at).collect()} for at in (80, 85)}
    assert groups == {80: {1: 1, 2: 1, 3: 3}, 85: {1: 1, 2: 2, 3: 3}}
    assert sorted(r.doc_id for r in near_copies.without_near_copies(docs).collect()) == [1, 3]
    assert [near_copies.band_length(at) for at in (80, 85)] == [8, 10]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_mix_hits_its_targets(spark, small, odd_docs, no_docs):
    rows = mixing.source_mix(spark, small).toPandas()
    assert np.isclose(rows.groupby("source_size").target.first().sum(), rows["size"].sum(), rtol=1e-6)
    assert (rows.taken <= 3 * rows["size"]).all()
    sums = rows.groupby(["source_size", "target"]).taken.sum().reset_index()
    gap = abs(sums.taken - sums.target) / sums.target  # ten documents a source
    assert gap.max() < 0.1 and gap.mean() < 0.03
    assert rows.equals(mixing.source_mix(spark, small).toPandas())
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_mix_goes_on_until_no_document_fits(spark):
    """A long text with the smallest draw is passed over; whatever is left out is larger than what is missing."""
    draw = random.Random(5)
    sizes = {"long first": [100_000] + [100] * 1000, "falling": [n for i in range(40) for n in (1, 500 - i)], None: [draw.randint(1, 3000) for _ in range(500)]}
    wanted = {"long first": 90_000.0, "falling": 500.0, None: 70_000.5}
    rows = [(s, n, (i - 300) << 50) for s, all_sizes in sizes.items() for i, n in enumerate(all_sizes)]
    rows.append((None, sizes[None][-1], rows[-1][2]))  # a repeated row
    docs = spark.createDataFrame(rows, "source string, size long, draw long").selectExpr("*", "shiftright(draw, 52) as span")
    targets = spark.createDataFrame([(s, sum(r[1] for r in rows if r[0] == s), wanted[s]) for s in sizes], "source string, source_size long, target double")
    units = mixing.together(docs)
    got = mixing.with_copies(docs, units, mixing.repetition_plan(units, targets)).collect()
    assert len(got) == len(rows)
    for source, want in wanted.items():
        missing = want - sum(r["size"] for r in got if r.source == source and r.copies)
        assert 0 <= missing < min(r["size"] for r in got if r.source == source and not r.copies)
        assert missing == 0 or source != "long first"


def test_capped_sources_hand_their_rest_on(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 2000, 2.0), (None, 0, 3.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.fill_targets(sources).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(2980 / 3) and got["c"] == pytest.approx(2 * 2980 / 3)


def test_bpe_equals_tiktoken_and_decodes(spark, odd_docs, no_docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    own, remembering = bpe._encoder(path)
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice("  \n\t\x1c\x85'sab.,1é漢😀") for _ in range(draw.randint(0, 14)))
        want = known.encode_ordinary(text)
        assert own.encode(text) == want
        assert np.frombuffer(remembering([text])[0], "<u4").tolist() == want
    want = {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in odd_docs.collect()}
    assert {(r.doc_id, r.decoded_sha256) for r in bpe.round_trip(odd_docs, path).collect()} == want
    assert bpe.round_trip(no_docs, path).count() == 0


def test_bpe_holds_the_ids_of_few_texts_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    texts = [None, "", *(f"text {i} of many" for i in range(1300))]
    parts = list(bpe._ids(iter([pa.array(texts)]), path))
    assert max(map(len, parts)) <= 500
    own, _ = bpe._encoder(path)
    assert [own.decode(np.frombuffer(x.as_py(), "<u4").tolist()).decode() for part in parts for x in part] == [t or "" for t in texts]


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(5000)]
    table = bpe.PerfectHash(keys)
    assert [table.place(k) for k in keys] == list(range(5000))


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    tokenizer, at, want = Tokenizer.from_file(path), 0, []
    for r in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    got = tokens.read_shards(tokens.write_shards(odd_docs, f"{tmp_path}/a", path, 2), f"{tmp_path}/a").orderBy("start").collect()
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    assert [r.doc_id for r in got] == [w[0] for w in want]
    for r in got:
        assert r.start == at
        at += r.n_tokens
    assert tokens.read_shards(tokens.write_shards(no_docs, f"{tmp_path}/b", path, 2), f"{tmp_path}/b").count() == 0


def test_archive_gives_back_every_page(spark, tmp_path):
    page = "<p>same page ü</p>" * 20
    rows = [(5, "u", page), (3, None, page), (9, "w\r\nx", page), (1, "a", "short"), (2, "b", "short"), (4, "c", None), (6, "d", "")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    got = {r.page_id: r for r in warc.read_records(index, str(tmp_path)).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if i in (5, 9) else ("response", None))
    later = warc.archive_index(spark, str(tmp_path))
    chosen = warc.read_records(later.where("page_id in (3, 6)"), str(tmp_path)).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in chosen} == {3: page, 6: ""}
    none = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert none.count() == 0 and warc.read_records(none, str(tmp_path / "none")).count() == 0


def test_search_equals_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-50, 50, (400, 6))
    vectors[20:60] = vectors[10]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = search.nearest(df.where("vec_id % 50 = 10"), df, k=7, block_rows=150, query_rows=3).collect()
    want = []
    for q in range(10, 400, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_fingerprints_find_the_exact_difference():
    draw = random.Random(1)
    sets = [np.array(sorted(draw.sample(range(1, 5000), draw.randint(0, 900))), np.uint64) for _ in range(60)]
    left, right = sets[:30], [*sets[30:45], *(np.array(sorted({*s[: len(s) * 3 // 4].tolist(), 9001, 9002}), np.uint64) for s in sets[15:30])]
    made = fingerprints.sketched(left), fingerprints.sketched(right)
    want = [len({*a.tolist()} & {*b.tolist()}) / (len({*a.tolist()} | {*b.tolist()}) or 1) for a, b in zip(left, right)]
    assert np.allclose(fingerprints.likeness(*made, left, right), want)
    stored = [fingerprints.compare(a, b) for a, b in zip(*map(fingerprints.printed, made))]
    assert None not in stored[15:] and all(s is None or abs(s - w) < 1e-9 for s, w in zip(stored, want))


def test_fingerprints_of_documents_equal_plain_sets(spark, small, odd_docs, no_docs):
    def same(a: str, b: str) -> float:
        a, b = ({p.rstrip() for p in fingerprints.PASSAGE.findall(t)} for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    rows = fingerprints.document_fingerprints(spark, small).toPandas().set_index("doc_id")
    assert len(rows) == len(docs)
    from_prints = 0
    for doc, following in zip(docs, [*docs[1:], docs[0]]):
        row, text, after = rows.loc[doc.doc_id], doc.text or "", following.text or ""
        changed = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and row.n_chars == len(text)
        assert abs(row.near_edited - same(text, changed)) < 1e-9 and abs(row.near_next - same(text, after)) < 1e-9
        for value, other in ((row.near_edited, row.edited_fingerprint), (row.near_next, rows.loc[following.doc_id].fingerprint)):
            stored = fingerprints.compare(row.fingerprint, other)
            assert stored is None or abs(stored - value) < 1e-9
        from_prints += fingerprints.compare(row.fingerprint, row.edited_fingerprint) is not None
    assert from_prints >= 0.9 * len(docs)
    odd = fingerprints.compare_with_next(odd_docs, 4).toPandas()
    assert len(odd) == odd_docs.count() and odd[odd.doc_id.isin([11, 12])].fingerprint.nunique() == 1
    assert fingerprints.compare_with_next(no_docs, 4).count() == 0


def test_toxicity_on_held_out_labels(spark, data_root, odd_docs):
    base = os.path.join(data_root, "sf0.01")
    rows = toxicity.toxicity_scores(spark, base).toPandas().merge(spark.read.parquet(f"{base}/labels.parquet").toPandas(), on="doc_id")
    held = rows[rows.held_out]
    assert (held.predicted == held.toxic).mean() > 0.93
    assert held[held.toxic == 0].predicted.mean() < 0.03
    nobody = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(odd_docs, nobody).count() == odd_docs.count()


def test_quality_keeps_usual_texts(spark, small, odd_docs, tmp_path):
    rows = quality.quality_scores(spark, small).toPandas().merge(spark.read.parquet(f"{small}/labels.parquet").toPandas(), on="doc_id")
    assert rows[rows.quality == 1].kept.mean() > 0.95
    assert rows[rows.quality == 0].kept.mean() < 0.5
    trusted = odd_docs.where("doc_id in (6, 7, 9)")
    rows = {r.doc_id: r for r in quality.judged(odd_docs, trusted, str(tmp_path)).where("doc_id is not null").collect()}
    assert rows[1].perplexity is None and not rows[2].kept and rows[6].kept


def test_unseen_texts_are_kept_in_a_language_with_one_trusted_text(spark, tmp_path):
    draw = random.Random(8)
    words = [a + b + c for a in "bdfglm" for b in ("an", "el", "ori", "u", "ast") for c in ("", "en", "is")]
    docs = spark.createDataFrame(
        [(i, "en" if i < 60 else "de", " ".join(draw.choice(words) for _ in range(60))) for i in range(200)], "doc_id long, lang string, text string")
    rows = quality.judged(docs, docs.where("doc_id <= 60"), str(tmp_path)).where("doc_id > 60").toPandas()
    assert len(rows) == 139 and rows.kept.mean() > 0.9


def test_model_probabilities_sum_to_one(spark):
    texts = spark.createDataFrame([("abab abc abd bca",), ("cab bad dab abba",)], "text string")
    counts = quality.run_counts(texts.select("text", F.lit(1).alias("fold")))
    assert counts.agg(F.sum("n0")).first()[0] == 0
    tables = quality.fit(counts.select("run", F.col("n1").alias("n")))
    assert tables[0].agg({"p": "sum"}).first()[0] == pytest.approx(1.0)


def test_secrets_are_masked_and_nothing_else(spark, no_docs):
    # Made up for the test: these values open nothing.
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'x token = "{key}" y', f"commit {key} fixed it", "call 1234567890123456 now", "", None, "a" * 50_000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = [r.text for r in secrets.without_secrets(docs).orderBy("doc_id").collect()]
    assert got == ['x token = "[SECRET]" y', *texts[1:]]
    assert secrets.without_secrets(no_docs).columns == no_docs.columns


def test_any_value_after_a_secret_word_is_judged(spark):
    # Made up for the test: these values open nothing.
    texts = {
        'password = "kRw!82"': 'password = "[SECRET]"', "DB_PASSWORD=tRmq@4471#x\nnext": "DB_PASSWORD=[SECRET]\nnext",
        "api_key: QwhTzRmKpLxVbNcYdGfJsAeU\n": "api_key: [SECRET]\n", "the secret garden of people": "the secret garden of people",
        "internationalization of telecommunications": "internationalization of telecommunications",
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [r.text for r in secrets.without_secrets(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_secrets_without_a_secret_word_before_them(spark):
    # Made up for the test: these values open nothing.
    key = hashlib.sha1(b"made up too").hexdigest()
    lines = [base64.b64encode(hashlib.sha512(bytes([i])).digest()).decode()[:64] for i in range(6)]
    texts = {
        f"API_KEY={key}\nDEBUG=1": "API_KEY=[SECRET]\nDEBUG=1", f"export DEPLOY={key}\n": "export DEPLOY=[SECRET]\n",
        f"see https://host.example/?key={key}&page=2": "see https://host.example/?key=[SECRET]&page=2", key: "[SECRET]",
        "\n".join(lines): "\n".join(["[SECRET]"] * 6), f"commit {key} fixed it": f"commit {key} fixed it",
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [r.text for r in secrets.without_secrets(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_votes_equal_the_forest(spark):
    from pyspark.ml.functions import vector_to_array

    model = secrets.fit(secrets.made_findings(spark, 20))
    rows = secrets.made_findings(spark, 5)
    figures = secrets.features(F.col("candidate"), F.col("before"), F.col("after"), F.col("path"))
    scored = model.transform(rows.select(secrets.array_to_vector(figures).alias("features"), secrets.votes(model, figures).alias("votes")))
    for r in scored.select("votes", vector_to_array("probability")[1].alias("p")).collect():
        assert abs(r.votes - r.p) < 0.35
