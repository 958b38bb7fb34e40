"""Corpus operators on small tables, against brute force, reference SQL and
round trips. All texts, URLs and vectors are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.llm import bpe, components, exact_dedup, jaccard_join, language_model, licenses, line_dedup, mixing, neighbours, quality, url_filter
from panelspark.llm.words import words_of
from tests.conftest import data_dir

LONG = "lorem ipsum dolor sit amet " * 20_000
COLUMNS = "doc_id long, text string, lang string, source string, n_shingles int, content string, n int"
TEXTS = [None, "", "  \t\n", "one", "one two three four five six", "One  two three four five\nsix", LONG, LONG, "Under the MIT License. cc by nc"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, some equal, with extra columns of clashing names."""
    return spark.createDataFrame([(i, t, None, "s", i, "x", i) for i, t in enumerate(TEXTS)], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_words_end_with_their_text_and_fold_ascii_case():
    (words,) = words_of(pa.array(["a B", None, "b\u00a0c É", "b"]))
    assert np.diff(words.bounds).tolist() == [2, 0, 2, 1]
    assert words.hashes[1] == words.hashes[4] != words.hashes[0]


def test_exact_copies(odd, empty):
    got = rows(exact_dedup.exact_duplicates(odd))
    assert [got[i].keep_id for i in range(9)] == [0, 0, 2, 3, 4, 5, 6, 6, 8]
    assert got[7].group_size == 2 and not got[7].kept
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_hash_collisions_do_not_join_texts(odd):
    same = rows(exact_dedup.exact_duplicates(odd, content_hash=lambda text: F.lit("all")))
    assert [same[i].keep_id for i in range(9)] == [0, 0, 2, 3, 4, 5, 6, 6, 8]


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    draw = random.Random(3)
    base = [[str(draw.randrange(60)) for _ in range(draw.choice([4, 6, 9, 30, 80]))] for _ in range(12)]
    texts = list(TEXTS)
    for _ in range(150):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = str(draw.randrange(60))
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows(jaccard_join.near_duplicate_groups(documents))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_frequent_shingles_are_indexed_in_pairs_that_similar_sets_share():
    draw = np.random.default_rng(5)
    frequent = np.unique(draw.integers(0, 1 << 62, 400).astype(np.uint64))
    rank = draw.permutation(len(frequent))
    for _ in range(300):
        a = draw.choice(frequent, draw.integers(5, 90), replace=False)
        b = np.append(a[draw.integers(0, len(a) // 8 + 1) :], draw.choice(frequent, draw.integers(0, 3)))
        a, b = np.unique(a), np.unique(b)
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) and len(a) > 3 and len(b) > 3 and not np.array_equal(a, b):
            entries = [jaccard_join.prefix_entries(x, frequent, rank, 80) for x in (a, b)]
            assert len(np.intersect1d(*entries))


def test_samples_never_rule_out_similar_sets():
    random = np.random.default_rng(3)
    for size in (4, 5, 30, 900):
        shared = random.integers(0, 2**64, size, np.uint64)
        own = random.integers(0, 2**64, size // 4, np.uint64)
        pair = [np.unique(shared), np.unique(np.append(shared, own))]
        rows = pd.DataFrame({"set_id": [1, 2], "n_shingles": [len(x) for x in pair], "shingles": [jaccard_join.sampled_part(x).tobytes() for x in pair]})
        assert jaccard_join.possible_members(rows, 80).tolist() == [1, 2]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5), (None, 3)]
    got = rows(components.connected_components(spark.createDataFrame(chain, "a long, b long")), "node")
    assert {got[i].component for i in range(41)} == {0} and got[91].component == 90


def test_licences(odd, empty):
    got = rows(licenses.scan_licenses(odd))
    assert (got[8].n_base, got[8].first_word, got[8].last_word, got[8].base_labels) == (2, 0, 4, "cc-by-nc,mit")
    assert (got[0].n_words, got[0].first_word, got[0].labels, got[0].score) == (0, None, "", 0.0)
    assert licenses.scan_licenses(empty).count() == 0


def test_short_and_cut_off_licence_notices(spark):
    notices = {"GNU General Public License Version 3": "gpl-3", "a GNU Lesser General Public License": "lgpl", "CC BY-SA": "cc-by-sa", "free of charge, to any person obtaining a copy of this software": "mit", "the public license": ""}
    got = rows(licenses.scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")))
    assert [got[i].labels for i in range(5)] == list(notices.values())


def test_usual_licence_notices(spark):
    header = "under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or later"
    notices = {
        header.format("", 3): "gpl-3",
        header.format("", 2): "gpl-2",
        header.format("Affero ", 3): "agpl",
        header.format("Lesser ", 3): "lgpl",
        "MIT License": "mit",
        "Licensed under the Apache License, Version 2.0": "apache-2",
        "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
        "Mozilla Public License Version 2.0": "mpl-2",
        "text: CC BY 4.0": "cc-by",
        "CC BY-NC 4.0": "cc-by-nc",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd",
        "MIT was licensed by 4 people, version 3 of the plan": "",
    }
    got = rows(licenses.scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")))
    assert [got[i].labels for i in range(len(notices))] == list(notices.values())


def test_licence_names_stand_where_a_plain_search_finds_them(spark):
    """Against a loop over all words, on made-up runs of licence words."""
    names = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    random = np.random.default_rng(4)
    pieces = [*names, "mit", "license", "cc", "by", "under the", "version 2", "other"]
    texts = [" ".join(random.choice(pieces, size)) for size in range(60)]
    got = rows(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        words = text.split()
        places = [(at, label) for name, label in names.items() for at in range(len(words)) if words[at : at + len(name.split())] == name.split()]
        starts = [at for at, _ in places] or [None]
        want = (len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == want


def test_boilerplate_lines_of_a_site(spark, empty):
    pages = [(i, "a", f"Home \nown {i}") for i in range(20)] + [(20, "b", "Home"), (21, None, None)]
    got = rows(line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, site string, text string"), ratio=0.5))
    assert (got[3].text, got[3].n_lines, got[3].n_dropped) == ("own 3", 2, 1)
    assert (got[20].text, got[21].text, got[21].n_lines) == ("Home", None, 0)
    assert line_dedup.drop_boilerplate(empty.withColumnRenamed("source", "site")).count() == 0


def test_blank_lines_of_windows_texts_stay(spark):
    pages = [(i, "a", f"Home\r\n\r\nown {i}\r\n" + f"long {i} " * 9_000) for i in range(20)] * 2
    got = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, site string, text string"), ratio=0.5).collect()
    assert len(got) == 40 and {r.text.startswith(f"\r\nown {r.doc_id}\r\n") for r in got} == {True}


def test_passages_repeated_across_sites_stay_once(spark):
    passage = "a long passage " * 20
    pages = [(i, f"site {i % 50}", f"own {i}\n{passage if i % 30 == 7 else 'short'}") for i in range(400)]
    got = rows(line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, site string, text string")))
    assert got[7].text == pages[7][2] and got[8].text == pages[8][2]
    assert {got[i].text == f"own {i}" for i in range(37, 400, 30)} == {True}


def test_url_rules(spark):
    urls = ["http://a.example.org/en/12", "https://EXAMPLE.org/es/?x", "http://myexample.org", "no url", None, "ftp://x.com/de/#a", "x://"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, prefix string, verdict string")
    got = rows(url_filter.judge_urls(pages, rules), "page_id")
    assert [got[i].rule for i in range(7)] == ["example.org/en/1", "example.org/es/", None, None, None, "com/de/", None]
    assert [got[i].verdict for i in range(7)] == ["block", "block", "allow", "allow", "allow", "block", "allow"]
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 7


def test_bpe_equals_the_public_library_and_comes_back():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["", LONG, "a" * 5_000, *["".join(draw.choice("aabthe n.\n\téç'sñ1 語") for _ in range(draw.randrange(60))) for _ in range(3_000)]]
    encoder = bpe.Encoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_bpe_of_odd_rows(odd, empty):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    got = rows(bpe.encode_documents(odd, ranks))
    assert [got[i].decoded.decode() for i in range(9)] == [t or "" for t in TEXTS]
    assert bpe.encoding_digests(empty, ranks).count() == 0


def test_mixture_meets_its_targets():
    tokens = np.array([[900.0, 50.0], [30.0, 20.0]])
    table = mixing.rake(tokens, [np.array([0.5, 0.5]), np.array([0.7, 0.3])])
    assert np.allclose(table.sum(axis=1), 0.5) and np.allclose(table.sum(axis=0), [0.7, 0.3])
    scarce = mixing.rake(tokens, [np.array([0.94, 0.06]), np.array([0.95, 0.05])], keep=0.8)
    assert np.allclose(scarce.sum(axis=1), [0.94, 0.06], atol=1e-4) and (scarce * tokens.sum() * 0.8 <= tokens + 1e-9).all()


def test_mixture_of_odd_rows(odd, empty):
    mixed = mixing.mixture(odd, {"source": {"s": 1.0}}, mixing.word_count(), keep=1.0)
    assert mixed.count() == len(TEXTS) and set(odd.columns) < set(mixed.columns)
    assert mixing.mixture(empty, {"source": {"s": 1.0}}, mixing.word_count()).count() == 0


def test_mixture_samples_unlisted_and_missing_languages(spark):
    langs = ["en"] * 6 + ["de", "fr", "es", "pt", None]
    documents = spark.createDataFrame([(i, langs[i % 11], "src1", "articles", "a few words " * 9) for i in range(1_100)], "doc_id long, lang string, source string, topic string, text string")
    mixed = mixing.mixture(documents, mixing.TARGETS, mixing.word_count())
    assert {r.lang for r in mixed.select("lang").distinct().collect()} == set(langs)


def test_mixture_brings_down_any_large_source(spark):
    sources = ["big"] * 8 + ["other", "b", "c", None]
    documents = spark.createDataFrame([(i, "en", sources[i % 12], "articles", "a few words " * 9) for i in range(1_200)], "doc_id long, lang string, source string, topic string, text string")
    for target in (mixing.TARGETS["source"], mixing.Tempered(largest=2)):
        chance = {r.source: r.probability for r in mixing.mixture(documents, mixing.TARGETS | {"source": target}, mixing.word_count()).collect()}
        assert set(chance) == set(sources) and all(chance["big"] < chance[s] for s in ("other", "b", "c", None))


def test_neighbours_of_equal_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [draw.normal(size=8).tolist() for _ in range(200)] + [[3.0] * 8] * 40 + [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    x = np.array(vectors[:240])
    found = 0
    for query in range(0, 240, 20):
        score = (x * x[query]).sum(axis=1)
        score[query] = -np.inf
        mine = got[got.query_id == query].sort_values("rank")
        found += len(set(np.lexsort((np.arange(240), -score))[:5]) & set(mine.vec_id))
        assert np.allclose(mine.score, score[mine.vec_id])
    assert found >= 0.9 * 5 * 12 and set(got.query_id) == set(range(0, 240, 20))
    assert got[got.query_id == 220].sort_values("rank").vec_id.tolist() == [200, 201, 202, 203, 204]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_complete_for_distant_vectors_of_unequal_length(spark):
    x = np.random.default_rng(4).normal(size=(40, 8))
    x = np.vstack([x, -x])
    x[0] *= 1_000
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.lit(True), k=79).toPandas()
    assert got.groupby("query_id").size().tolist() == [79] * 80
    for query, mine in got.groupby("query_id"):
        assert np.allclose(mine.sort_values("rank").score, np.sort(np.delete(x @ x[query], query))[::-1])


def test_quality_on_held_out_documents(spark):
    scores = quality.document_quality(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))
    held = scores.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = held[held.quality == 1].score.to_numpy(), held[held.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.95


def test_quality_without_labels(odd, empty, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    network = quality.fit_quality(odd, none, F.lit(True))
    assert {r.score for r in quality.score_quality(odd, network).collect()} == {0.5}
    assert quality.keep_good(odd, network).columns == odd.columns
    assert quality.score_quality(empty, network).count() == 0


def test_language_model_beats_single_words_on_held_out_text(spark, odd, empty):
    scores = language_model.document_scores(spark, data_dir("sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]
    got = rows(language_model.score_documents(odd, F.col("doc_id") != 3))
    assert [got[i].n_tokens for i in range(6)] == [1, 1, 1, 2, 7, 7]
    assert all(r.score < 0 for r in got.values()) and got[3].n_known == 2
    assert language_model.score_documents(odd, F.lit(False)).where("n_known = 0").count() == len(TEXTS)
    assert language_model.score_documents(empty, F.lit(True)).count() == 0


def test_base_score_equals_its_formula(spark):
    documents = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in documents.collect()}
    trained = Counter(word for i, text in texts.items() if i % 3 for word in text)
    total = sum(trained.values())
    for i, row in rows(language_model.score_documents(documents, F.col("doc_id") % 3 != 0)).items():
        expected = math.fsum(math.log10((trained[word] + 1) / (total + len(trained) + 1)) for word in texts[i])
        assert row.base_score == pytest.approx(expected, rel=1e-9) and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(texts[i]), sum(word in trained for word in texts[i]))


def test_language_model_learns_which_word_follows_which(spark):
    texts = ["big dog", "jug cat"] * 30 + ["big dog", "big cat"]
    got = rows(language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") < 60))
    assert got[60].score > got[61].score + 1 and got[60].base_score == pytest.approx(got[61].base_score)


@pytest.mark.parametrize("job,sql,key", [(exact_dedup.exact_copies, exact_dedup.EXACT_COPIES_SQL, "doc_id"), (url_filter.page_verdicts, url_filter.PAGE_VERDICTS_SQL, "page_id")])
def test_job_matches_reference_sql(spark, job, sql, key):
    import duckdb

    con = duckdb.connect()
    for name in ("documents", "pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir('sf0.01')}/{name}.parquet'")
    expected = sorted(map(tuple, con.execute(sql).fetchall()))
    assert sorted(map(tuple, job(spark, data_dir("sf0.01")).collect())) == expected
