"""Operators on text corpora against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from spokewise.llm import (benchmark_leaks, fingerprints, languages, licenses, mixing, near_copies, queries,
                           token_counts, url_filter)
from spokewise.llm.words import split_words
from spokewise.operators.components import component_labels

SCHEMA = "doc_id bigint, text string, key string, n int, path string, kind int"
ODD = [(None, "no id here at all"), (901, None), (902, ""), (903, "?! ..."), (904, "one"), (905, "twice said twice said"), (905, "twice said twice said")]


def docs_of(spark, rows):
    """Documents with more columns, named as operators might name their own."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in rows], SCHEMA)


def words(rng, n):
    return [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("nrst") for _ in range(n)]


def varied(rng, text, changes):
    out = list(text)
    for _ in range(changes):
        out[rng.randrange(len(out))] = "changed"
    return out


def jaccard(a, b):
    sets = [{tuple(x[i:i + 5]) for i in range(max(1, len(x) - 4))} for x in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


@pytest.mark.parametrize("node_texts", [512, 8])
def test_near_copies_have_the_links_of_brute_force(spark, node_texts):
    rng = random.Random(1)
    texts = []
    for size in (1, 1, 2, 5, 30):
        base = words(rng, 150)
        texts += [base] + [varied(rng, base, rng.randrange(5)) for _ in range(size - 1)]
    texts.append(texts[0])
    got = {r.doc_id: r for r in near_copies.near_copy_classes(
        docs_of(spark, [(i, " ".join(t)) for i, t in enumerate(texts)]), node_texts=node_texts).collect()}
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if jaccard(texts[i], texts[j]) >= 0.8]
    assert all(got[i].class_id == got[j].class_id for i, j in links)
    assert [got[i].n_links for i in range(len(texts))] == [sum(i in pair for pair in links) for i in range(len(texts))]
    assert len({r.class_id for r in got.values()}) >= 5


def test_large_groups_with_equal_sketches_stay_together(spark):
    rng = random.Random(13)
    phrases = [" ".join(words(rng, 7)) for _ in range(12)]
    rows = [(100 * i + n, " ".join([phrase] * (n + 2))) for i, phrase in enumerate(phrases) for n in range(20)]
    got = near_copies.near_copy_classes(docs_of(spark, rows), node_texts=8).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, i - i % 100, 19) for i, _ in rows}


def test_comparing_a_group_of_near_copies_grows_with_its_size(spark, monkeypatch):
    rng = random.Random(2)
    base, compared = words(rng, 150), []
    grouped = near_copies.grouped
    monkeypatch.setattr(near_copies, "grouped", lambda rows, key: compared.append(rows.count()) or grouped(rows, key))
    totals = []
    for size in (60, 240):
        compared.clear()
        docs = docs_of(spark, [(i, " ".join(varied(rng, base, 3))) for i in range(size)])
        texts = near_copies.sketched(docs).select("key", "sketch").distinct().localCheckpoint()
        links = near_copies.candidate_links(texts, node_texts=8)
        assert component_labels(links).select("component").distinct().count() == 1
        totals.append(sum(compared))
    assert totals[1] < 8 * totals[0]


def test_near_copies_of_odd_rows(spark):
    rows = near_copies.near_copy_classes(docs_of(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert {(r.doc_id, r.class_id, r.n_links) for r in rows} == {
        (None, None, 0), (901, 901, 0), (902, 902, 0), (903, 903, 0), (904, 904, 0), (905, 905, 1)}
    assert near_copies.near_copy_classes(docs_of(spark, [])).count() == 0
    assert near_copies.without_near_copies(docs_of(spark, [(1, "a b c d e f"), (2, "A b, c d e f"), (None, "a b c d e f")])).select("doc_id").collect() == [(1,), (None,)]


def test_languages_on_held_out_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.identify_languages(docs, languages.learn_languages(docs.where(~held_out)))
    right = found.join(docs.where(held_out), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_language_spans_and_odd_rows(spark):
    # Made-up labelled texts in two scripts.
    labelled = spark.createDataFrame([(1, "the house and the tree " * 20, "en"), (2, "дом и дерево стоят тут " * 20, "ru"), (3, None, "en"), (4, "x", None)],
                                     "doc_id bigint, text string, lang string")
    model = languages.learn_languages(labelled)
    mixed = "the house and the tree дом и дерево стоят тут"
    got = {r.doc_id: r for r in languages.identify_languages(docs_of(spark, [(1, mixed), *ODD]), model).collect()}
    assert [mixed[s.start:s.end] for s in got[1].spans] == ["the house and the tree", "дом и дерево стоят тут"]
    assert [got[i].lang_pred for i in (901, 902, 903)] == ["und"] * 3
    nothing = languages.learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(labelled, nothing).collect()} == {"und"}


def test_languages_are_learned_from_every_labelled_text(spark):
    # Made-up texts; all languages but one have a single text.
    labelled = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("a tree").alias("text"),
                                          F.when(F.col("id") % 800 == 7, F.concat(F.lit("l"), "id")).otherwise("en").alias("lang"))
    assert len(languages.learn_languages(labelled).languages) == 1 + labelled.where("lang <> 'en'").count()


def test_documents_in_no_language_are_dropped(spark):
    # Made-up texts; the last but one is noise, as from a broken file.
    noise = "".join(random.Random(16).choices("bcdfghjkqvwxzBCDFGHJKQVWXZ0123456789", k=400))
    rows = [(1, "the house and the tree stand here " * 200, "en"), (2, "дом и дерево стоят тут " * 200, "ru"), (3, "the tree and the house", None),
            (4, "Xyz", None), (5, noise, None), (6, "?! 12", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {1, 2, 3, 4, 5}


def test_viterbi_matches_all_labellings():
    rng = np.random.default_rng(4)
    for _ in range(20):
        scores = rng.normal(0, 3, (2, 8)).astype(np.float32)
        (path,) = languages.decode(scores, np.array([0]), np.array([8]), 2.0)
        value = lambda p: sum(scores[x, t] for t, x in enumerate(p)) - 2 * sum(a != b for a, b in zip(p, p[1:], strict=False))
        assert value(path.tolist()) == pytest.approx(max(value([n >> t & 1 for t in range(8)]) for n in range(256)), abs=1e-3)


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(5)
    items = [words(rng, 40) for _ in range(6)]
    rows = [(i, " ".join(words(rng, 300))) for i in range(60)]
    for i, item in enumerate(items):
        held = [w if k % 9 else "other" for k, w in enumerate(item)] if i % 2 else item
        rows[i] = (i, " ".join([*words(rng, 137), *held, *words(rng, 90)]))
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (90, None), (91, "too short")], "item_id int, text string")
    found = benchmark_leaks.benchmark_leaks(docs_of(spark, rows + ODD), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(6)}
    assert benchmark_leaks.benchmark_leaks(docs_of(spark, []), benchmark).count() == 0
    assert benchmark_leaks.benchmark_leaks(docs_of(spark, rows), benchmark.limit(0)).count() == 0


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(14)
    items = [words(rng, n) for n in (70, 125, 170, 400, 1500)]
    rows = [(i, " ".join(words(rng, 600))) for i in range(40)]
    for i, item in enumerate(items):
        rows[2 * i] = (2 * i, " ".join([*words(rng, 137), *item, *words(rng, 90)]))
        rows[2 * i + 1] = (2 * i + 1, " ".join([*words(rng, 55), *(w if k % 9 else words(rng, 1)[0] for k, w in enumerate(item))]))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    found = benchmark_leaks.benchmark_leaks(docs_of(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 2) for i in range(10)}


def test_every_passage_shapes_the_latent_space(spark):
    rng = random.Random(16)
    texts = [" ".join(words(rng, benchmark_leaks.SEGMENT)) for _ in range(3000)]
    terms = benchmark_leaks.fit_latent_space(docs_of(spark, list(enumerate(texts)))).terms
    hashes = split_words(pa.array(texts)).hash.reshape(len(texts), -1)
    vectors = terms[benchmark_leaks._term(hashes)].sum(axis=1, dtype=np.float64)
    assert np.abs(vectors.mean(axis=0)).max() < 1e-3
    assert np.allclose(np.cov(vectors.T), np.eye(vectors.shape[1]), atol=2e-3)


def test_common_subsequence_matches_the_table_method():
    rng = np.random.default_rng(6)
    for _ in range(50):
        a, b = rng.integers(0, 5, 12), rng.integers(0, 5, 15)
        best = np.zeros((13, 16), int)
        for i in range(12):
            for j in range(15):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert benchmark_leaks.common_subsequence(a, b) == best[-1, -1]


def test_mixing_meets_the_targets(spark):
    rng = random.Random(7)
    rows = [(i, " ".join([*words(rng, 60), *(["awful"] * (i % 4 == 0))])) for i in range(400)]
    labels = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(200)] + [(None, "bad"), (3000, None)], "doc_id bigint, domain string")
    got = mixing.mixing_rates(docs_of(spark, rows + ODD), labels, {"good": 1.0}).collect()
    bad = [r.rate for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0]
    good = [r.rate for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4]
    assert len(got) == len(rows) + len(ODD) and min(r.rate for r in got) >= 0
    assert max(bad) < 0.2 and min(good) > 1
    assert sum(r.rate * r.n_tokens for r in got) == pytest.approx(sum(r.n_tokens for r in got), rel=0.05)


def test_domains_are_learned_from_every_labelled_text(spark):
    # Made-up texts; ten domains have one text each.
    docs = spark.range(15_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a tree "), F.col("id") % 2).alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 1_500 == 7, F.concat(F.lit("d"), "doc_id"))
                         .otherwise(F.when(F.col("doc_id") % 2 == 0, "even").otherwise("odd")).alias("domain"))
    model = mixing.learn_domains(docs, labels)
    assert len(model.domains) == 12
    likeliest = mixing.with_domains(docs.where("doc_id < 2"), model, ["doc_id"]).collect()
    assert {(r.doc_id, model.domains[int(np.argmax(r.belief))]) for r in likeliest} == {(0, "even"), (1, "odd")}


def test_mixing_never_draws_a_rare_unwanted_domain(spark):
    rng = random.Random(15)
    kinds = ["bad" if i % 250 == 0 else "rare" if i % 50 == 1 else "good" for i in range(2000)]
    rows = [(i, " ".join([*words(rng, 30), *([kind] * 2)])) for i, kind in enumerate(kinds)]
    labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id bigint, domain string")
    got = mixing.mixing_rates(docs_of(spark, rows), labels, {"good": 0.99, "rare": 0.01}).collect()
    assert {r.rate for r in got if kinds[r.doc_id] == "bad"} == {0.0}
    assert min(r.rate for r in got if kinds[r.doc_id] != "bad") > 0
    total = sum(r.n_tokens for r in got)
    assert sum(r.rate * r.n_tokens for r in got if kinds[r.doc_id] == "rare") / total == pytest.approx(0.01, rel=0.1)


def test_mixing_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id bigint, domain string")
    assert {(r.domain, r.rate) for r in mixing.mixing_rates(docs_of(spark, ODD), labels, {"good": 1.0}).collect()} == {(None, 1.0)}
    assert mixing.mixing_rates(docs_of(spark, []), labels, {}).count() == 0


def test_fingerprints_follow_the_next_document(spark):
    rng = random.Random(10)
    texts = {i * 3: " ".join(words(rng, rng.randrange(90))) + "é" for i in range(40)} | {500: "", 501: None}
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs_of(spark, list(texts.items()))).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, other = texts[i] or "", texts[after] or ""
        edited = own[:len(own) - len(own) // 2] + other[:len(own) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprints.digests([own])[0].tobytes().hex() and 0 <= got[i].near_next <= 1
    assert got[500].fingerprint == got[501].fingerprint and got[501].near_next == 1
    assert fingerprints.fingerprint_documents(docs_of(spark, [])).count() == 0
    assert fingerprints.fingerprint_documents(docs_of(spark, ODD)).count() == len(ODD)


def test_url_rules_match_brute_force(spark):
    rng = random.Random(11)
    hosts, paths = ["org", "a.org", "b.a.org", "ba.org", "A.ORG"], ["", "/", "/x", "/x/", "/x/y1", "/x/y/z?q", "/#/x"]
    rules = {h.lower() + p: rng.choice(["allow", "block"]) for h in hosts for p in ("", "/", "/x", "/x/", "/x/y") if rng.random() < 0.4}
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "org/x", "http://org?x/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    lists = [[r for r, v in rules.items() if v == verdict] for verdict in ("allow", "block")]
    for r in url_filter.judge_urls(pages, *lists, otherwise="none").collect():
        fits = [x for x in rules if ("." + r.host).endswith("." + x.partition("/")[0]) and r.path.startswith("".join(x.partition("/")[1:]))]
        assert len(r.rule or "") == max(map(len, fits), default=0)
        assert r.verdict == rules.get(r.rule, "none")


def test_licenses_are_read_and_inherited(spark):
    rows = [("LICENSE", "Licensed under the Apache License, Version 2.0"), ("a/LICENSE.txt", "MIT License\n\nlong words follow"), ("a/b/c.txt", "plain words"),
            ("d.txt", "some text\nReleased under the MIT License."), ("e/f.txt", None), (None, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"))
    assert {r.path: (r.license, r.inherited_from) for r in found.collect()} == {
        "LICENSE": ("Apache-2.0", None), "a/LICENSE.txt": ("MIT", None), "a/b/c.txt": ("MIT", "a"), "d.txt": ("MIT", None), "e/f.txt": ("Apache-2.0", ""), None: (None, None)}


def test_edited_token_counts_match_a_new_encoding(spark):
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE))
    encode = tiktoken.Encoding("t", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    rng = random.Random(12)
    parts = ["a", "bc", " ", "  ", "\n", "9", "é", ".", "'s", " word", " the"]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        tree = token_counts.build_tree(text, encode, 5)
        for _ in range(3):
            start = rng.randrange(len(text) + 2)
            text, _ = token_counts.edit(text, tree, start, start + rng.randrange(6), rng.choice(parts), encode)
            assert tree.total == len(encode(text))
    rows = spark.createDataFrame([(1, "the old text", [(4, 7, "new")]), (2, None, [(None, None, "x")]), (3, "", None)], "doc_id int, text string, edits array<struct<start:int,end:int,new:string>>")
    assert [r.n_tokens_edited for r in token_counts.count_edited_tokens(rows, ranks).orderBy("doc_id").collect()] == [3, 1, 0]
