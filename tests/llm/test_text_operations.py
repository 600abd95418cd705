"""The text operations against brute-force versions, on small tables with odd rows: nulls,
empty and very long texts, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import join_spread, stored
from tidemark.llm import contamination, licenses, mixing, neardup, quality, scoring, tokens, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_token_counts_equal_the_tokenizers(documents, workdir, prose):
    texts = [None, "", " a", "a  b   c \n\n d ", "x<|endoftext|>y", "é ß 漢字", "same", "same", prose(60_000, 1)]
    docs = documents(*texts)
    plain = Tokenizer.from_file(TOKENIZER)
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    assert rows(tokens.count_tokens(docs, workdir, TOKENIZER)) == rows_of(expected)
    more = documents(*texts, "new text")
    assert tokens.count_tokens(more, workdir, TOKENIZER).count() == len(texts) + 1
    cached = docs.sparkSession.read.parquet(f"{workdir}/*")
    assert cached.count() == cached.select("digest").distinct().count() == len({t or "" for t in texts}) + 1
    assert tokens.count_tokens(docs.limit(0), workdir, TOKENIZER).count() == 0


def test_frequent_keys_join_without_a_hot_task(spark, tmp_path):
    spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 5000) AS k").write.parquet(str(tmp_path / "rows"))
    left = spark.read.parquet(str(tmp_path / "rows"))
    right = spark.range(-1, 4000).selectExpr("id AS k", "id * 2 AS twice")
    joined = join_spread(left, right, "k")
    assert rows(joined.select("id", "k", "twice")) == rows(left.join(right, "k").select("id", "k", "twice"))
    assert join_spread(left.limit(0), right, "k").count() == 0


def rows_of(values):
    return sorted(values, key=repr)


def test_a_long_text_is_cut_where_the_tokenizer_cuts():
    plain = Tokenizer.from_file(TOKENIZER)
    count = tokens.token_counter(open(TOKENIZER, "rb").read(), ".json")
    for text in ("a \u00a0 \u00a0 b", "a" + " \u00a0" * 4 + " b", "a b", "a  b", "a   \n b", " \n  b ", "\t x  ", "  ", "1 2  3'll  've", "a<|endoftext|> b", "　 x   y"):
        assert count([text]) == [len(plain.encode(text, add_special_tokens=False))], text


def test_mix_meets_targets(documents, prose):
    made = [(i, prose(20 + i % 30, i), ["b", "a", None, "c"][i % 4]) for i in range(400)]
    docs = documents(*made, (900, None, "a"), (901, "", "empty"), (1, made[1][1], "a"))
    got = mixing.mix_documents(docs)
    again = mixing.mix_documents(docs.repartition(3))
    assert rows(got) == rows(again)
    result = got.toPandas()
    assert len(result) == 403 and (result.taken <= 2 * result["size"]).all()
    by_source = result.fillna({"source": "~"}).groupby("source").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source.source_size).all()
    assert abs(by_source.target.sum() - 1.5 * by_source.source_size.sum()) < 1e-6
    assert (abs(by_source.taken - by_source.target) <= 50).all()
    # a 5, b 2, c 1, empty 5 (without words), null 2: a is capped, the rest share by weight.
    assert by_source.target["a"] == 2 * by_source.source_size["a"]
    assert math.isclose(by_source.target["b"], by_source.target["~"]) and math.isclose(by_source.target["b"], 2 * by_source.target["c"])
    mixed = mixing.write_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == result.copies.sum()
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_better_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "good words here").otherwise("## %% ## && **").alias("text"), F.lit("a").alias("source"))
    taken = mixing.mix_documents(docs, share=0.3).where("taken > 0").groupBy((F.col("doc_id") % 2).alias("bad")).count()
    counts = dict(taken.collect())
    assert counts[0] > 2 * counts.get(1, 0)


def test_base_scores_and_suffix_tree(documents, prose):
    passage = prose(80, 77)
    texts = [None, "", "One two ONE", *(prose(50, i) for i in range(60)), *(f"{prose(10, i)} {passage}" for i in range(100, 130))]
    docs = documents(*texts)
    held_out = F.col("doc_id") % 7 == 2
    got = {r.doc_id: r for r in scoring.score_documents(docs, held_out).collect()}
    listed = [[*(w.lower() for w in WORD.findall(t or "")), ""] for t in texts]
    counts = Counter(w for i, ws in enumerate(listed) if i % 7 != 2 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, words in enumerate(listed):
        r = got[i]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
    # The repeated passage is predicted also where the document was held out.
    held = [i for i in range(63, len(texts)) if i % 7 == 2]
    assert all(got[i].score > 0.5 * got[i].base_score for i in held)
    assert scoring.score_documents(docs.limit(0), held_out).count() == 0
    assert scoring.score_documents(docs, F.lit(True)).count() == len(texts)


def test_a_passage_is_learnt_from_two_documents(documents, prose):
    # The share keeps every word out of the tree, as if the corpus were very large.
    passage = prose(90, 77)
    texts = [f"{prose(40, i)} {passage}" for i in (1, 2, 3)] + [prose(130, i) for i in range(10, 40)] + [None, "a " * 50, "b"]
    texts += [f"{passage} {prose(40, i)}" for i in (50, 51)]  # a first phrase that recurs
    docs = documents(*texts)
    scores = scoring.score_documents(docs, F.col("doc_id").isin(0, 10), share=0.02)
    got = {r.doc_id: r for r in scores.collect()}

    words = [scoring.tokens(t) for t in texts]
    trained = [i for i in range(len(texts)) if i not in (0, 10)]
    counts = Counter(w for i in trained for w in words[i])
    total, floor = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    cut = []
    for text in words:
        starts, context, run = scoring.phrases([text])
        cut.append(list(zip(starts.tolist(), [*starts[1:].tolist(), len(text)], context.tolist(), run.tolist())))
    after, runs, highest = Counter(), {}, {}
    for i in trained:
        after.update(c for _, _, c, _ in cut[i])
        for start, end, c, r in cut[i]:
            runs.setdefault(c, Counter())[r] += 1
            highest[r] = math.log10(0.75) + (end - start) * (math.log10(0.02 * total + 1) - floor)
    for i, text in enumerate(words):
        expected = 0.0
        for start, end, context, run in cut[i]:
            following = runs.get(context, Counter())
            gain = sum(k * (math.log10(k / after[context]) - highest[r]) for r, k in following.items())
            recalled = math.log10(0.25 * following[run] / after[context]) if following[run] > 1 else -math.inf
            if following and gain > len(following) * math.log10(after[context]) and recalled > highest.get(run, 0.0):
                expected += recalled
            else:
                expected += math.log10(0.75) + sum(math.log10(counts[w] + 1) - floor for w in text[start:end])
        assert math.isclose(got[i].score, expected, rel_tol=1e-6), i  # phrases are kept in single precision
    assert got[0].score > 0.7 * got[0].base_score and got[10].score < got[10].base_score


def test_phrases_that_never_recur_are_not_stored(documents, prose, monkeypatch):
    tables = {}

    def noted(rows, label):
        tables[label] = stored(rows, label)
        return tables[label]

    monkeypatch.setattr(scoring, "stored", noted)
    texts = [prose(300, i) for i in range(40)]
    assert scoring.score_documents(documents(*texts), F.lit(False)).count() == len(texts)
    n_phrases = sum(len(scoring.phrases([scoring.tokens(t)])[0]) for t in texts)
    assert len(texts) <= tables["phrases"].count() < n_phrases / 10


def test_scores_without_training_texts(documents, prose):
    got = scoring.score_documents(documents(prose(60, 1), prose(60, 1), None), F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in got] == [(0, 0, 0.0)] * 3


def test_phrases_are_cut_alike_in_any_text(prose):
    passage = scoring.tokens(prose(200, 5))[:-1]
    texts = [passage, [*scoring.tokens(prose(31, 6))[:-1], *passage], [b""], [b"a"] * 50]
    starts, context, run = scoring.phrases(texts)
    seen = dict(zip(starts.tolist(), zip(context.tolist(), run.tolist())))
    assert {0, 200, 431, 432} <= set(seen)
    inner = [s for s in seen if 8 <= s < 170]
    assert len(inner) > 8 and all(seen[s] == seen[s + 231] for s in inner)


def test_next_word_probabilities_add_up_to_one():
    words = [b"", b"a", b"b", b"c"]
    tree = scoring.SuffixTree(words, np.array([40, 60, 60, 40]), 200, 4)
    tree.grow(np.array([1 << 32 | 2, 2 << 32 | 1, 2 << 32 | 3]), np.array([55, 20, 30]))
    assert tree.kept[0][1] == 55
    after_a = 10 ** np.array([tree.log10(np.array([1, w]))[1] for w in range(4)])
    unseen = 10 ** tree.log10(np.array([1, -1]))[1] / (200 + 4 + 1)
    assert math.isclose(after_a.sum() + unseen, 1)


def test_quality_measures(documents, prose):
    clean, junk = prose(200, 3), "buy this now " * 60
    texts = [None, "", "a b c a b c", "x\nx\n \nx ", clean, junk, clean + "\n" + "\n".join([prose(30, 9)] * 8), "é# $漢 " * 3]
    got = {r.doc_id: r for r in quality.measure_documents(documents(*texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert [i for i, r in got.items() if r.kept] == [4]
    kept = quality.keep_readable(documents(*texts))
    assert [r.doc_id for r in kept.collect()] == [4] and kept.columns == documents("x").columns


def test_near_duplicates(documents, prose):
    base = prose(300, 1)
    edited = [" ".join(w if j != 20 + 13 * i else "edited" for j, w in enumerate(base.split())) for i in range(12)]
    shared = prose(60, 8)
    others = [f"{prose(240, 50 + i)} {shared}" for i in range(20)]
    docs = documents(base, *edited, *others, base.upper(), base, None, "", "short text", "short text", (3, edited[2], "a"), (None, base, "a"))
    got = neardup.classify(docs).select("doc_id", "class_id").collect()
    classes = Counter(r.class_id for r in got)
    assert classes[0] == 17 and all(classes[i] == 1 for i in range(13, 33))
    assert classes[35] == 2 and classes[37] == 2
    kept = neardup.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(13, 33), 35, 37] and kept.columns == docs.columns
    assert neardup.classify(docs.limit(0)).count() == 0


def test_near_duplicates_among_pages_of_one_template(documents, prose):
    # The template makes all pages almost similar; two at a time share a sentence more.
    template = prose(400, 2)
    pages = [f"{template} {prose(12, 5000 + i // 2)} {prose(46, 6000 + i)}" for i in range(300)]
    got = {r.doc_id: r.class_id for r in neardup.classify(documents(*pages)).collect()}
    assert got == {i: i - i % 2 for i in range(300)}


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(201, 1201, dtype=np.uint64)
    agree = []
    for i in range(20):
        x, y = neardup.signatures([(neardup._mix(s + np.uint64(5000 * i)) >> np.uint64(32), np.ones(1000)) for s in (a, b)])
        agree.append(np.mean(x == y))
    assert abs(np.mean(agree) - 800 / 1200) < 0.03


def test_leaks(documents, spark, prose):
    items = [(i, prose(12 + 5 * i, 200 + i)) for i in range(8)] + [(8, "too short"), (9, None), (3, prose(27, 203))]
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    words = items[7][1].split()
    half, most = " ".join(words[: len(words) // 2]), " ".join(words[: len(words) - 4])
    long = prose(30_000, 4)
    docs = documents(f"{long} {items[2][1].upper()}, {long}", f"{long} {half}", f"x {most} y", None, "", items[0][1], items[0][1], long)
    got = {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, bench).collect()}
    assert got == {(0, 2), (2, 7), (5, 0), (6, 0)}
    kept = contamination.drop_leaks(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7] and kept.columns == docs.columns
    assert contamination.find_leaks(docs, bench.limit(0)).count() == contamination.find_leaks(docs.limit(0), bench).count() == 0


def test_toxicity_on_held_out_labels(documents, spark, prose):
    # Made-up insults stand for toxic text; every 20th label is missing.
    texts = [prose(60, i) + (" you gromblat and frunzel gromblat" if i % 5 == 0 else "") for i in range(600)]
    docs = documents(*texts, None, "")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0) if i % 20 else None) for i in range(300)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.train_on_labels(docs, labels)
    got = {r.doc_id: r.toxic for r in toxicity.score_documents(docs, chain, ["junk", "toxic"]).collect()}
    assert all(got[i] == (i % 5 == 0) for i in range(300, 600)) and not got[600] and not got[601]
    assert toxicity.drop_last_category(docs, chain).count() == 602 - sum(got.values())
    unlabelled = toxicity.train_on_labels(docs, labels.limit(0))
    assert toxicity.drop_last_category(docs, unlabelled).count() == 602


def test_licence_notices(documents, prose):
    ordinary = [prose(40, i) + "\n" + prose(15, 1000 + i) for i in range(60)]
    found = {
        "Released under the MIT licence.\n": None, "x\nReleased under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "licensed under the APACHE license, version 2.0": "apache", "All rights reserved.": "reserved",
        "GPLv3 or later": "any", "CC BY-SA 4.0": "any", "Lizenziert unter der MIT-Lizenz": "any", "dedicated under CC0 1.0": "any",
    }
    docs = documents(*ordinary, *found, None, "", "We discussed permission to leave early with the whole team on Monday afternoon")
    got = {r.doc_id: r.family for r in licenses.find_notices(docs, *licenses.train(docs)).collect()}
    expected = {60 + i: family for i, family in enumerate(found.values()) if family}
    # Short notices are found, though the model may leave their family open.
    assert all(got.pop(i) for i, family in expected.items() if family == "any")
    expected = {i: family for i, family in expected.items() if family != "any"}
    assert {i: got.get(i) for i in expected} == expected and set(got) <= {60, *expected}


def test_held_out_rule():
    assert crc32(b"1") % 7 == 2
