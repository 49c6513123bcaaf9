"""Each operator against a brute-force version or an exact round trip, on small made-up rows.

The rows hold nulls, empty texts, equal rows, ties and columns named like results.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import (
    fingerprints, html, language, mixing, near_duplicates, pieces, quality, repeats, urls,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, lang string, score string"


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "sun", "el"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 80)
    near = base.split()
    near[40] = "changed"
    shared = prose(99, 60)
    return [base, base, " ".join(near), None, "", "  \n\t ", prose(2, 40) + " " + shared, shared + " " + prose(3, 30),
            "one two", "é" * 70, prose(4, 300), "x y\nx y\nx y\n" * 12]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], ["en", None][i % 2], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_quality_counts_match_brute_force(docs, texts):
    found = by_id(quality.rule_ledger(docs))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        covered = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"], row["word_chars"]) == (
            len(words), len(covered), len(lines) - len(set(lines)), sum(map(len, words)))


def test_quality_ablation_counts_single_rejections(docs):
    ledger = quality.rule_ledger(docs)
    rows = ledger.collect()
    for r in quality.ablation(ledger).collect():
        bit = 1 << quality.RULE_NAMES.index(r["rule"])
        assert r["failing"] == sum(bool(x["failures"] & bit) for x in rows)
        assert r["only_this_rule"] == sum(x["failures"] == bit for x in rows)


def test_abusive_terms_are_learned_from_labels(spark):
    # "zorgl..." is a made-up insult.
    rows = [(i, prose(i, 40) + (f" zorgl{'abcde'[i % 5]}!" if i % 4 == 0 else "")) for i in range(80)] + [(80, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(None, 1), (61, None), (80, 0)], "doc_id bigint, toxic int")
    terms = quality.learn_abusive_terms(docs, labels)
    assert terms == ["zorg"]
    found = by_id(quality.rule_ledger(docs, terms=terms))
    assert all(found[i]["n_abusive"] == (i % 4 == 0) for i in range(80)) and found[80]["n_abusive"] == 0
    assert quality.learn_abusive_terms(docs, labels.limit(0)) == []


def test_clean_texts_of_any_subject_and_script_pass(spark):
    farm = prose(8, 300) + " the pig ate garbage and stupid trash"
    # Made-up text without spaces between words, and made-up abuse.
    han = " ".join("".join(random.Random(i).choices("\u5929\u5730\u4eba\u5c71\u6c34\u706b\u6728\u91d1\u571f\u65e5", k=30)) + "\u3002" for i in range(30))
    abuse, novel = prose(9, 30) + " you idiot", prose(10, 400) + " an idiot"
    long_words = " ".join("x" * 20 + str(i) for i in range(40))
    docs = spark.createDataFrame(list(enumerate([farm, han, novel, abuse, long_words])), "doc_id bigint, text string")
    failed = {i: [n for k, n in enumerate(quality.RULE_NAMES) if r["failures"] >> k & 1] for i, r in by_id(quality.rule_ledger(docs)).items()}
    assert failed == {0: [], 1: [], 2: [], 3: ["abusive_words"], 4: ["word_length"]}


def test_url_rules_longest_wins(spark):
    listed = ["http://A.example.org/es/1", "https://example.org/en/12?x", "http://org/", "http://notorg/a", None, "no url",
              "http://shop.com/fr/#a", "http://shop.com", "x://b.c.com/de/"]
    rules = spark.createDataFrame(list(urls.DEFAULT_RULES), "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(listed * 2)], "doc_id bigint, url string, extra string")
    found = by_id(urls.judge_urls(pages, rules, blocks=4))
    assert [found[i]["rule"] for i in range(9)] == [
        "example.org/es/", "example.org/en/1", "org/", None, None, None, "com/fr/", None, "com/de/"]
    assert [found[i]["verdict"] for i in range(9)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
    assert found[0]["host"] == "a.example.org" and found[5]["host"] == "" and len(found) == 18


def test_listed_urls_are_blocked_in_every_spelling(spark):
    same = ["http://www.Shop.net/a/?b=2&a=1", "https://shop.net:443/a?a=1&utm_source=x&b=2#top", "http://shop.net:80/a?b=2&a=1&ref=y"]
    other = ["http://shop.net/a", "http://shop.net/A?a=1&b=2", "http://m.shop.net/a?a=1&b=2", "shop.net/a?a=1&b=2", None, "", "http://org/x"]
    # So many addresses fill a filter of one block: all of its hits must still be checked.
    many = [f"http://site{i}.net/{i}" for i in range(400)]
    unwanted = spark.createDataFrame([(u,) for u in [same[0], "http://org/x", None, "no url", *many[:300]]], "url string")
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    asked = same + other + many
    pages = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(asked)], "doc_id bigint, url string, verdict string, host int")
    for listed in (rules, rules.limit(0)):
        found = by_id(urls.judge_urls(pages, listed, blocks=1, unwanted=unwanted))
        blocked = {i for i, r in found.items() if r["verdict"] == "block"}
        last = len(same + other)
        assert blocked - {last - 1} == {0, 1, 2, *range(last, last + 300)} and len(found) == len(asked)
        assert (last - 1 in blocked) == (listed is not rules)


def test_copied_pages_keep_the_first(spark):
    pages = spark.createDataFrame([(3, "c", "x"), (1, "a", "x"), (2, "b", "y"), (4, "d", None), (5, "e", None), (6, "f", ""), (7, "g", "")],
                                  "page_id bigint, url string, html string")
    assert [r["url"] for r in urls.copied_pages(pages).collect()] == ["c"]


def test_fingerprints_edit_with_the_next_document(docs, texts):
    found = by_id(fingerprints.edited_fingerprints(docs, chunks=3))
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[1]["fingerprint"] and found[2]["near_next"] > 0.8


def test_fingerprint_sketches_merge(spark):
    a, b = prose(5, 2000), prose(6, 1000)
    row = spark.range(1).select(fingerprints.sketch(F.lit(a)).alias("a"), fingerprints.sketch(F.lit(a + " " + b)).alias("c"),
                                fingerprints.sketch(F.lit(b)).alias("b")).select(
        fingerprints.containment(F.col("a"), F.col("c")).alias("inside"), fingerprints.distinct_shingles(F.col("c")).alias("n"),
        fingerprints.resemblance(fingerprints.merged(F.col("a"), F.col("b")), F.col("c")).alias("whole")).first()
    assert row["inside"] > 0.8 and 2100 < row["n"] < 3900 and row["whole"] > 0.95


def test_near_duplicates_group_copies_and_edits(docs):
    found = by_id(near_duplicates.near_duplicates(docs))
    classes = {i: r["class_id"] for i, r in found.items()}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[3] == classes[4] == 3
    assert all(classes[i] == i for i in range(5, 12))
    assert sorted(r["doc_id"] for r in near_duplicates.keep_first(docs).collect()) == [0, 3, 5, 6, 7, 8, 9, 10, 11]


def test_near_duplicates_among_many_versions_of_a_text(spark):
    base, texts = prose(50, 200).split(), []
    for i in range(300):
        rng, edited = random.Random(i), list(base)
        for k in rng.sample(range(200), 4):
            edited[k] = rng.choice(base)
        texts.append(" ".join(edited))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    shingler = near_duplicates.Shingler(near_duplicates.word_rarity(docs))
    held = [shingler.shingles(t) for t in texts]
    known = np.unique(np.concatenate([h for h, _ in held]))
    weight, first = np.zeros((len(texts), len(known))), np.arange(len(texts))
    for row, (hashes, weights) in zip(weight, held):
        row[np.searchsorted(known, hashes)] = weights
    for j in range(len(texts)):
        shared = np.minimum(weight[:j], weight[j]).sum(axis=1)
        for i in np.flatnonzero(shared >= near_duplicates.SIMILARITY * (weight[:j].sum(axis=1) + weight[j].sum() - shared)):
            low, high = sorted((first[i], first[j]))
            first[first == high] = low
    # Few of the many pairs are similar enough.
    assert 250 < len(set(first.tolist())) < 295
    assert {i: r["class_id"] for i, r in by_id(near_duplicates.near_duplicates(docs)).items()} == dict(enumerate(first.tolist()))


def versions(count: int) -> list[str]:
    """Made-up texts that differ from one another in a few words."""
    base, texts = prose(50, 200).split(), []
    for i in range(count):
        rng, edited = random.Random(i), list(base)
        for k in rng.sample(range(200), 2):
            edited[k] = rng.choice(base)
        texts.append(" ".join(edited))
    return texts


def test_a_crowd_of_versions_is_joined_up_without_its_pairs(spark):
    texts = versions(700)
    docs = spark.createDataFrame([(f"{i:04}", f"{i:04}", t) for i, t in enumerate(texts)], "node string, component string, text string")
    rarity = spark.sparkContext.broadcast(near_duplicates.word_rarity(docs))
    filed = near_duplicates.file_by_shingles(docs, rarity, 0.8)
    links = near_duplicates.crowd_links(filed, docs, rarity, 0.8).collect()
    # Two blocks meet in three tasks, each of which gives fewer links than it has texts.
    assert 600 < len(links) < 2 * len(texts)
    assert near_duplicates.similar_candidates(filed, 0.8).count() < near_duplicates.SMALL_MEETING * len(texts)
    shingler = near_duplicates.Shingler(rarity.value)
    assert all(shingler.similarity(texts[int(a)], texts[int(b)]) >= 0.8 for a, b in links)


def test_repeats_match_brute_force(docs, texts):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {j for k, s in enumerate(strings) if s in seen for j in range(k, k + 50)}
        seen.update(strings)
        assert bytes(found[i]["kept"]) == bytes(b for j, b in enumerate(data) if j not in gone)
        assert found[i]["n_removed"] == len(gone)
        assert found[i]["n_spans"] == sum(j - 1 not in gone for j in gone)


def test_sorting_passages_takes_little_memory():
    text = prose(5, repeats.SORTED_BYTES // 20).encode()
    passages = [text[i * 37 % (len(text) - 70):][:70] for i in range(repeats.SORTED_BYTES // 70)]
    tracemalloc.start()
    repeats.earlier_strings(passages, np.arange(len(passages)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 64 << 20


def test_a_common_line_in_new_surroundings_is_spread(spark):
    line = "this line of forty bytes is everywhere.."
    texts = [f"{prose(2 * i, 12)} {line} {prose(2 * i + 1, 12)}" for i in range(200)]
    texts += [t[5:] for t in texts[:20]]
    docs = (spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(3)
            .select("id", F.xxhash64("text").alias("mark"), "text"))
    largest = lambda rows: rows.groupBy("anchor").agg(F.count_distinct("passage").alias("n")).agg(F.max("n")).first()[0]
    assert largest(repeats.filed_passages(docs, 50)) <= 50 < largest(repeats.filed_passages(docs))
    covered = lambda rows: {(r["id"], i) for r in rows.collect() for i in range(r["first"], r["last"] + 1)}
    seen, gone = set(), set()
    for k, text in enumerate(texts):
        strings = [text[i:i + 50] for i in range(len(text) - 49)]
        gone |= {(k, i + j) for i, s in enumerate(strings) if s in seen for j in range(50)}
        seen |= set(strings)
    assert covered(repeats.repeated_runs(docs, 50)) == covered(repeats.repeated_runs(docs)) == gone


def test_anchors_cover_every_string_once(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 100)
    _, first, last = repeats.anchors(b"abcd" * 200 + prose(7, 100).encode())
    starts = [s for a, b in zip(first, last) for s in range(a, b + 1)]
    assert starts == list(range(len(b"abcd" * 200 + prose(7, 100).encode()) - 49))


def test_mix_meets_targets_and_is_repeatable(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None]), "en", "x") for i in range(1500)]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).collect()
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), ["doc_id"]).collect()
    assert {r["doc_id"]: r["taken"] for r in found} == {r["doc_id"]: r["taken"] for r in again}
    sources = {r[0]: r[2] for r in rows}
    for name in {"a", "b", "c", None}:
        own = [r for r in found if sources[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    assert sum({sources[r["doc_id"]]: r["target"] for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))


def test_at_most_two_units_stay_open_among_equal_sizes():
    totals = np.column_stack([np.ones(50), np.append(3.0, np.zeros(49))])
    settled = mixing.settle(np.full(50, 0.3), totals, np.random.default_rng(1), False)
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert np.allclose(settled @ totals, np.full(50, 0.3) @ totals)


def test_html_keeps_the_article():
    page = ("<body><nav><a href=a>Home</a></nav><article><h1>A &amp; B</h1><p>Some\n words <b>here</b> go on and on.</p>"
            "<div class='ad'>Buy this</div><script>x = '<p>'</script><p>More words of the text follow.</p></article>"
            "<footer>All rights</footer>")
    counts = html.count_kinds(page)
    assert html.main_text(page, html.weights(counts)) == "A & B\n\nSome words here go on and on.\n\nMore words of the text follow."
    assert html.main_text(None, html.weights(counts)) == html.main_text("", html.weights({})) == ""


def test_html_keeps_articles_in_marked_elements_and_around_adverts():
    head, body = "<p>" + prose(5, 20) + "</p>", "<p>" + prose(6, 60) + "</p>"
    menu = "<nav><ul>" + "<li><a>go on</a></li>" * 9 + "</ul></nav>"
    weight = html.weights(html.count_kinds(f"<body>{menu}<article>{head}{body}</article>{menu}</body>"))
    whole = prose(5, 20) + "\n\n" + prose(6, 60)
    advert = f"<aside><div>{prose(7, 50)}</div></aside>"
    for page in (f'<div class="content has-sidebar">{menu}<article>{head}{body}</article></div>',
                 f"<form>{menu}<article>{head}{body}</article></form>",
                 f'<div class="no-menu">{menu}{head}{body}</div>',
                 f"<article>{head}{advert}{body}</article>"):
        assert html.main_text(f"<body>{page}</body>", weight) == whole


def test_language_of_held_out_and_mixed_texts(spark):
    # Two made-up languages with their own syllables.
    def say(parts, seed, n=60):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "lo", "mi"], ["schu", "bern", "ze"]
    rows = [(i, say([one, two][i % 2], i), "s", ["aa", "bb"][i % 2], "x") for i in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert model.mixture(say(one, 100))[:2] == ("aa", 1.0) and model.mixture(say(two, 101))[0] == "bb"
    name, share, found = model.mixture(say(one, 102, 60) + " " + say(two, 103, 30))
    assert name == "aa" and set(found) == {"aa", "bb"} and abs(share - 2 / 3) < 0.05
    assert model.mixture(None)[0] == model.mixture("12 !?")[0] == language.UNKNOWN


@pytest.fixture(scope="module")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_rare_languages_are_learned_whole(spark):
    rows = [(prose(i, 12), "aa") for i in range(3000)] + [(f"\u03b1\u03b2\u03b3 \u03b4\u03b5\u03b6{'\u03b7' * i}", "bb") for i in range(4)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), texts=30)
    assert model.languages == ["aa", "bb"]
    assert model.mixture("\u03b4\u03b5\u03b6\u03b7\u03b7\u03b7 \u03b1\u03b2\u03b3")[0] == "bb"


def test_pieces_are_distinct_and_decode(docs, texts, tokenizers):
    vocabulary = pieces.Vocabulary(pieces.vocabulary_file())
    found = by_id(pieces.encode_samples(docs, vocabulary, k=3))
    for i, text in enumerate(texts):
        samples = [tuple(s) for s in found[i]["samples"]]
        assert len(set(samples)) == len(samples) and found[i]["restored"]
        assert all(vocabulary.decode(list(s)) == (text or "") for s in samples)


def test_lattices_are_built_together_and_hold_every_segmentation(texts, tokenizers, monkeypatch):
    vocabulary = pieces.Vocabulary(pieces.vocabulary_file())
    texts = texts + ["\u65e5\u672c \U0001f600\U0001f600 x\0\u2581y", "***** 12345"]
    built, build = [], pieces.Lattices._build
    monkeypatch.setattr(pieces.Lattices, "_build", lambda self, units: (built.append(len(units)), build(self, units)))
    lattices = pieces.Lattices(vocabulary)
    together = pieces.draw_segmentations(lattices, texts, range(len(texts)), 3)
    assert built == [len(lattices)]

    def whole(unit: str) -> float:
        """The sum over all segmentations, from the last letter to the first."""
        sums = [1.0]
        for i in range(len(unit) - 1, -1, -1):
            parts = {n: vocabulary.pieces.get(unit[i:i + n]) for n in range(1, len(unit) - i + 1)}
            spelled = 0 if parts[1] else np.exp(vocabulary.byte_log * len(unit[i].encode())) * sums[-1]
            sums.append(spelled + sum(np.exp(p[1]) * sums[-n] for n, p in parts.items() if p))
        return sums[-1]

    short = [u for u in lattices if len(u) < 20]
    assert [lattices.whole[lattices[u]] for u in short] == pytest.approx([np.log(whole(u)) for u in short])
    # A text's samples don't depend on the texts beside it.
    for i, text in enumerate(texts):
        alone = pieces.draw_segmentations(pieces.Lattices(vocabulary), [text], [i], 3)[0]
        assert [s.tolist() for s in alone[0]] == [s.tolist() for s in together[i][0]] and alone[1:] == together[i][1:]


ARTICLE_WORDS = " ".join(["plain"] * 20)


@pytest.fixture(scope="module")
def page_weights():
    """Weights from made-up pages that have nothing but paragraphs in their articles."""
    page = f"<body><div><a>home</a></div><article><h1>title</h1><p>{ARTICLE_WORDS}</p><p>{ARTICLE_WORDS}</p></article><div><a>more</a></div></body>"
    return html.weights({k: 50 * n for k, n in html.count_kinds(page).items()})


@pytest.mark.parametrize("body,want", [
    (f"<article><p>{ARTICLE_WORDS}</p><ul>" + "<li>item</li>" * 12 + "</ul></article>", [ARTICLE_WORDS, *["item"] * 12]),
    (f"<article><p>{ARTICLE_WORDS}</p><table><tr><td>a</td><td>b</td></tr></table><p>end</p></article>", [ARTICLE_WORDS, "a", "b", "end"]),
    (f"<header><p>site name</p></header><article><header><h1>title</h1></header><p>{ARTICLE_WORDS}</p></article>", ["title", ARTICLE_WORDS]),
])
def test_articles_keep_all_their_parts(page_weights, body, want):
    assert html.main_text(f"<html><body>{body}</body></html>", page_weights) == "\n\n".join(want)


@pytest.mark.parametrize("text", ["½", "²³ ①", "12 _ !", ""])
def test_texts_without_letters_have_no_language(text):
    model = language.LanguageModel(["en"], np.array([1]), np.zeros((1, 1)), np.full(1, -5.0))
    assert model.mixture(text)[0] == language.UNKNOWN
    assert model.mixture(text + " a")[0] == "en"


def test_cutting_repeats_leaves_no_passages_on_disk(spark):
    # Made-up texts that share a long passage.
    docs = spark.createDataFrame([(i, f"{i} " + "one passage that every text of this test holds " * 3) for i in range(20)],
                                 "doc_id bigint, text string")
    stored = lambda: set(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n"))
    before = stored()
    cut = repeats.remove_repeats(docs)
    assert not [f for f in stored() - before if "/shuffle_" in f]
    assert cut.where("n_removed > 0").count() == 19
