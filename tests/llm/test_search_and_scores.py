"""Code search against brute force; secrets against plain patterns; the trained scorers on held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from schoolpulse.llm import code_search, language, likelihood, quality, secrets, toxicity

from .rows import LABELS, ODD, documents, prose


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(1)
    centres = [draw.getrandbits(64) - (1 << 63) for _ in range(5)]
    codes = []
    for k in range(500):
        code = draw.choice(centres) if k % 5 else draw.getrandbits(64) - (1 << 63)
        for _ in range(draw.randrange(9)):
            code ^= 1 << draw.randrange(62)
        codes.append((k, code))
    codes += [(600 + k, codes[0][1]) for k in range(30)] + [(700, None)]
    rows = spark.createDataFrame(codes, "id long, code long")
    found = code_search.nearest_codes(rows, rows.where("id % 20 = 0"), k=10).collect()
    apart = lambda a, b: bin((a ^ b) & ((1 << 64) - 1)).count("1")
    for query, code in codes:
        if query % 20 == 0 and code is not None:
            best = sorted((apart(code, other), i) for i, other in codes if other is not None)[:10]
            assert sorted((r.rank, r.distance, r.id) for r in found if r.query_id == query) == [
                (n + 1, d, i) for n, (d, i) in enumerate(best)]
    assert all(r.query_id != 700 for r in found)
    assert code_search.nearest_codes(rows.limit(0), rows).count() == 0
    assert code_search.nearest_codes(rows.limit(3), rows.limit(1)).count() == 3


def test_secrets(spark):
    # All credentials here are made up for the test.
    shared, own = "ghp_0123456789abcdefABCDEF", "ghp_fedcba9876543210FEDCBA"
    texts = ['Password: "hunter2hunter2" and token=short', "AKIA" + "A1" * 8, "id " + "0f" * 20, f"x {own}",
             *[f"copy {shared}"] * 4, *ODD]
    docs = documents(spark, texts, sources=[f"owner{k}" for k in range(len(texts))])
    found = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    assert (found[0].n_assign, found[1].n_access, found[2].n_hex) == (1, 1, 1)
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:25").hexdigest()
    assert found[3].spans == "vendor:2:28" and all(found[k].spans == "" for k in range(4, 8))  # many owners: an example
    assert all(found[k].base_sha256 == hashlib.sha256(b"").hexdigest() for k in (8, 9, 10))
    assert len(found) == len(texts) and secrets.secret_report(documents(spark, [])).count() == 0


def insult(draw: random.Random) -> str:
    # A made-up word stands for an insult, sometimes with a character put into it.
    word = "grobnak"
    at = draw.randrange(1, len(word))
    return word[:at] + draw.choice(["", "", "*", "."]) + word[at:]


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(2)
    texts, labels = [], []
    for k in range(800):
        toxic = k % 4 == 0
        words = prose(k, 40).split()
        if toxic:
            words.insert(draw.randrange(40), insult(draw))
        texts.append(" ".join(words))
        labels.append((k, 1, int(toxic)))
    docs = documents(spark, [*texts, *ODD])
    rows = toxicity.score_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 800]
    assert len(rows) == 800 + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95


def test_insults_in_disguise_are_like_their_landmark():
    # Made-up words stand for insults.
    known = toxicity.Landmarks(["grobnak", "velmitor"])
    plain, *disguised, other, none = known.features(
        ["so grobnak it", "so g.r*o.bnak it", "GROBNAKS!", "so g r o b n a k it", "x" * 5000 + " grobnak", "fine words", ""])
    assert plain[0] > 0.1 and all(row[0] > 0.02 and row[1] == 0 for row in disguised)
    assert not other[:2].any() and not none.any()


def test_toxicity_is_ahead_of_word_lookup_and_behind_it_in_no_language(spark, tiny_dir):
    root = os.path.join(os.path.dirname(tiny_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    truth = {r.doc_id: (r.lang, r.toxic, set(re.findall(r"\w+", r.text.lower())))
             for r in docs.join(labels, "doc_id").where("text is not null and toxic is not null").collect()}
    rows = toxicity.score_toxicity(docs, labels).where("held_out").collect()
    held = {r.doc_id: r.predicted for r in rows if r.doc_id in truth}
    learned = [row for i, row in truth.items() if zlib.crc32(str(i).encode()) % 4 != 2]
    seen = {toxic: Counter(w for _, t, words in learned if t == toxic for w in words) for toxic in (0, 1)}
    listed = {w for w, _ in Counter({w: n for w, n in seen[1].items() if not seen[0][w]}).most_common(10)}
    scored, looked_up = Counter(), Counter()
    for i, predicted in held.items():
        lang, toxic, words = truth[i]
        scored[lang] += predicted == toxic
        looked_up[lang] += bool(words & listed) == toxic
    assert all(scored[lang] >= looked_up[lang] for lang in scored)
    assert scored.total() > looked_up.total() + 0.02 * len(held)


def test_toxicity_of_empty_tables_repeated_rows_and_null_ids(spark):
    labels = spark.createDataFrame([(k, 1, k % 2) for k in range(6)], LABELS)
    assert toxicity.score_toxicity(documents(spark, []), labels).count() == 0
    docs = documents(spark, ["calm words", "you grobnak"] * 3)
    odd = docs.union(docs).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")).select(docs.columns))
    rows = toxicity.score_toxicity(odd, labels).collect()
    assert len(rows) == 13 and [r.held_out for r in rows if r.doc_id is None] == [False]


def test_toxicity_with_one_class_or_no_labels(spark):
    docs = documents(spark, ODD)
    for labels in ([], [(k, 1, 0) for k in range(8)]):
        rows = toxicity.score_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()
        assert len(rows) == len(ODD) and not any(r.predicted for r in rows)


def test_quality_on_held_out_rows(spark):
    good = [prose(k, 120 + k % 200) + "." for k in range(300)]
    bad = [" ".join(["BUY $$$ now!!!", "click | here", "99%"] * (10 + k % 30)) for k in range(300)]
    docs = documents(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(k, int(k < 300), 0) for k in range(600)] + [(3, None, None)], LABELS)
    rows = quality.score_quality(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(rows) == 600 + len(ODD) and np.mean([r.predicted == (r.doc_id < 300) for r in held]) > 0.95
    assert quality.score_quality(documents(spark, []), labels.limit(0)).count() == 0


def test_attention_gradients():
    draw = np.random.default_rng(0)
    model = quality.AttentionScorer(np.zeros(quality.FEATURES), np.ones(quality.FEATURES))
    x, starts, label = draw.normal(size=(9, quality.FEATURES)), np.array([0, 4, 5]), np.array([1.0, 0, 1])

    def loss() -> float:
        score = model.forward(x, starts)["score"]
        return -np.mean(np.log(np.where(label == 1, score, 1 - score)))

    for name, found in model.gradients(x, starts, label, np.ones(3)).items():
        flat = model.w[name].reshape(-1)
        kept, flat[0] = flat[0], flat[0] + 1e-6
        up = loss()
        flat[0] = kept - 1e-6
        assert abs((up - loss()) / 2e-6 - found.reshape(-1)[0]) < 1e-6
        flat[0] = kept


def test_likelihood_prefers_the_order_of_the_corpus(spark):
    steps = "one two three four five six seven eight".split()
    texts = [" ".join(steps[(k + i) % 8] for i in range(4000)) for k in range(200)]
    mixed = steps * 10
    random.Random(4).shuffle(mixed)
    rows = likelihood.score_likelihood(documents(spark, [*texts, " ".join(mixed), *ODD])).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 201 + len(ODD)
    assert found[0].mean_log_likelihood > found[200].mean_log_likelihood + 1
    assert found[201].log_likelihood == 0 and found[201].mean_log_likelihood is None
    assert all(r.log_likelihood <= 0 for r in rows)
    assert likelihood.score_likelihood(documents(spark, [])).count() == 0


def test_likelihood_tells_words_of_a_class_apart(spark):
    common = " ".join(f"word{k}" for k in range(likelihood.COMMON)) + " "
    texts = [common * 50, "oftenes " * 40, "seldomes", "oftenes"]
    found = {r.doc_id: r.log_likelihood for r in likelihood.score_likelihood(documents(spark, texts)).collect()}
    assert abs(found[3] - found[2] - np.log(41)) < 1e-4  # same class, same gap: only the counts differ


def test_likelihood_learns_from_every_gap():
    gaps = [k for turn in range(likelihood.ROUNDS) for k in range(100)[likelihood.gaps_of(turn)]]
    assert sorted(gaps) == list(range(100))


def test_languages(spark):
    english = "the cat sat on the mat and looked at the old house with the green door".split()
    german = "die katze sitzt auf der matte und schaut das alte haus mit der grünen tür an".split()
    draw = random.Random(5)
    texts = [" ".join(draw.choices(german if k % 2 else english, k=30)) for k in range(200)]
    declared = [("de" if k % 2 else "en") if k % 10 else None for k in range(200)]
    declared[7] = "en"  # a wrong claim
    hosts = [f"site.{'de' if k % 2 else 'com'}" for k in range(200)]
    docs = documents(spark, [*texts, *ODD], [*declared, *[None] * len(ODD)], [*hosts, *[None] * len(ODD)])
    rows = docs.selectExpr("doc_id AS key", "text", "lang AS declared", "source AS host")
    found = {r.key: r.language for r in language.identify_languages(rows).collect()}
    assert all(found[k] == ("de" if k % 2 else "en") for k in range(200))
    assert {found[200 + k] for k in range(3)} == {language.UNKNOWN}
    left = language.drop_unidentified(docs)
    assert left.columns == docs.columns and left.where("doc_id < 200").count() == 200
    assert language.drop_unidentified(documents(spark, [])).count() == 0


def test_rare_languages_are_known(spark):
    english = "the cat sat on the mat and looked at the old house with the green door".split()
    greek = "η γάτα κάθεται στο χαλί και κοιτάζει το παλιό σπίτι με την πράσινη πόρτα".split()
    draw = random.Random(8)
    texts = [" ".join(draw.choices(greek if k < 6 else english, k=30)) for k in range(1000)]
    docs = documents(spark, texts, ["el" if k < 6 else "en" for k in range(1000)])
    rows = docs.selectExpr("doc_id AS key", "text", "lang AS declared", "source AS host")
    found = {r.key: r.language for r in language.identify_languages(rows).collect()}
    assert all(found[k] == ("el" if k < 6 else "en") for k in range(1000))


def test_texts_stay_if_no_language_is_declared(spark):
    docs = documents(spark, [prose(1, 40), prose(2, 40), "", None], [None] * 4)
    assert {r.doc_id for r in language.drop_unidentified(docs).collect()} == {0, 1}


def test_page_evidence(spark):
    # A made-up page.
    page = (1, "https://Example.org:80/a", "<html lang='de-AT'><script>x()</script><p>Guten&nbsp;Tag</p></html>")
    row = language.page_evidence(spark.createDataFrame([page], "page_id long, url string, html string")).first()
    assert (row.declared, row.host, row.text.split()) == ("de-AT", "example.org", ["Guten", "Tag"])


def test_patterns_cover_plain_assignments():
    for name in ("password", "API_KEY", "apikey", "Secret"):
        assert [s["kind_no"] for s in secrets.candidates(f"{name} = abcdefgh1")] == [0]
    assert not re.search("[a-z]", "AKIA") and not secrets.candidates("AKIA" + "A" * 11)
