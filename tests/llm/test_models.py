"""Language codes, the factorisation machine and sharding: laws, and accuracy on rows held out."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablewright.llm import factorisation, language, sharding
from tests.llm import brute

# Invented words of three made-up languages.
TONGUES = {"aa": ["mata", "kilo", "pana", "tiki", "sala"], "bb": ["schrund", "gelft", "brokt", "wurz"], "cc": ["čelaž", "ždrin", "pešt", "vrač"]}


def sentences(n, seed):
    rng = random.Random(seed)
    return [(" ".join(rng.choices(TONGUES[lang], k=rng.randint(2, 12))), lang) for lang in rng.choices(list(TONGUES), k=n)]


def test_languages_of_held_out_rows(spark):
    learnt = [*sentences(300, 1), (None, "aa"), ("no language", None)]
    model = language.learn_languages(spark.createDataFrame(learnt, "text string, lang string"))
    held_out = sentences(200, 2)
    rows = [(i, t) for i, (t, _) in enumerate(held_out)] + [(1000, None), (1001, ""), (1002, "12 !?"), (1003, "12 !?")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, (_, lang) in enumerate(held_out)]) > 0.98
    assert {got[i].lang_pred for i in range(1000, 1004)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_neighbours_do_not_change_a_text():
    texts = ["a.", "", "mata", "é", "b", "", "Die tz.", "kilo pana"]
    weights = np.random.default_rng(1).normal(size=(1, language.BUCKETS)).astype(np.float32)
    model = language.LanguageCodes(["aa", "bb"], language.codewords(2), weights, np.ones(1), np.ones(1))
    together = model.margins(*language.bt.flat(pa.array(texts)))
    alone = [model.margins(*language.bt.flat(pa.array([t]))) for t in texts]
    assert np.allclose(together, np.concatenate(alone))


def test_wrong_bits_are_corrected():
    for n in (2, 4, 5, 12):
        code = language.codewords(n)
        distance = (code.shape[1] - code @ code.T) / 2 + np.eye(n) * code.shape[1]
        model = language.LanguageCodes([str(i) for i in range(n)], code, np.zeros(0), np.ones(code.shape[1]), np.ones(code.shape[1]))
        wrong = int((distance.min() - 1) // 2)
        margins = code.astype(float).copy()
        margins[:, :wrong] *= -1
        assert model.decode(margins)[0].tolist() == list(range(n))


def test_without_languages(spark):
    model = language.learn_languages(spark.createDataFrame([("x", None)], "text string, lang string"))
    assert language.identify(spark.createDataFrame([(1, "x")], "doc_id int, text string"), model).first().lang_pred == "und"


def test_machine_sums_all_pairs():
    rng = np.random.default_rng(1)
    machine = factorisation.FactorisationMachine(rng.normal(0, 0.3, (20, 5)))
    x = factorisation.Inputs(np.array([0, 3, 7]), np.array([1, 4, 9, 0, 2, 3, 19]), rng.normal(size=7))
    for row in range(2):
        part = range(x.lead[row], x.lead[row + 1])
        raw = sum(machine.table[x.column[i], 0] * x.value[i] for i in part)
        raw += sum(machine.table[x.column[i], 1:] @ machine.table[x.column[j], 1:] * x.value[i] * x.value[j] for i in part for j in part if i < j)
        assert np.isclose(machine.score(x)[row], 1 / (1 + np.exp(-raw)))


def test_quality_of_held_out_rows(spark):
    rng = random.Random(3)

    def rows(n):
        good = [(t, 1, len(t)) for t, _ in sentences(n, rng.random())]
        return good + [("| ".join(rng.choices(TONGUES["aa"], k=9)).upper(), 0, None) for _ in range(n // 2)]

    schema = "text string, label int, size long"
    machine = factorisation.learn_quality(spark.createDataFrame([*rows(300), (None, 1, 0), ("x", None, 1)], schema), "label", ("size",))
    held_out = rows(100)
    docs = spark.createDataFrame([(i, t, s) for i, (t, _, s) in enumerate(held_out)] + [(999, None, None)], "doc_id long, text string, size long")
    score = {r.doc_id: r.score for r in factorisation.score_quality(docs, machine, ("size",)).collect()}
    assert np.mean([(score[i] >= 0.5) == label for i, (_, label, _) in enumerate(held_out)]) > 0.97
    assert 0 <= score[999] <= 1
    untaught = factorisation.learn_quality(spark.createDataFrame([], schema), "label")
    assert factorisation.score_quality(docs, untaught).first().score == 0.5


def test_labels_in_a_table_of_their_own(spark):
    rows = [(i, t, int(lang == "aa"), len(t)) for i, (t, lang) in enumerate(dict(sentences(80, 8)).items())]
    docs = spark.createDataFrame([*rows, (7, "another text under a known id", None, 3), (None, "no id", None, 1)], "doc_id long, text string, label int, size int")
    together = factorisation.learn_quality(docs.where("label is not null or doc_id = 7").withColumn("label", F.coalesce("label", F.lit(rows[7][2]))), "label", ("size",))
    labels = docs.where("label is not null").select("doc_id", F.col("label").alias("good"))
    apart = factorisation.learn_quality(docs, "good", ("size",), labels=labels)
    assert np.array_equal(together.table, apart.table) and apart.table.any()


def test_copies_of_a_text_teach_nothing_new(spark):
    rows = [(t, lang, int(lang == "aa")) for t, lang in dict(sentences(60, 6)).items()]
    once, often = (spark.createDataFrame(x, "text string, lang string, label int") for x in (rows, rows + rows[:1] * 50))
    one, other = (factorisation.learn_quality(x, "label").table for x in (once, often))
    assert np.array_equal(one, other)
    one, other = (language.learn_languages(x).weights for x in (once, often))
    assert np.array_equal(one, other)


def test_copies_leave_room_for_other_texts(spark):
    rows = [(t, lang, int(lang == "aa")) for t, lang in dict(sentences(120, 6)).items()]
    once, often = (spark.createDataFrame(x, "text string, lang string, label int") for x in (rows, rows + rows[:1] * 2000))
    one, other = (factorisation.learn_quality(x, "label", most=60).table for x in (once, often))
    assert np.array_equal(one, other) and one.any()
    one, other = (language.learn_languages(x, per_language=20).weights for x in (once, often))
    assert np.array_equal(one, other) and one.any()


def test_differencing_balances_better_than_its_largest_gap():
    rng = random.Random(5)
    for n in (0, 1, 3, 50, 400):
        sizes = [rng.randint(1, 1000) for _ in range(n)]
        shard = sharding.differencing(sizes, 4)
        loads = [sum(s for s, at in zip(sizes, shard) if at == k) for k in range(4)]
        assert sum(loads) == sum(sizes) and all(0 <= k < 4 for k in shard)
        if n >= 50:
            assert max(loads) - min(loads) <= 20
    assert sharding.differencing([8, 7, 6, 5, 4], 2).count(0) in (2, 3)


def test_shards_keep_equal_texts_together(spark):
    texts = brute.made_up_texts(150, 4)
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "twice", 0), (None, "twice", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    out = sharding.balanced_shards(docs, 4).collect()
    assert len(out) == len(rows)
    places, loads = {}, [0] * 4
    for r in out:
        text = (texts[r.doc_id] or "") if r.doc_id is not None else "twice"
        assert r.size == len(text.encode()) + 1 and r.text_crc32 == zlib.crc32(text.encode())
        assert places.setdefault(text, r.shard) == r.shard
        loads[r.shard] += r.size
    for shard in range(4):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert max(loads) - min(loads) < 0.02 * sum(loads)
    assert sharding.balanced_shards(docs.limit(0), 4).count() == 0


def test_inputs_of_empty_texts():
    x = factorisation.inputs(pa.array([None, "", "a b a"]), np.zeros((3, 0)))
    assert np.diff(x.lead).tolist() == [9, 9, 11]
