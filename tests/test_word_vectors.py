"""Mean word vectors of documents against a loop, with words in one block and in several."""

from collections import Counter

import numpy as np
import pytest

from tablewright.operators.word_vectors import mean_vectors, number_words


@pytest.mark.parametrize("block", [3, 250_000])
def test_means(spark, block):
    texts = ["a b a", "b\tc  d\n", None, "", "  ", "unknown z", "e e e e a", "A a b", "a b a"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, words int").repartition(3)
    numbers = {r.word: r.number for r in number_words(docs, "text").collect()}
    counts = Counter(w for t in texts for w in (t or "").split())
    assert sorted(numbers, key=numbers.get) == sorted(counts, key=lambda w: (-counts[w], w))
    vectors = {w: [float(n), n * n / 7] for w, n in numbers.items() if w not in ("unknown", "z")}
    words = spark.createDataFrame([(w, numbers[w], v) for w, v in vectors.items()], "word string, number long, vector array<float>")
    out = mean_vectors(docs, words, "doc_id", "text", block)
    got = {r.doc_id: (r.words, r.vector) for r in out.collect()}
    known = {i: [w for w in (t or "").split() if w in vectors] for i, t in enumerate(texts)}
    assert got.keys() == {i for i, w in known.items() if w}
    assert all(n == len(known[i]) and np.allclose(v, np.mean([vectors[w] for w in known[i]], axis=0), atol=1e-6) for i, (n, v) in got.items())
    assert block < 10 or "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
