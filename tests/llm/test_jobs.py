"""The corpus jobs and the pipeline over small tables: columns, folds, digests, extra columns and empty tables."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from tablewright.llm import queries
from tests.llm import brute

COLUMNS = {
    "quality_verdicts": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "shared_lines_dropped": ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    "near_copy_groups": ["doc_id", "fingerprint", "component_id"],
    "benchmark_hits": ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    "token_round_trip": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "languages": ["doc_id", "held_out", "lang_pred", "score"],
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
    "balanced_byte_shards": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    "piece_counts": ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    "repeated_passages_dropped": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "tokenizers_aligned": ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
    "pages_archived": ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
}
#: Names that operators use for columns of their own.
OTHERS = ["_version", "_doc", "_gone", "_of", "_parts", "_place", "_row", "n_lines"]


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return brute.made_up_texts(60, 21)


@pytest.fixture(scope="module")
def folders(spark, texts, tmp_path_factory):
    """A folder with small tables, and one where they are empty."""
    item = " ".join(brute.benchmark_words(texts[30])[2:16])
    docs = [(i, t, "ab"[i % 2], "web", len(t or "")) for i, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
        "labels": ([(i, i % 2, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int"),
        "pages": ([(i, f"http://made.up/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string"),
    }
    paths = [str(tmp_path_factory.mktemp(name)) for name in ("small", "empty")]
    for path, some in zip(paths, (True, False)):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows if some else [], schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return paths


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, folders, texts, name):
    for path, n in zip(folders, (len(texts), 0)):
        out = getattr(queries, name)(spark, path)
        assert out.columns[: len(COLUMNS[name])] == COLUMNS[name]
        assert len(out.select(COLUMNS[name][0]).distinct().collect()) == out.count() == n


def test_folds_and_digests(spark, folders, texts):
    def rows(name):
        return {r.doc_id: r for r in getattr(queries, name)(spark, folders[0]).collect()}

    crc = [zlib.crc32(str(i).encode()) for i in range(len(texts))]
    assert [r.held_out for _, r in sorted(rows("languages").items())] == [c % 4 == 2 for c in crc]
    assert [r.held_out for _, r in sorted(rows("quality_scores").items())] == [c % 3 == 1 for c in crc]
    assert {i: r.decoded_sha256 for i, r in rows("token_round_trip").items()} == {i: sha(t) for i, t in enumerate(texts)}
    kept = brute.without_shared_lines(dict(enumerate(texts)), 5, 40)
    assert {i: (r.n_lines, r.n_dropped, r.kept_sha256) for i, r in rows("shared_lines_dropped").items()} == {i: (*x[:2], sha(x[2])) for i, x in kept.items()}
    hits = {i: brute.passages(t, [(1, " ".join(brute.benchmark_words(texts[30])[2:16]))]) for i, t in enumerate(texts)}
    assert {i: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in rows("benchmark_hits").items()} == {i: (n, len(x), sha(",".join(x)), n > 0) for i, (_, n, x) in hits.items()}
    assert hits[30][1] >= 14


def test_pipeline(spark, folders):
    out = corpus_pipeline.run(spark, folders[0])
    assert 0 < out.count() < 60 and "tokens" in out.columns
    assert corpus_pipeline.run(spark, folders[1]).count() == 0


def test_other_columns_stay_as_they_are(spark, folders, texts):
    rows = [(i, t, *[f"{c}{i}" for c in OTHERS]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in OTHERS))
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, folders[0])
        assert out.columns == docs.columns, name
        kept = out.collect()
        assert kept and all(r[c] == f"{c}{r.doc_id}" for r in kept for c in OTHERS), name
