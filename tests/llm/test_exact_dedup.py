"""Tests for the cuckoo filter, the digest index and exact deduplication."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinery.llm import exact_dedup
from affinery.llm.cuckoo import MIN_BUCKETS, CuckooFilter, ResizableCuckooFilter
from affinery.llm.exact_dedup import DigestIndex, exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_text
from tests.support import to_sorted_tuples, rows

KEYS = np.random.default_rng(1).choice(2**60, 200_000, replace=False)


def empty_live_keys():
    return ResizableCuckooFilter(np.zeros(0, np.uint16), np.zeros(0, np.int64))


@pytest.fixture(params=["SHA-256", "colliding"])
def either_digest(request, monkeypatch):
    """Run a test with SHA-256 and with a 16-value digest that forces hash collisions."""
    if request.param == "colliding":
        original_digest = exact_dedup._digest
        monkeypatch.setattr(
            exact_dedup, "_digest", lambda text: F.left(original_digest(text), F.lit(1))
        )


def test_cuckoo_filter_membership_false_positive_rate_and_overflow():
    cuckoo_filter = CuckooFilter.empty(2**12)
    assert cuckoo_filter.add(KEYS[:15_000])
    assert cuckoo_filter.contains(KEYS[:15_000]).all()
    assert cuckoo_filter.contains(KEYS[15_000:]).mean() < 3e-4
    assert not cuckoo_filter.add(KEYS[15_000:17_000])


def test_filter_resizes_on_overflow_and_delete_preserves_other_keys():
    resizable = empty_live_keys()
    hits = resizable.insert(np.concatenate([KEYS[:5], KEYS, KEYS[-5:]]))
    assert {*KEYS[:5], *KEYS[-5:]} < set(hits) and len(hits) < 100
    assert len(resizable.filter.buckets) > MIN_BUCKETS
    assert (
        np.count_nonzero(resizable.filter.buckets) == len(resizable.keys) == len(KEYS)
    )

    resizable.delete(np.append(KEYS[::2], np.arange(100_000)))
    assert resizable.filter.contains(KEYS[1::2]).all()
    assert resizable.filter.contains(KEYS[::2]).mean() < 3e-4
    resizable.delete(KEYS)
    assert not resizable.filter.buckets.any()


def test_duplicate_groups_match_python_reference(spark, either_join):
    whitespace_variants = [
        "a b",
        "a  b",
        "a\t\r\nb",
        " a b",
        "\na b",
        "a b ",
        "A b",
        "a b",
    ]
    long_texts = [
        generate_text(1, 100_000),
        generate_text(1, 100_000).replace(" ", "\n "),
        generate_text(1, 100_000) + ".",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *whitespace_variants,
        *long_texts,
        *(generate_text(i if i % 3 else 0, 9) for i in range(3000)),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    assert rows(exact_duplicates(make_docs_df(spark, texts))) == to_sorted_tuples(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_docs_df(spark, [(4, "a"), (4, "a"), (None, "a"), (4, "b"), (None, "c")])
    assert rows(exact_duplicates(docs).drop("text_sha256")) == to_sorted_tuples(
        [(4, 4, 3, True)] * 2
        + [(None, 4, 3, False), (4, 4, 1, True), (None, None, 1, True)]
    )


def test_digest_index_tracks_inserts_and_deletes(spark, tmp_path, either_digest):
    def make_docs(id_offset, numbers):
        return make_docs_df(
            spark, [(id_offset + number, f"text {number}") for number in numbers]
        )

    index, _ = DigestIndex.empty(spark, n_shards=3).insert(make_docs(0, range(40)))
    saved = index.save(str(tmp_path / "index"))
    after_delete = saved.delete(make_docs(0, [*range(0, 40, 2), 77]))
    assert rows(after_delete.lookup(make_docs(100, range(44)))) == to_sorted_tuples(
        (100 + n, n, 1) if n % 2 and n < 40 else (100 + n, None, 0) for n in range(44)
    )

    _, insert_result = after_delete.insert(make_docs(200, [0, 1, 50]))
    assert rows(insert_result.drop("text_sha256")) == [
        (200, 200, 1, True),
        (201, 1, 2, False),
        (250, 250, 1, True),
    ]
    reloaded = DigestIndex.load(spark, str(tmp_path / "index"))
    assert rows(reloaded.lookup(make_docs(100, [0]))) == [(100, 0, 1)]
