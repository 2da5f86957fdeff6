"""Tests for cross-entropy difference scoring against leave-one-out reference models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from affinery.llm import lm_scoring
from affinery.llm.lm_scoring import Smoothing, cross_entropy_difference
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    spaced_words,
)


def ngrams(text, order):
    """Return the n-grams ending at each token, for n from 1 to `order`."""
    tokens = ["<start>", *spaced_words(text), "<end>"]
    return [
        [(n, tuple(tokens[max(end - n, 0) : end])) for n in range(1, order + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def loss(text, corpus, n_target_tokens, vocab_size, smoothing):
    corpus_ngrams = [
        ngram
        for doc in corpus
        for token_ngrams in ngrams(doc, smoothing.order)
        for ngram in token_ngrams
    ]
    counts = Counter(corpus_ngrams)
    context_counts = Counter((n, words[:-1]) for n, words in corpus_ngrams)
    scale = n_target_tokens / max(context_counts[1, ()], 1)
    token_losses = []
    alpha = smoothing.pseudo_count
    mu = smoothing.prior_weight
    for unigram, *higher_order_ngrams in ngrams(text, smoothing.order):
        p = (scale * counts[unigram] + alpha) / (n_target_tokens + alpha * vocab_size)
        for n, words in higher_order_ngrams:
            p = (scale * counts[n, words] + mu * p) / (
                scale * context_counts[n, words[:-1]] + mu
            )
        token_losses.append(-math.log2(p))
    return sum(token_losses) / len(token_losses)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_reference(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i % 25, 40) for i in range(30)),
        "la " * 500,
        "La la",
    ]
    smoothing = Smoothing(order, pseudo_count=0.5, prior_weight=2.0)
    in_target = F.col("doc_id") % 3 == 0
    result = collect_by_doc_id(
        cross_entropy_difference(make_docs_df(spark, texts), in_target, smoothing)
    )
    vocab_size = len({word for text in texts for word in spaced_words(text)}) + 1
    for doc_id, text in enumerate(texts):
        other_docs = {i: doc for i, doc in enumerate(texts) if i != doc_id}
        target_docs = [doc for i, doc in other_docs.items() if i % 3 == 0]
        n_target_tokens = sum(len(spaced_words(doc)) + 1 for doc in target_docs)
        corpora = target_docs, other_docs.values()
        losses = [
            loss(text, corpus, n_target_tokens, vocab_size, smoothing)
            for corpus in corpora
        ]
        assert result[doc_id][3:] == pytest.approx([*losses, losses[0] - losses[1]])
        assert result[doc_id].n_tokens == len(spaced_words(text)) + 1


def test_unlabelled_target_domain_documents_score_lowest(spark):
    texts = [
        generate_text(i, 100_000 if i == 50 else 150, "aa" if i < 60 else "bb")
        for i in range(150)
    ]
    result = collect_by_doc_id(
        cross_entropy_difference(make_docs_df(spark, texts), F.col("doc_id") < 30)
    )
    assert max(result[i].score for i in range(60)) < min(
        result[i].score for i in range(60, 150)
    )


def test_all_rows_score_zero_when_target_is_empty(spark):
    docs = make_docs_df(spark, [(1, "a b"), (1, "a b"), (None, "b c"), (2, None)])
    scored = cross_entropy_difference(docs, F.lit(None).cast("boolean")).collect()
    assert Counter(row.doc_id for row in scored) == {1: 2, None: 1, 2: 1}
    assert {row.score for row in scored} == {0}
