"""Toxicity and quality models where labels meet no document."""

from __future__ import annotations

import pytest

from growthlens.llm import quality, toxicity


@pytest.mark.parametrize("fit,score", [(toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)])
def test_labels_without_documents(spark, no_docs, odd_docs, fit, score):
    labels = spark.createDataFrame([(100, 1), (101, 0)], "doc_id long, label int")
    model = fit(no_docs, labels)
    assert score(no_docs, model).isEmpty()
    with pytest.raises(Exception, match="no document with a label"):
        score(odd_docs, model).collect()
