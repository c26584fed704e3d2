"""Vocabularies of algorithms and learned categories, and the samples that exports call complete."""
from clickweave.plans import features


def _slots(row, layout):
    names = layout.names()
    return {names[i]: v for i, v in zip(row["features"].indices.tolist(), row["features"].values.tolist(), strict=True)}


def test_cohort_layout_is_314_wide(spark, sf001):
    chan, _ = features.vocab_maps(spark, sf001)
    assert features.scaled_layout(chan, features.algorithm_map(spark, sf001)).width == 314
