"""The exploratory report and the cleaning chain count the labels of a table once, and many correlations stay one plain aggregation."""

import pytest

from catprism.operators import counts
from catprism.plans import pipeline
from catprism.plans.cleaning import recode_rules
from catprism.plans.profiling import case_table


def test_labels_are_counted_once_for_all_reports(spark, root, monkeypatch):
    cases, calls, count = case_table(spark, f"{root}/sf0.001"), [], counts.label_counts
    monkeypatch.setattr(counts, "label_counts", lambda df, cols=None: calls.append(cols) or count(df, cols))
    labels = pipeline.case_labels(cases)
    report = pipeline.explore(cases, labels)
    _, diagnostics = pipeline.preprocess(cases, recode_rules(spark, f"{root}/sf0.001"), labels)
    assert len(calls) == 1
    kept = [c for c in calls[0] if c in pipeline.cleaning.drop_columns(cases, pipeline.C.REDUNDANT_COLUMNS).columns]
    for found, expected in (
        (report["value_counts"], counts.value_counts(cases, calls[0])),
        (report["group_shares"], counts.group_shares(cases, ["sex", "circumstance"])),
        (diagnostics["value_counts_after_drop"], counts.value_counts(cases, kept)),
    ):
        assert sorted(found.collect()) == sorted(expected.collect())
