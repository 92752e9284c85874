"""Summaries, CSV loading and rule gaps of the case table, on small tables built here."""

import json
from datetime import datetime
from catprism.plans import cleaning, pipeline


def test_rule_gaps_suggest_the_group_of_the_same_spelling(spark, tmp_path):
    cases = [("Riña", "x"), ("riña", "y"), ("RINA ", None), ("otra", "x"), (None, "x")]
    rules = [("circumstance", "Riña", "G1"), ("marital_status", "x", "M1"), ("marital_status", "Ý", "M2"), ("marital_status", "Y", "M3")]
    spark.createDataFrame(cases, "circumstance string, marital_status string").write.parquet(str(tmp_path / "homicide_cases.parquet"))
    spark.createDataFrame(rules, "column_name string, raw_label string, group_label string").write.parquet(str(tmp_path / "recode_rules.parquet"))
    got = {(r[0], r[1]): tuple(r[2:]) for r in cleaning.recode_rule_gaps(spark, str(tmp_path)).collect()}
    assert got == {
        ("circumstance", "riña"): (1, 0.25, "G1"), ("circumstance", "RINA "): (1, 0.25, "G1"),
        ("circumstance", "otra"): (1, 0.25, None), ("marital_status", "y"): (1, 0.25, None),
    }


def test_exploratory_report_holds_every_section(spark, root):
    lines = pipeline.explore_cases(spark, f"{root}/odd").collect()
    sections = {}
    for r in lines:
        sections.setdefault(r["section"], []).append(json.loads(r["line"]))
    assert len(sections) == 15
    assert len(sections["column_profile"]) == 36
    assert {"column_name", "nulls"} <= set(sections["null_counts"][0])
