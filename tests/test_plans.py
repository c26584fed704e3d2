"""Physical plans: filters reach the scans, no Python UDFs, no Cartesian products."""

import pytest

from clickweave.plans import features, ingest, profiles, rates, samples


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filters_reach_parquet_scans(spark, sf001):
    plan = _plan(ingest.enriched(spark, sf001))
    assert "GreaterThanOrEqual(hour_key,2024031500), LessThanOrEqual(hour_key,2024031523)" in plan
    assert "EqualTo(month_key,202402)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(rates.click_rate_by_algorithm(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<hour_key")]
    assert schemas and all("strategy_id" not in s and "ts:" not in s for s in schemas)


@pytest.mark.parametrize("job", [samples.label_samples, samples.join_ranker_scores, samples.within_user_auc,
                                 rates.segment_rates, profiles.interest_rows, features.assemble_features,
                                 samples.sample_table])
def test_no_python_udf_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
