"""CSV round trips and the shape of the physical plans."""

import tempfile

import pytest
from pyspark.sql import functions as F

from catprism.operators import association, counts


def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df):
    return plan_of(df).count("FileScan")


@pytest.fixture(scope="module")
def wide(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wide.parquet"
    cols = {f"c{i}": F.concat(F.lit(f"l{i}_"), (F.col("id") % (i + 2)).cast("string")) for i in range(12)}
    spark.range(200).select("id", *[v.alias(k) for k, v in cols.items()]).write.parquet(path)
    return spark.read.parquet(path)


def test_pair_kernel_reads_the_table_once_without_python(wide):
    names = [c for c in wide.columns if c != "id"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    cells = association.pair_counts(wide, pairs, with_total=True)
    assert scans(cells) == 1
    v = association.cramers_v_matrix(wide, names, drop_constant=False)
    text = plan_of(v)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_value_counts_prunes_columns_at_the_scan(wide):
    plan = plan_of(counts.value_counts(wide, ["c3"]))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "c3" in schema and "c4" not in schema
