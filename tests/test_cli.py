"""The command line runs a job and writes its result."""

import pytest

from streamtally.__main__ import main
from streamtally.plans import totals
from streamtally.session import new_work_dir


def test_cli_writes_a_job_result(spark, small):
    out = new_work_dir(spark, "cli")
    assert main(["top_products", small, "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in totals.top_products(spark, small).collect())
    assert got == want


def test_cli_rejects_unknown_jobs(small):
    with pytest.raises(SystemExit):
        main(["no_such_job", small])
