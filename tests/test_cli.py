"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import contextlib
import io

from bistroflow.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_every_job():
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        main(["--list"])
    listed = buffer.getvalue().split()
    assert listed == list(job_names())
    assert {"rule_campaign", "build_profiles", "stream_offers", "campaign_summary"} <= set(listed)


def test_writes_a_job_result(spark, scratch):
    out = f"{scratch}/summary"
    main(["campaign_summary", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["campaign_id", "attempted", "sent", "logged", "failed", "messages"]
    assert written.count() > 0
