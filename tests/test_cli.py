"""The command line lists every job that takes (spark, tables_dir)."""

from leadflow import jobs
from leadflow.__main__ import job_names, main


def test_list_names_every_job(capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"funnel_reach", "refresh_dashboard", "clean_leads", "open_lead_aging"} <= set(listed)
    assert all(callable(getattr(jobs, name)) for name in listed)
