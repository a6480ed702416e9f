"""The command-line entry lists every named query with its description."""

from __future__ import annotations

from scorestream.__main__ import available, main


def test_every_query_is_listed_with_a_description(capsys):
    jobs = available()
    assert len(jobs) >= 66
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs)
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)
