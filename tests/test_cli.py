"""Tests for the command-line interface."""

import pytest

from gamekin.cli import all_jobs, main
from tests.support import rows_of


def test_prints_result_without_output_path(spark, worked, capsys):
    main(["distinct_tags", worked])
    assert "Racing" in capsys.readouterr().out


@pytest.mark.parametrize("job", all_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert all_jobs()[job].__doc__.split()[0] in capsys.readouterr().out
