"""Test the command-line interface."""

from __future__ import annotations

import pytest

from afterclinic.catalog import QUERIES
from afterclinic.cli import main
from tests.extracts import ONE_PROVIDER, write_extracts


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


@pytest.mark.usefixtures("spark")
def test_publish_prints_newly_published_months(tiny, tmp_path, capsys):
    path_args = ["--source", tiny, "--output", str(tmp_path)]
    main(["publish", "2024-02", *path_args])
    main(["publish", "2024-01", "2024-03", *path_args])
    assert (
        capsys.readouterr().out == "Published: 2024-02\nPublished: 2024-01, 2024-03\n"
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", [["check"], ["run", "monthly_report_run"]])
def test_invalid_extracts_print_error_and_exit_nonzero(tmp_path, capsys, command):
    source = write_extracts(tmp_path, providers=ONE_PROVIDER["providers"] * 2)
    assert main([*command, "--source", source]) == 1
    assert "providers repeats 1 value(s) of its key prov_id" in capsys.readouterr().err
