from __future__ import annotations

from itertools import count

import pytest

from platemart.catalog import discover_queries
from platemart.cli import main
from tests.support import listings_csv, write_files
from tests.worked_example import EXAMPLE_LISTINGS


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [("manifest", "size_bytes"), ("validate", "true"), ("ingest", "loaded")],
)
def test_staging_commands_print_expected_output(
    spark, tmp_path, capsys, command, shown
):
    stage = write_files(
        tmp_path / "stage", {"listings.csv": listings_csv(EXAMPLE_LISTINGS)}
    )
    output_args = [str(tmp_path / "output")] if command == "ingest" else []
    main([command, stage, *output_args, "--rows", "100"])
    assert shown in capsys.readouterr().out
