"""End-to-end job tests, mostly run through the CLI. All names are synthetic."""

import gzip
import json
import os

import pyarrow.parquet as pq
import pytest

from namesieve import cli
from namesieve.plans.catalog import QUERIES
from tests.helpers import rows, utc, write_table

HEADER = "ent_num,SDN_Name,SDN_Type,Program,Remarks"
TARN_LINE = '1,Tarn Shipping Ltd,Entity,ALPHA,"Seat Talab, Dilsiz; a.k.a. Tarn Lines"'
MIRA_LINE = "2,ZOLKOVA MIRA,individual,BETA,"
INVALID_LINE = "n/a,Nobody,individual,BETA,"
CUSTOMER_LINES = ["C1,lines tarn,,", "C2,Mira Zolkov,1980-02-30,", "C3,Ole Brin,,"]
TARN_ALERT = ("C1", "lines tarn", "1", "TARN SHIPPING LTD", "ALPHA", 100.0)
MIRA_ALERT = ("C2", "Mira Zolkov", "2", "ZOLKOVA MIRA", "BETA", 2200 / 23)


def test_query_accepts_parameters_as_cli_options(spark, odd, tmp_path):
    cli.main(
        [
            "query",
            "entity_table_history",
            f"--data-dir={odd.folder}",
            "--limit=2",
            f"--save-to={tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == 2


@pytest.mark.parametrize(
    ("arguments", "commands"), [([], cli.JOBS), (["query"], QUERIES)]
)
def test_help_lists_all_commands(arguments, commands, capsys):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--help"])
    assert set(commands) <= set(capsys.readouterr().out.split())
