"""The command line with nothing but a settings file."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from tablepulse.__main__ import main
from tablepulse.operators.health import table_health
from tests.conftest import close

SETTINGS = """[input_file]
src_type = {kind}
src_file_path = {path}
primary_key = {key}

[output_dir]
output_path = {out}

[log_dir]
log_path = 100%\\unused
"""


def settings_file(folder: str, text: str) -> str:
    path = f"{folder}/settings.ini"
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


@pytest.fixture()
def bars(spark, tmp_out) -> str:
    path = f"{tmp_out}/bars 100%"
    spark.createDataFrame([(1, "a", 2.0), (2, "a", 2.0), (3, None, float("nan"))], "id int, name string, price double").write.orc(path)
    return path


def test_a_run_leaves_nothing_but_its_folder(spark, tmp_out, bars):
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = sorted(os.listdir(checkpoints))
    assert main([settings_file(tmp_out, SETTINGS.format(kind="orc", path=bars, key="id", out=f"{tmp_out}/runs"))]) == 0
    assert sorted(os.listdir(checkpoints)) == before
    assert not os.path.exists(f"{tmp_out}/runs/_staging") or not os.listdir(f"{tmp_out}/runs/_staging")


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (("src_type = orc", ""), "src_type"),
        (("primary_key = id", ""), "primary_key"),
        (("[output_dir]", "[elsewhere]"), "output_path"),
        (("src_type = orc", "src_type = xls"), "xls"),
        (("src_type = orc", "src_type = database"), "url"),
        (("primary_key = id", "primary_key = id, nonsense"), "nonsense"),
        (("[input_file]", "no section"), "settings file"),
    ],
)
def test_unusable_settings_are_named(spark, tmp_out, bars, capsys, change, complaint):
    text = SETTINGS.format(kind="orc", path=bars, key="id", out=f"{tmp_out}/runs").replace(*change)
    assert main([settings_file(tmp_out, text)]) == 2
    assert complaint in capsys.readouterr().err
    assert not os.path.exists(f"{tmp_out}/runs")


def test_exit_status_of_the_process(tmp_out):
    run = subprocess.run([sys.executable, "-m", "tablepulse", f"{tmp_out}/absent.ini"], capture_output=True, text=True, timeout=100)
    assert run.returncode == 2 and "absent.ini" in run.stderr


def test_a_source_that_is_not_there_fails_the_run(spark, tmp_out, capsys):
    assert main([settings_file(tmp_out, SETTINGS.format(kind="parquet", path=f"{tmp_out}/absent", key="", out=f"{tmp_out}/runs"))]) == 1
