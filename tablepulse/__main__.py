"""``python -m tablepulse SETTINGS``: run the health check that a settings file describes.

Prints one JSON line with the run folder and the seven health figures.  The exit
status is 0 after a complete run, 2 if a setting is missing or names an unknown
source type or key column, and 1 if the run itself fails.
"""

from __future__ import annotations

import argparse
import json
import sys
import traceback
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablepulse.plans.settings import SettingsError, read_settings, run_settings


def main(arguments: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablepulse", description="Measure a table's health as a settings file describes.")
    parser.add_argument("settings", help="settings file with the sections input_file and output_dir")
    path = parser.parse_args(arguments).settings
    try:
        settings = read_settings(path)
    except SettingsError as error:
        print(f"tablepulse: {error}", file=sys.stderr)
        return 2
    running = SparkSession.getActiveSession()
    spark = running or SparkSession.builder.appName("tablepulse").getOrCreate()
    try:
        summary = run_settings(spark, settings)
        print(json.dumps({"run_folder": summary.folder} | summary.health.first().asDict()))
        return 0
    except ValueError as error:
        print(f"tablepulse: {error}", file=sys.stderr)
        return 2
    except Exception:
        traceback.print_exc()
        return 1
    finally:
        if running is None:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
