"""The health check started from a settings file, for scheduled runs.

```ini
[input_file]
src_type = parquet              ; csv, json, orc, parquet or database
src_file_path = s3a://bucket/trades/
primary_key = trade_id, venue   ; blank: no key

[output_dir]
output_path = s3a://bucket/health

[database]                      ; for src_type database, instead of a path
url = jdbc:postgresql://host/db
table = trades
user = profiler
driver = org.postgresql.Driver
password_variable = DB_PASSWORD ; the environment variable that holds it
```

Other sections and settings are ignored.
"""

from __future__ import annotations

import configparser
import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tablepulse.plans.job import RunSummary, profile_job
from tablepulse.sources.readers import normalize_format


class SettingsError(ValueError):
    """A setting is missing or cannot be used."""


@dataclass(frozen=True)
class Settings:
    """What one run reads, by which key, and where its run folder goes."""

    source_type: str
    path: str | None
    key: str
    output: str
    database: dict[str, str] = field(default_factory=dict, repr=False)


def read_settings(path: str) -> Settings:
    """Settings of a file; :class:`SettingsError` names what is missing or unknown."""
    # Values are taken as written: a percent sign in a path is no placeholder.
    parser = configparser.ConfigParser(interpolation=None, inline_comment_prefixes=(" ;", "\t;"))
    try:
        with open(path, encoding="utf-8-sig") as file:
            parser.read_file(file)
    except (OSError, configparser.Error) as error:
        raise SettingsError(f"cannot read the settings file: {error}") from error

    def setting(section: str, name: str, blank: bool = False) -> str:
        value = parser.get(section, name, fallback=None)
        if value is None or not (blank or value.strip()):
            raise SettingsError(f"setting {name!r} of section [{section}] is missing in {path}")
        return value.strip()

    try:
        kind = normalize_format(setting("input_file", "src_type"))
    except SettingsError:
        raise
    except ValueError as error:
        raise SettingsError(str(error)) from error
    database = {}
    if kind == "database":
        database = {name: setting("database", name) for name in ("url", "table")}
        database |= {name: value for name in ("user", "driver") if (value := parser.get("database", name, fallback="").strip())}
        variable = parser.get("database", "password_variable", fallback="").strip()
        if variable:
            if variable not in os.environ:
                raise SettingsError(f"environment variable {variable} is not set")
            database["password"] = os.environ[variable]
    source = None if kind == "database" else setting("input_file", "src_file_path")
    return Settings(kind, source, setting("input_file", "primary_key", blank=True), setting("output_dir", "output_path"), database)


def run_settings(spark: SparkSession, settings: Settings) -> RunSummary:
    """One health check as the settings say, in a new run folder below their output path."""
    return profile_job(spark, settings.source_type, settings.path, settings.output, key=settings.key, **settings.database)
