"""Source readers."""

from tablepulse.sources.readers import FORMATS, normalize_format, read_csv, read_jdbc, read_json, read_orc, read_parquet, read_source

__all__ = ["FORMATS", "normalize_format", "read_csv", "read_jdbc", "read_json", "read_orc", "read_parquet", "read_source"]
