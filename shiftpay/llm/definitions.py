"""Reference definitions, in DuckDB's dialect, of the queries that can be expressed in SQL."""

from importlib.resources import files

NEAR_DUPLICATES_SQL = (
    files(__package__).joinpath("near_duplicates.sql").read_text(encoding="utf-8")
)
SUBSTRING_DEDUP_SQL = (
    files(__package__).joinpath("substring_dedup.sql").read_text(encoding="utf-8")
)
