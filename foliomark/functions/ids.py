"""Deterministic row ids that are stable across task retries and reloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def stable_id(*columns: Column | str) -> Column:
    """Return a UUID-formatted hash of ``columns``. JSON encoding distinguishes ("a", "bc") from ("ab", "c")."""
    digest = F.sha2(F.to_json(F.struct(*columns), _JSON_OPTIONS), 256)
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
