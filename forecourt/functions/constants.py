"""Constant expressions for fitted parameters. They need no join, so they also work on streaming DataFrames."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, lit

_KEYS_PER_BUCKET = 8


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal of the given type.

    The value is sent to the JVM as one JSON string, whereas ``lit`` makes a Py4J call per element.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def map_lookup(
    lookup_key: Column, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Look up a string column in ``mapping``, returning null for missing keys.

    Spark map lookups are linear scans, so the mapping is bucketed into small maps by the key's CRC32.
    """
    buckets = [{} for _ in range(len(mapping) // _KEYS_PER_BUCKET + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return constant(buckets, f"array<map<string, {value_type}>>")[
        crc32(lookup_key.cast("binary")) % len(buckets)
    ][lookup_key]
