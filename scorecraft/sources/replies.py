"""Stored API replies (JSON text) flattened with ``from_json``.

Malformed text parses to null instead of failing the job, so a bad reply
drops out or falls back exactly where the job says it should.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCH_SCHEMA = T.StructType([
    T.StructField("artists", T.StructType([
        T.StructField("items", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
            T.StructField("popularity", T.IntegerType()),
        ]))),
    ])),
])

TRACKS_SCHEMA = T.StructType([
    T.StructField("tracks", T.ArrayType(T.StructType([T.StructField("popularity", T.DoubleType())]))),
])

_PERMISSIVE = {"mode": "PERMISSIVE"}


def first_search_hit(search_json: Column) -> Column:
    """First item under artists.items, or null when the reply has none or does not parse."""
    parsed = F.from_json(search_json, SEARCH_SCHEMA, _PERMISSIVE)
    return F.get(parsed["artists"]["items"], 0)


def mean_track_popularity(tracks_json: Column, fallback: float = 0.0) -> Column:
    """Mean popularity over the tracks array; ``fallback`` for a null, broken,
    error or empty reply."""
    tracks = F.from_json(tracks_json, TRACKS_SCHEMA, _PERMISSIVE)["tracks"]
    pops = F.filter(F.transform(tracks, lambda t: t["popularity"]), lambda p: p.isNotNull())
    total = F.aggregate(pops, F.lit(0.0), lambda acc, p: acc + p)
    return F.coalesce(F.when(F.size(pops) > 0, total / F.size(pops)), F.lit(float(fallback)))
