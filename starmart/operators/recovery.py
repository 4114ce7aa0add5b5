"""Plays and raw lines that a strict load passes over, and what can be made of them."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import unmatched_song_events


def caseless_form(text: str) -> str:
    """The form that two texts share if they are a canonical caseless match; white space at the ends is dropped."""
    decomposed = unicodedata.normalize("NFD", text.strip())
    return unicodedata.normalize("NFD", decomposed.casefold())


def _with_forms(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add each column's caseless form as ``<column>_form``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{f"{c}_form": batch[c].map(caseless_form) for c in columns})

    return rows.mapInPandas(add, schema + "".join(f", {c}_form string" for c in columns))


def recover_song_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The catalog song behind unmatched plays that differ only in case, accents' encoding or length.

    Of the songs alike in title and artist the one nearest in duration is
    chosen; ties, and plays without a length, take the smallest song_id, then
    the shortest duration.
    """
    unmatched = _with_forms(unmatched_song_events(events, songs).where("song is not null and artist is not null").withColumn("seconds", F.col("seconds").cast("bigint")), ["song", "artist"])
    named = songs.where("song_id is not null and duration is not null and title is not null and artist_name is not null")
    catalog = _with_forms(named.select("title", "artist_name").distinct(), ["title", "artist_name"]).join(named.select("title", "artist_name", "song_id", "duration").distinct(), ["title", "artist_name"])
    catalog = catalog.select(F.col("title_form").alias("song_form"), F.col("artist_name_form").alias("artist_form"), "song_id", "duration")
    apart = F.coalesce(F.abs(F.col("duration") - F.col("seconds")), F.lit(0.0)).alias("apart")
    nearest = F.min(F.struct(apart, "song_id", "duration")).alias("chosen")
    found = unmatched.join(catalog, ["song_form", "artist_form"]).groupBy("song", "artist", "seconds", "events").agg(nearest)
    return found.select("song", "artist", F.col("seconds").cast("decimal(18,0)").alias("seconds"), "events", "chosen.song_id", "chosen.duration")


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def whole_objects(line: str) -> list[str]:
    """The JSON objects that make up a line, as text; none if anything else stands in it."""
    decoder, found, at = json.JSONDecoder(parse_constant=_no_number), [], 0
    line = line.strip(" \t\n\x0b\x0c\r")
    while at < len(line):
        if line[at] != "{":
            return []
        try:
            _, end = decoder.raw_decode(line, at)
        except (ValueError, RecursionError):
            return []
        found.append(line[at:end])
        at = end + len(line[end:]) - len(line[end:].lstrip(" \t\n\x0b\x0c\r"))
    return found


def split_objects(lines: DataFrame) -> DataFrame:
    """Lines (file_path, line_no, line) that consist of whole JSON objects: one row per object, with its place from 1."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["file_path", "line_no"]].assign(objects=batch["line"].map(whole_objects))

    found = lines.select("file_path", "line_no", "line").mapInPandas(split, "file_path string, line_no bigint, objects array<string>")
    return found.select("file_path", "line_no", F.posexplode("objects").alias("object_no", "line")).withColumn("object_no", F.col("object_no") + 1)
