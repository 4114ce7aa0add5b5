"""Questions in SQL to the star tables of a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart import schemas
from starmart.plans.warehouse import Warehouse

RELEASE_YEARS_PLAYED = """
SELECT s.year, p.level, count(DISTINCT p.songplay_id) AS plays, count(DISTINCT p.user_id) AS listeners
FROM songplays p JOIN songs s ON p.song_id = s.song_id
GROUP BY s.year, p.level
"""


def ask(wh: Warehouse, question: str) -> DataFrame:
    """Answer a SQL query over songplays, users, songs, artists and time.

    The names stand for the stored tables in a session of the question's own,
    so they clash with nothing in the caller's. Only queries are accepted;
    statements that would change a table are errors.
    """
    session = wh.spark.newSession()
    for name in schemas.STAR_TABLES:
        session.table(wh.table(name)).createOrReplaceTempView(name)
    return session.sql(f"SELECT * FROM (\n{question.strip().rstrip(';')}\n)")
