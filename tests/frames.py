"""Small stored tables built inside tests."""

import datetime

from curata import schemas

STAMP = datetime.datetime(2024, 1, 1)


def viewers(spark, ids):
    return spark.createDataFrame([(i, 30, "F", "other", "00000", 1, STAMP) for i in ids], schemas.VIEWERS)


def titles(spark, rows):
    """rows: (id, genres) pairs."""
    return spark.createDataFrame([(i, f"Title {i}", None, None, g, STAMP) for i, g in rows], schemas.TITLES)


def interactions(spark, rows):
    """rows: (user_id, item_id, rating) triples; ids follow the row order."""
    return spark.createDataFrame(
        [(n + 1, u, i, "rating" if r is not None else "view", r, None if r is None else float(r), "web", 1000 + n,
          STAMP) for n, (u, i, r) in enumerate(rows)], schemas.INTERACTIONS)


def impressions(spark, rows):
    """rows: (recset_id, user_id, ts, item_ids_json) tuples."""
    return spark.createDataFrame([(rid, u, "web", ts, 0, "baseline", js, STAMP) for rid, u, ts, js in rows],
                                 schemas.REC_IMPRESSIONS)


def engagements(spark, rows):
    """rows: (recset_id, item_id, ts, action_type) tuples."""
    return spark.createDataFrame([(n + 1, rid, 1, item, action, "web", ts, STAMP)
                                  for n, (rid, item, ts, action) in enumerate(rows)], schemas.ENGAGEMENTS)
