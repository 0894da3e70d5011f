"""Dump parsing against a plain-Python reading of the same lines, plus store round trips."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curata import schemas
from curata.plans import seeding
from curata.sources import dump
from curata.sources.store import Store, open_store, table_path

WHOLE = re.compile(r"[+-]?[0-9]+")


def _lines(folder, file):
    t = pq.read_table(table_path(folder, "dump_lines")).to_pylist()
    return sorted((r["line_no"], r["raw"].decode("latin-1").strip()) for r in t if r["file"] == file)


def _genres(folder):
    rows = sorted(pq.read_table(table_path(folder, "genre_lines")).to_pylist(), key=lambda r: r["line_no"])
    names = {}
    for r in rows:
        line = r["line"].strip()
        if line:
            name, gid = line.split("|")
            names[int(gid.strip())] = name.strip()
    return [names[i] for i in range(max(names) + 1)]


def expected_users(folder):
    out = {}
    for line_no, text in _lines(folder, "u.user"):
        p = [x.strip() for x in text.split("|")]
        if not text or len(p) < 5 or not WHOLE.fullmatch(p[0]) or (p[1] and not WHOLE.fullmatch(p[1])):
            continue
        out[int(p[0])] = (int(p[1]) if p[1] else None, p[2] or None, p[3] or None, p[4] or None)
    return out


def expected_items(folder):
    names = _genres(folder)
    out = {}
    for line_no, text in _lines(folder, "u.item"):
        p = text.split("|")
        if not text or len(p) < 5 or not WHOLE.fullmatch(p[0].strip()):
            continue
        g = [names[i] for i, f in enumerate(p[5:]) if i < len(names) and f == "1" and names[i].lower() != "unknown"]
        out[int(p[0].strip())] = (p[1], p[2] or None, p[4] or None, ",".join(g))
    return out


def expected_ratings(folder):
    out = {}
    for line_no, text in _lines(folder, "u.data"):
        p = text.split()
        if not text or len(p) < 4 or not all(WHOLE.fullmatch(x) for x in p[:4]):
            continue
        out[line_no] = tuple(int(x) for x in p[:4])
    return out


def test_users_match_plain_parsing(spark, sf01):
    got = {r["id"]: (r["age"], r["gender"], r["occupation"], r["zip_code"])
           for r in seeding.load_users_job(spark, sf01).collect()}
    assert got == expected_users(sf01)


def test_items_match_plain_parsing(spark, sf01):
    got = {r["id"]: (r["title"], r["release_date"], r["imdb_url"], r["genres"])
           for r in seeding.load_items_job(spark, sf01).collect()}
    assert got == expected_items(sf01)


def test_ratings_match_plain_parsing(spark, sf01):
    got = {r["line_no"]: (r["user_id"], r["item_id"], r["rating"], r["ts"])
           for r in seeding.load_ratings_job(spark, sf01).collect()}
    assert got == expected_ratings(sf01)


def test_genre_dictionary(spark, sf01):
    got = [r["genre"] for r in seeding.load_genres_job(spark, sf01).orderBy("genre_id").collect()]
    assert got == _genres(sf01)


def test_item_loading_case(spark):
    genres = spark.createDataFrame([(1, "unknown|0"), (2, "Action|1"), (3, "Comedy|2")], schemas.GENRE_LINES)
    text = ['1|"Café" Nights|01-Jan-1995||u1|0|1|1', "2|Old title||||0|1|0", "2|New title||||1|0|0|1",
            "3|too short"]
    lines = spark.createDataFrame([(n + 1, "u.item", t.encode("latin-1")) for n, t in enumerate(text)],
                                  schemas.DUMP_LINES)
    parsed = dump.load_items(lines, dump.load_genres(genres))
    got = {r["id"]: tuple(r)[1:] for r in parsed.rows.collect()}
    assert got == {1: ('"Café" Nights', "01-Jan-1995", "u1", "Action,Comedy"), 2: ("New title", None, None, "")}
    flags = {r["line_no"]: r["genres"] for r in dump.decode_genre_flags(lines, dump.load_genres(genres)).collect()}
    assert flags == {1: ["Action", "Comedy"], 2: ["Action"], 3: []}


def test_bad_dictionary_fails(spark):
    gap = spark.createDataFrame([(1, "a|0"), (2, "b|2")], schemas.GENRE_LINES)
    with pytest.raises(ValueError):
        dump.load_genres(gap)
    bad = spark.createDataFrame([(1, "a|x")], schemas.GENRE_LINES)
    with pytest.raises(ValueError):
        dump.load_genres(bad)


def test_rejected_lines_have_reasons(spark):
    lines = spark.createDataFrame([(1, "u.data", b"1 2 3 4"), (2, "u.data", b"1 2 3.5 4"), (3, "u.data", b"1 2"),
                                   (4, "u.user", b"x|20|M|a|1"), (5, "u.user", b"7|old|M|a|1")],
                                  schemas.DUMP_LINES)
    assert [r["line_no"] for r in dump.load_ratings(lines).rejected.collect()] == [2]
    assert sorted(r["line_no"] for r in dump.load_users(lines).rejected.collect()) == [4, 5]
    assert dump.load_ratings(lines).rows.count() == 1


def test_seed_appends_and_reset_is_idempotent(spark, sf001, scratch):
    counts = lambda df: {r["table_name"]: r["row_count"] for r in df.collect()}
    before = counts(Store.at(spark, sf001).row_counts())
    ratings = seeding.load_ratings_job(spark, sf001).count()
    seeded = counts(seeding.seed_catalog_job(spark, sf001, f"{scratch}/seed"))
    assert seeded["interactions"] == before["interactions"] + ratings
    assert seeded["rec_impressions"] == before["rec_impressions"]
    assert seeded["viewers"] >= before["viewers"]
    first = counts(seeding.reseed_with_reset_job(spark, sf001, f"{scratch}/reset1"))
    second = counts(seeding.reseed_with_reset_job(spark, sf001, f"{scratch}/reset2"))
    assert first == second
    assert first["rec_impressions"] == 0 and first["engagements"] == 0 and first["interactions"] == ratings
    assert spark.read.parquet(f"{scratch}/seed/rejected_lines.parquet").count() >= 1


def test_conformed_ratings_get_new_ordered_ids(spark, sf001):
    rows = seeding.conform_dump_ratings_job(spark, sf001)
    top = spark.read.parquet(table_path(sf001, "interactions")).agg(F.max("id")).first()[0]
    got = rows.orderBy("id").collect()
    assert got and got[0]["id"] > top
    assert len({r["id"] for r in got}) == len(got)
    assert len({r["created_at"] for r in got}) == 1


def test_upsert_replaces_whole_rows(spark, sf001, scratch):
    new = seeding.upsert_viewers_job(spark, sf001, scratch)
    incoming = {r["id"]: r for r in seeding.load_users_job(spark, sf001).collect()}
    got = {r["id"]: r for r in new.collect()}
    assert set(incoming) <= set(got)
    for i, r in incoming.items():
        assert (got[i]["age"], got[i]["zip_code"], got[i]["consent"]) == (r["age"], r["zip_code"], 1)
    assert new.count() == new.select("id").distinct().count()


def test_open_store_creates_missing_tables_and_checks_existing(spark, scratch):
    first = {r["table_name"]: r["row_count"] for r in open_store(spark, scratch).collect()}
    assert first == {name: 0 for name in schemas.STORED_TABLES}
    again = {r["table_name"]: r["row_count"] for r in open_store(spark, scratch).collect()}
    assert again == first
    wrong = f"{scratch}/wrong"
    spark.createDataFrame([(1,)], "id int").write.parquet(table_path(wrong, "viewers"))
    with pytest.raises(ValueError):
        open_store(spark, wrong)


def test_store_never_overwrites_what_it_reads(spark, scratch):
    open_store(spark, scratch)
    store = Store.at(spark, scratch)
    with pytest.raises(ValueError):
        store.replace("viewers", store.table("viewers"), scratch)


def test_dictionary_of_any_size(spark):
    """A made-up dictionary with more genres than a constant array should hold."""
    genres = spark.range(12_000).select(F.col("id").cast("int").alias("genre_id"), F.concat(F.lit("g"), "id").alias("genre"))
    flags = ["0"] * 12_000
    flags[3] = flags[11_999] = "1"
    lines = [(1, "u.item", "|".join(["7", "Title", "", "", "", *flags]).encode()), (2, "u.item", b"8|Other||| |0|1")]
    got = dump.decode_genre_flags(spark.createDataFrame(lines, "line_no long, file string, raw binary"), genres)
    assert {r.item_id: r.genres for r in got.collect()} == {"7": ["g3", "g11999"], "8": ["g1"]}
