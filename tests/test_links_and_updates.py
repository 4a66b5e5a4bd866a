"""Film links, catalog updates and current ratings on whole tables, against plain Python."""

import ast
import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import film_model as M
from compare import assert_same, expected_rows, rows_of
from reelsmith.plans import films, links, tables, updates

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def entries(text):
    value = ast.literal_eval(text) if text is not None else []
    return [value] if isinstance(value, dict) else value or []


def test_movie_links(spark, folder):
    want = set()
    for film in M.movies(folder):
        for relation, key in links.PACKED.items():
            for entry in entries(film[relation]):
                code = entry.get(key)
                want.add((film["kaggle_id"], relation, None if code is None else str(code), entry.get("name")))
        for relation in links.NAME_LISTS:
            want |= {(film["kaggle_id"], relation, None, name) for name in film[relation] or [] if name is not None}
    found = [tuple(r) for r in tables.movie_links(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_packed_texts_that_do_not_parse_are_set_aside(spark):
    texts = ['[{"id": 1, \'name\': \'It\\\'s\'}, {\'name\': None}]', "[{'id': 2", "[]", None, "[1, 2]", "None"]
    nothing = F.lit(None).cast("array<string>")
    rows = spark.createDataFrame(list(enumerate(texts)), "kaggle_id long, genres string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in links.PACKED if c != "genres"], *[nothing.alias(c) for c in links.NAME_LISTS])
    found, unread = links.movie_links(rows)
    assert {tuple(r) for r in found.collect()} == {(0, "genres", "1", "It's"), (0, "genres", None, None)}
    assert {tuple(r) for r in unread.collect()} == {(1, "genres", texts[1]), (4, "genres", texts[4])}


def test_genre_returns(spark, folder):
    rated, per_film = defaultdict(list), {}
    for r in M.load(folder, "film_ratings"):
        if r["rating"] is not None:
            rated[r["movieId"]].append(r["rating"])
    for film in M.movies(folder):
        if film["kaggle_id"] is not None:
            known = per_film.setdefault(film["kaggle_id"], {"genres": set(), "budget": 0, "revenue": 0})
            known["genres"] |= {e["name"] for e in entries(film["genres"]) if e.get("name") is not None}
            for side in ("budget", "revenue"):
                known[side] = max(known[side], film[side] or 0)
    groups = defaultdict(list)
    for key, film in per_film.items():
        for genre in film["genres"] or {None}:
            groups[genre].append((film, rated[key]))
    want = []
    for genre, members in groups.items():
        paid = [film for film, _ in members if film["budget"] and film["revenue"]]
        values = [value for _, own in members for value in own]
        want.append({
            "genre": genre, "films": len(members), "films_with_money": len(paid), "ratings": len(values),
            "budget": float(sum(f["budget"] for f in paid)) if paid else None,
            "revenue": float(sum(f["revenue"] for f in paid)) if paid else None,
            "mean_rating": sum(values) / len(values) if values else None})
    df = tables.genre_returns(spark, folder)
    assert_same(rows_of(df), expected_rows(want, df.columns), "genre_returns")


def plain_title(title):
    key = re.sub(r"\s+", " ", (title or "").lower()).strip()
    key = re.sub(r"\([^()]*\)$", "", key).strip()
    return re.sub(r"^the( |$)", "", key)


def test_unmatched_film_candidates(spark, folder):
    catalog = M.clean_catalog(folder)
    kept = [(o, r, M.film_id(r.get("imdb_link"))) for o, r in M.records(folder) if M.is_film(r)]
    known, carried = {c["imdb_id"] for c in catalog} - {None}, {i for *_, i in kept} - {None}
    want = []
    for o, r, film_id in kept:
        if film_id in known:
            continue
        date = M.release_date(M.flat(M.canonical(r).get("Release date")))[0]
        title = M.as_str(r.get("title"))
        ids = {c["id"] for c in catalog if date and c["release_date"] and abs(c["release_date"].year - date.year) <= 1
               and c["imdb_id"] not in carried and plain_title(title) and plain_title(c["title"]) == plain_title(title)}
        want.append({"ord": o, "imdb_id": film_id, "title": title, "release_year": date and date.year, "candidates": sorted(ids - {None})})
    df = tables.unmatched_film_candidates(spark, folder)
    assert_same(rows_of(df), expected_rows(want, df.columns), "unmatched_film_candidates")


def test_title_key(spark):
    titles = [" The  Long\tRoad (film) ", "long road", "The", "(film)", None, "Theory", "The (1999) End"]
    found = spark.createDataFrame([(t,) for t in titles], "t string").select(links.title_key(F.col("t"))).collect()
    assert [r[0] for r in found] == ["long road", "long road", None, None, None, "theory", "(1999) end"]


def test_catalog_refresh_replaces_adds_and_quarantines(spark, folder, scratch):
    catalog, update = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("film_catalog", "film_catalog_update"))
    target, quarantine = scratch("catalog"), scratch("quarantine")

    def date_ok(text):
        try:
            return text is None or bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text) and dt.date.fromisoformat(text))
        except ValueError:
            return False

    newest, bad = {}, {}
    for r in sorted(M.load(folder, "film_catalog_update"), key=lambda r: r["line"]):
        if r["adult"] == "False":
            faults = [n for n in ("id", "budget") if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", r[n] or "")]
            faults += ["popularity"] * (r["popularity"] is not None and M.number(r["popularity"]) is None)
            faults += ["release_date"] * (not date_ok(r["release_date"]))
            if faults:
                bad[r["line"]] = faults
            else:
                newest[int(r["id"])] = r
    for _ in range(2):  # a rerun changes nothing
        found = updates.refresh_catalog(catalog, update, target, quarantine)
        assert {r.line: r.faults for r in spark.read.parquet(quarantine).collect()} == bad
        old = [(c["id"], c["title"], c["popularity"], c["budget"]) for c in M.clean_catalog(folder) if c["id"] not in newest]
        new = [(i, r["title"], M.number(r["popularity"]), int(r["budget"])) for i, r in newest.items()]
        names = ["id", "title", "popularity", "budget"]
        assert_same(rows_of(found, names), expected_rows([dict(zip(names, row)) for row in old + new], names), "catalog_refresh")
    assert found.schema.simpleString() == films.clean_catalog(catalog).schema.simpleString()


def test_catalog_row_repairs(spark, folder):
    names, want = films.CATALOG_COLUMNS, []
    for r in M.load(folder, "film_catalog") + M.load(folder, "film_catalog_update"):
        if r["adult"] in ("True", "False"):
            continue
        values, fits = [r[n] for n in names], []
        for k in range(1, 24):
            moved = [None] * k + values[: 24 - k]
            row = dict(zip(names, moved))
            try:
                real = bool(re.fullmatch(r"\d{4}-\d\d-\d\d", row["release_date"] or "") and dt.date.fromisoformat(row["release_date"]))
            except ValueError:
                real = False
            if real and row["video"] in ("True", "False") and not any(v is not None for v in values[24 - k :]):
                fits.append((k, row))
        offset, row = fits[0] if len(fits) == 1 else (None, dict(zip(names, values)))
        want.append({"line": r.get("line"), "field_offset": offset, **row})
    df = tables.catalog_row_repairs(spark, folder)
    assert_same(rows_of(df), expected_rows(want, df.columns), "catalog_row_repairs")


def latest(rows):
    best = {}
    for r in rows:
        if r["userId"] is not None and r["rating"] is not None:
            key = r["userId"], r["movieId"]
            best[key] = max(best.get(key, (-1, 0)), (r["timestamp"], r["rating"]))
    return [{"userId": u, "movieId": m, "rating": v, "rated_at": EPOCH + dt.timedelta(seconds=t)} for (u, m), (t, v) in best.items()]


def test_current_ratings(spark, folder):
    df = tables.current_ratings(spark, folder)
    want = latest(M.load(folder, "film_ratings") + M.load(folder, "rating_arrivals"))
    assert_same(rows_of(df), expected_rows(want, df.columns), "current_ratings")


def test_movies_constant_columns(spark, folder):
    records = dict(M.records(folder))
    rows = [{**c, **{"year": records[w["ord"]].get("year"), "Release date": M.as_list(M.canonical(records[w["ord"]]).get("Release date", M.ABSENT))}}
            for w, c in M.matched(M.clean_wiki(folder), M.clean_catalog(folder)) if not M.conflict(w, c)]
    extra = [{k: r[k] for k in ("homepage", "poster_path", "status", "video", "year", "Release date")} for r in rows]
    want = {k for table in (M.movies(folder), extra) for k in table[0] if len({repr(r[k]) for r in table}) == 1}
    assert {r.column for r in tables.movies_constant_columns(spark, folder).collect()} == want
