"""The whole job through real JSON and CSV files, on a handful of made-up films."""

import csv
import json
import os

from reelsmith.plans import films

CATALOG_COLUMNS = films.CATALOG_COLUMNS


def film(ord_, n, box=None, budget=None, runtime=None, released=None, episodes=False, director=True):
    rec = {"url": f"https://wiki.example.org/{n}", "title": f"Film {n}", "imdb_link": f"https://db.example.net/tt{n:07d}/"}
    if director:
        rec["Director"] = "Someone"
    for key, value in (("Box office", box), ("Budget", budget), ("Running time", runtime), ("Release date", released)):
        if value is not None:
            rec[key] = value
    if episodes:
        rec["No. of episodes"] = 10
    rec.update({"Language": "English", "Country": "Nowhere", "Starring": ["A", "B"]})
    return rec


WIKI = [
    film(0, 1, "$2 million", "$1 million", "1 hour 30 minutes", "July 11, 1990"),
    film(1, 1, "$9 million", "$9 million", "9 minutes", "1990"),
    film(2, 2, runtime="30 minutes", released="1991", episodes=True),
    film(3, 3, box="$3 million", runtime="100 minutes", released="March 15, 2006"),
    film(4, 4, budget="$4 million", runtime="80 minutes"),
    film(5, 5, runtime="70 minutes", released="1995"),
    film(6, 6, runtime="60 minutes", released="1996", director=False),
]

CATALOG = [
    (1, "False", "0", "0", "5000", "1990-07-11"),
    (2, "False", "30", "1", "1", "1991-01-01"),
    (3, "False", "118", "1", "1", "1953-08-28"),
    (4, "False", "", "7", "0", "1960-01-01"),
    (5, "True", "70", "1", "1", "1995-01-01"),
    (6, "False", "60", "1", "1", "1996-01-01"),
]

RATINGS = [(1, 1, 4.0, 946684800), (2, 1, 4.0, 946684801), (3, 1, 0.5, 0), (1, 99, 5.0, 1)]


def write_inputs(root):
    os.makedirs(root)
    wiki = os.path.join(root, "wiki.json")
    with open(wiki, "w", encoding="utf-8") as f:
        json.dump(WIKI, f)
    catalog = os.path.join(root, "catalog.csv")
    with open(catalog, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(CATALOG_COLUMNS)
        for n, adult, runtime, budget, revenue, date in CATALOG:
            row = {c: "x" for c in CATALOG_COLUMNS}
            row.update(adult=adult, id=str(n), imdb_id=f"tt{n:07d}", runtime=runtime, budget=budget, revenue=revenue,
                       release_date=date, popularity="1.5", vote_average="6.0", vote_count="10", video="False",
                       overview="Two lines,\nwith a \"quote\".")
            w.writerow([row[c] for c in CATALOG_COLUMNS])
    ratings = os.path.join(root, "ratings.csv")
    with open(ratings, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["userId", "movieId", "rating", "timestamp"])
        w.writerows(RATINGS)
    return wiki, catalog, ratings


def test_strict_check_survives_column_pruning(spark):
    import pytest

    from reelsmith.plans import films

    rows = [("False", "1", "tt1", "5", "1.0", "2000-01-01"), ("False", "2", "tt2", "12.5", "1.0", None),
            ("True", "3", "tt3", "junk", "junk", "junk")]
    cat = spark.createDataFrame(rows, "adult string, id string, imdb_id string, budget string, popularity string, release_date string")
    assert films.kept_and_converted(cat.filter("id != '2'")).count() == 1
    with pytest.raises(Exception, match="malformed budget"):
        films.clean_catalog(cat).count()


def test_number_words_are_not_numbers(spark):
    import pytest
    from pyspark.sql import functions as F

    from reelsmith.functions import casts as C

    texts = [" 12.5 ", "1e3", "-.5", "NaN", "Infinity", "12abc", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.number_or_default(F.col("t"))).collect()]
    assert got == [12.5, 1000.0, -0.5, 0.0, 0.0, 0.0, 0.0, 0.0]
    with pytest.raises(Exception, match="malformed popularity"):
        df.filter(F.col("t") == "NaN").select(C.strict_double(F.col("t"), "popularity")).collect()
