"""Whole-table writes: database export of movies and the three Parquet write modes."""

import json

from pyspark.sql import functions as F

from compare import assert_same, rows_of
from reelsmith.plans import films, tables


def test_database_export_round_trips_movies(spark, sf001):
    back = tables.movies_database_export(spark, sf001)
    movies = tables.movies(spark, sf001)
    assert back.columns == movies.columns
    lists = set(films.LIST_COLUMNS)
    for f in back.schema.fields:
        want = "string" if f.name in lists else dict(movies.dtypes)[f.name]
        assert f.dataType.simpleString() == want, f.name
    expected = movies.select(*[F.to_json(c).alias(c) if c in lists else F.col(c) for c in movies.columns])
    assert_same(rows_of(back), rows_of(expected), "movies_database_export")
    parsed = back.filter(F.col("starring").isNotNull()).first()
    assert isinstance(json.loads(parsed["starring"]), list)


def test_write_modes_on_whole_ratings(spark, sf001):
    ratings = rows_of(tables.read(spark, sf001, "film_ratings"))
    assert_same(rows_of(tables.table_replace(spark, sf001)), ratings, "table_replace")
    assert_same(rows_of(tables.table_create(spark, sf001)), ratings, "table_create")
    assert_same(rows_of(tables.table_append(spark, sf001)), ratings + ratings, "table_append")
