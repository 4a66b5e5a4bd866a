"""Finding films: by genre, company, country or person, and by title where the id match fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import text as T
from reelsmith.functions import variants as V
from reelsmith.functions.literals import once, python_literal
from reelsmith.plans import films

# Packed text columns of movies, and the key that holds an entry's code.
PACKED = {
    "genres": "id", "production_companies": "id", "production_countries": "iso_3166_1", "spoken_languages": "iso_639_1",
    "belongs_to_collection": "id",
}
NAME_LISTS = ("country", "distributor", "producers", "director", "starring", "cinematography", "editors", "writers", "composers")


def packed_entries(text: Column, key: Column) -> Column:
    """``(code, name)`` per entry of a Python literal such as ``[{'id': 18, 'name': 'Drama'}]``.

    A lone dictionary is one entry, and ``None`` and null are none; null if the text is no such literal.
    """
    def entry(fields: Column) -> Column:
        return F.struct(F.try_variant_get(fields[key], "$", "string").alias("code"),
                        F.try_variant_get(fields["name"], "$", "string").alias("name"))

    def entries(value: Column) -> Column:
        one = F.try_variant_get(value, "$[0]", "map<string,variant>")
        many = F.try_variant_get(value, "$[0]", "array<map<string,variant>>")
        nothing = F.is_variant_null(F.try_variant_get(value, "$[0]", "variant"))
        return (
            F.when(nothing, F.array().cast("array<map<string,variant>>")).when(one.isNotNull(), F.array(one))
            .when(~F.exists(many, F.isnull), many))

    return F.transform(once(python_literal(F.coalesce(text, F.lit("None"))), entries), entry)


def movie_links(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(kaggle_id, relation, code, name)``, and ``(kaggle_id, relation, text)`` of texts that don't parse."""
    packed = F.array(*[F.struct(F.lit(c).alias("relation"), F.lit(key).alias("key"), F.col(c).alias("text"))
                       for c, key in PACKED.items()])
    parsed = movies.select("kaggle_id", F.inline(packed)).where("text IS NOT NULL").distinct()
    parsed = parsed.withColumn("entries", packed_entries(F.col("text"), F.col("key"))).checkpoint()
    lists = F.array(*[F.struct(F.lit(c).alias("relation"), F.col(c).alias("names")) for c in NAME_LISTS])
    names = movies.select("kaggle_id", F.inline(lists)).select("kaggle_id", "relation", F.explode("names").alias("name"))
    links = parsed.select("kaggle_id", "relation", F.inline("entries")).unionByName(
        names.where("name IS NOT NULL").withColumn("code", F.lit(None).cast("string")))
    return links.distinct(), parsed.where("entries IS NULL").select("kaggle_id", "relation", "text")


def genre_returns(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: its films, what those with known money cost and earned, and their ratings.

    A film counts in each of its genres, and under null if it has none.
    Ratings are summed up per film before they meet the genres.
    """
    genres = F.transform(F.coalesce(packed_entries(F.col("genres"), F.lit("id")), F.array()), lambda e: e["name"])
    rows = movies.where("kaggle_id IS NOT NULL").select("kaggle_id", "budget", "revenue", "genres").distinct()
    per_film = rows.select("kaggle_id", "budget", "revenue", genres.alias("names")).groupBy("kaggle_id").agg(
        F.nullif(F.max("budget"), F.lit(0)).alias("budget"), F.nullif(F.max("revenue"), F.lit(0)).alias("revenue"),
        F.array_distinct(F.array_compact(F.flatten(F.collect_set("names")))).alias("names"))
    rated = ratings.where("rating IS NOT NULL").groupBy("movieId").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    known = F.col("budget").isNotNull() & F.col("revenue").isNotNull()
    return (
        per_film.join(rated, F.col("kaggle_id") == F.col("movieId"), "left")
        .select("budget", "revenue", "n", "total", F.explode_outer("names").alias("genre"))
        .groupBy("genre").agg(
            F.count(F.lit(1)).alias("films"), F.count_if(known).alias("films_with_money"),
            F.sum(F.when(known, F.col("budget"))).alias("budget"), F.sum(F.when(known, F.col("revenue"))).alias("revenue"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")))


def title_key(title: Column) -> Column:
    """A title without letter case, outer white space, a final note in round brackets and a leading 'The'."""
    key = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    key = F.regexp_replace(F.regexp_replace(key, r" ?\([^()]*\)$", ""), r"^the( |$)", "")
    return F.nullif(key, F.lit(""))


def unmatched_film_candidates(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Film records whose id is not in the clean ``catalog``, with the catalog ids that may be meant.

    Candidates share the title (see :func:`title_key`), were released at most a
    year apart, and are no other record's match.  They are gathered per title
    and year before the join, so each record meets one row at most.
    """
    kept = films.with_film_id(films.film_records(recs))
    date = V.join_text_list(films.canonical_value(F.col("rec"), "Release date"))
    lost = T.with_release_date(kept, date, "released", "released_status").select(
        "ord", "imdb_id", V.as_string(F.col("rec")["title"]).alias("title"), F.year("released").alias("release_year"))
    lost = lost.join(catalog.select("imdb_id").distinct(), "imdb_id", "left_anti")
    free = catalog.join(kept.select("imdb_id").distinct(), "imdb_id", "left_anti")
    year = F.year("release_date")
    free = (
        free.where("release_date IS NOT NULL")
        .select("id", title_key(F.col("title")).alias("key"), F.explode(F.sequence(year - 1, year + 1)).alias("year"))
        .groupBy("key", "year").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    same = (title_key(F.col("title")) == F.col("key")) & (F.col("release_year") == F.col("year"))
    return lost.join(free, same, "left").select(
        "ord", "imdb_id", "title", "release_year", F.coalesce("ids", F.array().cast("array<bigint>")).alias("candidates"))
