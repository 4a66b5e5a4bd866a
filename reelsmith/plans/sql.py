"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is run over views named after the raw tables (``wiki_records``,
``film_catalog``, ``film_ratings``) and must return the same rows as the
matching job in :mod:`reelsmith.plans.tables`.  Jobs that need the money,
date or duration grammar have none: the grammar uses look-ahead, which
DuckDB's regex engine lacks.
"""

RATINGS_PER_FILM_AND_VALUE = """
SELECT movieId, rating, count(userId)::BIGINT AS count
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
"""

RATING_COUNT_COLUMNS_PER_FILM = """
SELECT movieId,
    sum(CASE WHEN rating = 0.5 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_0_5,
    sum(CASE WHEN rating = 1.0 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_1_0,
    sum(CASE WHEN rating = 1.5 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_1_5,
    sum(CASE WHEN rating = 2.0 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_2_0,
    sum(CASE WHEN rating = 2.5 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_2_5,
    sum(CASE WHEN rating = 3.0 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_3_0,
    sum(CASE WHEN rating = 3.5 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_3_5,
    sum(CASE WHEN rating = 4.0 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_4_0,
    sum(CASE WHEN rating = 4.5 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_4_5,
    sum(CASE WHEN rating = 5.0 THEN CASE WHEN userId IS NULL THEN 0 ELSE 1 END END)::BIGINT AS rating_5_0
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
"""

RATING_COUNT_COLUMNS_ZERO_FILLED = """
SELECT movieId,
    coalesce(rating_0_5, 0)::BIGINT AS rating_0_5,
    coalesce(rating_1_0, 0)::BIGINT AS rating_1_0,
    coalesce(rating_1_5, 0)::BIGINT AS rating_1_5,
    coalesce(rating_2_0, 0)::BIGINT AS rating_2_0,
    coalesce(rating_2_5, 0)::BIGINT AS rating_2_5,
    coalesce(rating_3_0, 0)::BIGINT AS rating_3_0,
    coalesce(rating_3_5, 0)::BIGINT AS rating_3_5,
    coalesce(rating_4_0, 0)::BIGINT AS rating_4_0,
    coalesce(rating_4_5, 0)::BIGINT AS rating_4_5,
    coalesce(rating_5_0, 0)::BIGINT AS rating_5_0
FROM ({pivot}) p
""".replace("{pivot}", RATING_COUNT_COLUMNS_PER_FILM)

CATALOG_ROWS_WITH_RATING_COUNTS = """
SELECT CAST(c.id AS BIGINT) AS id,
    coalesce(p.rating_0_5, 0)::BIGINT AS rating_0_5,
    coalesce(p.rating_1_0, 0)::BIGINT AS rating_1_0,
    coalesce(p.rating_1_5, 0)::BIGINT AS rating_1_5,
    coalesce(p.rating_2_0, 0)::BIGINT AS rating_2_0,
    coalesce(p.rating_2_5, 0)::BIGINT AS rating_2_5,
    coalesce(p.rating_3_0, 0)::BIGINT AS rating_3_0,
    coalesce(p.rating_3_5, 0)::BIGINT AS rating_3_5,
    coalesce(p.rating_4_0, 0)::BIGINT AS rating_4_0,
    coalesce(p.rating_4_5, 0)::BIGINT AS rating_4_5,
    coalesce(p.rating_5_0, 0)::BIGINT AS rating_5_0
FROM film_catalog c
LEFT JOIN ({pivot}) p ON p.movieId = CAST(c.id AS BIGINT)
WHERE c.adult = 'False'
""".replace("{pivot}", RATING_COUNT_COLUMNS_PER_FILM)

RATING_FREQUENCIES = """
SELECT rating, count(*)::BIGINT AS count
FROM film_ratings
GROUP BY rating
ORDER BY count DESC, rating ASC NULLS LAST
"""

RATING_SUMMARY = """
SELECT count(rating)::BIGINT AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
    quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75,
    max(rating) AS max
FROM film_ratings
"""

RATING_HISTOGRAM = """
WITH b AS (
    SELECT CASE WHEN min(rating) = max(rating) THEN min(rating) - 0.5 ELSE min(rating) END AS lo,
           CASE WHEN min(rating) = max(rating) THEN max(rating) + 0.5 ELSE max(rating) END AS hi
    FROM film_ratings
),
binned AS (
    SELECT least(CAST(floor((rating - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin, count(*) AS n
    FROM film_ratings, b
    WHERE rating IS NOT NULL
    GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 10 AS low, lo + i * (hi - lo) / 10 AS high,
    coalesce(n, 0)::BIGINT AS count
FROM b, range(1, 11) r(i)
LEFT JOIN binned ON binned.bin = i
ORDER BY bin
"""

RATINGS_WITH_TIMESTAMPS = """
SELECT userId, movieId, rating, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS "timestamp"
FROM film_ratings
"""

VIDEO_FLAGS = """
SELECT id, video, coalesce(video = 'True', false) AS video_flag FROM film_catalog
"""

RUNTIME_MINUTES_OR_ZERO = """
SELECT id, runtime,
    CASE WHEN regexp_full_match(runtime, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN TRY_CAST(trim(runtime) AS DOUBLE) ELSE 0.0 END AS runtime_minutes
FROM film_catalog
"""

NON_ADULT_CATALOG_ROWS = """
SELECT * EXCLUDE (adult) FROM film_catalog WHERE adult = 'False'
"""

ADULT_FLAG_OUTSIDE_DOMAIN = """
SELECT * FROM film_catalog WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

FLAG_TEXT_FREQUENCIES = """
SELECT 'adult' AS "column", adult AS value, count(*)::BIGINT AS rows FROM film_catalog GROUP BY adult
UNION ALL
SELECT 'video' AS "column", video AS value, count(*)::BIGINT AS rows FROM film_catalog GROUP BY video
"""

CATALOG_NULL_COUNTS = """
SELECT 'adult' AS "column", 1 AS position, count(*) FILTER (WHERE "adult" IS NULL)::BIGINT AS nulls, count("adult")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'belongs_to_collection' AS "column", 2 AS position, count(*) FILTER (WHERE "belongs_to_collection" IS NULL)::BIGINT AS nulls, count("belongs_to_collection")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'budget' AS "column", 3 AS position, count(*) FILTER (WHERE "budget" IS NULL)::BIGINT AS nulls, count("budget")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'genres' AS "column", 4 AS position, count(*) FILTER (WHERE "genres" IS NULL)::BIGINT AS nulls, count("genres")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'homepage' AS "column", 5 AS position, count(*) FILTER (WHERE "homepage" IS NULL)::BIGINT AS nulls, count("homepage")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'id' AS "column", 6 AS position, count(*) FILTER (WHERE "id" IS NULL)::BIGINT AS nulls, count("id")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'imdb_id' AS "column", 7 AS position, count(*) FILTER (WHERE "imdb_id" IS NULL)::BIGINT AS nulls, count("imdb_id")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'original_language' AS "column", 8 AS position, count(*) FILTER (WHERE "original_language" IS NULL)::BIGINT AS nulls, count("original_language")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'original_title' AS "column", 9 AS position, count(*) FILTER (WHERE "original_title" IS NULL)::BIGINT AS nulls, count("original_title")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'overview' AS "column", 10 AS position, count(*) FILTER (WHERE "overview" IS NULL)::BIGINT AS nulls, count("overview")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'popularity' AS "column", 11 AS position, count(*) FILTER (WHERE "popularity" IS NULL)::BIGINT AS nulls, count("popularity")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'poster_path' AS "column", 12 AS position, count(*) FILTER (WHERE "poster_path" IS NULL)::BIGINT AS nulls, count("poster_path")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'production_companies' AS "column", 13 AS position, count(*) FILTER (WHERE "production_companies" IS NULL)::BIGINT AS nulls, count("production_companies")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'production_countries' AS "column", 14 AS position, count(*) FILTER (WHERE "production_countries" IS NULL)::BIGINT AS nulls, count("production_countries")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'release_date' AS "column", 15 AS position, count(*) FILTER (WHERE "release_date" IS NULL)::BIGINT AS nulls, count("release_date")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'revenue' AS "column", 16 AS position, count(*) FILTER (WHERE "revenue" IS NULL)::BIGINT AS nulls, count("revenue")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'runtime' AS "column", 17 AS position, count(*) FILTER (WHERE "runtime" IS NULL)::BIGINT AS nulls, count("runtime")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'spoken_languages' AS "column", 18 AS position, count(*) FILTER (WHERE "spoken_languages" IS NULL)::BIGINT AS nulls, count("spoken_languages")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'status' AS "column", 19 AS position, count(*) FILTER (WHERE "status" IS NULL)::BIGINT AS nulls, count("status")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'tagline' AS "column", 20 AS position, count(*) FILTER (WHERE "tagline" IS NULL)::BIGINT AS nulls, count("tagline")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'title' AS "column", 21 AS position, count(*) FILTER (WHERE "title" IS NULL)::BIGINT AS nulls, count("title")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'video' AS "column", 22 AS position, count(*) FILTER (WHERE "video" IS NULL)::BIGINT AS nulls, count("video")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'vote_average' AS "column", 23 AS position, count(*) FILTER (WHERE "vote_average" IS NULL)::BIGINT AS nulls, count("vote_average")::BIGINT AS non_nulls FROM film_catalog
UNION ALL SELECT 'vote_count' AS "column", 24 AS position, count(*) FILTER (WHERE "vote_count" IS NULL)::BIGINT AS nulls, count("vote_count")::BIGINT AS non_nulls FROM film_catalog
"""

INPUT_TABLE_COLUMNS = """
WITH n AS (
    SELECT 'wiki_records' AS t, count(*) AS rows FROM wiki_records
    UNION ALL SELECT 'film_catalog', count(*) FROM film_catalog
    UNION ALL SELECT 'film_ratings', count(*) FROM film_ratings
)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS position, c.column_name AS "column",
    CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(c.data_type) END AS type,
    n.rows::BIGINT AS rows
FROM information_schema.columns c JOIN n ON n.t = c.table_name
WHERE c.table_name IN ('wiki_records', 'film_catalog', 'film_ratings')
"""

FILM_RECORDS = """
SELECT ord, record FROM wiki_records
WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"'))
  AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')
"""

RECORD_FILM_IDS = """
SELECT ord,
    CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR'
         THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id
FROM wiki_records
"""

FIRST_RECORD_PER_FILM_ID = """
SELECT min(ord) AS ord, imdb_id
FROM (
    SELECT ord,
        CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR'
             THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id
    FROM wiki_records
    WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"'))
      AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')
) f
GROUP BY imdb_id
"""

RECORDS_WITHOUT_BOX_OFFICE = """
SELECT ord FROM wiki_records
WHERE json_type(record, '$."Box office"') IS NULL OR json_type(record, '$."Box office"') = 'NULL'
"""

KEY_VALUES = """
SELECT w.ord, j.key AS key, j.type AS t
FROM wiki_records w, json_each(w.record) j
"""

RAW_KEY_KINDS = """
SELECT key, count(*)::BIGINT AS records,
    count(*) FILTER (WHERE t = 'NULL')::BIGINT AS nulls,
    count(*) FILTER (WHERE t = 'VARCHAR')::BIGINT AS strings,
    count(*) FILTER (WHERE t = 'ARRAY')::BIGINT AS lists,
    count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))::BIGINT AS numbers,
    count(*) FILTER (WHERE t IN ('BOOLEAN', 'OBJECT'))::BIGINT AS others
FROM ({kv}) kv
GROUP BY key
""".replace("{kv}", KEY_VALUES)

NON_STRING_VALUES = """
SELECT ord, key,
    CASE WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object' WHEN t = 'BOOLEAN' THEN 'boolean'
         ELSE 'number' END AS value_type
FROM ({kv}) kv
WHERE t NOT IN ('VARCHAR', 'NULL')
""".replace("{kv}", KEY_VALUES)

REPEATED_FILM_KEYS = """
WITH keys AS (
    SELECT 'wiki_imdb_id' AS source, imdb_id AS key FROM ({films}) f
    UNION ALL SELECT 'catalog_id', id FROM film_catalog
    UNION ALL SELECT 'catalog_imdb_id', imdb_id FROM film_catalog
)
SELECT source, key, count(*)::BIGINT AS occurrences
FROM keys WHERE key IS NOT NULL
GROUP BY source, key HAVING count(*) >= 2
""".replace("{films}", """
    SELECT CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR'
             THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id
    FROM wiki_records
    WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"'))
      AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')
""")

RECORDS_BY_POSITION = """
WITH p AS (SELECT row_number() OVER (ORDER BY ord) - 1 AS position, ord, record, count(*) OVER () AS n FROM wiki_records)
SELECT position::BIGINT AS position, ord, record FROM p
WHERE position < 5 OR position >= n - 5 OR position BETWEEN 3600 AND 3604
"""

USERS_WITH_REPEATED_FILMS = """
SELECT userId, sum(n)::BIGINT AS ratings, count(*)::BIGINT AS films,
    count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_films, sum(n - 1)::BIGINT AS extra_ratings,
    max(n)::BIGINT AS most_per_film
FROM (
    SELECT userId, movieId, count(*) AS n FROM (SELECT DISTINCT * FROM film_ratings)
    WHERE userId IS NOT NULL AND movieId IS NOT NULL GROUP BY userId, movieId
) p
GROUP BY userId
HAVING count(*) FILTER (WHERE n > 1) > 0
"""

RATINGS_PER_FILM_SUMMARY = """
SELECT movieId, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min("timestamp")) AS first_rated,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max("timestamp")) AS last_rated
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
"""

NEWEST_RATING_PER_USER_AND_FILM = """
SELECT userId, movieId, newest.rating AS rating, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(newest.at) AS rated_at
FROM (
    SELECT userId, movieId, max({'at': "timestamp", 'rating': rating}) AS newest
    FROM (
        SELECT userId, movieId, rating, "timestamp" FROM film_ratings
        UNION ALL SELECT userId, movieId, rating, "timestamp" FROM rating_arrivals
    ) r
    WHERE userId IS NOT NULL AND rating IS NOT NULL
    GROUP BY userId, movieId
) n
"""

MOST_RATED_FILMS_PER_WEEK = """
SELECT week, rank::INTEGER AS rank, movieId, raters
FROM (
    SELECT week, movieId, count(DISTINCT userId)::BIGINT AS raters,
        row_number() OVER (PARTITION BY week ORDER BY count(DISTINCT userId) DESC, movieId) AS rank
    FROM (
        SELECT date_trunc('week', TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp"))::DATE AS week, movieId, userId
        FROM (
            SELECT userId, movieId, rating, "timestamp" FROM film_ratings
            UNION ALL SELECT userId, movieId, rating, "timestamp" FROM rating_arrivals
        ) r
        WHERE userId IS NOT NULL AND rating IS NOT NULL
    ) w
    GROUP BY week, movieId
) c
WHERE rank <= 10
"""

LATENESS_PER_LOAD = """
SELECT load_id, count(*)::BIGINT AS ratings, count(*) FILTER (WHERE late > 0)::BIGINT AS late_ratings,
    max(late)::BIGINT AS max_lateness, quantile_disc(late, 0.99)::BIGINT AS lateness_99
FROM (
    SELECT a.load_id, greatest(coalesce(n.newest - a."timestamp", 0), 0) AS late
    FROM rating_arrivals a
    JOIN (
        SELECT load_id, max(max("timestamp")) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM rating_arrivals GROUP BY load_id
    ) n ON a.load_id = n.load_id
) l
GROUP BY load_id
"""

# Exact deciles, and the highest 1%, of the popularity of non-adult films.
POPULARITY_QUANTILES = """
WITH found AS (
    SELECT quantile_cont(popularity::DOUBLE, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 0.99]) AS held
    FROM film_catalog WHERE adult = 'False')
SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 0.99])::DOUBLE AS share, unnest(held) AS value FROM found
"""
