"""Jobs over a folder holding the film job's raw tables as Parquet.

The folder holds ``wiki_records``, ``film_catalog`` and ``film_ratings``
(``<folder>/<name>.parquet``).  Each job takes ``(spark, folder)`` and returns
a DataFrame; most are lazy, and those that must decide a schema (pivot
values, surviving columns, histogram bounds) run one small aggregate first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsmith.functions import casts as C
from reelsmith.functions import patterns as P
from reelsmith.functions import text as TX
from reelsmith.functions import variants as V
from reelsmith.operators import clean, profile, ranks, records, reconcile
from reelsmith.plans import audience, etl, films, links, recommend, revenue, updates
from reelsmith.sources import sinks
from reelsmith.session import scratch_path, staged
from reelsmith.streaming import ratings as streams

WIKI, CATALOG, RATINGS = "wiki_records", "film_catalog", "film_ratings"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _wiki(spark, folder):
    return read(spark, folder, WIKI)


def _catalog(spark, folder):
    return read(spark, folder, CATALOG)


def _ratings(spark, folder):
    return read(spark, folder, RATINGS)


def _recs(spark, folder):
    return films.wiki_records(_wiki(spark, folder))


# ---------------------------------------------------------------- records

def key_presence_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Wiki records with a director key and an IMDb link key but no episode count."""
    raw = records.parse_records(_wiki(spark, folder))
    return films.film_records(raw).select("ord", "record")


def fold_keys_to_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the alternate-title keys gathered into ``alt_titles`` (null when none)."""
    recs = _recs(spark, folder)
    folded = records.folded_keys(recs, films.ALT_TITLE_KEYS)
    return recs.select("ord", F.transform_values(folded, lambda k, v: V.as_string_list(v)).alias("alt_titles"))


MERGED_OUTPUT = {
    "writers": "Writer(s)", "release_date": "Release date", "producers": "Producer(s)",
    "production_companies": "Production company(s)", "composers": "Composer(s)", "country": "Country",
    "director": "Director", "distributor": "Distributor", "editors": "Editor(s)", "running_time": "Running time",
}


def merge_synonym_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the ten canonical fields resolved from their synonym keys."""
    recs = _recs(spark, folder)
    m = F.col("rec")
    return recs.select(
        "ord",
        *[V.as_string_list(records.resolve_synonyms(m, films.SYNONYMS[key])).alias(out) for out, key in MERGED_OUTPUT.items()],
    )


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """All wiki records widened to one column per key (values as JSON text)."""
    wide = records.records_to_table(_recs(spark, folder))
    position, *keys = (c.replace("`", "``") for c in wide.columns)
    return wide.select(f"`{position}`", *[F.to_json(F.col(f"`{c}`")).alias(c.replace("``", "`")) for c in keys])


def non_string_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Record fields holding a list, number, boolean or object."""
    return records.non_string_rows(_recs(spark, folder))


def raw_key_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw key with the number of records holding it, by kind of value."""
    return records.raw_key_census(_recs(spark, folder))


def extract_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the seven-digit film id of its IMDb link."""
    return films.with_film_id(_recs(spark, folder)).select("ord", "imdb_id")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first film record per film id, in ord order."""
    recs = films.with_film_id(films.film_records(_recs(spark, folder)))
    return films.first_per_film(recs).select("ord", "imdb_id")


def prune_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null count per canonical column over the de-duplicated film records, and whether it is kept."""
    canon = films.with_film_id(films.canonical_records(films.film_records(_recs(spark, folder))))
    dedup = films.first_per_film(canon)
    extra = {"imdb_id": F.col("imdb_id")}
    all_cols = canon.select(
        F.explode(F.array_union(F.map_keys(F.col("rec")), F.array(F.lit("imdb_id")))).alias("column")
    ).distinct()
    non_null = clean.record_null_stats(dedup, extra=extra)
    rows = dedup.count()
    return clean.prune_report(all_cols, non_null, rows, films.SPARSE_THRESHOLD)


def flatten_text_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The raw Box office, Budget, Release date and Running time values as single texts."""
    m = F.col("rec")
    return _recs(spark, folder).select(
        "ord",
        V.join_text_list(m["Box office"]).alias("box_office_text"),
        V.join_text_list(m["Budget"]).alias("budget_text"),
        V.join_text_list(m["Release date"]).alias("release_date_text"),
        V.join_text_list(m["Running time"]).alias("running_time_text"),
    )


def null_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose Box office key is absent or holds JSON null."""
    recs = _recs(spark, folder)
    return clean.null_filter(recs.withColumn("_v", F.when(~V.is_missing(F.col("rec")["Box office"]), F.lit(1))),
                             F.col("_v")).select("ord")


# ---------------------------------------------------------------- text normalisation

def _texts(spark, folder):
    m = F.col("rec")
    return _recs(spark, folder).select(
        "ord", V.join_text_list(m["Box office"]).alias("box_office_text"), V.join_text_list(m["Budget"]).alias("budget_text")
    )


def collapse_money_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Box office texts with dollar ranges collapsed to their upper bound."""
    t = _texts(spark, folder).filter(F.col("box_office_text").isNotNull())
    return t.select("ord", TX.collapse_money_ranges(F.col("box_office_text")).alias("box_office_text"))


def strip_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Budget texts without bracketed citation numbers."""
    t = _texts(spark, folder).filter(F.col("budget_text").isNotNull())
    return t.select("ord", TX.strip_citations(F.col("budget_text")).alias("budget_text"))


def normalize_money(spark: SparkSession, folder: str) -> DataFrame:
    """Box office and budget in dollars, each with a parse status."""
    recs = _recs(spark, folder)
    m = F.col("rec")
    df = TX.run_steps(
        recs,
        TX.money_steps(V.join_text_list(m["Box office"]), "box_office", "box_office_status"),
        TX.money_steps(V.join_text_list(m["Budget"]), "budget", "budget_status", strip_cites=True),
    )
    return df.select("ord", "box_office", "box_office_status", "budget", "budget_status")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Release date from the canonical release-date text, with a parse status."""
    text = V.join_text_list(films.canonical_value(F.col("rec"), "Release date"))
    df = TX.with_release_date(_recs(spark, folder), text, "release_date", "release_date_status")
    return df.select("ord", "release_date", "release_date_status")


def normalize_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Running time in minutes from the canonical running-time text, with a parse status."""
    text = films.joined_text(films.canonical_value(F.col("rec"), "Running time"))
    df = TX.with_running_time(_recs(spark, folder), text, "running_time", "running_time_status")
    return df.select("ord", "running_time", "running_time_status")


def pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many box office and budget texts each money pattern matches."""
    fields = {"box_office": "box_office_text", "budget": "budget_text"}
    return profile.pattern_coverage(_texts(spark, folder), fields, {"scaled": P.MONEY_SCALED, "grouped": P.MONEY_GROUPED})


def unmatched_pattern_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Box office texts that match neither money pattern."""
    t = _texts(spark, folder).select("ord", "box_office_text")
    return profile.unmatched_rows(t, "box_office_text", [P.MONEY_SCALED, P.MONEY_GROUPED])


# ---------------------------------------------------------------- wiki pipeline

def clean_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, de-duplicated wiki film table."""
    return films.clean_wiki(_wiki(spark, folder))


def parse_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse outcomes of the four free-text fields over the de-duplicated film records."""
    fields = films.canonical_fields(films.deduplicated_film_records(_wiki(spark, folder)))
    parsed = films.with_parsed_fields(fields)
    entries = F.array(*[
        F.struct(F.lit(k).alias("field"), F.col(f"{k}_status").alias("status")) for k in films.PARSED_SOURCE_KEYS
    ])
    return parsed.select(F.explode(entries).alias("e")).groupBy("e.field", "e.status").agg(
        F.count(F.lit(1)).alias("records")
    )


# ---------------------------------------------------------------- catalog

def keep_flag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose adult text is exactly 'False', without the adult column."""
    return films.catalog_flag_rows(_catalog(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose adult text is neither 'True' nor 'False', nulls included."""
    return clean.domain_violations(_catalog(spark, folder), "adult", ["True", "False"])


def flag_to_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog video text as a boolean, true only for 'True'."""
    return _catalog(spark, folder).select("id", "video", C.flag_to_boolean(F.col("video")).alias("video_flag"))


def cast_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Budget, id and popularity of the kept catalog rows, failing on malformed text."""
    fields = ("id", "budget", "popularity")
    kept = films.kept_and_converted(_catalog(spark, folder), fields)
    conv = films.strict_conversions(fields)
    return kept.select(*[conv[f].alias(f) for f in fields])


def cast_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog runtime as a number, 0 where null, empty or malformed."""
    return _catalog(spark, folder).select("id", "runtime", C.number_or_default(F.col("runtime")).alias("runtime_minutes"))


def cast_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Release dates of the kept catalog rows, failing on malformed text."""
    kept = films.kept_and_converted(_catalog(spark, folder), ("release_date",))
    return kept.select("id", films.strict_conversions(("release_date",))["release_date"].alias("release_date"))


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The typed catalog of non-adult films."""
    return films.clean_catalog(_catalog(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and non-null counts of every catalog column."""
    return profile.null_profile(_catalog(spark, folder))


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean catalog columns holding a single value."""
    return profile.constant_columns(films.clean_catalog(_catalog(spark, folder)))


def flag_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each adult and video text, nulls and stray text included."""
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ("adult", "video")])
    return _catalog(spark, folder).select(F.inline(values)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean catalog popularity: exact count, mean and extremes, approximate quartiles."""
    return profile.approx_numeric_summary(films.clean_catalog(_catalog(spark, folder)), "popularity", 0.001)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Five catalog rows drawn at random without replacement."""
    return profile.sample_rows(_catalog(spark, folder), 5, seed=7)


# ---------------------------------------------------------------- reconciliation

def _clean(spark, folder):
    return films.clean_wiki(_wiki(spark, folder)), films.clean_catalog(_catalog(spark, folder))


JOIN_OUTPUT = [
    "ord", "kaggle_id", "imdb_id", "title_wiki", "title_kaggle", "budget_wiki", "budget_kaggle",
    "release_date_wiki", "release_date_kaggle", "running_time", "runtime", "box_office", "revenue",
]


def _matched(spark, folder):
    return films.matched(*_clean(spark, folder))


def join_with_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean wiki rows matched to clean catalog rows, both sources side by side."""
    return _matched(spark, folder).select(*JOIN_OUTPUT)


def drop_conflicting_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose dates show a wrong match; movies removes them."""
    return _matched(spark, folder).filter(films.date_conflict()).select(
        "ord", "kaggle_id", "imdb_id", "release_date_wiki", "release_date_kaggle"
    )


def fill_zero_from_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog runtime, budget and revenue, or the wiki value where the catalog holds 0."""
    filled = films.with_fallbacks(_matched(spark, folder))
    return filled.select("ord", "kaggle_id", "runtime", F.col("budget_kaggle").alias("budget"), "revenue")


def source_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Matched films whose wiki and catalog titles differ (nulls count as different)."""
    m = _matched(spark, folder)
    return m.filter(reconcile.differ(F.col("title_wiki"), F.col("title_kaggle"))).select(
        "ord", "kaggle_id", "title_wiki", "title_kaggle"
    )


def threshold_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Matched films whose wiki box office is under one billion dollars."""
    return clean.threshold_filter(_matched(spark, folder), "box_office", 1e9).select("ord", "kaggle_id", "box_office", "revenue")


def blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Matched films whose catalog title is empty or missing."""
    return clean.blank_rows(_matched(spark, folder), "title_kaggle").select("ord", "kaggle_id", "title_kaggle")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciled 31-column movies table."""
    return films.movies(_wiki(spark, folder), _catalog(spark, folder))


def movies_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with one rating-count column per rating value."""
    return films.movies_with_ratings(_wiki(spark, folder), _catalog(spark, folder), _ratings(spark, folder))


SOURCE_PAIRS = [
    ("runtime", "running_time", "runtime"),
    ("budget", "budget_wiki", "budget_kaggle"),
    ("revenue", "box_office", "revenue"),
]


def source_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Point counts behind the wiki-against-catalog scatter plots."""
    pairs = {f: (F.coalesce(F.col(w), F.lit(0.0)), F.coalesce(F.col(k).cast("double"), F.lit(0.0))) for f, w, k in SOURCE_PAIRS}
    pairs["release_date"] = F.unix_date("release_date_wiki"), F.unix_date("release_date_kaggle")
    return profile.pair_density(_matched(spark, folder), pairs)


AGREEMENT_FIELDS = [
    ("title", "title_wiki", "title_kaggle", False),
    ("release_date", "release_date_wiki", "release_date_kaggle", False),
    ("runtime", "running_time", "runtime", True),
    ("budget", "budget_wiki", "budget_kaggle", True),
    ("revenue", "box_office", "revenue", True),
]


def source_agreement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per reconciled field: how often wiki and catalog agree, differ or miss a side."""
    m = _matched(spark, folder)
    aggs, items = [], []
    for i, (field, w, k, zero_missing) in enumerate(AGREEMENT_FIELDS):
        wv, kv = F.col(w), F.col(k)
        if zero_missing:
            wv, kv = wv.cast("double"), F.when(kv != 0, kv.cast("double"))
        wp, kp = wv.isNotNull(), kv.isNotNull()
        aggs += [
            F.count_if(wp & kp & (wv == kv)).alias(f"eq{i}"), F.count_if(wp & kp & (wv != kv)).alias(f"df{i}"),
            F.count_if(wp & ~kp).alias(f"wo{i}"), F.count_if(~wp & kp).alias(f"co{i}"), F.count_if(~wp & ~kp).alias(f"nn{i}"),
        ]
        items.append(F.struct(
            F.lit(field).alias("field"), F.col(f"eq{i}").cast("bigint").alias("equal"),
            F.col(f"df{i}").cast("bigint").alias("differ"), F.col(f"wo{i}").cast("bigint").alias("wiki_only"),
            F.col(f"co{i}").cast("bigint").alias("catalog_only"), F.col(f"nn{i}").cast("bigint").alias("neither"),
        ))
    return m.agg(*aggs).select(F.explode(F.array(*items)).alias("r")).select("r.*")


FILL_FIELDS = [("runtime", "runtime", "running_time"), ("budget", "budget_kaggle", "budget_wiki"), ("revenue", "revenue", "box_office")]


def fallback_fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per filled field of movies: values from the catalog, from the wiki, or null."""
    r = films.reconciled(*_clean(spark, folder))
    aggs, items = [], []
    for i, (field, k, w) in enumerate(FILL_FIELDS):
        kc, wc = F.col(k), F.col(w)
        aggs += [
            F.count_if(kc.isNotNull() & (kc != 0)).alias(f"c{i}"),
            F.count_if((kc == 0) & wc.isNotNull()).alias(f"w{i}"),
            F.count_if(kc.isNull() | ((kc == 0) & wc.isNull())).alias(f"n{i}"),
        ]
        items.append(F.struct(F.lit(field).alias("field"), F.col(f"c{i}").cast("bigint").alias("from_catalog"),
                              F.col(f"w{i}").cast("bigint").alias("from_wiki"), F.col(f"n{i}").cast("bigint").alias("null_result")))
    return r.agg(*aggs).select(F.explode(F.array(*items)).alias("r")).select("r.*")


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Film ids carried by more than one filtered wiki record or catalog row."""
    wiki_ids = films.with_film_id(films.film_records(_recs(spark, folder))).select(
        F.lit("wiki_imdb_id").alias("source"), F.col("imdb_id").alias("key"))
    ids = F.array(*[F.struct(F.lit(f"catalog_{c}").alias("source"), F.col(c).alias("key")) for c in ("id", "imdb_id")])
    keys = wiki_ids.unionByName(_catalog(spark, folder).select(F.inline(ids)))
    return keys.filter(F.col("key").isNotNull()).groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") >= 2)


def wiki_catalog_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising how clean wiki and clean catalog rows meet."""
    wiki, cat = _clean(spark, folder)
    after = reconcile.strictly_after(F.col("release_date"), films.CONFLICT_WIKI_AFTER)
    before = reconcile.strictly_before(F.col("release_date"), films.CONFLICT_CATALOG_BEFORE)
    # Per film id, how many rows each side has and how many of them can be part of a date conflict.
    w = wiki.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("w"), F.count_if(after).alias("w_late"))
    c = cat.groupBy(F.col("imdb_id").alias("key")).agg(F.count(F.lit(1)).alias("c"), F.count_if(before).alias("c_early"))
    both = F.col("w").isNotNull() & F.col("c").isNotNull()
    counts = {
        "wiki_rows": F.col("w"), "catalog_rows": F.col("c"), "wiki_matched": F.when(both, F.col("w")),
        "catalog_matched": F.when(both, F.col("c")), "joined_rows": F.col("w") * F.col("c"),
        "date_conflicts": F.col("w_late") * F.col("c_early"),
        "movies_rows": F.col("w") * F.col("c") - F.col("w_late") * F.col("c_early"),
    }
    ids = w.join(c, F.col("imdb_id").eqNullSafe(F.col("key")), "full")
    return ids.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in counts.items()])


def language_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of the raw wiki Language values among the reconciled films."""
    wiki = films.clean_wiki_records(_recs(spark, folder), raw_keys=("Language",))
    v = films.src("Language")
    kind = V.kind(v)
    return films.reconciled(wiki, films.clean_catalog(_catalog(spark, folder))).select(
        F.when(kind == "string", V.as_string(v)).alias("language"),
        F.when(kind == "array", V.as_string_list(v)).alias("language_list"),
    ).groupBy("language", "language_list").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- ratings

def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per film and rating value (non-null users)."""
    return reconcile.group_count(_ratings(spark, folder), ["movieId", "rating"], "userId")


def pivot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rated film, one count column per rating value."""
    return films.rating_pivot(_ratings(spark, folder))


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The per-film rating-count table with empty cells as 0."""
    pivot = films.rating_pivot(_ratings(spark, folder))
    return reconcile.fill_nulls(pivot, films.rating_count_columns(pivot), 0)


def left_join_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean catalog row with its rating counts, 0 where none."""
    cat = films.clean_catalog(_catalog(spark, folder)).select("id")
    return films.attach_rating_counts(cat, _ratings(spark, folder), key="id")


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with their epoch seconds as zone-less UTC timestamps."""
    return films.converted_ratings(_ratings(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each rating value, nulls included, most frequent first."""
    return profile.value_counts(_ratings(spark, folder), "rating")


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of the ratings."""
    return profile.numeric_summary(_ratings(spark, folder), "rating")


def histogram_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of the rating values."""
    return profile.histogram_bins(_ratings(spark, folder), "rating", 10)


def rating_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many ratings and rated films match movies, only the catalog, or nothing.

    Ratings are first counted per film (map-side combined), so only one row
    per film meets the two film-id lists.
    """
    wiki, cat = _clean(spark, folder)
    movie_ids = films.movies_from_clean(wiki, cat).select(F.col("kaggle_id").alias("_m")).filter("_m is not null").distinct()
    cat_ids = cat.select(F.col("id").alias("_c")).filter("_c is not null").distinct()
    per_film = _ratings(spark, folder).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    tagged = (
        per_film.join(movie_ids, F.col("movieId") == F.col("_m"), "left")
        .join(cat_ids, F.col("movieId") == F.col("_c"), "left")
        .select(
            F.when(F.col("_m").isNotNull(), "in_movies").when(F.col("_c").isNotNull(), "catalog_only")
            .otherwise("unmatched").alias("status"),
            "movieId", "n",
        )
    )
    counts = tagged.groupBy("status").agg(F.sum("n").alias("ratings"), F.count("movieId").alias("films"))
    statuses = spark.createDataFrame([("in_movies",), ("catalog_only",), ("unmatched",)], "status string")
    return statuses.join(counts, "status", "left").select(
        "status", F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce(F.col("films"), F.lit(0)).cast("bigint").alias("films"),
    )


# ---------------------------------------------------------------- whole tables

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column names and types of each input table."""
    return profile.table_profile({n: read(spark, folder, n) for n in (WIKI, CATALOG, RATINGS)})


def ordered_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Wiki records by position: the first five, the last five and positions 3600 to 3604."""
    return profile.ordered_slice(_wiki(spark, folder), "ord", 5, 5, [(3600, 3605)]).select("position", "ord", "record")


def _ratings_target(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ratings twice to one versioned Parquet table in replace mode and read it back."""
    target = sinks.VersionedTarget(_ratings_target(spark, "table_replace"), "ratings")
    df = _ratings(spark, folder)
    sinks.table_replace(df, target)
    sinks.table_replace(df, target)
    return sinks.read_table(spark, target)


def table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create a new Parquet table of the ratings; a second create must fail and change nothing."""
    target = _ratings_target(spark, "table_create")
    df = _ratings(spark, folder)
    sinks.table_create(df, target)
    try:
        sinks.table_create(df, target)
    except AnalysisException as exists:
        if exists.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError("creating an existing table did not fail")
    return sinks.read_table(spark, target)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the ratings twice to a missing Parquet table, creating it first."""
    target = _ratings_target(spark, "table_append")
    df = _ratings(spark, folder)
    sinks.table_append(df, target)
    sinks.table_append(df, target)
    return sinks.read_table(spark, target)


def pattern_refinement_loop(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each draft of the money and running-time patterns, stage by stage, with all unmatched texts."""
    from reelsmith.plans import refine

    return refine.refinement_report(_wiki(spark, folder))


IN_PROCESS_DATABASE = "jdbc:derby:memory:reelsmith_{id};create=true"


def movies_database_export(spark: SparkSession, folder: str, url: str | None = None, table: str = "MOVIES") -> DataFrame:
    """Replace a database table with movies (lists as JSON text) and read it back.

    ``url`` is a JDBC URL; by default an in-process embedded database, which
    only this Spark process can see.
    """
    import uuid

    target = sinks.JdbcTarget(url or IN_PROCESS_DATABASE.format(id=uuid.uuid4().hex[:8]), table)
    return etl.movies_to_database(spark, movies(spark, folder), target)


def repeat_rating_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who rated some film more than once, as an automated account does.

    Per user with at least one repeat: ``ratings`` (rows), ``films`` (distinct
    films), ``repeated_films`` (films rated more than once), ``extra_ratings``
    (rows beyond the first per film) and ``most_per_film``, which sets accounts
    that keep re-rating apart from people who changed their mind.  Exact
    repeats of a row, which the export makes itself, count once.
    """
    r = _ratings(spark, folder).filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull()).distinct()
    per_pair = r.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_pair.groupBy("userId").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        F.count(F.lit(1)).alias("films"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_films"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_ratings"),
        F.max("n").alias("most_per_film"),
    )
    return per_user.filter(F.col("repeated_films") > 0)


def film_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated film: number of ratings, mean rating and the first and last rating times."""
    r = _ratings(spark, folder).filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return r.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        C.epoch_to_timestamp(F.min("timestamp")).alias("first_rated"),
        C.epoch_to_timestamp(F.max("timestamp")).alias("last_rated"),
    )


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The last step of movies on its own: the reconciled, filled table shaped to 31 named columns.

    Drops the redundant wiki columns (title, date, language, production
    companies), orders the rest and renames fifteen of them.
    """
    filled = films.with_fallbacks(films.reconciled(*_clean(spark, folder)))
    return films.shaped(filled)


def original_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of the catalog's original_language among the reconciled films, null being one value."""
    return movies(spark, folder).groupBy("original_language").agg(F.count(F.lit(1)).alias("rows"))


def movies_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the reconciled films that hold a single value, those dropped from the final table included."""
    wiki = films.clean_wiki_records(_recs(spark, folder), raw_keys=("year", "Release date"))
    raw = tuple(map(films.source_column, ("year", "Release date")))
    rows = films.movies_from_clean(wiki, films.clean_catalog(_catalog(spark, folder)), ("homepage", "poster_path", "status", "video", *raw))
    year, released = map(F.col, raw)
    year = F.when(~V.is_missing(year), F.to_json(year))
    return profile.constant_columns(rows.select(
        *[c for c in rows.columns if c not in raw], year.alias("year"), V.as_string_list(released).alias("Release date")))


def movie_links(spark: SparkSession, folder: str) -> DataFrame:
    """Which genres, companies, countries, languages, collections and people each film is linked to.

    Packed texts that don't parse are written to a table below the shared folder.
    """
    found, unread = links.movie_links(movies(spark, folder))
    sinks.table_create(unread, scratch_path(spark, "unread_links"))
    return found


def genre_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: films, their known budgets and revenues, and how users rated them."""
    return links.genre_returns(movies(spark, folder), _ratings(spark, folder))


def unmatched_film_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Wiki films without a catalog row, with the catalog films of the same title and about the same year."""
    return links.unmatched_film_candidates(_recs(spark, folder), films.clean_catalog(_catalog(spark, folder)))


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog brought up to date from a later export; malformed rows go to a quarantine table."""
    update = read(spark, folder, "film_catalog_update")
    return updates.refresh_catalog(
        _catalog(spark, folder), update, scratch_path(spark, "catalog"), scratch_path(spark, "quarantine"))


def etl_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The film job's tables, then brought up to date from a later catalog export and later ratings."""
    root = scratch_path(spark, "film_tables")
    etl.load_tables(spark, root, _recs(spark, folder), _catalog(spark, folder), _ratings(spark, folder))
    update, arrivals = read(spark, folder, "film_catalog_update"), read(spark, folder, "rating_arrivals")
    return etl.refresh_tables(spark, root, update, arrivals).read("movies_with_ratings")


def catalog_row_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines shifted by broken quoting, moved back where one offset realigns them."""
    first = _catalog(spark, folder).withColumn("line", F.lit(None).cast("bigint"))
    return updates.realigned_rows(first.unionByName(read(spark, folder, "film_catalog_update")))


def _ratings_as_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings so far and all later loads, as one stream."""
    reader = spark.readStream.schema(streams.RATINGS_SCHEMA).option("maxFileAge", streams.MAX_FILE_AGE)
    first, later = (reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet") for name in (RATINGS, "rating_arrivals"))
    return first.unionByName(later)


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current rating per film, kept up to date from a stream of ratings."""
    root = scratch_path(spark, "current_ratings")
    streams.maintain_current_ratings(_ratings_as_stream(spark, folder), root, f"{root}/checkpoint")
    return streams.current_ratings(spark, root)


def weekly_film_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated films of each week, kept up to date from a stream of ratings."""
    root = scratch_path(spark, "weekly_charts")
    streams.maintain_weekly_raters(_ratings_as_stream(spark, folder), root, f"{root}/checkpoint")
    return streams.weekly_charts(spark, root)


def similar_films(spark: SparkSession, folder: str) -> DataFrame:
    """For each film the ten films most liked by the same users, by their current ratings."""
    return audience.similar_films(current_ratings(spark, folder), movies(spark, folder))


def film_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each user the ten films they haven't rated and would probably rate highest.

    Ratings held out of a first training are written to a table below the shared
    folder, with their predictions, to judge them by.
    """
    ratings = staged(recommend.numbered(staged(current_ratings(spark, folder), "current_ratings")), "numbered_ratings")
    sinks.table_create(recommend.held_out_predictions(ratings), scratch_path(spark, "held_out_ratings"))
    return recommend.recommend(ratings, movies(spark, folder))


def popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact deciles, and the highest 1%, of the clean catalog's popularity."""
    shares = [tenth / 10 for tenth in range(11)] + [0.99]
    return ranks.exact_quantiles(films.clean_catalog(_catalog(spark, folder)), "popularity", shares)


def revenue_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """What each film probably earned, with estimates for films of known revenue to judge them by."""
    return revenue.revenue_estimates(movies(spark, folder))


def late_rating_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, how many ratings are older than the newest row of all earlier loads, and by how many seconds.

    Sizes the watermark of a rating stream: ``lateness_99`` is the delay that
    covers 99% of the load's rows.
    """
    arrivals = read(spark, folder, "rating_arrivals").select("load_id", "timestamp")
    earlier = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = arrivals.groupBy("load_id").agg(F.max("timestamp").alias("newest"))
    newest = newest.select("load_id", F.max("newest").over(earlier).alias("newest"))
    late = F.greatest(F.coalesce(F.col("newest") - F.col("timestamp"), F.lit(0)), F.lit(0)).alias("late")
    # Counted per lateness, so that the percentile is a running sum and no task holds all values of a load.
    counts = arrivals.join(newest, "load_id").groupBy("load_id", late).agg(F.count(F.lit(1)).alias("n"))
    load = Window.partitionBy("load_id")
    counts = counts.withColumn("ratings", F.sum("n").over(load)).withColumn("up_to", F.sum("n").over(load.orderBy("late")))
    return counts.groupBy("load_id").agg(
        F.max("ratings").alias("ratings"),
        F.sum(F.when(F.col("late") > 0, F.col("n")).otherwise(0)).alias("late_ratings"),
        F.max("late").alias("max_lateness"),
        F.min(F.when(100 * F.col("up_to") >= 99 * F.col("ratings"), F.col("late"))).alias("lateness_99"),
    )
