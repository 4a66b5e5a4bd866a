"""The film-catalog reconciliation job, composed from the generic operators.

Inputs are three raw tables:

* wiki records, ``(ord, record)`` with one scraped infobox JSON object per row;
* the catalog export, 24 text columns;
* ratings, ``(userId, movieId, rating, timestamp)``.

Outputs are ``movies`` (31 reconciled columns), ``movies_with_ratings`` (plus
one count column per rating value) and ``ratings`` (timestamps converted).
Every film-specific key list, threshold and policy lives in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import casts as C
from reelsmith.functions import text as T
from reelsmith.functions import variants as V
from reelsmith.operators import clean, records, reconcile

# Alternate-title keys folded into one alt_titles map, as they appear in infoboxes.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]

# Canonical infobox key -> synonym keys, highest priority first; the canonical key itself comes last.
SYNONYMS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}

# Output name -> canonical key for the list-valued people and business fields.
WIKI_LIST_FIELDS = {
    "language": "Language",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
    "production_companies": "Production company(s)",
}

WIKI_TEXT_FIELDS = {"url": "url", "imdb_link": "imdb_link", "title": "title"}

CLEAN_WIKI_COLUMNS = [
    "ord", "imdb_id", "url", "imdb_link", "title", "box_office", "budget", "release_date", "running_time",
    "language", "country", "distributor", "producers", "director", "starring", "cinematography",
    "editors", "writers", "composers", "based_on", "production_companies",
]

CATALOG_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id", "original_language",
    "original_title", "overview", "popularity", "poster_path", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "status", "tagline", "title", "video",
    "vote_average", "vote_count",
]

# The 31 movies columns in output order, as (output name, joined-table column).
MOVIES_COLUMNS = [
    ("imdb_id", "imdb_id"), ("kaggle_id", "kaggle_id"), ("title", "title_kaggle"),
    ("original_title", "original_title"), ("tagline", "tagline"), ("belongs_to_collection", "belongs_to_collection"),
    ("wikipedia_url", "url"), ("imdb_link", "imdb_link"), ("runtime", "runtime"), ("budget", "budget_kaggle"),
    ("revenue", "revenue"), ("release_date", "release_date_kaggle"), ("popularity", "popularity"),
    ("vote_average", "vote_average"), ("vote_count", "vote_count"), ("genres", "genres"),
    ("original_language", "original_language"), ("overview", "overview"), ("spoken_languages", "spoken_languages"),
    ("country", "country"), ("production_companies", "production_companies"),
    ("production_countries", "production_countries"), ("distributor", "distributor"), ("producers", "producers"),
    ("director", "director"), ("starring", "starring"), ("cinematography", "cinematography"),
    ("editors", "editors"), ("writers", "writers"), ("composers", "composers"), ("based_on", "based_on"),
]
LIST_COLUMNS = [
    "country", "distributor", "producers", "director", "starring", "cinematography",
    "editors", "writers", "composers", "based_on",
]

# Matched pairs whose wiki date is after this day while the catalog date is before the next are wrong matches.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_CATALOG_BEFORE = "1965-01-01"

# Catalog value -> wiki fallback used where the catalog holds 0.
FALLBACKS = {"runtime": "running_time", "budget_kaggle": "budget_wiki", "revenue": "box_office"}

SPARSE_THRESHOLD = 0.9


# ---------------------------------------------------------------- wiki records

def wiki_records(raw: DataFrame) -> DataFrame:
    """Raw ``(ord, record)`` rows as ``(ord, rec)`` records."""
    return records.parse_records(raw).select("ord", "rec")


def film_records(recs: DataFrame) -> DataFrame:
    """Records that describe films: a director key, an IMDb link key and no episode count."""
    return records.key_presence_filter(
        recs, any_of=["Director", "Directed by"], all_of=["imdb_link"], none_of=["No. of episodes"]
    )


def with_film_id(recs: DataFrame) -> DataFrame:
    """Add ``imdb_id``, the film id inside the record's IMDb link."""
    return recs.withColumn("imdb_id", T.extract_id(V.as_string(F.col("rec")["imdb_link"])))


def canonical_records(recs: DataFrame) -> DataFrame:
    """Fold alternate titles into ``alt_titles`` and merge synonym keys."""
    folded = records.fold_keys_to_map(recs, ALT_TITLE_KEYS, "alt_titles")
    return records.merge_synonym_keys(folded, SYNONYMS)


def first_per_film(recs: DataFrame) -> DataFrame:
    """The first record per film id in ``ord`` order (records without an id share one key)."""
    return clean.dedup_keep_first(recs, ["imdb_id"], ["ord"])


def deduplicated_film_records(raw: DataFrame) -> DataFrame:
    """Filtered, id-keyed, canonical and de-duplicated wiki records: ``(ord, rec, imdb_id)``."""
    return deduplicated_records(wiki_records(raw))


def deduplicated_records(recs: DataFrame) -> DataFrame:
    """As :func:`deduplicated_film_records`, from parsed ``(ord, rec)`` records.

    The records keep their raw keys; read canonical fields with
    :func:`canonical_value`, which resolves synonyms without rebuilding maps.
    """
    return first_per_film(with_film_id(film_records(recs)))


def canonical_value(rec: Column, key: str) -> Column:
    """The value a canonical record holds for ``key``: the winning synonym, or the key itself."""
    return records.resolve_synonyms(rec, SYNONYMS[key]) if key in SYNONYMS else rec[key]


def joined_text(v: Column) -> Column:
    """A canonical field's value as one text: its items joined with single spaces."""
    return F.array_join(V.as_string_list(v), " ")


PARSED_SOURCE_KEYS = {
    "box_office": "Box office", "budget": "Budget", "release_date": "Release date", "running_time": "Running time",
}
PARSED_TYPES = {"box_office": "double", "budget": "double", "release_date": "date", "running_time": "double"}
SOURCE_KEYS = list(dict.fromkeys(
    list(WIKI_TEXT_FIELDS.values()) + list(PARSED_SOURCE_KEYS.values()) + list(WIKI_LIST_FIELDS.values())
))


def source_column(key: str) -> str:
    """Column name holding a canonical key's raw value in :func:`canonical_fields`."""
    return "src_" + "".join(ch if ch.isalnum() else "_" for ch in key)


def canonical_fields(dedup: DataFrame, raw_keys: tuple[str, ...] = ()) -> DataFrame:
    """``ord``, ``imdb_id`` and the raw (variant) value of every canonical key the output needs, and of ``raw_keys``.

    Each value is resolved once here; later steps read the column instead of
    repeating the synonym lookup.
    """
    rec = F.col("rec")
    return dedup.select("ord", "imdb_id", *[canonical_value(rec, k).alias(source_column(k)) for k in dict.fromkeys([*SOURCE_KEYS, *raw_keys])])


def src(key: str) -> Column:
    return F.col(source_column(key))


def with_parsed_fields(fields: DataFrame, statuses: bool = True) -> DataFrame:
    """Add the four parsed fields (and their ``<name>_status``) to :func:`canonical_fields` output."""
    def st(name):
        return f"{name}_status" if statuses else None

    return T.run_steps(
        fields,
        T.money_steps(V.join_text_list(src("Box office")), "box_office", st("box_office")),
        T.money_steps(V.join_text_list(src("Budget")), "budget", st("budget"), strip_cites=True),
        T.release_date_steps(V.join_text_list(src("Release date")), "release_date", st("release_date")),
        T.running_time_steps(joined_text(src("Running time")), "running_time", st("running_time")),
    )


def clean_wiki(raw: DataFrame) -> DataFrame:
    """Raw ``(ord, record)`` wiki rows to the typed table; see :func:`clean_wiki_records`."""
    return clean_wiki_records(wiki_records(raw))


def clean_wiki_records(recs: DataFrame, raw_keys: tuple[str, ...] = ()) -> DataFrame:
    """Parsed wiki records ``(ord, rec)`` to a typed table with one row per film id.

    Filtered by key presence, de-duplicated keep-first, then every output
    field is read from its canonical key.  A key that is at least 90% null
    over the de-duplicated rows yields an all-null column of the same type,
    so the schema never depends on the data; the decision costs one
    aggregate job whose one-row result reaches the driver.  The canonical
    fields are checkpointed (below ``spark.checkpoint.dir``), so the decision
    and the result read them once, without re-parsing or re-shuffling the
    raw records.  ``raw_keys`` adds the unconverted values of further keys, each
    under its :func:`source_column`.
    """
    fields = canonical_fields(deduplicated_records(recs), raw_keys).checkpoint()
    kept = clean.kept_columns(fields, {k: src(k) for k in SOURCE_KEYS}, threshold=SPARSE_THRESHOLD)
    parsed = with_parsed_fields(fields, statuses=False)

    def gate(key: str, value: Column, dtype: str) -> Column:
        return value if kept[key] else F.lit(None).cast(dtype)

    cols = {"ord": F.col("ord"), "imdb_id": F.col("imdb_id")}
    for out, key in WIKI_TEXT_FIELDS.items():
        cols[out] = gate(key, V.as_string(src(key)), "string")
    for out, key in PARSED_SOURCE_KEYS.items():
        cols[out] = gate(key, F.col(out), PARSED_TYPES[out])
    for out, key in WIKI_LIST_FIELDS.items():
        cols[out] = gate(key, V.as_string_list(src(key)), "array<string>")
    return parsed.select(*[cols[c].alias(c) for c in CLEAN_WIKI_COLUMNS], *map(source_column, raw_keys))


# ---------------------------------------------------------------- catalog

def catalog_flag_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose ``adult`` text is exactly 'False', without that column."""
    return clean.keep_flag_rows(catalog, "adult", "False")


STRICT_FIELDS = ("budget", "id", "popularity", "release_date")


def strict_conversions(fields=STRICT_FIELDS) -> dict[str, Column]:
    """The strict conversions of the catalog's numeric and date text, each raising on malformed text."""
    conv = {
        "budget": C.strict_long(F.col("budget"), "budget", required=True),
        "id": C.strict_long(F.col("id"), "id"),
        "popularity": C.strict_double(F.col("popularity"), "popularity"),
        "release_date": C.strict_date(F.col("release_date"), "release_date"),
    }
    return {f: conv[f] for f in fields}


def kept_and_converted(catalog: DataFrame, fields=STRICT_FIELDS) -> DataFrame:
    """Catalog rows whose adult text is exactly 'False', every strict field checked.

    The check is a filter, so it runs on every kept row: a projection alone
    would be evaluated lazily and skipped for rows that a later join or a
    count never reads, letting malformed text through.  The conversions are
    guarded by the adult flag, so dropped rows are never converted whatever
    order the planner evaluates predicates in.
    """
    guard = F.col("adult").eqNullSafe(F.lit("False"))
    ok = F.lit(True)
    for name, conv in strict_conversions(fields).items():
        present = conv.isNotNull()
        ok = ok & (present if name == "budget" else (F.col(name).isNull() | present))
    return catalog.filter(guard).filter(F.when(guard, ok).otherwise(F.lit(True)))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Keep non-adult rows and type the columns, failing on malformed numbers or dates.

    The row filter runs before any conversion (see :func:`kept_and_converted`).
    """
    kept = kept_and_converted(catalog)
    guard = F.col("adult").eqNullSafe(F.lit("False"))
    typed = {
        **{name: F.when(guard, conv) for name, conv in strict_conversions().items()},
        "video": C.flag_to_boolean(F.col("video")),
        "runtime": C.number_or_null(F.col("runtime")),
        "revenue": C.number_or_null(F.col("revenue")),
        "vote_average": C.number_or_null(F.col("vote_average")),
        "vote_count": C.number_or_null(F.col("vote_count"), "bigint"),
    }
    out = [typed[c].alias(c) if c in typed else F.col(c) for c in catalog.columns if c != "adult"]
    return kept.select(*out)


# ---------------------------------------------------------------- reconciliation

WIKI_JOIN_COLUMNS = [
    "ord", "imdb_id", "url", "imdb_link", "title", "budget", "release_date", "running_time", "box_office",
    "country", "distributor", "producers", "director", "starring", "cinematography", "editors", "writers",
    "composers", "based_on",
]


def matched(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean wiki rows joined to clean catalog rows on ``imdb_id``, nulls matching.

    Shared names get ``_wiki`` and ``_kaggle``; the catalog id is ``kaggle_id``.
    """
    left = wiki.select(*WIKI_JOIN_COLUMNS, *(c for c in wiki.columns if c not in CLEAN_WIKI_COLUMNS))
    right = catalog.withColumnRenamed("id", "kaggle_id")
    return reconcile.join_with_suffixes(left, right, "imdb_id", ("_wiki", "_kaggle"))


def date_conflict() -> Column:
    """A wiki date after 1996 with a catalog date before 1965, both strict; nulls never conflict."""
    return reconcile.conflict_condition(
        F.col("release_date_wiki"), F.col("release_date_kaggle"), CONFLICT_WIKI_AFTER, CONFLICT_CATALOG_BEFORE
    )


def with_fallbacks(df: DataFrame) -> DataFrame:
    """Catalog runtime, budget and revenue, or the wiki value where the catalog holds 0."""
    for primary, fallback in FALLBACKS.items():
        df = df.withColumn(primary, reconcile.fill_zero_from_fallback(F.col(primary), F.col(fallback)).cast("double"))
    return df


def reconciled(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched pairs minus the date conflicts, before the fallbacks are applied."""
    return reconcile.drop_rows(matched(wiki, catalog), date_conflict())


def movies_from_clean(wiki: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 31-column movies table from clean wiki and clean catalog tables.

    ``keep`` adds joined-table columns (such as the wiki ``ord``) after the 31.
    """
    filled = with_fallbacks(reconciled(wiki, catalog))
    return shaped(filled, keep)


def shaped(filled: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The joined, filled table reduced to the 31 movies columns, ordered and renamed."""
    columns = [src for _, src in MOVIES_COLUMNS] + list(keep)
    renames = {src: out for out, src in MOVIES_COLUMNS}
    return clean.project_rename(filled, columns, renames)


def movies(raw_wiki: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Reconciled films: catalog values first, wiki values where the catalog has 0."""
    return movies_from_clean(clean_wiki(raw_wiki), clean_catalog(raw_catalog))


# ---------------------------------------------------------------- ratings

RATING_INDEX, RATING_PIVOT, RATING_COUNTED = "movieId", "rating", "userId"


def rating_column_name(v: float) -> str:
    return reconcile.default_pivot_name("rating_")(v)


def rating_pivot(ratings: DataFrame, values=None) -> DataFrame:
    """One row per rated film, one count column per rating value (null where none)."""
    return reconcile.pivot_counts(ratings, RATING_INDEX, RATING_PIVOT, RATING_COUNTED, values, rating_column_name)


def rating_count_columns(pivot: DataFrame) -> list[str]:
    return [c for c in pivot.columns if c != RATING_INDEX]


def attach_rating_counts(films: DataFrame, ratings: DataFrame, key: str = "kaggle_id", values=None) -> DataFrame:
    """Every film row with its per-rating counts, 0 where it has none.

    Ratings are aggregated to one row per film before the join, so the join
    never sees raw ratings and preserves the film row count.
    """
    pivot = rating_pivot(ratings, values)
    return reconcile.left_join_counts(films, pivot, key, RATING_INDEX, rating_count_columns(pivot))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """``(movieId, rating, count)``: ratings per film and value, of non-null users."""
    return reconcile.group_count(ratings, [RATING_INDEX, RATING_PIVOT], RATING_COUNTED)


def attach_counts(films: DataFrame, counts: DataFrame, key: str = "kaggle_id") -> DataFrame:
    """As :func:`attach_rating_counts`, from the counts that :func:`rating_counts` gives."""
    pivot = reconcile.pivot_of_counts(counts, RATING_INDEX, RATING_PIVOT, "count", rating_column_name)
    return reconcile.left_join_counts(films, pivot, key, RATING_INDEX, rating_count_columns(pivot))


def movies_with_ratings(raw_wiki: DataFrame, raw_catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    return attach_rating_counts(movies(raw_wiki, raw_catalog), ratings)


def converted_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with epoch-second timestamps as zone-less UTC timestamps."""
    return ratings.withColumn("timestamp", C.epoch_to_timestamp(F.col("timestamp")))
