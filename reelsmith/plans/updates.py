"""Later deliveries of the film catalog: refreshing it, and realigning broken lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions import casts as C
from reelsmith.plans import films
from reelsmith.sources import sinks


def checked_update(update: DataFrame) -> DataFrame:
    """The non-adult rows of ``update`` with ``faults``, the names of the fields that don't convert."""
    def fault(name: str, to: str, required: bool = False):
        fine = C.converts(F.col(name), to)
        return F.when(~(fine if required else fine | F.col(name).isNull()), name)

    faults = F.array_compact(F.array(
        fault("id", "bigint", True), fault("budget", "bigint", True), fault("popularity", "double"), fault("release_date", "date")))
    return update.where("adult <=> 'False'").withColumn("faults", faults)


def merged_catalog(clean: DataFrame, update: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean catalog with the films of ``update`` replaced or added, and the malformed rows of ``update``.

    ``update`` has the catalog's text columns and ``line``, its order; a film's
    last well-formed row counts.  Malformed rows come as delivered, with ``faults``.
    """
    checked = checked_update(update)
    last = Window.partitionBy(F.col("id").try_cast("bigint")).orderBy(F.desc("line"))
    newest = checked.where("size(faults) = 0").withColumn("rank", F.row_number().over(last)).where("rank = 1")
    # Checkpointed, so that the strict conversions only ever see well-formed rows.
    newest = films.clean_catalog(newest.select(*films.CATALOG_COLUMNS).checkpoint())
    kept = clean.join(newest.select("id"), "id", "left_anti")
    return newest.unionByName(kept), checked.where("size(faults) > 0")


def refresh_catalog(catalog: DataFrame, update: DataFrame, target, quarantine) -> DataFrame:
    """Write the clean catalog as :func:`merged_catalog` brings it up to date; returns the written table.

    Malformed rows go to the ``quarantine`` table.  Both tables are replaced, so
    a rerun changes nothing.  A malformed ``catalog`` row fails the job.
    """
    merged, faulty = merged_catalog(films.clean_catalog(catalog), update)
    sinks.table_replace(faulty, quarantine)
    sinks.table_replace(merged, target)
    return sinks.read_table(catalog.sparkSession, target)


def realigned_rows(rows: DataFrame) -> DataFrame:
    """Rows whose ``adult`` is no flag, moved right by the one offset that makes them a catalog row.

    An offset fits if it pushes no value past the last column, puts a date into
    ``release_date`` and a flag into ``video``.  ``field_offset`` is null, and the
    row as stored, if none fits or several do.
    """
    names = films.CATALOG_COLUMNS
    values = F.array(*names)

    def moved(name: str, k):
        return F.get(values, F.lit(names.index(name)) - k)

    def fits(k):
        date = moved("release_date", k)
        return (
            F.forall(F.slice(values, F.lit(len(names) + 1) - k, k), lambda v: v.isNull())
            & date.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
            & moved("video", k).isin("True", "False"))

    offsets = F.filter(F.sequence(F.lit(1), F.lit(len(names) - 1)), fits)
    broken = rows.where("adult IS NULL OR adult NOT IN ('True', 'False')")
    broken = broken.withColumn("field_offset", F.when(F.size(offsets) == 1, F.get(offsets, F.lit(0))))
    shift = F.coalesce("field_offset", F.lit(0))
    return broken.select("line", "field_offset", *[moved(name, shift).alias(name) for name in names])
