"""Checks and history of single scan records: which may be loaded, which labels
nobody knows, and what was known of a delivery at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow import schemas
from parcelflow.functions.columns import outcome_from_flag
from parcelflow.operators.cleaning import standardize_labels
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.plans.cleaning import RAW_COLUMN_LIST, STANDARDIZE_ZONE_LABELS_SQL, STRIPPED_LABEL_SQL
from parcelflow.session import work_path
from parcelflow.sources.tables import DeliveryTables

CHECKED_SCHEMA = T.StructType([*schemas.RAW_SCHEMA.fields, T.StructField("broken", T.ArrayType(T.StringType())),
                               T.StructField("accepted", T.BooleanType())])
# Columns that differ between two records even if nothing new is known.
ARRIVAL_COLUMNS = ("record_seq", "received_at")


def broken_rules(zone_known: Column) -> Column:
    """Names of the rules that a raw record breaks. Unknown values break none,
    except for the promised end and the zone."""
    delivered, dispatched = F.col("delivered_time"), F.col("dispatch_time")
    rules = {
        "id_malformed": ~F.col("delivery_id").rlike(r"\AD[0-9]{12}\z"),
        "promise_missing": F.col("promised_window_end").isNull(),
        "zone_unknown": ~zone_known,
        "too_fast": delivered < F.timestamp_add("MINUTE", F.lit(4), dispatched),
        "too_low": F.greatest(F.col("distance_km") < 0.5, F.col("package_weight_kg") < 0.2, F.col("shipment_volume") < 1, F.col("transport_cost") < 15),
        "outcome_contradicts": F.col("delivery_outcome") != outcome_from_flag(),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def check_feed(feed: DataFrame, aliases: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Split ``feed`` into accepted and quarantined records: one Parquet table at
    ``path``, partitioned by ``accepted``, with the raw columns and the rules
    ``broken``. Replayed records are written once."""
    once = feed.dropDuplicates(["record_seq"]).withColumn("_label", F.col("zone_id"))
    known = broadcast_if_small(zones.select(F.col("zone_id").alias("_zone")).distinct())
    labelled = standardize_labels(once, aliases, label="_label")
    checked = labelled.join(known, F.col("_label") == F.col("_zone"), "left").withColumn("broken", broken_rules(F.col("_zone").isNotNull()))
    checked.select(*feed.columns, "broken", (F.size("broken") == 0).alias("accepted")).write.partitionBy("accepted").parquet(path)
    return feed.sparkSession.read.schema(CHECKED_SCHEMA).parquet(path)


# --- queries -------------------------------------------------------------


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw record before it is loaded; returns each broken rule of the
    records kept in quarantine."""
    t = DeliveryTables(spark, data_dir)
    checked = check_feed(t.feed(), t.aliases(), t.zones(), work_path(spark, "checked_feed"))
    return checked.where(~F.col("accepted")).select("record_seq", F.explode("broken").alias("rule"), "delivery_id")


def delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each delivery with the time span in which it was the
    known state, so that a past figure or a disputed re-scan can be traced.

    Of records that arrive together the one with the highest number counts. One that
    changes nothing starts no version. All steps use one order of the feed by delivery.
    """
    feed = DeliveryTables(spark, data_dir).feed()
    arrivals = Window.partitionBy("delivery_id").orderBy("received_at", "record_seq")
    state = F.struct(*[c for c in feed.columns if c not in ARRIVAL_COLUMNS])
    followed = feed.withColumn("_next", F.lead("received_at").over(arrivals))
    seen = followed.where("_next is null or received_at is distinct from _next").withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(arrivals)))
    versions = seen.where("_changed").withColumns({
        "version": F.row_number().over(arrivals), "valid_from": F.col("received_at"), "valid_to": F.lead("received_at").over(arrivals)})
    return versions.select("delivery_id", "version", "valid_from", "valid_to", *[c for c in feed.columns if c not in ("delivery_id", "received_at")])


def zone_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar known zones of each label that standardisation leaves
    unknown, with the records affected, to extend the alias table.

    Similarity is the edit distance to a zone's name or alias in lower case. Only
    distinct labels are compared, each with the few known names.
    """
    t = DeliveryTables(spark, data_dir)
    labels = standardize_labels(t.feed().groupBy("zone_id").agg(F.count("*").alias("rows")), t.aliases())
    zones = t.zones().select("zone_id").distinct()
    unknown = labels.where("zone_id is not null").join(zones, "zone_id", "left_anti").groupBy("zone_id").agg(F.sum("rows").alias("rows"))
    names = zones.select("zone_id", F.col("zone_id").alias("name")).union(t.aliases().join(zones, "zone_id", "left_semi").select("zone_id", "alias"))
    known = names.agg(F.collect_set(F.struct("zone_id", F.lower("name").alias("name")))).scalar()
    pairs = unknown.withColumn("_known", known).select(F.col("zone_id").alias("label"), "rows", F.inline("_known").alias("suggested_zone", "name"))
    distances = pairs.groupBy("label", "suggested_zone", "rows").agg(F.min(F.levenshtein(F.lower("label"), F.col("name"))).alias("distance"))
    nearest = F.min("distance").over(Window.partitionBy("label"))
    return distances.withColumn("_nearest", nearest).where("distance = _nearest").select("label", "suggested_zone", "distance", "rows")


# --- equivalent SQL (DuckDB) ---------------------------------------------

FEED_QUARANTINE_SQL = f"""
WITH once AS (SELECT DISTINCT ON (record_seq) *, {STRIPPED_LABEL_SQL} AS stripped FROM delivery_records),
labelled AS (SELECT o.*, coalesce(a.zone_id, o.stripped) AS label FROM once o LEFT JOIN zone_aliases a ON o.stripped = a.alias)
SELECT record_seq, 'id_malformed' AS rule, delivery_id FROM once WHERE NOT regexp_full_match(delivery_id, 'D[0-9]{{12}}')
UNION ALL SELECT record_seq, 'promise_missing', delivery_id FROM once WHERE promised_window_end IS NULL
UNION ALL SELECT record_seq, 'zone_unknown', delivery_id FROM labelled
          WHERE label IS NULL OR label NOT IN (SELECT zone_id FROM zones)
UNION ALL SELECT record_seq, 'too_fast', delivery_id FROM once WHERE delivered_time - dispatch_time < INTERVAL 4 MINUTE
UNION ALL SELECT record_seq, 'too_low', delivery_id FROM once
          WHERE distance_km < 0.5 OR package_weight_kg < 0.2 OR shipment_volume < 1 OR transport_cost < 15
UNION ALL SELECT record_seq, 'outcome_contradicts', delivery_id FROM once
          WHERE delivery_outcome <> CASE WHEN first_attempt_success THEN 'DELIVERED' ELSE 'REDELIVERY_REQUIRED' END
"""

STATE_COLUMN_LIST = ", ".join(c for c in schemas.RAW_NAMES if c not in ARRIVAL_COLUMNS)

DELIVERY_HISTORY_SQL = f"""
WITH latest AS (
  SELECT {RAW_COLUMN_LIST}, row({STATE_COLUMN_LIST})::VARCHAR AS state FROM delivery_records
  QUALIFY row_number() OVER (PARTITION BY delivery_id, received_at ORDER BY record_seq DESC) = 1),
compared AS (SELECT *, lag(state) OVER (PARTITION BY delivery_id ORDER BY received_at) AS earlier FROM latest),
versions AS (SELECT * FROM compared WHERE state IS DISTINCT FROM earlier)
SELECT delivery_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       {", ".join(c for c in schemas.RAW_NAMES if c not in ("delivery_id", "received_at"))}
FROM versions WINDOW w AS (PARTITION BY delivery_id ORDER BY received_at)
"""

ZONE_ALIAS_SUGGESTIONS_SQL = f"""
WITH labels AS (SELECT zone_id AS label, sum(rows)::BIGINT AS rows FROM ({STANDARDIZE_ZONE_LABELS_SQL})
                WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones) GROUP BY zone_id),
names AS (SELECT zone_id, zone_id AS name FROM zones
          UNION SELECT zone_id, alias FROM zone_aliases WHERE zone_id IN (SELECT zone_id FROM zones)),
compared AS (SELECT label, zone_id, min(levenshtein(lower(label), lower(name)))::INTEGER AS distance, rows
             FROM labels, names GROUP BY label, zone_id, rows)
SELECT label, zone_id AS suggested_zone, distance, rows FROM compared
QUALIFY distance = min(distance) OVER (PARTITION BY label)
"""
