"""Data-quality, audit and reconciliation jobs over the landed inputs.

These explain where rows go between raw files and the gold fact: lines that
cannot be parsed, files delivered twice, repeated lines, late landings,
readings too large for the gold type, and bridge rows that point nowhere.
Quarantine and audit results are written to the session's warehouse under
the ``quality`` layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch.functions import cleaning as C
from plantwatch.operators.sequence import hours_between
from plantwatch.plans.analyses import average_failures_per_asset_by_group, rank_sensor_failures
from plantwatch.plans.layers import (
    EQUIPMENT_KEYS,
    Layers,
    failures,
    parse_log_lines,
    star_failure_counts,
    with_layers,
    with_sensor_id,
)
from plantwatch.session import checkpoint_root, warehouse_root
from plantwatch.sources.tables import append_table, overwrite_table, scan_table, table_exists, table_path

REDELIVERED_FOLDER = "redelivered/"
#: Lines that one task groups by their whole text.
LINES_PER_TASK = 500_000

LOG_QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType())])
EQUIPMENT_QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
INGEST_AUDIT = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()), T.StructField("parsed", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("min_event", T.TimestampNTZType()),
    T.StructField("max_event", T.TimestampNTZType())])


def _count() -> F.Column:
    return F.count(F.lit(1))


def logical_path(path: F.Column | str) -> F.Column:
    """A file's path with the ``redelivered/`` folder removed, naming all its deliveries."""
    c = F.col(path) if isinstance(path, str) else path
    return F.replace(c, F.lit(REDELIVERED_FOLDER), F.lit(""))


# --- DataFrame forms ------------------------------------------------------------------

def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """Non-empty log lines that give no usable reading, with the first failing check."""
    parsed = parse_log_lines(lines, keep=("file_path", "line"))
    reason = (F.when(F.col("sensor_code").isNull() | (F.col("sensor_code") == ""), "no_sensor")
              .when(F.col("log_datetime").isNull(), "bad_time")
              .when(F.col("log_type").isNull(), "no_level")
              .when(F.col("temperature").isNull() & F.col("vibration").isNull(), "no_reading"))
    return parsed.select("file_path", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_equipment_lines(equipment_lines: DataFrame) -> DataFrame:
    """Non-empty equipment lines that give no usable record, with the first failing check."""
    v = C.json_object("line", *EQUIPMENT_KEYS)
    rows = equipment_lines.where(F.col("line") != "").select(
        "file_path", "line_no", "line",
        v.isNotNull().alias("_obj"), C.json_long(v, "equipment_id").alias("_id"),
        C.json_string(v, "name").alias("_name"), C.json_string(v, "group_name").alias("_group"))
    reason = (F.when(~F.col("_obj"), "not_json").when(F.col("_id").isNull(), "bad_id")
              .when(F.col("_name").isNull(), "no_name").when(F.col("_group").isNull(), "no_group"))
    return rows.select("file_path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the first delivery of each logical file (earliest landing, then shorter path).

    Deliveries are reduced to one row per file before the choice, so only a
    per-file table is ordered; the lines are then kept with a semi-join.
    """
    files = lines.groupBy("file_path").agg(F.max("file_modified").alias("file_modified"))
    best = files.groupBy(logical_path("file_path").alias("_logical")).agg(
        F.min(F.struct("file_modified", F.length("file_path").alias("_len"), "file_path")).alias("_b"))
    keep = best.select(F.col("_b.file_path").alias("file_path"))
    return lines.join(keep, "file_path", "left_semi").select("file_path", "file_modified", "line")


def unusual_files(lines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Log files whose share of failures lies over ``threshold`` standard errors from their gateway's median share.

    A gateway is the file's name without its folders.  Lines are first counted per file, so the exact
    median is taken over one number per file.  A gateway that usually has no failure, or nothing
    else, has no standard error: each file with another share is listed, with ``z`` NULL.
    """
    files = parse_log_lines(lines, keep=("file_path",)).groupBy("file_path").agg(
        _count().alias("lines"), F.count_if(C.is_failure("log_type")).alias("failures"))
    files = files.withColumns({"gateway": F.substring_index("file_path", "/", -1), "failure_share": F.col("failures") / F.col("lines")})
    usual = files.groupBy("gateway").agg(F.median("failure_share").alias("usual_share"))
    u = F.col("usual_share")
    z = F.when((u > 0) & (u < 1), (F.col("failure_share") - u) / F.sqrt(u * (1 - u) / F.col("lines")))
    return (files.join(usual, "gateway").withColumn("z", z)
            .where((F.abs("z") > threshold) | (F.col("z").isNull() & (F.col("failure_share") != u)))
            .select("file_path", "gateway", "lines", "failures", "failure_share", "usual_share", "z"))


def parse_steps(lines: DataFrame) -> DataFrame:
    """Every intermediate value of the log-line parse, one row per non-empty line.

    For inspecting why a line parsed as it did: the raw fields, the texts
    each rule extracts, the typed silver values and the gold decimals.
    """
    f1, f2, f3, _f4, f5, f6 = C.split_fields("line", "\t", 6)
    date_text = C.bracketed_text(f1)
    temp_text, vib_text = C.temperature_text(f5), C.vibration_text(f6)
    code = C.sensor_code(f3)
    temp, vib = C.reading_to_double(temp_text), C.reading_to_double(vib_text)
    kind = F.when(C.is_dash_time(date_text), "dash_time").when(C.is_slash_date(date_text), "slash_date")
    return lines.where(F.col("line") != "").select(
        "file_path", "line", date_text.alias("date_text"), kind.alias("date_kind"),
        C.parse_log_datetime(date_text).alias("log_datetime"), f2.alias("log_type"),
        f3.alias("sensor_text"), code.alias("sensor_code"), C.text_to_bigint(code).alias("sensor_id"),
        temp_text.alias("temperature_text"), temp.alias("temperature"),
        C.to_gold_reading(temp).alias("gold_temperature"),
        vib_text.alias("vibration_text"), vib.alias("vibration"), C.to_gold_reading(vib).alias("gold_vibration"))


def dealt_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines dealt out by ``keys`` to so many tasks that each gets about ``LINES_PER_TASK``, however many there are.

    Grouping whole lines keeps nearly all of them in memory.  Dealt out first, they are grouped
    only where a task's share is bounded, and not once more by the tasks that read them.
    """
    return lines.repartition(lines.count() // LINES_PER_TASK + 1, *keys)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines written two or more times in the same file."""
    return (dealt_lines(lines, "file_path", "line").where(F.col("line") != "").groupBy("file_path", "line").agg(_count().alias("copies"))
            .where(F.col("copies") >= 2))


def redeliveries(lines: DataFrame) -> DataFrame:
    """Files delivered more than once and whether all deliveries hold the same multiset of lines.

    Exact: each line's count is compared across deliveries.  Only lines of files that were
    delivered more than once are read for that, and no file's lines are collected.
    """
    files = lines.groupBy("file_path").agg(F.max("file_modified").alias("_landed")).withColumn("logical_path", logical_path("file_path"))
    multi = files.groupBy("logical_path").agg(
        _count().alias("deliveries"), F.min("_landed").alias("first_landed"), F.max("_landed").alias("last_landed")).where(F.col("deliveries") >= 2)
    again = lines.select("file_path", "line", logical_path("file_path").alias("logical_path")).join(multi.select("logical_path", "deliveries"), "logical_path")
    spread = (dealt_lines(again, "logical_path", "line").groupBy("logical_path", "deliveries", "line", "file_path").agg(_count().alias("_c"))
              .groupBy("logical_path", "deliveries", "line").agg(_count().alias("_in"), F.min("_c").alias("_lo"), F.max("_c").alias("_hi")))
    differs = spread.groupBy("logical_path").agg(F.max((F.col("_in") != F.col("deliveries")) | (F.col("_lo") != F.col("_hi"))).alias("_diff"))
    return multi.join(differs, "logical_path", "left").select(
        "logical_path", "deliveries", "first_landed", "last_landed", (~F.coalesce("_diff", F.lit(False))).alias("same_content"))


def date_format_profile(lines: DataFrame) -> DataFrame:
    """Non-empty lines per bracketed date format, and how many of each give no time."""
    f1 = C.split_fields("line", "\t", 1)[0]
    text = C.bracketed_text(f1)
    fmt = (F.when(C.is_dash_time(text), "dash_time").when(C.is_slash_date(text), "slash_date")
           .when(text.isNull() | (text == ""), "missing").otherwise("other"))
    rows = lines.where(F.col("line") != "").select(fmt.alias("format"),
                                                    C.parse_log_datetime(text).alias("_ts"))
    return rows.groupBy("format").agg(_count().alias("lines"),
                                      F.count(F.when(F.col("_ts").isNull(), 1)).alias("unparsed"))


def overflow_readings(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Fact rows whose silver reading is present but does not fit the gold decimal type."""
    readings = with_sensor_id(logs).where(F.col("sensor_id").isNotNull())
    bridge = relation.where(F.col("sensor_id").isNotNull())
    j = readings.join(bridge, "sensor_id").select(
        "sensor_id", F.col("equipment_id").alias("asset_id"), "log_datetime", "temperature", "vibration")
    candidates = F.array(
        F.struct(F.lit("temperature").alias("reading"), F.col("temperature").alias("silver_value"),
                 C.to_gold_reading("temperature").isNull().alias("_lost")),
        F.struct(F.lit("vibration").alias("reading"), F.col("vibration").alias("silver_value"),
                 C.to_gold_reading("vibration").isNull().alias("_lost")))
    exploded = j.select("sensor_id", "asset_id", "log_datetime", F.explode(candidates).alias("_r"))
    return (exploded.where(F.col("_r.silver_value").isNotNull() & F.col("_r._lost"))
            .select("sensor_id", "asset_id", "log_datetime", F.col("_r.reading").alias("reading"),
                    F.col("_r.silver_value").alias("silver_value")))


def landing_delays(lines: DataFrame) -> DataFrame:
    """Lines per landing day and delay bucket, with the largest delay in hours."""
    parsed = parse_log_lines(lines, keep=("file_modified",)).where(F.col("log_datetime").isNotNull())
    delay_us = F.timestamp_diff("MICROSECOND", "log_datetime", "file_modified")
    hour = 3_600_000_000
    bucket = (F.when(delay_us < 24 * hour, "<1d").when(delay_us < 48 * hour, "1-2d")
              .when(delay_us < 168 * hour, "2-7d").otherwise(">=7d"))
    rows = parsed.select(F.to_date("file_modified").alias("landed_date"), bucket.alias("bucket"),
                         hours_between("log_datetime", "file_modified").alias("_h"))
    return rows.groupBy("landed_date", "bucket").agg(_count().alias("rows"), F.max("_h").alias("max_delay_hours"))


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, fully parsed lines, rejected lines and the event-time range."""
    f1, f2, f3, _f4, _f5, _f6 = C.split_fields("line", "\t", 6)
    ts = C.parse_log_datetime(C.bracketed_text(f1))
    code = C.sensor_code(f3)
    ok = (F.col("line") != "") & code.isNotNull() & (code != "") & f2.isNotNull() & ts.isNotNull()
    rows = lines.select("file_path", "file_modified", F.coalesce(ok, F.lit(False)).alias("_ok"), ts.alias("_ts"))
    agg = rows.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"), _count().alias("lines"),
        F.count(F.when(F.col("_ok"), 1)).alias("parsed"),
        F.min("_ts").alias("min_event"), F.max("_ts").alias("max_event"))
    return agg.select("file_path", "file_modified", "lines", "parsed",
                      (F.col("lines") - F.col("parsed")).alias("rejected"), "min_event", "max_event")


def reconcile(lines: DataFrame, relation: DataFrame) -> DataFrame:
    """One row explaining every row gained or lost from raw lines to the gold fact.

    The fact row count is the sum, over silver rows, of their sensor's number
    of bridge rows, so the fact itself is never materialised here.
    """
    fanout = (relation.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
              .agg(_count().alias("_bridge_rows")))
    f3 = C.split_fields("line", "\t", 3)[2]
    rows = lines.select((F.col("line") == "").alias("_empty"),
                        C.text_to_bigint(C.sensor_code(f3)).alias("sensor_id"))
    # One row per (empty flag, sensor) before the join, so the join sees sensors, not lines.
    per_sensor = rows.groupBy("_empty", "sensor_id").agg(_count().alias("_n"))
    j = per_sensor.join(fanout, "sensor_id", "left")
    silver = ~F.col("_empty")
    no_sensor = silver & F.col("sensor_id").isNull()
    unmapped = silver & F.col("sensor_id").isNotNull() & F.col("_bridge_rows").isNull()
    mapped = silver & F.col("_bridge_rows").isNotNull()

    def total(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    agg = j.agg(
        total(F.lit(True)).alias("raw_lines"), total(F.col("_empty")).alias("empty_lines"),
        total(silver).alias("silver_rows"), total(no_sensor).alias("no_sensor"),
        total(unmapped).alias("unmapped"), total(mapped).alias("mapped"),
        F.coalesce(F.sum(F.when(mapped, F.col("_n") * F.col("_bridge_rows"))), F.lit(0)).alias("fact_rows"))
    return agg.select("raw_lines", "empty_lines", "silver_rows", "no_sensor", "unmapped", "mapped",
                      (F.col("fact_rows") - F.col("mapped")).alias("fanout_extra"),
                      F.col("fact_rows").cast("long").alias("fact_rows"))


def consistency(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row checking that the four failure answers agree with each other and with the fact.

    Every measure is an aggregate returning one row; they are unioned as
    ``(measure, value)`` pairs and folded into one row by a single aggregate.
    """
    err = failures(fact)
    known_ids = dim.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
    joined = star_failure_counts(fact, dim)
    q1 = joined.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("double").alias("v"))
    per_group = (joined.groupBy("group_name")
                 .agg(F.sum("failures").alias("_t"), F.count_distinct("asset_id").alias("_a")))
    q3 = (average_failures_per_asset_by_group(fact, dim).alias("q3")
          .join(per_group.select("group_name", "_a").alias("pg"),
                F.col("q3.group_name").eqNullSafe(F.col("pg.group_name"))))
    q4 = rank_sensor_failures(fact, dim)
    parts = [
        err.agg(_count().cast("double").alias("v")).withColumn("m", F.lit("error_facts")),
        err.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(_count().alias("_c"))
        .join(known_ids, "asset_id", "left_semi").agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("double").alias("v"))
        .withColumn("m", F.lit("known_asset_facts")),
        q1.withColumn("m", F.lit("q1")),
        q3.agg(F.coalesce(F.round(F.sum(F.col("avg_failures_per_asset") * F.col("_a"))), F.lit(0.0))
               .cast("double").alias("v")).withColumn("m", F.lit("q3_total")),
        q4.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("double").alias("v")).withColumn("m", F.lit("q4_total")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)

    def pick(m: str) -> F.Column:
        return F.max(F.when(F.col("m") == m, F.col("v"))).cast("long")

    row = u.agg(pick("error_facts").alias("error_facts"), pick("known_asset_facts").alias("known_asset_facts"),
                pick("q1").alias("q1"), pick("q3_total").alias("q3_total"), pick("q4_total").alias("q4_total"))
    return row.select("error_facts", "known_asset_facts", "q1",
                      (F.col("q1") - F.col("known_asset_facts")).alias("dim_inflation"), "q3_total", "q4_total")


def unknown_bridge_rows(relation: DataFrame, equipment: DataFrame) -> DataFrame:
    """Bridge rows with a NULL id or an equipment id found in no equipment record."""
    known = (equipment.where(F.col("equipment_id").isNotNull()).select("equipment_id").distinct()
             .withColumn("_known", F.lit(True)))
    j = relation.join(known, "equipment_id", "left")
    problem = (F.when(F.col("equipment_id").isNull(), "null_equipment")
               .when(F.col("sensor_id").isNull(), "null_sensor")
               .when(F.col("_known").isNull(), "unknown_equipment"))
    return j.select("equipment_id", "sensor_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def shared_sensors(relation: DataFrame) -> DataFrame:
    """Sensors mapped to two or more distinct equipment ids, with the sorted ids."""
    pairs = relation.where(F.col("sensor_id").isNotNull() & F.col("equipment_id").isNotNull()).distinct()
    agg = pairs.groupBy("sensor_id").agg(_count().alias("n_assets"),
                                         F.array_sort(F.collect_list("equipment_id")).alias("equipment_ids"))
    return agg.where(F.col("n_assets") >= 2)


def duplicate_pairs(relation: DataFrame) -> DataFrame:
    """Bridge pairs listed more than once."""
    return (relation.where(F.col("sensor_id").isNotNull() & F.col("equipment_id").isNotNull())
            .groupBy("equipment_id", "sensor_id").agg(_count().alias("copies")).where(F.col("copies") >= 2))


def equipment_components(relation: DataFrame) -> DataFrame:
    """Connected components of equipment linked by shared sensors (smallest id labels a component).

    Each round gives every sensor the smallest label of its equipment and every
    equipment the smallest label of its sensors, then follows each label to its
    own label, so labels travel twice as far from round to round.  It ends when
    no label changes.  Labels are checkpointed every round to cut the lineage.
    """
    checkpoint_root(relation.sparkSession)
    edges = (relation.where(F.col("sensor_id").isNotNull() & F.col("equipment_id").isNotNull())
             .select("equipment_id", "sensor_id").distinct().checkpoint(eager=True))
    labels = edges.select("equipment_id").distinct().withColumn("label", F.col("equipment_id")).checkpoint(eager=True)
    changed = True
    while changed:
        sensor_label = edges.join(labels, "equipment_id").groupBy("sensor_id").agg(F.min("label").alias("_sl"))
        near = edges.join(sensor_label, "sensor_id").groupBy("equipment_id").agg(F.min("_sl").alias("_near"))
        own = near.select(F.col("equipment_id").alias("_near"), F.col("_near").alias("_far"))
        following = (labels.join(near, "equipment_id").join(own, "_near")
                     .select("equipment_id", F.col("_far").alias("label"), (F.col("_far") < F.col("label")).alias("_changed"))
                     .checkpoint(eager=True))
        changed = not following.where("_changed").isEmpty()
        labels = following.select("equipment_id", "label")
    sizes = labels.groupBy("label").agg(_count().alias("size"))
    return labels.join(sizes, "label").select("equipment_id", F.col("label").alias("component"), "size")


# --- (spark, raw_dir) forms ---------------------------------------------------------------

def log_line_quarantine(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Set apart raw log lines that cannot yield a usable reading, in the quarantine table."""
    q = quarantine_log_lines(Layers(spark, raw_dir).log_lines)
    path = table_path(warehouse or warehouse_root(spark), "quality.log_line_quarantine")
    overwrite_table(q, path, LOG_QUARANTINE)
    return spark.read.parquet(path)


def equipment_line_quarantine(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Set apart equipment lines that cannot give a usable record, in the quarantine table."""
    q = quarantine_equipment_lines(Layers(spark, raw_dir).equipment_lines)
    path = table_path(warehouse or warehouse_root(spark), "quality.equipment_line_quarantine")
    overwrite_table(q, path, EQUIPMENT_QUARANTINE)
    return spark.read.parquet(path)


def file_ingest_audit(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per landed file counts and event range; files not logged yet are appended to the ingestion log table.

    A file is known by its path and landing time, so a rerun adds nothing and a
    file that landed again is logged again.
    """
    audit = ingest_audit(Layers(spark, raw_dir).log_lines).checkpoint(eager=True)
    path = table_path(warehouse or warehouse_root(spark), "quality.ingest_log")
    schema = T.StructType(INGEST_AUDIT.fields + [T.StructField("audited_at", T.TimestampNTZType())])
    new = audit
    if table_exists(spark, path):
        new = audit.join(scan_table(spark, path, schema), ["file_path", "file_modified"], "left_anti")
    append_table(new.withColumn("audited_at", F.localtimestamp()), path, schema)
    return audit


def file_level_error_rate_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log files whose failure share departs from what their gateway usually has, as mislabelled levels do."""
    lay = Layers(spark, raw_dir)
    return unusual_files(lay.log_lines.unionByName(lay.landed("batch_log_lines")))


def redelivered_lines_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log lines with re-sent copies of files dropped, first deliveries kept whole."""
    return first_deliveries(Layers(spark, raw_dir).log_lines)


def log_parse_steps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each log line with every intermediate value of its parse."""
    return parse_steps(Layers(spark, raw_dir).log_lines)


def repeated_lines_within_file(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log lines written more than once in the same file."""
    return repeated_lines(Layers(spark, raw_dir).log_lines)


def redelivered_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Files delivered more than once, and whether the copies match."""
    return redeliveries(Layers(spark, raw_dir).log_lines)


def timestamp_format_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log lines per bracketed date format."""
    return date_format_profile(Layers(spark, raw_dir).log_lines)


def reading_overflow_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readings that turn NULL in the gold decimal type."""
    lay = Layers(spark, raw_dir)
    return overflow_readings(lay.logs, lay.relation)


def late_line_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How late log lines land relative to their event time."""
    return landing_delays(Layers(spark, raw_dir).log_lines)


def silver_gold_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts from raw lines through silver to the gold fact."""
    lay = Layers(spark, raw_dir)
    return reconcile(lay.log_lines, lay.relation)


def answer_consistency_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cross-check of the four failure answers."""
    lay = Layers(spark, raw_dir)
    return consistency(lay.fact, lay.dim)


def bridge_unknown_equipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bridge rows pointing at unknown equipment or carrying unreadable ids."""
    lay = Layers(spark, raw_dir)
    return unknown_bridge_rows(lay.relation, lay.equipment)


def sensors_on_multiple_assets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sensors the bridge maps to more than one equipment."""
    return shared_sensors(Layers(spark, raw_dir).relation)


def duplicate_bridge_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sensor-equipment pairs listed more than once."""
    return duplicate_pairs(Layers(spark, raw_dir).relation)


def linked_asset_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Equipment grouped into components linked by shared sensors."""
    return equipment_components(Layers(spark, raw_dir).relation)


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

LOG_LINE_QUARANTINE_SQL = with_layers("""
, p AS (SELECT file_path, line, regexp_extract(f3, 'sensor\\[(\\d+)\\]:', 1) AS code, f2 AS log_type,
               CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$')
                    THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_matches(d, '^\\d{4}/\\d{2}/\\d{1,2}$') THEN try_strptime(d, '%Y/%m/%d') END AS ts,
               CASE WHEN t <> 'err' AND regexp_matches(trim(t), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
                    THEN TRY_CAST(trim(t) AS DOUBLE) END AS temperature,
               CASE WHEN v <> 'err' AND regexp_matches(trim(v), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
                    THEN TRY_CAST(trim(v) AS DOUBLE) END AS vibration
        FROM (SELECT *, split_part(f5, ',', 1) AS t, replace(f6, ')', '') AS v,
                     regexp_extract(f1, '\\[(.*?)\\]', 1) AS d
              FROM (SELECT file_path, line, nullif(s[1], '') AS f1, nullif(s[2], '') AS f2, nullif(s[3], '') AS f3,
                           nullif(s[5], '') AS f5, nullif(s[6], '') AS f6
                    FROM (SELECT *, string_split(line, chr(9)) AS s FROM sensor_log_lines WHERE line <> ''))))
SELECT file_path, line, reason FROM (
  SELECT file_path, line,
         CASE WHEN code IS NULL OR code = '' THEN 'no_sensor' WHEN ts IS NULL THEN 'bad_time'
              WHEN log_type IS NULL THEN 'no_level'
              WHEN temperature IS NULL AND vibration IS NULL THEN 'no_reading' END AS reason FROM p)
WHERE reason IS NOT NULL
""")

EQUIPMENT_LINE_QUARANTINE_SQL = """
SELECT file_path, line_no, line, reason FROM (
  SELECT file_path, line_no, line,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN json_type(j -> 'equipment_id') NOT IN ('UBIGINT', 'BIGINT') OR json_type(j -> 'equipment_id') IS NULL
                   OR TRY_CAST(j ->> 'equipment_id' AS BIGINT) IS NULL THEN 'bad_id'
              WHEN json_type(j -> 'name') IS DISTINCT FROM 'VARCHAR' THEN 'no_name'
              WHEN json_type(j -> 'group_name') IS DISTINCT FROM 'VARCHAR' THEN 'no_group' END AS reason
  FROM (SELECT *, CASE WHEN json_type(try(json(line))) = 'OBJECT' THEN try(json(line)) END AS j
        FROM equipment_lines WHERE line <> ''))
WHERE reason IS NOT NULL
"""

REPEATED_LINES_WITHIN_FILE_SQL = """
SELECT file_path, line, COUNT(*) AS copies FROM sensor_log_lines WHERE line <> ''
GROUP BY file_path, line HAVING COUNT(*) >= 2
"""

REDELIVERED_LINES_DEDUP_SQL = """
WITH f AS (SELECT file_path, replace(file_path, 'redelivered/', '') AS logical, MAX(file_modified) AS m
           FROM sensor_log_lines GROUP BY file_path),
     b AS (SELECT file_path FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY logical
                                         ORDER BY m, length(file_path), file_path) AS rn FROM f) WHERE rn = 1)
SELECT file_path, file_modified, line FROM sensor_log_lines WHERE file_path IN (SELECT file_path FROM b)
"""

TIMESTAMP_FORMAT_PROFILE_SQL = """
WITH t AS (SELECT regexp_extract(nullif(string_split(line, chr(9))[1], ''), '\\[(.*?)\\]', 1) AS d
           FROM sensor_log_lines WHERE line <> '')
SELECT format, COUNT(*) AS lines, COUNT(*) FILTER (WHERE ts IS NULL) AS unparsed FROM (
  SELECT CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$') THEN 'dash_time'
              WHEN regexp_matches(d, '^\\d{4}/\\d{2}/\\d{1,2}$') THEN 'slash_date'
              WHEN d IS NULL OR d = '' THEN 'missing' ELSE 'other' END AS format,
         CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$')
              THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches(d, '^\\d{4}/\\d{2}/\\d{1,2}$') THEN try_strptime(d, '%Y/%m/%d') END AS ts
  FROM t)
GROUP BY format
"""

READING_OVERFLOW_REPORT_SQL = with_layers("""
, j AS (SELECT l.sensor_id, r.equipment_id AS asset_id, l.log_datetime, l.temperature, l.vibration
        FROM (SELECT *, CASE WHEN regexp_matches(sensor_code, '^\\d+$') THEN TRY_CAST(sensor_code AS BIGINT) END AS sensor_id
              FROM silver_logs) l JOIN silver_relation r ON l.sensor_id = r.sensor_id)
SELECT sensor_id, asset_id, log_datetime, 'temperature' AS reading, temperature AS silver_value FROM j
WHERE temperature IS NOT NULL AND TRY_CAST(CAST(temperature AS VARCHAR) AS DECIMAL(10,3)) IS NULL
UNION ALL
SELECT sensor_id, asset_id, log_datetime, 'vibration', vibration FROM j
WHERE vibration IS NOT NULL AND TRY_CAST(CAST(vibration AS VARCHAR) AS DECIMAL(10,3)) IS NULL
""")

LATE_LINE_REPORT_SQL = """
WITH p AS (SELECT file_modified, regexp_extract(nullif(string_split(line, chr(9))[1], ''), '\\[(.*?)\\]', 1) AS d
           FROM sensor_log_lines WHERE line <> ''),
q AS (SELECT file_modified,
             CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$')
                  THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_matches(d, '^\\d{4}/\\d{2}/\\d{1,2}$') THEN try_strptime(d, '%Y/%m/%d') END AS log_datetime
      FROM p)
SELECT CAST(file_modified AS DATE) AS landed_date,
       CASE WHEN d < 24 * 3600000000 THEN '<1d' WHEN d < 48 * 3600000000 THEN '1-2d'
            WHEN d < 168 * 3600000000 THEN '2-7d' ELSE '>=7d' END AS bucket,
       COUNT(*) AS rows, MAX(d / 3600000000.0) AS max_delay_hours
FROM (SELECT *, date_diff('microsecond', log_datetime, file_modified) AS d FROM q WHERE log_datetime IS NOT NULL)
GROUP BY ALL
"""

SILVER_GOLD_RECONCILIATION_SQL = with_layers("""
, ids AS (SELECT CASE WHEN regexp_matches(sensor_code, '^\\d+$') THEN TRY_CAST(sensor_code AS BIGINT) END AS sensor_id
          FROM silver_logs)
, b AS (SELECT sensor_id, COUNT(*) AS n FROM silver_relation WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
, c AS (SELECT COUNT(*) AS silver_rows,
               COUNT(*) FILTER (WHERE ids.sensor_id IS NULL) AS no_sensor,
               COUNT(*) FILTER (WHERE ids.sensor_id IS NOT NULL AND b.n IS NULL) AS unmapped,
               COUNT(*) FILTER (WHERE b.n IS NOT NULL) AS mapped
        FROM ids LEFT JOIN b ON ids.sensor_id = b.sensor_id)
SELECT (SELECT COUNT(*) FROM sensor_log_lines) AS raw_lines,
       (SELECT COUNT(*) FROM sensor_log_lines WHERE line = '') AS empty_lines,
       silver_rows, no_sensor, unmapped, mapped,
       (SELECT COUNT(*) FROM fact) - mapped AS fanout_extra, (SELECT COUNT(*) FROM fact) AS fact_rows
FROM c
""")

BRIDGE_UNKNOWN_EQUIPMENT_SQL = with_layers("""
SELECT equipment_id, sensor_id, problem FROM (
  SELECT equipment_id, sensor_id,
         CASE WHEN equipment_id IS NULL THEN 'null_equipment' WHEN sensor_id IS NULL THEN 'null_sensor'
              WHEN equipment_id NOT IN (SELECT equipment_id FROM silver_equipment WHERE equipment_id IS NOT NULL)
              THEN 'unknown_equipment' END AS problem
  FROM silver_relation)
WHERE problem IS NOT NULL
""")

SENSORS_ON_MULTIPLE_ASSETS_SQL = with_layers("""
SELECT sensor_id, COUNT(DISTINCT equipment_id) AS n_assets, list_sort(list_distinct(list(equipment_id))) AS equipment_ids
FROM silver_relation WHERE sensor_id IS NOT NULL AND equipment_id IS NOT NULL
GROUP BY sensor_id HAVING COUNT(DISTINCT equipment_id) >= 2
""")

DUPLICATE_BRIDGE_PAIRS_SQL = with_layers("""
SELECT equipment_id, sensor_id, COUNT(*) AS copies FROM silver_relation
WHERE sensor_id IS NOT NULL AND equipment_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2
""")

LINKED_ASSET_COMPONENTS_SQL = with_layers(recursive=True, select_sql="""
, e AS (SELECT DISTINCT equipment_id, sensor_id FROM silver_relation
        WHERE sensor_id IS NOT NULL AND equipment_id IS NOT NULL)
, l AS (SELECT DISTINCT a.equipment_id AS src, b.equipment_id AS dst FROM e a JOIN e b ON a.sensor_id = b.sensor_id)
, reach AS (
    SELECT src, dst FROM l
    UNION
    SELECT reach.src, l.dst FROM reach JOIN l ON reach.dst = l.src)
, comp AS (SELECT src AS equipment_id, MIN(dst) AS component FROM reach GROUP BY src)
SELECT equipment_id, component, COUNT(*) OVER (PARTITION BY component) AS size FROM comp
""")

ANSWER_CONSISTENCY_CHECK_SQL = with_layers("""
, err AS (SELECT * FROM fact WHERE log_type = 'ERROR')
, q1 AS (SELECT COUNT(*) AS n FROM err JOIN dim ON err.asset_id = dim.asset_id)
, g AS (SELECT COUNT(*) AS t, COUNT(DISTINCT dim.asset_id) AS a FROM err JOIN dim ON err.asset_id = dim.asset_id
        GROUP BY dim.group_name)
, q4 AS (SELECT COUNT(*) AS n FROM (SELECT sensor_id, asset_id, COUNT(*) AS c FROM err GROUP BY ALL) p
         JOIN dim ON p.asset_id = dim.asset_id)
SELECT (SELECT COUNT(*) FROM err) AS error_facts,
       (SELECT COUNT(*) FROM err WHERE asset_id IN (SELECT asset_id FROM dim WHERE asset_id IS NOT NULL)) AS known_asset_facts,
       (SELECT n FROM q1) AS q1,
       (SELECT n FROM q1) - (SELECT COUNT(*) FROM err WHERE asset_id IN (SELECT asset_id FROM dim WHERE asset_id IS NOT NULL))
         AS dim_inflation,
       CAST(round(coalesce((SELECT SUM(CAST(t AS DOUBLE) / a * a) FROM g), 0)) AS BIGINT) AS q3_total,
       (SELECT coalesce(SUM(c), 0) FROM (SELECT p.c FROM (SELECT sensor_id, asset_id, COUNT(*) AS c FROM err GROUP BY ALL) p
         JOIN dim ON p.asset_id = dim.asset_id)) AS q4_total
""")

FILE_INGEST_AUDIT_SQL = """
WITH p AS (
  SELECT file_path, file_modified, line,
         regexp_extract(nullif(s[3], ''), 'sensor\\[(\\d+)\\]:', 1) AS code, nullif(s[2], '') AS lvl,
         regexp_extract(nullif(s[1], ''), '\\[(.*?)\\]', 1) AS d
  FROM (SELECT *, string_split(line, chr(9)) AS s FROM sensor_log_lines)),
q AS (SELECT *, CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$')
                     THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
                     WHEN regexp_matches(d, '^\\d{4}/\\d{2}/\\d{1,2}$') THEN try_strptime(d, '%Y/%m/%d') END AS ts
      FROM p)
SELECT file_path, MAX(file_modified) AS file_modified, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE line <> '' AND code IS NOT NULL AND code <> '' AND lvl IS NOT NULL AND ts IS NOT NULL) AS parsed,
       COUNT(*) - COUNT(*) FILTER (WHERE line <> '' AND code IS NOT NULL AND code <> '' AND lvl IS NOT NULL
                                   AND ts IS NOT NULL) AS rejected,
       MIN(ts) AS min_event, MAX(ts) AS max_event
FROM q GROUP BY file_path
"""

LOG_PARSE_STEPS_SQL = """
SELECT file_path, line, d AS date_text,
       CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$') THEN 'dash_time'
            WHEN regexp_matches(d, '^\\d{4}/\\d{2}/\\d{1,2}$') THEN 'slash_date' END AS date_kind,
       CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$')
                 THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_matches(d, '^\\d{4}/\\d{2}/\\d{1,2}$') THEN try_strptime(d, '%Y/%m/%d') END AS log_datetime,
       f2 AS log_type, f3 AS sensor_text, code AS sensor_code,
       CASE WHEN regexp_matches(code, '^[+-]?\\d+$') THEN TRY_CAST(code AS BIGINT) END AS sensor_id,
       t AS temperature_text, temperature,
       TRY_CAST(CAST(temperature AS VARCHAR) AS DECIMAL(10,3)) AS gold_temperature,
       v AS vibration_text, vibration,
       TRY_CAST(CAST(vibration AS VARCHAR) AS DECIMAL(10,3)) AS gold_vibration
FROM (
  SELECT *,
         CASE WHEN t <> 'err' AND regexp_matches(trim(t), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
              THEN TRY_CAST(trim(t) AS DOUBLE) END AS temperature,
         CASE WHEN v <> 'err' AND regexp_matches(trim(v), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
              THEN TRY_CAST(trim(v) AS DOUBLE) END AS vibration
  FROM (SELECT file_path, line, f2, f3, regexp_extract(f3, 'sensor\\[(\\d+)\\]:', 1) AS code,
               split_part(f5, ',', 1) AS t, replace(f6, ')', '') AS v, regexp_extract(f1, '\\[(.*?)\\]', 1) AS d
        FROM (SELECT file_path, line, nullif(s[1], '') AS f1, nullif(s[2], '') AS f2, nullif(s[3], '') AS f3,
                     nullif(s[5], '') AS f5, nullif(s[6], '') AS f6
              FROM (SELECT *, string_split(line, chr(9)) AS s FROM sensor_log_lines WHERE line <> ''))))
"""
