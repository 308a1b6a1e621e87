"""Device feature jobs: ingest of ``imei<TAB>feature`` lines, per-device and
per-feature counts, and screening of devices against a watchlist.

Tables: ``feature_lines(file_name, line_no, line)`` - lines of TSV files, where
one device may carry a large share of all lines - and
``device_watchlist(imei, reason, listed_at)``, whose imei text may carry
leading or trailing spaces and repeats.

Counts with a distinct part (``features`` per device, ``devices`` per feature)
plan as a two-level aggregate: the first shuffle is keyed on the (device,
feature) pair, so a hot device is spread over all partitions and only its
per-partition partial counts meet in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.operators import bloom
from quarry.operators import relational as rel
from quarry.sources import text, tsv
from quarry.sources.tables import read_table

#: Target false-positive rate of the watchlist and employee-id filters.
WATCHLIST_FPP = 0.01

#: DuckDB: the valid pairs of feature_lines (shared by the references below).
PAIRS_DUCKDB = r"""
WITH parsed AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM feature_lines
), pairs AS (
  SELECT file_name, line_no, f[1] AS imei, f[2] AS feature FROM parsed WHERE len(f) = 2
), rejects AS (
  SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS fields FROM parsed WHERE len(f) <> 2
), keys AS (
  SELECT trim(imei, ' ') AS imei, MIN(listed_at) AS first_listed FROM device_watchlist GROUP BY 1
)
"""

FEATURE_INGEST_PROFILE_DUCKDB = PAIRS_DUCKDB + """
SELECT (SELECT COUNT(*) FROM feature_lines) AS lines,
       (SELECT COUNT(*) FROM pairs) AS pairs,
       (SELECT COUNT(*) FROM rejects) AS rejected,
       (SELECT COUNT(DISTINCT feature) FROM pairs) AS distinct_features
"""

FEATURE_LINE_REJECTS_DUCKDB = PAIRS_DUCKDB + "SELECT file_name, line_no, line, fields FROM rejects"

FEATURE_VALUE_COUNTS_DUCKDB = PAIRS_DUCKDB + """
SELECT feature, COUNT(*) AS pairs, COUNT(DISTINCT imei) AS devices FROM pairs GROUP BY feature
"""

DEVICE_FEATURE_COUNTS_DUCKDB = PAIRS_DUCKDB + """
SELECT imei, COUNT(*) AS pairs, COUNT(DISTINCT feature) AS features FROM pairs GROUP BY imei
"""

TOP_DEVICES_DUCKDB = PAIRS_DUCKDB + """
SELECT CAST(row_number() OVER (ORDER BY features DESC, pairs DESC, imei) AS INTEGER) AS rank,
       imei, features, pairs
FROM (SELECT imei, COUNT(DISTINCT feature) AS features, COUNT(*) AS pairs FROM pairs GROUP BY imei) d
ORDER BY rank LIMIT 20
"""

WATCHLIST_EXACT_HITS_DUCKDB = PAIRS_DUCKDB + """
SELECT k.imei, COUNT(*) AS pairs, k.first_listed
FROM pairs p JOIN keys k ON p.imei = k.imei GROUP BY k.imei, k.first_listed
"""

WATCHLIST_PREFILTER_DUCKDB = PAIRS_DUCKDB + """
SELECT p.file_name, p.line_no, p.imei, p.feature FROM pairs p WHERE p.imei IN (SELECT imei FROM keys)
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_lines").select("file_name", "line_no", "line")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsv.valid_pairs(_lines(spark, data_dir))


def watchlist_keys(watchlist: DataFrame) -> DataFrame:
    """Distinct watchlist keys (imei with surrounding spaces removed) and when
    each was first listed."""
    return (
        watchlist.select(F.trim(F.col("imei")).alias("imei"), "listed_at")
        .groupBy("imei")
        .agg(F.min("listed_at").alias("first_listed"))
    )


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist_keys(read_table(spark, data_dir, "device_watchlist"))


# --------------------------------------------------------------------------- ingest


def feature_ingest_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pair table and the quarantine, then count from the written tables.

    They lie in ``pairs`` and ``quarantine`` under the output folder, which is the same
    in every run.  Returns one row: lines, pairs, rejected, distinct_features.
    """
    folder = workspace.kept_dir(spark, "feature_ingest", out_dir)
    tsv.ingest(_lines(spark, data_dir), f"{folder}/pairs", f"{folder}/quarantine")
    rejected = F.lit(spark.read.parquet(f"{folder}/quarantine").count())
    written = spark.read.parquet(f"{folder}/pairs")
    return written.agg(F.count("*").alias("pairs"), F.count_distinct("feature").alias("distinct_features")).select(
        (F.col("pairs") + rejected).alias("lines"), "pairs", rejected.alias("rejected"), "distinct_features"
    )


def device_profiles(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """One row per device of a tab-separated feature file: ``imei`` and its ``features``.

    ``path`` names one file of any size, which many tasks read in parts, or several.  A
    line ends at LF, CRLF or a lone CR.  A device's features are distinct and in
    ascending order.  Profiles and rejected lines (``path, line``) are written to
    ``profiles`` and ``quarantine`` under the output folder, replacing earlier ones.

    Equal pairs are merged before a device's features are gathered, so a device on
    very many lines is spread over all tasks until only its profile is left.
    """
    folder = workspace.kept_dir(spark, "device_profiles", out_dir)
    found = text.scan_lines(spark, path).select(
        F.col("path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )
    pairs = tsv.valid_pairs(found).select("imei", "feature").distinct()
    profiles = pairs.groupBy("imei").agg(F.array_sort(F.collect_list("feature")).alias("features"))
    profiles.write.mode("overwrite").parquet(f"{folder}/profiles")
    rejected = tsv.rejected_lines(found).select(F.col("file_name").alias("path"), "line")
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/profiles")


def feature_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not an imei and a feature, with their field count."""
    return tsv.rejected_lines(_lines(spark, data_dir))


def tsv_pairs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(imei, feature)`` per line; fails the job if any line is not a pair."""
    return tsv.strict_pairs(_lines(spark, data_dir))


# --------------------------------------------------------------------------- counts


def feature_counts(pairs: DataFrame) -> DataFrame:
    """Per feature text: its pairs and its distinct devices."""
    return pairs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("imei").alias("devices")
    )


def device_counts(pairs: DataFrame) -> DataFrame:
    """Per imei text: its pairs and its distinct features."""
    return pairs.groupBy("imei").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("feature").alias("features")
    )


def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature value: number of pairs and of distinct devices."""
    return feature_counts(_pairs(spark, data_dir))


def device_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: number of pairs and of distinct features."""
    return device_counts(_pairs(spark, data_dir))


def top_devices(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` devices with most distinct features (then most pairs, then imei)."""
    counts = device_counts(_pairs(spark, data_dir))
    order = [F.desc("features"), F.desc("pairs"), F.asc("imei")]
    return rel.top_n(counts, order, n).select("rank", "imei", "features", "pairs")


# --------------------------------------------------------------------------- watchlist


def watchlist_exact_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlisted device seen in the pairs: its pairs and first listing time.

    Pairs are counted per imei before the join, so the hot device becomes one
    row per partition before it meets the watchlist.
    """
    per_imei = _pairs(spark, data_dir).groupBy("imei").agg(F.count(F.lit(1)).alias("pairs"))
    return per_imei.join(_keys(spark, data_dir), "imei").select("imei", "pairs", "first_listed")


@dataclass
class Screening:
    """Result of a Bloom-prefiltered screen: the hits, how many pairs passed the
    filter, and these pairs."""

    hits: DataFrame
    passed: int
    candidates: DataFrame
    filter: bloom.BloomFilter


def screen(pairs: DataFrame, keys: DataFrame, fpp: float = WATCHLIST_FPP) -> Screening:
    """Keep the pairs whose imei is a key: discard what a Bloom filter rules
    out, then confirm the survivors exactly.

    The pairs are read once: those that pass the filter are counted in passing and
    written to the work folder, where the exact check reads them.
    """
    bf = bloom.build(keys, "imei", "string", fpp)
    passing = bloom.might_contain(bf, pairs, "imei").where("might_contain").drop("might_contain")
    seen = Observation("watchlist screen")
    candidates = workspace.materialize(passing.observe(seen, F.count(F.lit(1)).alias("passed")), "watchlist-candidates")
    known, _ = rel.broadcast_if_small(keys.select("imei").distinct())
    hits = candidates.join(known, "imei", "left_semi").select("file_name", "line_no", "imei", "feature")
    return Screening(hits, int(seen.get["passed"]), candidates, bf)


def watchlist_screen_report(spark: SparkSession, data_dir: str, fpp: float = WATCHLIST_FPP) -> DataFrame:
    """One row describing a prefiltered screen: the filter's size, the pairs
    and distinct imeis that passed it, and the pairs and imeis confirmed.

    ``passed_pairs - hit_pairs`` is the work the exact check did for nothing.
    """
    s = screen(_pairs(spark, data_dir), _keys(spark, data_dir), fpp)
    hits = s.hits.agg(F.count(F.lit(1)).alias("hit_pairs"), F.count_distinct("imei").alias("hit_imeis"))
    passed_imeis = s.candidates.agg(F.count_distinct("imei").alias("n")).first()["n"]
    return hits.select(
        F.lit(s.filter.num_bits).cast("long").alias("num_bits"),
        F.lit(s.filter.num_hashes).cast("int").alias("num_hashes"),
        F.lit(s.filter.items).cast("long").alias("keys"),
        F.lit(s.passed).cast("long").alias("passed_pairs"),
        F.lit(passed_imeis).cast("long").alias("passed_imeis"),
        "hit_pairs",
        "hit_imeis",
    )


def watchlist_prefilter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs whose device is on the watchlist, found through a Bloom prefilter.

    How many pairs passed the filter before the exact check is written to
    ``passed`` under the output folder, as one row with ``passed_pairs``.
    """
    found = screen(_pairs(spark, data_dir), _keys(spark, data_dir))
    report = spark.range(1).select(F.lit(found.passed).cast("long").alias("passed_pairs"))
    report.write.mode("overwrite").parquet(f"{workspace.kept_dir(spark, 'watchlist_prefilter', out_dir)}/passed")
    return found.hits


WATCHLIST_FEATURE_SIGNALS_DUCKDB = PAIRS_DUCKDB + """
, d AS (SELECT DISTINCT imei, feature, imei IN (SELECT imei FROM keys) AS on_list FROM pairs),
t AS (SELECT COUNT(DISTINCT imei)::DOUBLE AS n, (COUNT(DISTINCT imei) FILTER (WHERE on_list))::DOUBLE AS l FROM d),
f AS (SELECT feature, COUNT(*)::DOUBLE AS c, (COUNT(*) FILTER (WHERE on_list))::DOUBLE AS a FROM d GROUP BY feature)
SELECT feature, c::BIGINT AS devices, a::BIGINT AS listed, CASE WHEN l > 0 THEN (a / c) / (l / n) END AS lift,
       CASE WHEN l = 0 OR l = n OR c = n THEN 0.0
            ELSE n * power(a * (n - c - l + a) - (c - a) * (l - a), 2) / (c * (n - c) * l * (n - l)) END AS statistic
FROM f, t
"""


def feature_signals(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """How strongly each feature goes together with being on the watchlist.

    One row per feature: ``feature``, the ``devices`` that carry it, how many of these
    are ``listed``, the ``lift`` of the listed share over that of all devices, and the
    chi-square ``statistic`` of carrying the feature against being listed.

    A device counts once for each feature, whatever its number of lines.  The listing
    is looked up once per device, before its features are joined to it.
    """
    carried = workspace.materialize(pairs.select("imei", "feature").distinct(), "device-features")
    known, _ = rel.broadcast_if_small(keys.select(F.col("imei").alias("_key")).distinct())
    devices = carried.select("imei").distinct().join(known, F.col("imei") == F.col("_key"), "left")
    totals = devices.agg(F.count("*").alias("n"), F.count("_key").alias("l")).first()
    n, on_list = F.lit(float(totals["n"])), F.lit(float(totals["l"]))
    found = carried.join(known, F.col("imei") == F.col("_key"), "left").groupBy("feature")
    found = found.agg(F.count("*").alias("devices"), F.count("_key").alias("listed"))
    with_it, both = F.col("devices").cast("double"), F.col("listed").cast("double")
    difference = both * (n - with_it - on_list + both) - (with_it - both) * (on_list - both)
    cells = with_it * (n - with_it) * on_list * (n - on_list)
    return found.select(
        "feature",
        "devices",
        "listed",
        F.when(on_list > 0, both / with_it / (on_list / n)).alias("lift"),
        F.when(cells > 0, n * difference * difference / cells).otherwise(0.0).alias("statistic"),
    )


def watchlist_feature_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that mark watchlisted devices, each tested for association with the list."""
    return feature_signals(_pairs(spark, data_dir), _keys(spark, data_dir))


# --------------------------------------------------------------------------- Bloom filters


def _employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees").select(F.col("id"))


def bloom_build_ids(spark: SparkSession, data_dir: str, fpp: float = WATCHLIST_FPP, out_dir: str | None = None) -> DataFrame:
    """Bloom filter over the distinct employee ids, saved and returned as words."""
    bf = bloom.build(_employee_ids(spark, data_dir), "id", "long", fpp)
    folder = workspace.kept_dir(spark, "bloom_ids", out_dir)
    bloom.save(bf, folder)
    return bloom.load(spark, folder).table()


def bloom_build_imei(spark: SparkSession, data_dir: str, fpp: float = WATCHLIST_FPP, out_dir: str | None = None) -> DataFrame:
    """Bloom filter over the trimmed watchlist imei texts, saved and returned as words."""
    bf = bloom.build(_keys(spark, data_dir), "imei", "string", fpp)
    folder = workspace.kept_dir(spark, "bloom_imei", out_dir)
    bloom.save(bf, folder)
    return bloom.load(spark, folder).table()


def bloom_probe_features(spark: SparkSession, data_dir: str, fpp: float = WATCHLIST_FPP) -> DataFrame:
    """Each valid pair with whether its imei might be on the watchlist."""
    bf = bloom.build(_keys(spark, data_dir), "imei", "string", fpp)
    pairs = _pairs(spark, data_dir).select("file_name", "line_no", "imei")
    return bloom.might_contain(bf, pairs, "imei")


def bloom_merge(spark: SparkSession, data_dir: str, fpp: float = WATCHLIST_FPP) -> DataFrame:
    """Union of an imei filter and an employee-id filter sized for both key sets."""
    keys = _keys(spark, data_dir)
    ids = _employee_ids(spark, data_dir)
    n = bloom.count_items(keys, "imei", "string") + bloom.count_items(ids, "id", "long")
    m, k = bloom.optimal_size(n, fpp)
    a = bloom.build(keys, "imei", "string", num_bits=m, num_hashes=k)
    b = bloom.build(ids, "id", "long", num_bits=m, num_hashes=k)
    return bloom.merge(a, b).words.select("word_index", "word", F.bit_count("word").cast("int").alias("bits_set"))


def bloom_audit(spark: SparkSession, data_dir: str, fpp: float = WATCHLIST_FPP) -> DataFrame:
    """Size, fill and measured false-positive rate of the watchlist filter,
    probed with the distinct pair imeis that are not watchlist keys."""
    keys = _keys(spark, data_dir)
    bf = bloom.build(keys, "imei", "string", fpp)
    outsiders = _pairs(spark, data_dir).select("imei").distinct().join(keys.select("imei"), "imei", "left_anti")
    return bloom.audit(bf, outsiders, "imei")
