"""The same results stated as DuckDB SQL over the stored tables.

Each constant computes what the plan function of the same name returns, from
views named after the tables (``flight_legs``, ``predictions`` ...). The
test suite runs both and compares them; they are independent statements of
the rules, not a second implementation path of the library.
"""

from __future__ import annotations

from tarmac import presets

_KEY_NULLS = presets.PROFILE_COLUMNS


def _clean_cte(extra: str = "") -> str:
    return f"""clean AS (
  SELECT record_id, Year, Quarter, Month, DayofMonth, DayOfWeek, Reporting_Airline, Origin, Dest,
         CRSDepTime, CRSArrTime, CRSElapsedTime, Distance, DistanceGroup,
         CAST(ArrDel15 AS INTEGER) AS ArrDel15{extra}
  FROM flight_legs
  WHERE COALESCE(Cancelled = 0, false) AND COALESCE(Diverted = 0, false)
    AND ArrDel15 IS NOT NULL AND NOT isnan(ArrDel15)
    AND record_id IS NOT NULL AND Year IS NOT NULL AND Quarter IS NOT NULL AND Month IS NOT NULL
    AND DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL AND Reporting_Airline IS NOT NULL
    AND Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
    AND CRSElapsedTime IS NOT NULL AND NOT isnan(CRSElapsedTime)
    AND Distance IS NOT NULL AND NOT isnan(Distance) AND DistanceGroup IS NOT NULL
    AND Distance > 0 AND Distance < 5000 AND CRSElapsedTime > 0 AND CRSElapsedTime < 1000
)"""


_ENRICHED_CTE = """enriched AS (
  SELECT *,
    CAST(CRSDepTime // 100 AS INTEGER) AS DepHour,
    CASE WHEN CRSDepTime // 100 BETWEEN 5 AND 11 THEN 'Morning'
         WHEN CRSDepTime // 100 BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN CRSDepTime // 100 BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS DayPeriod,
    CASE WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS IsWeekend,
    Origin || '-' || Dest AS Route,
    CASE WHEN Month IN (12, 1, 2) THEN 'Winter' WHEN Month IN (3, 4, 5) THEN 'Spring'
         WHEN Month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS Season,
    CAST(CRSArrTime // 100 AS INTEGER) AS ArrHour,
    CASE WHEN Distance > 1500 THEN 1 ELSE 0 END AS IsLongHaul
  FROM clean
)"""

CLEAN_FLIGHTS = f"WITH {_clean_cte()}\nSELECT * FROM clean"

DERIVE_FLIGHT_FEATURES = f"WITH {_clean_cte()},\n{_ENRICHED_CTE}\nSELECT * FROM enriched"


def _delay_share(by: str) -> str:
    return f"""WITH {_clean_cte()},
{_ENRICHED_CTE}
SELECT {by}, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(COUNT(*) - COUNT_IF(ArrDel15 = 1) AS BIGINT) AS on_time,
       CAST(COUNT_IF(ArrDel15 = 1) AS BIGINT) AS delayed,
       CAST(COUNT_IF(ArrDel15 = 1) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) AS delayed_pct
FROM enriched GROUP BY {by}"""


DELAY_SHARE_BY_DAY_PERIOD = _delay_share("DayPeriod")
DELAY_SHARE_BY_CARRIER = _delay_share("Reporting_Airline")
DELAY_SHARE_BY_ROUTE = _delay_share("Route")
DELAY_SHARE_BY_DEP_HOUR = _delay_share("DepHour")
DELAY_SHARE_BY_MONTH = _delay_share("Year, Month")
DELAY_SHARE_BY_SEASON = _delay_share("Season")
DELAY_SHARE_BY_HAUL_AND_WEEKEND = _delay_share("IsLongHaul, IsWeekend")
DELAY_SHARE_BY_ORIGIN = _delay_share("Origin")

CANCEL_DIVERT_RATES_BY_CARRIER = """SELECT Reporting_Airline, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT_IF(Cancelled = 1) AS BIGINT) AS cancelled,
  CAST(COUNT_IF(Diverted = 1) AS BIGINT) AS diverted,
  CAST(COUNT_IF(Cancelled IS NULL OR Diverted IS NULL) AS BIGINT) AS unknown,
  CAST(COUNT_IF(Cancelled = 1) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) AS cancelled_pct,
  CAST(COUNT_IF(Diverted = 1) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) AS diverted_pct
FROM flight_legs GROUP BY Reporting_Airline"""

NULL_PROFILE = "WITH t AS (SELECT COUNT(*) AS total, " + ", ".join(
    f"COUNT_IF({c} IS NULL) AS {c}" for c in _KEY_NULLS) + " FROM flight_legs)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS nulls, "
    f"CASE WHEN total = 0 THEN 0.0 ELSE ROUND(CAST({c} AS DOUBLE) * 100.0 / total, 2) END AS pct FROM t"
    for c in _KEY_NULLS)

NULL_PROFILE_BY_FILE = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT_IF({c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(COUNT_IF({c} IS NULL) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) AS pct "
    f"FROM flight_legs GROUP BY source_file" for c in _KEY_NULLS)

TARGET_DISTRIBUTION = """SELECT ArrDel15, CAST(COUNT(*) AS BIGINT) AS n,
  CAST(COUNT(*) AS DOUBLE) * 100.0 / (SELECT CAST(COUNT(*) AS DOUBLE) FROM flight_legs) AS pct
FROM flight_legs GROUP BY ArrDel15 ORDER BY ArrDel15 NULLS FIRST"""

MONTHLY_VOLUME = """SELECT Month, CAST(COUNT(*) AS BIGINT) AS flights
FROM flight_legs GROUP BY Month ORDER BY Month"""

TOP_CARRIERS = """SELECT CAST(ROW_NUMBER() OVER (ORDER BY flights DESC, Reporting_Airline ASC NULLS LAST) AS INTEGER)
         AS rank, Reporting_Airline, flights
FROM (SELECT Reporting_Airline, CAST(COUNT(*) AS BIGINT) AS flights FROM flight_legs GROUP BY Reporting_Airline)
ORDER BY flights DESC, Reporting_Airline ASC NULLS LAST LIMIT 10"""

_RULES = [
    ("cancelled", "COALESCE(Cancelled = 0, false)"),
    ("diverted", "COALESCE(Diverted = 0, false)"),
    ("null_target", "ArrDel15 IS NOT NULL"),
    ("incomplete", "(NOT isnan(ArrDel15) AND record_id IS NOT NULL AND Year IS NOT NULL AND Quarter IS NOT NULL"
                   " AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL"
                   " AND Reporting_Airline IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL"
                   " AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND CRSElapsedTime IS NOT NULL"
                   " AND NOT isnan(CRSElapsedTime) AND Distance IS NOT NULL AND NOT isnan(Distance)"
                   " AND DistanceGroup IS NOT NULL)"),
    ("distance", "(Distance > 0 AND Distance < 5000)"),
    ("duration", "(CRSElapsedTime > 0 AND CRSElapsedTime < 1000)"),
]

CLEANING_FUNNEL = "WITH r AS (SELECT COUNT(*) AS r0, " + ", ".join(
    f"COUNT_IF({' AND '.join(cond for _, cond in _RULES[:i])}) AS r{i}" for i in range(1, len(_RULES) + 1)
) + " FROM flight_legs)\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS step, '{name}' AS rule, CAST(r{i} AS BIGINT) AS remaining, "
    f"CAST(r{i - 1} - r{i} AS BIGINT) AS removed FROM r"
    for i, (name, _) in enumerate(_RULES, start=1))

CLEAN_CLASS_BALANCE = f"""WITH {_clean_cte()}
SELECT ArrDel15, CASE WHEN ArrDel15 = 1 THEN 'delayed' ELSE 'on-time' END AS class_name,
  CAST(COUNT(*) AS BIGINT) AS n,
  CAST(COUNT(*) AS DOUBLE) * 100.0 / (SELECT CAST(COUNT(*) AS DOUBLE) FROM clean) AS pct
FROM clean GROUP BY ArrDel15 ORDER BY ArrDel15"""

DEDUP_FLIGHT_RECORDS = """SELECT * FROM flight_legs
QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY record_id) = 1"""

_FLIGHT_KEY = ", ".join(presets.FLIGHT_KEY)

LATEST_FLIGHT_VERSIONS = f"""WITH n AS (
  SELECT {_FLIGHT_KEY}, CAST(COUNT(DISTINCT record_id) AS BIGINT) AS versions FROM flight_legs GROUP BY {_FLIGHT_KEY}
), l AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_FLIGHT_KEY} ORDER BY landed_at DESC, record_id DESC) AS rn
  FROM flight_legs
)
SELECT l.FlightDate, l.Reporting_Airline, l.Flight_Number_Reporting_Airline, l.Origin, l.Dest, l.CRSDepTime,
       l.record_id, l.source_file, l.landed_at, l.ArrDelay, l.ArrDel15, l.Cancelled, l.Diverted, n.versions
FROM l JOIN n USING ({_FLIGHT_KEY}) WHERE rn = 1"""

FLIGHT_REDELIVERIES = f"""SELECT {_FLIGHT_KEY}, CAST(COUNT(DISTINCT record_id) AS BIGINT) AS versions,
  MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
  (COUNT(DISTINCT ArrDel15) + MAX(CASE WHEN ArrDel15 IS NULL THEN 1 ELSE 0 END)) > 1 AS target_changed
FROM flight_legs GROUP BY {_FLIGHT_KEY} HAVING COUNT(DISTINCT record_id) > 1"""

_LEGACY_CTE = """legacy AS (
  SELECT record_id, Year, Month, DayofMonth, DayOfWeek, UniqueCarrier AS Reporting_Airline, Origin, Dest,
         CRSDepTime, CRSArrTime, TRY_CAST(trim(CRSElapsedTime) AS DOUBLE) AS CRSElapsedTime,
         TRY_CAST(trim(Distance) AS DOUBLE) AS Distance, DistanceGroup,
         TRY_CAST(trim(ArrDel15) AS DOUBLE) AS a15, Cancelled, Diverted
  FROM legacy_legs
), legacy_clean AS (
  SELECT record_id, Year, Month, DayofMonth, DayOfWeek, Reporting_Airline, Origin, Dest, CRSDepTime, CRSArrTime,
         CRSElapsedTime, Distance, DistanceGroup, CAST(a15 AS INTEGER) AS ArrDel15
  FROM legacy
  WHERE COALESCE(Cancelled = 0, false) AND COALESCE(Diverted = 0, false) AND a15 IS NOT NULL AND NOT isnan(a15)
    AND record_id IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
    AND DayOfWeek IS NOT NULL AND Reporting_Airline IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND CRSElapsedTime IS NOT NULL
    AND NOT isnan(CRSElapsedTime) AND Distance IS NOT NULL AND NOT isnan(Distance) AND DistanceGroup IS NOT NULL
    AND Distance > 0 AND Distance < 5000 AND CRSElapsedTime > 0 AND CRSElapsedTime < 1000
)"""

CLEAN_LEGACY_FLIGHTS = f"WITH {_LEGACY_CTE}\nSELECT * FROM legacy_clean"

UNION_CURRENT_AND_LEGACY = f"""WITH {_clean_cte()},
{_LEGACY_CTE}
SELECT record_id, Year, Month, DayofMonth, DayOfWeek, Reporting_Airline, Origin, Dest, CRSDepTime, CRSArrTime,
       CRSElapsedTime, Distance, DistanceGroup, ArrDel15, 'current' AS source FROM clean
UNION ALL
SELECT *, 'legacy' AS source FROM legacy_clean"""

DAILY_DELAY_COUNTS = f"""WITH {_clean_cte(', FlightDate')}
SELECT FlightDate, Reporting_Airline, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(COUNT_IF(ArrDel15 = 1) AS BIGINT) AS delayed
FROM clean GROUP BY FlightDate, Reporting_Airline"""

BRONZE_FLIGHTS = "SELECT * FROM flight_legs"

# ---------------------------------------------------------------- scores

_SCORES = "s AS (SELECT model, record_id, label, probability[2] AS score, prediction FROM predictions)"


def _running(group: str, source: str = "s") -> str:
    """CTEs c (distinct scores) and r (running tp / fp, totals, next step) per group."""
    return f"""c AS (
  SELECT {group}, score, COUNT_IF(label = 1) AS pos, COUNT_IF(label = 0) AS neg
  FROM {source} WHERE label IN (0, 1) GROUP BY {group}, score
), r AS (
  SELECT *,
    SUM(pos) OVER (PARTITION BY {group} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
    SUM(neg) OVER (PARTITION BY {group} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
    SUM(pos) OVER (PARTITION BY {group}) AS P, SUM(neg) OVER (PARTITION BY {group}) AS N,
    ROW_NUMBER() OVER (PARTITION BY {group} ORDER BY score DESC) AS rn,
    LEAD(pos) OVER (PARTITION BY {group} ORDER BY score DESC) AS next_pos,
    LEAD(neg) OVER (PARTITION BY {group} ORDER BY score DESC) AS next_neg
  FROM c
)"""


def _auc(group: str) -> str:
    return f"""SELECT {group},
  CASE WHEN MAX(P) > 0 AND MAX(N) > 0
       THEN CAST(SUM(neg * (2 * tp - pos)) AS DOUBLE) / (2.0 * CAST(MAX(P) AS DOUBLE) * CAST(MAX(N) AS DOUBLE))
  END AS auc, CAST(MAX(P) AS BIGINT) AS positives, CAST(MAX(N) AS BIGINT) AS negatives
FROM r GROUP BY {group}"""


ROC_AUC_EXACT = f"WITH {_SCORES}, {_running('model')}\n{_auc('model')}"

ROC_CURVE = f"""WITH {_SCORES}, {_running('model')},
kept AS (
  SELECT model, score, fp, tp, P, N FROM r
  WHERE P > 0 AND N > 0 AND (rn = 1 OR next_pos IS NULL OR NOT (pos = next_pos AND neg = next_neg))
)
SELECT model, CAST(ROW_NUMBER() OVER (PARTITION BY model ORDER BY score DESC) AS INTEGER) AS rank,
       score AS threshold, CAST(fp AS DOUBLE) / N AS fpr, CAST(tp AS DOUBLE) / P AS tpr FROM kept
UNION ALL
SELECT DISTINCT model, 0 AS rank, CAST('Infinity' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM r WHERE P > 0 AND N > 0"""

YOUDEN_THRESHOLD = f"""WITH {_SCORES}, {_running('model')},
cand AS (
  SELECT model, CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P AS jnum, score AS threshold,
         CAST(tp AS DOUBLE) / P - CAST(fp AS DOUBLE) / N AS j
  FROM r WHERE P > 0 AND N > 0
  UNION ALL
  SELECT DISTINCT model, CAST(0 AS HUGEINT), CAST('Infinity' AS DOUBLE), 0.0 FROM r WHERE P > 0 AND N > 0
)
SELECT model, threshold, j FROM cand
QUALIFY ROW_NUMBER() OVER (PARTITION BY model ORDER BY jnum DESC, threshold DESC) = 1"""

_CONFUSION = """cm AS (
  SELECT model, CAST(COUNT_IF(label = 0 AND prediction = 0) AS BIGINT) AS tn,
         CAST(COUNT_IF(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(COUNT_IF(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(COUNT_IF(label = 1 AND prediction = 1) AS BIGINT) AS tp
  FROM predictions GROUP BY model
)"""

CONFUSION_MATRIX = f"WITH {_CONFUSION}\nSELECT * FROM cm"

_METRICS = f"""{_SCORES}, {_running('model')}, a AS ({_auc('model')}), {_CONFUSION},
m AS (
  SELECT cm.*, a.auc, CAST(tn + fp + fn + tp AS DOUBLE) AS n,
    CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tn + fn > 0 THEN CAST(tn AS DOUBLE) / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS r1,
    CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) ELSE 0.0 END AS r0
  FROM cm LEFT JOIN a USING (model)
), metrics AS (
  SELECT model, ROUND(auc, 4) AS auc_roc, ROUND((tp + tn) / n, 4) AS accuracy,
    ROUND((tn + fp) / n * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END
        + (tp + fn) / n * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END, 4) AS f1_score,
    ROUND((tn + fp) / n * p0 + (tp + fn) / n * p1, 4) AS precision,
    ROUND((tn + fp) / n * r0 + (tp + fn) / n * r1, 4) AS recall,
    tn, fp, fn, tp
  FROM m
)"""

MODEL_METRICS = f"WITH {_METRICS}\nSELECT * FROM metrics"

_DISPLAY = ("CASE model WHEN 'logistic_regression' THEN 'Logistic Regression' "
            "WHEN 'random_forest' THEN 'Random Forest' WHEN 'gbt' THEN 'Gradient Boosted Trees' END")

COMPARE_MODELS = f"""WITH {_METRICS},
long AS (
  SELECT model, 'auc_roc' AS metric, auc_roc AS value FROM metrics
  UNION ALL SELECT model, 'accuracy', accuracy FROM metrics
  UNION ALL SELECT model, 'f1_score', f1_score FROM metrics
  UNION ALL SELECT model, 'precision', precision FROM metrics
  UNION ALL SELECT model, 'recall', recall FROM metrics
)
SELECT model, metric, {_DISPLAY} AS display_name, value,
       COALESCE(value >= MAX(value) OVER (PARTITION BY metric) - 1e-6, false) AS is_best
FROM long"""

BEST_MODEL = f"""WITH {_METRICS},
long AS (
  SELECT model, 'auc_roc' AS metric, auc_roc AS value FROM metrics
  UNION ALL SELECT model, 'f1_score', f1_score FROM metrics
)
SELECT metric, model, {_DISPLAY} AS display_name, value FROM long
QUALIFY ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST,
  CASE model WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2 WHEN 'gbt' THEN 3 ELSE 4 END) = 1"""

PREDICTION_SAMPLE = """SELECT record_id, CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction,
       ROUND(probability[2], 4) AS probability_delayed
FROM predictions WHERE model = 'gbt' ORDER BY record_id LIMIT 20"""

_JOINED = """SELECT p.model, p.record_id, p.label, p.probability[2] AS score, p.prediction,
         f.Reporting_Airline, f.CRSDepTime
  FROM predictions p JOIN (SELECT DISTINCT record_id, Reporting_Airline, CRSDepTime FROM flight_legs) f
  USING (record_id)"""
_WITH_CARRIER = f"s AS ({_JOINED})"

AUC_BY_CARRIER = f"""WITH {_WITH_CARRIER}, {_running('model, Reporting_Airline')},
a AS ({_auc('model, Reporting_Airline')}),
n AS (SELECT model, Reporting_Airline, CAST(COUNT(*) AS BIGINT) AS rows FROM s GROUP BY model, Reporting_Airline)
SELECT n.model, n.Reporting_Airline, n.rows, COALESCE(a.positives, 0) AS positives, a.auc
FROM n LEFT JOIN a ON n.model = a.model AND n.Reporting_Airline IS NOT DISTINCT FROM a.Reporting_Airline"""

MODEL_METRICS_BY_DAY_PERIOD = f"""WITH base AS (
  SELECT *, CASE WHEN CRSDepTime // 100 BETWEEN 5 AND 11 THEN 'Morning'
                 WHEN CRSDepTime // 100 BETWEEN 12 AND 16 THEN 'Afternoon'
                 WHEN CRSDepTime // 100 BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS DayPeriod
  FROM ({_JOINED})
), {_running('model, DayPeriod', 'base')},
a AS ({_auc('model, DayPeriod')}),
cm AS (
  SELECT model, DayPeriod, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT_IF(label = 0 AND prediction = 0) AS BIGINT) AS tn,
         CAST(COUNT_IF(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(COUNT_IF(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(COUNT_IF(label = 1 AND prediction = 1) AS BIGINT) AS tp
  FROM base GROUP BY model, DayPeriod
)
SELECT cm.model, cm.DayPeriod, rows, tn, fp, fn, tp, CAST(tp + tn AS DOUBLE) / rows AS accuracy, a.auc
FROM cm LEFT JOIN a USING (model, DayPeriod)"""

REJECTED_EXPORT_FILES = """WITH s AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM export_lines
)
SELECT file_name, MAX(CASE WHEN line_no = 1 THEN text END) AS header, CAST(COUNT(*) AS BIGINT) AS lines
FROM s GROUP BY file_name
HAVING MAX(CASE WHEN line_no = 1 THEN text END) IS NULL
    OR MAX(CASE WHEN line_no = 1 THEN text END) <> '""" + presets.EXPORT_HEADER.replace("'", "''") + "'"

CANCELLATION_CAUSES_BY_CARRIER = """WITH c AS (
  SELECT Reporting_Airline, CancellationCode, COUNT(*) AS cancelled
  FROM flight_legs WHERE Cancelled = 1 GROUP BY Reporting_Airline, CancellationCode
)
SELECT Reporting_Airline, CancellationCode, CAST(cancelled AS BIGINT) AS cancelled,
       CAST(cancelled AS DOUBLE) * 100.0 / CAST(SUM(cancelled) OVER (PARTITION BY Reporting_Airline) AS DOUBLE)
         AS pct_of_cancelled
FROM c"""

DELAY_MINUTES_BY_CAUSE_AND_MONTH = "SELECT Year, Month, CAST(COUNT(*) AS BIGINT) AS delayed_flights, " + ", ".join(
    f"SUM(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END) AS {c}_minutes"
    for c in presets.DELAY_CAUSES) + " FROM flight_legs WHERE ArrDel15 = 1 GROUP BY Year, Month"

MODEL_METRICS_BY_MONTH = f"""WITH s AS (
  SELECT p.model, p.record_id, p.label, p.probability[2] AS score, p.prediction, f.Year, f.Month
  FROM predictions p JOIN (SELECT DISTINCT record_id, Year, Month FROM flight_legs) f USING (record_id)
), {_running('model, Year, Month')},
a AS ({_auc('model, Year, Month')}),
cm AS (
  SELECT model, Year, Month, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT_IF(label = 0 AND prediction = 0) AS BIGINT) AS tn,
         CAST(COUNT_IF(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(COUNT_IF(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(COUNT_IF(label = 1 AND prediction = 1) AS BIGINT) AS tp
  FROM s GROUP BY model, Year, Month
)
SELECT cm.model, cm.Year, cm.Month, rows, tn, fp, fn, tp, CAST(tp + tn AS DOUBLE) / rows AS accuracy, a.auc
FROM cm LEFT JOIN a USING (model, Year, Month)"""

SCORE_CALIBRATION = """WITH s AS (
  SELECT model, label, probability[2] AS score,
         CAST(LEAST(GREATEST(FLOOR(probability[2] * 10), 0), 9) AS INTEGER) AS bin
  FROM predictions WHERE label IN (0, 1) AND NOT isnan(probability[2])
)
SELECT model, bin, bin / 10 AS bin_low, (bin + 1) / 10 AS bin_high, CAST(COUNT(*) AS BIGINT) AS rows,
       AVG(score) AS mean_score, AVG(label) AS positive_rate
FROM s GROUP BY model, bin"""

CARRIER_ROUTE_DELAY_RANKING = f"""WITH {_clean_cte()},
{_ENRICHED_CTE},
shares AS (
  SELECT Route, Reporting_Airline, COUNT(*) AS flights, COUNT_IF(ArrDel15 = 1) AS delayed
  FROM enriched GROUP BY ALL
)
SELECT Route, Reporting_Airline, CAST(flights AS BIGINT) AS flights, CAST(delayed AS BIGINT) AS delayed,
       100.0::DOUBLE * delayed / flights AS delayed_pct,
       CASE WHEN flights >= 10 THEN CAST(ROW_NUMBER() OVER (
         PARTITION BY Route, flights >= 10 ORDER BY 100.0::DOUBLE * delayed / flights DESC, Reporting_Airline) AS INTEGER) END AS rank
FROM shares"""

DELAY_SHARE_BY_TAIL_NUMBER = f"""WITH {_clean_cte(", Tail_Number AS given")},
spelled AS (
  SELECT given, UPPER(TRIM(given, ' ')) AS tail, COUNT(*) AS n, COUNT_IF(ArrDel15 = 1) AS late FROM clean GROUP BY ALL
)
SELECT tail AS tail_number, CAST(SUM(n) AS BIGINT) AS flights, CAST(SUM(late) AS BIGINT) AS delayed,
       100.0::DOUBLE * SUM(late) / SUM(n) AS delayed_pct, COUNT(given) AS spellings,
       CAST(SUM(n) - MAX(n) AS BIGINT) AS split_flights
FROM spelled GROUP BY tail"""


def _history(name: str, keys: list[str]) -> str:
    same = " AND ".join(f"h.{k} = c.{k}" for k in keys)
    return f"""{name} AS (
  SELECT c.FlightDate, {", ".join(f"c.{k}" for k in keys)}, COUNT(h.record_id) AS flights,
         100.0::DOUBLE * COUNT_IF(h.ArrDel15 = 1) / NULLIF(COUNT(h.record_id), 0) AS pct
  FROM (SELECT DISTINCT FlightDate, {", ".join(keys)} FROM clean) c
  LEFT JOIN clean h ON {same} AND h.FlightDate BETWEEN c.FlightDate - 28 AND c.FlightDate - 1 GROUP BY ALL
)"""


DELAY_HISTORY_FEATURES = f"""WITH {_clean_cte(", FlightDate")},
{_history("carrier", ["Reporting_Airline"])}, {_history("origin", ["Origin"])}, {_history("route", ["Origin", "Dest"])}
SELECT c.record_id, c.FlightDate, a.flights AS carrier_flights, a.pct AS carrier_delayed_pct,
       o.flights AS origin_flights, o.pct AS origin_delayed_pct, r.flights AS route_flights, r.pct AS route_delayed_pct
FROM clean c JOIN carrier a USING (FlightDate, Reporting_Airline) JOIN origin o USING (FlightDate, Origin)
JOIN route r USING (FlightDate, Origin, Dest)"""

RUN_REPORT = f"""WITH {_clean_cte()},
sizes AS (SELECT COUNT(*) AS n, COUNT_IF(ArrDel15 = 1) AS late FROM clean),
metrics AS ({MODEL_METRICS}),
long AS (UNPIVOT (SELECT model, auc_roc, accuracy, f1_score, precision, recall FROM metrics)
         ON auc_roc, accuracy, f1_score, precision, recall INTO NAME item VALUE value),
flagged AS (SELECT *, value >= MAX(value) OVER (PARTITION BY item) - 1e-6 AS best,
            ROW_NUMBER() OVER (PARTITION BY item ORDER BY value DESC,
              list_position({presets.MODEL_ORDER}, model)) AS place FROM long)
SELECT 'dataset' AS section, 'raw_rows' AS item, '' AS model, CAST(COUNT(*) AS DOUBLE) AS value, NULL::BOOLEAN AS is_best FROM flight_legs
UNION ALL SELECT 'dataset', 'raw_cols', '', COUNT(*), NULL FROM (DESCRIBE flight_legs)
UNION ALL SELECT 'dataset', 'clean_rows', '', n, NULL FROM sizes
UNION ALL SELECT 'classes', 'delayed_pct', '', COALESCE(100.0::DOUBLE * late / NULLIF(n, 0), 0), NULL FROM sizes
UNION ALL SELECT 'classes', 'on_time_pct', '', COALESCE(100.0::DOUBLE * (n - late) / NULLIF(n, 0), 0), NULL FROM sizes
UNION ALL SELECT 'training', UNNEST(['train_rows', 'test_rows']), '', NULL, NULL
UNION ALL SELECT 'models', item, model, value, best FROM flagged
UNION ALL SELECT 'winners', item, model, value, NULL FROM flagged WHERE place = 1 AND item IN ('auc_roc', 'f1_score')"""

AIRCRAFT_ROTATION_FEATURES = """WITH latest AS (
  SELECT *, UPPER(TRIM(Tail_Number, ' ')) AS tail FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
                                 CRSDepTime ORDER BY landed_at DESC, record_id DESC) AS place FROM flight_legs)
  WHERE place = 1 AND Cancelled = 0
),
legs AS (
  SELECT *, ROW_NUMBER() OVER w AS leg, LAG(record_id) OVER w AS before, LAG(ArrDelay) OVER w AS delay, LAG(Dest) OVER w = Origin AS met
  FROM latest WHERE tail <> '' WINDOW w AS (PARTITION BY tail, FlightDate ORDER BY CRSDepTime, record_id)
)
SELECT record_id, FlightDate, tail AS tail_number, CAST(leg AS INTEGER) AS leg, before AS previous_record_id, delay AS previous_delay,
       met AS connected, CAST(leg - 1 - COALESCE((
         SELECT MAX(e.leg) FROM legs e WHERE e.tail = l.tail AND e.FlightDate = l.FlightDate AND e.leg < l.leg
         AND NOT COALESCE(e.ArrDel15 = 1, false)), 0) AS INTEGER) AS late_streak
FROM legs l
UNION ALL SELECT record_id, FlightDate, tail, NULL, NULL, NULL, NULL, NULL FROM latest WHERE COALESCE(tail, '') = ''"""
