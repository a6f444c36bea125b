"""Constants of the airline on-time delay model, gathered in one place.

Every operator in the library is schema-generic and takes its column names
and thresholds as arguments; the values below are the defaults that describe
the monthly on-time export and the arrival-delay classifier built on it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Target: the flight arrived 15 or more minutes late (1.0) or not (0.0).
TARGET = "ArrDel15"

# Row key carried through every stage so that results can be traced back.
ROW_KEY = "record_id"

# Old export name of a column -> its current name.
COLUMN_ALIASES = {"Reporting_Airline": ["UniqueCarrier"]}

# Key columns whose nulls the ingest profile reports, in report order.
PROFILE_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek",
    "ArrDel15", "DepDel15", "ArrDelay", "DepDelay",
    "Distance", "AirTime", "ActualElapsedTime",
    "Cancelled", "Diverted",
]

# Pre-departure columns kept for modelling, in projection order.
FEATURE_COLUMNS = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek",
    "Reporting_Airline", "Origin", "Dest",
    "CRSDepTime", "CRSArrTime", "CRSElapsedTime",
    "Distance", "DistanceGroup",
]

# Cast targets of the clean table.
INT_COLUMNS = ["Year", "Quarter", "Month", "DayofMonth", "DayOfWeek",
               "CRSDepTime", "CRSArrTime", "DistanceGroup"]
DOUBLE_COLUMNS = ["CRSElapsedTime", "Distance"]

# Open intervals a clean row must fall in: column -> (low, high), both exclusive.
BOUNDS = {"Distance": (0.0, 5000.0), "CRSElapsedTime": (0.0, 1000.0)}

# Flags that must equal 0 for a flight to count as completed.
COMPLETION_FLAGS = ["Cancelled", "Diverted"]

# Parts of the day by scheduled departure hour, ends inclusive; anything else is Night.
DAY_PERIODS = [("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20)]
DAY_PERIOD_DEFAULT = "Night"

# Seasons by month number; anything else is Fall.
SEASONS = [("Winter", [12, 1, 2]), ("Spring", [3, 4, 5]), ("Summer", [6, 7, 8])]
SEASON_DEFAULT = "Fall"

WEEKEND_DAYS = [6, 7]          # DayOfWeek: 1 = Monday ... 7 = Sunday
LONG_HAUL_MILES = 1500.0       # strictly above counts as long haul

# Feature vector layout: numeric slots first, then the hashed categories.
NUMERIC_FEATURES = ["Month", "DayofMonth", "DayOfWeek", "DepHour", "ArrHour",
                    "CRSElapsedTime", "Distance", "IsWeekend", "IsLongHaul",
                    "DistanceGroup"]
HASHED_FEATURES = ["Reporting_Airline", "Origin", "Dest", "Route", "DayPeriod", "Season"]
HASH_SLOTS = 300
HASHED_SLOT_NAME = "hashed_categorical"

# Canonical header line of a monthly CSV export: 25 quoted names and a trailing comma.
EXPORT_COLUMNS = [
    ("Year", "int"), ("Quarter", "int"), ("Month", "int"), ("DayofMonth", "int"),
    ("DayOfWeek", "int"), ("FlightDate", "date"), ("Reporting_Airline", "string"),
    ("Tail_Number", "string"), ("Flight_Number_Reporting_Airline", "int"),
    ("Origin", "string"), ("OriginCityName", "string"), ("Dest", "string"),
    ("DestCityName", "string"), ("CRSDepTime", "int"), ("DepTime", "int"),
    ("DepDelay", "double"), ("CRSArrTime", "int"), ("ArrTime", "int"),
    ("ArrDelay", "double"), ("ArrDel15", "double"), ("Cancelled", "double"),
    ("Diverted", "double"), ("CRSElapsedTime", "double"), ("Distance", "double"),
    ("DistanceGroup", "int"),
]
EXPORT_HEADER = ",".join(f'"{name}"' for name, _ in EXPORT_COLUMNS) + ","

# A data member of a zipped monthly export: name contains this and ends in .csv.
ARCHIVE_MEMBER_MARK = "On_Time"
ARCHIVE_MEMBER_SUFFIX = ".csv"

# Identity of one flight across re-deliveries.
FLIGHT_KEY = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline",
              "Origin", "Dest", "CRSDepTime"]
VERSION_COLUMNS = ["record_id", "source_file", "landed_at",
                   "ArrDelay", "ArrDel15", "Cancelled", "Diverted"]

# Delay history: name of the group -> its key columns, over so many days before the flight.
HISTORY_GROUPS = {"carrier": ["Reporting_Airline"], "origin": ["Origin"], "route": ["Origin", "Dest"]}
HISTORY_DAYS = 28

# Arrival delays from so many minutes on belong to the next severity class.
SEVERITY_MINUTES = [15, 60, 120]

# Minutes of arrival delay by cause, reported on delayed arrivals.
DELAY_CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

# Model names in their fixed report order, and their display names.
MODEL_ORDER = ["logistic_regression", "random_forest", "gbt"]
DISPLAY_NAMES = {
    "logistic_regression": "Logistic Regression",
    "random_forest": "Random Forest",
    "gbt": "Gradient Boosted Trees",
}
HEADLINE_METRICS = ["auc_roc", "accuracy", "f1_score", "precision", "recall"]

SEED = 42
TEST_FRACTION = 0.2


@dataclass(frozen=True)
class ModelSpec:
    """One classifier: its name, MLlib estimator class name and parameters.

    ``tuning`` holds execution settings that change how fast a model is
    fitted, not which model is fitted (tree node caching, aggregation memory).
    """

    name: str
    estimator: str
    params: dict = field(default_factory=dict)
    tuning: dict = field(default_factory=dict)


# Tree learners: keep node ids cached between levels (checkpointed to the
# session's checkpoint folder) and let each pass split more nodes at once.
TREE_TUNING = {"cacheNodeIds": True, "checkpointInterval": 10, "maxMemoryInMB": 1024}

# Rows of a training set in one partition. Learners keep one to three kB for each
# row, however small its file is.
FIT_PARTITION_ROWS = 100_000


MODEL_SPECS = [
    ModelSpec("logistic_regression", "LogisticRegression",
              {"maxIter": 20, "regParam": 0.01, "elasticNetParam": 0.0,
               "tol": 1e-6, "fitIntercept": True, "standardization": True}),
    ModelSpec("random_forest", "RandomForestClassifier",
              {"numTrees": 50, "maxDepth": 10, "minInstancesPerNode": 5,
               "featureSubsetStrategy": "sqrt", "impurity": "gini", "maxBins": 32,
               "bootstrap": True, "seed": SEED}, TREE_TUNING),
    ModelSpec("gbt", "GBTClassifier",
              {"maxIter": 3, "maxDepth": 4, "stepSize": 0.1, "lossType": "logistic",
               "maxBins": 32, "featureSubsetStrategy": "all", "seed": SEED}, TREE_TUNING),
]


@dataclass(frozen=True)
class Candidate:
    """One choice of parameters in a search; the rest are those of the model's spec."""

    model: str
    params: dict


CANDIDATES = [
    Candidate("logistic_regression", {"regParam": 0.01}), Candidate("logistic_regression", {"regParam": 0.1}),
    Candidate("random_forest", {"maxDepth": 10}), Candidate("random_forest", {"maxDepth": 5}),
    Candidate("gbt", {"maxDepth": 4}), Candidate("gbt", {"maxDepth": 6}),
]
