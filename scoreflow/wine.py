"""The wine data model: column names, CSV and JSON field names, and the labelling rule.

Terminology used throughout the library:

* the *measures* are the 11 lab measurements, stored and sent as strings;
* the *features* are the measures followed by ``is_red``;
* a sample is *complete* if every feature is a finite number;
* a complete sample is *graded* if its ``quality`` rating is an integer.
"""

# Header of an input CSV file: the measures, followed by the quality rating.
CSV_HEADER = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
)
CSV_SEPARATOR = ";"

# Maps each feature's column name to its case-sensitive field name in JSON events and requests.
JSON_NAMES = {
    name.replace(" ", "_").lower(): name.replace(" ", "_")
    for name in (*CSV_HEADER[:-1], "is_red")
}
FEATURES = tuple(JSON_NAMES)
MEASURES = FEATURES[:-1]

# Value of the is_red feature for each colour.
IS_RED = {"white": 0.0, "red": 1.0}

# Minimum quality rating for a wine to be labelled good.
GOOD_QUALITY = 7

MODEL_NAME = "wine_model"
ENDPOINT_NAME = "wine_model_endpoint"

# Column that holds the "yes"/"no" prediction in scored tables and output events.
PREDICTION_COLUMN = "good_quality_prediction"

# Event field that holds the start time of the producer run.
TIMESTAMP_FIELD = "processingTime"
