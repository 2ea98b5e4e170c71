"""Constants shared by all jobs."""

# Number of consecutive values used as input for one forecast.
WINDOW_LENGTH = 50

# Cumulative fractions of a series at which the train and eval splits end.
TRAIN_END = 0.7
EVAL_END = 0.8

# Default date range for training; the end is exclusive.
HISTORY_START = "2002-01-01"
HISTORY_END = "2022-12-31"

# Outlier bounds are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

# Floating-point tolerance, so that a price exactly on an outlier bound is not flagged due to rounding error.
OUTLIER_TOLERANCE = 1e-9

# A statistic has drifted when it is more than this many training standard deviations from its training value.
DRIFT_STDDEV_THRESHOLD = 3.0

HISTOGRAM_BINS = 30

# Windows per update when incrementally retraining a saved model.
RETRAIN_BATCH_SIZE = 75

# Polling interval for a watched directory.
POLL_SECONDS = 10

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Maps each header field of a bar file to its column name and data type.
BAR_FILE_HEADER = {
    "Date": ("bar_date", "date"),
    "Open": ("open_price", "double"),
    "High": ("high_price", "double"),
    "Low": ("low_price", "double"),
    "Close": ("close_price", "double"),
    "Adj Close": ("adj_close", "double"),
    "Volume": ("volume", "bigint"),
}
