"""Shared constants of the forecasting workflow."""

# Number of trailing weeks of each series held out for validation.
HOLDOUT_WEEKS = 8

# Fewest training rows a series needs to be fitted at all, and to feed the
# sequence model (which needs ten 13-week windows).
MIN_TRAIN_ROWS = 20
MIN_SEQUENCE_TRAIN_ROWS = 23

# Length of the lookback window of the sequence model.
SEQUENCE_LOOKBACK = 13

# Default and allowed forecast horizon in weeks.
DEFAULT_HORIZON = 8
MAX_HORIZON = 26

# Model families in tie-break order: on equal rounded MAPE the earlier wins.
MODEL_FAMILIES = ["SARIMA", "Prophet", "XGBoost", "LSTM"]

# Part of the name of a training run's folder. Raise it when fitting changes,
# so that stored fits of the earlier code are not taken over.
FIT_VERSION = 1

# Stand-in prediction rules used to exercise scoring and selection, in
# tie-break order.
NAIVE_MODELS = ["last_value", "mean_4", "seasonal_52"]

# MAPE reported when every actual value of a holdout is zero.
ALL_ZERO_MAPE = 999.0

# Lag offsets (in rows) and rolling window sizes of the feature table.
LAGS = [1, 4, 13]
ROLLING_WINDOWS = [4, 8]

# The twelve model features, in the order the tree model consumes them.
FEATURE_COLUMNS = [
    "lag_1", "lag_4", "lag_13",
    "roll_mean_4", "roll_std_4", "roll_mean_8", "roll_std_8",
    "week_of_year", "month", "quarter", "day_of_week", "holiday_flag",
]

# The seven window features that can be null at the start of a series.
WINDOW_FEATURES = FEATURE_COLUMNS[:7]

# Largest number of rows a lookup table may have and still be broadcast.
BROADCAST_MAX_ROWS = 200_000
