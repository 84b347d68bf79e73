"""Column groups and split labels shared across the library."""

# A series is the sales of one make and body type; adding the month identifies a single observation.
SERIES_KEY = ("make", "body_type")
SERIES_MONTH_KEY = (*SERIES_KEY, "year_month")
SERIES_MONTH_KEY_DDL = "make string, body_type string, year_month date"

RAW_COLUMNS = ("make", "body_type", "year_month", "units_sold")
LOOKUP_COLUMNS = ("make", "make_english")
CLEAN_COLUMNS = ("make_id", "make", "body_type", "year_month", "units_sold")

TRAIN = "Train"
VALIDATION = "Validation"
TEST = "Test"
HOLDOUT_SPLITS = (VALIDATION, TEST)
