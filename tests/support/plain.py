"""Unoptimized Python reference implementations of logic SQL cannot express. They share no code with the library."""

import csv
import io
import math
from collections import defaultdict
from functools import cache
from statistics import fmean

GRID = ((100, 0.1, 2), (200, 0.05, 3), (300, 0.05, 4), (400, 0.03, 3))
TIE_TOLERANCE = 1e-9

REQUIRED_COLUMNS = ("make", "body_type", "year_month", "units_sold")
NULL_TOKENS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a NULL null None NaN nan -NaN -nan <NA> #NA #N/A".split(),
}
NULL_TOKENS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


class ReferenceModel:
    """Gradient boosting regressor that builds each tree recursively from unaggregated (month, units) rows."""

    def __init__(self, rows, n_trees, learning_rate, depth):
        self.origin = min(day for day, _ in rows)
        self.rate = learning_rate
        self.base = fmean(units for _, units in rows)
        self.trees, self.gains = [], [0.0, 0.0, 0.0]
        samples = [(self.features(day), units - self.base) for day, units in rows]
        for _ in range(n_trees):
            tree = self._grow(samples, depth)
            self.trees.append(tree)
            samples = [
                (x, residual - learning_rate * _predict_tree(tree, x))
                for x, residual in samples
            ]

    def features(self, day):
        return (
            day.year,
            day.month,
            (day.year - self.origin.year) * 12 + day.month - self.origin.month,
        )

    def predict(self, day, n_trees=None):
        x = self.features(day)
        return self.base + self.rate * sum(
            _predict_tree(tree, x) for tree in self.trees[:n_trees]
        )

    def scores(self, rows, n_trees=None):
        """Return the MAE, RMSE and row count."""
        errors = [self.predict(day, n_trees) - units for day, units in rows]
        return (
            fmean(map(abs, errors)),
            math.sqrt(fmean(error**2 for error in errors)),
            len(errors),
        )

    def _grow(self, samples, depth):
        count = len(samples)
        total = math.fsum(residual for _, residual in samples)
        splits = []
        for feature in range(3 if depth else 0):
            sorted_pairs = sorted((x[feature], residual) for x, residual in samples)
            left_sum = 0.0
            for n_left, ((value, residual), (next_value, _)) in enumerate(
                zip(sorted_pairs, sorted_pairs[1:]), 1
            ):
                left_sum += residual
                if value < next_value:
                    gain = (
                        n_left
                        * (count - n_left)
                        / count
                        * (left_sum / n_left - (total - left_sum) / (count - n_left))
                        ** 2
                    )
                    splits.append((gain, feature, (value + next_value) / 2))
        if not splits:
            return total / count
        best_gain = max(splits)[0]
        gain, feature, threshold = next(
            split for split in splits if split[0] >= best_gain * (1 - TIE_TOLERANCE)
        )
        self.gains[feature] += gain
        subsets = (
            [
                sample
                for sample in samples
                if (sample[0][feature] > threshold) == is_right
            ]
            for is_right in (False, True)
        )
        return (
            feature,
            threshold,
            *(self._grow(subset, depth - 1) for subset in subsets),
        )


def _predict_tree(tree, x):
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if x[feature] <= threshold else right
    return tree


@cache
def fit(rows, parameters):
    return ReferenceModel(rows, *parameters)


class ReferenceSeries:
    """The dated (month, units) rows of one series, split chronologically into train, validation and test sets."""

    def __init__(self, rows):
        self.rows = tuple(sorted(rows))
        self.months = sorted({day for day, _ in rows})
        train_end = int(len(self.months) * 0.8)
        validation_end = int(len(self.months) * 0.9)
        self.train = self.between(0, train_end)
        self.validation = self.between(train_end, validation_end)
        self.test = self.between(validation_end, None)

    def between(self, start, end):
        months = set(self.months[start:end])
        return tuple(row for row in self.rows if row[0] in months)

    def validation_errors(self):
        return [
            fit(self.train, parameters).scores(self.validation)[0]
            for parameters in GRID
        ]

    def winner(self):
        errors = self.validation_errors()
        return next(
            index
            for index, error in enumerate(errors)
            if error <= min(errors) * (1 + TIE_TOLERANCE)
        )

    def best_model(self):
        return fit(self.train, GRID[self.winner()])

    def held_out_scores(self):
        return self.best_model().scores(self.validation + self.test)

    def naive_errors(self, rows):
        """Return the MAE of each naive baseline on the given rows."""

        def get_latest_month_mean(train):
            return fmean(units for day, units in train if day == train[-1][0])

        def get_same_month_rows(day):
            return [row for row in self.train if row[0].month == day.month]

        baselines = {
            "train_mean": lambda day: fmean(units for _, units in self.train),
            "last_month": lambda day: get_latest_month_mean(self.train),
            "same_month": lambda day: get_latest_month_mean(
                get_same_month_rows(day) or self.train
            ),
        }
        return {
            name: fmean(abs(predict(day) - units) for day, units in rows)
            for name, predict in baselines.items()
        }


def get_eligible_series(rows):
    """Return the series with at least 16 distinct months. Rows must end with make, body type, month and units."""
    rows_by_key = defaultdict(list)
    for *_, make, body_type, day, units in rows:
        if day is not None:
            rows_by_key[make, body_type].append((day, units))
    all_series = {
        key: ReferenceSeries(series_rows) for key, series_rows in rows_by_key.items()
    }
    return {
        key: series for key, series in all_series.items() if len(series.months) >= 16
    }


def compute_monthly_sums(rows):
    """Return each series' monthly totals in chronological order, skipping rows with a null month."""
    sums = defaultdict(lambda: defaultdict(int))
    for *_, make, body_type, day, units in rows:
        if day is not None:
            sums[make, body_type][day] += units
    return {
        key: dict(sorted(monthly_sums.items())) for key, monthly_sums in sums.items()
    }


def compute_seasonal_profiles(rows):
    """Return the mean total per calendar month for each series that covers all twelve months."""
    return {
        key: [
            fmean(units for day, units in monthly_sums.items() if day.month == month)
            for month in range(1, 13)
        ]
        for key, monthly_sums in compute_monthly_sums(rows).items()
        if len({day.month for day in monthly_sums}) == 12
    }


class CsvExport:
    """A CSV export parsed with the standard library's csv module."""

    def __init__(self, content):
        try:
            self.encoding, text = "utf-8", content.decode("utf-8-sig")
        except UnicodeDecodeError:
            self.encoding, text = "latin-1", content.decode("latin-1")
        first_line = text.lstrip("\r\n").split("\n")[0]
        self.separator = ";" if first_line.count(";") > first_line.count(",") else ","
        records = [
            fields
            for fields in csv.reader(
                io.StringIO(text, newline=""), delimiter=self.separator
            )
            if fields
        ]
        header = [name.lower() for name in records[0]] if records else []
        self.missing = [name for name in REQUIRED_COLUMNS if name not in header]
        self.loaded, self.surplus = [], []
        for record_number, fields in enumerate([] if self.missing else records[1:], 1):
            values_by_column = {
                name: value
                for name, value in zip(header, fields)
                if value not in NULL_TOKENS
            }
            target_rows = self.surplus if len(fields) > len(header) else self.loaded
            target_rows.append(
                (record_number, *map(values_by_column.get, REQUIRED_COLUMNS))
            )


def validate_csv(content):
    """Parse a CSV character by character and return its loaded rows and (record number, reason, field count, text) errors."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    first_line = next((line for line in text.split("\n") if line not in ("", "\r")), "")
    sep = ";" if first_line.count(";") > first_line.count(",") else ","

    records, fields, start, state = [], [""], 0, "start"
    for pos, character in enumerate(text + "\n"):
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.strip('"')
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == sep:
            fields, state = [*fields, ""], "start"
        elif character == "\n":
            records.append((text[start:pos].removesuffix("\r"), fields))
            fields, start, state = [""], pos + 1, "start"
        elif text[pos : pos + 2] != "\r\n":
            fields[-1] += character
            state = "plain"

    (_, header), *records = [record for record in records if record[0]] or [
        ("", fields)
    ]
    header = [name.lower() for name in header]
    file_errors = {
        "empty_file": not first_line,
        "missing_columns": set(REQUIRED_COLUMNS) - set(header),
        "unclosed_quote": state == "quoted",
    }
    if any(file_errors.values()):
        return [], [(None, next(filter(file_errors.get, file_errors)), None, None)]
    loaded_rows, record_errors = [], []
    for record_number, (record, fields) in enumerate(records, 1):
        if len(fields) != len(header):
            reason = "surplus_fields" if len(fields) > len(header) else "missing_fields"
            record_errors.append((record_number, reason, len(fields), record))
        if len(fields) <= len(header):
            values_by_column = {
                name: value
                for name, value in zip(header, fields)
                if value not in NULL_TOKENS
            }
            loaded_rows.append(tuple(map(values_by_column.get, REQUIRED_COLUMNS)))
    return loaded_rows, record_errors


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
