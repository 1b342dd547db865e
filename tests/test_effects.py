"""Absorbed effects against a regression with a dummy per group."""

import math

import numpy as np
import pandas as pd
from hedonic.models.effects import location_premiums, quality_adjusted_index

SCHEMA = ("street_name string, subzone string, year int, quarter int, floor_area_sqm double, flat_age int,"
          " latitude double, longitude double, resale_price double")


def sales(spark):
    """Made-up sales; one street has a single sale, some values are missing, names vary in case."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        street = ["Elm Road", " elm road ", "Oak Lane", "Fir Way"][rng.integers(4)] if i else "Lone Street"
        area, age, year = float(rng.integers(40, 150)), int(rng.integers(1, 40)), int(rng.integers(2015, 2019))
        price = 3000 * area - 2000 * age + 9000 * (year - 2015) + 50_000 * len(street.strip()) + rng.normal(0, 9000)
        rows.append((street, None if i % 50 == 7 else "North", year, int(rng.integers(1, 5)), None if i % 40 == 3 else area, age,
                     1.3 + rng.random() / 50, 103.8 + rng.random() / 50, None if i % 60 == 9 else price))
    return spark.createDataFrame(rows, SCHEMA)


def dummy_fit(df, numbers, label, group):
    """Effects and slopes by plain least squares."""
    levels = sorted(df[group].unique())
    X = np.column_stack([df[group] == g for g in levels] + [df[c] - df[c].mean() for c in numbers]).astype(float)
    coef = np.linalg.lstsq(X, df[label].to_numpy(), rcond=None)[0]
    return dict(zip(levels, coef))


def test_premiums_equal_a_dummy_regression(spark):
    table = sales(spark)
    plain = table.toPandas()
    numbers = ["floor_area_sqm", "flat_age", "year"]
    found = location_premiums(table).toPandas()
    for place in ("street_name", "subzone"):
        df = plain.dropna(subset=[place, *numbers, "resale_price"]).assign(g=lambda d: d[place].str.strip().str.lower())
        expected = dummy_fit(df, numbers, "resale_price", "g")
        rows = found[found.column_name == place].set_index("level")
        assert set(rows.index) == set(expected)
        for level, price in expected.items():
            assert math.isclose(rows.adjusted_price[level], price, rel_tol=1e-9)
            assert rows.n[level] == (df.g == level).sum()
        assert math.isclose((rows.relative_price * rows.n).sum() / rows.n.sum(), 1, rel_tol=1e-12)
    assert location_premiums(table.limit(0)).count() == 0


def test_index_equals_a_dummy_regression(spark):
    table = sales(spark)
    numbers = ["floor_area_sqm", "flat_age", "latitude", "longitude"]
    df = table.toPandas().dropna(subset=[*numbers, "resale_price"])
    df = df.assign(period=list(zip(df.year, df.quarter)), log_price=np.log(df.resale_price))
    expected = dummy_fit(df, numbers, "log_price", "period")
    first = expected[min(expected)]
    found = {(r.year, r.quarter): r for r in quality_adjusted_index(table).collect()}
    assert set(found) == set(expected) and found[min(expected)]["index"] == 100
    for period, level in expected.items():
        assert math.isclose(found[period]["index"], 100 * math.exp(level - first), rel_tol=1e-9)
        assert math.isclose(found[period].mean_price, df[df.period == period].resale_price.mean(), rel_tol=1e-12)
    assert isinstance(df, pd.DataFrame) and quality_adjusted_index(table.limit(0)).count() == 0
